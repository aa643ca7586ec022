"""Token counts of documents, with a cache of counts by content digest.

The cache is a Parquet table of (tokenizer, content, n_tokens): the digest of
the tokenizer's definition, the digest of a text and its number of tokens. A
run encodes only distinct texts that the cache lacks and appends their counts.

Defined cases: a null text counts as the empty text; an empty text has no
tokens; copies are encoded once and counted alike; rows of equal ids stay
separate rows; an empty table gives an empty result; further columns of the
input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.llm.arrays import text_slices
from kronika.llm.keys import join_by_group
from kronika.llm.tokens import encoder, read_tokenizer, tokenizer_path
from kronika.sources.tables import read_table, run_folder

CACHE_COLUMNS = "content binary, n_tokens long, tokenizer string"


def normalised(text: Column) -> Column:
    """Texts that count as the same content. Byte-level tokenizers see every
    byte, so nothing but null and empty may be put together."""
    return F.coalesce(text, F.lit(""))


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def count_tokens(docs: DataFrame, definition: str, cache: str, limit: int = 512) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). ``definition`` is the JSON of a tokenizer,
    ``cache`` the folder of the cache table, made at first use."""
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    # An empty append makes the folder, so that the first run can read it too.
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def stored() -> DataFrame:
        own = spark.read.schema(CACHE_COLUMNS).parquet(cache).where(F.col("tokenizer") == tokenizer)
        # Runs at the same time may have added a text twice.
        return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(encoder(definition).counts(texts), pa.int64())], ["content", "n_tokens"]
            )

    texts = docs.select(content_digest(F.col("text")).alias("content"), normalised(F.col("text")).alias("text"))
    misses = texts.dropDuplicates(["content"]).join(stored(), "content", "left_anti")
    counted = misses.mapInArrow(encode, "content binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    sizes = docs.select(
        "doc_id",
        F.octet_length(normalised(F.col("text"))).cast("long").alias("n_bytes"),
        content_digest(F.col("text")).alias("content"),
    )
    return join_by_group(sizes, stored(), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document. Without a ``cache`` folder the
    run starts a new cache in the shared checkpoint folder."""
    definition = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return count_tokens(
        read_table(spark, tables_dir, "documents"), definition, cache or run_folder(spark, "token_counts")
    )
