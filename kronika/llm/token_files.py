"""Token ids of documents as flat binary files for training.

Layout of an output folder:

* ``part-<number>-<unique>.ids``: the token ids of consecutive documents as
  little-endian unsigned integers, 16 bits wide if every id fits, else 32;
* ``part-<number>-<unique>.offsets``: 64-bit unsigned positions, in ids, where
  the part's documents start, and the part's length as the last entry;
* ``index``: a Parquet table with a row per document (its id, part file and
  place in it). Spark commits it after the parts are complete, so it names
  only files of tasks that ended well; a repeated task leaves a file that
  nothing refers to.

A document's global position is its position in the part plus the lengths of
all earlier parts.

Defined cases: documents are in ascending order of id, nulls first, equal ids
in the order of a hash of their texts; a null text counts as empty and has the
end id alone; an empty table gives an empty index; further columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kronika.llm.arrays import text_slices
from kronika.llm.tokens import encoder, read_tokenizer, tokenizer_path
from kronika.sources.tables import read_table, run_folder


def id_width(definition: str, end_id: int) -> str:
    """The NumPy type of the ids of a tokenizer."""
    spec = json.loads(definition)
    added = [token["id"] for token in spec.get("added_tokens", [])]
    return "<u2" if max([end_id, *added, *spec["model"]["vocab"].values()]) < 1 << 16 else "<u4"


def shared_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it. Spark's names for S3 are
    s3a and s3n."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode the texts, append ``end_id`` to each document and write the
    files of the folder, which must be one that all executors share."""
    width = id_width(definition, end_id)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = shared_store(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        written, row = 0, 0
        with store.open_output_stream(f"{root}/{name}.ids") as ids_out, store.open_output_stream(
            f"{root}/{name}.offsets"
        ) as offsets_out:
            for batch, texts in text_slices(batches):
                ids, at = encoder(definition).encode(texts)
                ids_out.write(np.insert(ids, at[1:], end_id).astype(width).tobytes())
                at = at + np.arange(len(at)) + written
                offsets_out.write(at[:-1].astype("<u8").tobytes())
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.full(n, part, np.int32)),
                        pa.array([name] * n, pa.string()),
                        pa.array(np.arange(row, row + n)),
                        pa.array(at[1:]),
                    ],
                    ["doc_id", "part", "file", "place", "part_ids"],
                )
                written, row = int(at[-1]), row + n
            offsets_out.write(np.array([written], "<u8").tobytes())

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    index = ordered.mapInArrow(write, f"doc_id {id_type}, part int, file string, place long, part_ids long")
    index.withColumn("width", F.lit(width)).write.parquet(os.path.join(folder, "index"))


def _open(store: fs.FileSystem, path: str, width: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is a mounted
    folder, else read."""
    if not store.get_file_info(path).size:
        return np.zeros(0, width)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, width, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), width)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` (with the end id) and ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit integers)."""
    index = spark.read.parquet(os.path.join(folder, "index"))
    id_type = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = shared_store(folder)
        name, ids, offsets = None, None, None
        for batch in batches:
            starts, lengths, sums = [], [], []
            for file, width, place in zip(*(batch.column(c).to_pylist() for c in ("file", "width", "place"))):
                if file != name:
                    name = file
                    ids = _open(store, f"{root}/{name}.ids", width)
                    offsets = _open(store, f"{root}/{name}.offsets", "<u8")
                start, end = int(offsets[place]), int(offsets[place + 1])
                starts.append(start)
                lengths.append(end - start)
                sums.append(zlib.crc32(ids[start:end].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32"],
            )

    # One row per part file, so the running sum is over a short table.
    parts = index.groupBy("part").agg(F.max("part_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("base"))
    found = index.select("doc_id", "part", "file", "width", "place").mapInArrow(
        read, f"doc_id {id_type}, part int, start long, n_tokens long, ids_crc32 long"
    )
    return found.join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def documents_to_token_files(docs: DataFrame, folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Write documents with the word-level BPE tokenizer and read them back."""
    folder = folder or run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, folder, read_tokenizer(tokenizer_path("word_bpe_49k.json")), end_id)
    return read_token_files(docs.sparkSession, folder)


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files in the shared checkpoint folder."""
    return documents_to_token_files(read_table(spark, tables_dir, "documents"))
