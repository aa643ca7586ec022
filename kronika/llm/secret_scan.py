"""Find passwords, keys and tokens in documents by an inverted index of trigrams.

Each rule is a regular expression. From its fixed parts follows which trigrams
a text must hold to match: an AND of choices, each an OR of trigram sets. The
index has a row per trigram and document, for the trigrams that some rule asks
for. Merging these postings by document gives the rules that can match it, and
only then is the expression itself tried. A rule without a mandatory trigram is
tried on every text.

Everything is DataFrame operations; no Python runs in tasks.

Defined cases: a null text counts as empty; rows that agree in id and text get
equal results; places are in code points, counted from 0, the end excluded; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kronika.llm.keys import ROW_KEY, with_row_key
from kronika.sources.tables import read_table, run_folder


@dataclass(frozen=True)
class Rule:
    """A secret is a match of ``pattern`` whose ``group`` has at least
    ``min_length`` characters; shorter matches are passed over."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNED = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 16)
# All of a run or nothing: the same matches as any run of which short ones are dropped.
HEX_DIGITS = Rule("hex", r"[0-9a-f]{32,}+")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_DIGITS)
RULES = (*BASE_RULES, PRIVATE_KEY)

# Spellings of one stretch of a pattern that are told apart.
MAX_SPELLINGS = 64


def spellings(part: tuple) -> set[str] | None:
    """All texts that a parsed piece of a pattern matches, in lower case; None
    if there are too many."""
    name, value = str(part[0]), part[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if name == "SUBPATTERN":
        return joined(value[-1])
    if name == "BRANCH":
        choices = [joined(branch) for branch in value[1]]
        return None if None in choices else set().union(*choices)
    if name == "MAX_REPEAT" and value[1] == 1:
        once = joined(value[2])
        return once if value[0] or once is None else once | {""}
    return None


def joined(parts: list[tuple]) -> set[str] | None:
    whole = {""}
    for part in parts:
        ends = spellings(part)
        if ends is None or len(whole) * len(ends) > MAX_SPELLINGS:
            return None
        whole = {a + b for a, b in product(whole, ends)}
    return whole


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a lower-cased text must hold to match: of every element of the list,
    all trigrams of at least one set. Without mandatory trigrams it is empty."""
    stretches, stretch = [], {""}
    for part in [*re._parser.parse(pattern), ("END", None)]:
        ends = spellings(part)
        if ends is not None and len(stretch) * len(ends) <= MAX_SPELLINGS:
            stretch = {a + b for a, b in product(stretch, ends)}
        else:
            stretches.append(stretch)
            stretch = ends or {""}
    stretches.append(stretch)
    query = []
    for stretch in stretches:
        sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in stretch}
        if frozenset() not in sets:
            # A set that holds another one adds nothing.
            query.append({s for s in sets if not any(other < s for other in sets)})
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram`` and the row key of each document that has it."""
    lowered = docs.select(*ROW_KEY, F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), *ROW_KEY)


def candidates(postings: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """Documents that hold what at least one query asks for, with a flag for each."""
    asked = sorted(set().union(*(s for query in queries.values() for sets in query for s in sets)))
    merged = postings.groupBy(*ROW_KEY).agg(*(F.bool_or(F.col("trigram") == t).alias(t) for t in asked))

    def met(query: list[set[frozenset[str]]]) -> Column:
        every = lambda s: reduce(and_, (F.col(f"`{t}`") for t in sorted(s)))
        return reduce(and_, (reduce(or_, map(every, sorted(sets, key=sorted))) for sets in query))

    flags = {kind: met(query) for kind, query in queries.items()}
    return merged.select(*ROW_KEY, *(flag.alias(kind) for kind, flag in flags.items())).where(reduce(or_, map(F.col, flags)))


def find_matches(docs: DataFrame, rules: dict[int, Rule], tried: dict[int, Column]) -> DataFrame:
    """Row key, ``rule`` (its number), ``start`` and ``end`` of every secret.

    Splitting a text at its matches gives what lies between them; the lengths of
    both add up to the places."""
    lengths = lambda texts: F.transform(texts, lambda t: F.length(t))

    def matches(rule: Rule, wanted: Column) -> Column:
        whole, part = (F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)) for group in (0, rule.group))
        found = F.arrays_zip(
            lengths(F.split("text", rule.pattern, -1)).alias("before"), lengths(whole).alias("length"), lengths(part).alias("part")
        )
        return F.when(wanted & F.rlike("text", F.lit(rule.pattern)), found)

    each = [F.struct(F.lit(i).alias("rule"), matches(rule, tried[i]).alias("found")) for i, rule in rules.items()]
    rows = docs.select(*ROW_KEY, F.explode(F.array(*each)).alias("one")).where("one.found IS NOT NULL")
    rows = rows.select(*ROW_KEY, "one.rule", F.posexplode("one.found").alias("place", "match")).select(*ROW_KEY, "rule", "place", "match.*")
    # Repeated rows would add their lengths twice.
    rows = rows.dropDuplicates([*ROW_KEY, "rule", "place"])
    so_far = Window.partitionBy(*ROW_KEY, "rule").orderBy("place")
    end = F.sum(F.col("before") + F.coalesce("length", F.lit(0))).over(so_far)
    least = F.element_at(F.create_map(*(F.lit(x) for i, r in rules.items() for x in (i, r.min_length))), F.col("rule"))
    placed = rows.withColumn("end", end).where(F.col("part") >= least)
    return placed.select(*ROW_KEY, "rule", (F.col("end") - F.col("length")).alias("start"), "end")


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, its row key and ``secrets``: an array of ``start``, ``rule``
    (its number), ``end`` and ``kind`` in that order."""
    spark = docs.sparkSession
    docs = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    queries = {str(i): trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    indexed = {i: query for i, query in queries.items() if query}
    folder = run_folder(spark, "secrets")

    scanned = {i: rule for i, rule in enumerate(rules) if str(i) not in indexed}
    found = []
    if scanned:
        found.append(find_matches(docs, scanned, dict.fromkeys(scanned, F.lit(True))))
    if indexed:
        asked = sorted(set().union(*(s for query in indexed.values() for sets in query for s in sets)))
        index, possible = os.path.join(folder, "index"), os.path.join(folder, "candidates")
        trigram_postings(docs, asked).write.parquet(index)
        # Written, so that Spark knows their size when it joins them to the texts.
        candidates(spark.read.parquet(index), indexed).write.parquet(possible)
        tried = docs.join(spark.read.parquet(possible), ROW_KEY)
        found.append(find_matches(tried, {int(i): rules[int(i)] for i in indexed}, {int(i): F.col(i) for i in indexed}))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    secret = F.struct("start", "rule", "end", F.get(kinds, F.col("rule")).alias("kind"))
    secrets = reduce(DataFrame.unionByName, found).groupBy(*ROW_KEY).agg(F.array_sort(F.collect_set(secret)).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return docs.select("doc_id", *ROW_KEY).join(secrets, ROW_KEY, "left").withColumn("secrets", F.coalesce("secrets", none))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every stored document: how many of each base kind, a digest of
    their places, and the places of all kinds as ``kind:start:end``."""
    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
