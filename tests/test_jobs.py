"""Whole jobs without SQL, checked against plain Python or their parts."""

import datetime
import glob
import json
import os
import re
import tempfile

import pytest
from stored_data import data_dir

from kronika.operators import articles as A
from kronika.plans import news

SF = "sf0.01"
TIME = re.compile(
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])$"
)


def _python_clean(records):
    """Validation, lower-casing and first-wins deduplication in plain Python."""
    seen, out = set(), []
    for r in sorted(records, key=lambda r: r["seq"]):
        ok = (
            isinstance(r["title"], str) and isinstance(r["content"], str)
            and type(r["images"]) is int and type(r["disc"]) is int
            and isinstance(r["tags"], list) and all(isinstance(t, str) for t in r["tags"])
            and isinstance(r["time"], str) and TIME.match(r["time"]) is not None
        )
        if ok:
            try:
                when = datetime.datetime.strptime(r["time"][:19], "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                ok = False
        if not ok or r["title"].lower() in seen:
            continue
        seen.add(r["title"].lower())
        out.append((r["seq"], r["url"], r["title"].lower(), when, r["content"].lower(), r["images"],
                    r["disc"], [t.lower() for t in r["tags"]]))
    return out


def test_dashboard_series_equal_their_parts(spark):
    d = data_dir(SF)
    series = spark.createDataFrame(news.dashboard_series(spark, d).collect())
    enriched = news.enriched_articles(spark, d)
    checks = {
        "articles_per_weekday": (A.articles_per_weekday(enriched), "weekday", "n"),
        "topic_timeline": (A.topic_timeline(enriched), "year_month", "covid"),
        "articles_per_year": (A.articles_per_year(enriched), "year", "n"),
        "word_length_histogram": (A.word_length_histogram(enriched), "bin", "n"),
    }
    for name, (part, key, value) in checks.items():
        got = {(r.key, r.value) for r in series.where(f"series = '{name}'").collect()}
        want = {(str(r[key]), float(r[value])) for r in part.collect()}
        assert got == want, name
    assert {r.series for r in series.select("series").distinct().collect()} == {
        "cumulative_articles_by_year", "articles_per_year", "length_vs_comments", "tag_share_with_others",
        "article_length_histogram", "word_length_histogram", "topic_timeline", "articles_per_weekday",
    }


def test_exports_are_json_lines(spark):
    d = data_dir(SF)
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    enriched = news.enrich_articles(spark, d, out_dir=out)
    lines = [json.loads(line) for f in glob.glob(os.path.join(out, "*", "*.json")) for line in open(f, encoding="utf-8")]
    assert len(lines) == enriched.count() == news.enriched_articles(spark, d).count()
    assert {"seq", "title", "word_lengths", "covid_count", "weekday"} <= set(lines[0])
