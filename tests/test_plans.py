"""Physical plans keep the properties large inputs need."""

import contextlib
import io
import json
import re

from stored_data import data_dir

from kronika.operators import cleaning as C
from kronika.plans import feed, news, tables, text

SF = "sf0.01"


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_hot_title_is_deduplicated_without_gathering_it(spark):
    # One title holds a third of the rows.
    lines = [
        json.dumps({"title": "hot" if i % 3 == 0 else f"t{i}", "time": "2021-01-01T00:00:00Z",
                    "content": "c", "images": 0, "disc": 0, "tags": []})
        for i in range(3000)
    ]
    raw = spark.createDataFrame(list(enumerate(lines)), "seq long, line string").repartition(8)
    clean = C.clean_article_records(raw)
    plan = plan_of(clean)
    assert "Window" not in plan and "partial_min_by" in plan
    rows = clean.where("title = 'hot'").collect()
    assert [r.seq for r in rows] == [0]
    assert clean.count() == 1 + 2000


def test_global_order_is_lagged_within_range_slices(spark):
    plan = plan_of(feed.order_anomalies(spark, data_dir(SF)))
    # Rows are lagged per range slice (read back from the checkpoint that fixed
    # the slices), never in one window over the whole table.
    assert re.search(r"windowspecdefinition\(_bucket", plan)
    assert "ExistingRDD" in plan or "LogicalRDD" in plan or "Scan ExistingRDD" in plan


def test_counts_combine_before_the_shuffle(spark):
    plan = plan_of(text.word_count(spark, data_dir(SF)))
    assert "partial_count" in plan
    hyped = plan_of(tables.most_hyped_movies(spark, data_dir(SF)))
    assert "TakeOrderedAndProject" in hyped and "BroadcastExchange" in hyped


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(tables.rating_histogram(spark, data_dir(SF)))
    assert "ReadSchema: struct<rating:int>" in plan
    plan = plan_of(news.top_long_words(spark, data_dir(SF)))
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan or "ReadSchema: struct<line:string>" in plan


def final_plan_of(df) -> str:
    """The adaptive plan the query ran with (one line per operator)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


def test_each_table_is_scanned_once(spark):
    d = data_dir(SF)
    for job in (news.corpus_summary, news.top_long_words, news.article_extremes, text.word_count):
        assert final_plan_of(job(spark, d)).count("Scan parquet") == 1, job.__name__
    hyped = final_plan_of(tables.most_hyped_movies(spark, d))
    assert hyped.count("Scan parquet") == 2  # ratings and movies


def test_reports_do_not_shuffle_article_texts(spark):
    jobs = (
        news.article_count, news.articles_per_year, news.top_tags, news.total_words, news.average_word_length, news.longest_shortest_article,
        news.article_length_histogram, news.word_length_histogram, news.top_articles_by_mentions, news.length_vs_comments, news.corpus_summary,
    )

    def kept(job):
        return set(re.findall(r"partial_min_by\((\w+)#", plan_of(job(spark, data_dir(SF)))))

    for job in jobs:
        assert "content" not in kept(job), job.__name__
    # This one needs the words themselves.
    assert "content" in kept(news.top_content_words)
