"""Article statistics on small hand-made clean tables."""

import datetime

from kronika.operators import articles as A

SCHEMA = "seq long, title string, time timestamp_ntz, content string, images long, disc long, tags array<string>"


def _articles(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"seq": i, "title": f"t{i}", "time": datetime.datetime(2021, 3, 1, 12), "content": "a b",
                "images": 0, "disc": 0, "tags": []}
        base.update(r)
        full.append(tuple(base[k] for k in ["seq", "title", "time", "content", "images", "disc", "tags"]))
    return spark.createDataFrame(full, SCHEMA)


def test_comment_cap_and_active_count(spark):
    df = _articles(spark, [{"disc": d} for d in (100, 101, 13000, 13001)])
    assert sorted(r.disc for r in A.filter_comment_outliers(df).collect()) == [100, 101, 13000]
    assert A.count_active_articles(df).collect()[0].n == 3


def test_histogram_edges_and_closed_last_bin(spark):
    values = spark.createDataFrame([(v,) for v in (0, 52, 53, 1000, 1001, -1)], "v int")
    rows = {r.bin: r for r in A.equal_width_histogram(values, "v", 0, 1000, 19).collect()}
    assert len(rows) == 19
    assert rows[1].n == 2 and rows[2].n == 1 and rows[19].n == 1
    assert sum(r.n for r in rows.values()) == 4
    assert rows[1].lower == 0.0 and rows[19].upper == 1000.0
    assert abs(rows[2].lower - 1000 / 19) < 1e-9


def test_weekdays_listed_with_zeros(spark):
    enriched = A.enrich_articles(_articles(spark, [{"time": datetime.datetime(2024, 1, 1)}]))  # a Monday
    rows = {r.weekday: r.n for r in A.articles_per_weekday(enriched).collect()}
    assert rows == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_enrichment_words_and_flags(spark):
    df = _articles(spark, [
        {"title": "nový covid-19", "content": " a  b"},
        {"title": "vakcinace", "content": ""},
        {"title": "Covid", "content": "x"},
    ])
    rows = {r.seq: r for r in A.enrich_articles(df).collect()}
    assert rows[0].word_count == 4 and rows[0].word_lengths == [0, 1, 0, 1] and rows[0].covid_count == 1
    assert rows[1].word_count == 1 and rows[1].word_lengths == [0] and rows[1].vaccine_count == 1
    assert rows[2].covid_count == 0


def test_extremes_break_ties_by_seq(spark):
    df = _articles(spark, [{"title": "first"}, {"title": "second"}])
    r = A.article_extremes(df).collect()[0]
    assert r.most_discussed_title == "first" and r.most_images_title == "first" and r.oldest_title == "first"
    assert r.total_comments == 0
    empty = A.article_extremes(df.limit(0)).collect()[0]
    assert empty.oldest_title is None and empty.total_comments is None


def test_ranked_cut_skips_the_top(spark):
    counts = spark.createDataFrame([("w4", 4), ("w3", 3), ("w2", 2), ("w1", 1)], "word string, n long")
    from pyspark.sql import functions as F

    rows = A.ranked_cut(counts, [F.desc("n"), F.asc("word")], k=2, skip_top=1).collect()
    assert [(r.word, r.rank) for r in rows] == [("w3", 2), ("w2", 3)]


def test_tag_share_has_others_and_sums_to_100(spark):
    tags = [["a"], ["a"], ["b"], ["c"], [], ["d", "e"], ["f"]]
    df = A.enrich_articles(_articles(spark, [{"tags": t} for t in tags]))
    rows = A.tag_share_with_others(df, k=3).collect()
    by_label = {r.label: r for r in rows}
    assert by_label["a"].n == 2 and by_label["Others"].n == 4
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9
    untagged = A.articles_per_tag(df, keep_untagged=True).where("tag is null").collect()
    assert untagged[0].n == 1


def test_words_and_mentions(spark):
    df = _articles(spark, [
        {"content": "válka, válka\xa0a", "title": "x"},
        {"content": "covid-19 covid-19", "title": "b"},
        {"content": "covid-19", "title": "a"},
    ])
    assert A.total_words(df).collect()[0].n == 3 + 2 + 1
    avg = A.average_word_length(df).collect()[0].avg_length
    assert abs(avg - (6 + 5 + 1 + 8 + 8 + 8) / 6) < 1e-12
    mentions = A.top_articles_by_mentions(df, k=3, skip_top=0).collect()
    assert [(r.title, r.mentions) for r in mentions] == [("b", 2), ("a", 1)]
    ls = A.longest_shortest_article(df).collect()[0]
    assert ls.longest_title == "x" and ls.shortest_title == "a"


def test_quietest_month_and_cumulative(spark):
    times = [datetime.datetime(2020, 5, 1), datetime.datetime(2021, 5, 2), datetime.datetime(2021, 2, 1)]
    df = A.enrich_articles(_articles(spark, [{"time": t} for t in times]))
    q = A.quietest_month(df).collect()[0]
    assert (q.month, q.n) == (2, 1)
    cum = [(r.year, r.cumulative) for r in A.cumulative_articles_by_year(df).orderBy("year").collect()]
    assert cum == [(2020, 1), (2021, 3)]


def test_histogram_matches_numpy(spark):
    import numpy as np
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.integers(min_value=-50, max_value=1100), max_size=60),
           st.sampled_from([(0, 1000, 19), (0, 20, 19), (5, 45, 8)]))
    def check(values, spec):
        lo, hi, bins = spec
        df = spark.createDataFrame([(v,) for v in values], "v int")
        rows = sorted(A.equal_width_histogram(df, "v", lo, hi, bins).collect(), key=lambda r: r.bin)
        counts, edges = np.histogram(np.array(values, dtype=float), bins=bins, range=(lo, hi))
        assert [r.n for r in rows] == counts.tolist()
        assert all(abs(r.lower - edges[i]) < 1e-9 and abs(r.upper - edges[i + 1]) < 1e-9 for i, r in enumerate(rows))

    check()


def test_cumulative_ends_at_the_article_count(spark):
    from stored_data import data_dir
    from kronika.plans import news

    d = data_dir("sf0.01")
    cum = news.cumulative_articles_by_year(spark, d).orderBy("year").collect()
    assert cum[-1].cumulative == news.article_count(spark, d).collect()[0].n
    assert all(a.cumulative < b.cumulative for a, b in zip(cum, cum[1:]))


def test_tag_share_ties_put_the_untagged_slice_last(spark):
    counts = spark.createDataFrame([(None, 3), ("b", 3), ("a", 3), ("c", 1)], "tag string, n long")
    rows = A.tag_share_from_counts(counts, k=2).collect()
    assert [(r.label, r.n) for r in rows] == [("a", 3), ("b", 3), ("Others", 4)] or \
        sorted((r.label, r.n) for r in rows) == [("Others", 4), ("a", 3), ("b", 3)]
    empty = A.tag_share_from_counts(counts.limit(0), k=2).collect()
    assert empty == []


def test_empty_corpus_reports(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert A.first_article(empty).collect() == []
    assert A.quietest_month(empty).collect() == []
    summary = A.corpus_summary(empty).collect()[0]
    assert summary.articles == 0 and summary.total_words == 0
    assert summary.avg_word_length is None and summary.first_year is None
    assert A.average_images(empty).collect()[0].avg_images is None
    assert A.average_word_length(empty).collect()[0].avg_length is None
    assert [r.n for r in A.articles_per_weekday(A.enrich_articles(empty)).collect()] == [0] * 7
