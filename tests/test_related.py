"""Related articles, suggested tags and influential nodes."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from stored_data import data_dir

from kronika.operators import graph, related, tagging
from kronika.plans import news


def neighbours(rows, k):
    """The same lists by comparing every pair."""
    articles = {}
    for seq, word, score in rows:
        articles.setdefault(seq, {})[word] = score
    length = {seq: math.sqrt(sum(s * s for s in words.values())) for seq, words in articles.items()}
    out = {}
    for a, words in articles.items():
        met = []
        for b, others in articles.items():
            if a != b and words.keys() & others.keys():
                cosine = sum(words[w] * others[w] for w in sorted(words.keys() & others.keys())) / (length[a] * length[b])
                met.append((-round(cosine, 6), b))
        out |= {(a, rank): (b, -s) for rank, (s, b) in enumerate(sorted(met)[:k], 1)}
    return out


def test_related_articles_equal_a_comparison_of_all_pairs(spark):
    """Few words in many articles, copies of articles and scores that nearly tie."""
    rng = random.Random(5)
    rows = []
    for seq in range(400):
        if seq % 3 == 0:  # a third of all articles are copies of one
            rows += [(seq, "hot", 3.0), (seq, "b1", 2.0)]
            continue
        words = rng.sample(["hot", "warm", *(f"b{i}" for i in range(40))], rng.randint(1, 5))
        rows += [(seq, word, rng.choice([1.0, 2.0, 2.0000001, 5.5])) for word in words]
    rows.append((1000, "nowhere else", 1.0))
    keywords = spark.createDataFrame(rows, "seq long, word string, score double")
    titles = spark.createDataFrame([(seq, f"title {seq}") for seq in {r[0] for r in rows}], "seq long, title string")
    got = related.related_articles(keywords, titles).collect()
    assert all(r.related_title == f"title {r.related_seq}" for r in got)
    expected = neighbours(rows, 5)
    assert {(r.seq, r.rank): (r.related_seq, round(r.similarity, 6)) for r in got} == expected
    assert (1000, 1) not in expected
    assert related.related_articles(keywords.limit(0), titles).collect() == []


def test_tags_follow_the_words_that_tell_them(spark):
    rng = random.Random(3)
    subjects = {"sport": "hockey", "weather": "storm", "courts": "verdict", "space": "rocket"}
    rows = []
    for seq in range(600):
        tag = rng.choice(list(subjects))
        filler = " ".join(rng.choice("abcdefghij") * 4 for _ in range(20))
        rows.append((seq, subjects[tag], filler, [tag, None, tag] if seq % 10 else rng.choice([[], None, [None]])))
    articles = spark.createDataFrame(rows, "seq long, title string, content string, tags array<string>")
    got = tagging.suggest_tags(articles).collect()
    truth = {row[0]: next(t for t, word in subjects.items() if word == row[1]) for row in rows}
    assert all(truth[r.seq] == r.tag and r.score > 0.8 for r in got if r.rank == 1)
    assert {r.seq for r in got if not r.held_out} == set(range(0, 600, 10))
    held_out = {r.seq for r in got if r.held_out}
    assert abs(len(held_out) - 108) <= 4 * math.sqrt(0.16 * 540)
    by_article = {}
    for r in sorted(got, key=lambda r: (r.seq, r.rank)):
        by_article.setdefault(r.seq, []).append(r)
    for rows in by_article.values():
        assert [r.rank for r in rows] == [1, 2, 3] and len({r.tag for r in rows}) == 3
        assert 1 >= rows[0].score >= rows[1].score >= rows[2].score >= 0
    assert tagging.suggest_tags(articles.limit(0)).collect() == []


def test_suggested_tags_are_no_worse_than_the_most_frequent_one(spark):
    articles = news.clean_articles(spark, data_dir("sf0.1")).select("seq", "tags")
    first = news.suggest_tags(spark, data_dir("sf0.1")).where("rank = 1").join(articles, "seq").collect()
    tested = [r for r in first if r.held_out]
    assert all(not r.tags for r in first if not r.held_out)
    hits = sum(r.tag in r.tags for r in tested) / len(tested)
    out = {r.seq for r in tested}
    counts = {}
    for r in articles.where(F.size("tags") > 0).collect():
        for tag in set(r.tags) if r.seq not in out else ():
            counts[tag] = counts.get(tag, 0) + 1
    most = max(counts, key=counts.get)
    assert hits >= sum(most in r.tags for r in tested) / len(tested) - 0.05


def test_influence_solves_its_equations(spark):
    lines = ["1 2 3 3 1", " 2 3 ", "3", "4 1  x 2", "x 9 8", "", "5 5", "6 1", "7 1", "1 7", "+8 7"]
    links = {1: {2, 3, 7}, 2: {3}, 3: set(), 4: {1, 2}, 5: set(), 6: {1}, 7: {1}, 8: {7}}
    names = spark.createDataFrame([(1, "ONE")], "node_id long, name string")
    got = graph.node_influence(spark.createDataFrame([(line,) for line in lines], "line string"), names).collect()
    nodes = sorted(links)
    part = np.array([[(v in links[u]) / len(links[u]) if links[u] else 1 / len(nodes) for u in nodes] for v in nodes])
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * part, np.full(len(nodes), 0.15 / len(nodes)))
    scores = {r.node_id: r.score for r in got}
    assert sorted(scores) == nodes and len(got) == len(nodes)
    np.testing.assert_allclose([scores[n] for n in nodes], exact, rtol=1e-4)
    assert {r.node_id: r.name for r in got if r.name} == {1: "ONE"}
    assert graph.node_influence(spark.createDataFrame([], "line string"), names).collect() == []
