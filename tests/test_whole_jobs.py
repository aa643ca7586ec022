"""Jobs of several steps on small inputs whose results are worked out by hand."""

import datetime
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stored_data import data_dir
from oracle import normalized

from kronika.operators import  graph, reports
from kronika.plans import tables
from kronika.streaming import folding


def add_messages(spark, folder, rows):
    schema = "partition int, offset long, received_at timestamp, key string, value string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed_messages.parquet")


def test_folded_tables_hold_every_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folding, "FOLD", 3)
    path, schema = str(tmp_path / "log"), "k string, n long"
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    assert folding.read_folded(spark, path, schema, add_up).collect() == []
    for batch in range(14):
        rows = spark.createDataFrame([("all", 1), (f"b{batch % 4}", batch)], schema)
        for _ in range(1 + batch % 2):  # some batches are repeated after a failure
            folding.add_batch(rows, path, batch, add_up)
        got = {r.k: r.n for r in folding.read_folded(spark, path, schema, add_up).collect()}
        assert got["all"] == batch + 1 and got["b1" if batch else "b0"] == sum(range(1 if batch else 0, batch + 1, 4))
        assert len(folding.folded_tables(spark, path)) <= 5
    # One attempt that never became complete, as a lost writer leaves it.
    spark.createDataFrame([("all", 99)], schema).write.parquet(f"{path}/level-0/14/half")
    assert {r.k: r.n for r in folding.read_folded(spark, path, schema, add_up).collect()}["all"] == 14


def test_steps_along_a_path_and_around_a_hub(spark):
    lines = ["0 " + " ".join(map(str, range(1, 200))), "200 199", *(f"{i} {i + 1} x 1.5" for i in range(200, 212)), "x 5 6", " 3  3 ", "900 901", ""]
    names = spark.createDataFrame([(0, "HUB"), (212, "END")], "node_id long, name string")
    got = {r.node_id: (r.name, r.steps) for r in graph.degrees_of_separation(spark.createDataFrame([(l,) for l in lines], "line string"), names).collect()}
    assert len(got) == 213 and got[0] == ("HUB", 0) and got[199] == (None, 1) and got[200] == (None, 2) and got[212] == ("END", 14)


def test_recommendations_are_unseen_films_of_the_catalogue(spark, monkeypatch):
    d = data_dir("odd")
    ratings, movies = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("ratings", "movies"))
    whole = tables.movie_recommendations(spark, d).collect()
    seen = {(r.user_id, r.movie_id) for r in ratings.select("user_id", "movie_id").collect()}
    names = {r.movie_id: r.name for r in movies.collect()}
    means = {r.movie_id: r.m for r in ratings.groupBy("movie_id").agg(F.avg("rating").alias("m")).collect()}
    users = {r.user_id for r in ratings.where("rating IS NOT NULL").select("user_id").distinct().collect()}
    by_user = {}
    for r in whole:
        assert (r.user_id, r.movie_id) not in seen and names[r.movie_id] == r.name and means[r.movie_id] is not None
        by_user.setdefault(r.user_id, []).append((r.rank, -r.prediction, r.movie_id))
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11)) and len({r[2] for r in rows}) == 10
        assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    assert sum(means[r.movie_id] for r in whole) / len(whole) > ratings.agg(F.avg("rating")).first()[0]


# Made-up pages.
LISTING = '<div class="content">{}</div>'
LINK = '<a class="art-link" href="{}">x</a>'
ARTICLE = (
    '<h1 itemprop="name headline"> {} </h1><span class="time-date" content="2021-01-01T00:00:00Z"></span>{}'
    '<div class="text"><p>a</p><img><p> b</p></div><div class="tag-list"><a>T</a></div>'
)


def test_unusable_readings_are_kept_with_a_reason(spark, tmp_path):
    # Made-up station lines.
    lines = ["S,20000131, tmin ,-50,,,E,", "S,20000131, tmin ,-50,,,E,", "S,20000101,TMAX, 10 ,,", "S,20000230,TMIN,1,,", "S,20000101,TMIN,-9999", "S,20000101,TMIN,x",
             "S,20000101,TMIN,5,, Q ", "S,20000101,TMIN_ADJ,5", "", "S", "S,20000201,PRCP,3,, "]
    spark.createDataFrame([(l,) for l in lines], "line string").write.parquet(str(tmp_path / "weather_lines.parquet"))
    out = str(tmp_path / "out")
    got = sorted(map(tuple, tables.monthly_climate(spark, str(tmp_path), out_dir=out).collect()))
    assert normalized(got) == normalized([("S", "2000-01", -5.0, 1.0, None, 2), ("S", "2000-02", None, None, 0.3, 1)])
    folder = next(f"{out}/{name}" for name in os.listdir(out) if name.startswith("rejected"))
    rejected = {(r.reason, r.value) for r in spark.read.text(folder).collect()}
    assert rejected == {("date", lines[3]), ("value", lines[4]), ("value", lines[5]), ("quality", lines[6]), ("date", ""), ("date", "S")}


@pytest.mark.parametrize("partitions", [1, 5])
def test_positions_and_files_follow_the_order(spark, tmp_path, partitions):
    spent = spark.createDataFrame([(i, None if i == 7 else float(i % 50)) for i in range(400)], "customer_id long, total_spent double")
    stars = spark.createDataFrame([(5, 2), (1, 9)], "rating int, n long")
    friends = spark.createDataFrame([(30, 1.5), (4, 2.5)], "age int, avg_friends double")
    least = spark.createDataFrame([(2, "Ž", 1), (1, "A", 1), (0, "Ž", 1)], "node_id long, name string, connections long")
    lists = reports.printed_lists(*(t.repartition(partitions) for t in (spent, stars, friends, least)))
    got = {name: [] for name in ("total_spent_by_customer", "rating_histogram", "average_friends_by_age", "least_connected_nodes")}
    for r in lists.orderBy("position").collect():
        got[r.report].append((r.position, r.label))
    by_value = sorted(range(400), key=lambda i: (i == 7, -(i % 50), i))
    assert got["total_spent_by_customer"] == [(n, str(i)) for n, i in enumerate(by_value, 1)]
    assert got["rating_histogram"] == [(1, "1"), (2, "5")] and got["average_friends_by_age"] == [(1, "4"), (2, "30")]
    assert got["least_connected_nodes"] == [(1, "A"), (2, "Ž"), (3, "Ž")]
    reports.write_in_order(lists, str(tmp_path))
    folder = f"{tmp_path}/lists/report=total_spent_by_customer"
    written = [line.split(",")[0] for name in sorted(os.listdir(folder)) if name.endswith(".csv") for line in open(f"{folder}/{name}").read().splitlines()[1:]]
    assert written == [str(n) for n in range(1, 401)]
