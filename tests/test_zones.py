"""Results do not depend on the session time zone."""

import pytest

from stored_data import data_dir
from oracle import normalized

from kronika.plans import feed, news, tables

JOBS = {
    "normalize_articles": news.normalize_articles,
    "articles_per_weekday": news.articles_per_weekday,
    "topic_timeline": news.topic_timeline,
    "top_tags_in_year": news.top_tags_in_year,
    "parse_feed_messages": feed.parse_feed_messages,
    "order_anomalies": feed.order_anomalies,
    "parse_weather_readings": tables.parse_weather_readings,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_answer_in_another_zone(spark, name):
    d = data_dir("sf0.01")
    job = JOBS[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = normalized([tuple(r) for r in job(spark, d).collect()])
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = normalized([tuple(r) for r in job(spark, d).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert in_utc == elsewhere
