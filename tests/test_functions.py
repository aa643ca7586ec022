"""Column expressions against plain Python definitions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kronika.functions import records as R
from kronika.functions import text as T

# Text drawn from the characters that matter to the tokenizers: letters with
# and without accents, digits, punctuation and many kinds of whitespace.
ALPHABET = list("aAbčŘžý19_-,.") + [" ", "\t", "\n", "\xa0", " ", "　", "\x1c", "\x85", "​"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_whitespace_tokens_match_str_split(spark, values):
    got = _column(spark, values, T.whitespace_tokens)
    assert got == [v.split() for v in values]
    counts = _column(spark, values, T.whitespace_token_count)
    assert counts == [len(v.split()) for v in values]
    chars = _column(spark, values, T.whitespace_token_chars)
    assert chars == [sum(len(w) for w in v.split()) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_word_tokens_match_python_word_runs(spark, values):
    got = _column(spark, values, T.word_tokens)
    assert got == [re.findall(r"\w+", v.lower()) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_initials_match_python(spark, values):
    got = _column(spark, values, lambda c: T.initials(c, T.ASCII_LETTERS))
    expected = [[w[0] for w in v.lower().split() if w[0] in T.ASCII_LETTERS] for v in values]
    assert got == expected


def test_space_tokens_keep_empty_pieces(spark):
    got = _column(spark, [" a  b ", "", "a\xa0b"], T.space_tokens)
    assert got == [["", "a", "", "b", ""], [""], ["a\xa0b"]]
    assert _column(spark, [" a  b ", "a\xa0b"], T.whitespace_token_count) == [2, 2]


def test_clean_tokens_delete_other_characters(spark):
    got = _column(spark, ["Kůň covid-19  ĎÁBEL\tx"], T.clean_tokens)
    assert got == [["ků", "covid19", "ábel", "x"]]
    spaced = _column(spark, ["a  b"], T.clean_space_tokens)
    assert spaced == [["a", "", "b"]]


def test_ascii_only_and_literal_count(spark):
    assert _column(spark, ["kůň", "žžž", "abc"], T.ascii_only) == ["k", "", "abc"]
    got = _column(spark, ["covid-19 covid-19covid-19", "covid-1", "a.b a.b"], lambda c: T.literal_count(c, "covid-19"))
    assert got == [3, 0, 0]
    dots = _column(spark, ["a.b axb a.b"], lambda c: T.literal_count(c, "a.b"))
    assert dots == [2]


def test_first_integer(spark):
    got = _column(spark, ["(1 234 příspěvků)", "bez", "x12y3"], T.first_integer)
    assert got == [1, None, 12]


def test_article_time_validation(spark):
    cases = {
        "2020-12-31T23:30:00-02:00": True,
        "2020-12-31T23:30:00Z": True,
        "2020-12-31T23:30:00+14:00": True,
        "2020-12-31T23:30:00+15:00": False,
        "2020-12-31T23:30:00": False,
        "2020-12-31T23:30:00.5Z": False,
        "2021-02-30T10:00:00Z": False,
        "2020-02-29T10:00:00Z": True,
        "2020-13-01T10:00:00Z": False,
    }
    got = _column(spark, list(cases), R.is_article_time)
    assert got == list(cases.values())


def test_wall_clock_keeps_local_time(spark):
    got = _column(spark, ["2020-12-31T23:30:00-02:00", "2021-02-30T10:00:00Z", "bad"], R.wall_clock)
    assert [None if g is None else g.isoformat() for g in got] == ["2020-12-31T23:30:00", None, None]


def test_feed_instant(spark):
    got = _column(
        spark,
        ["2025-03-03T05:43:48", "2025-03-03T05:43:48+01:00", "2025-03-03T05:43:48.5", "2025-03-03 05:43:48"],
        R.feed_instant,
    )
    assert got[0] is not None and got[0].strftime("%H:%M:%S") == "05:43:48"
    assert got[1] is None and got[2] is None
    assert got[3] == got[0]


def test_match_count_and_topic_flag(spark):
    counts = _column(spark, ["aXbXXc", ""], lambda c: T.match_count(c, "X+"))
    assert counts == [2, 0]
    flags = _column(spark, ["nový koronavirus", "Korona", "kovid-19"], lambda c: T.topic_flag(c, ["korona", "kovid"]))
    assert flags == [1, 0, 1]
