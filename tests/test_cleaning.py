"""Validation, normalization and deduplication on hand-made raw lines."""

import json

from pyspark.sql import functions as F

from kronika.operators import cleaning as C


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "seq long, line string")


def _record(**over):
    base = {"title": "A", "time": "2020-12-31T23:30:00-02:00", "content": "x", "images": 1, "disc": 0, "tags": []}
    base.update(over)
    return json.dumps(base, ensure_ascii=False)


def test_rejects_each_malformed_record(spark):
    # Malformed and cut-off records, made up for the test.
    bad = [
        _record(time="2020-12-31T23:30:00"),
        _record(time="2020-12-31T23:30:00.123Z"),
        _record(time="2020-12-31T23:30:00+15:00"),
        _record(title=5),
        _record(images=1.0),
        _record(images="1"),
        _record(images=True),
        _record(tags="a"),
        _record(tags=[1]),
        _record(tags=["a", None]),
        _record(time="2021-02-30T10:00:00Z"),
        _record(title=None),
        json.dumps({"title": "A", "time": "2020-12-31T23:30:00Z", "content": "x", "images": 1, "disc": 0}),
        '{"title": "A", "time": "2020-12-31T23:30:00Z", "content": "x", "images": 1, "disc"',
        "",
        "[1, 2]",
        "null",
    ]
    good = [_record(), _record(tags=["x", "y"]), _record(extra={"k": 1}, time="2020-01-01T00:00:00Z")]
    flags = {r.seq: r.valid for r in C.validate_article_records(_lines(spark, bad + good)).collect()}
    assert [flags[i] for i in range(len(bad))] == [False] * len(bad)
    assert [flags[len(bad) + i] for i in range(len(good))] == [True] * len(good)


def test_normalize_drops_offset_without_converting(spark):
    rows = C.normalize_articles(_lines(spark, [_record(title="ÁBC", tags=["Sport", "Sport"])])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.title == "ábc" and r.tags == ["sport", "sport"]
    assert r.time.isoformat() == "2020-12-31T23:30:00" and r.time.year == 2020


def test_invalid_rows_never_displace_valid_ones(spark):
    lines = [_record(title="A", images="1"), _record(title="A"), _record(title="a"), _record(title="B")]
    raw = _lines(spark, lines)
    clean = C.clean_article_records(raw).orderBy("seq").collect()
    assert [(r.seq, r.title) for r in clean] == [(1, "a"), (3, "b")]
    report = C.cleaning_report(raw).collect()[0]
    assert report.input_rows == 4 and report.raw_duplicates == 1
    assert report.valid_rows == 3 and report.output_rows == 2 and report.remaining_duplicates == 0
    assert abs(report.valid_share - 0.75) < 1e-12 and abs(report.invalid_share - 0.25) < 1e-12
    dups = C.duplicate_title_report(raw).collect()
    assert [(r.seq, r.title) for r in dups] == [(1, "A")]


def test_dedup_does_not_depend_on_partitioning(spark):
    lines = [_record(title=f"t{i % 7}", content=str(i)) for i in range(200)]
    raw = _lines(spark, lines)
    expected = {r.seq for r in C.clean_article_records(raw).collect()}
    shuffled = raw.repartition(13, F.rand(3))
    assert {r.seq for r in C.clean_article_records(shuffled).collect()} == expected == set(range(7))


def test_titles_differing_by_space_or_accent_form_stay_apart(spark):
    # Precomposed, trailing space, decomposed ring above (u + U+030A), upper case.
    lines = [_record(title="K\u016f\u0148"), _record(title="k\u016f\u0148 "), _record(title="ku\u030a\u0148"), _record(title="K\u016e\u0147")]
    clean = C.clean_article_records(_lines(spark, lines)).orderBy("seq").collect()
    assert [r.seq for r in clean] == [0, 1, 2]


def test_empty_input_report(spark):
    report = C.cleaning_report(_lines(spark, [])).collect()[0]
    assert report.input_rows == 0 and report.valid_share is None and report.invalid_share is None


def test_text_around_a_value_makes_a_line_invalid(spark):
    good = '{"title": "t", "time": "2021-01-01T00:00:00Z", "content": "c", "images": 0, "disc": 0, "tags": []}'
    lines = [good, " " + good + " ", good + " x", good + good, good + "}", good + ',"end of line"', good.replace("00Z", "00Z\\n")]
    rows = C.validate_article_records(spark.createDataFrame(list(enumerate(lines)), "seq long, line string")).collect()
    assert [r.valid for r in sorted(rows)] == [True, True, False, False, False, False, False]


def test_last_value_of_a_repeated_key_counts(spark):
    line = '{"x": 1, "x": 2, "title": 5, "title": "T", "time": "2021-01-01T00:00:00Z", "content": "c", "images": 0, "disc": 0, "tags": []}'
    frame = spark.createDataFrame([(1, line)], "seq long, line string")
    assert [(r.seq, r.title) for r in C.clean_article_records(frame).collect()] == [(1, "t")]
