"""File merges and writers round-trip their rows."""

import os
import tempfile

from stored_data import data_dir

from kronika.operators import io as IO
from kronika.plans import files as FP
from kronika.plans import text


def test_union_by_position_under_the_first_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    a, b = os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")
    with open(a, "w") as fh:
        fh.write("year,carrier,delay\n2006,AA,5\n2006,AA,5\n")
    with open(b, "w") as fh:
        fh.write("Year,UniqueCarrier,ArrDelay\n2007,BB,NA\n")
    rows = IO.union_csv_files(spark, [a, b], null_value="NA").collect()
    assert IO.union_csv_files(spark, [a, b], null_value="NA").columns == ["year", "carrier", "delay"]
    assert sorted(tuple(r) for r in rows) == [(2006, "AA", 5), (2006, "AA", 5), (2007, "BB", None)]
    merged = FP.union_flight_files(spark, [a, b], out_dir=os.path.join(folder, "merged"))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in rows)


def test_partial_counts_only_from_txt_files(spark):
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    os.makedirs(os.path.join(folder, "w1"))
    with open(os.path.join(folder, "w1", "part-0.txt"), "w") as fh:
        fh.write("a 3\nč 1\n")
    with open(os.path.join(folder, "part-1.txt"), "w") as fh:
        fh.write("a 2\nb 4\n")
    with open(os.path.join(folder, "notes.log"), "w") as fh:
        fh.write("a 100\n")
    merged = [(r.letter, r.n) for r in FP.merge_partial_counts(spark, folder).collect()]
    assert merged == [("a", 5), ("b", 4), ("č", 1)]
    assert FP.counts_grand_total(spark, folder).collect()[0].total == 10


def test_word_count_lines_round_trip(spark):
    d = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="words-", dir="/tmp")
    written = text.write_word_counts(spark, d, out_dir=out, max_lines_per_file=500)
    expected = {f"({r.word},{r.n})" for r in text.word_count(spark, d).collect()}
    got = [r.line for r in written.collect()]
    assert len(got) == len(expected) and set(got) == expected
    parts = [f for _, _, fs in os.walk(out) for f in fs if f.startswith("part-")]
    assert len(parts) >= len(expected) // 500


def test_count_lines_in_both_formats(spark):
    from kronika.operators import text as X

    counts = spark.createDataFrame([("a,b", 2), ("č", 1)], "word string, n long")
    assert sorted(r.line for r in X.counts_as_lines(counts).collect()) == ["(a,b,2)", "(č,1)"]
    assert sorted(r.line for r in X.counts_as_lines(counts, fmt="space").collect()) == ["a,b 2", "č 1"]


def test_file_readers_and_writers_round_trip(spark):
    from kronika.sources import files

    folder = tempfile.mkdtemp(prefix="rt-", dir="/tmp")
    rows = [(1, "kůň, \"quoted\"", None), (2, " padded ", 2.5)]
    df = spark.createDataFrame(rows, "id long, text string, x double")
    files.sink_jsonl(df, os.path.join(folder, "j"))
    back = files.scan_jsonl(spark, os.path.join(folder, "j"), "id long, text string, x double")
    assert sorted(tuple(r) for r in back.collect()) == rows
    files.sink_csv(df, os.path.join(folder, "c"), null_value="NA")
    back = files.scan_csv_inferred(spark, os.path.join(folder, "c"), null_value="NA")
    assert sorted(tuple(r) for r in back.collect()) == rows
    with open(os.path.join(folder, "movies.txt"), "w", encoding="utf-8") as fh:
        fh.write("1|Toy Story (1995)\n2|Kůň (2001)\n")
    movies = files.scan_delimited(spark, os.path.join(folder, "movies.txt"), "movie_id long, name string", sep="|")
    assert [tuple(r) for r in movies.orderBy("movie_id").collect()] == [(1, "Toy Story (1995)"), (2, "Kůň (2001)")]
    lines = files.scan_text_lines(spark, os.path.join(folder, "movies.txt"))
    assert lines.count() == 2


def test_command_line_writes_a_job_result(spark):
    from kronika.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "hist")
    main(["tables.rating_histogram", data_dir("sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_command_line_rejects_unknown_jobs():
    import pytest

    from kronika.__main__ import main

    with pytest.raises(SystemExit):
        main(["nowhere.job", "/tmp"])
    with pytest.raises(SystemExit):
        main(["news.no_such_job", "/tmp"])


def test_partial_counts_may_have_quotes_in_keys(spark, tmp_path):
    (tmp_path / "a.txt").write_text('"ahoj" 3\nahoj 1\n"uvozovky 5\n')
    merged = {r.key: r.n for r in IO.merge_partial_counts(spark, str(tmp_path)).collect()}
    assert merged == {'"ahoj"': 3, "ahoj": 1, '"uvozovky': 5}
