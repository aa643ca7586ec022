"""Ratings, purchases, weather lines and graph degrees on small inputs."""

from decimal import Decimal

from kronika.operators import tabular as TB


def test_money_is_exact_to_the_cent(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.10), (1, 2, 0.20), (2, 3, None), (3, 4, -5.0), (3, 5, 2.675), (3, 5, 2.675)],
        "customer_id long, item_id long, amount float",
    )
    got = {r.customer_id: r.total_spent for r in TB.total_spent_by_customer(df).collect()}
    # 2.675 stored in 32 bits is 2.67499995..., so it rounds to 2.67.
    assert got == {1: Decimal("0.30"), 2: None, 3: Decimal("0.34")}


def test_weather_parsing_and_minimum(spark):
    # Station lines with padded, truncated and malformed fields, made up for the test.
    lines = [
        "S1,20000101,TMIN,-50,,,E,",
        "S1,20000102, TMIN ,-70,,,E,",
        "S1,20000103,tmin,-99,,,E,",
        "S1,20000230,TMIN_ADJ,-10,,,E,",
        "S2,20000101,TMIN, 5,,,E,",
        "S2,20000101,TMIN,,,,E,",
        "S2,20000101",
        "",
        "S3,20000101,TMIN,-9999",
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    parsed = TB.parse_weather_readings(df).collect()
    assert len(parsed) == 7
    by_elem = {(r.station, r.element): r for r in parsed}
    assert by_elem[("S1", "TMIN_ADJ")].date is None and by_elem[("S1", "TMIN")].date.isoformat() == "2000-01-01"
    assert [r.value for r in parsed if r.station == "S2"] == [None, None]
    mins = {r.station: r.celsius for r in TB.min_temperature_by_station(TB.parse_weather_readings(df)).collect()}
    assert set(mins) == {"S1", "S3"}
    assert abs(mins["S1"] - (-7.0)) < 1e-9 and abs(mins["S3"] - (-999.9)) < 1e-9


def test_degrees_and_extremes(spark):
    lines = ["1 2 3", "1 1 ", "2 3  4", "  ", "3", "9 1"]
    graph = spark.createDataFrame([(l,) for l in lines], "line string")
    names = spark.createDataFrame([(1, "ONE"), (2, "TWO"), (3, "THREE")], "node_id long, name string")
    degrees = {r.node_id: r.connections for r in TB.node_degrees(graph).collect()}
    assert degrees == {1: 3, 2: 3, 3: 0, 9: 1}
    most = TB.most_connected_node(TB.node_degrees(graph), names).collect()
    assert [(r.node_id, r.connections) for r in most] == [(1, 3)]
    least = TB.least_connected_nodes(TB.node_degrees(graph), names).collect()
    assert least == []  # node 9 has the smallest positive degree but no name


def test_hyped_movies_cut_before_ratio(spark):
    ratings = [(u, 1, 5) for u in range(3)] + [(u, 1, 1) for u in range(3)]
    ratings += [(u, 2, 5) for u in range(2)] + [(0, 3, 5), (0, 4, None)]
    df = spark.createDataFrame(ratings, "user_id long, movie_id long, rating int")
    movies = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z")], "movie_id long, name string")
    rows = TB.most_hyped_movies(df, movies, k=2).collect()
    assert [(r.rank, r.name, r.count_5) for r in rows] == [(1, "Y", 2), (2, "X", 3)]
    hist = {r.rating: r.n for r in TB.rating_histogram(df).collect()}
    assert hist == {5: 6, 1: 3}
    per_movie = {r.movie_id: r.count_all for r in TB.ratings_per_movie(df).collect()}
    assert per_movie[4] == 1


def test_positional_fields_type_without_failing(spark):
    lines = spark.createDataFrame([("a|1|x",), ("b|two",), ("",)], "line string")
    rows = TB.parse_positional_fields(
        lines, {"key": (0, "string"), "n": (1, "int"), "tail": (2, "string")}, sep="|", min_fields=2
    ).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "x"), ("b", None, None)]


def test_weather_dates_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("S1,20000101,TMIN,-50",)], "line string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert TB.parse_weather_readings(df).collect()[0].date.isoformat() == "2000-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_top_words_drop_emptied_labels_but_keep_ranks(spark):
    from kronika.operators import text as X

    lines = spark.createDataFrame([("Kůň kůň, KŮŇ žžž",), ("žžž abc covid-19",)], "value string")
    rows = [tuple(r) for r in X.top_words(lines, k=3).orderBy("rank").collect()]
    # kůň 3, žžž 2, then abc / covid / 19 with 1 each: 19 sorts first.
    assert rows == [(1, "k", 3), (3, "19", 1)]
    counts = {r.word: r.n for r in X.word_count(lines).collect()}
    assert counts["Kůň"] == 1 and counts["kůň,"] == 1 and counts["KŮŇ"] == 1 and counts["covid-19"] == 1
    letters = {r.letter: r.n for r in X.initial_letter_counts(lines).collect()}
    assert letters == {"k": 3, "a": 1, "c": 1}
