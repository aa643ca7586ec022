"""Changes between flights and forecasts of their delays."""

from pyspark.sql import functions as F

from stored_data import data_dir

from kronika.operators import connections, forecasts
from kronika.operators import ml as M
from kronika.plans import models

FLIGHT = "year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, origin string, dest string, dep_delay int, arr_delay int"


def test_connections_by_hand(spark):
    flights = [
        (2008, 2, 28, 2200, 30, "A", "H", 0, 0),  # arrives at 0:30 on the 29th
        (2008, 2, 29, 100, 200, "H", "B", 0, 0),  # 30 minutes later: kept
        (2008, 2, 29, 330, 400, "H", "B", -1, 0),  # 180 minutes later: kept
        (2008, 2, 29, 331, 400, "H", "B", 0, 0),  # 181: no connection
        (2008, 2, 29, 59, 200, "H", "B", 0, 0),  # 29: no connection
        (2008, 2, 29, 200, 300, "H", "A", 0, 0),  # back to where the first came from
        (2008, 2, 29, 100, 200, "H", "C", -1, 0),  # leaves a minute early: missed
        (2008, 2, 29, 100, 200, "H", "C", None, None),  # cancelled: missed
        (2008, 2, 29, 100, 200, "H", "C", None, None),  # a repeated row is another flight
        (2008, 2, 30, 100, 200, "H", "C", 0, 0),  # no such day
    ]
    (row,) = connections.missed_connections(spark.createDataFrame(flights, FLIGHT)).collect()
    assert tuple(row) == ("H", 5, 3, 0.6)
    assert connections.missed_connections(spark.createDataFrame([], FLIGHT)).collect() == []


def test_a_busy_minute_is_one_row_in_the_join(spark):
    """40,000 flights in and out within two minutes are 1.6 billion connections."""
    flight = lambda n, *values: spark.range(n).select(*(F.lit(v).alias(c.split()[0]) for v, c in zip(values, FLIGHT.split(", "))))
    flights = flight(40_000, 2008, 1, 1, 800, 900, "A", "H", 0, 5).unionByName(flight(40_000, 2008, 1, 1, 935, 1100, "H", "B", 0, 0))
    (row,) = connections.missed_connections(flights).collect()
    assert tuple(row) == ("H", 1_600_000_000, 0, 0.0)


def test_forecast_beats_the_average_and_covers_every_flight(spark, tmp_path):
    flights = models._flights(spark, data_dir("sf0.1"))
    forecast = models.forecast_flight_delays(spark, data_dir("sf0.1"), out_dir=str(tmp_path))
    latest = flights.agg(F.max("year")).first()[0]
    columns = [*M.FLIGHT_PREDICTORS, "arr_delay"]
    expected = flights.where(F.col("year") == latest).select(columns)
    assert forecast.select(columns).exceptAll(expected).isEmpty() and expected.exceptAll(forecast.select(columns)).isEmpty()
    assert forecast.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    share = M.prepare_flight_labels(flights.where(F.col("year") < latest)).agg(F.avg("delay")).first()[0]
    late = (F.col("arr_delay") > 0).cast("int")
    error = lambda p: F.avg((p - late) ** 2)
    model, average = forecast.where("arr_delay IS NOT NULL").agg(error(F.col("probability")), error(F.lit(share))).first()
    assert model < 0.9 * average
    assert len(list(tmp_path.glob("model-*"))) == 1


def test_unknown_carriers_and_missing_numbers_get_a_forecast(spark):
    past = models.prepared_flights(spark, data_dir("sf0.001"))
    model = forecasts.fit_forecaster(past)
    odd = past.limit(3).withColumns({"unique_carrier": F.lit("??"), "origin": F.lit(None).cast("string"), "crs_elapsed_time": F.lit(None).cast("int")})
    rows = forecasts.forecast_delays(model, odd.unionByName(odd)).collect()
    assert len(rows) == 6 and all(0 <= r.probability <= 1 for r in rows)
    assert len({r.probability for r in rows}) == len({tuple(r)[:-2] for r in rows})


def test_no_earlier_year_gives_no_forecast(spark, tmp_path):
    flights = models._flights(spark, data_dir("sf0.001")).where("year = 2007")
    flights.write.parquet(str(tmp_path / "flights.parquet"))
    assert models.forecast_flight_delays(spark, str(tmp_path)).collect() == []
