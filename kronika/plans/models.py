"""Model jobs over the flights and houses tables.

The prepared flights are split once with a seeded draw and checkpointed to
the session's checkpoint folder, so both classifiers, the tuning and every
retried task see exactly the same rows on each side.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.operators import forecasts as FC
from kronika.operators import ml as M
from kronika.operators.io import union_csv_files
from kronika.sources import files
from kronika.sources.tables import read_table, run_folder


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def prepared_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.prepare_flight_labels(_flights(spark, tables_dir))


def split_flights(prepared: DataFrame, test_share: float = 0.1, seed: int = 42) -> DataFrame:
    """Prepared flights with their ``split``, written to the checkpoint
    folder so the draw is fixed, in parts that a task can fit a model to."""
    return M.deal_for_fit(M.mark_split(prepared, test_share, seed)).checkpoint(eager=True)


def _sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def prepare_flight_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_flights(spark, tables_dir)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.index_categories(prepared_flights(spark, tables_dir))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.one_hot_encode(M.index_categories(prepared_flights(spark, tables_dir)))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.assemble_features(prepared_flights(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared flight once, marked 'train' or 'test'. A single pass
    reads the draw once, so nothing is checkpointed here; the model jobs,
    which read both sides many times, checkpoint the split."""
    split = M.mark_split(prepared_flights(spark, tables_dir))
    return split.select(
        "year", "month", "day_of_month", "crs_dep_time", "unique_carrier", "origin", "dest",
        "arr_delay", "delay", "split",
    )


def delay_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _sides(split_flights(prepared_flights(spark, tables_dir)))
    return M.delay_logistic_regression(train, test)


def delay_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _sides(split_flights(prepared_flights(spark, tables_dir)))
    return M.delay_random_forest(train, test)


def tune_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _sides(split_flights(prepared_flights(spark, tables_dir)))
    points, metrics = M.tune_logistic_regression(train)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(r, e, m, i == best) for i, ((r, e), m) in enumerate(zip(points, metrics))]
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net_param double, accuracy double, best boolean"
    )


def forecast_flight_delays(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn delays from all years but the latest and forecast every flight of the
    latest one. The model is saved as a new ``model-*`` folder below ``out_dir``, and
    the forecast is made with it as read back. Without earlier flights to learn from
    there is no forecast."""
    flights = _flights(spark, tables_dir)
    latest = flights.agg(F.max("year")).first()[0]
    past = M.prepare_flight_labels(flights.where(F.col("year") < latest))
    if past.isEmpty():
        return flights.limit(0).select(*M.FLIGHT_PREDICTORS, "arr_delay", F.lit(None).cast("double").alias("probability"))
    folder = run_folder(spark, "model", parent=out_dir or run_folder(spark, "delay_forecasts"))
    FC.fit_forecaster(past).save(folder)
    return FC.forecast_delays(PipelineModel.load(folder), flights.where(F.col("year") == latest))


def flight_job(spark: SparkSession, csv_paths: list[str]) -> DataFrame:
    """The whole flight job: yearly CSV files (header, inferred types, NA as
    null) merged by position, prepared, split once and scored by both
    classifiers. Returns ``model, accuracy``."""
    flights = union_csv_files(spark, csv_paths, null_value="NA")
    train, test = _sides(split_flights(M.prepare_flight_labels(flights)))
    return M.compare_classifiers(train, test)


# ------------------------------------------------------------------- houses


def _houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "houses")


def split_houses(houses: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Houses with their ``split``, fixed by a checkpoint."""
    return M.mark_split(houses, test_share, seed).checkpoint(eager=True)


def price_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _sides(split_houses(_houses(spark, tables_dir)))
    return M.price_decision_tree(train, test)


def house_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The whole house job: the sales CSV (header, inferred types), a tree
    fitted on 80 percent, R-squared on the rest. Returns ``train_rows,
    test_rows, r2`` from one aggregation over the split and the scores."""
    split = split_houses(files.scan_csv_inferred(spark, csv_path))
    train, test = _sides(split)
    scored = M.price_decision_tree(train, test)
    sides = split.select("split", F.lit(None).cast("double").alias(M.HOUSE_LABEL),
                         F.lit(None).cast("double").alias("prediction"))
    both = sides.unionByName(
        scored.select(F.lit("scored").alias("split"), M.HOUSE_LABEL, "prediction")
    )
    agg = both.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        *M.r2_parts(),
    )
    return agg.select(
        F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
        M.r2_from_parts().alias("r2"),
    )


# ------------------------------------------ expected results in DuckDB SQL

PREPARED_FLIGHTS_CTE = """
prepared AS (
  SELECT year, month, day_of_month, day_of_week, crs_dep_time, crs_arr_time, unique_carrier,
    crs_elapsed_time, origin, dest, distance, arr_delay,
    CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS delay
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
    AND unique_carrier IS NOT NULL AND crs_elapsed_time IS NOT NULL AND origin IS NOT NULL
    AND dest IS NOT NULL AND distance IS NOT NULL AND arr_delay IS NOT NULL)
"""
PREPARE_FLIGHT_LABELS_SQL = "WITH " + PREPARED_FLIGHTS_CTE + "SELECT * FROM prepared"
INDEX_CATEGORIES_SQL = "WITH " + PREPARED_FLIGHTS_CTE + """
, c AS (SELECT 'unique_carrier' AS "column", unique_carrier AS value, count(*) AS n FROM prepared GROUP BY 2
        UNION ALL SELECT 'origin', origin, count(*) FROM prepared GROUP BY 2
        UNION ALL SELECT 'dest', dest, count(*) FROM prepared GROUP BY 2)
SELECT "column", value,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS index FROM c"""
