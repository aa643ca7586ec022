"""Chances of delay for flights that have not been flown yet.

The forecaster is one MLlib pipeline, from flight columns to a probability, so it
can be saved, read back in another session and applied to any flight: carriers,
airports and days it has not met, and missing ones, count as none it knows, and
missing numbers as the average of past flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronika.operators.ml import FLIGHT_LABEL, FLIGHT_PREDICTORS

# The year is not used: all flights to forecast share one that no past flight has.
CATEGORIES = ["month", "day_of_week", "unique_carrier", "origin", "dest"]
NUMBERS = ["day_of_month", "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance"]


def fit_forecaster(past: DataFrame, regularization: float = 0.02) -> PipelineModel:
    """Learn from labelled flights. Regularization keeps airports with few flights
    near the average."""
    names = lambda columns, ending: [f"{c}_{ending}" for c in columns]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=names(CATEGORIES, "index"), handleInvalid="keep"),
        OneHotEncoder(inputCols=names(CATEGORIES, "index"), outputCols=names(CATEGORIES, "vector")),
        Imputer(inputCols=NUMBERS, outputCols=names(NUMBERS, "known")),
        VectorAssembler(inputCols=names(CATEGORIES, "vector") + names(NUMBERS, "known"), outputCol="features"),
        LogisticRegression(labelCol=FLIGHT_LABEL, regParam=regularization),
    ]
    return Pipeline(stages=stages).fit(past.select(*CATEGORIES, *NUMBERS, FLIGHT_LABEL))


def forecast_delays(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """The predictors and arrival delay of every flight, with the ``probability``
    that it arrives late."""
    scored = model.transform(flights.select(*FLIGHT_PREDICTORS, "arr_delay"))
    return scored.select(*FLIGHT_PREDICTORS, "arr_delay", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
