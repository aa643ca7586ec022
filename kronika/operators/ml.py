"""Flight-delay classifiers and house-price regression with MLlib.

Features for flights are eleven predictors with the carrier, origin and
destination indexed by falling frequency (ties alphabetical), one-hot encoded
(an unseen value maps to all zeros) and assembled in a fixed order. Fitting
is MLlib's distributed training; metrics are DataFrame aggregates, so they
stay on the cluster until the one-row answer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLIGHT_PREDICTORS = [
    "year", "month", "day_of_month", "day_of_week", "crs_dep_time", "crs_arr_time",
    "unique_carrier", "crs_elapsed_time", "origin", "dest", "distance",
]
FLIGHT_CATEGORIES = ["unique_carrier", "origin", "dest"]
FLIGHT_LABEL = "delay"
HOUSE_FEATURES = ["house_age", "distance_to_mrt", "convenience_stores"]
HOUSE_LABEL = "price_per_unit_area"
# Rows of one partition that a model is fitted to.
FIT_ROWS = 100_000


# -------------------------------------------------------------- preparation


def drop_incomplete_rows(df: DataFrame, subset: list[str]) -> DataFrame:
    """Rows with a value in every column of ``subset``."""
    return df.na.drop(subset=subset)


def label_by_threshold(df: DataFrame, col: str, above: float = 0, out: str = FLIGHT_LABEL) -> DataFrame:
    """Adds ``out`` = 1 when ``col`` is strictly above ``above``, else 0."""
    return df.withColumn(out, F.when(F.col(col) > above, 1).otherwise(0))


def prepare_flight_labels(flights: DataFrame, above: int = 0) -> DataFrame:
    """Flights with every predictor and the arrival delay present, labelled
    ``delay`` = 1 when the arrival delay is above ``above``."""
    kept = drop_incomplete_rows(flights, FLIGHT_PREDICTORS + ["arr_delay"])
    return label_by_threshold(kept.select(*FLIGHT_PREDICTORS, "arr_delay"), "arr_delay", above)


def mark_split(df: DataFrame, test_share: float = 0.1, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' from a seeded uniform draw per row,
    independent of the row's values. Persist or checkpoint the result before
    using both sides, so both see the same draw."""
    return df.withColumn(
        "split", F.when(F.rand(seed) < 1.0 - test_share, F.lit("train")).otherwise(F.lit("test"))
    )


def deal_for_fit(df: DataFrame) -> DataFrame:
    """The rows in partitions of about ``FIT_ROWS``; fewer rows stay as they are.

    A flight takes some 80 bytes in a file, but a forest keeps a number for every
    feature of it, 1.5 KB with one-hot airports, and each task reads those of its
    partition again for every level of the trees."""
    parts = -(-df.count() // FIT_ROWS)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else df


# -------------------------------------------------------- category indexes


def index_categories(prepared: DataFrame, cols: list[str] = FLIGHT_CATEGORIES) -> DataFrame:
    """``column, value, index``: each column's distinct values ordered by
    frequency descending, then value; the index is the 0-based position.
    This is the order MLlib's StringIndexer uses."""
    # One scan: every row gives one (column, value) pair per column.
    pairs = prepared.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("index"))


def one_hot_encode(indexes: DataFrame) -> DataFrame:
    """``column, value, vector``: a 1.0 at the value's index in a vector as
    long as the column's number of values; one extra row per column with a
    null value stands for an unseen value, all zeros."""
    # The column's size comes from a window over the (small) index table, and
    # the unseen-value row rides along with index 0, so the flights behind the
    # indexes are read once.
    sized = indexes.withColumn(
        "size", F.count(F.lit(1)).over(Window.partitionBy("column")).cast("int")
    )
    entry = F.struct(F.col("value"), F.col("index"))
    unseen = F.struct(F.lit(None).cast("string").alias("value"), F.col("size").alias("index"))
    with_size = sized.select(
        "column", "size",
        F.explode(F.when(F.col("index") == 0, F.array(entry, unseen)).otherwise(F.array(entry))).alias("e"),
    ).select("column", "size", "e.value", "e.index")
    vector = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: F.when(i == F.col("index"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return with_size.select(
        "column", "value", F.when(F.col("size") > 0, vector).otherwise(F.array().cast("array<double>")).alias("vector")
    )


def flight_feature_stages(cols: list[str] = FLIGHT_CATEGORIES) -> list:
    """Indexers, encoder and assembler producing ``features``."""
    # One indexer for all columns counts their values in a single pass.
    indexer = StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols], handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], dropLast=True
    )
    ordered = [f"{c}_vec" if c in cols else c for c in FLIGHT_PREDICTORS]
    assembler = VectorAssembler(inputCols=ordered, outputCol="features")
    return [indexer, encoder, assembler]


def assemble_features(prepared: DataFrame) -> DataFrame:
    """One feature vector per prepared flight, as ``array<double>``; none without
    flights, from which no category could be learned."""
    if prepared.isEmpty():
        columns = ["unique_carrier", "origin", "dest", "crs_dep_time", FLIGHT_LABEL]
        return prepared.select(*columns, F.array().cast("array<double>").alias("features"))
    model = Pipeline(stages=flight_feature_stages()).fit(prepared)
    return model.transform(prepared).select(
        "unique_carrier", "origin", "dest", "crs_dep_time", FLIGHT_LABEL,
        vector_to_array("features").alias("features"),
    )


# ----------------------------------------------------------- classifiers


def fit_delay_model(train: DataFrame, classifier) -> PipelineModel:
    stages = flight_feature_stages() + [classifier.setFeaturesCol("features").setLabelCol(FLIGHT_LABEL)]
    return Pipeline(stages=stages).fit(train)


def delay_logistic_regression(train: DataFrame, test: DataFrame) -> DataFrame:
    """Default (unregularized) logistic regression; ``prediction, delay``."""
    model = fit_delay_model(train, LogisticRegression())
    return model.transform(test).select("prediction", FLIGHT_LABEL)


def delay_random_forest(train: DataFrame, test: DataFrame, seed: int = 42) -> DataFrame:
    """Default random forest; ``prediction, delay``."""
    model = fit_delay_model(train, RandomForestClassifier(seed=seed))
    return model.transform(test).select("prediction", FLIGHT_LABEL)


def classification_accuracy(scored: DataFrame, label: str = FLIGHT_LABEL) -> DataFrame:
    """Share of rows whose prediction equals the label; null without rows."""
    hit = (F.col("prediction").cast("double") == F.col(label).cast("double")).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"))


def compare_classifiers(train: DataFrame, test: DataFrame, seed: int = 42) -> DataFrame:
    """``model, accuracy`` for both classifiers on the same split. The feature
    stages are fitted once on the training rows and shared by both models."""
    features = Pipeline(stages=flight_feature_stages()).fit(train)
    train_x = features.transform(train).select("features", FLIGHT_LABEL)
    test_x = features.transform(test).select("features", FLIGHT_LABEL)

    def scored(classifier) -> DataFrame:
        model = classifier.setFeaturesCol("features").setLabelCol(FLIGHT_LABEL).fit(train_x)
        return model.transform(test_x).select("prediction", FLIGHT_LABEL)

    lr = classification_accuracy(scored(LogisticRegression()))
    rf = classification_accuracy(scored(RandomForestClassifier(seed=seed)))
    return lr.select(F.lit("logistic_regression").alias("model"), "accuracy").unionByName(
        rf.select(F.lit("random_forest").alias("model"), "accuracy")
    )


def tune_logistic_regression(
    train: DataFrame,
    reg_params: tuple[float, ...] = (0.1, 0.01),
    elastic_net_params: tuple[float, ...] = (0.0, 0.5, 1.0),
    folds: int = 3,
    seed: int = 42,
    parallelism: int = 6,
):
    """Cross-validated mean accuracy per grid point.

    The feature stages are fitted once on the training rows, as for the
    single fit; the folds then only refit the regression. Returns ``(grid,
    metrics)``: the grid points and their mean fold accuracies, one per
    point; a handful of numbers that MLlib already holds on the driver."""
    features = Pipeline(stages=flight_feature_stages()).fit(train)
    data = features.transform(train).select("features", FLIGHT_LABEL)
    lr = LogisticRegression(featuresCol="features", labelCol=FLIGHT_LABEL)
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, list(reg_params))
        .addGrid(lr.elasticNetParam, list(elastic_net_params))
        .build()
    )
    evaluator = MulticlassClassificationEvaluator(labelCol=FLIGHT_LABEL, metricName="accuracy")
    cv = CrossValidator(
        estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
        numFolds=folds, seed=seed, parallelism=parallelism,
    )
    model = cv.fit(data)
    points = [(float(p[lr.regParam]), float(p[lr.elasticNetParam])) for p in grid]
    return points, [float(m) for m in model.avgMetrics]


# -------------------------------------------------------------- regression


def price_decision_tree(train: DataFrame, test: DataFrame, seed: int = 42) -> DataFrame:
    """Default regression tree on age, transit distance and store count;
    ``no, prediction, price_per_unit_area`` for the test houses."""
    assembler = VectorAssembler(inputCols=HOUSE_FEATURES, outputCol="features")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=HOUSE_LABEL, seed=seed)
    model = Pipeline(stages=[assembler, tree]).fit(train)
    return model.transform(test).select("no", "prediction", HOUSE_LABEL)


def r2_parts(label: str = HOUSE_LABEL, prediction: str = "prediction") -> list:
    """Aggregates from which ``r2_from_parts`` computes R-squared; they
    ignore rows whose label is null, so they can run over a union."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return [
        F.count(y).alias("_n"),
        F.var_pop(y).alias("_var"),
        F.sum((y - p) * (y - p)).alias("_sres"),
    ]


def r2_from_parts():
    """1 - residual / total sum of squares; the total comes from the
    population variance, which Spark accumulates stably. Null when the total
    is 0 or there are no rows."""
    total = F.col("_var") * F.col("_n")
    return F.when((F.col("_n") > 0) & (total != 0), F.lit(1.0) - F.col("_sres") / total)


def regression_r2(scored: DataFrame, label: str = HOUSE_LABEL) -> DataFrame:
    """Coefficient of determination of ``prediction`` against ``label``."""
    return scored.agg(*r2_parts(label)).select(r2_from_parts().alias("r2"))
