"""Linear regression: applying coefficients, error metrics, and the fitted price pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrox.operators.features import ZScore, mean_imputer, string_indexer


def linear_prediction(weights: dict[str, float], intercept: float) -> Column:
    """``intercept + sum(w * x)`` over the named columns as doubles; null when any
    weighted column is null."""
    terms = [F.col(c).cast("double") * F.lit(float(w)) for c, w in weights.items()]
    return reduce(lambda a, t: a + t, terms, F.lit(float(intercept)))


def error_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse = sqrt(mean((y - p)^2)) and r2 = 1 - SSres / SStot, from one
    aggregate. rmse is null for no rows; r2 is null when the label is constant."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((y - p) * (y - p)).alias("mse"),
                     F.var_pop(y).alias("var_y"))
    return agg.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"))


def price_pipeline(numeric: list[str], categorical: list[str], label: str, max_iter: int = 10,
                   reg_param: float = 0.3, elastic_net: float = 0.8) -> Pipeline:
    """Index categories, z-score every feature, fill gaps with the training mean,
    assemble (numeric first, then category indices) and fit an elastic-net regression.

    Category indices are scaled as plain numbers; there is no one-hot step.
    """
    indexed = [c + "_index" for c in categorical]
    features = numeric + indexed
    normed = [c + "_norm" for c in features]
    return Pipeline(stages=[
        string_indexer(categorical),
        ZScore(inputCols=features, outputCols=normed),
        mean_imputer(normed),
        VectorAssembler(inputCols=normed, outputCol="features"),
        elastic_net_regression(label, max_iter, reg_param, elastic_net),
    ])


def elastic_net_regression(label: str, max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8,
                           features: str = "features") -> LinearRegression:
    """Linear regression with penalty ``reg_param`` and L1 share ``elastic_net``."""
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol="prediction",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net)


def fit_price_model(train: DataFrame, numeric: list[str], categorical: list[str], label: str,
                    **kwargs) -> PipelineModel:
    """Fit :func:`price_pipeline` on training rows. Categories are indexed once, and the rows
    are cached with their indices while the other stages fit."""
    train = train.withColumn(label, F.col(label).cast("double"))
    indexer, *rest = price_pipeline(numeric, categorical, label, **kwargs).getStages()
    indexed = indexer.fit(train)
    # The imputer fails, naming the column, when a feature has no value in training.
    cached = indexed.transform(train).select(*numeric, *(c + "_index" for c in categorical), label).persist()
    try:
        return PipelineModel([indexed, *Pipeline(stages=rest).fit(cached).stages])
    finally:
        cached.unpersist()


def candidate_errors(train: DataFrame, test: DataFrame, numeric: list[str], categorical: list[str], label: str,
                     candidates: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """RMSE and R² on ``test`` of models fitted on ``train``, one for each (penalty, L1 share).
    The steps before the regression are fitted once on ``train`` and shared."""
    train, test = (df.withColumn(label, F.col(label).cast("double")) for df in (train, test))
    indexer, *steps, _ = price_pipeline(numeric, categorical, label).getStages()
    indexed = indexer.fit(train)
    rows = indexed.transform(train).persist()
    prepared = None
    try:
        steps = Pipeline(stages=steps).fit(rows)
        prepared = steps.transform(rows).select("features", label).persist()
        scored = steps.transform(indexed.transform(test)).select("features", label)
        for i, (penalty, l1_share) in enumerate(candidates):
            model = elastic_net_regression(label, reg_param=penalty, elastic_net=l1_share).fit(prepared)
            scored = model.setPredictionCol(f"_p{i}").transform(scored)
        y = F.col(label)
        found = scored.agg(F.var_pop(y), *(F.avg((y - F.col(f"_p{i}")) ** 2) for i in range(len(candidates)))).first()
        return [(error ** 0.5, 1 - error / found[0] if found[0] else None) for error in found[1:]]
    finally:
        rows.unpersist()
        if prepared is not None:
            prepared.unpersist()
