"""Feature preparation: column statistics, category indices, z-scores, imputation.

Every fit reads its input once, however many columns it covers: statistics for all
columns are one aggregate, and category counts for all columns are one unpivot and
one aggregate with a map-side partial step. Only model-sized results (a mean and a
deviation per column, the labels of a category) reach the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Imputer, StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _value(c: str) -> Column:
    """Column as a double with NaN turned into null, so statistics skip both."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: count of non-null non-NaN values, mean, sample standard
    deviation (null below two values), min and max, computed in a single pass."""
    aggs = []
    for i, c in enumerate(cols):
        v = _value(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("stddev"),
                              F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max of each column."""
    return column_stats(df, cols)


# Z-scores --------------------------------------------------------------------------


class _ZScoreParams(HasInputCols, HasOutputCols):
    pass


class ZScore(Estimator, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each input column's mean and sample standard deviation, skipping nulls
    and NaN, in one aggregate over all columns.

    Works on nullable scalar columns (unlike ``StandardScaler``, which needs an
    assembled vector), so it can run before imputation.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCols=None, outputCols=None):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZScoreModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.avg(_value(c)).alias(f"m{i}"), F.stddev_samp(_value(c)).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [_nan_if_none(row[f"m{i}"]) for i in range(len(cols))]
        stds = [_nan_if_none(row[f"s{i}"]) for i in range(len(cols))]
        model = ZScoreModel(inputCols=cols, outputCols=self._output_cols(), means=means, stds=stds)
        return model

    def _output_cols(self) -> list[str]:
        if self.isDefined(self.outputCols) and self.getOutputCols():
            return self.getOutputCols()
        return [f"{c}_norm" for c in self.getInputCols()]


def _nan_if_none(v) -> float:
    return float("nan") if v is None else float(v)


class ZScoreModel(Model, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``(x - mean) / std`` per column. Null stays null; a non-null value gets 0.0
    when the training deviation is zero or undefined."""

    means = Param(Params._dummy(), "means", "training mean per input column", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training sample deviation per input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for c, out, mean, std in zip(self.getInputCols(), self.getOrDefault(self.outputCols),
                                     self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            x = F.col(c).cast("double")
            if std != std or std == 0.0:
                exprs[out] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[out] = (x - F.lit(mean)) / F.lit(std)
        return dataset.withColumns(exprs)

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)))


# Category indices ------------------------------------------------------------------


def category_text(c: str, dtype: str) -> Column:
    """A category value as text; numbers read as their shortest decimal text (65.0)."""
    return F.col(c) if dtype == "string" else F.col(c).cast("string")


def category_index_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """The frequency-ranked index of every label of every column, one pass.

    Output ``column, label, freq, idx``: idx 0 is the most frequent label, ties in
    label text order; one more row per column has a null label, the number of null
    rows and idx = number of labels (where unseen labels also go).
    """
    dtypes = dict(df.dtypes)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), category_text(c, dtypes[c]).alias("label")) for c in cols
    ])).alias("p")).select("p.column", "p.label")
    counts = pairs.groupBy("column", "label").agg(F.count(F.lit(1)).alias("freq"))
    # Every column gets its null row, also when it has no nulls.
    nulls = df.sparkSession.createDataFrame([(c,) for c in cols], "column string").select(
        "column", F.lit(None).cast("string").alias("label"))
    counts = counts.unionByName(nulls.withColumn("freq", F.lit(0).cast("bigint")))
    counts = counts.groupBy("column", "label").agg(F.sum("freq").alias("freq"))
    by_column = Window.partitionBy("column")
    ranked = Window.partitionBy("column").orderBy(F.col("label").isNull(), F.desc("freq"), F.asc("label"))
    labelled = F.count(F.col("label")).over(by_column)
    return counts.select(
        "column", "label", "freq",
        F.when(F.col("label").isNull(), labelled).otherwise(F.row_number().over(ranked) - 1).cast("int").alias("idx"))


def string_indexer(cols: list[str], suffix: str = "_index") -> StringIndexer:
    """One multi-column indexer: frequency order, ties by label, null and unseen last."""
    return StringIndexer(inputCols=cols, outputCols=[c + suffix for c in cols],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


# Imputation ------------------------------------------------------------------------


class AllNullColumnError(ValueError):
    """A column has no values to take a mean from."""


def check_has_values(df: DataFrame, cols: list[str]) -> None:
    """Fail, naming the columns, when any of ``cols`` has no non-null non-NaN value."""
    counts = df.agg(*[F.count(_value(c)).alias(c) for c in cols]).first()
    empty = [c for c in cols if counts[c] == 0]
    if empty:
        raise AllNullColumnError(f"no values to impute from in column(s): {', '.join(empty)}")


def mean_imputer(cols: list[str]) -> Imputer:
    """Replaces null and NaN in place with the column's training mean."""
    return Imputer(inputCols=cols, outputCols=cols, strategy="mean")


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast ``cols`` to double and fill nulls and NaN with each column's mean over ``df``."""
    as_double = df.withColumns({c: F.col(c).cast("double") for c in cols})
    check_has_values(as_double, cols)
    return mean_imputer(cols).fit(as_double).transform(as_double)
