"""House-listing jobs: profiling, feature preparation and the sale-price model.

Column roles follow the listing schema: the label is ``sale_price``; ``id`` and
``sale_condition`` are not features; three numeric-looking columns (frontage, garage
year, miscellaneous value) and every text column are categories; the other FLOAT
columns are numeric features.

Run as a script to fit the price model from a headed listings CSV::

    python -m ferrox.plans.houses listings.csv model_dir
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.operators import features, regression
from ferrox.operators.dedup import one_copy
from ferrox.operators.nearest import nearest_by_value
from ferrox.session import run_dir
from ferrox.sources.files import csv_scan_typed

LABEL = "sale_price"
KEY = "id"
NOT_FEATURES = ("id", "sale_condition", "sale_price")
# Numeric columns that hold codes or sparse quantities and are indexed as categories.
NUMERIC_CATEGORIES = ("lot_frontage", "garage_yr_blt", "misc_val")
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42
FOLDS = 3
CANDIDATES = [(penalty, share) for penalty in (0.3, 3000.0, 30000.0) for share in (0.0, 0.8)]  # tried in tuning


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")]


def numeric_features(df: DataFrame) -> list[str]:
    """FLOAT columns that are numeric features, in table order."""
    return [c for c in float_columns(df) if c not in NUMERIC_CATEGORIES and c not in NOT_FEATURES]


def categorical_features(df: DataFrame) -> list[str]:
    """Text columns and numeric codes that are indexed as categories, in table order."""
    out = []
    for f in df.schema.fields:
        if f.name in NOT_FEATURES:
            continue
        if f.dataType.typeName() == "string" or f.name in NUMERIC_CATEGORIES:
            out.append(f.name)
    return out


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "house_sales")


# Profiles and statistics -------------------------------------------------------------


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of every FLOAT column."""
    df = listings(spark, tables_dir)
    return features.describe_columns(df, float_columns(df))


def zscore_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each numeric feature over all rows, as the
    z-score estimator learns them (nulls and NaN skipped)."""
    df = listings(spark, tables_dir)
    stats = features.column_stats(df, numeric_features(df))
    return stats.select("column", "mean", F.col("stddev").alias("std"))


def zscore_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's numeric features standardized by the statistics over all rows."""
    df = listings(spark, tables_dir)
    cols = numeric_features(df)
    model = features.ZScore(inputCols=cols, outputCols=[c + "_norm" for c in cols]).fit(df)
    return model.transform(df).select(KEY, *[c + "_norm" for c in cols])


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features as doubles with null and NaN replaced by the column mean."""
    df = listings(spark, tables_dir)
    cols = numeric_features(df)
    return features.impute_mean(df, cols).select(KEY, *cols)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequency-ranked index of every category label of every categorical column."""
    df = listings(spark, tables_dir)
    return features.category_index_table(df, categorical_features(df))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's feature array: numeric features as stored, then category indices."""
    df = listings(spark, tables_dir)
    numeric, categorical = numeric_features(df), categorical_features(df)
    indexed = features.string_indexer(categorical).fit(df).transform(df)
    parts = [F.col(c).cast("double") for c in numeric] + [F.col(c + "_index") for c in categorical]
    return indexed.select(KEY, F.array(*parts).alias("features"))


def house_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type, nulls, distinct values, text variants that differ only by case
    or surrounding spaces, and the number of repeated whole rows in the table."""
    df = listings(spark, tables_dir)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = df.columns
    def as_text(c: str):
        # Numbers compare as values: adding 0.0 turns -0.0 into 0.0 before the text is taken.
        if types[c] in ("float", "double"):
            return (F.col(c) + F.lit(0.0).cast(types[c])).cast("string")
        return F.col(c).cast("string")

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in cols
    ])).alias("p")).select("p.column", "p.value")
    values = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_column = values.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        F.count_distinct(F.lower(F.trim("value"))).alias("_normalized"))
    # Rows of one listing are copies of each other, so the key alone tells repeated rows.
    copies = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    repeated = copies.agg(F.sum(F.col("_n") - 1)).first()[0] or 0
    type_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return per_column.select(
        "column", type_of[F.col("column")].alias("type"), F.col("nulls").cast("bigint").alias("nulls"),
        "distinct",
        F.when(type_of[F.col("column")] == "string", F.col("distinct") - F.col("_normalized"))
        .otherwise(F.lit(0)).cast("bigint").alias("variants"),
        F.lit(repeated).cast("bigint").alias("repeated_rows"))


# Splitting and the price model ---------------------------------------------------------


def split_part(key: Column, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> Column:
    """'train' or 'test' from a seeded hash of the key: the same on every run, for every
    copy of a key and under any division of the input."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("bigint")
    cut = int(round(weights[0] / sum(weights) * 10_000))
    return F.when(F.pmod(h, F.lit(10_000)) < cut, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled listings assigned to train or test, about 80/20 by id."""
    df = listings(spark, tables_dir).where(F.col(LABEL).isNotNull())
    return df.select(KEY, split_part(F.col(KEY), seed=seed).alias("part"))


def labelled_listings(df: DataFrame) -> DataFrame:
    """Listings with a sale price, one per id."""
    return one_copy(df.where(F.col(LABEL).isNotNull()), [KEY])


def fit_listings_model(df: DataFrame, seed: int = SPLIT_SEED):
    """Split labelled listings and fit the price pipeline on the training part.

    Returns ``(model, train, test)``.
    """
    labelled = labelled_listings(df).withColumn("_part", split_part(F.col(KEY), seed=seed))
    train = labelled.where(F.col("_part") == "train").drop("_part")
    test = labelled.where(F.col("_part") == "test").drop("_part")
    model = regression.fit_price_model(train, numeric_features(df), categorical_features(df), LABEL)
    return model, train, test


def evaluate_price_model(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """n_train, n_test, and RMSE and R² of the model over the test rows."""
    n_train = train.count()
    metrics = regression.error_metrics(model.transform(test), LABEL)
    return metrics.select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                          "rmse", "r2")


def house_price_regression_from(df: DataFrame, model_dir: str) -> DataFrame:
    """Fit on labelled listings, save the fitted pipeline to ``model_dir``, reload it and
    report held-out RMSE and R²."""
    model, train, test = fit_listings_model(df)
    model.write().save(model_dir)
    reloaded = PipelineModel.load(model_dir)
    return evaluate_price_model(reloaded, train, test)


def house_price_regression_csv(spark: SparkSession, csv_path: str, model_dir: str) -> DataFrame:
    """The price model fitted from a headed listings CSV (``NA`` is null)."""
    return house_price_regression_from(csv_scan_typed(spark, csv_path), model_dir)


def house_price_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the price model, load it back and predict every unsold listing;
    the predictions are written to ``<out_dir>/predictions``."""
    out_dir = out_dir or run_dir(spark, "house_price_scoring")
    df = listings(spark, tables_dir)
    model, _, _ = fit_listings_model(df)
    model.write().save(f"{out_dir}/model")
    reloaded = PipelineModel.load(f"{out_dir}/model")
    unsold = one_copy(df.where(F.col(LABEL).isNull()), [KEY])
    reloaded.transform(unsold).select(KEY, "prediction").write.parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def house_comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unsold listing the five sold houses of its neighborhood that are closest in
    living area, to check a predicted price against real sales."""
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None))
    df = one_copy(listings(spark, tables_dir), [KEY], ["neighborhood", "gr_liv_area", LABEL]).select(
        F.lower(F.trim("neighborhood")).alias("group"), KEY, number("gr_liv_area").alias("value"), number(LABEL).alias(LABEL))
    df = df.where("group is not null and value is not null")
    sold = df.where(F.col(LABEL).isNotNull())
    found = nearest_by_value(df.where(F.col(LABEL).isNull()).drop(LABEL), sold.drop(LABEL), run_dir(spark, "comparable-sales"))
    prices = sold.select(F.col(KEY).alias("comparable_id"), LABEL)
    return found.withColumnRenamed("target_id", "comparable_id").join(prices, "comparable_id").select(
        KEY, "rank", "comparable_id", F.col("difference").alias("area_difference"), LABEL)


def house_price_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose penalty and L1 share of the price model by three-fold cross-validation: one row
    per candidate with its mean error, and for the best one its error on the test listings.

    Every preparation step is fitted again without the fold that is measured, once for all
    candidates; all predictions on a fold are then measured in one pass."""
    df = listings(spark, tables_dir)
    columns = numeric_features(df), categorical_features(df), LABEL
    labelled = labelled_listings(df).withColumn("_part", split_part(F.col(KEY)))
    train, test = (labelled.where(F.col("_part") == part).drop("_part") for part in ("train", "test"))
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), KEY), F.lit(FOLDS))
    errors = [regression.candidate_errors(train.where(fold != i), train.where(fold == i), *columns, CANDIDATES)
              for i in range(FOLDS)]
    means = [sum(rmse for rmse, _ in found) / FOLDS for found in zip(*errors)]
    best = min(range(len(CANDIDATES)), key=lambda i: (means[i], CANDIDATES[i]))
    (test_rmse, test_r2), = regression.candidate_errors(train, test, *columns, [CANDIDATES[best]])
    rows = [(penalty, share, mean, i == best, *((test_rmse, test_r2) if i == best else (None, None)))
            for i, ((penalty, share), mean) in enumerate(zip(CANDIDATES, means))]
    return spark.createDataFrame(rows, "penalty double, l1_share double, cv_rmse double, best boolean, "
                                       "test_rmse double, test_r2 double")


def house_price_outliers(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Every sold house's price beside the prediction of a model that never saw its sale, to find
    mispriced sales and wrong records. The model of each fold, its preparation included, is
    fitted on the other folds."""
    df = listings(spark, tables_dir)
    folder = run_dir(spark, "house-outliers")
    labelled_listings(df.where(~F.isnan(LABEL))).write.parquet(folder)  # every fold reads these rows
    sold = spark.read.parquet(folder)
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), KEY), F.lit(folds))
    price = F.col(LABEL).cast("double")
    parts = []
    for i in range(folds):
        model = regression.fit_price_model(sold.where(fold != i), numeric_features(df), categorical_features(df), LABEL)
        parts.append(model.transform(sold.where(fold == i)).select(
            KEY, price.alias(LABEL), "prediction", (price - F.col("prediction")).alias("gap")))
    return reduce(DataFrame.unionByName, parts)


# Applying and evaluating given coefficients ------------------------------------------------


def predict_with(df: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """id and the linear prediction of the given coefficients for every row."""
    return df.select(KEY, regression.linear_prediction(weights, intercept).alias("prediction"))


def scored_with(df: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """Labelled rows whose weighted columns are present, with the prediction added."""
    present = df.where(F.col(LABEL).isNotNull())
    for c in weights:
        present = present.where(F.col(c).isNotNull())
    return present.withColumn("prediction", regression.linear_prediction(weights, intercept))


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m ferrox.plans.houses LISTINGS_CSV MODEL_DIR", file=sys.stderr)
        return 2
    from ferrox.session import build_session

    spark = build_session(app_name="house-price-regression")
    result = house_price_regression_csv(spark, argv[0], argv[1]).first()
    print(f"train rows {result['n_train']}, test rows {result['n_test']}")
    print(f"RMSE {result['rmse']}")
    print(f"R-squared {result['r2']}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

def _schema_columns() -> list[tuple[str, str]]:
    from ferrox.sources.files import HOUSE_SALES_DDL

    return [tuple(part.strip().split(" ", 1)) for part in HOUSE_SALES_DDL.split(",")]


_COLUMNS = _schema_columns()
_FLOATS = [c for c, t in _COLUMNS if t == "FLOAT"]
_NUMERIC = [c for c in _FLOATS if c not in NUMERIC_CATEGORIES and c not in NOT_FEATURES]
_CATEGORIES = [c for c, t in _COLUMNS if c not in NOT_FEATURES and (t == "STRING" or c in NUMERIC_CATEGORIES)]


def _value_sql(c: str) -> str:
    return f"CASE WHEN CAST(CAST({c} AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END"


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({_value_sql(c)}) AS count, avg({_value_sql(c)}) AS mean, "
    f"stddev_samp({_value_sql(c)}) AS stddev, min({_value_sql(c)}) AS min, max({_value_sql(c)}) AS max "
    f"FROM house_sales" for c in _FLOATS)

ZSCORE_FIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg({_value_sql(c)}) AS mean, stddev_samp({_value_sql(c)}) AS std "
    f"FROM house_sales" for c in _NUMERIC)

_STATS = "WITH st AS (SELECT " + ", ".join(
    f"avg({_value_sql(c)}) AS m_{c}, stddev_samp({_value_sql(c)}) AS s_{c}" for c in _NUMERIC) + " FROM house_sales)"

ZSCORE_APPLY_SQL = _STATS + "\nSELECT id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 "
    f"ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}_norm" for c in _NUMERIC) + "\nFROM house_sales, st"

IMPUTE_MEAN_SQL = ("WITH st AS (SELECT " + ", ".join(f"avg({_value_sql(c)}) AS m_{c}" for c in _NUMERIC)
                   + " FROM house_sales)\nSELECT id, "
                   + ", ".join(f"coalesce({_value_sql(c)}, m_{c}) AS {c}" for c in _NUMERIC)
                   + "\nFROM house_sales, st")

_PAIRS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS label FROM house_sales" for c in _CATEGORIES)
INDEX_CATEGORIES_SQL = f"""WITH p AS ({_PAIRS}),
c AS (SELECT "column", label, count(*) AS freq FROM p GROUP BY ALL
      UNION ALL SELECT DISTINCT "column", NULL, 0 FROM p),
t AS (SELECT "column", label, sum(freq)::BIGINT AS freq FROM c GROUP BY ALL)
SELECT "column", label, freq,
       CAST(CASE WHEN label IS NULL THEN count(label) OVER (PARTITION BY "column")
                 ELSE row_number() OVER (PARTITION BY "column" ORDER BY label IS NULL, freq DESC, label) - 1
            END AS INTEGER) AS idx
FROM t"""

TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 8000
                THEN 'train' ELSE 'test' END AS part
FROM house_sales WHERE sale_price IS NOT NULL"""


def project_columns(spark: SparkSession, tables_dir: str, names=("id", "sale_price")) -> DataFrame:
    """Keep named listing columns, such as the key and the label."""
    from ferrox.operators.columns import project_columns as keep

    return keep(listings(spark, tables_dir), list(names))


def elastic_net_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the price pipeline on the training listings and report the fitted regression:
    one row per assembled feature with its weight, then the intercept."""
    df = listings(spark, tables_dir)
    model, _, _ = fit_listings_model(df)
    features = model.stages[-2].getInputCols()
    lr = model.stages[-1]
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(features, lr.coefficients.toArray()))]
    rows.append((len(rows), "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, weight double")


PROJECT_COLUMNS_SQL = "SELECT id, sale_price FROM house_sales"

HOUSE_COMPARABLE_SALES_SQL = """
WITH h AS (SELECT DISTINCT id, lower(trim(neighborhood)) AS n, CAST(gr_liv_area AS DOUBLE) AS area,
                  CAST(sale_price AS DOUBLE) AS price FROM house_sales),
k AS (SELECT id, n, area, CASE WHEN CAST(price AS VARCHAR) <> 'nan' THEN price END AS price
      FROM h WHERE n IS NOT NULL AND CAST(area AS VARCHAR) <> 'nan'),
r AS (SELECT u.id, s.id AS comparable_id, abs(u.area - s.area) AS area_difference, s.price AS sale_price,
             CAST(row_number() OVER (PARTITION BY u.id ORDER BY abs(u.area - s.area), s.id) AS INTEGER) AS rank
      FROM k u JOIN k s ON u.n = s.n AND u.price IS NULL AND s.price IS NOT NULL)
SELECT id, rank, comparable_id, area_difference, sale_price FROM r WHERE rank <= 5"""
