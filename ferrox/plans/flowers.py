"""Flower jobs: validate measurements, score species, route, publish and export.

The species model is a three-class linear model in the model table; routing sends
each predicted class to a topic and partition (see ``routing.SPECIES_ROUTES``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.functions import payloads
from ferrox.operators import logistic, routing, scoring, validation
from ferrox.operators.dedup import one_copy
from ferrox.session import run_dir
from ferrox.sources.topics import TopicTable, publish_partitioned

SPECIES_MODEL = "flower_species"
MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPECIES = ("Iris-setosa", "Iris-versicolor", "Iris-virginica")
RELAY_TOPIC = "virginicasetosa"


def species_model(spark: SparkSession, tables_dir: str, name: str = SPECIES_MODEL) -> scoring.LinearModel:
    return scoring.load_linear_model(tables.load(spark, tables_dir, "model_coefficients"), name)


def flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "flower_samples")


def labelled_flowers(df: DataFrame) -> DataFrame:
    """One copy per sample, with four finite measurements and a recognised class,
    whose canonical spelling is put in ``actual``."""
    return (one_copy(df, ["sample_id"])
              .where(validation.all_finite(MEASUREMENTS))
              .withColumn("actual", validation.canonical_label(F.col("class"), SPECIES))
              .where(F.col("actual").isNotNull()))


# Scoring and routing ---------------------------------------------------------------


def model_table_load(spark: SparkSession, tables_dir: str, name: str = SPECIES_MODEL) -> DataFrame:
    """The rows of one stored classifier, after checking its shape (fails otherwise)."""
    table = tables.load(spark, tables_dir, "model_coefficients")
    scoring.load_linear_model(table, name)
    return scoring.model_rows(table, name)


def classify_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flower with its class margins and predicted species (null when a
    measurement is missing or not finite)."""
    model = species_model(spark, tables_dir)
    scored = scoring.classify(flowers(spark, tables_dir), model)
    return scored.select("sample_id", "margins", "predicted")


def class_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scored flowers of each predicted class go to each topic and partition."""
    model = species_model(spark, tables_dir)
    scored = scoring.classify(flowers(spark, tables_dir), model).where(F.col("predicted").isNotNull())
    routed = routing.route_by_class(scored, "predicted", "sample_id")
    return routed.groupBy("predicted", "topic", "partition").agg(F.count(F.lit(1)).alias("n"))


def route_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route flowers by their recorded class (matched exactly); unmatched rows drop."""
    routed = routing.route_by_class(flowers(spark, tables_dir), "class", "sample_id")
    return routed.select("sample_id", "class", "topic", "partition")


def spread_partitions(spark: SparkSession, tables_dir: str, n: int = routing.SPREAD_PARTITIONS) -> DataFrame:
    """Spread the versicolor rows over ``n`` partitions by a hash of the sample id."""
    rows = flowers(spark, tables_dir).where(F.col("class") == F.lit("Iris-versicolor"))
    return rows.select("sample_id", routing.spread_partition(F.col("sample_id"), n).alias("partition"))


def tag_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class tag of every message from its topic and partition."""
    messages = tables.load(spark, tables_dir, "topic_messages")
    return routing.tag_by_origin(messages).select("topic", "partition", "offset", "tag")


def flower_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the species model against the recorded classes."""
    model = species_model(spark, tables_dir)
    scored = scoring.classify(labelled_flowers(flowers(spark, tables_dir)), model)
    return scored.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def flower_classify_and_route(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score, route and publish each flower's sepal values as a JSON array to its topic
    and partition, then read both topics back, decode the points and tag them.

    Rows that cannot be scored are set aside in ``<out_dir>/set_aside``.
    """
    out_dir = out_dir or run_dir(spark, "flower_classify_and_route")
    model = species_model(spark, tables_dir)
    scored = scoring.classify(flowers(spark, tables_dir), model)
    scored.where(F.col("predicted").isNull()).drop("margins").write.parquet(f"{out_dir}/set_aside")
    routed = routing.route_by_class(scored.where(F.col("predicted").isNotNull()), "predicted", "sample_id")
    messages = routed.select(
        "topic", "partition", F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.encode(payloads.json_array_of([F.col("sepal_length"), F.col("sepal_width")]), "UTF-8").alias("value"))
    topics = TopicTable(spark, f"{out_dir}/topics")
    publish_partitioned(topics, messages, order_by=None)
    read_back = topics.read(topics=sorted({r.topic for r in routing.SPECIES_ROUTES}))
    points = payloads.json_points(payloads.utf8_text(F.col("value")))
    return (routing.tag_by_origin(read_back)
            .select("topic", "partition", "tag", points[0].alias("x"), points[1].alias("y")))


# Validation ------------------------------------------------------------------------


def flower_input_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every flower row; passing rows go to ``<out_dir>/status=clean`` and failing
    rows with their reason to ``<out_dir>/status=quarantine``, written in one pass.
    Returns one row per input row: sample_id, reason, class_clean."""
    canonical = validation.canonical_label(F.col("class"), SPECIES)
    checks = validation.measurement_checks(MEASUREMENTS) + [("unknown_class", canonical.isNull())]
    flagged = (validation.flag_copies(flowers(spark, tables_dir), "sample_id", checks)
               .withColumn("class_clean", F.when(F.col("reason").isNull(), canonical))
               .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")))
    out_dir = out_dir or run_dir(spark, "flower_input_validation")
    flagged.write.partitionBy("status").parquet(out_dir)
    return spark.read.parquet(out_dir).select("sample_id", "reason", "class_clean")


# Exports ---------------------------------------------------------------------------


def features_to_json(spark: SparkSession, tables_dir: str, columns=("sepal_length", "sepal_width")) -> DataFrame:
    """Each flower's chosen measurements as a JSON array payload."""
    df = flowers(spark, tables_dir)
    return df.select("sample_id", payloads.json_array_of([F.col(c) for c in columns]).alias("value"))


def delimited_line(cols) -> Column:
    """Comma-joined plain decimals; a null is an empty field, so positions are kept."""
    return F.concat_ws(",", *[F.coalesce(payloads.plain_decimal(F.col(c)), F.lit("")) for c in cols])


def table_to_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flower's four measurements as one comma-joined line."""
    return flowers(spark, tables_dir).select("sample_id", delimited_line(MEASUREMENTS).alias("line"))


def flower_relay_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every flower's measurements, without the class, as a newline-ended
    delimited line to the relay's input topic. Returns sample_id, topic, value."""
    out_dir = out_dir or run_dir(spark, "flower_relay_feed")
    lines = flowers(spark, tables_dir).select(
        "sample_id", F.concat(delimited_line(MEASUREMENTS), F.lit("\n")).alias("line"))
    topics = TopicTable(spark, f"{out_dir}/topics")
    staged = lines.select(
        F.lit(RELAY_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("sample_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.encode(F.col("sample_id").cast("string"), "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"))
    written = publish_partitioned(topics, staged, order_by="offset")
    return written.select(F.expr("cast(cast(key as string) as bigint)").alias("sample_id"), "topic",
                          payloads.utf8_text(F.col("value")).alias("value"))


def flower_classifier_train(spark: SparkSession, tables_dir: str, model_table: str | None = None,
                            name: str = "flower_species_trained") -> DataFrame:
    """Fit a one-vs-rest L2 logistic species model (intercept penalized, C = 1) on
    labelled flowers, all three classes in the same passes, and append it to a model
    table; returns the stored rows."""
    train = labelled_flowers(flowers(spark, tables_dir))
    labels = [F.when(F.col("actual") == F.lit(s), F.lit(1.0)).otherwise(F.lit(-1.0)) for s in SPECIES]
    fitted = logistic.fit_l2_logistic(train, MEASUREMENTS, labels)
    model = scoring.LinearModel(name=name, labels=SPECIES, feature_names=tuple(MEASUREMENTS),
                                weights=tuple(tuple(w) for w, _ in fitted),
                                intercepts=tuple(b for _, b in fitted))
    model_table = model_table or scoring.copy_model_table(
        spark, tables.table_path(tables_dir, "model_coefficients"), run_dir(spark, 'flower_classifier_train'))
    stored = scoring.append_model(spark, model_table, model)
    return stored.select("model_name", "class_index", "label", "feature_names", "weights", "intercept")


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

_FINITE = " AND ".join(f"isfinite({c})" for c in MEASUREMENTS)
_CANONICAL = ("CASE lower(trim(class)) WHEN 'iris-setosa' THEN 'Iris-setosa' "
              "WHEN 'iris-versicolor' THEN 'Iris-versicolor' WHEN 'iris-virginica' THEN 'Iris-virginica' END")
_SPREAD = "CAST(('0x' || substr(md5('17:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 2 AS INTEGER)"
_ROUTE_TOPIC = ("CASE {label} WHEN 'Iris-virginica' THEN 'virginicasetosa' WHEN 'Iris-setosa' THEN 'virginicasetosa' "
                "WHEN 'Iris-versicolor' THEN 'versicolor' END")
_ROUTE_PARTITION = ("CASE {label} WHEN 'Iris-virginica' THEN 0 WHEN 'Iris-setosa' THEN 1 "
                    "WHEN 'Iris-versicolor' THEN " + _SPREAD + " END")


def _species_margins_sql(source: str) -> str:
    """CTEs f (scored rows with a row id) and s (one margin per row and class)."""
    weights = ", ".join(f"weights[list_position(feature_names, '{c}')] AS w{i}" for i, c in enumerate(MEASUREMENTS))
    margin = "m.intercept"
    for i, c in enumerate(MEASUREMENTS):
        margin = f"({margin} + f.{c} * m.w{i})"
    return f"""WITH m AS (SELECT class_index, label, intercept, {weights}
              FROM model_coefficients WHERE model_name = 'flower_species'),
f AS (SELECT row_number() OVER () AS rid, * FROM ({source})),
s AS (SELECT f.*, m.class_index, m.label,
             CASE WHEN {' AND '.join(f'isfinite(f.{c})' for c in MEASUREMENTS)} THEN {margin} END AS margin
      FROM f CROSS JOIN m)"""


CLASSIFY_BATCH_SQL = _species_margins_sql("SELECT * FROM flower_samples") + """
SELECT sample_id,
       CASE WHEN count(margin) > 0 THEN list(margin ORDER BY class_index) END AS margins,
       CASE WHEN count(margin) > 0 THEN first(label ORDER BY margin DESC, class_index) END AS predicted
FROM s GROUP BY rid, sample_id"""

CLASS_ROUTE_COUNTS_SQL = _species_margins_sql("SELECT * FROM flower_samples") + f"""
, p AS (SELECT rid, sample_id, first(label ORDER BY margin DESC, class_index) AS predicted
        FROM s WHERE margin IS NOT NULL GROUP BY rid, sample_id)
SELECT predicted, {_ROUTE_TOPIC.format(label='predicted')} AS topic,
       {_ROUTE_PARTITION.format(label='predicted', key='sample_id')} AS "partition", count(*) AS n
FROM p GROUP BY ALL"""

FLOWER_MODEL_ACCURACY_SQL = _species_margins_sql(
    f"SELECT *, {_CANONICAL} AS actual FROM (SELECT DISTINCT ON (sample_id) * FROM flower_samples) "
    f"WHERE {_FINITE} AND {_CANONICAL} IS NOT NULL") + """
, p AS (SELECT rid, actual, first(label ORDER BY margin DESC, class_index) AS predicted FROM s GROUP BY rid, actual)
SELECT actual, predicted, count(*) AS n FROM p GROUP BY ALL"""

ROUTE_BY_CLASS_SQL = f"""
SELECT sample_id, class, {_ROUTE_TOPIC.format(label='class')} AS topic,
       {_ROUTE_PARTITION.format(label='class', key='sample_id')} AS "partition"
FROM flower_samples WHERE class IN ('Iris-virginica', 'Iris-setosa', 'Iris-versicolor')"""

SPREAD_PARTITIONS_SQL = f"""
SELECT sample_id, {_SPREAD.format(key='sample_id')} AS "partition"
FROM flower_samples WHERE class = 'Iris-versicolor'"""

TAG_BY_ORIGIN_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN topic = 'virginicasetosa' AND "partition" = 0 THEN 'r'
            WHEN topic = 'virginicasetosa' AND "partition" = 1 THEN 'b'
            WHEN topic = 'versicolor' THEN 'g' END AS tag
FROM topic_messages"""

MODEL_TABLE_LOAD_SQL = """
SELECT class_index, label, feature_names, weights, intercept
FROM model_coefficients WHERE model_name = 'flower_species'"""

FLOWER_INPUT_VALIDATION_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY sample_id) AS copy FROM flower_samples),
r AS (SELECT sample_id, class,
        CASE WHEN copy > 1 THEN 'duplicate'
             WHEN {' OR '.join(f'{c} IS NULL' for c in MEASUREMENTS)} THEN 'missing_measurement'
             WHEN NOT ({_FINITE}) THEN 'not_finite'
             WHEN {' OR '.join(f'{c} <= 0' for c in MEASUREMENTS)} THEN 'not_positive'
             WHEN {_CANONICAL} IS NULL THEN 'unknown_class' END AS reason
      FROM f)
SELECT sample_id, reason, CASE WHEN reason IS NULL THEN {_CANONICAL} END AS class_clean FROM r"""

FEATURES_TO_JSON_SQL = """
SELECT sample_id, to_json([CASE WHEN isfinite(sepal_length) THEN sepal_length END,
                           CASE WHEN isfinite(sepal_width) THEN sepal_width END]) AS value
FROM flower_samples"""

_PLAIN = "coalesce(CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST({c} AS VARCHAR) END, '')"
TABLE_TO_DELIMITED_SQL = ("SELECT sample_id, concat_ws(',', "
                          + ", ".join(_PLAIN.format(c=c) for c in MEASUREMENTS) + ") AS line FROM flower_samples")

FLOWER_RELAY_FEED_SQL = ("SELECT sample_id, 'virginicasetosa' AS topic, concat_ws(',', "
                         + ", ".join(_PLAIN.format(c=c) for c in MEASUREMENTS)
                         + ") || chr(10) AS value FROM flower_samples")

FLOWER_CLASSIFY_AND_ROUTE_SQL = _species_margins_sql("SELECT * FROM flower_samples") + f"""
, p AS (SELECT rid, sample_id, sepal_length, sepal_width, first(label ORDER BY margin DESC, class_index) AS predicted
        FROM s WHERE margin IS NOT NULL GROUP BY rid, sample_id, sepal_length, sepal_width)
SELECT {_ROUTE_TOPIC.format(label='predicted')} AS topic,
       {_ROUTE_PARTITION.format(label='predicted', key='sample_id')} AS "partition",
       CASE predicted WHEN 'Iris-virginica' THEN 'r' WHEN 'Iris-setosa' THEN 'b' WHEN 'Iris-versicolor' THEN 'g' END
         AS tag,
       sepal_length AS x, sepal_width AS y
FROM p"""


def slice_features(spark: SparkSession, tables_dir: str, start: int = 1, stop: int = 5) -> DataFrame:
    """Keep flower fields by position: by default the four measurements after the id."""
    from ferrox.operators.columns import slice_columns

    return slice_columns(flowers(spark, tables_dir), start, stop)


SLICE_FEATURES_SQL = "SELECT sepal_length, sepal_width, petal_length, petal_width FROM flower_samples"
