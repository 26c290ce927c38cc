"""Batch forms of the flower relay steps: parsing, validating and labelling lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.functions import payloads
from ferrox.operators import scoring, validation
from ferrox.operators.dedup import one_copy
from ferrox.plans.topics import messages_table
from ferrox.session import run_dir
from ferrox.streaming import transforms

RELAY_IN_TOPIC = "virginicasetosa"


def relay_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages_table(spark, tables_dir).read(topics=[RELAY_IN_TOPIC])


def delimited_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relay input delivery parsed into four doubles, with a validity flag."""
    parsed = transforms.parse_measurements(relay_input(spark, tables_dir))
    return parsed.select("partition", "offset", F.col("reason").isNull().alias("valid"), "features")


def append_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay output payload of every valid delivery: the line, a space, the label."""
    model = scoring.load_linear_model(tables.load(spark, tables_dir, "model_coefficients"), "flower_species")
    scored = transforms.relay_scored(relay_input(spark, tables_dir), model, "versicolor")
    return scored.where(F.col("status") == "relayed").select(
        F.col("in_partition").alias("partition"), F.col("in_offset").alias("offset"),
        payloads.utf8_text(F.col("value")).alias("value"))


def relay_message_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why each distinct relay input message cannot be scored (null when it can);
    invalid messages are written to ``<out_dir>/rejects``."""
    distinct = one_copy(relay_input(spark, tables_dir), ["partition", "offset"], ["value"])
    checked = distinct.select("partition", "offset", validation.delimited_reason(F.col("value"), 4).alias("reason"),
                              "value")
    out_dir = out_dir or run_dir(spark, "relay_message_validation")
    checked.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(out_dir)
    return spark.read.parquet(out_dir).select("partition", "offset", "reason")


def relay_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input partition and reason: how many distinct relay messages cannot be scored,
    with their first and last offsets, an operations view of the reject table."""
    distinct = one_copy(relay_input(spark, tables_dir), ["partition", "offset"], ["value"])
    rejects = distinct.select("partition", "offset", validation.delimited_reason(F.col("value"), 4).alias("reason")) \
        .where(F.col("reason").isNotNull())
    return rejects.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
