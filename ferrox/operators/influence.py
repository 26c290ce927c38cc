"""Influence in a weighted graph: who is named by many, and by those who count themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRAPOLATED = (6, 12)  # turns after which the rest of the way is guessed


def influence(nodes: DataFrame, links: DataFrame, folder: str, damping: float = 0.85,
              tolerance: float = 1e-5) -> DataFrame:
    """(node, influence) for each row of ``nodes`` (node, unique); the values sum to 1.

    A node passes the share ``damping`` of its influence on to the targets of its ``links``
    (source, target, weight) by weight. All else, and what nodes without links have, is spread
    evenly. An even spread only scales the result, so it is left to the final division.

    Turns end when no value changes by more than ``tolerance`` of itself. Groups without links
    between them come close at the same slow pace each turn, so twice the changes still to come
    are guessed from the last two. Each turn is written below ``folder``.
    """
    spark = nodes.sparkSession
    given = links.groupBy("source").agg(F.sum("weight").alias("given"))
    links.join(given, "source").select("source", "target", (F.col("weight") / F.col("given")).alias("share")).write.parquet(
        f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    state = nodes.select("node", F.lit(1.0).alias("value"), F.lit(1.0).alias("change"))
    turn = 0
    while True:
        state.write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        total, change = state.agg(F.sum("value"), F.max(F.abs("change") / F.col("value"))).first()
        if total is None or change <= tolerance:
            return state.select("node", (F.col("value") / F.lit(total)).alias("influence"))
        turn += 1
        received = links.join(state.select(F.col("node").alias("source"), "value"), "source").groupBy(
            F.col("target").alias("node")).agg(F.sum(F.col("value") * F.col("share")).alias("received"))
        value = 1 + damping * F.coalesce("received", F.lit(0.0))
        state = state.join(received, "node", "left").select(
            "node", value.alias("value"), (value - F.col("value")).alias("change"), F.col("change").alias("earlier"))
        if turn in EXTRAPOLATED:
            pace = F.least(F.greatest(F.try_divide("change", "earlier"), F.lit(0.0)), F.lit(damping))
            ahead = F.coalesce(F.col("change") * pace / (1 - pace), F.lit(0.0))
            state = state.withColumn("value", F.greatest(F.col("value") + ahead, F.lit(1.0)))
        state = state.drop("earlier")
