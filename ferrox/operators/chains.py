"""Levels of rows that point to one another, such as comments that answer comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_levels(nodes: DataFrame, folder: str) -> DataFrame:
    """Per row of ``nodes`` (node, parent): node, root and level, 1 for a row without a parent
    and one more than its parent's for the others. ``node`` is unique and ``parent`` is null or
    a node. Rows in a circle, or below one, have a null root and level.

    Each turn looks twice as far up as the one before, so a chain of 300 takes nine turns.
    A turn reaches the root of at least one more row as long as any row has one; what is left
    when none is reached runs in circles. Turns are written below ``folder``.
    """
    spark = nodes.sparkSession
    is_root = F.col("parent").isNull()
    # ``level`` is that of a finished row, and for others the number of steps to ``parent``.
    state = nodes.select("node", "parent", F.when(is_root, F.col("node")).alias("root"), F.lit(1).cast("long").alias("level"))
    turn, left = 0, None
    while True:
        state.write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        before, left = left, state.where("parent is not null").count()
        if left in (0, before):
            level = F.when(F.col("parent").isNull(), F.col("level"))
            return state.select("node", "root", level.alias("level"))
        above = state.select(F.col("node").alias("parent"), F.col("parent").alias("_parent"), F.col("root").alias("_root"),
                             F.col("level").alias("_level"))
        moved = state.where("parent is not null").join(above, "parent").select(
            "node", F.col("_parent").alias("parent"), F.col("_root").alias("root"), (F.col("level") + F.col("_level")).alias("level"))
        state = state.where("parent is null").unionByName(moved)
        turn += 1
