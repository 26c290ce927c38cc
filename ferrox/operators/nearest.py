"""The rows nearest to others in one value, found by place in a sorted order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrox.operators.sequences import BLOCK_SIZE, with_positions


def nearest_by_value(queries: DataFrame, targets: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """For each row of ``queries`` (group, id, value) the ``k`` rows of ``targets`` (the same
    columns) of its group with the nearest value: id, rank from 1, target_id and difference.
    Ties go to the lower target_id. Ids are unique, and groups and values are not null.

    No group is joined to itself: all rows are put in order, each query learns how many
    targets stand before it, and only the targets at the places around it are looked up.
    """
    # Of targets with the same value only the k lowest ids can be among the nearest.
    of_value = Window.partitionBy("group", "value").orderBy("id")
    targets = targets.withColumn("_n", F.row_number().over(of_value)).where(F.col("_n") <= k).drop("_n")
    rows = with_positions(targets.withColumn("is_target", F.lit(1)).unionByName(queries.withColumn("is_target", F.lit(0))),
                          ["group"], ["value", "is_target", "id"], folder)
    rows = rows.withColumn("block", F.floor(F.col("position") / BLOCK_SIZE))
    blocks = rows.groupBy("group", "block").agg(F.sum("is_target").alias("_n"))
    earlier = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("group", "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("group", "block").orderBy("position")
    placed = rows.withColumn("_within", F.sum("is_target").over(inside) - F.col("is_target")).join(
        blocks, ["group", "block"]).withColumn("place", F.col("_before") + F.col("_within"))
    # k places above, and below as many and the rest of a value's targets, whose lowest ids come first.
    around = placed.where("is_target = 0").select(
        "group", "id", "value", F.explode(F.sequence(F.col("place") - (2 * k - 1), F.col("place") + k - 1)).alias("place"))
    found = around.join(placed.where("is_target = 1").select(
        "group", "place", F.col("id").alias("target_id"), F.col("value").alias("_value")), ["group", "place"])
    difference = F.abs(F.col("value") - F.col("_value"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("difference", "target_id"))
    return found.select("id", "target_id", difference.alias("difference")).withColumn("rank", rank).where(
        F.col("rank") <= k).select("id", "rank", "target_id", "difference")
