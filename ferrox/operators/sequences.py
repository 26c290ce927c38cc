"""Ordered operations over keys that may be very large.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task; for a
message log one topic partition can hold a large share of all rows. The helpers here
cut each key into blocks of the ordering value, work inside blocks, and repair the
first row of each block from a small per-block summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block at most (an integer order that is unique within its key).
BLOCK_SIZE = 1 << 16


def with_previous(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: ``value`` of the row with the next lower ``order`` within the same
    ``keys`` (null for the first). ``order`` must be an integer that is unique within
    ``keys``, such as a message offset.

    A row's block is ``floor(order / block_size)``, a function of the row alone, so the
    result does not depend on how the input is partitioned or ordered; a block holds at
    most ``block_size`` rows however large its key is.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    inside = Window.partitionBy(*keys, "_block").orderBy(order)
    local = (blocked.withColumn(out, F.lag(value).over(inside))
             .withColumn("_first", F.row_number().over(inside) == 1))
    # The last row of every non-empty block, one row per (key, block): a small table.
    tails = blocked.groupBy(*keys, "_block").agg(F.max_by(F.col(value), F.col(order)).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy("_block")
    carry = tails.select(*keys, "_block", F.lag("_tail").over(earlier).alias("_carry"))
    fixed = local.join(carry, [*keys, "_block"], "left")
    return fixed.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_block", "_first", "_carry")


def with_positions(df: DataFrame, keys: list[str], order: list[str], folder: str, position: str = "position",
                   size: str = "size") -> DataFrame:
    """Add ``position``, each row's gapless number from 0 within ``keys`` by ``order``
    (nulls first, ties in any order), and ``size``, the number of rows with these keys.

    Rows are range-partitioned on keys and order, so a key with many rows spans many
    tasks; positions come from the row counts of the parts before. The sorted rows are
    written to ``folder``, which fixes the order of ties. Without keys and order, rows are
    numbered where they are.
    """
    columns = [F.col(c) for c in (*keys, *order)]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *columns).sortWithinPartitions(*columns) if columns else df
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", 33))
    # One row for each key and part: a small table.
    runs = rows.groupBy(*keys, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    of_key = Window.partitionBy(*keys)
    before = of_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)), F.col("_part").alias("_run"),
                       (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(of_key).alias(size))
    same = F.col("_part") == F.col("_run")
    for i, k in enumerate(keys):
        same &= rows[k].eqNullSafe(F.col(f"_key{i}"))
    return rows.join(runs, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(position), size)


def _in_parts(df: DataFrame, keys: list[str], order: list[str], folder: str) -> DataFrame:
    """The rows sorted by keys and order over all tasks, as written to ``folder``: ``_row``
    rises with their order and ``_part`` is the task that holds them."""
    columns = [F.col(c) for c in (*keys, *order)]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *columns).sortWithinPartitions(*columns).withColumn(
        "_row", F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", 33))


def _in_several_parts(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Of ``runs``, a row for each key and part, those of keys that go on in another part. There
    are at most two of each part, so they can be sent to all tasks."""
    return runs.withColumn("_parts", F.count("*").over(Window.partitionBy(*keys))).where("_parts > 1")


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], value: str, folder: str) -> DataFrame:
    """Add ``before`` and ``after``: the last ``value`` of the rows above and the first one of the
    rows below within ``keys`` (never null) by ``order`` (nulls first). Rows without a value are
    passed over.

    A key with many rows spans many tasks, each of which looks up what the parts above and
    below it hold. ``folder`` takes the sorted rows.
    """
    rows = _in_parts(df, keys, order, folder)

    def nearest(column: str, window) -> Column:
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    inside, of_key = Window.partitionBy("_part", *keys), Window.partitionBy(*keys)
    placed = rows.withColumn("before", nearest(value, inside.orderBy("_row"))).withColumn(
        "after", nearest(value, inside.orderBy(F.desc("_row"))))
    held = F.when(F.col(value).isNotNull(), F.col("_row"))
    runs = rows.groupBy("_part", *keys).agg(F.min_by(value, held).alias("_first"), F.max_by(value, held).alias("_last"))
    edges = _in_several_parts(runs, keys).select("_part", *keys, nearest("_last", of_key.orderBy("_part")).alias("_above"),
                                                 nearest("_first", of_key.orderBy(F.desc("_part"))).alias("_below"))
    return placed.join(F.broadcast(edges), ["_part", *keys], "left").select(
        *df.columns, F.coalesce("before", "_above").alias("before"), F.coalesce("after", "_below").alias("after"))


def with_running_totals(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, str], folder: str) -> DataFrame:
    """Add running totals: ``totals`` names for each new column the one that it sums, over the
    rows up to and including this one within ``keys`` (never null) by ``order``.

    A key with many rows spans many tasks; each adds the sums of the parts above it.
    ``folder`` takes the sorted rows.
    """
    rows = _in_parts(df, keys, order, folder)
    inside = Window.partitionBy("_part", *keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumns({name: F.sum(value).over(inside) for name, value in totals.items()})
    runs = rows.groupBy("_part", *keys).agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
    edges = _in_several_parts(runs, keys).select("_part", *keys, *(F.sum(f"_{n}").over(above).alias(f"_{n}") for n in totals))
    return placed.join(F.broadcast(edges), ["_part", *keys], "left").select(
        *df.columns, *((F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in totals))
