"""Totals per key that a stream works out in every micro-batch and writes to its sink.

File sinks take appended rows only, which rules out Spark's own streaming aggregates here.
So tasks add up their rows as Arrow tables, and a key's sums then meet in one task. The
sink's commit log makes a retried micro-batch replace what it had written. Running totals
are the sums of what the batches wrote, so they outlast restarts, and nobody counts the
input again.

``how`` names the measures, whole numbers all, and how to combine each: "sum" or "max".
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions for tasks travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD_ROWS = 1 << 18  # rows that a task holds before it adds them up


def _add_up(keys: list[str], how: dict[str, str], numbered: bool) -> Callable:
    """One row for each key of a task, however many rows come in."""

    def add_up(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        def combined(held):
            # Totals may be null to Arrow where the rows that follow may not; this joins both.
            table = pa.concat_tables([pa.Table.from_batches([b]) for b in held], promote_options="default")
            table = table.group_by(keys, use_threads=False).aggregate(list(how.items()))
            return table.select([*keys, *(f"{m}_{f}" for m, f in how.items())]).rename_columns([*keys, *how])

        held, n, limit = [], 0, HELD_ROWS
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n > limit:
                held = combined(held).to_batches()
                n = sum(map(len, held))
                limit = max(HELD_ROWS, 2 * n)
        if n:
            table = combined(held)
            if numbered:
                batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId") or 0)
                table = table.append_column("batch_id", pa.array([batch_id] * len(table), pa.int64()))
            yield from table.to_batches()

    return add_up


def batch_totals(rows: DataFrame, keys: list[str], how: dict[str, str]) -> DataFrame:
    """Totals within each micro-batch: one row for each batch_id and key (text columns)."""
    schema = ", ".join([*(f"{k} string" for k in keys), *(f"{m} long" for m in how)])
    sums = rows.select(*keys, *how).mapInArrow(_add_up(keys, how, False), schema)
    return sums.repartition(*keys).mapInArrow(_add_up(keys, how, True), f"{schema}, batch_id long")


def totals_so_far(written: DataFrame, keys: list[str], how: dict[str, str]) -> DataFrame:
    """Each key's totals over all micro-batches whose totals have been written."""
    return written.groupBy(*keys).agg(*(getattr(F, f)(m).alias(m) for m, f in how.items()))
