"""Keeping one copy of rows that were delivered or stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_copy(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` of a table whose rows sharing a key are identical copies.

    Only ``key`` and ``columns`` (all columns by default) are kept, and whole rows are
    de-duplicated. Because copies are identical this keeps exactly one row per key,
    and unlike ``dropDuplicates(key)`` (which takes ``first`` of every other column
    and so needs a sort-based aggregate for text columns) it runs as a hash aggregate
    with a map-side partial step and no sort.
    """
    cols = list(dict.fromkeys(list(key) + list(columns if columns is not None else df.columns)))
    return df.select(*cols).distinct()


def count_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` with all columns and the number of copies in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
