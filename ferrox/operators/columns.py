"""Choosing columns by name or by position."""

from __future__ import annotations

from pyspark.sql import DataFrame


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns, in the given order; unknown names are an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such column(s): {', '.join(missing)}")
    return df.select(*names)


def slice_columns(df: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Keep columns by position, as a Python slice of the column list (so ``stop=-1``
    drops the last column)."""
    cols = df.columns[start:stop]
    if not cols:
        raise ValueError("the slice selects no columns")
    return df.select(*cols)
