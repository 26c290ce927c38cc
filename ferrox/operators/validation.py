"""Row checks that pass clean rows on and set bad ones aside with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrox.functions import payloads, records
from ferrox.operators import dedup, scoring
from ferrox.operators.scoring import is_finite


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition is true, else null."""
    out = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def canonical_label(value: Column, labels) -> Column:
    """The canonical spelling of ``value`` among ``labels``, compared after trimming and
    ignoring case; null when none matches."""
    key = F.lower(F.trim(value))
    out = None
    for label in labels:
        cond = key == F.lit(label.lower())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def all_finite(cols: list[str]) -> Column:
    """True when every named column is present and finite (one predicate)."""
    return scoring.all_finite([F.col(c) for c in cols])


# Extra copies of a key are re-created in chunks of this many rows.
COPY_CHUNK = 10_000


def flag_copies(df: DataFrame, key: str, checks: list[tuple[str, Column]],
                duplicate_reason: str = "duplicate") -> DataFrame:
    """Give every row a ``reason``: copies of a key after the first are ``duplicate``;
    the first copy gets the first failing check (or null). One row per input row.

    Rows sharing a key are identical copies, so they are counted per distinct row (a
    partial aggregate, which collapses a hot key map-side); the first copy keeps its
    check result and the others are re-created with the duplicate reason. They are
    re-created in chunks of ``COPY_CHUNK`` rows that are spread over tasks before being
    expanded, so a key with a huge number of copies builds no huge array and no single
    task writes them all. Nothing depends on row order, so any input partitioning gives
    the same result.
    """
    counted = dedup.count_copies(df, [key])
    firsts = counted.withColumn("reason", first_reason(checks)).drop("copies")
    extra = counted.where(F.col("copies") > 1).withColumn("_extra", F.col("copies") - 1)
    chunks = extra.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / F.lit(COPY_CHUNK)).cast("long"))))
    spread = chunks.repartition(F.col(key), F.col("_chunk"))
    size = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_extra") - F.col("_chunk") * F.lit(COPY_CHUNK))
    copies = (spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
              .withColumn("reason", F.lit(duplicate_reason))
              .drop("copies", "_extra", "_chunk", "_i"))
    return firsts.unionByName(copies)


def measurement_checks(cols: list[str]) -> list[tuple[str, Column]]:
    """Checks for positive physical measurements, in order: one is missing, one is NaN
    or infinite, one is zero or negative. Each is one expression over all columns."""
    xs = [F.col(c).cast("double") for c in cols]
    total = reduce(lambda a, b: a + b, xs)                      # null when any is null
    zeros = reduce(lambda a, b: a + b, [x * F.lit(0.0) for x in xs])  # NaN when any is not finite
    missing = total.isNull()
    not_finite = zeros.isNotNull() & (zeros != F.lit(0.0))
    smallest = xs[0] if len(xs) == 1 else F.least(*xs)
    not_positive = smallest <= F.lit(0.0)
    return [("missing_measurement", missing), ("not_finite", not_finite), ("not_positive", not_positive)]


def delimited_reason(value: Column, width: int) -> Column:
    """Why a delimited message of ``width`` numbers cannot be used: ``null_value``,
    ``field_count`` or ``not_number``; null when it is valid."""
    text = payloads.strip_line_ends(payloads.utf8_text(value))
    count_ok, numbers_ok, _ = payloads.delimited_numbers(text, width)
    return first_reason([("null_value", value.isNull()), ("field_count", ~count_ok),
                         ("not_number", ~numbers_ok)])


RECORD_FIELDS = ("happiness", "votes", "comments", "upvotes")


def record_form(value: Column, fields=RECORD_FIELDS) -> tuple[Column, Column, Column]:
    """Classify a JSON record payload.

    Returns ``(form, reason, numbers)``: form is ``object`` (all ``fields`` present,
    non-null and numeric, a number in quotes included), ``array`` (a JSON array of
    exactly ``len(fields)`` numbers) or ``reject``; reason says why a reject failed
    (``null_value``, ``not_json``, ``missing_field``, ``bad_shape``); numbers holds the
    field values as doubles for accepted rows.
    """
    text = payloads.utf8_text(value)
    v = records.parse_json(text)
    obj = records.is_object(v)
    arr = records.is_array(v)
    obj_values = [records.field_number(v, f"$.{f}") for f in fields]
    arr_values = records.array_numbers(v, len(fields))
    obj_numbers = F.array(*obj_values)
    arr_numbers = F.array(*arr_values)
    obj_ok = obj & reduce(lambda a, b: a & b, [x.isNotNull() for x in obj_values])
    arr_ok = arr & (F.size(F.try_variant_get(v, "$", "array<variant>")) == len(fields)) & reduce(
        lambda a, b: a & b, [x.isNotNull() for x in arr_values])
    form = (F.when(value.isNull(), F.lit("reject")).when(obj_ok, F.lit("object"))
            .when(arr_ok, F.lit("array")).otherwise(F.lit("reject")))
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(v.isNull(), F.lit("not_json"))
              .when(obj_ok | arr_ok, F.lit(None).cast("string"))
              .when(obj, F.lit("missing_field"))
              .otherwise(F.lit("bad_shape")))
    numbers = F.when(obj_ok, obj_numbers).when(arr_ok, arr_numbers)
    return form, reason, numbers
