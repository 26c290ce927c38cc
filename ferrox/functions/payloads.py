"""Column expressions for message payload text: decoding, delimited lines and JSON.

Everything here is a built-in Spark expression, so the same code runs on batch and
streaming input and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrox.functions import records

# A field of a delimited measurement line: a decimal number with an optional exponent and
# spaces around it. NaN and Infinity do not match. A number matches in one way only, so a line
# that fails in its last field is not tried again with the same digits grouped otherwise.
DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def utf8_text(value: Column) -> Column:
    """Binary payload as text; invalid UTF-8 byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def strip_line_ends(text: Column) -> Column:
    """Remove every trailing ``\\n`` and ``\\r`` character."""
    return F.rtrim(text, F.lit("\r\n"))


def strip_one_newline(text: Column) -> Column:
    """Remove one trailing ``\\n`` or ``\\r\\n``."""
    return F.regexp_replace(text, r"\r?\n\z", "")


def strip_one_lf(text: Column) -> Column:
    """Remove one trailing ``\\n`` only."""
    return F.regexp_replace(text, r"\n\z", "")


def split_fields(text: Column, sep: str = ",") -> Column:
    """All fields of a delimited line, keeping empty ones (limit -1)."""
    return F.split(text, _regex_literal(sep), -1)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in s)


def is_decimal(text: Column, width: int = 1, sep: str = ",") -> Column:
    """True when ``text`` is ``width`` finite decimal numbers, spaces around them allowed."""
    line = "^" + _regex_literal(sep).join([DECIMAL_PATTERN] * width) + r"\z"
    infinities = F.array(F.lit(float("inf")), F.lit(float("-inf")))
    return text.rlike(line) & ~F.arrays_overlap(split_fields(text, sep).try_cast("array<double>"), infinities)


def delimited_numbers(text: Column, width: int, sep: str = ",") -> tuple[Column, Column, Column]:
    """Parse a delimited line of ``width`` numbers.

    Returns ``(field_count_ok, numbers_ok, values)``: whether the line has exactly
    ``width`` fields, whether these are all finite decimal numbers, and the array of doubles
    (null unless both hold). The line is checked and converted as a whole: field by field, the
    generated code grows beyond the 8,000 bytes up to which the JVM compiles a method.
    """
    fields = split_fields(text, sep)
    count_ok = F.coalesce(F.size(fields) == F.lit(width), F.lit(False))
    numbers_ok = F.coalesce(count_ok & is_decimal(text, width, sep), F.lit(False))
    return count_ok, numbers_ok, F.when(numbers_ok, fields.try_cast("array<double>"))


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip text of a double, in plain notation (``1.0E7`` -> ``10000000.0``).

    NaN is ``NaN`` and infinities ``Infinity`` / ``-Infinity``; null stays null.
    """
    s = x.cast("double").cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, parts, 1)
    frac_raw = F.regexp_extract(s, parts, 3)
    frac = F.when(frac_raw == F.lit("0"), F.lit("")).otherwise(frac_raw)
    digits = F.concat(F.regexp_extract(s, parts, 2), frac)
    exp = F.regexp_extract(s, parts, 4).cast("int")
    n = F.length(digits)
    # Positive exponent: the point moves right past exp digits, padding with zeros.
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - n, F.lit(0))))
    int_part = F.substring(padded, F.lit(1), exp + 1)
    frac_part = F.when(n > exp + 1, F.substring(digits, exp + 2, n)).otherwise(F.lit("0"))
    positive = F.concat(int_part, F.lit("."), frac_part)
    # Negative exponent: zeros after the point, then all digits.
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))
    return F.when(s.contains("E"), plain).otherwise(s)


def json_array_of(cols: list[Column]) -> Column:
    """A JSON array of the given numbers; null, NaN and infinities are written null."""
    finite = [F.when(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < F.lit(float("inf"))),
                     c.cast("double")) for c in cols]
    return F.to_json(F.array(*finite))


def json_points(text: Column) -> tuple[Column, Column]:
    """(x, y) from a JSON array of exactly two numbers or nulls; both null otherwise."""
    arr = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    ok = F.coalesce(F.size(arr) == F.lit(2), F.lit(False))
    elems = [F.get(arr, i) for i in (0, 1)]
    # an element must be JSON null or a number (not a string, boolean or container)
    numeric = [e.isNull() | F.is_variant_null(e) | records.is_json_number(e) for e in elems]
    ok = ok & numeric[0] & numeric[1]
    return tuple(F.when(ok, F.try_variant_get(e, "$", "double")) for e in elems)


def json_string_literal(text: Column) -> Column:
    """The JSON string literal of ``text``: quoted, with quotes, backslashes and control
    characters escaped."""
    return F.to_json(text.cast("variant"))


def json_string_content(text: Column) -> Column:
    """The content of ``text`` when it is exactly one JSON string literal, else null."""
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    is_literal = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    return F.when(is_literal & (F.size(decoded) == 1), F.get(decoded, 0))


def decode_text_payload(text: Column) -> Column:
    """A JSON string literal gives its content; any other text is taken as it is."""
    return F.coalesce(json_string_content(text), text)
