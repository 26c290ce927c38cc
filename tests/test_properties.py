"""Property checks on generated values: number text and JSON string literals."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferrox.functions import payloads


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=False), min_size=1, max_size=40))
def test_plain_decimal_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r.s for r in df.select(payloads.plain_decimal(F.col("x")).alias("s")).collect()]
    for v, s in zip(values, out):
        assert "E" not in s
        assert (math.isnan(v) and s == "NaN") or float(s) == v


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_json_string_literals_decode_to_the_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r.v for r in df.select(payloads.json_string_literal(F.col("t")).alias("v")).collect()]
    decoded = [r.d for r in df.select(
        payloads.decode_text_payload(payloads.json_string_literal(F.col("t"))).alias("d")).collect()]
    for t, v, d in zip(texts, out, decoded):
        assert json.loads(v) == t and d == t
        assert not any(ord(ch) < 32 for ch in v)
