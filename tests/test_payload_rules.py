"""Rules for payloads, months and stored models, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ferrox.functions import payloads
from ferrox.operators import scoring
from ferrox.operators.scoring import LinearModel, load_linear_model
from ferrox.plans import attrition, votes
from ferrox.session import run_dir
from ferrox.sources.files import text_scan_lines
from ferrox.streaming import transforms

FIELDS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def test_numbers_are_finite_and_end_with_the_field(spark):
    rows = spark.createDataFrame([(t,) for t in ("1,2", " 1e3 ,-.5", "1e999,2", "1\n,2", "1,2\r")], "t string")
    _, ok, _ = payloads.delimited_numbers(F.col("t"), 2)
    assert [r.ok for r in rows.select(ok.alias("ok")).collect()] == [True, True, False, False, False]


def test_lines_are_parsed_as_a_whole(spark):
    values = [b"5.1, +3.5 ,1e0,.2\r\n\n", b"1,2,3," + b"9" * 400, b"1,2,3,-1e999", b"1,2,3,4d", b"1,2,3,\t4", b"1,2,3,",
              b"1,2,3,4,5", b"1\n,2,3,4", b"", b"\xff,2,3,4", None]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    found = transforms.parse_measurements(lines).orderBy("i").collect()
    assert [r.features for r in found] == [[5.1, 3.5, 1.0, 0.2]] + [None] * 10
    assert [r.reason for r in found] == [None] + ["not_number"] * 5 + ["field_count", "not_number", "field_count",
                                                                      "not_number", "null_value"]
    assert found[0].payload == "5.1, +3.5 ,1e0,.2" and found[-1].payload is None


def test_the_jvm_compiles_the_relay(spark, tmp_path, capsys):
    # The JVM interprets methods of more than 8,000 bytes, which takes several times as long.
    model = LinearModel("m", ("a", "b", "c"), FIELDS, ((1.0, 2.0, 3.0, 4.0),) * 3, (0.0, 1.0, 2.0))
    spark.range(9).selectExpr("0 AS partition", "id AS offset", "CAST(concat(id, ',2,3,4') AS BINARY) AS value").write \
        .parquet(f"{tmp_path}/lines")
    scored = transforms.relay_scored(spark.read.parquet(f"{tmp_path}/lines"), model, "labelled")
    for status, column in (("relayed", "value"), ("rejected", "reason")):
        scored.where(F.col("status") == status).select("in_partition", "in_offset", "payload", column).explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert sizes and max(map(int, sizes)) < 8000


def test_features_are_found_by_name(spark):
    # Long petals are "b"; the second model stores the same weights in another order.
    weights = {"sepal_length": 0.0, "sepal_width": 0.0, "petal_length": 1.0, "petal_width": 0.0}
    lines = spark.createDataFrame([(b"9.0,9.0,1.0,9.0\n",), (b"1.0,1.0,5.0,1.0\n",)], "value binary")
    for names in (FIELDS, FIELDS[::-1]):
        model = LinearModel("m", ("a", "b"), names, ((0.0,) * 4, tuple(weights[n] for n in names)), (3.0, 0.0))
        scored = transforms.score_features(transforms.parse_measurements(lines), model, FIELDS)
        assert [r.label for r in scored.collect()] == ["a", "b"]


def test_a_model_may_have_many_classes(spark):
    rows = spark.range(10_001).select(
        F.lit("wide").alias("model_name"), F.col("id").cast("int").alias("class_index"),
        F.concat(F.lit("c"), "id").alias("label"), F.array(F.lit("x")).alias("feature_names"),
        F.array(F.lit(1.0)).alias("weights"), F.lit(0.0).alias("intercept"))
    assert load_linear_model(rows, "wide").n_classes == 10_001


def test_tenure_counts_calendar_years(spark, tmp_path):
    start = dt.datetime(2021, 3, 1, 8)
    ends = [dt.datetime(2022, 3, 1, 8), dt.datetime(2022, 2, 28, 8), dt.datetime(2024, 3, 1, 9)]
    rows = [("c", start, end, 0) for end in ends]
    spark.createDataFrame(rows, "company_code string, joined_at timestamp, last_seen_at timestamp, attrition int") \
        .write.parquet(f"{tmp_path}/employees.parquet")
    found = attrition.attrition_by_tenure(spark, str(tmp_path)).collect()
    assert sorted(r.tenure_years for r in found) == [0, 1, 3]


def test_trend_needs_the_month_before(spark, tmp_path):
    rows = [(i, i, "c", dt.datetime(2026, m, 5), dt.datetime(2026, m, 5), h) for i, (m, h) in
            enumerate([(1, 1), (2, 3), (4, 2)])]
    spark.createDataFrame(rows, "vote_id long, employee_id long, company_code string, voted_at timestamp, "
                                "received_at timestamp, happiness int").write.parquet(f"{tmp_path}/happiness_votes.parquet")
    found = votes.company_engagement_trend(spark, str(tmp_path)).orderBy("month").collect()
    assert [r.change for r in found] == [None, 2.0, None]


def test_lines_survive_a_change_of_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        lines = text_scan_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
        assert lines.where(F.concat(F.lit("line "), F.col("line_no") - 1) == F.col("line")).count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_training_again_keeps_both_models(spark):
    table = run_dir(spark, "models")
    for weight in (1.0, 2.0, 3.0):
        model = scoring.LinearModel("m", ("a", "b"), ("x",), ((0.0,), (weight,)), (0.0, 0.0))
        stored = scoring.append_model(spark, table, model)
    assert {r.model_name for r in stored.collect()} == {"m-3"}
    models = spark.read.parquet(table)
    assert [scoring.load_linear_model(models, n).weights[1][0] for n in ("m", "m-2", "m-3")] == [1.0, 2.0, 3.0]
