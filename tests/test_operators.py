"""Operator edge cases on small rows built by the tests (all values are made up)."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrox.functions import payloads, tokens
from ferrox.operators import features, logistic, regression, routing, scoring, validation

MODEL_DDL = scoring.MODEL_TABLE_DDL


def model_table(spark, rows):
    return spark.createDataFrame(rows, MODEL_DDL)


def two_feature_model(spark, w0, b0, w1, b1, labels=("first", "second")):
    rows = [(1, "m", 0, labels[0], ["x", "y"], w0, b0), (2, "m", 1, labels[1], ["x", "y"], w1, b1)]
    return scoring.load_linear_model(model_table(spark, rows), "m")


def test_tied_margins_go_to_first_class(spark):
    model = two_feature_model(spark, [1.0, 0.0], 0.0, [0.0, 1.0], 0.0)
    df = spark.createDataFrame([(2.0, 2.0), (1.0, 3.0), (3.0, 1.0)], "x double, y double")
    got = [r.predicted for r in scoring.classify(df, model).collect()]
    assert got == ["first", "second", "first"]


def test_binary_margin_of_zero_is_first_class(spark):
    model = two_feature_model(spark, [0.0, 0.0], 0.0, [1.0, -1.0], 0.0, ("stays", "leaves"))
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "x double, y double")
    assert [r.predicted for r in scoring.classify(df, model).collect()] == ["stays", "leaves"]


def test_missing_or_non_finite_features_get_no_label(spark):
    model = two_feature_model(spark, [1.0, 0.0], 0.0, [0.0, 1.0], 0.0)
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0)], "x double, y double")
    rows = scoring.classify(df, model).collect()
    assert all(r.margins is None and r.predicted is None for r in rows)


@pytest.mark.parametrize("rows,message", [
    ([(1, "m", 0, "a", ["x"], [1.0], 0.0)], "at least two"),
    ([(1, "m", 0, "a", ["x"], [1.0], 0.0), (2, "m", 2, "b", ["x"], [1.0], 0.0)], "class_index"),
    ([(1, "m", 0, "a", ["x"], [1.0], 0.0), (2, "m", 1, "b", ["x"], [1.0, 2.0], 0.0)], "weights"),
    ([(1, "m", 0, "a", ["x"], [1.0], 0.0), (2, "m", 1, "b", ["y"], [1.0], 0.0)], "feature_names"),
    ([(1, "m", 0, "a", ["x"], [float("nan")], 0.0), (2, "m", 1, "b", ["x"], [1.0], 0.0)], "non-finite"),
])
def test_model_shape_is_checked(spark, rows, message):
    with pytest.raises(scoring.ModelError, match=message):
        scoring.load_linear_model(model_table(spark, rows), "m")


def test_unknown_model_is_an_error(spark):
    with pytest.raises(scoring.ModelError, match="nope"):
        scoring.load_linear_model(model_table(spark, [(1, "m", 0, "a", ["x"], [1.0], 0.0)]), "nope")


def test_routing_drops_unmatched_keeps_duplicates_and_tags_invert(spark):
    df = spark.createDataFrame(
        [(1, "Iris-setosa"), (1, "Iris-setosa"), (2, "Iris-virginica"), (3, "Iris-versicolor"), (4, "iris-setosa"),
         (5, None)], "id long, cls string")
    routed = routing.route_by_class(df, "cls", "id")
    rows = routed.collect()
    assert sorted(r.id for r in rows) == [1, 1, 2, 3]
    tagged = routing.tag_by_origin(routed).collect()
    expected = {"Iris-setosa": "b", "Iris-virginica": "r", "Iris-versicolor": "g"}
    assert all(r.tag == expected[r.cls] for r in tagged)


def test_spread_is_even_and_stable(spark):
    df = spark.range(20_000).withColumn("p", routing.spread_partition(F.col("id")))
    again = spark.range(20_000).repartition(7).withColumn("p", routing.spread_partition(F.col("id")))
    counts = {r.p: r["count"] for r in df.groupBy("p").count().collect()}
    assert set(counts) == {0, 1} and abs(counts[0] / 20_000 - 0.5) < 0.02
    assert df.exceptAll(again).count() == 0


@pytest.mark.parametrize("line,count_ok,valid", [
    ("5.1,3.5,1.4,0.2\n", True, True), ("5.1,3.5,1.4,0.2\r\n", True, True), ("5.1, 3.5, 1.4 ,0.2", True, True),
    ("5.1,3.5,1.4", False, False), ("5.1,3.5,1.4,0.2,9", False, False), ("five,3.5,1.4,0.2", True, False),
    ("NaN,3.5,1.4,0.2", True, False), ("", False, False), ("5.1;3.5;1.4;0.2", False, False),
    ("Infinity,1,1,1", True, False), ("-1e3,.5,2.,0", True, True),
])
def test_delimited_lines(spark, line, count_ok, valid):
    df = spark.createDataFrame([(line,)], "line string")
    c, _, values = payloads.delimited_numbers(payloads.strip_line_ends(F.col("line")), 4)
    r = df.select(c.alias("c"), values.alias("v")).first()
    assert r.c == count_ok and (r.v is not None) == valid


def test_plain_decimal_round_trips_without_exponent(spark):
    values = [5.1, 51.0, -0.3, 1e7, 1.5e-5, 123456789.123, 1e22, -2.5e-10, 0.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r.s for r in df.select(payloads.plain_decimal(F.col("x")).alias("s")).collect()]
    for v, s in zip(values, out):
        if v is None:
            assert s is None
        elif v != v:
            assert s == "NaN"
        else:
            assert "E" not in s and float(s) == v


def test_json_string_literal_round_trip(spark):
    # made-up lines with quotes, backslashes, tabs, control and non-ASCII characters
    lines = ['say "hi"\\ now', "tab\there", "bell\x07", "", "é😀", "carriage\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.v for r in df.select(payloads.json_string_literal(F.concat("line", F.lit("\n"))).alias("v")).collect()]
    for line, v in zip(lines, got):
        assert json.loads(v) == line + "\n"
        assert not any(ord(ch) < 32 for ch in v)


def test_text_payload_decoding(spark):
    df = spark.createDataFrame([('"a b\\n"',), ("raw text\n",), ('"cut off',), ('"\\n"',)], "v string")
    got = [r.t for r in df.select(payloads.strip_one_lf(payloads.decode_text_payload(F.col("v"))).alias("t")).collect()]
    assert got == ["a b", "raw text", '"cut off', ""]


def test_points(spark):
    df = spark.createDataFrame([("[5.1, 3.5]",), ("[null, 2]",), ('["5.1", 3.5]',), ("[1,2,3]",), ("nope",)], "v string")
    x, y = payloads.json_points(F.col("v"))
    got = [(r.x, r.y) for r in df.select(x.alias("x"), y.alias("y")).collect()]
    assert got == [(5.1, 3.5), (None, 2.0), (None, None), (None, None), (None, None)]


def test_space_tokens_keep_empty_ones(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("x\ty",)], "line string")
    got = [r.t for r in df.select(tokens.space_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["", "a", "", "b", ""], [""], ["x\ty"]]


def test_normalized_words(spark):
    df = spark.createDataFrame([("Hello, WORLD!  (hello) world...",)], "t string")
    assert df.select(tokens.normalized_words(F.col("t")).alias("w")).first().w == ["hello", "world", "hello", "world"]


def test_category_indices_and_unseen_labels(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "k string")
    table = {(r.label, r.idx) for r in features.category_index_table(train, ["k"]).collect()}
    assert table == {("c", 0), ("a", 1), ("b", 2), (None, 3)}
    model = features.string_indexer(["k"]).fit(train)
    got = [r.k_index for r in model.transform(train).collect()]
    assert got == [2.0, 1.0, 3.0, 0.0, 0.0]
    unseen = spark.createDataFrame([("z",)], "k string")
    assert model.transform(unseen).first().k_index == 3.0


def test_zscore_statistics_and_edges(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0), (4.0, 5.0), (8.0, 5.0)], "x double, c double")
    model = features.ZScore(inputCols=["x", "c"]).fit(df)
    (_, mean, std), (_, _, cstd) = model.statistics()
    assert mean == pytest.approx(3.75) and std == pytest.approx(3.095695936834452)
    out = model.transform(df).collect()
    assert out[2].x_norm is None and all(r.c_norm == 0.0 for r in out)
    single = features.ZScore(inputCols=["x"]).fit(df.limit(1))
    assert single.transform(df.limit(1)).first().x_norm == 0.0


def test_zscore_model_persists(spark, tmp_path):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    model = features.ZScore(inputCols=["x"]).fit(df)
    model.write().overwrite().save(str(tmp_path / "z"))
    loaded = features.ZScoreModel.load(str(tmp_path / "z"))
    assert loaded.transform(df).collect() == model.transform(df).collect()


def test_impute_mean(spark):
    df = spark.createDataFrame([(float("nan"), 1), (1.0, 2), (2.0, None)], "d double, i int")
    out = features.impute_mean(df, ["d", "i"]).collect()
    assert out[0].d == 1.5 and out[2].i == 1.5
    empty = spark.createDataFrame([(None,), (None,)], "e double")
    with pytest.raises(Exception, match="e"):
        features.impute_mean(empty, ["e"]).collect()


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(1.0, 0.5), (1.0, 2.0)], "y double, prediction double")
    r = regression.error_metrics(df, "y").first()
    assert r.r2 is None and r.rmse == pytest.approx(math.sqrt((0.25 + 1.0) / 2))


def _numpy_l2_logistic(x, y, c=1.0):
    z = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(z.shape[1])
    for _ in range(100):
        m = y * (z @ theta)
        s = 1.0 / (1.0 + np.exp(m))
        g = theta - c * (z * (y * s)[:, None]).sum(axis=0)
        h = np.eye(len(theta)) + c * (z * (s * (1 - s))[:, None]).T @ z
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_logistic_reaches_the_unique_optimum(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) * np.array([1.0, 10.0, 100.0])
    y = np.where(x[:, 0] + 0.05 * x[:, 1] + rng.normal(size=400) > 0, 1.0, -1.0)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    (w, b), = logistic.fit_l2_logistic(df, ["a", "b", "c"], [F.col("y")])
    expect = _numpy_l2_logistic(x, y)
    assert np.allclose(w + [b], expect, rtol=1e-7, atol=1e-9)


def test_flag_copies_marks_later_copies(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0), (1, 2.0), (2, -1.0)], "id long, x double")
    flagged = validation.flag_copies(df, "id", validation.measurement_checks(["x"])).collect()
    reasons = sorted((r.id, r.reason or "") for r in flagged)
    assert reasons == [(1, ""), (1, "duplicate"), (1, "duplicate"), (2, "not_positive")]


def test_elastic_net_matches_closed_form_for_one_feature(spark):
    from pyspark.ml.feature import VectorAssembler

    # made-up data: y is about 3x + 5 with noise
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 10, 500)
    y = 3 * x + 5 + rng.normal(0, 2, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = regression.elastic_net_regression("y").fit(df)
    lam, alpha = 0.3, 0.8
    sx, sy = x.std(), y.std()
    r = np.corrcoef(x, y)[0, 1]
    w = np.sign(r) * max(abs(r) - lam * alpha / sy, 0) / (1 + lam * (1 - alpha) / sy) * sy / sx
    b = y.mean() - w * x.mean()
    assert model.coefficients[0] == pytest.approx(w, rel=1e-9)
    assert model.intercept == pytest.approx(b, rel=1e-9)


def test_indexer_order_equals_index_table(spark, odd_tables):
    from ferrox.plans import houses

    df = houses.listings(spark, odd_tables)
    cats = houses.categorical_features(df)
    model = features.string_indexer(cats).fit(df)
    table = features.category_index_table(df, cats).where("label is not null").collect()
    by_column = {}
    for r in table:
        by_column.setdefault(r.column, {})[r.idx] = r.label
    for col, labels in zip(cats, model.labelsArray):
        assert list(labels) == [by_column[col][i] for i in range(len(labels))], col


def test_hot_key_copies_are_flagged_once(spark):
    # made-up rows: key 0 holds a third of all rows as identical copies
    hot = spark.range(25_001).select(F.lit(0).cast("long").alias("id"), F.lit(1.0).alias("x"))
    cold = spark.range(1, 20_001).select(F.col("id"), F.lit(2.0).alias("x"))
    flagged = validation.flag_copies(hot.unionByName(cold).repartition(16), "id",
                                     validation.measurement_checks(["x"]))
    counts = {(r.hot, r.reason): r["count"] for r in
              flagged.groupBy((F.col("id") == 0).alias("hot"), "reason").count().collect()}
    assert counts == {(True, None): 1, (True, "duplicate"): 25_000, (False, None): 20_000}


def test_previous_value_in_one_dominant_partition(spark):
    from ferrox.operators import sequences
    from pyspark.sql import Window

    # made-up log: partition "a" holds 90% of the offsets
    rows = spark.range(0, 9000).select(F.lit("a").alias("k"), (F.col("id") * 2).alias("o"),
                                       (F.col("id") % 97).cast("double").alias("v"))
    rows = rows.unionByName(spark.range(0, 1000).select(F.lit("b").alias("k"), F.col("id").alias("o"),
                                                        F.lit(1.0).alias("v")))
    got = sequences.with_previous(rows.repartition(16), ["k"], "o", "v", "prev", block_size=100)
    expect = rows.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert got.select("k", "o", "v", "prev").exceptAll(expect).count() == 0
