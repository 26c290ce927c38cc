"""Laws the jobs promise: round trips, stable splits and reloadable models."""

from __future__ import annotations

import json
import math
import os
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ferrox.plans import attrition, flowers, houses, text
from ferrox.session import shared_dir


def test_split_is_disjoint_complete_and_stable(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    split = houses.train_test_split(spark, tables)
    again = houses.train_test_split(spark, tables).repartition(13)
    assert split.exceptAll(again).count() == 0
    ids = split.select("id", "part").distinct()
    assert ids.groupBy("id").count().where("count > 1").count() == 0
    n = ids.count()
    test_share = ids.where("part = 'test'").count() / n
    assert n >= 10_000 and abs(test_share - 0.2) < 0.02
    other = houses.train_test_split(spark, tables, seed=7)
    assert other.exceptAll(split).count() > 0


def test_records_decode_back_to_rows(spark, odd_tables):
    rows = {r.employee_id: r for r in spark.read.parquet(f"{odd_tables}/employees.parquet").collect()}
    for r in attrition.records_to_json(spark, odd_tables).collect():
        obj = json.loads(r.value)
        src = rows[r.employee_id]
        assert list(obj) == list(src.asDict())
        for k, v in obj.items():
            if isinstance(src[k], type(None)):
                assert v is None
            elif hasattr(src[k], "isoformat"):
                assert v.endswith("Z") and v[:-1] == src[k].strftime("%Y-%m-%dT%H:%M:%S.%f")
            else:
                assert v == src[k]


def _as_double(field: str):
    return None if field == "" else float(field)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_delimited_lines_read_back(spark, odd_tables):
    src = {r.sample_id: r for r in spark.read.parquet(f"{odd_tables}/flower_samples.parquet").collect()}
    for r in flowers.table_to_delimited(spark, odd_tables).collect():
        fields = r.line.split(",")
        assert len(fields) == 4
        assert all(_same(_as_double(f), src[r.sample_id][c]) for f, c in zip(fields, flowers.MEASUREMENTS))
    for r in flowers.flower_relay_feed(spark, odd_tables).collect():
        assert r.value.endswith("\n") and r.topic == "virginicasetosa"
        fields = r.value[:-1].split(",")
        assert all(_same(_as_double(f), src[r.sample_id][c]) for f, c in zip(fields, flowers.MEASUREMENTS))


def test_json_arrays_read_back(spark, odd_tables):
    src = {r.sample_id: r for r in spark.read.parquet(f"{odd_tables}/flower_samples.parquet").collect()}
    for r in flowers.features_to_json(spark, odd_tables).collect():
        x, y = json.loads(r.value)
        for got, c in ((x, "sepal_length"), (y, "sepal_width")):
            want = src[r.sample_id][c]
            assert (got is None and (want is None or math.isnan(want))) or got == want


def test_lines_publish_as_json_literals(spark, odd_tables):
    src = {r.line_id: r.line for r in spark.read.parquet(f"{odd_tables}/text_lines.parquet").collect()}
    for r in text.lines_to_json(spark, odd_tables).collect():
        assert json.loads(r.value) == src[r.line_id] + "\n"


def test_reloaded_price_model_predicts_the_same(spark, small_tables):
    df = houses.listings(spark, small_tables)
    model, _, test = houses.fit_listings_model(df)
    path = f"{shared_dir(spark)}/test-price-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    a = model.transform(test).select("id", F.col("prediction").alias("a"))
    b = reloaded.transform(test).select("id", F.col("prediction").alias("b"))
    joined = a.join(b, "id").collect()
    assert joined and all(r.a == r.b and math.isfinite(r.a) for r in joined)


def test_scoring_predictions_are_finite(spark, odd_tables):
    preds = houses.house_price_scoring(spark, odd_tables).collect()
    assert preds and all(math.isfinite(r.prediction) for r in preds)
    ids = [r.id for r in preds]
    assert len(ids) == len(set(ids))


def test_tags_match_predicted_classes(spark, small_tables):
    routed = flowers.flower_classify_and_route(spark, small_tables)
    tags = {r.tag: r["count"] for r in routed.groupBy("tag").count().collect()}
    scored = flowers.classify_batch(spark, small_tables).where("predicted is not null")
    classes = {r.predicted: r["count"] for r in scored.groupBy("predicted").count().collect()}
    mapping = {"Iris-virginica": "r", "Iris-setosa": "b", "Iris-versicolor": "g"}
    assert tags == {mapping[k]: v for k, v in classes.items()}


@pytest.mark.parametrize("name", ["flower_classifier_train", "attrition_classifier_train"])
def test_trained_models_load_and_score(spark, small_tables, name):
    module = flowers if name.startswith("flower") else attrition
    stored = getattr(module, name)(spark, small_tables)
    assert stored.select("class_index").distinct().count() == stored.count() >= 2
    assert all(all(math.isfinite(w) for w in r.weights) and math.isfinite(r.intercept) for r in stored.collect())
