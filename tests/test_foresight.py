"""Jobs on threads, colleagues, snapshots, comparable sales and live records."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ferrox.operators import logistic, nearest
from ferrox.operators.chains import chain_levels
from ferrox.plans import attrition, colleagues, foresight, houses, streams
from ferrox.session import run_dir
from ferrox.sources.topics import TopicTable, publish
from ferrox.streaming.ingest import ingest_lines
from tests.conftest import assert_same_rows

STATED = [(colleagues.comment_reply_depth, colleagues.COMMENT_REPLY_DEPTH_SQL),
          (colleagues.colleague_attrition, colleagues.COLLEAGUE_ATTRITION_SQL),
          (foresight.attrition_snapshots, foresight.ATTRITION_SNAPSHOTS_SQL),
          (foresight.happiness_before_leaving, foresight.HAPPINESS_BEFORE_LEAVING_SQL),
          (houses.house_comparable_sales, houses.HOUSE_COMPARABLE_SALES_SQL)]


@pytest.mark.parametrize("job, sql", STATED, ids=[job.__name__ for job, _ in STATED])
def test_jobs_equal_their_sql(spark, small_tables, odd_tables, job, sql):
    for tables in (small_tables, odd_tables):
        assert_same_rows(job(spark, tables), tables, sql)


def test_levels_of_a_long_chain_and_of_circles(spark):
    # made up: a chain of 300 rows, a circle of three with a row below it, and a row alone
    rows = [(i, i - 1 if i > 1 else None) for i in range(1, 301)] + [(501, 502), (502, 503), (503, 501), (504, 501), (600, None)]
    found = {r.node: (r.root, r.level) for r in chain_levels(
        spark.createDataFrame(rows, "node long, parent long"), run_dir(spark, "test")).collect()}
    assert found == {**{i: (1, i) for i in range(1, 301)}, **{i: (None, None) for i in range(501, 505)}, 600: (600, 1)}


def test_nearest_in_one_large_group(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_SIZE", 16)  # so that the group spans many blocks
    r = random.Random(1)
    targets = [("a", i, float(r.randint(0, 60))) for i in range(400)] + [("b", 1000, 5.0)]
    queries = [("a", 2000 + i, float(r.randint(-5, 70))) for i in range(60)] + [("b", 3000, 1.0), ("c", 3001, 1.0)]
    schema = "group string, id long, value double"
    found = nearest.nearest_by_value(spark.createDataFrame(queries, schema), spark.createDataFrame(targets, schema),
                                     run_dir(spark, "test"))
    want = [(i, rank, t, d) for g, i, v in queries for rank, (d, t) in enumerate(
        sorted((abs(v - w), t) for h, t, w in targets if h == g)[:5], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_later_events_change_no_snapshot(spark, small_tables):
    employees, votes, comments, reactions = attrition._sources(spark, small_tables)
    day = dt.datetime(2026, 7, 1)
    snapshots = lambda *events: sorted(map(str, foresight.engagement_snapshots(
        employees, *events, "2026-04-01", "2026-07-01").collect()))
    cut = [t.where(F.col(c) < F.lit(day)) for t, c in ((votes, "received_at"), (comments, "commented_at"), (reactions, "reacted_at"))]
    assert snapshots(votes, comments, reactions) == snapshots(*cut)


def test_early_warning_is_the_optimum_over_known_outcomes(spark, odd_tables):
    rows = [r for r in foresight.attrition_snapshots(spark, odd_tables).collect() if r.happiness is not None]
    value = lambda r: [r.happiness, r.votes, r.comments, r.upvotes, 1.0]
    known = [r for r in rows if r.leaves is not None and r.snapshot_day <= dt.date(2026, 7, 1)]
    x, y = np.array([value(r) for r in known]), np.array([1.0 if r.leaves else -1.0 for r in known])
    w = np.zeros(5)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(y * (x @ w)))
        w -= np.linalg.solve(np.eye(5) + (x * (p * (1 - p))[:, None]).T @ x, w - x.T @ (y * p))
    want = {r.employee_id: 1 / (1 + np.exp(-np.dot(w, value(r)))) for r in rows if r.snapshot_day == dt.date(2026, 10, 1)}
    found = {r.employee_id: r.risk for r in foresight.attrition_early_warning(spark, odd_tables).collect()}
    assert found == pytest.approx(want, rel=1e-5)


def test_tuning_reports_one_best_candidate(spark, odd_tables):
    rows = houses.house_price_tuning(spark, odd_tables).collect()
    best, = [r for r in rows if r.best]
    assert len(rows) == 6 and best.cv_rmse == min(r.cv_rmse for r in rows)
    assert best.test_r2 > 0 and all((r.test_rmse is None) != r.best for r in rows)


def test_live_scores_equal_batch_scores(spark, small_tables):
    batch = attrition.attrition_batch_scoring(spark, small_tables).where("label is not null")
    live = streams.attrition_live_scoring(spark, small_tables, instalments=4)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, batch.collect()))


def test_all_writers_of_a_topic_give_rising_offsets(spark, tmp_path):
    """Publish, ingest, publish and relay into one topic, as four jobs would."""
    base = run_dir(spark, "test")
    table, lines = TopicTable(spark, f"{base}/topic"), tmp_path / "lines"
    source = TopicTable(spark, f"{base}/source")
    publish(source, spark.createDataFrame([(f"5.1,3.5,1.4,0.{i}",) for i in range(5)], "value string"), "measured")
    model = streams.scoring.LinearModel("m", ("a", "b"), ("sepal_length",), ((1.0,), (0.0,)), (0.0, 0.0))
    lines.mkdir()
    (lines / "a.txt").write_text("one\ntwo\nthree\n")
    many = spark.range(1000).selectExpr("concat('row ', id) AS value").repartition(16)
    tops = []
    for write in (lambda: publish(table, many, "t"),
                  lambda: ingest_lines(spark, str(lines), table, "t", f"{base}/ingest"),
                  lambda: publish(table, many, "t")):
        write()
        tops.append(table.read("t").agg(F.count("*"), F.max("offset")).first())
    assert [n for n, _ in tops] == [1000, 1003, 2003] and tops[0][1] < tops[1][1] < tops[2][1]
    relayed = TopicTable(spark, f"{base}/relayed")
    publish(relayed, many, "t")
    before = relayed.next_offset()
    for query in streams.relay_topic(source, relayed, model, "measured", "t"):
        query.awaitTermination()
    new = relayed.read("t", start_offset=before)
    assert new.count() == 5 and new.select("partition", "offset").distinct().count() == 5
