"""Attrition alerts against a plain replay of each employee's events."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.operators.sequences import with_running_totals
from ferrox.plans import attrition, streams
from ferrox.session import run_dir
from ferrox.streaming.alerts import AlertTable, events
from tests.conftest import duck_query

EVENTS_SQL = """
WITH c AS (SELECT DISTINCT comment_id, employee_id, commented_at FROM employee_comments),
e AS (SELECT employee_id, received_at AS stamp, 'votes' AS kind, happiness FROM
        (SELECT DISTINCT vote_id, employee_id, received_at, happiness FROM happiness_votes WHERE happiness BETWEEN 1 AND 4)
      UNION ALL SELECT employee_id, commented_at, 'comments', 0 FROM c
      UNION ALL SELECT employee_id, reacted_at, 'upvotes', 0 FROM
        (SELECT DISTINCT reaction_id, comment_id, reacted_at FROM comment_reactions WHERE lower(trim(reaction)) = 'like')
        JOIN c USING (comment_id))
SELECT employee_id, epoch_us(stamp), kind, happiness FROM e WHERE employee_id IN (SELECT employee_id FROM employees)"""


def replayed(tables_dir: str) -> dict:
    _, ((names, weights, intercept),) = duck_query(tables_dir, """SELECT feature_names, weights, intercept
        FROM model_coefficients WHERE model_name = 'employee_attrition' AND label = 'leaves'""")
    by_employee = defaultdict(lambda: defaultdict(list))
    for employee, at, kind, happiness in duck_query(tables_dir, EVENTS_SQL)[1]:
        by_employee[employee][at].append((kind, happiness))
    alerts = {}
    for employee, times in by_employee.items():
        seen, total, risk = {"votes": 0, "comments": 0, "upvotes": 0}, 0, False
        for at in sorted(times):
            for kind, happiness in times[at]:
                seen[kind], total = seen[kind] + 1, total + happiness
            before, risk = risk, False
            if seen["votes"]:
                values = {**seen, "happiness": total / seen["votes"]}
                margin = sum(w * values[n] for n, w in zip(names, weights)) + intercept
                risk = margin > 0
                if risk and not before:
                    alerts[employee, at] = margin
    return alerts


def found(alerts) -> dict:
    rows = alerts.select("employee_id", F.unix_micros("raised_at").alias("at"), "margin").collect()
    assert len({(r.employee_id, r.at) for r in rows}) == len(rows)
    return {(r.employee_id, r.at): r.margin for r in rows}


def test_alerts_equal_a_replay(spark, small_tables, odd_tables):
    for tables_dir in (small_tables, odd_tables):
        want = replayed(tables_dir)
        assert want and found(streams.attrition_alerts(spark, tables_dir)) == pytest.approx(want)


def test_alerts_do_not_depend_on_arrival(spark, small_tables):
    folder = run_dir(spark, "test")
    rows = events(*(tables.load(spark, small_tables, n) for n in ("happiness_votes", "employee_comments", "comment_reactions")))
    stream = lambda: spark.readStream.schema(rows.schema).parquet(f"{folder}/arriving")
    new_table = lambda: AlertTable(spark, f"{folder}/alerts", attrition.attrition_model(spark, small_tables), attrition.LEAVES)
    employees = tables.load(spark, small_tables, "employees")
    for i in range(3):  # in three parts whatever their times, the first of them twice
        part = rows.where(F.pmod(F.xxhash64("kind", "id"), F.lit(3)) == i % 3)
        part.write.mode("append").parquet(f"{folder}/arriving")
        if i == 1:
            rows.where(F.pmod(F.xxhash64("kind", "id"), F.lit(3)) == 0).write.mode("append").parquet(f"{folder}/arriving")
        new_table().update(employees, stream())
    want = replayed(small_tables)
    assert found(new_table().read()) == pytest.approx(want)
    new_table().update(employees, stream())  # nothing new
    assert found(new_table().read()) == pytest.approx(want)


def test_running_totals_of_a_key_in_many_parts(spark):
    rows = [("a" if i % 5 else "b", i, i % 7) for i in range(4000)]
    totals = with_running_totals(spark.createDataFrame(rows, "key string, at long, n long").repartition(3), ["key"], ["at"],
                                 {"so_far": "n"}, run_dir(spark, "test")).collect()
    sums, want = defaultdict(int), []
    for key, at, n in rows:
        sums[key] += n
        want.append((key, at, n, sums[key]))
    assert sorted(map(tuple, totals)) == sorted(want)
