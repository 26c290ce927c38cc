"""Jobs on influence, moods around reactions, leavers' words and mispriced houses."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from ferrox.operators.influence import influence
from ferrox.operators.sequences import with_neighbours
from ferrox.plans import colleagues, comments, houses
from ferrox.session import run_dir
from tests.conftest import assert_same_rows, duck_query


def solved(nodes: list, links: dict) -> dict:
    """Influence from the equations themselves; ``links`` are weights by (source, target)."""
    at, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    weights = np.zeros((n, n))
    for (source, target), weight in links.items():
        weights[at[target], at[source]] += weight
    given = weights.sum(0)
    shares = np.where(given > 0, weights / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))))


def test_influence_solves_its_equations(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        _, employees = duck_query(tables, "SELECT DISTINCT employee_id FROM employees")
        _, likes = duck_query(tables, """
            SELECT r.employee_id, c.employee_id, count(DISTINCT reaction_id) FROM comment_reactions r
            JOIN employee_comments c USING (comment_id) WHERE lower(trim(reaction)) = 'like' GROUP BY ALL""")
        nodes = [e for e, in employees]
        known = set(nodes)
        want = solved(nodes, {(f, e): n for f, e, n in likes if f != e and {f, e} <= known})
        found = {r.employee_id: r.influence for r in colleagues.employee_influence(spark, tables).collect()}
        assert found == pytest.approx(want, rel=1e-3)
        assert sum(found.values()) == pytest.approx(1)


def test_influence_in_closed_groups_and_chains(spark):
    # made up: a ring, two who name only each other, a chain that ends, and one alone
    links = {**{(i, (i + 1) % 30): 1 for i in range(30)}, (0, 7): 5, (40, 41): 2, (41, 40): 1,
             **{(i, i + 1): 1 for i in range(50, 70)}}
    nodes = [*range(30), 40, 41, *range(50, 71), 99]
    found = influence(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(
        [(*pair, n) for pair, n in links.items()], "source long, target long, weight long"), run_dir(spark, "test"))
    assert {r.node: r.influence for r in found.collect()} == pytest.approx(solved(nodes, links), rel=1e-3)


def test_influence_of_nobody(spark):
    nodes, links = (spark.createDataFrame([], s) for s in ("node long", "source long, target long, weight long"))
    assert influence(nodes, links, run_dir(spark, "test")).collect() == []


def test_moods_equal_their_sql(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        assert_same_rows(colleagues.happiness_around_reactions(spark, tables), tables, colleagues.HAPPINESS_AROUND_REACTIONS_SQL)


def test_neighbours_of_a_key_in_many_parts(spark):
    r = random.Random(3)
    rows = [("a" if i % 9 else f"b{i % 4}", i, r.choice([None, None, None, i])) for i in range(3000)]
    rows += [("c", i, None) for i in range(500)] + [("c", 500, 7)]
    found = with_neighbours(spark.createDataFrame(rows, "key string, at long, value long").repartition(5), ["key"], ["at"],
                            "value", run_dir(spark, "test")).collect()
    by_key = defaultdict(list)
    for key, at, value in rows:
        by_key[key].append((at, value))
    want = []
    for key, held in by_key.items():
        values = [v for _, v in held]
        for i, (at, value) in enumerate(held):
            want.append((key, at, value, next((v for v in values[:i][::-1] if v is not None), None),
                         next((v for v in values[i + 1:] if v is not None), None)))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_words_of_leavers_and_stayers(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        _, rows = duck_query(tables, """SELECT DISTINCT c.employee_id, attrition, body FROM employee_comments c
            JOIN employees e USING (employee_id) WHERE attrition IN (0, 1) AND body IS NOT NULL""")
        used = set()
        for employee, left, body in rows:
            pieces = (regex.sub(r"^\p{P}+|\p{P}+$", "", p) for p in regex.split(r"\p{White_Space}+", body.lower()))
            used |= {(p, employee, left) for p in pieces if p}
        leavers, stayers = (Counter(w for w, _, left in used if left == kind) for kind in (1, 0))
        writers = {(e, left) for _, e, left in used}
        usual = sum(left for _, left in writers) / len(writers)
        want = {w: (leavers[w], stayers[w], leavers[w] / (leavers[w] + stayers[w]) / usual) for w in leavers | stayers}
        found = {r.word: tuple(r)[1:] for r in comments.attrition_comment_words(spark, tables).collect()}
        assert found.keys() == want.keys()
        assert all(found[w] == pytest.approx(want[w]) for w in want)


def test_predictions_come_from_other_sales(spark, small_tables, monkeypatch):
    rows = houses.house_price_outliers(spark, small_tables, folds=2).collect()
    _, sold = duck_query(small_tables, "SELECT DISTINCT id, sale_price::DOUBLE FROM house_sales WHERE NOT isnan(sale_price)")
    assert sorted((r.id, r.sale_price) for r in rows) == sorted(sold)
    assert all(np.isfinite(r.prediction) and r.gap == r.sale_price - r.prediction for r in rows)

    changed = rows[0].id  # this sale gets a price that is made up
    listings = houses.listings
    monkeypatch.setattr(houses, "listings", lambda *a: listings(*a).withColumn("sale_price", F.when(
        F.col("id") == changed, F.lit(9e6).cast("float")).otherwise(F.col("sale_price"))))
    again = {r.id: r.prediction for r in houses.house_price_outliers(spark, small_tables, folds=2).collect()}
    assert again[changed] == pytest.approx(rows[0].prediction, rel=1e-9)
    assert any(abs(again[r.id] - r.prediction) > 1 for r in rows)
