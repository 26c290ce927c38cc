"""The manifest against one computed in plain Python, on small rows made up here."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ferrox.llm.manifest import build_manifest

COLUMNS = ["key", "name", "text"]
ROWS = [(i * 3 % 23, None if i % 11 == 5 else "abc"[i % 3] * (i % 2 + 1), None if i == 4 else "é\n" * i, "extra")
        for i in range(23)] + [(7, "alone", "", ""), (8, "b", "twice", ""), (8, "b", "twice", ""), (None, "a", None, "")]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def root_and_proofs(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // fanout * fanout
            proofs[i] += [n for j, n in enumerate(nodes[run:run + fanout], run) if j != place]
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    first_null = lambda v: (v is not None, v or 0 if not isinstance(v, str) else v.encode())
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), first_null(r[0]), leaf(r)))
    groups = [list(g) for _, g in groupby(rows, lambda r: r[1])]
    trees = [root_and_proofs([leaf(r) for r in g], fanout) for g in groups]
    root, above = root_and_proofs([t[0] for t in trees], fanout)
    return sorted((str(r[0]), leaf(r), subroot, root, "".join(proof + top))
                  for g, (subroot, proofs), top in zip(groups, trees, above) for r, proof in zip(g, proofs))


@pytest.mark.parametrize("fanout", [2, 3])
def test_roots_and_proofs(spark, fanout):
    docs = spark.createDataFrame(ROWS, "key long, name string, text string, i string").repartition(3)
    found = build_manifest(docs, "name", "key", COLUMNS, {"text": F.when(F.col("key") == 3, "changed").otherwise(
        F.col("text"))}, fanout).collect()
    assert sorted((str(r.key), r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex()) for r in found) == expected(
        ROWS, fanout)
    assert all((r.folded_root == r.root) == (r.key != 3) for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame(ROWS, "key long, name string, text string, i string").where("false")
    assert build_manifest(docs, "name", "key", COLUMNS).count() == 0
