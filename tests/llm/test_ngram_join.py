"""The n-gram join against a comparison of all pairs, on texts made up here."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from ferrox.llm import ngram_join

WORDS = 5


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))}


def expected(rows: list[tuple]) -> list[tuple]:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i, _ in rows)


def edited(random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[random.integers(len(words))] = f"new{random.integers(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    prose = lambda n: [f"w{random.integers(3000)}" for _ in range(n)]
    bases, passage = [prose(n) for n in (8, 30, 60, 200, 400)], prose(40)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d e", "A b c d  e", "x " * 30, "x " * 90]
    texts += [edited(random, base, int(random.integers(0, 4))) for base in bases for _ in range(25)]
    texts += [" ".join(passage + prose(int(n))) for n in random.integers(0, 30, 40)]
    texts += [" ".join(prose(50)) for _ in range(30)]
    return list(zip(random.permutation(len(texts)).tolist(), texts))


@pytest.mark.parametrize("group_docs", [2048, 8])
def test_links_all_similar_texts(spark, rows, monkeypatch, group_docs):
    monkeypatch.setattr(ngram_join, "GROUP_DOCS", group_docs)  # small: groups are dealt out to several tasks
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = ngram_join.similar_documents(docs).collect()
    assert sorted(tuple(r) for r in found) == expected(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None)],
                                 "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=str)
    assert found == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (None, 2, None)]
    assert ngram_join.similar_documents(docs.where("false")).count() == 0
