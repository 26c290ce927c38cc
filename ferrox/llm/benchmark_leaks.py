"""Benchmark items inside documents, also if they are reworded.

Items are cut into passages of a few words. A randomised SVD of their TF-IDF matrix, whose
products Spark computes part by part, gives each word a place in a latent space. Windows
of all documents are placed there too; those that hold enough of a passage are
candidates, which the longest common subsequence of words, and the item's answer,
confirm. Only the passage's own words count, by the share of documents that hold them, so
neither the words around a copy nor the size of the corpus hides it.

A benchmark is small beside a corpus, so each task holds all its items; documents are
only read, never shuffled.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.encoding import slices
from ferrox.llm.workers import forget_kept, release_memory, send_package
from ferrox.tables import load

STEP = 8  # words; windows begin every STEP words
WINDOW = 3  # steps
DIMENSIONS = 512
PRODUCT_CELLS = 1 << 24  # words times passages whose product is kept


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as white space separates them, in lower case and without marks around them:
    hashes of the different words, the number of each word of all texts in turn, and how
    many words come before each text and in all."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = split.flatten().dictionary_encode()
    bare = pc.utf8_trim(coded.dictionary, ".,;:!?\"'()")
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in bare.to_numpy(zero_copy_only=False)], np.uint64)
    return hashes, coded.indices.to_numpy(), split.offsets.to_numpy()


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, through the places in ``b`` of each
    element of ``a``; fast where few elements repeat."""
    places: dict = {}
    for i, x in enumerate(b):
        places.setdefault(x, []).append(i)
    tails: list[int] = []
    for x in a:
        for i in reversed(places.get(x, ())):
            at = bisect.bisect_left(tails, i)
            tails[at:at + 1] = [i]
    return len(tails)


@dataclass
class PassageIndex:
    """Passages of benchmark items in the latent space."""

    words: np.ndarray  # sorted hashes of the items' words
    places: np.ndarray  # a row for each word, and at last zeros for all other words
    passages: np.ndarray | None  # a row for each passage, scaled so that its own words
    # score 1; None if ``places`` are already multiplied by it
    item_of: np.ndarray  # the item of each passage
    items: list[tuple[int, np.ndarray, np.ndarray]]  # item_id, words, words of the answer

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


def _document_frequency(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many of all ``docs`` each word is."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        words, total = sent.value, np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for part in slices(batch.column("text").fill_null("")):
                hashes, codes, offsets = word_hashes(part)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                rows = np.where(words[at] == hashes, at, -1)[codes]
                texts = np.repeat(np.arange(len(part)), np.diff(offsets))[rows >= 0]
                total += np.bincount(np.unique(texts * len(words) + rows[rows >= 0]) % len(words), minlength=len(words))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(words))
    found = found.toPandas()
    counts[found["word"]] = found["n"]
    sent.destroy()
    return counts


def _gram_product(passages: DataFrame, size: int, basis: np.ndarray) -> np.ndarray:
    """A'(A basis) for the matrix A whose sparse rows are ``passages`` (words, weights)."""
    sent = passages.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, sent.value.shape[1]), np.float32)
        for batch in batches:
            for words, weights in zip(batch["words"], batch["weights"]):
                np.add.at(total, words, np.outer(weights, weights @ sent.value[words]))
        held = np.flatnonzero(total.any(1))
        yield pd.DataFrame({"word": held, "row": [row.tobytes() for row in total[held]]})

    total = np.zeros(basis.shape)
    for part in passages.mapInPandas(multiply, "word long, row binary").toLocalIterator():
        total[part.word] += np.frombuffer(part.row, np.float32)
    sent.destroy()
    return total


def build_index(items: DataFrame, docs: DataFrame) -> PassageIndex | None:
    """Index the passages of ``items`` (item_id, text and, if there is one, answer), with
    word rarity counted over all ``docs``. None if no item has a word."""
    send_package(items.sparkSession)
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    table = items.where("text is not null").select("item_id", "text", answer.alias("answer")).distinct().orderBy("item_id", "text").collect()
    held = []
    for item, text, reply in table:
        hashes, codes, _ = word_hashes(pa.array([text.strip(), reply or ""], pa.string()))
        words = hashes[codes]
        cut = len(word_hashes(pa.array([text.strip()]))[1])
        if text.strip():
            held.append((item, words[:cut], words[cut:] if reply and reply.strip() else words[:0]))
    if not held:
        return None
    words = np.unique(np.concatenate([w for _, w, _ in held]))
    frequency = _document_frequency(docs, words)
    n_docs = docs.count()
    rarity = np.log(1.1 / (frequency / max(1, n_docs) + 1e-4))  # the same for any number of documents

    rows, item_of = [], []
    for i, (_, item, _) in enumerate(held):
        for start in range(0, max(1, len(item) - STEP * (WINDOW - 1)), STEP):
            at = np.unique(np.searchsorted(words, item[start:start + STEP * WINDOW]))
            rows.append((at, rarity[at]))
            item_of.append(i)
    spark = items.sparkSession
    # An Arrow table needs no Python workers of its own, as a list would.
    passages = spark.createDataFrame(pa.table({
        "words": pa.array([at for at, _ in rows], pa.list_(pa.int64())),
        "weights": pa.array([weights for _, weights in rows], pa.list_(pa.float64()))})).coalesce(4)
    basis = np.random.default_rng(3).standard_normal((len(words), min(DIMENSIONS, len(words))))
    for _ in range(3):  # power iterations turn the random basis towards the main directions
        basis = np.linalg.qr(_gram_product(passages, len(words), np.linalg.qr(basis)[0]))[0]
    latent = np.stack([weights @ basis[at] for at, weights in rows])
    latent = (latent / np.maximum((latent ** 2).sum(1), 1e-12)[:, None]).astype(np.float32)
    places = np.vstack([basis * rarity[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
    if len(places) * len(latent) <= PRODUCT_CELLS:
        places, latent = places @ latent.T, None
    return PassageIndex(words, places, latent, np.array(item_of), held)


def near_passages(index: PassageIndex, hashes: np.ndarray, codes: np.ndarray, offsets: np.ndarray,
                  least: float) -> np.ndarray:
    """Different (text, first word, item) where a window holds at least the share ``least``
    of the weight of one of the item's passages."""
    # Empty steps after each text keep its last windows apart from the next text.
    n_steps = -(-np.diff(offsets) // STEP) + WINDOW - 1
    before = np.cumsum(n_steps) - n_steps
    texts = np.repeat(np.arange(len(n_steps)), n_steps)
    first = offsets[texts] + STEP * (np.arange(len(texts)) - before[texts])
    rows = np.full(STEP * (len(texts) + WINDOW - 1), len(index.words))
    rows[np.arange(len(codes)) + np.repeat(STEP * before - offsets[:-1], np.diff(offsets))] = index.rows(hashes)[codes]
    rows = rows.reshape(-1, STEP)
    found = [np.zeros((0, 3), np.int64)]
    for start in range(0, len(texts), 1024):
        part = rows[start:start + 1024 + WINDOW - 1]
        steps = index.places[part[:, 0]]
        for i in range(1, STEP):
            steps += index.places[part[:, i]]
        n = len(part) - WINDOW + 1
        windows = sum(steps[i:i + n] for i in range(WINDOW))
        scores = windows if index.passages is None else windows @ index.passages.T
        window, passage = np.nonzero(scores >= least)
        window += start
        found.append(np.stack([texts[window], first[window], index.item_of[passage]], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    return found[found[:, 1] < offsets[found[:, 0] + 1]]


def find_leaks(docs: DataFrame, items: DataFrame, least_share: float = 0.3, least_overlap: float = 0.7,
               least_with_answer: float = 0.5) -> DataFrame:
    """Where ``docs`` (doc_id, text) contain ``items`` (item_id, text, optional answer).

    Returns doc_id, item_id, overlap and first_word for the best place of each item in each
    document. A place is looked at if it holds ``least_share`` of a passage, its words
    weighted by rarity. ``overlap`` is the share of the item's words that follow in the same
    order; it must be ``least_overlap``, or ``least_with_answer`` if the item's answer is
    there too.
    Null and empty texts contain nothing and are in nothing; repeated rows are found once
    each; without items or documents there are no rows.
    """
    schema = "doc_id long, item_id long, overlap double, first_word long"
    index = build_index(items, docs)
    if index is None:
        return docs.sparkSession.createDataFrame([], schema)
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            at, best = 0, {}
            for part in slices(batch.column("text").fill_null(""), 1 << 20):
                hashes, codes, offsets = word_hashes(part)
                for text, first, item in near_passages(index, hashes, codes, offsets, least_share).tolist():
                    item_id, words, answer = index.items[item]
                    start = max(offsets[text], first - len(words))
                    region = hashes[codes[start:min(offsets[text + 1], first + STEP * WINDOW + len(words))]].tolist()
                    overlap = common_subsequence(words.tolist(), region) / len(words)
                    replied = len(answer) and common_subsequence(answer.tolist(), region) == len(answer)
                    if overlap >= (least_with_answer if replied else least_overlap):
                        key = (at + text, item_id)
                        best[key] = max(best.get(key, (0.0, 0)), (overlap, int(offsets[text] - first)))
                at += len(part)
            doc_ids = batch.column("doc_id")
            rows = [(doc_ids[text].as_py(), item, overlap, -place) for (text, item), (overlap, place) in best.items()]
            if rows:
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "item_id", "overlap", "first_word"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
