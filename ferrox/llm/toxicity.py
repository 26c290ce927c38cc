"""Toxicity scores from a small recurrent network that reads windows of words.

Each word enters as an embedding, as its weight of evidence in the training texts, and as
the mean embedding of its character trigrams, which also serves words that are new. A
gated recurrent network reads a window in both directions, and attention decides which
words matter. A text's score is that of its most toxic window; windows overlap by half.

Training uses numpy on a bounded sample of labelled texts; scoring runs in Spark tasks.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrox.llm.encoding import slices
from ferrox.llm.workers import kept, send_package
from ferrox.tables import load

WINDOW, STRIDE = 24, 12
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 7, 8
TRIGRAMS = 4096  # rows that the trigrams share by hash
CACHE = 300_000
MARKS = ".,;:!?\"'()"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def bare_words(text: str) -> list[str]:
    return [w.strip(MARKS) for w in text.lower().split()]


@lru_cache(maxsize=CACHE)
def trigram_row(trigram: str) -> int:
    return xxhash.xxh32_intdigest(trigram) % TRIGRAMS


@lru_cache(maxsize=CACHE)
def trigrams(word: str) -> list[int]:
    """Rows of the word's character trigrams; its ends count as characters."""
    word = f"<{word}>"
    return [trigram_row(word[i:i + 3]) for i in range(max(1, len(word) - 2))]


def window_starts(n: int) -> range:
    return range(0, max(1, n - STRIDE), STRIDE)


class ToxicityModel:
    """The network's parameters; ``words`` numbers the known words from 1."""

    def __init__(self, evidence: dict[str, float], seed: int = 5):
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.words = {word: i + 1 for i, word in enumerate(evidence)}
        self.evidence = np.array([0, *evidence.values()], np.float32)
        size = 1 + WORD_SIZE + CHAR_SIZE
        self.p = {"word": normal(len(self.words) + 1, WORD_SIZE), "char": normal(TRIGRAMS, CHAR_SIZE),
                  "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": normal(1)}
        for way in ("f", "b"):  # forwards and backwards
            self.p |= {f"x{way}": 3 * normal(size, 3 * HIDDEN), f"h{way}": 3 * normal(HIDDEN, 3 * HIDDEN),
                       f"c{way}": normal(3 * HIDDEN)}

    def inputs(self, words: list[str]) -> np.ndarray:
        """One row for each word: its evidence, its embedding and that of its trigrams."""
        at = np.array([self.words.get(w, 0) for w in words])
        grams = [trigrams(w) for w in words]
        sizes = np.array([len(g) for g in grams])
        chars = self.p["char"][np.fromiter(chain.from_iterable(grams), np.int64, sizes.sum())]
        means = np.add.reduceat(chars, np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32)
        return np.concatenate([self.evidence[at][:, None], self.p["word"][at], means], 1)

    def read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States (time, row, HIDDEN) after each word; ``x`` (time, row, 3 HIDDEN) are the
        words' inputs to the update, reset and candidate gates."""
        h, n = np.zeros((x.shape[1], HIDDEN), np.float32), HIDDEN
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            u = h @ self.p[f"h{way}"]
            gates = sigmoid(x[t, :, :2 * n] + u[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[t, :, 2 * n:] + reset * u[:, 2 * n:])
            if keep is not None:
                keep.append((t, h, u[:, 2 * n:], update, reset, new))
            h = states[t] = new + update * (h - new)
        return states

    def pool(self, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score, attention and pooled state of each row."""
        weight = states @ self.p["attend"]
        weight = np.exp(np.where(present, weight - weight.max(0), -60))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return sigmoid(pooled @ self.p["out"] + self.p["bias"]), weight, pooled

    def gradients(self, words: list[list[str]], labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss over windows of words, and the scores."""
        size, n = (WINDOW, len(words)), HIDDEN
        present = np.array([[t < len(w) for w in words] for t in range(WINDOW)])
        known, grams = np.zeros(size, np.int64), []
        for b, window in enumerate(words):
            for t, word in enumerate(window):
                known[t, b] = self.words.get(word, 0)
                found = trigrams(word)
                grams += [(t, b, g, 1 / len(found)) for g in found]
        gt, gb, g, share = (np.array(c) for c in zip(*grams))
        chars = np.zeros((*size, CHAR_SIZE), np.float32)
        np.add.at(chars, (gt, gb), self.p["char"][g] * share[:, None].astype(np.float32))
        x = np.concatenate([self.evidence[known][:, :, None], self.p["word"][known], chars], 2) * present[:, :, None]
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.read(x @ self.p[f"x{way}"] + self.p[f"c{way}"], way, kept[way])
                                 for way in "fb"], 2)
        scores, weight, pooled = self.pool(states, present)

        error = (scores - labels) / len(labels)
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_logit = weight * (d_weight - (weight * d_weight).sum(0))
        grad["attend"] = np.einsum("tb,tbh->h", d_logit, states)
        d_states = weight[:, :, None] * d_pooled + d_logit[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for way, part in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
            u, d_h = self.p[f"h{way}"], np.zeros((len(words), n))
            d_gates, d_u = np.zeros((*size, 3 * n), np.float32), np.zeros_like(self.p[f"h{way}"])
            for t, before, candidate, update, reset, new in reversed(kept[way]):
                d_h = d_h + d_states[t, :, part]
                d_new = d_h * (1 - update) * (1 - new ** 2)
                d_update = d_h * (before - new) * update * (1 - update)
                d_reset = d_new * candidate * reset * (1 - reset)
                d_gates[t] = np.concatenate([d_update, d_reset, d_new], 1)
                from_state = np.concatenate([d_update, d_reset, d_new * reset], 1)
                d_u += before.T @ from_state
                d_h = d_h * update + from_state @ u.T
            grad |= {f"h{way}": d_u, f"c{way}": d_gates.sum((0, 1)), f"x{way}": np.einsum("tbi,tbj->ij", x, d_gates)}
            d_x += d_gates @ self.p[f"x{way}"].T
        d_x *= present[:, :, None]
        grad |= {"word": np.zeros_like(self.p["word"]), "char": np.zeros_like(self.p["char"])}
        np.add.at(grad["word"], known, d_x[:, :, 1:1 + WORD_SIZE])
        np.add.at(grad["char"], g, d_x[gt, gb, 1 + WORD_SIZE:] * share[:, None])
        return grad, scores


def word_evidence(texts: list[list[str]], labels: np.ndarray, least: int = 3) -> dict[str, float]:
    """Weight of evidence for toxicity of each word that at least ``least`` texts hold: its
    log odds, less what chance could explain."""
    toxic = Counter(w for words, label in zip(texts, labels) if label for w in set(words))
    clean = Counter(w for words, label in zip(texts, labels) if not label for w in set(words))
    words = [w for w in sorted(toxic.keys() | clean.keys()) if w and toxic[w] + clean[w] >= least]
    t, c = (np.array([n[w] + 0.5 for w in words]) for n in (toxic, clean))
    odds = np.log(t / c) - np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    sure = np.sign(odds) * np.maximum(0, np.abs(odds) - 1.64 * np.sqrt(1 / t + 1 / c))
    return dict(zip(words, np.clip(sure, -3, 3).tolist()))


def train(texts: list[str], labels: np.ndarray, steps: int = 250, batch: int = 256,
          rate: float = 0.01) -> ToxicityModel:
    """Fit to texts with labels 0 and 1. A toxic text teaches with its most telling window,
    a clean one with that and two others. Texts without words are left out."""
    random = np.random.default_rng(11)
    split = [bare_words(t) for t in texts]
    labels = np.array([y for w, y in zip(split, labels) if w], np.float32)
    split = [w for w in split if w]
    evidence = word_evidence(split, labels)
    model, windows, targets = ToxicityModel(evidence), [], []
    for words, label in zip(split, labels):
        found = [words[s:s + WINDOW] for s in window_starts(len(words))]
        telling = max(found, key=lambda window: max(evidence.get(w, 0) for w in window))
        chosen = [telling] if label else [telling, *(found[i] for i in random.integers(len(found), size=2))]
        windows += chosen
        targets += [label] * len(chosen)
    targets = np.array(targets, np.float32)
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.p.items()}
    order = random.permutation(len(windows))
    for step in range(1, steps + 1 if len(windows) else 1):
        part, order = order[:batch], order[batch:]
        if not len(order):
            order = random.permutation(len(windows))
        grad, _ = model.gradients([windows[i] for i in part], targets[part])
        for k, g in grad.items():  # Adam
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            model.p[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                           / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


class ToxicityScorer:
    """Scores texts with one model and remembers the gate inputs of the words it met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.weights = np.concatenate([model.p["xf"], model.p["xb"]], 1)
        self.bias = np.concatenate([model.p["cf"], model.p["cb"]])
        self.slots: dict[str, int] = {}
        self.rows = np.zeros((1 << 16, 6 * HIDDEN), np.float32)
        self.rows[0] = self.bias  # row 0 stands where a window has no word

    def _learn(self, words: list[str]) -> None:
        first = len(self.slots) + 1
        self.slots.update(zip(words, range(first, first + len(words))))
        while len(self.slots) >= len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[first:first + len(words)] = self.model.inputs(words) @ self.weights + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        coded = split.flatten().dictionary_encode()
        words = pc.utf8_trim(coded.dictionary, MARKS).to_numpy(zero_copy_only=False).tolist()
        if len(self.slots) > CACHE:
            self.slots.clear()
        if new := [*{w: 0 for w in words if w not in self.slots}]:
            self._learn(new)
        rows = np.array([self.slots[w] for w in words], np.int64)[coded.indices.to_numpy()]
        offsets = split.offsets.to_numpy()
        starts = [range(a + s.start, a + s.stop, STRIDE) for a, n in zip(offsets, np.diff(offsets))
                  for s in [window_starts(n)]]
        text = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        first = np.fromiter((i for s in starts for i in s), np.int64, len(text))
        scores = np.zeros(len(texts))
        for part in np.array_split(np.arange(len(text)), len(text) // 2048 + 1):
            at = first[part] + np.arange(WINDOW)[:, None]
            present = at < offsets[text[part] + 1]
            x = self.rows[np.where(present, rows[np.where(present, at, 0)], 0)]
            states = np.concatenate([self.model.read(x[:, :, :3 * HIDDEN], "f"),
                                     self.model.read(x[:, :, 3 * HIDDEN:], "b")], 2)
            np.maximum.at(scores, text[part], self.model.pool(states, present)[0])
        return scores


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 6000) -> ToxicityModel:
    """Train on texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) mark: on
    those of at most ``max_docs`` labels, half of them toxic where there are enough, picked
    by a hash of doc_id. Null texts are left out. Without labels every score is near a half."""
    chosen = [labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2) for label in (0, 1)]
    # Labels are picked before texts are read; the picked ones are few, whatever the corpus.
    rows = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return train([r.text for r in rows], np.array([r.toxic for r in rows], np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) for each row's whole text. All
    columns and rows stay; null and empty texts are scored as one window without words."""
    send_package(docs.sparkSession)
    sent, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept(("toxicity", name), lambda: ToxicityScorer(sent.value))
        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null("")):
                rest = batch.slice(at, len(part))
                at += len(part)
                scores = scorer.score(part)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(scores)], [*rest.schema.names, "score"])

    held = docs.drop("score")
    return held.mapInArrow(score, StructType([*held.schema.fields]).add("score", "double"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
