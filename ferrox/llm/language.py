"""Language identification by words, with shorter and shorter character n-grams for
words that were not seen.

A known word counts by its frequency in each language. For another word, its longest
n-grams that are known count instead. Text is judged by the sum over all its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrox.llm.encoding import slices
from ferrox.llm.workers import kept, send_package
from ferrox.tables import load

UNKNOWN = "und"
LONGEST = 4  # characters of an n-gram; a word's ends count as one each
CERTAIN_WORDS = 20  # words after which more of them don't make a score more certain
CACHE = 200_000


def letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


def grams(word: str, n: int) -> list[str]:
    word = f" {word} "
    return [word[i:i + n] for i in range(len(word) - n + 1)]


class LanguageModel:
    """Scores words for ``languages`` from counts: rows of (word, lang, n)."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[str, np.ndarray] = {}
        parts: dict[str, np.ndarray] = {}
        for word, lang, n in zip(counts["word"], counts["lang"], counts["n"]):
            words.setdefault(word, np.zeros(len(column)))[column[lang]] += n
        for word, found in words.items():
            for size in range(1, LONGEST + 1):
                for gram in grams(word, size):
                    if gram in parts:
                        parts[gram] += found
                    else:
                        parts[gram] = found.copy()
        self.words = self._shares(words)
        self.parts = self._shares(parts)

    def _shares(self, counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Log probability of each language given the key, all languages being as common."""
        if not counts:
            return {}
        table = np.stack(list(counts.values())) + 0.5
        table /= table.sum(0)
        return dict(zip(counts, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)))

    def score(self, word: str) -> np.ndarray:
        """Log probabilities of the languages for a word of letters."""
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST, 0, -1):
            known = [self.parts[g] for g in grams(word, size) if g in self.parts]
            if known:
                return sum(known) / len(known)  # a few short arrays: np.mean takes several times as long
        return np.full(len(self.languages), -np.log(max(1, len(self.languages))), np.float32)


class LanguageScorer:
    """Scores texts with one model and remembers the words that it met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.slots: dict[str, int] = {}
        self.rows = np.zeros((1 << 16, len(model.languages) + 1), np.float32)

    def _slot(self, word: str) -> int:
        slot = self.slots[word] = len(self.slots)
        if slot == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        key = letters(word)
        self.rows[slot, 0] = bool(key)
        self.rows[slot, 1:] = self.model.score(key) if key else 0
        return slot

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        if len(self.slots) > CACHE:
            self.slots.clear()
        get = self.slots.get
        slots = [s if (s := get(w)) is not None else self._slot(w)
                 for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        rows = self.rows[np.array(slots, np.int64)][coded.indices.to_numpy()]
        sums = np.add.reduceat(rows, split.offsets.to_numpy()[:-1], axis=0, dtype=np.float64)
        n, logs = sums[:, :1], sums[:, 1:]
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logs = logs / np.maximum(n, 1) * np.minimum(n, CERTAIN_WORDS)
        shares = np.exp(logs - logs.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        found = n[:, 0] > 0
        best = shares.argmax(1)
        return ([self.model.languages[b] if ok else UNKNOWN for b, ok in zip(best, found)],
                np.where(found, shares.max(1), 0.0))


def learn_languages(docs: DataFrame, max_docs: int = 20_000, max_words: int = 15_000) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang) with a language: from about ``max_docs`` of
    them, picked by a hash of doc_id, and from the ``max_words`` most frequent words of each
    language. Repeated rows are picked together; without such rows no language is known."""
    labelled = docs.where("text is not null and lang is not null")
    sample = picked(labelled, labelled.count(), max_docs)
    word = F.regexp_replace(F.lower("word"), r"[^\p{L}]", "")
    counts = sample.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).select(
        "lang", word.alias("word")).where("word != ''").groupBy("word", "lang").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))  # words of the sample only
    return LanguageModel(counts.withColumn("rank", rank).where(F.col("rank") <= max_words).drop("rank").toPandas())


def picked(docs: DataFrame, count: int, max_docs: int) -> DataFrame:
    """About ``max_docs`` of ``count`` rows, by a hash of doc_id; all rows if there are fewer."""
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count))) < max_docs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) for each row's whole text.

    All columns and rows stay. A text that is null or has no letter is ``und`` with score
    0, as is every text if the model has seen no language. Ties go to the language that
    comes first in the alphabet.
    """
    send_package(docs.sparkSession)
    sent, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept(("languages", name), lambda: LanguageScorer(sent.value))
        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null("")):
                langs, scores = scorer.predict(part)
                rest = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(langs, pa.string()), pa.array(scores)],
                                                 [*rest.schema.names, "lang_pred", "score"])

    held = docs.drop("lang_pred", "score")
    schema = StructType([*held.schema.fields]).add("lang_pred", "string").add("score", "double")
    return held.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
