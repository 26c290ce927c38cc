"""Packing documents into training sequences next to documents on the same subject.

Documents that share words are brought into the same shard. Each shard has a BM25
inverted index of its token ids; a seed document's best unused neighbours fill its
window, and a document that crosses the end of a window is continued in the next one,
as its seed. Only the last sequence of a task can be shorter than the window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.encoding import encoder, slices, tokenizer_file
from ferrox.llm.workers import release_memory, send_package
from ferrox.session import run_dir
from ferrox.tables import load

WHITE_SPACE = r"[\x20\x09-\x0D]+"
K1, B = 1.2, 0.75  # the usual BM25 constants
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def subject_key(text: Column) -> Column:
    """The smallest hash of the text's words: equal for two texts with a probability
    that is the share of words they have in common."""
    words = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.array_min(F.transform(words, lambda w: F.xxhash64(w)))


class Bm25Index:
    """Inverted index of one shard. ``lengths`` are ids a document, ``ids`` those of all."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, query_terms: int):
        n = len(lengths)
        self.n, self.query_terms = n, query_terms
        docs = np.repeat(np.arange(n), lengths)
        pairs, counts = np.unique(ids.astype(np.int64) * n + docs, return_counts=True)
        terms, self.docs = pairs // n, pairs % n
        self.terms, self.starts = np.unique(terms, return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))
        df = self.ends - self.starts
        self.idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths[self.docs] / max(1.0, lengths.mean()))
        self.scores = np.repeat(self.idf, df) * counts * (K1 + 1) / (counts + norm)

    def neighbours(self, ids: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused documents, best first, by the rarest ``query_terms`` terms of ``ids``."""
        at = np.searchsorted(self.terms, np.unique(ids))
        at = at[np.argsort(-self.idf[at], kind="stable")[:self.query_terms]]
        postings = np.concatenate([np.arange(self.starts[t], self.ends[t]) for t in at] or [np.zeros(0, np.int64)])
        scores = np.bincount(self.docs[postings], self.scores[postings], self.n) * unused
        best = np.argsort(-scores, kind="stable")
        return best[scores[best] > 0]


class Packer:
    """Fills windows shard after shard; a window left open goes on in the next shard."""

    def __init__(self, window: int, first_sequence: int, query_terms: int = 24):
        self.window, self.sequence, self.used = window, first_sequence, 0
        self.query_terms = query_terms

    def _place(self, doc: int, ids: np.ndarray, pieces: list) -> bool:
        """Append a document; true if it reached into a new window."""
        start, opened = 0, False
        while start < len(ids):
            if self.used == self.window:
                self.sequence, self.used, opened = self.sequence + 1, 0, True
            length = min(len(ids) - start, self.window - self.used)
            pieces.append((doc, start, length, self.sequence, self.used))
            start, self.used = start + length, self.used + length
        return opened

    def pack(self, ids: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(document, start, length, sequence, offset) of each piece of the shard."""
        index = Bm25Index(ids, lengths, self.query_terms)
        ends = np.cumsum(lengths)
        unused = np.ones(len(lengths), bool)
        pieces: list = []
        for first in range(len(lengths)):
            if not unused[first]:
                continue
            unused[first] = False
            self._place(first, ids[ends[first] - lengths[first]:ends[first]], pieces)
            seed = first
            while seed is not None:
                near, seed = index.neighbours(ids[ends[seed] - lengths[seed]:ends[seed]], unused), None
                for doc in near:
                    unused[doc] = False
                    if self._place(doc, ids[ends[doc] - lengths[doc]:ends[doc]], pieces):
                        seed = doc  # it opened the window, so its neighbours come next
                        break
        return pieces


def pack_by_subject(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
                    shard_ids: int = 1 << 20) -> DataFrame:
    """Pack the ids of every text of ``docs`` (doc_id, text) into sequences of ``window``.

    Returns a row for each piece of a document: its doc_id, start in the document,
    length, ids (little-endian, 32 bits each) with their crc32, the document's ids in
    all, and its place (sequence_id, offset). Each document ends with ``end_id``, so a
    null or empty text is one id. Repeated rows are documents of their own. A shard holds
    ``shard_ids`` ids, or one longer document. An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        keys, parts, counts, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            ids, lengths, doc_ids = np.concatenate(parts), np.concatenate(counts), pa.concat_arrays(keys)
            pieces = np.array(packer.pack(ids, lengths), np.int64).reshape(-1, 5)
            doc, start, length, sequence, offset = pieces.T
            first = (np.cumsum(lengths) - lengths)[doc] + start
            data = [ids[a:a + n].astype("<u4").tobytes() for a, n in zip(first, length)]
            crc = pa.array(map(zlib.crc32, data), pa.int64())
            return pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length), crc, pa.array(lengths[doc]),
                 pa.array(sequence), pa.array(offset), pa.array(data, pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null(""), 1 << 20):
                ids, count = encode.encode(part)
                parts.append(np.insert(ids, np.cumsum(count), end_id).astype(np.uint32))
                counts.append(count + 1)
                keys.append(batch.column("doc_id").slice(at, len(part)))
                at += len(part)
                held += len(parts[-1])
                if held >= shard_ids:
                    yield shard()
                    keys, parts, counts, held = [], [], [], 0
                    release_memory()
        if held:
            yield shard()

    spark = docs.sparkSession
    send_package(spark)
    # Range partitioning reads its input twice, so the subjects are written first: hashing all words costs more.
    folder = run_dir(spark, "packing")
    subjects = docs.select(F.col("doc_id").cast("long"), "text", subject_key(F.col("text")).alias("subject"))
    subjects.write.parquet(folder)
    subjects = spark.read.schema(subjects.schema).parquet(folder)
    # Ranges of (subject, doc_id) are even however many texts share a subject.
    return (subjects.repartitionByRange("subject", "doc_id").sortWithinPartitions("subject", "doc_id", "text")
            .select("doc_id", "text").mapInArrow(pack, PIECES))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 ids; id 2 ends a document."""
    pieces = pack_by_subject(load(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.drop("ids")
