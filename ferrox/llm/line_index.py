"""Removing lines that many documents repeat, with an index that can also forget documents.

The index keeps exact references (which document holds which line), how many documents
refer to each line, and cuckoo filters of the lines that are repeated too often, one
filter for each shard of line hashes. Adding or deleting documents changes the counts;
lines that pass the limit enter their filter, and lines that fall below it leave it
again, which cuckoo filters allow. To clean documents, references are looked up in the
filters first, and only those found there are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.workers import forget_kept, send_package
from ferrox.session import run_dir
from ferrox.tables import load

SPACES = " \t\n\x0b\f\r"
SLOTS = 4  # fingerprints a bucket
MAX_MOVES = 200
SPREAD = 32  # parts of a line's references
BROADCAST_BYTES = 32 << 20  # filters sent to the executors at once


def line_key(line: str, least: int) -> bytes | None:
    """16-byte hash of a line without outer white space and with A-Z in lower case; none
    for a line under ``least`` characters."""
    line = line.strip(SPACES)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least else None


class CuckooFilter:
    """Approximate set of 64-bit hashes that supports deletion. It never misses a member:
    hashes that find no slot are kept in full beside the table."""

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.rest: list[int] = []

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and both buckets of each hash."""
        mask = np.uint64(len(self.table) - 1)
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes & mask).astype(np.int64)
        return marks, first, first ^ self._step(marks)

    def _step(self, marks: np.ndarray) -> np.ndarray:
        return ((marks.astype(np.uint64) * np.uint64(0x5BD1E995)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        for value, mark, first, second in zip(hashes.tolist(), *self._places(hashes)):
            for bucket in (first, second):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                if not self._move(second, mark):
                    self.rest.append(value)

    def _move(self, bucket: int, mark: np.uint16) -> bool:
        """Make room by moving fingerprints to their other bucket; undone if it fails."""
        moved = []
        for turn in range(MAX_MOVES):
            slot = turn % SLOTS
            moved.append((bucket, slot, self.table[bucket, slot]))
            self.table[bucket, slot], mark = mark, self.table[bucket, slot]
            bucket ^= int(self._step(mark))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        for bucket, slot, mark in reversed(moved):
            self.table[bucket, slot] = mark
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added before."""
        for value, mark, first, second in zip(hashes.tolist(), *self._places(hashes)):
            if value in self.rest:
                self.rest.remove(value)
                continue
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        found = (self.table[first] == marks[:, None]).any(1) | (self.table[second] == marks[:, None]).any(1)
        return found | np.isin(hashes, np.array(self.rest, np.uint64)) if self.rest else found

    def to_bytes(self) -> bytes:
        return np.uint64([len(self.table), *self.rest]).tobytes() + self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls(0)
        buckets = int(np.frombuffer(data, np.uint64, 1)[0])
        rest = (len(data) - 8 - buckets * SLOTS * 2) // 8
        made.rest = np.frombuffer(data, np.uint64, rest, 8).tolist()
        made.table = np.frombuffer(data, np.uint16, offset=8 + 8 * rest).reshape(buckets, SLOTS).copy()
        return made


class LineIndex:
    """Index of the lines of at least ``least_chars`` characters in a shared ``folder``.

    Each change writes a new generation of counts and filters, so a failed change leaves
    the last one as it was. Documents are known by doc_id; rows with a null doc_id are
    not indexed, a repeated row counts once, and a document is added only once, or again
    after it was deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, least_chars: int = 40, min_docs: int = 5,
                 shards: int = 64):
        self.spark, self.folder = spark, folder
        self.least_chars, self.min_docs, self.shards = least_chars, min_docs, shards
        self.references: list[str] = []  # folders of (shard, key, doc_id, added), the generation
        self.deleted: list[str] = []  # folders of (shard, key, doc_id, deleted), the generation
        self.generation = 0
        send_package(spark)

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.folder}/{name}-{self.generation}"
        df.write.parquet(path)
        return path

    def _lines(self, docs: DataFrame) -> DataFrame:
        least = self.least_chars

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forget_kept()
            for batch in batches:
                found = [(doc, key) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                         for key in {line_key(line, least) for line in text.split("\n")} if key]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for _, key in found], pa.binary()), pa.array([doc for doc, _ in found], pa.int64())],
                    ["key", "doc_id"])

        held = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
        hash_of = F.conv(F.hex(F.substring("key", 1, 8)), 16, -10).cast("long")
        return held.mapInArrow(keys, "key binary, doc_id long").select(
            F.pmod(hash_of, F.lit(self.shards)).cast("int").alias("shard"), "key", "doc_id")

    def insert(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text)."""
        self.generation += 1
        self.references.append(self._write(
            self._lines(docs).withColumn("added", F.lit(self.generation)), "references"))
        self._change(self.spark.read.parquet(self.references[-1]), 1)

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget documents (doc_id) that were added before."""
        gone = self._held().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        self.generation += 1
        gone = gone.select("shard", "key", "doc_id", F.lit(self.generation).alias("deleted"))
        gone = self._write(gone, "gone")
        self.deleted.append(gone)
        self._change(self.spark.read.parquet(gone), -1)

    def _held(self) -> DataFrame:
        """References of all documents, but those added before their document was deleted."""
        held = self.spark.read.parquet(*self.references)
        if self.deleted:
            gone = self.spark.read.parquet(*self.deleted).groupBy(F.col("doc_id").alias("gone")).agg(
                F.max("deleted").alias("deleted"))
            hidden = (F.col("doc_id") == F.col("gone")) & (F.col("added") < F.col("deleted"))
            held = held.join(gone, hidden, "left_anti")
        return held

    def _change(self, references: DataFrame, sign: int) -> None:
        """Update the counts, then each filter by the lines that crossed the limit."""
        changed = references.distinct().groupBy("shard", "key").agg((sign * F.count("*")).alias("change"))
        counts = changed.withColumn("before", F.lit(0).cast("long"))
        if self.generation > 1:
            before = self.spark.read.parquet(f"{self.folder}/counts-{self.generation - 1}")
            counts = counts.unionByName(before.select("shard", "key", F.lit(0).cast("long").alias("change"),
                                                      F.col("n_docs").alias("before")))
            counts = counts.groupBy("shard", "key").agg(F.sum("change").alias("change"),
                                                        F.sum("before").alias("before"))
        counts = self.spark.read.parquet(self._write(counts.select(
            "shard", "key", "before", (F.col("before") + F.col("change")).alias("n_docs")).where(
            "n_docs > 0 or before > 0"), "counts"))
        now, was = F.col("n_docs") >= self.min_docs, F.col("before") >= self.min_docs
        crossed = counts.where(now != was).select("shard", "key", now.alias("enters"))
        if self.generation > 1:
            filters = self.spark.read.parquet(f"{self.folder}/filters-{self.generation - 1}")
        else:
            # An Arrow table needs no Python workers of its own, as a list would.
            filters = self.spark.createDataFrame(pa.schema({"shard": pa.int32(), "filter": pa.binary()}).empty_table())

        def updated(shard: tuple, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            hashes = np.frombuffer(b"".join(key[8:] for key in keys["key"]), np.uint64)
            enters = keys["enters"].to_numpy(bool)
            members = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter(2 * len(keys))
            members.delete(hashes[~enters])
            members.add(hashes[enters])
            return pd.DataFrame({"shard": [shard[0]], "filter": [members.to_bytes()]})

        both = filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
        self._write(both.applyInPandas(updated, "shard int, filter binary"), "filters")

    def _maybe_repeated(self) -> DataFrame:
        """References that a filter holds: all repeated lines, and few others. Filters go
        to the executors in groups of bounded size, each for its own shards."""
        filters = self.spark.read.parquet(f"{self.folder}/filters-{self.generation}")
        groups: list[list[int]] = [[]]
        size = 0
        for shard, n in filters.select("shard", F.length("filter")).orderBy("shard").collect():
            if size + n > BROADCAST_BYTES and groups[-1]:
                groups.append([])
                size = 0
            groups[-1].append(shard)
            size += n
        found = None
        for shards in groups:
            held = filters.where(F.col("shard").isin(shards)).collect()
            sent = self.spark.sparkContext.broadcast({row.shard: bytes(row.filter) for row in held})

            def look_up(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                members = {shard: CuckooFilter.from_bytes(data) for shard, data in sent.value.items()}
                for batch in batches:
                    shard = batch.column("shard").to_numpy()
                    hashes = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint64)[1::2]
                    keep = np.zeros(len(shard), bool)
                    for s in np.unique(shard):
                        at = np.flatnonzero(shard == s)
                        keep[at] = members[s].contains(hashes[at])
                    yield batch.filter(pa.array(keep))

            part = self._held().select("shard", "key", "doc_id").where(F.col("shard").isin(shards)).mapInArrow(
                look_up, "shard int, key binary, doc_id long")
            found = part if found is None else found.unionByName(part)
        return found

    def repeated_lines(self) -> DataFrame:
        """(doc_id, keys): the lines each document loses because at least ``min_docs``
        documents hold them. The document with the largest doc_id keeps them."""
        found = self.spark.read.parquet(self._write(self._maybe_repeated().distinct(), "found"))
        repeated = found.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")).where(
            F.col("n_docs") >= self.min_docs)
        # The repeated lines are few and their references many: spread each line's over tasks.
        found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
        repeated = repeated.select("key", "last_doc", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
        return found.join(repeated, ["key", "part"]).where("doc_id != last_doc").groupBy("doc_id").agg(
            F.collect_set("key").alias("keys"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without their repeated lines, with n_lines before and n_dropped. All
        other columns and all rows stay; a null text stays null and counts as one empty line."""
        least = self.least_chars
        lost = self.repeated_lines().select(F.col("doc_id").alias("_of_doc"), F.col("keys").alias("_keys"))

        @F.pandas_udf("text string, n_dropped long")
        def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
            kept, dropped = [], []
            for text, gone in zip(texts, keys):
                lines = text.split("\n") if text is not None else []
                gone = set(gone) if text is not None else ()
                stay = [line for line in lines if line_key(line, least) not in gone]
                kept.append("\n".join(stay) if text is not None else None)
                dropped.append(len(lines) - len(stay))
            return pd.DataFrame({"text": kept, "n_dropped": dropped})

        # Spark would move a later filter on the text below a deterministic function, and call it again there.
        without = without.asNondeterministic()
        joined = docs.join(lost, F.col("doc_id") == F.col("_of_doc"), "left")
        n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
        # Only the texts that change go to Python.
        changed = joined.withColumn("_new", without(F.when(F.col("_keys").isNotNull(), F.col("text")), "_keys"))
        return changed.select(*(F.coalesce("_new.text", "text").alias("text") if c == "text" else F.col(c)
                                for c in docs.columns if c not in ("n_lines", "n_dropped")),
                              F.coalesce(n_lines, F.lit(1)).cast("long").alias("n_lines"),
                              F.col("_new.n_dropped").alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Index all of ``docs`` in a new folder and clean them."""
    index = LineIndex(docs.sparkSession, run_dir(docs.sparkSession, "line-index"), least_chars, min_docs)
    index.insert(docs)
    return index.clean(docs)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated lines, as line counts and a hash."""
    cleaned = without_repeated_lines(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
