"""Which tokens of one tokenizer stand where those of another stand, over a whole corpus.

Two tokens are linked where their bytes overlap in a text. For each pair of token ids, an
inverted index holds compressed bitmaps of the documents that link them: one bitmap of all
these documents, and planes for links that a document holds more than once. Population
counts of the bitmaps give how many documents and links a pair has, and the same bitmaps
carry these counts back to the documents.

Texts are cut before single spaces between words. Neither tokenizer has tokens across such
a cut, so each different piece is encoded and aligned once and then looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.encoding import runs, slices, tokenizer_file
from ferrox.llm.workers import kept, send_package
from ferrox.session import run_dir
from ferrox.tables import load

CUT = re.compile(r"(?<=\S) (?=\S)")
ID_BITS = 20  # of a token id
BLOCK_DOCS, BLOCK_LINKS = 1 << 16, 6_000_000  # a block of bitmaps ends at either
DENSE = 4096  # documents from which a bitmap is stored bit by bit, below it as their numbers
CACHE_PIECES, CACHE_LENGTH = 400_000, 40

DOCUMENT = "doc_id long, at int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
INDEX = f"block long, {DOCUMENT}, a int, b int, plane int, docs binary"
RESULT = f"{DOCUMENT}, n_best long, count_sum long".replace("at int, ", "")
RESULT_NAMES = [field.split()[0] for field in RESULT.split(", ")]
LINKS = "shiftleft(1L, greatest(plane - 1, 0))"  # that a place in a plane stands for


class PieceAligner:
    """Aligns pieces of text in a tokenizers file ``path_a`` and a sentencepiece file ``path_b``."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        # A byte-level token writes each byte as one character: printable ones as themselves,
        # the others as characters from 256 on, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(i): i for i in plain} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*plain}))}
        self.bytes_a = {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode()
                        for t, i in self.a.get_vocab().items()}
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.lengths_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.lengths_b = np.array([len(b) for b in self.bytes_b])
        # Ids as text with what may follow them, for the two tokenizers alike.
        self.n_ids = max(len(self.lengths_a), len(self.lengths_b))
        self.texts = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)], object)
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.groups: list[str | None] = []  # of each piece; None if its bytes are not those of its tokens
        self.sizes = np.zeros((0, 4), np.int64)  # tokens a, tokens b, groups, links of each piece
        self.pairs = np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode and align new pieces, each of which follows a space."""
        if not pieces:
            return
        self.slots.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
        spaced = [" " + p for p in pieces]
        a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = self.b.encode(pieces, num_threads=1)
        texts = [t.encode() for t in spaced]
        same = [b"".join(map(self.bytes_a.__getitem__, x)) == t == b"".join(map(self.bytes_b.__getitem__, y))
                for t, x, y in zip(texts, a, b)]
        groups, sizes, pairs = self._align(*([v for v, ok in zip(values, same) if ok] for values in (texts, a, b)))
        rest = iter(groups)
        self.groups += [next(rest) if ok else None for ok in same]
        all_sizes = np.zeros((len(pieces), 4), np.int64)
        all_sizes[np.flatnonzero(same)] = sizes
        self.sizes, self.pairs = np.concatenate([self.sizes, all_sizes]), np.concatenate([self.pairs, pairs])

    def _align(self, texts: list[bytes], a: list[list[int]], b: list[list[int]]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups as text, sizes and linked pairs of pieces; all offsets are in their joined bytes."""
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, n_a), (b, n_b)))
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        marks = np.zeros(ends[-1] + 1 if len(ends) else 1, np.uint8)
        marks[ends_a] |= 1
        marks[ends_b] |= 2
        steps = np.flatnonzero(marks)  # each step between two offsets lies in one token of each kind
        in_a, in_b, cuts = marks[steps] & 1, marks[steps] >> 1, steps[marks[steps] == 3]
        pairs = (ids_a[np.cumsum(in_a, dtype=np.int64) - in_a] << ID_BITS) | ids_b[np.cumsum(in_b, dtype=np.int64) - in_b]
        n_links, n_groups = (np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (steps, cuts))
        # Tokens in the order of their group, those of a first.
        place = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        mark = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2)
        written = self.texts[np.concatenate([ids_a, ids_b])[order] + mark * self.n_ids].tolist()
        last = np.cumsum(n_a + n_b).tolist()
        return (["".join(written[x:y]) for x, y in zip([0, *last], last)],
                np.stack([n_a, n_b, n_groups, n_links], 1), pairs)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Of each text its tokens a, tokens b, groups and links (a row each) and the hash
        of its groups; then all links as (pair, place of the text) in one number."""
        if len(self.slots) > CACHE_PIECES:
            self.forget()
        split = [CUT.split(t) if t else [] for t in texts]
        new = {p: 0 for pieces in split for p in pieces if p not in self.slots}
        long = [p for p in new if len(p) > CACHE_LENGTH]  # they hardly come again, so they are not kept
        self.learn([p for p in new if len(p) <= CACHE_LENGTH])
        n_kept, pairs_kept = len(self.groups), len(self.pairs)
        self.learn(long)
        slots = [[self.slots[p] for p in pieces] for pieces in split]
        groups, hashes = self.groups, []
        for i, found in enumerate(slots):
            parts = [groups[s] for s in found]
            if None in parts:
                parts, slots[i] = [], []
            hashes.append(hashlib.sha256("".join(parts)[:-1].encode()).hexdigest() if parts else "")
        sizes, pairs = self.sizes, self.pairs
        starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
        text = np.repeat(np.arange(len(texts)), [len(s) for s in slots])
        used = np.fromiter((s for found in slots for s in found), np.int64, len(text))
        n, totals = sizes[used, 3], np.zeros((len(texts), 4), np.int64)
        np.add.at(totals, text, sizes[used])
        links = pairs[np.repeat(starts[used] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        for piece in long:
            del self.slots[piece]
        del self.groups[n_kept:]
        self.sizes, self.pairs = self.sizes[:n_kept], self.pairs[:pairs_kept]
        return totals, hashes, links << 16 | np.repeat(text, n)


def bitmaps(places: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Compressed bitmaps of sets of places below 2**16, the set i being the ascending places
    from ``starts[i]`` on: two bytes for each place, or 8,192 bytes with a bit for each."""
    data, sizes, parts = places.astype("<u2"), np.diff(starts, append=len(places)), []
    at = 0
    for i in np.flatnonzero(sizes >= DENSE):
        bits = np.zeros(BLOCK_DOCS, np.uint8)
        bits[places[starts[i]:starts[i] + sizes[i]]] = 1
        parts += [data[at:starts[i]].tobytes(), np.packbits(bits, bitorder="little").tobytes()]
        at = starts[i] + sizes[i]
    lengths = np.where(sizes >= DENSE, BLOCK_DOCS // 8, 2 * sizes)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")),
        pa.py_buffer(b"".join([*parts, data[at:].tobytes()]))]).cast(pa.binary())


def members(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in all ``bitmaps`` of a column, and how many belong to each."""
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8), bitorder="little")).astype("<u2").tobytes()
            if len(b) == BLOCK_DOCS // 8 else b for b in column.to_pylist()]
    return np.frombuffer(b"".join(sets), "<u2"), np.fromiter(map(len, sets), np.int64, len(sets)) // 2


def _rows(n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of the index with the given columns; the others are null."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name]).cast(types[kind]) if name in columns
                                       else pa.nulls(n, types[kind]) for name, kind in fields], [name for name, _ in fields])


def _index_block(block: int, links: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Bitmaps of one block from (pair and place in one number, links): plane 0 has all
    documents with a pair, plane k those for which bit k - 1 of their further links is set."""
    keys, further = (np.concatenate(x) for x in zip(*links))
    order = np.argsort(keys)
    keys, further = keys[order], further[order] - 1
    for plane in range(1 + int(further.max(initial=0)).bit_length()):
        held = keys[further >> plane - 1 & 1 == 1] if plane else keys
        pairs = held >> 16
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        n, found = len(starts), pairs[starts]
        yield _rows(n, block=np.full(n, block), a=found >> ID_BITS, b=found & (1 << ID_BITS) - 1, plane=np.full(n, plane),
                    docs=bitmaps(held & 0xFFFF, starts))


def _index(path_a: str, path_b: str) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", path_a, path_b), lambda: PieceAligner(path_a, path_b))
        block, links, n_docs = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null("")):
                if links and (n_docs + len(part) > BLOCK_DOCS or sum(len(x) for x, _ in links) > BLOCK_LINKS):
                    yield from _index_block(block, links)
                    block, links, n_docs = block + 1, [], 0
                sizes, hashes, found = aligner.align(part.to_pylist())
                yield _rows(len(part), block=np.full(len(part), block), doc_id=batch.column("doc_id").slice(at, len(part)),
                            at=n_docs + np.arange(len(part)), groups_sha256=hashes,
                            **dict(zip(["n_a", "n_b", "n_groups", "n_links"], sizes.T)))
                links.append(np.unique(found + n_docs, return_counts=True))
                n_docs += len(part)
                at += len(part)
        if links:
            yield from _index_block(block, links)

    return index


def index_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text) and write the index: a row for each
    document, with its ``block`` and place ``at`` in it, and a row for each block, pair of
    token ids (a, b) and ``plane``, with the bitmap ``docs`` of places."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "token-links")
    send_package(spark)
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(path_a, path_b), INDEX).write.parquet(folder)
    return spark.read.parquet(folder)


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of token ids: a, b, n_docs and n_links over the whole corpus, from the
    population counts of its bitmaps."""
    size = F.when(F.octet_length("docs") == BLOCK_DOCS // 8, F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2)
    return index.where("plane is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, size)).cast("long").alias("n_docs"),
        F.sum((size * F.expr(LINKS)).cast("long")).alias("n_links"))


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the pairs of each document bring. The rows of a block come together: its
    documents, then the counts of its pairs, then its bitmaps."""
    block, documents, counts, scores = None, [], [], np.zeros((2, BLOCK_DOCS), np.int64)

    def finished() -> Iterator[pa.RecordBatch]:
        for rows in documents:
            best, total = scores[:, rows.column("at").to_numpy()]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in RESULT_NAMES[:-2]), pa.array(best), pa.array(total)],
                                             RESULT_NAMES)

    for batch in batches:
        for rows in runs(batch, "block", "kind"):
            if rows.column("block")[0].as_py() != block:
                yield from finished()
                block, documents, counts = rows.column("block")[0].as_py(), [], []
                scores[:] = 0
            kind = rows.column("kind")[0].as_py()
            if kind == 0:
                documents.append(rows)
                continue
            pairs = rows.column("a").to_numpy().astype(np.int64) << ID_BITS | rows.column("b").to_numpy()
            if kind == 1:
                counts.append(np.stack([pairs, rows.column("n_links").to_numpy(), rows.column("is_best").to_numpy(False)]))
                continue
            if counts:  # these are the first bitmaps of the block
                table, counts = np.concatenate(counts, 1), []
                known, n_links, is_best = table[:, np.argsort(table[0])]
            at = np.searchsorted(known, pairs)
            links = 1 << np.maximum(rows.column("plane").to_numpy().astype(np.int64) - 1, 0)
            places, sizes = members(rows.column("docs"))
            np.add.at(scores[0], places, np.repeat(links * is_best[at], sizes))
            np.add.at(scores[1], places, np.repeat(links * n_links[at], sizes))
    yield from finished()


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_a and n_b (its tokens), n_groups (runs of
    tokens that end together), n_links, groups_sha256, n_best (links whose pair is the most
    frequent one of its token b, ties included) and count_sum (its links' pairs counted over
    the whole corpus).

    ``path_a`` is a byte-level file of tokenizers, ``path_b`` one of sentencepiece, which puts a
    space before a text; the first reads the text with that space too. Texts that are null or
    empty, or that a tokenizer doesn't give back byte for byte, have no tokens: their counts
    are 0 and the hash is ''. Repeated rows count as documents of their own, also with a null
    doc_id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    index = index_links(docs, path_a, path_b)
    folder = run_dir(spark, "token-pairs")
    pair_counts(index).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    highest = pairs.groupBy("b").agg(F.max("n_links").alias("highest"))
    scored = pairs.join(highest, "b").select("a", "b", "n_links", (F.col("n_links") == F.col("highest")).alias("is_best"))
    # Counts go to the blocks that hold a pair, so that the bitmaps move only once.
    wanted = index.where("plane = 0").select("block", "a", "b").join(scored, ["a", "b"])
    rows = index.withColumn("kind", F.when(F.col("plane").isNull(), 0).otherwise(2)).unionByName(wanted.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", "kind").mapInArrow(_score, RESULT)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in all documents."""
    return align_tokenizers(load(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
