"""Token ids in bit-packed files: each id takes the fewest bits that hold the vocabulary.

A file is blocks of packed ids, then an index of 64-bit integers (byte offset of each
block, key of each document, first id of each document), then a 40-byte tail. Every
block but the last holds ``BLOCK`` ids, so any range of ids is read by seeking to its
blocks and unpacking them with numpy.
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrox.llm.encoding import encoder, slices, tokenizer_file
from ferrox.llm.workers import send_package
from ferrox.session import run_dir
from ferrox.tables import load

MAGIC = b"PACKIDS1"
TAIL = struct.Struct("<8sIIQQQ")  # magic, bits an id, ids a block, blocks, documents, ids
BLOCK = 1 << 16
NO_KEY = -(1 << 63)  # stands for a null key


def pack(ids: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each id, one after the other."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width,
                                    bitorder="little").reshape(count, width)
    return np.packbits(bits.ravel(), bitorder="little").view("<u4")


class PackedFile:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        store, path = pa.fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        magic, self.width, self.block, blocks, docs, self.n_ids = TAIL.unpack(
            self.file.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"not a packed token file: {uri}")
        n = blocks + 1 + 2 * docs + 1
        index = np.frombuffer(self.file.read_at(8 * n, size - TAIL.size - 8 * n), "<i8")
        self.offsets, self.keys, self.starts = np.split(index, [blocks + 1, blocks + 1 + docs])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file; reads only the blocks they lie in."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        parts = [unpack(self.file.read_at(int(self.offsets[b + 1] - self.offsets[b]), int(self.offsets[b])),
                        self.width, min(self.block, self.n_ids - b * self.block)) for b in range(first, last + 1)]
        return np.concatenate(parts)[start - first * self.block:end - first * self.block]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(key, first id, ids) of each document, in about a block's ids at a time."""
        first = 0
        while first < len(self.keys):
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + self.block, "right")) - 1)
            ids = self.ids(int(self.starts[first]), int(self.starts[last]))
            for i in range(first, last):
                at = self.starts[i] - self.starts[first]
                yield int(self.keys[i]), int(self.starts[i]), ids[at:at + self.starts[i + 1] - self.starts[i]]
            first = last


def _write_file(uri: str, width: int, documents: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple:
    """Write batches of (keys, ids, ids a document); returns first key, documents, ids."""
    store, path = pa.fs.FileSystem.from_uri(uri)
    keys, counts, offsets, left, total = [], [], [0], np.zeros(0, np.uint32), 0
    with store.open_output_stream(path) as out:
        for key, ids, count in documents:
            keys.append(key)
            counts.append(count)
            total += len(ids)
            left = np.concatenate([left, ids])
            full = len(left) // BLOCK * BLOCK
            for at in range(0, full, BLOCK):
                offsets.append(offsets[-1] + out.write(pack(left[at:at + BLOCK], width)))
            left = left[full:]
        if len(left):
            offsets.append(offsets[-1] + out.write(pack(left, width)))
        keys = np.concatenate(keys)
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        out.write(np.concatenate([offsets, keys, starts]).astype("<i8").tobytes())
        out.write(TAIL.pack(MAGIC, width, BLOCK, len(offsets) - 1, len(keys), total))
    return int(keys[0]), len(keys), total


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), add ``end_id`` to each and write the
    ids in ascending doc_id order, one file for each range of doc_ids.

    ``folder`` is a path or URI that all executors can write to. Returns the list of
    files, which is itself kept in ``folder``: file_no, uri, n_docs, n_ids, first_id (ids
    in the files before it). A file of a failed or repeated task is in no list.
    A null text has only the end id, a null doc_id comes first, rows that repeat a doc_id
    are ordered by text, and an empty table gives no files.
    """
    uri = folder if "://" in folder else f"file://{folder}" if folder.startswith("/") else folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = max(encode.tokenizer.get_vocab_size() - 1, end_id).bit_length()

        def encoded():
            for batch in batches:
                at = 0
                for part in slices(batch.column("text").fill_null("")):
                    ids, counts = encode.encode(part)
                    ends = np.cumsum(counts)
                    keys = batch.column("doc_id").slice(at, len(part)).fill_null(NO_KEY).to_numpy()
                    at += len(part)
                    yield keys, np.insert(ids, ends, end_id).astype(np.uint32), counts + 1

        documents = encoded()
        head = next(documents, None)
        if head is None:
            return
        name = f"{uri}/{uuid.uuid4().hex}.ids"
        first, n_docs, n_ids = _write_file(name, width, itertools.chain([head], documents))
        yield pa.RecordBatch.from_pylist([{"uri": name, "first_doc": first, "n_docs": n_docs, "n_ids": n_ids}])

    spark = docs.sparkSession
    send_package(spark)
    store, path = pa.fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "uri string, first_doc long, n_docs long, n_ids long").write.parquet(f"{uri}/written")
    # One row a file: numbering them in one task is cheap at any size of the corpus.
    order = Window.orderBy("first_doc", "uri")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{uri}/written").select(
        (F.row_number().over(order) - 1).cast("long").alias("file_no"), "uri", "n_docs", "n_ids",
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id")).write.parquet(f"{uri}/files")
    return spark.read.parquet(f"{uri}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = [(None if key == NO_KEY else key, row["first_id"] + start, len(ids),
                         zlib.crc32(ids.tobytes())) for key, start, ids in PackedFile(row["uri"]).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    send_package(files.sparkSession)
    # One partition a file, whatever the number of files in the list's own table.
    n = max(1, files.count())
    listed = files.sparkSession.range(0, n, 1, n).withColumnRenamed("id", "file_no").join(F.broadcast(files), "file_no")
    return listed.select("uri", "first_id").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and describe each document
    from what is read back."""
    folder = run_dir(spark, "token-files")
    files = write_token_files(load(spark, tables_dir, "documents"), folder,
                              tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(files)
