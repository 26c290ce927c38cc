"""Near copies of documents: texts whose sets of word shingles are 80 percent the same.

Texts with equal sets become one class. MinHash samples of each class give band keys,
and are folded into an odd sketch: a bitmap in which each sample flips one bit, so that
the bits in which two sketches differ estimate how far apart the sets are. Classes that
share a band key are compared by sketch, which leaves small candidate groups; inside
those, links are confirmed on the full sets.

Comparisons happen in blocks of bounded size and give at most one link for each member
of a block, so a large group of copies costs neither a large task nor a row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.components import connected_components
from ferrox.llm.encoding import slices
from ferrox.llm.workers import forget_kept, send_package
from ferrox.session import run_dir
from ferrox.tables import load

BANDS, ROWS = 25, 5  # at 80 percent similarity, 1 pair in 20,000 shares no band
SAMPLES = 128
BITS = 512  # of an odd sketch
MARGIN = 0.16  # four standard errors of a similarity estimated from a sketch
BLOCK = 2048  # members of a block come from at most two parts of this size
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 32, (SAMPLES, 2), np.uint32) | np.uint32(1)
SKETCHES = "doc_id long, n_shingles long, set_hash binary, bands array<long>, sketch binary"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its set of ``words``-word shingles, as sorted 64-bit hashes. Words are
    what ASCII white space separates, with A-Z in lower case. Fewer words are one shingle;
    a text without words has none."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = split.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)],
                      np.uint64)[coded.indices.to_numpy()]
    rolled = hashes.copy()
    for i in range(1, words):
        rolled[:len(rolled) - i] = rolled[:len(rolled) - i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    rolled ^= rolled >> np.uint64(32)
    ends = split.offsets.to_numpy()
    sets = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        elif end - start > 1 or coded.dictionary[coded.indices[start].as_py()].as_py():
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """SAMPLES minima for each non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in MULTIPLIERS], axis=1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(29))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A bitmap of BITS bits for each row: bit i is set if an odd number of the row's
    samples fall on it."""
    numbered = samples.astype(np.uint64) | (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    counts = np.zeros((len(samples), BITS), np.uint8)
    np.add.at(counts, (np.arange(len(samples))[:, None], _mixed(numbered) % np.uint64(BITS)), 1)
    return np.packbits(counts & 1, axis=1)


def most_different_bits(similarity: float) -> int:
    """In how many bits sketches of sets of this similarity differ, on average."""
    return int(BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * SAMPLES * (1 - similarity))))


def _sketch(words: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null("")):
                sets = shingle_sets(part, words)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands, bits = [None] * len(sets), [None] * len(sets)
                if full:
                    samples = _samples([sets[i] for i in full])
                    keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(full), 1), np.uint64)
                    for row in range(ROWS):
                        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + samples[:, row:BANDS * ROWS:ROWS])
                    for i, key, bit in zip(full, keys.view(np.int64), odd_sketches(samples)):
                        bands[i], bits[i] = key, bit.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(part)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                    ["doc_id", "n_shingles", "set_hash", "bands", "sketch"])
                at += len(part)

    return sketch


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``block``, which come one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column("block")[0].as_py() != block[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _bitmaps(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all that ``similar`` connects. ``similar(i, others)`` says which
    of the others are like i; members that have been reached are not compared again."""
    links, left = [], np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            like = similar(reached.pop(), left)
            links += [(int(i), int(root)) for i in left[like]]
            reached += left[like].tolist()
            left = left[~like]
    return links


def _link_by_sketch(most_bits: int) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            bits = _bitmaps(group["sketch"])
            ids = group["doc_id"].to_numpy()
            found = spanning_links(len(ids), lambda i, others: np.bitwise_count(
                bits[others] ^ bits[i]).sum(1) <= most_bits)
            if found:
                yield _links(ids, found)

    return link


def _links(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(found).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _link_by_set(most_bits: int, percent: int) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids, bits = group["doc_id"].to_numpy(), _bitmaps(group["sketch"])
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                like = np.bitwise_count(bits[others] ^ bits[i]).sum(1) <= most_bits
                for at in np.flatnonzero(like):
                    other = sets[others[at]]
                    places = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
                    both = int((sets[i][places] == other).sum())
                    like[at] = 100 * both >= percent * (sizes[i] + len(other) - both)
                return like

            found = spanning_links(len(ids), similar)
            if found:
                yield _links(ids, found)

    return link


def _blocks(members: DataFrame, group: str, *columns: str) -> DataFrame:
    """Deal the members of each group out to blocks, so that every two members meet in
    one. A group of up to BLOCK members (``n``) is one block; a larger one is cut into
    parts, and every two parts are a block."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("_parts")).cast("int")
    df = members.withColumn("_parts", parts).withColumn("_part", part)
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(F.filter(
        F.sequence(F.lit(0), F.col("_parts") - 1), lambda i: i != F.col("_part")))
    df = df.withColumn("_other", F.explode(others))
    block = F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other"))
    return df.select(block.alias("block"), "doc_id", *columns)


def _together(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("block").sortWithinPartitions("block", "doc_id")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to, its own included) and kept (doc_id is component_id).

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` percent of their union in common. Texts without words are linked with
    nothing, and neither are rows with a null doc_id, which are kept with a null
    component. Repeated rows are one document. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-copies")
    send_package(spark)
    most_bits = most_different_bits(percent / 100 - MARGIN)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(_sketch(words), SKETCHES).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # Texts with the same set are one class, known by its smallest doc_id.
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    firsts = named.join(classes.select(F.col("class_id").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"],
                        "left_semi").dropDuplicates(["doc_id"])
    firsts.select("doc_id", "bands", "sketch").write.parquet(f"{folder}/classes")
    firsts = spark.read.parquet(f"{folder}/classes")

    keys = firsts.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "key").join(firsts.select("doc_id", "sketch"), "doc_id")
    close = _together(_blocks(members, "key", "sketch")).mapInArrow(_link_by_sketch(most_bits), "a long, b long")
    candidates = connected_components(close, f"{folder}/candidates")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    members = candidates.join(sizes, "component").withColumnRenamed("node", "doc_id").join(
        firsts.select("doc_id", "sketch"), "doc_id")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                sets = pa.array([s.tobytes() for s in shingle_sets(part, words)], pa.binary())
                rest = batch.slice(at, len(part)).select(["component", "n", "doc_id", "sketch"])
                yield pa.RecordBatch.from_arrays([*rest.columns, sets], [*rest.schema.names, "shingles"])
                at += len(part)

    full = members.join(texts.dropna(), "doc_id").dropDuplicates(["doc_id"]).select(
        "component", "n", "doc_id", "sketch", "text").mapInArrow(
        with_sets, "component long, n long, doc_id long, sketch binary, shingles binary")
    confirmed = _together(_blocks(full, "component", "sketch", "shingles")).mapInArrow(
        _link_by_set(most_bits, percent), "a long, b long")
    components = connected_components(confirmed, f"{folder}/links").select(
        F.col("node").alias("class_id"), F.col("component"))

    found = classes.join(components, "class_id", "left").select(
        "set_hash", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_hash").join(found, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, by shingles of four words."""
    return near_copies(load(spark, tables_dir, "documents"), words=4)
