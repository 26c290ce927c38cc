"""Join of documents whose sets of word n-grams are alike, by rare n-grams first.

All n-grams have one order, rarest first. Two sets of size n and m with a Jaccard similarity
of p percent share an n-gram among the first n - pn/100 + 1 of the one and as many of the
other, so only documents that share one of these can be linked. Filters on the sets' sizes,
on the positions of the shared n-gram, and on how many n-grams fall in each part of the hash
range then bound how many two sets can have in common. What passes is compared in full.

Documents that pass the filters make up candidate groups, and comparisons in a group look
for links that connect it, not for all pairs. So many near copies cost little more than
their number, and yet every link between two groups is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.components import connected_components
from ferrox.llm.encoding import slices
from ferrox.llm.near_copies import shingle_sets, spanning_links
from ferrox.llm.workers import send_package
from ferrox.session import run_dir
from ferrox.tables import load

BLOCK_DOCS, BLOCK_GRAMS = 1 << 16, 3_000_000  # documents are read in blocks that end at either
RANGE_BYTES = 32 << 20  # of text whose n-grams are counted in one task, by ranges of their hash
PARTS = 32  # of the hash range, in which each set's n-grams are counted for the suffix filter
GROUP_DOCS, GROUP_BYTES = 2048, 64 << 20  # compared in one task

READ = ("block long, range int, grams binary, ranks binary, doc_id long, at int, n_shingles long, "
        "set_hash binary, parts binary")
PREFIXES = ("doc_id long, n_shingles long, set_hash binary, parts binary, grams array<long>, "
            "positions array<long>")


def _read_rows(n: int, **columns) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in READ.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name]).cast(types[kind]) if name in columns
                                       else pa.nulls(n, types[kind]) for name, kind in fields], [f[0] for f in fields])


def packed(grams: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, highest bytes first: these hardly differ and compress well."""
    return np.ascontiguousarray(grams.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _grams(words: int, range_bits: int) -> Callable:
    """A row for each document, and for each block and range of hashes all n-grams of its
    documents: 48 bits of the hash and 16 of the document's place in one number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, n_docs, n_grams = TaskContext.get().partitionId() << 32, [], 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            grams = np.sort(np.concatenate(held))
            ranges = grams >> np.uint64(64 - range_bits)
            starts = np.flatnonzero(np.diff(ranges, prepend=ranges[:1] + np.uint64(1)))
            if len(grams):
                yield _read_rows(len(starts), block=np.full(len(starts), block), range=ranges[starts].astype(np.int64),
                                 grams=[packed(part) for part in np.split(grams, starts[1:])])

        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null("")):
                if held and (n_docs + len(part) > BLOCK_DOCS or n_grams > BLOCK_GRAMS):
                    yield from finished()
                    block, held, n_docs, n_grams = block + 1, [], 0, 0
                sets = shingle_sets(part, words)
                yield _read_rows(
                    len(part), block=np.full(len(part), block), range=np.arange(len(part)) % (1 << range_bits), doc_id=batch.column("doc_id").slice(at, len(part)),
                    at=n_docs + np.arange(len(part)), n_shingles=[len(s) for s in sets],
                    set_hash=[xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    parts=[np.minimum(np.bincount((s & np.uint64(PARTS - 1)).astype(np.int64), minlength=PARTS), 255).astype(
                        np.uint8).tobytes() for s in sets])
                places = np.repeat(n_docs + np.arange(len(part)), [len(s) for s in sets]).astype(np.uint64)
                held.append(np.concatenate([np.zeros(0, np.uint64), *sets]) & ~np.uint64(0xFFFF) | places)
                n_docs, n_grams, at = n_docs + len(part), n_grams + len(places), at + len(part)
        if held:
            yield from finished()

    return read


def grouped(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows of equal ``column``, which come one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)] if len(values) else []
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column(column)[0].as_py() != values[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _together(rows: DataFrame, column: str) -> DataFrame:
    return rows.repartition(column).sortWithinPartitions(column)


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block the n-grams that two documents or more hold, each with a rank that grows
    with their number. Rows of documents stay as they are."""
    for rows in grouped(batches, "range"):
        yield from rows.filter(rows["grams"].is_null()).to_batches()
        rows = rows.filter(rows["grams"].is_valid())
        if not len(rows):
            continue
        parts = [unpacked(g) for g in rows["grams"].to_pylist()]
        grams = np.concatenate(parts)
        _, which, counts = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
        ranks = np.ceil(np.log2(counts + 1)).astype(np.uint8)[which]
        cuts, found = np.cumsum([len(p) for p in parts])[:-1], counts[which] > 1
        for block, part, rank, shared in zip(rows["block"].to_pylist(), parts, np.split(ranks, cuts), np.split(found, cuts)):
            if shared.any():
                yield _read_rows(1, block=[block], grams=[part[shared].tobytes()], ranks=[rank[shared].tobytes()])


def _prefixes(percent: int) -> Callable:
    """The first n-grams of each document with their positions. Those that no other document
    holds are the rarest; they count for the positions, but need no row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "block"):
            docs = rows.filter(rows["grams"].is_null()).sort_by("at")
            shared = rows.filter(rows["grams"].is_valid())
            grams = np.frombuffer(b"".join(shared["grams"].to_pylist()), np.uint64)
            ranks = np.frombuffer(b"".join(shared["ranks"].to_pylist()), np.uint8)
            order = np.lexsort((grams, ranks, grams & np.uint64(0xFFFF)))
            grams = grams[order]
            at = (grams & np.uint64(0xFFFF)).astype(np.int64)
            n = docs["n_shingles"].to_numpy()
            held = np.bincount(at, minlength=len(n))
            position = np.arange(len(at)) - (np.cumsum(held) - held)[at] + (n - held)[at]
            first = position <= n[at] - -(-percent * n[at] // 100)
            at, position, grams = at[first], position[first], grams[first] >> np.uint64(16)
            ends = np.cumsum(np.bincount(at, minlength=len(n)))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield from pa.table({
                **{c: docs[c] for c in ("doc_id", "n_shingles", "set_hash", "parts")},
                "grams": pa.ListArray.from_arrays(offsets, pa.array(grams.astype(np.int64))),
                "positions": pa.ListArray.from_arrays(offsets, pa.array(position, pa.int64()))}).combine_chunks().to_batches()

    return find


def _least_common(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams sets of these sizes must share."""
    return -(-percent * (n + m) // (100 + percent))


def _link_candidates(percent: int) -> Callable:
    """Links that connect all documents of a prefix n-gram that pass the three filters."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "gram"):
            ids, n, position = (rows[c].to_numpy() for c in ("doc_id", "n", "position"))
            parts = np.frombuffer(b"".join(rows["parts"].to_pylist()), np.uint8).reshape(-1, PARTS)
            full = (parts == 255).any(1)  # counts that didn't fit say nothing

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                size, place = n[others], position[others]
                least = _least_common(n[i], size, percent)
                most = np.minimum(place, position[i]) + np.minimum(size - place, n[i] - position[i])
                like = (100 * np.minimum(size, n[i]) >= percent * np.maximum(size, n[i])) & (most >= least)
                left = np.flatnonzero(like)
                common = np.minimum(parts[others[left]], parts[i]).sum(1, dtype=np.int64)
                like[left] = (common >= least[left]) | full[i] | full[others[left]]
                return like

            found = spanning_links(len(ids), similar)
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return link


def _compare(percent: int) -> Callable:
    """Links between documents of a block, from their whole sets. Documents whose ``label`` is
    the same are known to be connected and aren't compared with each other."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "task"):
            ids, label = rows["doc_id"].to_numpy(), rows["label"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                least = _least_common(sizes[i], sizes[others], percent)
                like = (label[others] == label[i]) | (np.minimum(sizes[others], sizes[i]) >= least)
                for at in np.flatnonzero(like & (label[others] != label[i])):
                    other = sets[others[at]]
                    places = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
                    like[at] = (sets[i][places] == other).sum() >= least[at]
                return like

            found = [(ids[a], ids[b]) for a, b in spanning_links(len(ids), similar)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return link


def _components(links: DataFrame, folder: str) -> DataFrame:
    return connected_components(links, folder).select(F.col("node").alias("doc_id"), "component")


def n_parts(rows: Column, size: Column) -> Column:
    """Into how many tasks a group of so many rows and bytes is dealt out."""
    return F.greatest(F.ceil(rows / GROUP_DOCS), F.ceil(size / GROUP_BYTES), F.lit(1).cast("long"))


def link_groups(members: DataFrame, percent: int, folder: str) -> DataFrame:
    """(doc_id, component) of the linked among ``members`` (group, n_parts, doc_id, shingles),
    which are compared within their group.

    A group that is too large for one task is dealt out to ``n_parts``. Then one document of
    each component found there is compared with those of the others. Only what is still apart
    after that, mostly nothing, is compared with the whole group.
    """
    spark = members.sparkSession

    def compare(rows: DataFrame, *task: str) -> DataFrame:
        rows = rows.select(F.xxhash64(*task).alias("task"), "doc_id", "label", "shingles")
        return _together(rows, "task").mapInArrow(_compare(percent), "a long, b long")

    def labelled(links: DataFrame, step: str) -> DataFrame:
        return large.join(_components(links, f"{folder}/{step}"), "doc_id", "left").withColumn(
            "label", F.coalesce("component", "doc_id")).drop("component")

    def across(rows: DataFrame, small: Column) -> DataFrame:
        """Compare the ``small`` side of each group with all its rows, two parts at a time."""
        rows = rows.drop("n_parts").withColumn("small", small)
        counts = rows.groupBy("group").agg(
            n_parts(F.count("*"), F.sum(F.octet_length("shingles"))).alias("n_parts"),
            n_parts(F.count_if("small"), F.sum(F.when(F.col("small"), F.octet_length("shingles")))).alias("n_small"))
        part, small_part = (F.pmod(F.xxhash64("doc_id", F.lit(n)), n) for n in ("n_parts", "n_small"))
        pair = lambda s, p: F.struct(s.cast("long").alias("s"), p.cast("long").alias("p"))
        with_all = F.when(F.col("small"), F.expr("sequence(0, n_parts - 1)")).otherwise(F.expr("array(0L)"))
        pairs = F.array_union(F.transform(F.expr("sequence(0, n_small - 1)"), lambda s: pair(s, part)),
                              F.transform(with_all, lambda p: pair(F.when(F.col("small"), small_part).otherwise(0),
                                                                   F.when(F.col("small"), p).otherwise(part))))
        return compare(rows.join(counts, "group").withColumn("pair", F.explode(pairs)), "group", "pair")

    links = compare(members.withColumn("label", F.col("doc_id")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "n_parts")), "group", "part")
    links.write.parquet(f"{folder}/inside")
    links = spark.read.parquet(f"{folder}/inside")
    large = members.where("n_parts > 1")
    if not large.isEmpty():
        links = links.unionByName(across(labelled(links, "parts").where("label = doc_id"), F.lit(True)))
        links.write.parquet(f"{folder}/firsts")
        links = spark.read.parquet(f"{folder}/firsts")
        apart = labelled(links, "joined")
        main = apart.groupBy("group", "label").agg(F.count("*").alias("n")).groupBy("group").agg(
            F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("n_labels")).where("n_labels > 1")
        links = links.unionByName(across(apart.join(main, "group"), F.col("label") != F.col("main")))
    return _components(links, f"{folder}/all")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to, its own included.

    Documents are linked if their sets of ``words``-word shingles have at least ``percent``
    percent of their union in common. Fewer words are one shingle. Texts without words, null
    or empty, are linked with nothing, and neither are rows with a null doc_id, which get no
    component. Repeated rows are one document. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "similar-documents")
    send_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    grams = texts.mapInArrow(_grams(words, 8 + (size // (RANGE_BYTES << 8)).bit_length()), READ)
    shared = _together(grams, "range").mapInArrow(_shared_grams, READ)
    _together(shared, "block").mapInArrow(_prefixes(percent), PREFIXES).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")

    # Texts with the same set are one class, known by its smallest doc_id.
    named = documents.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    prefixes = named.where("size(grams) > 0").join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    entries = prefixes.select("doc_id", F.col("n_shingles").alias("n"), "parts", F.explode(F.arrays_zip("grams", "positions")).alias("entry")).select(
        F.col("entry.grams").alias("gram"), "doc_id", "n", F.col("entry.positions").alias("position"), "parts")
    holders = entries.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    close = _together(entries.join(holders.where(F.col("holders") <= GROUP_DOCS), "gram").drop("holders"), "gram").mapInArrow(
        _link_candidates(percent), "a long, b long")
    # Documents that begin with an n-gram of very many others are one candidate group, as far
    # as their sizes allow: each is linked to the first of its size class and of the next.
    size_class = F.floor(F.log("n") / -np.log(percent / 100)).cast("long")
    many = entries.select("gram", "doc_id", size_class.alias("size")).join(holders.where(F.col("holders") > GROUP_DOCS), "gram")
    lead = many.groupBy("gram", "size").agg(F.min("doc_id").alias("b"))
    leads = lead.unionByName(lead.withColumn("size", F.col("size") - 1))
    close = close.unionByName(many.join(leads, ["gram", "size"]).select(F.col("doc_id").alias("a"), "b"))
    candidates = _components(close, f"{folder}/candidates")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                sets = pa.array([s.tobytes() for s in shingle_sets(part, words)], pa.binary())
                rest = batch.slice(at, len(part)).select(["group", "n_parts", "doc_id"])
                yield pa.RecordBatch.from_arrays([*rest.columns, sets], [*rest.schema.names, "shingles"])
                at += len(part)

    sizes = candidates.join(prefixes.select("doc_id", "n_shingles"), "doc_id").groupBy("component").agg(
        n_parts(F.count("*"), 8 * F.sum("n_shingles")).alias("n_parts"))
    candidates.join(sizes, "component").withColumnRenamed("component", "group").join(texts.dropna(), "doc_id").select(
        "group", "n_parts", "doc_id", "text").mapInArrow(
        with_sets, "group long, n_parts long, doc_id long, shingles binary").write.parquet(f"{folder}/sets")
    components = link_groups(spark.read.parquet(f"{folder}/sets"), percent, f"{folder}/links").withColumnRenamed(
        "doc_id", "class_id")
    found = classes.join(components, "class_id", "left").select("set_hash", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return documents.select("doc_id", "n_shingles", "set_hash").join(found, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(load(spark, tables_dir, "documents"))
