"""A Merkle manifest of a table: one digest for the whole table, and a proof for each row.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a
last tree. A level is built by joining its nodes with their siblings, whose indices follow
from a node's own; the nodes in slot zero of each run then give the parents. The proof of
a row holds the digests of all siblings on its way to the root. Whoever has the row and
its proof can compute the root again, and a changed row gives another root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.operators.sequences import with_positions
from ferrox.session import run_dir
from ferrox.tables import load

DIGEST = 32  # bytes
LEVEL = "tree string, i long, size long, digest binary, others binary"
WRITE_EVERY = 8  # joined levels of proofs after which lineage is cut
SMALL = 100_000  # nodes of a level that one task joins with no shuffle


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def hexadecimal(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: of each value its length in UTF-8 bytes, a colon and the value as
    text, and ``-`` for null. So no two different rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)))


def _gathered(level: DataFrame, n_nodes: int) -> DataFrame:
    """A level as its joins read it: in one task if it is small, else as it is."""
    return level.coalesce(1).hint("merge") if n_nodes <= SMALL else level


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, i, size, digest) with ``others``: the digests of the other nodes of
    its run, from left to right, as one binary value."""
    others = nodes.select(F.col("tree").alias("_tree"), F.col("i").alias("_i"), F.col("digest").alias("_digest"))
    if fanout == 2:
        joined = nodes.join(others, (F.col("tree") == F.col("_tree")) & (F.col("i").bitwiseXOR(F.lit(1)) == F.col("_i")),
                            "left")
        return joined.select(*nodes.columns, F.coalesce("_digest", F.lit(b"")).alias("others"))
    slot = F.col("i") % fanout
    wanted = nodes.withColumn("_wanted", F.explode(F.expr(f"sequence(1, {fanout - 1})"))).withColumn(
        "_wanted", F.col("i") - slot + (slot + F.col("_wanted")) % fanout)
    joined = wanted.join(others, (F.col("tree") == F.col("_tree")) & (F.col("_wanted") == F.col("_i")), "left")
    runs = joined.groupBy(*nodes.columns).agg(F.sort_array(F.collect_list(
        F.when(F.col("_i").isNotNull(), F.struct("_i", "_digest")))).alias("_run"))
    return runs.select(*nodes.columns, F.aggregate("_run", F.lit(b""), lambda a, x: F.concat(a, x["_digest"])).alias("others"))


def _insert(others: Column, own: Column, slot: Column) -> Column:
    """The digests of a whole run: ``own`` at its ``slot`` among the ``others``."""
    return F.concat(F.substring(others, F.lit(1), slot * DIGEST), own,
                    F.substring(others, slot * DIGEST + 1, F.octet_length(others)))


def build_trees(leaves: DataFrame, folder: str, fanout: int = 2) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, i, size, digest), each written below
    ``folder``: its nodes with ``others``, the digests of their siblings. ``i`` numbers a
    tree's nodes from 0 and ``size`` counts them. The root is the node of a level of size 1."""
    spark = leaves.sparkSession
    largest, n_nodes, n_trees = leaves.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*"), F.count_if(F.col("i") == 0)).first()
    levels, nodes = [], leaves
    while True:
        path = f"{folder}/{len(levels)}"
        _with_siblings(_gathered(nodes, n_nodes), fanout).write.parquet(path)
        levels.append(_gathered(spark.read.schema(LEVEL).parquet(path) if levels else spark.read.parquet(path), n_nodes))
        if largest <= 1:
            return levels
        largest, n_nodes = -(-largest // fanout), n_nodes // fanout + n_trees
        nodes = levels[-1].where((F.col("size") > 1) & (F.col("i") % fanout == 0)).select(
            "tree", F.floor(F.col("i") / fanout).alias("i"), F.ceil(F.col("size") / fanout).alias("size"),
            digest(hexadecimal(F.concat("digest", "others"))).alias("digest"))


def with_proofs(levels: list[DataFrame], folder: str, fanout: int = 2) -> DataFrame:
    """The leaves of ``levels`` with ``proof``, the digests of the siblings on the way to the
    tree's root, and ``root``."""
    root = F.when(F.col("size") == 1, F.col("digest"))
    found = levels[-1].withColumn("proof", F.lit(b"")).withColumn("root", root)
    for height in reversed(range(len(levels) - 1)):
        if (height + 1) % WRITE_EVERY == 0:
            path = f"{folder}/proofs-{height}"
            found.write.parquet(path)
            found = found.sparkSession.read.parquet(path)
            found = _gathered(found, found.count())
        parents = found.select(F.col("tree").alias("_tree"), F.col("i").alias("_i"), F.col("proof").alias("_proof"),
                               F.col("root").alias("_root"))
        is_parent = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("i") / fanout) == F.col("_i")) & (F.col("size") > 1)
        found = levels[height].join(parents, is_parent, "left").select(
            *levels[height].columns, F.concat("others", F.coalesce("_proof", F.lit(b""))).alias("proof"),
            F.coalesce(root, "_root").alias("root"))
    return found.drop("others")


def folded(leaf: Column, proof: Column, i: Column, size: Column, height: int, fanout: int = 2) -> Column:
    """The root computed from a leaf's digest, its proof and its place ``i`` of ``size`` leaves,
    in trees of up to ``height`` levels above the leaves."""

    def up(state: Column, _: Column) -> Column:
        slot = state["i"] % fanout
        others = F.least(F.lit(fanout).cast("long"), state["size"] - state["i"] + slot) - 1
        run = _insert(F.substring(proof, state["at"], (others * DIGEST).cast("int")), state["digest"], slot.cast("int"))
        return F.when(state["size"] <= 1, state).otherwise(F.struct(
            digest(hexadecimal(run)).alias("digest"), F.floor(state["i"] / fanout).alias("i"),
            F.ceil(state["size"] / fanout).alias("size"), (state["at"] + others * DIGEST).cast("int").alias("at")))

    start = F.struct(leaf.alias("digest"), i.cast("long").alias("i"), size.cast("long").alias("size"), F.lit(1).alias("at"))
    return F.aggregate(F.expr(f"sequence(1, {max(1, height)})"), start, up)["digest"]


def build_manifest(rows: DataFrame, group: str, order: str, columns: list[str], changed: dict[str, Column] | None = None,
                   fanout: int = 2) -> DataFrame:
    """Per row of ``rows``: its ``order`` value, ``leaf`` (digest of its ``columns``), ``subroot``
    (of its ``group``), ``root`` (of all), ``proof`` (digests of the siblings up to the root)
    and ``folded_root``, computed again from the row and its proof.

    Leaves ascend by ``order`` (null first), rows equal in it by digest; groups ascend by
    their value (null first). With ``changed``, new values of some columns, folded_root is
    that of the changed row, to see that the proof finds it out. Repeated rows are leaves of
    their own. An empty table gives no rows. ``fanout`` nodes make a parent.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    held = [F.col(c) for c in columns]
    changed_row = row_digest([(changed or {}).get(c, F.col(c)) for c in columns])
    is_changed = F.lit(False)
    for c, value in (changed or {}).items():
        is_changed |= ~value.eqNullSafe(F.col(c))
    # '-' comes before '=', so null is the first group.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
                         F.col(order).alias("order"), row_digest(held).alias("digest"),
                         F.when(is_changed, changed_row).alias("changed"))
    leaves.write.parquet(f"{folder}/rows")
    leaves = with_positions(rows.sparkSession.read.parquet(f"{folder}/rows"), ["tree"], ["order", "digest"],
                            f"{folder}/leaves", "i", "size")
    levels = build_trees(leaves, f"{folder}/trees", fanout)

    subroots = levels[0].where("size = 1")
    for level in levels[1:]:
        subroots = subroots.select("tree", "digest").unionByName(level.where("size = 1").select("tree", "digest"))
    subroots = with_positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["tree"],
                              ["group"], f"{folder}/subroots", "i", "size")
    last = build_trees(subroots, f"{folder}/last", fanout)
    tops = with_proofs(last, f"{folder}/last", fanout).select(
        F.col("group").alias("_group"), F.col("i").alias("_i"), F.col("size").alias("_size"), F.col("proof").alias("_proof"),
        F.col("root").alias("_root"))
    # One row a group, sent to the tasks where it is small; a group with many rows is split.
    found = with_proofs(levels, f"{folder}/trees", fanout).withColumnRenamed("root", "subroot").join(
        tops, F.col("tree") == F.col("_group"))
    again = folded(F.coalesce("changed", "digest"), F.col("proof"), F.col("i"), F.col("size"), len(levels) - 1, fanout)
    again = folded(again, F.col("_proof"), F.col("_i"), F.col("_size"), len(last) - 1, fanout)
    return found.select(F.col("order").alias(order), F.col("digest").alias("leaf"), "subroot", F.col("_root").alias("root"),
                        F.concat("proof", "_proof").alias("proof"), again.alias("folded_root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents by language. Every seventh document, by a hash of its id,
    is checked with a changed length, which its proof must find out."""
    docs = load(spark, tables_dir, "documents")
    longer = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars").cast("decimal(38,0)") + 1).otherwise(
        F.col("n_chars"))
    found = build_manifest(docs, "lang", "doc_id", ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": longer})
    return found.select("doc_id", hexadecimal(F.col("leaf")).alias("leaf"), hexadecimal(F.col("subroot")).alias("subroot"),
                        hexadecimal(F.col("root")).alias("root"), F.sha2(hexadecimal(F.col("proof")), 256).alias("proof_sha256"),
                        hexadecimal(F.col("folded_root")).alias("folded_root"),
                        (F.col("folded_root") == F.col("root")).alias("verified"))
