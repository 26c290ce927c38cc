"""Secrets in texts, told apart by how many owners and repositories publish the same value.

A value that many owners or many repositories hold is a copied example; one that few hold
looks live. All
steps are DataFrame expressions over the matches, which are few beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrox.tables import load

# kind: pattern, group that is the value, least length of that value
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # A bare value of letters and digits; kept only if it is not copied.
    "value": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,19}[0-9])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
KINDS = list(PATTERNS)


def _matches(kind: str) -> Column:
    """The text's matches of ``kind``, each with the length of the gap before it. Null
    without matches; an element more than matches, for the text after them."""
    pattern, group, least = PATTERNS[kind]
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col(kind)
    zipped = F.arrays_zip(F.col(kind).alias("match"), F.split("text", pattern).alias("gap"), values.alias("value"))
    return F.when(F.size(kind) > 0, F.transform(zipped, lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind_no"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
        F.length(x["match"]).alias("length"), F.xxhash64(x["value"]).alias("value_hash"),
        (F.length(x["value"]) >= least).alias("long_enough"))))


def find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """A row for each match of each kind: doc_id, text_key, owner, repository, kind_no,
    start and end (code points, end exclusive), value_hash.

    The text between the matches gives the positions: a match starts after all gaps and
    matches before it.
    """
    found = docs.select(
        "doc_id", "text", F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind)
          for kind, (pattern, _, _) in PATTERNS.items()))
    matches = found.where(" or ".join(f"size({kind}) > 0" for kind in KINDS)).select(
        "doc_id", F.xxhash64("text").alias("text_key"), "owner", "repository",
        F.explode(F.flatten(F.filter(F.array(*map(_matches, KINDS)), lambda x: x.isNotNull()))).alias("m"))
    matches = matches.select("doc_id", "text_key", "owner", "repository", "m.*").where("length is not null").distinct()
    before = Window.partitionBy("doc_id", "text_key", "owner", "repository", "kind_no").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("long_enough").drop(
        "nth", "gap", "length", "long_enough")


def find_secrets(docs: DataFrame, owner: str, repository: str, max_owners: int = 2,
                 max_repositories: int = 5) -> DataFrame:
    """Secrets in each row of ``docs`` (doc_id, text, and the two named columns).

    Returns doc_id, the number of spans of each fixed kind, ``base_sha256`` of those
    spans, all ``spans`` as ``kind:start:end``, and how many of them hold copied values
    (n_copied) or others (n_live). A value is copied if more than ``max_owners`` owners or
    more than ``max_repositories`` repositories publish it; an owner may use its own secret
    in a few repositories. Spans of kind ``value`` are added where no other span overlaps
    and the value is not copied.
    A null owner or repository counts as one of its own; a null or empty text has no
    spans; repeated rows get the same result; an empty table gives no rows.
    """
    found = find_candidates(docs, owner, repository)
    # Each step counts before it shuffles, so a value with many copies is no large group.
    holders = found.select("value_hash", F.coalesce("owner", F.lit("")).alias("owner"),
                           F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    spread = holders.groupBy("value_hash", "owner").agg(F.count("*").alias("n")).groupBy("value_hash").agg(
        ((F.count("*") > max_owners) | (F.sum("n") > max_repositories)).alias("copied"))
    span = F.struct("start", "kind_no", "end", "copied")
    by_doc = found.join(spread, "value_hash").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(span)).alias("all"))
    base = F.filter("all", lambda s: s["kind_no"] < len(BASE))
    by_doc = by_doc.withColumn("base", base)
    added = F.filter("all", lambda s: (s["kind_no"] >= len(BASE)) & ~s["copied"] & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    by_doc = by_doc.withColumn("spans", F.array_sort(F.concat("base", added)))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind_no"] == KINDS.index(kind))
    results = by_doc.select(
        F.col("doc_id").alias("of_doc"), "text_key",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        joined("base").alias("base_spans"), joined("spans").alias("spans"),
        count(lambda s: ~s["copied"]).alias("n_live"),
        count(lambda s: s["copied"]).alias("n_copied"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("row_key"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.join(results, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("row_key") == F.col("text_key")),
                     "left").select(
        "doc_id", *(zero(f"n_{kind}") for kind in BASE),
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"), *(zero(n) for n in ("n_value", "n_live", "n_copied")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents; a source is an owner and each document a repository."""
    return find_secrets(load(spark, tables_dir, "documents"), owner="source", repository="doc_id")
