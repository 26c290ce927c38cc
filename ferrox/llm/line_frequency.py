"""Quality rules for documents: measures of each text, and lines that a host repeats.

Everything is a DataFrame expression. Counting happens on 64-bit hashes, which are
aggregated on the map side, so a line that a third of all documents hold costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.tables import load

SPACES = " \t\n\x0b\f\r"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in 3-word windows that the array ``words`` holds twice.

    The windows' hashes, with their positions in the low bits, are sorted; a window is
    repeated if a neighbour there has the same hash.
    """
    df = df.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("_bits", F.length(F.bin("n_words")).cast("int"))
    hash_at = lambda i: F.get("_hashes", i)
    high = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    window = lambda i: F.call_function("shiftleft", high(F.xxhash64(hash_at(i), hash_at(i + 1), hash_at(i + 2))),
                                       F.col("_bits")).bitwiseOR(i.cast("long"))
    df = df.withColumn("_windows", F.when(F.col("n_words") > 3, F.sort_array(
        F.transform(F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")), window))))
    near = lambda x, i: F.coalesce(high(F.get("_windows", i)) == high(x), F.lit(False))
    df = df.withColumn("_repeated", F.transform(
        F.filter("_windows", lambda x, i: near(x, i - 1) | near(x, i + 1)),
        lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)))
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda i: F.array(i, i + 1, i + 2))))
    return df.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop(
        "_hashes", "_bits", "_windows", "_repeated")


def text_measures(docs: DataFrame, *others: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in 3-word windows that occur at least twice). A null text has
    no words. The columns ``others`` stay."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", text.alias("text"), *others)
    df = df.withColumn("words", F.filter(F.split("text", WHITE_SPACE), lambda w: w != ""))
    df = df.withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    df = df.select(
        "doc_id", *others, "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    return _repeat_words(df).drop("words")


def _line_key(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(SPACES)))


def _hashed_lines(docs: DataFrame, host: str) -> DataFrame:
    """(host, line, doc_id): a row for each different line of each document, but blank ones."""
    def hashed(line: Column) -> Column:
        key = _line_key(line)
        return F.struct(F.xxhash64(key).alias("line"), (key == "").alias("blank"))

    lines = F.array_distinct(F.transform(F.split("text", "\n"), hashed))
    return docs.where("doc_id is not null and text is not null").select(
        F.col(host).alias("host"), "doc_id", F.explode(lines).alias("x")).select(
        "host", "doc_id", "x.line", "x.blank").where("not blank").drop("blank")


def without_host_lines(docs: DataFrame, host: str, max_docs: int) -> DataFrame:
    """``docs`` with clean_text, the text without lines that more than ``max_docs`` documents
    of its host hold, and removed_share, the share of its different lines, in characters,
    that this removes. The host's first document with such a line keeps it."""
    lines = _hashed_lines(docs, host)
    common = (lines.select("host", "line", "doc_id").distinct().groupBy("host", "line")
              .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
              .where(F.col("n_docs") > max_docs).select(F.col("host").alias("of_host"), F.col("line").alias("of_line"),
                                                        "first_doc"))
    held = lines.join(common, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line")))
    lost = held.where("doc_id != first_doc").groupBy(
        F.col("doc_id").alias("_of_doc"), F.col("host").alias("_of_host")).agg(F.collect_set("line").alias("_lost"))
    stays = lambda line: ~F.array_contains("_lost", F.xxhash64(_line_key(line)))
    clean = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    chars = lambda text: F.length(F.array_join(F.array_distinct(F.transform(F.split(text, "\n"), _line_key)), ""))
    changed = F.col("_lost").isNotNull()
    joined = docs.join(lost, (F.col("doc_id") == F.col("_of_doc")) & F.col(host).eqNullSafe(F.col("_of_host")), "left")
    cleaned = joined.withColumn("clean_text", F.when(changed, clean).otherwise(F.col("text")))
    share = (chars("text") - chars("clean_text")) / chars("text")
    return cleaned.withColumn("removed_share", F.coalesce(F.when(changed, share), F.lit(0.0))).drop(
        "_of_doc", "_of_host", "_lost")


def quality_verdicts(docs: DataFrame, host: str = "source", max_docs: int = 50, max_removed: float = 0.7,
                     min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text, and the host column).

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent repeated words. Others are kept unless over
    ``max_removed`` of their text is lines that more than ``max_docs`` documents of their
    host share; ``clean_text`` is the text without these lines. Null hosts are one host; a
    row with a null doc_id shares no lines; repeated rows count once and get the same
    verdict; an empty table gives no rows.
    """
    measures = text_measures(without_host_lines(docs, host, max_docs), "clean_text", "removed_share")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("removed_share") <= max_removed)).alias("kept"),
        "removed_share", "clean_text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents; a document's host is its source."""
    return quality_verdicts(load(spark, tables_dir, "documents"))
