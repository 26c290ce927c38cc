"""From raw documents to packed training sequences, in five steps.

Each stage reads all that the one before it kept and is written before the next begins,
so a run that loses executors repeats at most one stage's lost tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.benchmark_leaks import find_leaks
from ferrox.llm.encoding import tokenizer_file
from ferrox.llm.language import UNKNOWN, identify_language, learn_languages
from ferrox.llm.line_index import without_repeated_lines
from ferrox.llm.near_copies import near_copies
from ferrox.llm.packing import pack_by_subject
from ferrox.session import run_dir
from ferrox.tables import load

BATCH_ROWS = 1000  # sent to a Python worker at once; texts can be long
LEAST_SCORE = 0.5  # below it, no language is likelier than all others together


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told. A null or blank text has none, so it goes; repeated
    rows stay or go together, and an empty table stays empty."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)  # for this and the next stages
    found = identify_language(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share; a document left with white space alone
    goes. Repeated rows lose the same lines, and an empty table stays empty."""
    cleaned = without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows with the same doc_id and text are one
    document; rows without a doc_id stay as they are."""
    found = near_copies(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.bool_or("kept").alias("kept"))
    folder = run_dir(spark, "near-dedup")
    found.where("n > 1 or not kept").write.parquet(folder)
    found = spark.read.parquet(folder)
    once = docs.join(found.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Repeated rows stay or go together; rows without
    a doc_id can't be told apart and stay, and so do all without a benchmark."""
    leaks = find_leaks(docs, load(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4,096, beside documents on their subject. Each
    repeated row is packed; a null text has only its end id, and an empty table gives no rows."""
    return pack_by_subject(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
