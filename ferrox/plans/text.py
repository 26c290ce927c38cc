"""Text-line jobs: tokens, word counts and JSON string payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.functions import payloads, tokens
from ferrox.operators import routing
from ferrox.session import run_dir
from ferrox.sources.topics import TopicTable, publish_partitioned

LINES_TOPIC = "lorem_ipsum"
LINES_TOPIC_PARTITIONS = 1


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "text_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space-separated token of every line with its 0-based position."""
    lines = text_lines(spark, tables_dir)
    return lines.select("line_id", F.posexplode(tokens.space_tokens(F.col("line"))).alias("pos", "token")) \
        .select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    words = text_lines(spark, tables_dir).select(F.explode(tokens.space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def json_line(line: Column) -> Column:
    """The JSON string literal of a line plus its newline."""
    return payloads.json_string_literal(F.concat(line, F.lit("\n")))


def lines_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line as a JSON string literal of the line and its newline."""
    return text_lines(spark, tables_dir).select("line_id", json_line(F.col("line")).alias("value"))


def text_lines_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       partitions: int = LINES_TOPIC_PARTITIONS) -> DataFrame:
    """Publish every line as a JSON string literal to the lines topic; all lines of a
    file go to one partition in line order. Returns what each line was published as."""
    lines = text_lines(spark, tables_dir)
    staged = lines.select(
        "line_id", "source_file", "line_no",
        F.lit(LINES_TOPIC).alias("topic"),
        routing.spread_partition(F.col("source_file"), partitions).alias("partition"),
        F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        json_line(F.col("line")).alias("json"))
    messages = staged.withColumn("value", F.encode("json", "UTF-8"))
    out_dir = out_dir or run_dir(spark, "text_lines_publish")
    publish_partitioned(TopicTable(spark, f"{out_dir}/topics"), messages, order_by=["source_file", "line_no"])
    return staged.select("line_id", "source_file", "line_no", F.col("json").alias("value"))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, string_split(line, ' ') AS t FROM text_lines)"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) GROUP BY word"""


PREVIEW_ROWS = 5


def preview_rows(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` lines by line id: a top-n, so each task keeps only its own n best
    rows and no full sort happens."""
    return text_lines(spark, tables_dir).orderBy("line_id").limit(n)


PREVIEW_ROWS_SQL = f"SELECT * FROM text_lines ORDER BY line_id LIMIT {PREVIEW_ROWS}"
