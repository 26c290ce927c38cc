"""Message-log jobs over a topic table: audits, summaries, deduplication, publishing
and consumers that subscribe, assign, replay, drain and resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.functions import payloads
from ferrox.operators import sequences
from ferrox.operators.dedup import one_copy
from ferrox.session import run_dir
from ferrox.sources.topics import ENVELOPE_SCHEMA, TopicTable, publish, publish_partitioned, write_kafka
from ferrox.streaming.runner import SinkPaths, read_output, run_until_caught_up, sink_paths

ALL_TOPICS = ("virginicasetosa", "lorem_ipsum", "attrition_records")


def messages_table(spark: SparkSession, tables_dir: str) -> TopicTable:
    """The message dump of the tables folder as a topic table."""
    return TopicTable.dump(spark, tables.table_path(tables_dir, "topic_messages"))


def message_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tab-separated audit line per delivery: topic, payload and partition."""
    m = messages_table(spark, tables_dir).read()
    payload = F.coalesce(payloads.utf8_text(F.col("value")), F.lit("None"))
    line = F.concat(F.col("topic"), F.lit("\t\t"), payload, F.lit("\t in partition "),
                    F.col("partition").cast("string"))
    return m.select("topic", "partition", "offset", line.alias("line"))


def message_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One copy of each (topic, partition, offset), written as a topic table."""
    out_dir = out_dir or run_dir(spark, "message_dedup")
    m = one_copy(messages_table(spark, tables_dir).read(), ["topic", "partition", "offset"])
    m.write.partitionBy("topic", "partition").parquet(out_dir)
    return TopicTable(spark, out_dir).read()


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: deliveries, distinct offsets, redeliveries, offset range,
    tombstones, first and last timestamps, and timestamps that run backwards."""
    m = messages_table(spark, tables_dir).read()
    keys = ["topic", "partition"]
    counts = m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    distinct = m.groupBy(*keys, "offset").agg(F.min("timestamp").alias("timestamp"))
    ordered = sequences.with_previous(distinct, keys, "offset", "timestamp", "prev_ts")
    backward = ordered.groupBy(*keys).agg(
        F.count(F.when(F.col("timestamp") < F.col("prev_ts"), 1)).alias("backward_ts"))
    return counts.join(backward, keys).select(
        *keys, "messages", "distinct_offsets", (F.col("messages") - F.col("distinct_offsets")).alias("redelivered"),
        "min_offset", "max_offset", "tombstones", "first_ts", "last_ts", "backward_ts")


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = "lines", out_dir: str | None = None) -> DataFrame:
    """Append every text line as a message to ``topic`` (no key, no chosen partition)."""
    out_dir = out_dir or run_dir(spark, "topic_publish")
    lines = tables.load(spark, tables_dir, "text_lines")
    return publish(TopicTable(spark, f"{out_dir}/topics"), lines, topic, value_col="line")


def topic_publish_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every message to the topic and partition it names in a fresh topic table,
    with new offsets that follow the incoming offsets."""
    out_dir = out_dir or run_dir(spark, "topic_publish_partitioned")
    m = messages_table(spark, tables_dir).read()
    return publish_partitioned(TopicTable(spark, f"{out_dir}/topics"), m, order_by="offset")


def _drain(spark: SparkSession, source: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Run a stream over what is available into a file sink and read what it wrote."""
    paths = sink_paths(out_dir, name)
    run_until_caught_up(source, paths)
    return read_output(spark, paths, ENVELOPE_SCHEMA)


def topic_subscribe(spark: SparkSession, tables_dir: str, topics=("virginicasetosa", "lorem_ipsum"),
                    out_dir: str | None = None) -> DataFrame:
    """Every delivery of the named topics, all partitions, read as one stream."""
    out_dir = out_dir or run_dir(spark, "topic_subscribe")
    return _drain(spark, messages_table(spark, tables_dir).stream(topics=list(topics)), out_dir, "subscribed")


def topic_assign(spark: SparkSession, tables_dir: str, topic: str = "virginicasetosa", partitions=(1,),
                 out_dir: str | None = None) -> DataFrame:
    """Every delivery of the assigned partitions of one topic, from the beginning."""
    out_dir = out_dir or run_dir(spark, "topic_assign")
    source = messages_table(spark, tables_dir).stream(topics=[topic], partitions=list(partitions))
    return _drain(spark, source, out_dir, "assigned")


def topic_replay(spark: SparkSession, tables_dir: str, topic: str = "virginicasetosa", partition: int = 0,
                 start_offset: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Reread one partition from ``start_offset`` (the beginning when None) with a new
    position, whatever an earlier consumer saved."""
    out_dir = out_dir or run_dir(spark, "topic_replay")
    source = messages_table(spark, tables_dir).stream(topics=[topic], partitions=[partition],
                                                      start_offset=start_offset)
    return _drain(spark, source, out_dir, "replayed")


def topic_drain(spark: SparkSession, tables_dir: str, topics=ALL_TOPICS, out_dir: str | None = None) -> DataFrame:
    """Consume what the topics hold now into a table and stop; a rerun under the same
    saved position with no new messages writes nothing."""
    out_dir = out_dir or run_dir(spark, "topic_drain")
    return _drain(spark, messages_table(spark, tables_dir).stream(topics=list(topics)), out_dir, "drained")


def consume(topic_table: TopicTable, topics, group: str, groups_dir: str, out_dir: str,
            interval: str | None = None) -> DataFrame:
    """Read ``topics`` under consumer ``group``: the group's saved position lives in
    ``<groups_dir>/<group>``, so a restarted consumer continues after the last
    committed batch. Appends what it reads to ``out_dir`` and returns all of it."""
    spark = topic_table.spark
    paths = SinkPaths(output=out_dir, checkpoint=f"{groups_dir}/{group}")
    run_until_caught_up(topic_table.stream(topics=list(topics)), paths, interval=interval)
    return read_output(spark, paths, ENVELOPE_SCHEMA)


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

_ENVELOPE = 'topic, "partition", "offset", "timestamp", key, value'

MESSAGE_DEDUP_SQL = f"SELECT DISTINCT {_ENVELOPE} FROM topic_messages"

TOPIC_PARTITION_SUMMARY_SQL = """
WITH d AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM topic_messages GROUP BY ALL),
l AS (SELECT topic, "partition", ts < lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS back
      FROM d),
bk AS (SELECT topic, "partition", count(*) FILTER (WHERE back) AS backward_ts FROM l GROUP BY ALL)
SELECT m.topic, m."partition", count(*) AS messages, count(DISTINCT m."offset") AS distinct_offsets,
       count(*) - count(DISTINCT m."offset") AS redelivered, min(m."offset") AS min_offset,
       max(m."offset") AS max_offset, count(*) FILTER (WHERE m.value IS NULL) AS tombstones,
       min(m."timestamp") AS first_ts, max(m."timestamp") AS last_ts, any_value(bk.backward_ts) AS backward_ts
FROM topic_messages m JOIN bk USING (topic, "partition") GROUP BY m.topic, m."partition"
"""

TOPIC_SUBSCRIBE_SQL = f"SELECT {_ENVELOPE} FROM topic_messages WHERE topic IN ('virginicasetosa', 'lorem_ipsum')"
TOPIC_ASSIGN_SQL = f"SELECT {_ENVELOPE} FROM topic_messages WHERE topic = 'virginicasetosa' AND \"partition\" = 1"
TOPIC_REPLAY_SQL = f"SELECT {_ENVELOPE} FROM topic_messages WHERE topic = 'virginicasetosa' AND \"partition\" = 0"
TOPIC_DRAIN_SQL = f"SELECT {_ENVELOPE} FROM topic_messages"


def broker_publish(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Send every stored message to the topic and partition that it names, and return what was
    handed over. Without an address nothing is sent.

    A topic partition is sorted and sent by one task, as the order of its offsets demands. The
    broker assigns new offsets. A task that is repeated sends its messages again."""
    messages = tables.load(spark, tables_dir, "topic_messages")
    if bootstrap_servers:
        write_kafka(messages.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset"),
                    bootstrap_servers)
    return messages.select("topic", "partition", "key", "value")


def message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's payload as text, the envelope dropped (null for tombstones)."""
    return messages_table(spark, tables_dir).read().select(payloads.utf8_text(F.col("value")).alias("value"))
