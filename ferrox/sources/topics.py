"""Message topics kept as tables, with the envelope columns of Spark's Kafka source.

A *topic table* is Parquet laid out by ``topic`` and ``partition`` folders, holding
``topic, partition, offset, timestamp, key, value``. Because the columns are those of
the Kafka source, every operator in this package runs unchanged over a real Kafka
topic; :func:`kafka_reader_options` builds the matching source options for clusters
that ship the Kafka connector.

Reading a topic table as a batch or as a stream filters on ``topic`` and ``partition``,
which Spark turns into partition pruning, so assigning one partition reads only its
folder. ``offset`` is unique and increasing within a topic partition, but not dense.

Messages that a stream writes lie in a folder of their own beside the table's: a stream's
log decides which files of its folder count, so batch files there would not be read.
Reads combine both. One stream at a time may write to a table.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ferrox import tables
from ferrox.operators.sequences import with_positions
from ferrox.session import run_dir

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]

ENVELOPE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# All writers take offsets from the clock: (time in ms) * 2^ROW_BITS + the row's number. More
# rows than that run on into the next milliseconds, which are over long before they are written.
ROW_BITS = 22


def clock_offset() -> int:
    """The offset that a message written now gets."""
    return int(time.time() * 1000) << ROW_BITS


def envelope(df: DataFrame) -> DataFrame:
    """Keep the six envelope columns, in order and with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA])


def select_messages(df: DataFrame, topics=None, partitions=None, start_offset=None,
                    end_offset=None) -> DataFrame:
    """Filter messages to the given topics, partitions and offset range (inclusive)."""
    if topics is not None:
        topics = [topics] if isinstance(topics, str) else list(topics)
        df = df.where(F.col("topic").isin(topics))
    if partitions is not None:
        df = df.where(F.col("partition").isin([int(p) for p in partitions]))
    if start_offset is not None:
        df = df.where(F.col("offset") >= F.lit(int(start_offset)))
    if end_offset is not None:
        df = df.where(F.col("offset") <= F.lit(int(end_offset)))
    return df


class TopicTable:
    """A topic table at ``path``.

    ``path`` is a folder laid out by ``topic=/partition=`` subfolders, or a Parquet dump
    of envelope rows (``layout="file"``): one file or a folder of files, which is read as it
    is and can also be streamed.
    """

    def __init__(self, spark: SparkSession, path: str, layout: str = "partitioned"):
        if layout not in ("partitioned", "file"):
            raise ValueError("layout must be 'partitioned' or 'file'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.streamed_path = f"{self.path}-streamed"  # where a stream writes its messages

    @classmethod
    def dump(cls, spark: SparkSession, file_path: str) -> "TopicTable":
        return cls(spark, file_path, layout="file")

    # Reading -----------------------------------------------------------------

    def read(self, topics=None, partitions=None, start_offset=None, end_offset=None) -> DataFrame:
        """A batch read of the selected messages, repeated deliveries kept."""
        if self.layout == "file":
            df = envelope(self.spark.read.parquet(self.path))
        else:
            folders = [p for p in (self.path, self.streamed_path) if self._exists(p)] or [self.path]
            df = reduce(DataFrame.unionAll, [
                envelope(self.spark.read.schema(ENVELOPE_SCHEMA).option("basePath", p).parquet(p)) for p in folders])
        return select_messages(df, topics, partitions, start_offset, end_offset)

    def stream(self, topics=None, partitions=None, start_offset=None,
               max_files_per_trigger: int | None = None, splits: bool = False,
               from_streams: bool = True) -> DataFrame:
        """The selected messages as a streaming DataFrame; with ``splits``, a column
        ``split`` names the part of a file that each message was read from. Without
        ``from_streams`` only messages that batch jobs write are taken.

        Each micro-batch takes the files that arrived since the previous one (at most
        ``max_files_per_trigger``); the query's checkpoint records which were read.
        """
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        if self.layout == "file":
            sources = [tables.stream(self.spark, self.path, reader)]
        else:
            # Both folders are watched from the start, so either may get its first file later.
            folders = (self.path, self.streamed_path) if from_streams else (self.path,)
            for p in folders:
                self._fs_path(p)[0].mkdirs(self._fs_path(p)[1])
            sources = [reader.option("basePath", p).parquet(p) for p in folders]
        split = F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("split")
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA] + [split] * splits
        df = reduce(DataFrame.unionAll, [source.select(*columns) for source in sources])
        return select_messages(df, topics, partitions, start_offset)

    # Writing -----------------------------------------------------------------

    def next_offset(self, topics=None) -> int:
        """One more than the largest offset stored in ``topics`` (all when None; 0 if there
        is none)."""
        if not self.exists():
            return 0
        top = self.read(topics).agg(F.max("offset")).first()[0]
        return 0 if top is None else int(top) + 1

    def _fs_path(self, path: str):
        """The Hadoop file system holding ``path`` and the path object."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def exists(self) -> bool:
        return self._exists(self.path) or self._exists(self.streamed_path)

    def append(self, messages: DataFrame, order_by: str | list[str] | None = None, topics=None) -> DataFrame:
        """Append rows that already carry ``topic`` and ``partition``; returns what was
        written (with the new offsets).

        New offsets are unique, increase within every topic partition and lie above those
        of all earlier messages, whoever wrote them. Without ``order_by`` rows are numbered
        where they are, with no shuffle. With it, offsets follow those columns' order (ties
        in any order) and come from a range partitioning on (topic, partition, order, row),
        so neither a hot topic partition nor many copies of one row land in a single task.
        ``topics`` names the topics of ``messages`` where they are known; only those are then
        searched for the last offset.
        """
        base = max(self.next_offset(topics), clock_offset())
        order_cols = [order_by] if isinstance(order_by, str) else list(order_by or [])
        staged = messages
        renamed = []
        for c in order_cols:
            # The incoming offset may be an ordering column; keep it apart from the new one.
            if c in ENVELOPE:
                staged = staged.withColumn(f"_order_{c}", F.col(c))
                renamed.append(f"_order_{c}")
            else:
                renamed.append(c)
        if renamed:
            staged = staged.withColumn("_order_row", F.monotonically_increasing_id())
        keys, order = (["topic", "partition"], [*renamed, "_order_row"]) if renamed else ([], [])
        staged = with_positions(staged, keys, order, run_dir(self.spark, "publish"), "_position", "_size")
        written = envelope(staged.withColumn("offset", F.lit(base) + F.col("_position")))
        written.write.mode("append").partitionBy("topic", "partition").parquet(self.path)
        return self.read(topics, start_offset=base)


def publish(table: TopicTable, rows: DataFrame, topic: str, value_col: str = "value",
            key_col: str | None = None, partitions: int = 1) -> DataFrame:
    """Append each row as a message to ``topic``.

    With no key the partition is not chosen by the row: every task writes to one
    partition, as a sticky producer does (``partitions`` is the topic's partition
    count). The timestamp is the append time.
    """
    value = F.col(value_col)
    if not isinstance(rows.schema[value_col].dataType, BinaryType):
        value = F.encode(value.cast("string"), "UTF-8")
    key = F.lit(None).cast("binary") if key_col is None else F.encode(F.col(key_col).cast("string"), "UTF-8")
    partition = F.lit(0) if partitions <= 1 else F.pmod(F.spark_partition_id(), F.lit(partitions))
    messages = rows.select(
        F.lit(topic).alias("topic"), partition.cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        key.alias("key"), value.alias("value"))
    return table.append(messages, topics=topic)


def publish_partitioned(table: TopicTable, messages: DataFrame, order_by: str | None = "offset") -> DataFrame:
    """Write every row to the topic and partition it names, keeping its timestamp, key
    and value; new offsets follow ``order_by`` within each topic partition."""
    return table.append(messages, order_by=order_by)


def kafka_reader_options(bootstrap_servers: str, topics=None, assign: dict | None = None,
                         starting_offsets: str | dict = "earliest", group: str | None = None) -> dict:
    """Options for ``spark.readStream.format("kafka")`` equivalent to the topic-table reads.

    ``topics`` subscribes to whole topics, ``assign`` maps a topic to the partitions to
    read. ``starting_offsets`` is "earliest", "latest" or a per-partition mapping. The
    consumer ``group`` is represented by the streaming query's checkpoint location,
    which is where Structured Streaming keeps committed offsets.
    """
    import json

    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if assign:
        opts["assign"] = json.dumps({t: list(ps) for t, ps in assign.items()})
    elif topics:
        opts["subscribe"] = ",".join([topics] if isinstance(topics, str) else topics)
    else:
        raise ValueError("give topics or assign")
    opts["startingOffsets"] = starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
    if group:
        opts["kafka.group.id"] = group
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics=None, assign: dict | None = None,
               starting_offsets: str | dict = "earliest", streaming: bool = True) -> DataFrame:
    """Messages of a Kafka cluster in the envelope layout (needs Spark's Kafka connector
    on the cluster); the same operators then run on it as on a topic table."""
    opts = kafka_reader_options(bootstrap_servers, topics, assign, starting_offsets)
    reader = spark.readStream if streaming else spark.read
    if not streaming:
        opts.setdefault("endingOffsets", "latest")
    return envelope(reader.format("kafka").options(**opts).load())


def kafka_writer_options(bootstrap_servers: str) -> dict:
    """Options for writing envelope rows with ``format("kafka")``: the sink takes the
    ``topic``, ``partition``, ``key`` and ``value`` columns of each row."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def write_kafka(messages: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Publish envelope rows to the topic and partition they name (needs Spark's Kafka
    connector). A stream needs a ``checkpoint`` folder; its running query is returned."""
    rows = messages.select("topic", "partition", "key", "value")
    options = kafka_writer_options(bootstrap_servers)
    if messages.isStreaming:
        return rows.writeStream.format("kafka").options(**options, checkpointLocation=checkpoint).start()
    return rows.write.format("kafka").options(**options).save()
