"""Moving text records that land as files in a folder onto a topic.

Each line of each arriving file becomes one message (value = the line's UTF-8 bytes
without its newline, no key). The file source's checkpoint records which files were
taken, so every file is ingested exactly once across restarts, and the file sink's
commit log keeps a retried micro-batch from writing twice.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.sources.topics import ROW_BITS, TopicTable, clock_offset, envelope
from ferrox.streaming.runner import SinkPaths, run_until_caught_up

# The per-task function below travels with the task by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def landing_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving in ``landing_dir`` as a stream (``\\n`` ends a line)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(landing_dir)


def _number_rows(batches):
    """Per task: the task's index and each row's position among the task's rows."""
    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    seen = 0
    for batch in batches:
        n = len(batch)
        numbers = [pa.array(np.full(n, task, np.int32)), pa.array(np.arange(seen, seen + n, dtype=np.int64))]
        seen += n
        yield pa.RecordBatch.from_arrays([*batch.columns, *numbers], [*batch.schema.names, "partition", "row"])


def lines_as_messages(lines: DataFrame, topic: str, lift: int = 0) -> DataFrame:
    """Envelope rows for lines (value, and key if there is one): each task writes to the topic
    partition of its own index, with offsets that increase in line order and across
    micro-batches. ``lift`` is added to them (see :func:`offset_lift`).

    Streaming queries cannot number rows with ``monotonically_increasing_id``, so a
    vectorized per-task counter (Arrow batches, no per-row Python) numbers them.
    """
    key = F.col("key") if "key" in lines.columns else F.lit(None)
    stamped = lines.select("value", key.cast("binary").alias("key"), F.current_timestamp().alias("timestamp"))
    numbered = stamped.mapInArrow(_number_rows, "value string, key binary, timestamp timestamp, partition int, row bigint")
    offset = F.shiftleft(F.unix_millis(F.col("timestamp")), ROW_BITS) + F.col("row") + F.lit(lift)
    return envelope(numbered.select(F.lit(topic).alias("topic"), "partition", offset.alias("offset"), "timestamp", "key",
                                    F.encode(F.col("value"), "UTF-8").alias("value")))


def offset_lift(table: TopicTable, topic: str) -> int:
    """What puts new offsets above all stored ones where the clock is behind their writer's."""
    return max(0, table.next_offset([topic]) - clock_offset())


def ingest_lines(spark: SparkSession, landing_dir: str, topic_table: TopicTable, topic: str,
                 checkpoint: str, interval: str | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Append one message per landed line to ``topic`` in ``topic_table`` until the
    files present have been taken; rerun it (same ``checkpoint``) as more land."""
    messages = lines_as_messages(landing_lines(spark, landing_dir, max_files_per_trigger), topic,
                                 offset_lift(topic_table, topic))
    run_until_caught_up(messages, SinkPaths(output=topic_table.streamed_path, checkpoint=checkpoint),
                        interval=interval, partition_by=["topic", "partition"])
