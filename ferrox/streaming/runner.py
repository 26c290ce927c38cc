"""Running streaming queries into file sinks that survive restarts.

Every query writes to a Parquet file sink with a checkpoint folder. The sink's commit
log makes each micro-batch land exactly once, so a retried batch replaces its output
instead of adding to it, and a restarted query continues after its last committed
batch. Queries run either until they have consumed what is available
(``until="available"``, batches of at most ``max_files_per_trigger`` files) or, for a
live feed, on a processing-time trigger (``interval``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Default micro-batch interval of the word-count and record-scoring streams.
BATCH_INTERVAL = "2 seconds"


@dataclass(frozen=True)
class SinkPaths:
    output: str
    checkpoint: str


def sink_paths(base: str, name: str) -> SinkPaths:
    return SinkPaths(output=f"{base}/{name}", checkpoint=f"{base}/_checkpoints/{name}")


def write_stream(df: DataFrame, paths: SinkPaths, output_mode: str = "append",
                 interval: str | None = None, partition_by: list[str] | None = None,
                 query_name: str | None = None, fmt: str = "parquet"):
    """Start a file-sink query. Without ``interval`` it runs once over what is
    available and stops; with one it keeps running on that trigger."""
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(paths.output)


def run_until_caught_up(df: DataFrame, paths: SinkPaths, output_mode: str = "append",
                        interval: str | None = None, partition_by: list[str] | None = None,
                        timeout_s: float | None = None, fmt: str = "parquet") -> None:
    """Run a query until all available input is processed, then stop it.

    With an ``interval`` the query uses that processing-time trigger and is stopped
    once it has caught up; otherwise it uses ``availableNow`` and stops by itself.
    Failures inside the query are raised here.
    """
    query = write_stream(df, paths, output_mode, interval, partition_by, fmt=fmt)
    try:
        if interval:
            query.processAllAvailable()
        else:
            query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def finish(query: StreamingQuery) -> None:
    """Tell a running query to stop: it takes what has arrived until now and then ends."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_output(spark: SparkSession, paths: SinkPaths, schema=None) -> DataFrame:
    """Read what a file-sink query committed (the sink's log decides which files count)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(paths.output)


def last_run(spark: SparkSession, *patterns: str) -> int:
    """The highest number in folders ``run=<number>`` of paths like ``patterns``; 0 without any."""
    runs = [0]
    for pattern in patterns:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        runs += [int(part[4:]) for f in found for part in f.getPath().toString().split("/") if part.startswith("run=")]
    return max(runs)
