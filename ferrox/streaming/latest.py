"""A table of the latest record of each employee, kept by a stream of record messages.

A stream appends every change to a log, and readers take the latest change of each employee
from the log and the last snapshot. So the table follows each micro-batch, it doesn't matter
in which order messages arrive or how often, and the stream holds no state. At its end each
run writes a snapshot, after which readers need only the log of later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.functions import payloads
from ferrox.operators import scoring, validation
from ferrox.streaming.runner import SinkPaths, last_run, run_until_caught_up

FIELDS = validation.RECORD_FIELDS
CHANGE = f"employee_id long, updated_at timestamp, partition int, offset long, {', '.join(f'{c} double' for c in FIELDS)}, kind string"
WHOLE_NUMBER = r"^[+-]?\d+$"


def record_changes(messages: DataFrame) -> DataFrame:
    """What each message with an employee id as key does: ``kind`` is record, deletion (no
    value) or rejected, with a ``reason``."""
    key = payloads.utf8_text(F.col("key"))
    form, reason, numbers = validation.record_form(F.col("value"))
    rows = messages.select(F.when(key.rlike(WHOLE_NUMBER), key.try_cast("bigint")).alias("employee_id"),
                           F.col("timestamp").alias("updated_at"), "partition", "offset", F.col("value").isNull().alias("_gone"),
                           reason.alias("reason"), numbers.alias("_numbers")).where("employee_id is not null")
    values = [F.get("_numbers", i) for i in range(len(FIELDS))]
    valid = F.col("_numbers").isNotNull() & scoring.all_finite(values)
    kind = F.when(F.col("_gone"), "deletion").when(valid, "record").otherwise("rejected")
    return rows.select("employee_id", "updated_at", "partition", "offset", *(v.alias(c) for c, v in zip(FIELDS, values)),
                       kind.alias("kind"), F.when(kind == "rejected", F.coalesce("reason", F.lit("not_finite"))).alias("reason"))


class LatestRecords:
    """The table at ``path``. ``<path>/log`` holds all changes by run and kind, rejected messages
    among them, and ``<path>/snapshots`` the latest change of each employee after each run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def update(self, messages: DataFrame, interval: str | None = None) -> None:
        """Take the messages that a stream has, from where the last run ended, and write a
        snapshot. A run that was cut short loses nothing: the next one continues its log."""
        run = 1 + last_run(self.spark, f"{self.path}/log/run=*", f"{self.path}/snapshots/run=*")
        changes = record_changes(messages).withColumn("run", F.lit(run))
        run_until_caught_up(changes, SinkPaths(f"{self.path}/log", f"{self.path}/position"), interval=interval,
                            partition_by=["run", "kind"])
        self._latest().write.parquet(f"{self.path}/snapshots/run={run}")

    def _latest(self) -> DataFrame:
        """The latest change of each employee, deletions included: an older record may follow."""
        done = last_run(self.spark, f"{self.path}/snapshots/run=*/_SUCCESS")
        log = self.spark.read.schema(f"{CHANGE}, run int").parquet(f"{self.path}/log")
        rows = log.where((F.col("run") > done) & (F.col("kind") != "rejected")).drop("run")
        if done:
            rows = rows.unionByName(self.spark.read.schema(CHANGE).parquet(f"{self.path}/snapshots/run={done}"))
        change = F.struct("updated_at", "partition", "offset", *FIELDS, "kind")
        return rows.groupBy("employee_id").agg(F.max(change).alias("change")).select("employee_id", "change.*")

    def read(self) -> DataFrame:
        """Each employee's record: employee_id, its four numbers and updated_at."""
        return self._latest().where("kind = 'record'").select("employee_id", *FIELDS, "updated_at")

    def rejected(self) -> DataFrame:
        """Messages that changed nothing, with partition, offset and reason."""
        log = self.spark.read.schema(f"{CHANGE}, run int, reason string").parquet(f"{self.path}/log")
        return log.where("kind = 'rejected'").select("employee_id", "partition", "offset", "reason")
