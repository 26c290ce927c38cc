"""A table of the moments at which employees began to look like leaving, kept by streams.

Votes, comments and likes are appended to a log as they arrive. Each update then works out the
alerts of those employees again who have new events, from all their events in order of time.
So neither late events nor repeated ones, nor how events are divided into updates, change what
the table says in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.operators import engagement, scoring
from ferrox.operators.sequences import with_running_totals
from ferrox.session import run_dir
from ferrox.streaming.runner import SinkPaths, last_run, run_until_caught_up

EVENT = "kind string, id long, employee_id long, comment_id long, at timestamp, happiness int"
ALERT = "employee_id long, raised_at timestamp, margin double"
COUNTS = ("happiness_sum", "votes", "comments", "upvotes")


def events(votes: DataFrame, comments: DataFrame, reactions: DataFrame) -> DataFrame:
    """Valid votes at their receipt, comments and likes as rows of one form."""
    def rows(of: DataFrame, kind: str, key: str, at: str, **others: str) -> DataFrame:
        column = lambda name, kind: (F.col(others[name]) if name in others else F.lit(None)).cast(kind).alias(name)
        return of.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), column("employee_id", "long"),
                         column("comment_id", "long"), F.col(at).alias("at"), column("happiness", "int"))

    valid = votes.where(F.col("happiness").between(engagement.HAPPINESS_MIN, engagement.HAPPINESS_MAX))
    return rows(valid, "vote", "vote_id", "received_at", employee_id="employee_id", happiness="happiness").unionByName(
        rows(comments, "comment", "comment_id", "commented_at", employee_id="employee_id")).unionByName(
        rows(reactions.where(engagement.is_like(F.col("reaction"))), "like", "reaction_id", "reacted_at", comment_id="comment_id"))


def _margin(model: scoring.LinearModel, label: str, counts: dict[str, Column]) -> Column:
    """The margin of class ``label``; null without a vote."""
    happiness = F.try_divide(counts["happiness_sum"], counts["votes"])
    return scoring.margin_expressions(model, {**counts, "happiness": happiness})[model.index_of(label)]


class AlertTable:
    """The table at ``path``: ``<path>/log`` holds all events by run, ``<path>/snapshots`` the
    alerts after each run. An employee is at risk while the margin of ``label`` is above 0."""

    def __init__(self, spark: SparkSession, path: str, model: scoring.LinearModel, label: str):
        self.spark, self.path, self.model, self.label = spark, path.rstrip("/"), model, label

    def update(self, employees: DataFrame, arriving: DataFrame, interval: str | None = None) -> None:
        """Take the :func:`events` that a stream has, from where the last run ended, and update the
        alerts of ``employees``. What a run that was cut short had taken, the next one uses."""
        run = 1 + last_run(self.spark, f"{self.path}/log/run=*", f"{self.path}/snapshots/run=*")
        run_until_caught_up(arriving.withColumn("run", F.lit(run)), SinkPaths(f"{self.path}/log", f"{self.path}/position"),
                            interval=interval, partition_by=["run"])
        done = self._done()
        counts = self._counts(employees)
        if done:
            changed = counts.where(F.col("run") > done).select("employee_id").distinct()
            counts = counts.join(changed, "employee_id", "left_semi")
            kept = self.read().join(changed, "employee_id", "left_anti")
        alerts = self._alerts(counts)
        (alerts.unionByName(kept) if done else alerts).write.parquet(f"{self.path}/snapshots/run={run}")

    def _done(self) -> int:
        return last_run(self.spark, f"{self.path}/snapshots/run=*/_SUCCESS")

    def _counts(self, employees: DataFrame) -> DataFrame:
        """What happened to each employee at each time, and the last run that brought some of it."""
        log = self.spark.read.schema(f"{EVENT}, run int").parquet(f"{self.path}/log")
        once = log.groupBy("kind", "id", "employee_id", "comment_id", "at", "happiness").agg(F.min("run").alias("run"))
        authors = once.where("kind = 'comment'").select(
            F.col("id").alias("comment_id"), F.col("employee_id").alias("author"), F.col("run").alias("known"))
        likes = once.where("kind = 'like'").join(authors, "comment_id").withColumns(
            {"employee_id": F.col("author"), "run": F.greatest("run", "known")}).select(*once.columns)
        of_kind = lambda kind: F.count_if(F.col("kind") == kind)
        return once.where("kind != 'like'").unionByName(likes).join(employees.select("employee_id").distinct(), "employee_id").groupBy(
            "employee_id", "at").agg(F.coalesce(F.sum("happiness"), F.lit(0)).alias("happiness_sum"), of_kind("vote").alias("votes"),
                                     of_kind("comment").alias("comments"), of_kind("like").alias("upvotes"), F.max("run").alias("run"))

    def _alerts(self, counts: DataFrame) -> DataFrame:
        """Times at which an employee is at risk who wasn't before what happened then."""
        rows = with_running_totals(counts, ["employee_id"], ["at"], {f"all_{c}": c for c in COUNTS}, run_dir(self.spark, "alerts"))
        now = _margin(self.model, self.label, {c: F.col(f"all_{c}") for c in COUNTS})
        before = _margin(self.model, self.label, {c: F.col(f"all_{c}") - F.col(c) for c in COUNTS})
        return rows.where((now > 0) & ~F.coalesce(before > 0, F.lit(False))).select(
            "employee_id", F.col("at").alias("raised_at"), now.alias("margin"))

    def read(self) -> DataFrame:
        """The alerts after the last complete run: employee_id, raised_at and margin."""
        return self.spark.read.schema(ALERT).parquet(f"{self.path}/snapshots/run={self._done()}")
