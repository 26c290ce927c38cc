"""Attrition jobs that use only what was known at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.operators import logistic
from ferrox.operators.engagement import MICROS_PER_DAY, employee_activity, utc_date, valid_votes
from ferrox.plans.attrition import FEATURES
from ferrox.session import run_dir

SNAPSHOTS = ("2026-04-01", "2026-10-01")  # first and last snapshot day
MONTHS = 3  # that features look back and outcomes look ahead


def engagement_snapshots(employees: DataFrame, votes: DataFrame, comments: DataFrame, reactions: DataFrame,
                         first: str, last: str) -> DataFrame:
    """Per employee and first day of a month from ``first`` to ``last`` on which they were
    present: engagement in the MONTHS before that day and whether they leave within MONTHS.

    Events are counted by month once. Each count then goes to the snapshots that look back
    on its month, so no snapshot sees an event of its own day or later. A vote counts from
    its receipt on: before that nobody knew it."""
    activity = employee_activity(votes.withColumn("voted_at", F.col("received_at")), comments, reactions, by_month=True)
    after = F.explode(F.expr(f"transform(sequence(1, {MONTHS}), i -> add_months(month, i))"))
    known = activity.withColumn("snapshot_day", after).groupBy("employee_id", "snapshot_day").agg(
        *(F.sum(c).alias(c) for c in ("votes", "happiness_sum", "comments", "likes")))
    day, left = F.col("snapshot_day"), utc_date(F.col("last_seen_at"))
    present = employees.withColumn("snapshot_day", F.explode(F.expr(
        f"sequence(date'{first}', date'{last}', interval 1 month)"))).where(
        (utc_date(F.col("joined_at")) < day) & (left >= day))
    leaves = F.when(F.col("attrition").isNotNull(), ((F.col("attrition") == 1) & (left < F.add_months(day, MONTHS))).cast("int"))
    return present.select("employee_id", "snapshot_day", leaves.alias("leaves")).join(
        known, ["employee_id", "snapshot_day"], "left").select(
        "employee_id", "snapshot_day", (F.col("happiness_sum") / F.when(F.col("votes") > 0, F.col("votes"))).alias("happiness"),
        *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(name)
          for c, name in (("votes", "votes"), ("comments", "comments"), ("likes", "upvotes"))), "leaves")


def attrition_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training data without hindsight: engagement and outcome per employee and month."""
    return engagement_snapshots(*(tables.load(spark, tables_dir, n) for n in (
        "employees", "happiness_votes", "employee_comments", "comment_reactions")), *SNAPSHOTS)


def attrition_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk that each employee present on the last snapshot day leaves within three
    months, from a logistic model of the snapshots whose outcomes were known by that day;
    ``leaves`` is what was recorded later."""
    folder = run_dir(spark, "early-warning")
    attrition_snapshots(spark, tables_dir).where("happiness is not null").write.parquet(folder)
    snapshots, last = spark.read.parquet(folder), F.lit(SNAPSHOTS[1]).cast("date")
    known = snapshots.where((F.add_months("snapshot_day", MONTHS) <= last) & F.col("leaves").isNotNull())
    (weights, intercept), = logistic.fit_l2_logistic(known, FEATURES, [F.when(F.col("leaves") == 1, 1.0).otherwise(-1.0)])
    margin = sum((F.col(c) * float(w) for c, w in zip(FEATURES, weights)), F.lit(float(intercept)))
    return snapshots.where(F.col("snapshot_day") == last).select("employee_id", (1 / (1 + F.exp(-margin))).alias("risk"), "leaves")


def months_before(ts: Column, months: int) -> Column:
    """Microseconds of the same UTC day and time so many calendar months earlier; the last
    day of the month where it has no such day."""
    time = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return F.unix_date(F.add_months(utc_date(ts), -months)).cast("long") * MICROS_PER_DAY + time


def happiness_before_leaving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: mean happiness in the three months before employees were last seen, for
    those who left and those who stayed. Votes are summed by employee first."""
    employees = tables.load(spark, tables_dir, "employees").where("attrition in (0, 1) and last_seen_at is not null")
    votes = valid_votes(tables.load(spark, tables_dir, "happiness_votes"), ["employee_id", "voted_at", "happiness"])
    in_time = (F.col("voted_at") < F.col("last_seen_at")) & (
        F.unix_micros("voted_at") >= months_before(F.col("last_seen_at"), MONTHS))
    joined = votes.join(employees.select("employee_id", "company_code", "attrition", "last_seen_at"), "employee_id")
    each = joined.where(in_time).groupBy("employee_id", "company_code", "attrition").agg(
        F.count("*").alias("n"), F.sum("happiness").alias("total"))
    left, stayed = F.col("attrition") == 1, F.col("attrition") == 0
    mean = lambda of: F.try_divide(F.sum(F.when(of, F.col("total"))), F.sum(F.when(of, F.col("n"))))
    return each.groupBy("company_code").agg(F.count_if(left).alias("leavers"), F.count_if(stayed).alias("stayers"),
                                            mean(left).alias("leaver_happiness"), mean(stayed).alias("stayer_happiness"))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

ATTRITION_SNAPSHOTS_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2026-04-01', DATE '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS day),
e AS (SELECT employee_id, attrition, day, timezone('UTC', last_seen_at) AS seen FROM employees, d
      WHERE timezone('UTC', joined_at) < day AND timezone('UTC', last_seen_at) >= day),
v AS (SELECT DISTINCT vote_id, employee_id, happiness, timezone('UTC', received_at) AS stamp FROM happiness_votes
      WHERE happiness BETWEEN 1 AND 4),
vs AS (SELECT e.employee_id, day, avg(happiness) AS happiness, count(*) AS n FROM e JOIN v USING (employee_id)
       WHERE stamp < day AND stamp >= day - INTERVAL 3 MONTH GROUP BY ALL),
c AS (SELECT DISTINCT comment_id, employee_id, timezone('UTC', commented_at) AS stamp FROM employee_comments),
cs AS (SELECT e.employee_id, day, count(*) AS n FROM e JOIN c USING (employee_id)
       WHERE stamp < day AND stamp >= day - INTERVAL 3 MONTH GROUP BY ALL),
r AS (SELECT DISTINCT reaction_id, c.employee_id, timezone('UTC', reacted_at) AS stamp
      FROM comment_reactions JOIN c USING (comment_id) WHERE lower(trim(reaction)) = 'like'),
rs AS (SELECT e.employee_id, day, count(*) AS n FROM e JOIN r USING (employee_id)
       WHERE stamp < day AND stamp >= day - INTERVAL 3 MONTH GROUP BY ALL)
SELECT employee_id, day AS snapshot_day, happiness, coalesce(vs.n, 0) AS votes, coalesce(cs.n, 0) AS comments,
       coalesce(rs.n, 0) AS upvotes,
       CASE WHEN attrition IS NOT NULL THEN CAST(attrition = 1 AND seen < day + INTERVAL 3 MONTH AS INTEGER) END AS leaves
FROM e LEFT JOIN vs USING (employee_id, day) LEFT JOIN cs USING (employee_id, day) LEFT JOIN rs USING (employee_id, day)"""

HAPPINESS_BEFORE_LEAVING_SQL = """
WITH v AS (SELECT DISTINCT vote_id, employee_id, happiness, timezone('UTC', voted_at) AS stamp FROM happiness_votes
           WHERE happiness BETWEEN 1 AND 4),
j AS (SELECT e.employee_id, e.company_code, attrition, happiness FROM employees e JOIN v USING (employee_id)
      WHERE attrition IN (0, 1) AND stamp < timezone('UTC', last_seen_at)
        AND stamp >= timezone('UTC', last_seen_at) - INTERVAL 3 MONTH)
SELECT company_code, count(DISTINCT employee_id) FILTER (WHERE attrition = 1) AS leavers,
       count(DISTINCT employee_id) FILTER (WHERE attrition = 0) AS stayers,
       avg(happiness) FILTER (WHERE attrition = 1) AS leaver_happiness,
       avg(happiness) FILTER (WHERE attrition = 0) AS stayer_happiness
FROM j GROUP BY company_code"""
