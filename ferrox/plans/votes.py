"""Happiness-vote jobs: deduplication, daily means, late votes, approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.operators import engagement
from ferrox.operators.dedup import one_copy
from ferrox.session import run_dir

# A vote that reaches the server more than this many seconds after it was cast is late.
LATE_AFTER_SECONDS = 86_400
# Relative standard deviation of the distinct-voter sketch (HyperLogLog++).
VOTER_SKETCH_RSD = 0.01
# Accuracy of the delay quantile sketch: the rank error is at most n / accuracy.
DELAY_QUANTILE_ACCURACY = 10_000


def votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "happiness_votes")


def delay_seconds(received: str = "received_at", cast: str = "voted_at"):
    """Server time minus device time, in seconds with fractions."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(cast))) / F.lit(1_000_000.0)


def vote_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per vote_id, written as a table (nulls and odd levels kept)."""
    out_dir = out_dir or run_dir(spark, "vote_dedup")
    one_copy(votes(spark, tables_dir), ["vote_id"]).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def happiness_daily_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and UTC day the vote was cast: valid votes, distinct voters, mean."""
    valid = engagement.valid_votes(votes(spark, tables_dir), ["employee_id", "company_code", "voted_at", "happiness"])
    valid = valid.withColumn("day", engagement.utc_date(F.col("voted_at")))
    return valid.groupBy("company_code", "day").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("employee_id").alias("voters"),
        F.avg(F.col("happiness").cast("double")).alias("mean_happiness"))


def late_vote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes received more than a day after they were cast ('late') and votes received
    before they were cast ('skew')."""
    v = one_copy(votes(spark, tables_dir), ["vote_id"], ["company_code", "voted_at", "received_at"])
    v = v.withColumn("delay_seconds", delay_seconds())
    kind = (F.when(F.col("delay_seconds") > LATE_AFTER_SECONDS, F.lit("late"))
            .when(F.col("delay_seconds") < 0, F.lit("skew")))
    return (v.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("vote_id", "kind", "company_code", "voted_at", "delay_seconds"))


def distinct_voters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct voters per company and month from mergeable sketches; repeated
    rows need no deduplication since they cannot change a distinct count."""
    v = votes(spark, tables_dir).where(
        F.col("employee_id").isNotNull()
        & F.col("happiness").between(engagement.HAPPINESS_MIN, engagement.HAPPINESS_MAX))
    v = v.withColumn("month", engagement.month_of(F.col("voted_at")))
    return v.groupBy("company_code", "month").agg(
        F.approx_count_distinct("employee_id", VOTER_SKETCH_RSD).cast("double").alias("voters_est"))


def vote_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: exact vote count and approximate median and 95th percentile of the
    delivery delay (values taken from the data, rank error at most n / accuracy)."""
    v = one_copy(votes(spark, tables_dir), ["vote_id"], ["company_code", "voted_at", "received_at"])
    v = v.withColumn("delay", delay_seconds())
    q = F.percentile_approx("delay", [0.5, 0.95], DELAY_QUANTILE_ACCURACY)
    return (v.groupBy("company_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("company_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

VOTE_DEDUP_SQL = "SELECT DISTINCT * FROM happiness_votes"

HAPPINESS_DAILY_COMPANY_SQL = """
WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes WHERE happiness BETWEEN 1 AND 4)
SELECT company_code, CAST(timezone('UTC', voted_at) AS DATE) AS day, count(*) AS votes,
       count(DISTINCT employee_id) AS voters, avg(CAST(happiness AS DOUBLE)) AS mean_happiness
FROM v GROUP BY ALL"""

LATE_VOTE_REPORT_SQL = """
WITH v AS (SELECT DISTINCT ON (vote_id) *, (epoch_us(received_at) - epoch_us(voted_at)) / 1000000.0 AS delay_seconds
           FROM happiness_votes)
SELECT vote_id, CASE WHEN delay_seconds > 86400 THEN 'late' ELSE 'skew' END AS kind, company_code, voted_at,
       delay_seconds
FROM v WHERE delay_seconds > 86400 OR delay_seconds < 0"""


def company_engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and UTC month of casting: valid votes, mean happiness, and the change
    of the mean from the month before (null if the company has no votes in it).

    The monthly aggregate is tiny (companies x months), so the previous-month lookup is
    a window over each company's few months after the aggregation.
    """
    from pyspark.sql import Window

    valid = engagement.valid_votes(votes(spark, tables_dir), ["company_code", "voted_at", "happiness"]).withColumn(
        "month", engagement.month_of(F.col("voted_at")))
    monthly = valid.groupBy("company_code", "month").agg(
        F.count(F.lit(1)).alias("votes"), F.avg(F.col("happiness").cast("double")).alias("mean_happiness"))
    earlier = Window.partitionBy("company_code").orderBy("month")
    previous = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("mean_happiness").over(earlier))
    return monthly.withColumn("change", F.col("mean_happiness") - previous)


COMPANY_ENGAGEMENT_TREND_SQL = """
WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes WHERE happiness BETWEEN 1 AND 4),
m AS (SELECT company_code, CAST(date_trunc('month', timezone('UTC', voted_at)) AS DATE) AS month, count(*) AS votes,
             avg(CAST(happiness AS DOUBLE)) AS mean_happiness
      FROM v GROUP BY ALL)
SELECT company_code, month, votes, mean_happiness,
       mean_happiness - (SELECT b.mean_happiness FROM m b WHERE b.company_code = m.company_code
                         AND b.month = m.month - INTERVAL 1 MONTH) AS change
FROM m"""



def vote_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: months with a valid vote and the longest run of consecutive such
    months (UTC calendar months of casting).

    Months are first reduced to one row per (employee, month); a run is a group of
    months whose month number minus their rank is constant (gaps and islands), so the
    window holds one employee's distinct months only.
    """
    from pyspark.sql import Window

    valid = engagement.valid_votes(votes(spark, tables_dir).where(F.col("employee_id").isNotNull()),
                                   ["employee_id", "voted_at"])
    months = valid.select("employee_id", engagement.month_of(F.col("voted_at")).alias("month")).distinct()
    index = F.year("month") * 12 + F.month("month")
    ranked = months.withColumn("_island", index - F.row_number().over(
        Window.partitionBy("employee_id").orderBy("month")))
    runs = ranked.groupBy("employee_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
    return runs.groupBy("employee_id").agg(F.sum("_len").alias("months"), F.max("_len").alias("longest_streak"))


VOTE_STREAKS_SQL = """
WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes WHERE happiness BETWEEN 1 AND 4 AND employee_id IS NOT NULL),
m AS (SELECT DISTINCT employee_id, CAST(date_trunc('month', timezone('UTC', voted_at)) AS DATE) AS month FROM v),
r AS (SELECT employee_id, year(month) * 12 + month(month)
             - row_number() OVER (PARTITION BY employee_id ORDER BY month) AS island FROM m),
runs AS (SELECT employee_id, island, count(*) AS len FROM r GROUP BY ALL)
SELECT employee_id, sum(len)::BIGINT AS months, max(len) AS longest_streak FROM runs GROUP BY employee_id"""
