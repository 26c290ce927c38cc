"""Comment jobs: reaction totals and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.functions import tokens
from ferrox.operators.engagement import is_dislike, is_like
from ferrox.operators.dedup import one_copy
from ferrox.session import run_dir

TOP_WORDS = 10


def comment_reaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes, dislikes and their difference per comment, each reaction counted once."""
    reactions = one_copy(tables.load(spark, tables_dir, "comment_reactions"), ["reaction_id"],
                         ["comment_id", "reaction"])
    counted = reactions.where(is_like(F.col("reaction")) | is_dislike(F.col("reaction")))
    totals = counted.groupBy("comment_id").agg(
        F.count(F.when(is_like(F.col("reaction")), 1)).alias("likes"),
        F.count(F.when(is_dislike(F.col("reaction")), 1)).alias("dislikes"))
    return totals.withColumn("score", F.col("likes") - F.col("dislikes"))


def distinct_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_copy(tables.load(spark, tables_dir, "employee_comments"), ["comment_id"],
                    ["company_code", "body"])


def comment_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all comment bodies."""
    bodies = distinct_comments(spark, tables_dir).where(F.col("body").isNotNull())
    words = bodies.select(F.explode(tokens.space_tokens(F.col("body"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(comments: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Each company's k most frequent normalized words over the given comments (ties
    by word in code-point order): company_code, rank, word, n."""
    bodies = comments.where(F.col("body").isNotNull())
    words = bodies.select("company_code", F.explode(tokens.normalized_words(F.col("body"))).alias("word"))
    counts = words.groupBy("company_code", "word").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("word")]
    # Every (company, word) count sits in exactly one partition of the aggregate, so a
    # company's top k are among the per-partition top k. Ranking inside each partition
    # first keeps a large company's whole vocabulary out of any single task.
    local = Window.partitionBy("_part", "company_code").orderBy(*order)
    candidates = (counts.withColumn("_part", F.spark_partition_id())
                  .withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k))
    ranked = Window.partitionBy("company_code").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("company_code", F.col("rank").cast("int").alias("rank"), "word", "n"))


def top_words_by_company(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """Each company's k most frequent normalized words (ties by word)."""
    return top_words(distinct_comments(spark, tables_dir), k)


def disliked_comment_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """Each company's k most frequent normalized words in comments that drew more
    dislikes than likes."""
    totals = comment_reaction_totals(spark, tables_dir).where(F.col("score") < 0).select("comment_id")
    disliked = distinct_comments(spark, tables_dir).join(totals, "comment_id")
    return top_words(disliked, k)


def attrition_comment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: how many employees who left and who stayed used it in comments, and how much
    larger the leavers' share is than among all who wrote anything, to find what people write
    about before they leave.

    Every writer also counts for the null word, whose row holds the totals, so one pass over
    the comments is enough."""
    employees = one_copy(tables.load(spark, tables_dir, "employees").where("attrition in (0, 1)"), ["employee_id"], ["attrition"])
    comments = one_copy(tables.load(spark, tables_dir, "employee_comments").where("body is not null"), ["comment_id"],
                        ["employee_id", "body"])
    words = F.array_distinct(tokens.normalized_words(F.col("body")))
    words = F.when(F.size(words) > 0, F.array_append(words, F.lit(None).cast("string")))
    used = comments.join(employees, "employee_id").select("employee_id", "attrition", F.explode(words).alias("word")).distinct()
    folder = run_dir(spark, "attrition-words")
    used.groupBy("word").agg(F.count_if(F.col("attrition") == 1).alias("leavers"),
                             F.count_if(F.col("attrition") == 0).alias("stayers")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    share = F.col("leavers") / (F.col("leavers") + F.col("stayers"))
    total = counts.where("word is null").select(share).first()
    usual = F.lit(total[0] if total and total[0] else None).cast("double")
    return counts.where("word is not null").withColumn("lift", share / usual)


def company_comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: comments written, comments with at least one counted reaction, those
    with more likes than dislikes and those with more dislikes, and the liked share of
    reacted comments. Reactions are totalled per comment first, so the join to comments
    is one row per comment on each side."""
    totals = comment_reaction_totals(spark, tables_dir)
    authored = one_copy(tables.load(spark, tables_dir, "employee_comments"), ["comment_id"], ["company_code"])
    joined = authored.join(totals, "comment_id", "left")
    counts = joined.groupBy("company_code").agg(
        F.count(F.lit(1)).alias("comments"), F.count("score").alias("reacted"),
        F.count(F.when(F.col("score") > 0, 1)).alias("liked"),
        F.count(F.when(F.col("score") < 0, 1)).alias("disliked"))
    return counts.withColumn("like_share", F.when(F.col("reacted") > 0, F.col("liked") / F.col("reacted")))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

COMMENT_REACTION_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT ON (reaction_id) comment_id, lower(trim(reaction)) AS kind FROM comment_reactions)
SELECT comment_id, count(*) FILTER (WHERE kind = 'like') AS likes, count(*) FILTER (WHERE kind = 'dislike') AS dislikes,
       count(*) FILTER (WHERE kind = 'like') - count(*) FILTER (WHERE kind = 'dislike') AS score
FROM r WHERE kind IN ('like', 'dislike') GROUP BY comment_id"""

COMMENT_WORD_COUNT_SQL = """
WITH c AS (SELECT DISTINCT ON (comment_id) body FROM employee_comments)
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(body, ' ')) AS word FROM c WHERE body IS NOT NULL)
GROUP BY word"""

COMPANY_COMMENT_SENTIMENT_SQL = """
WITH r AS (SELECT DISTINCT ON (reaction_id) comment_id, lower(trim(reaction)) AS kind FROM comment_reactions),
t AS (SELECT comment_id, count(*) FILTER (WHERE kind = 'like') - count(*) FILTER (WHERE kind = 'dislike') AS score
      FROM r WHERE kind IN ('like', 'dislike') GROUP BY comment_id),
c AS (SELECT DISTINCT ON (comment_id) comment_id, company_code FROM employee_comments)
SELECT company_code, count(*) AS comments, count(score) AS reacted, count(*) FILTER (WHERE score > 0) AS liked,
       count(*) FILTER (WHERE score < 0) AS disliked,
       CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score > 0) / count(score) END AS like_share
FROM c LEFT JOIN t USING (comment_id) GROUP BY company_code"""
