"""Jobs on how employees deal with each other: comment threads and exchanged likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.operators.chains import chain_levels
from ferrox.operators.dedup import one_copy
from ferrox.operators.engagement import is_dislike, is_like, valid_votes
from ferrox.operators.influence import influence
from ferrox.operators.sequences import with_neighbours
from ferrox.session import run_dir


def comment_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: its comment threads, their mean and greatest depth, and the comments that
    answer each other in a circle (or answer such a comment), which belong to no thread.

    A comment that answers none, or an unknown one, starts a thread of depth 1. A thread
    belongs to the company of its first comment."""
    comments = one_copy(tables.load(spark, tables_dir, "employee_comments"), ["comment_id"], ["company_code"])
    replies = one_copy(tables.load(spark, tables_dir, "comment_replies"), ["comment_id"], ["reply_to"])
    known = comments.select(F.col("comment_id").alias("reply_to"))
    parents = replies.join(known, "reply_to").select("comment_id", F.col("reply_to").alias("parent"))
    levels = chain_levels(comments.join(parents, "comment_id", "left").select(F.col("comment_id").alias("node"), "parent"),
                          run_dir(spark, "comment-levels"))
    # Comments without a level stand alone, under their own company.
    threads = levels.groupBy(F.coalesce("root", "node").alias("comment_id")).agg(F.max("level").alias("depth"))
    return threads.join(comments, "comment_id").groupBy("company_code").agg(
        F.count("depth").alias("threads"), F.avg("depth").alias("mean_depth"), F.max("depth").alias("max_depth"),
        F.count_if(F.col("depth").isNull()).alias("circular"))


def colleague_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: the colleagues with whom they exchanged a like, how many of these have a
    recorded outcome, how many left and their share, to see whether leaving spreads.

    Who liked what is counted once, so neither a popular comment nor a popular author brings
    more rows than there are people behind them."""
    employees = tables.load(spark, tables_dir, "employees").select("employee_id", "attrition")
    authors = one_copy(tables.load(spark, tables_dir, "employee_comments"), ["comment_id"], ["employee_id"])
    likes = tables.load(spark, tables_dir, "comment_reactions").where(is_like(F.col("reaction"))).select(
        "comment_id", F.col("employee_id").alias("giver")).distinct()
    pairs = likes.join(authors, "comment_id").where("giver != employee_id").select(
        F.least("giver", "employee_id").alias("a"), F.greatest("giver", "employee_id").alias("b")).distinct()
    both_ways = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("employee_id"), F.col("b").alias("colleague")),
                                               F.struct(F.col("b").alias("employee_id"), F.col("a").alias("colleague"))))
                             .alias("pair")).select("pair.*")
    outcomes = employees.select(F.col("employee_id").alias("colleague"), "attrition")
    counts = both_ways.join(outcomes, "colleague").groupBy("employee_id").agg(
        F.count("*").alias("colleagues"), F.count("attrition").alias("labelled"),
        F.count_if(F.col("attrition") == 1).alias("leavers"))
    known = employees.select("employee_id").join(counts, "employee_id", "left").fillna(0, ["colleagues", "labelled", "leavers"])
    return known.withColumn("leaver_share", F.when(F.col("labelled") > 0, F.col("leavers") / F.col("labelled")))


def employee_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's share of influence: likes on their comments, where a like weighs more the
    more influence its giver has and the fewer likes they give, to see whose leaving would
    matter most. The shares are positive and sum to 1."""
    employees = tables.load(spark, tables_dir, "employees").select("employee_id").distinct()
    authors = one_copy(tables.load(spark, tables_dir, "employee_comments"), ["comment_id"], ["employee_id"]).join(
        employees, "employee_id").withColumnRenamed("employee_id", "author")
    reactions = tables.load(spark, tables_dir, "comment_reactions").where(is_like(F.col("reaction")))
    likes = one_copy(reactions, ["reaction_id"], ["comment_id", "employee_id"]).join(employees, "employee_id").groupBy(
        "comment_id", F.col("employee_id").alias("giver")).agg(F.count("*").alias("n"))
    given = likes.join(authors, "comment_id").where("giver != author").groupBy("giver", "author").agg(F.sum("n").alias("weight"))
    found = influence(employees.withColumnRenamed("employee_id", "node"), given.withColumnsRenamed(
        {"giver": "source", "author": "target"}), run_dir(spark, "influence"))
    return found.withColumnRenamed("node", "employee_id")


def happiness_around_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and kind of reaction: how happy comment authors were in their last vote before
    a like or dislike and in their first one after it, to see whether reactions change moods.

    Votes and reactions of an author are put in one order, where each reaction finds the votes
    beside it; a vote at the time of a reaction comes after it."""
    votes = valid_votes(tables.load(spark, tables_dir, "happiness_votes"), ["employee_id", "voted_at", "happiness"])
    authors = one_copy(tables.load(spark, tables_dir, "employee_comments"), ["comment_id"], ["employee_id", "company_code"])
    kind = F.when(is_like(F.col("reaction")), "like").when(is_dislike(F.col("reaction")), "dislike")
    reactions = one_copy(tables.load(spark, tables_dir, "comment_reactions").withColumn("reaction", kind).where(
        "reaction is not null"), ["reaction_id"], ["comment_id", "reacted_at", "reaction"])
    rows = votes.select("employee_id", F.col("voted_at").alias("at"), "vote_id", "happiness").unionByName(
        reactions.join(authors, "comment_id").select("employee_id", F.col("reacted_at").alias("at"), "company_code", "reaction"),
        allowMissingColumns=True).where("employee_id is not null and at is not null")
    # Nulls sort first, and so reactions come before votes of the same time.
    placed = with_neighbours(rows, ["employee_id"], ["at", "vote_id"], "happiness", run_dir(spark, "reaction-moods"))
    return placed.where("reaction is not null and before is not null and after is not null").groupBy(
        "company_code", "reaction").agg(F.count("*").alias("reactions"), F.avg("before").alias("happiness_before"),
                                        F.avg("after").alias("happiness_after"))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

COMMENT_REPLY_DEPTH_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT comment_id, company_code FROM employee_comments),
r AS (SELECT DISTINCT comment_id, reply_to FROM comment_replies WHERE reply_to IN (SELECT comment_id FROM c)),
t AS (SELECT comment_id, comment_id AS root, 1 AS level FROM c WHERE comment_id NOT IN (SELECT comment_id FROM r)
      UNION ALL SELECT r.comment_id, t.root, t.level + 1 FROM t JOIN r ON r.reply_to = t.comment_id
                JOIN c ON c.comment_id = r.comment_id),
d AS (SELECT root AS comment_id, max(level) AS depth FROM t GROUP BY root
      UNION ALL SELECT comment_id, NULL FROM c WHERE comment_id NOT IN (SELECT comment_id FROM t))
SELECT company_code, count(depth) AS threads, avg(depth) AS mean_depth, max(depth) AS max_depth,
       count(*) FILTER (WHERE depth IS NULL) AS circular
FROM d JOIN c USING (comment_id) GROUP BY company_code"""

COLLEAGUE_ATTRITION_SQL = """
WITH l AS (SELECT DISTINCT r.employee_id AS giver, c.employee_id AS author
           FROM comment_reactions r JOIN employee_comments c USING (comment_id)
           WHERE lower(trim(r.reaction)) = 'like' AND r.employee_id <> c.employee_id),
p AS (SELECT giver AS employee_id, author AS colleague FROM l UNION SELECT author, giver FROM l)
SELECT e.employee_id, count(o.employee_id) AS colleagues, count(o.attrition) AS labelled,
       count(*) FILTER (WHERE o.attrition = 1) AS leavers,
       CASE WHEN count(o.attrition) > 0 THEN count(*) FILTER (WHERE o.attrition = 1) / count(o.attrition) END AS leaver_share
FROM employees e LEFT JOIN p USING (employee_id) LEFT JOIN employees o ON o.employee_id = p.colleague
GROUP BY e.employee_id"""

HAPPINESS_AROUND_REACTIONS_SQL = """
WITH v AS (SELECT employee_id, voted_at, arg_max(happiness, vote_id) AS last, arg_min(happiness, vote_id) AS first
           FROM (SELECT DISTINCT vote_id, employee_id, voted_at, happiness FROM happiness_votes WHERE happiness BETWEEN 1 AND 4)
           GROUP BY employee_id, voted_at),
c AS (SELECT DISTINCT comment_id, employee_id, company_code FROM employee_comments),
r AS (SELECT DISTINCT reaction_id, reacted_at, lower(trim(reaction)) AS reaction, c.employee_id, c.company_code
      FROM comment_reactions JOIN c USING (comment_id) WHERE lower(trim(reaction)) IN ('like', 'dislike'))
SELECT r.company_code, r.reaction, count(*) AS reactions, avg(b.last) AS happiness_before, avg(a.first) AS happiness_after
FROM r ASOF JOIN v b ON r.employee_id = b.employee_id AND r.reacted_at > b.voted_at
       ASOF JOIN v a ON r.employee_id = a.employee_id AND r.reacted_at <= a.voted_at
GROUP BY r.company_code, r.reaction"""
