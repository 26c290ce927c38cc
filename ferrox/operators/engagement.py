"""Employee engagement: happiness votes, comments written and likes received.

All three sources are reduced to per-employee (or per employee and month) partial
counts and combined by one union and one aggregate, so no source is joined row by row
to another. Reactions are first counted per comment, which collapses a popular
comment's many reactions before the join to its author; a hot comment therefore
never sends its rows through one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrox.operators.dedup import one_copy

HAPPINESS_MIN, HAPPINESS_MAX = 1, 4


def valid_votes(votes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One copy per vote_id, levels 1 to 4 only; with ``columns``, only those (and the
    vote id) are carried through the de-duplicating shuffle."""
    valid = votes.where(F.col("happiness").between(HAPPINESS_MIN, HAPPINESS_MAX))
    return one_copy(valid, ["vote_id"], columns)


def is_like(reaction: Column) -> Column:
    return F.lower(F.trim(reaction)) == F.lit("like")


def is_dislike(reaction: Column) -> Column:
    return F.lower(F.trim(reaction)) == F.lit("dislike")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def comment_authors(comments: DataFrame) -> DataFrame:
    """One row per comment: comment_id, author employee_id, commented_at."""
    return one_copy(comments, ["comment_id"], ["employee_id", "commented_at"])


def likes_per_comment(reactions: DataFrame, by_month: bool = False) -> DataFrame:
    """Distinct liking reactions per comment (and month of the reaction)."""
    keys = ["comment_id"] + (["month"] if by_month else [])
    likes = reactions.where(is_like(F.col("reaction")))
    if by_month:
        likes = likes.withColumn("month", month_of(F.col("reacted_at")))
    return likes.groupBy(*keys).agg(F.count_distinct("reaction_id").alias("likes"))


def employee_activity(votes: DataFrame, comments: DataFrame, reactions: DataFrame,
                      by_month: bool = False) -> DataFrame:
    """Per employee (and month): votes, happiness_sum, comments, likes.

    Votes are valid levels, one per vote_id, with an employee; comments count once per
    comment_id; likes count once per reaction_id and go to the comment's author
    (reactions on unknown comments are ignored).
    """
    keys = ["employee_id"] + (["month"] if by_month else [])
    zero = F.lit(0).cast("bigint")

    def month(ts: str) -> list[Column]:
        return [month_of(F.col(ts)).alias("month")] if by_month else []

    v = valid_votes(votes.where(F.col("employee_id").isNotNull()), ["employee_id", "voted_at", "happiness"]).select(
        "employee_id", *month("voted_at"), F.lit(1).cast("bigint").alias("votes"),
        F.col("happiness").cast("double").alias("happiness_sum"), zero.alias("comments"), zero.alias("likes"))
    authors = comment_authors(comments)
    c = authors.select(
        "employee_id", *month("commented_at"), zero.alias("votes"),
        F.lit(None).cast("double").alias("happiness_sum"), F.lit(1).cast("bigint").alias("comments"),
        zero.alias("likes"))
    per_comment = likes_per_comment(reactions, by_month)
    lk = per_comment.join(authors.select("comment_id", "employee_id"), "comment_id").select(
        "employee_id", *(["month"] if by_month else []), zero.alias("votes"),
        F.lit(None).cast("double").alias("happiness_sum"), zero.alias("comments"),
        F.col("likes").cast("bigint").alias("likes"))
    return (v.unionByName(c).unionByName(lk).groupBy(*keys)
            .agg(F.sum("votes").alias("votes"), F.sum("happiness_sum").alias("happiness_sum"),
                 F.sum("comments").alias("comments"), F.sum("likes").alias("likes")))


def attrition_features(employees: DataFrame, votes: DataFrame, comments: DataFrame,
                       reactions: DataFrame) -> DataFrame:
    """One row per employee: employee_id, company_code, happiness (mean valid vote, null
    without votes), votes, comments, upvotes (likes on their comments)."""
    activity = employee_activity(votes, comments, reactions)
    joined = employees.select("employee_id", "company_code").join(activity, "employee_id", "left")
    return joined.select(
        "employee_id", "company_code",
        (F.col("happiness_sum") / F.when(F.col("votes") > 0, F.col("votes"))).alias("happiness"),
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("likes", F.lit(0)).cast("bigint").alias("upvotes"))


def monthly_engagement(votes: DataFrame, comments: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per employee and month: votes, mean_happiness, comments, likes_received."""
    activity = employee_activity(votes, comments, reactions, by_month=True)
    return activity.select(
        "employee_id", "month", F.col("votes").cast("bigint").alias("votes"),
        (F.col("happiness_sum") / F.when(F.col("votes") > 0, F.col("votes"))).alias("mean_happiness"),
        F.col("comments").cast("bigint").alias("comments"),
        F.col("likes").cast("bigint").alias("likes_received"))
