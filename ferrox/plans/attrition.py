"""Attrition jobs: engagement features, scoring, training, evaluation and records.

An employee's engagement features are their mean happiness vote, number of votes,
comments written and likes received on those comments. The attrition model is a
two-class linear model (``stays``, ``leaves``) over these four numbers.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox import tables
from ferrox.functions import payloads, records
from ferrox.operators import engagement, logistic, scoring, validation
from ferrox.operators.dedup import one_copy
from ferrox.session import run_dir
from ferrox.sources.topics import TopicTable, publish

ATTRITION_MODEL = "employee_attrition"
FEATURES = ["happiness", "votes", "comments", "upvotes"]
LEAVES, STAYS = "leaves", "stays"
RECORDS_TOPIC = "attrition_records"
EMPLOYEE_TOPIC = "employee_records"
# The declared schema of an attrition record message.
RECORD_SCHEMA = [("employee_id", "bigint"), ("company", "string"), ("happiness", "double"),
                 ("votes", "bigint"), ("comments", "bigint"), ("upvotes", "bigint")]


def _sources(spark: SparkSession, tables_dir: str):
    return [tables.load(spark, tables_dir, n) for n in
            ("employees", "happiness_votes", "employee_comments", "comment_reactions")]


def features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.attrition_features(*_sources(spark, tables_dir))


def attrition_model(spark: SparkSession, tables_dir: str, name: str = ATTRITION_MODEL) -> scoring.LinearModel:
    return scoring.load_linear_model(tables.load(spark, tables_dir, "model_coefficients"), name)


# Jobs ----------------------------------------------------------------------------------


def attrition_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: company, mean happiness, votes, comments written, likes received."""
    return features_table(spark, tables_dir)


def employee_monthly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month: votes, mean happiness, comments and likes received."""
    _, votes, comments, reactions = _sources(spark, tables_dir)
    return engagement.monthly_engagement(votes, comments, reactions)


def attrition_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee labelled stays or leaves, with the margin of leaving."""
    model = attrition_model(spark, tables_dir)
    scored = scoring.classify(features_table(spark, tables_dir), model)
    return scored.select("employee_id", scoring.class_margin(model, LEAVES, F.col("margins")).alias("margin"),
                         F.col("predicted").alias("label"))


def attrition_rate_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: employees, labelled employees, leavers and the attrition rate."""
    employees = tables.load(spark, tables_dir, "employees")
    counts = employees.groupBy("company_code").agg(
        F.count(F.lit(1)).alias("employees"), F.count("attrition").alias("labelled"),
        F.count(F.when(F.col("attrition") == 1, F.lit(1))).alias("leavers"))
    return counts.withColumn("rate", F.when(F.col("labelled") > 0, F.col("leavers") / F.col("labelled")))


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of employees with a recorded outcome and at least one valid vote."""
    employees = tables.load(spark, tables_dir, "employees").select("employee_id", "attrition")
    feats = features_table(spark, tables_dir).where(F.col("happiness").isNotNull())
    return feats.join(employees.where(F.col("attrition").isNotNull()), "employee_id")


def attrition_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy and ROC AUC of the stored model against outcomes.

    The AUC is exact (``numBins=0``): Spark sorts the distinct margins in a distributed
    sort and sums the curve, with tied margins counting one half.
    """
    model = attrition_model(spark, tables_dir)
    rows = scoring.classify(labelled_features(spark, tables_dir), model)
    rows = rows.select(scoring.class_margin(model, LEAVES, F.col("margins")).alias("margin"),
                       F.col("attrition").cast("double").alias("actual")).persist()
    try:
        pred = F.col("margin") > 0
        pos = F.col("actual") == 1
        counts = rows.agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(pred & pos, 1)).alias("tp"),
            F.count(F.when(pred & ~pos, 1)).alias("fp"), F.count(F.when(~pred & ~pos, 1)).alias("tn"),
            F.count(F.when(~pred & pos, 1)).alias("fn"))
        c = counts.first()
        auc = None
        if (c["tp"] + c["fn"]) > 0 and (c["tn"] + c["fp"]) > 0:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="actual",
                                                      metricName="areaUnderROC", numBins=0)
            auc = float(evaluator.evaluate(rows))
        accuracy = (c["tp"] + c["tn"]) / c["n"] if c["n"] else None
        # The result is one row of numbers already computed; it is returned as such rather
        # than as a plan that would recompute the features after the cache is released.
        return spark.createDataFrame(
            [(c["n"], c["tp"], c["fp"], c["tn"], c["fn"], accuracy, auc)],
            "n bigint, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, auc double")
    finally:
        rows.unpersist()


def attrition_classifier_train(spark: SparkSession, tables_dir: str, model_table: str | None = None,
                               name: str = "employee_attrition_trained") -> DataFrame:
    """Fit the L2 logistic attrition model (intercept penalized, C = 1) on labelled
    employees and append it to a model table; returns the stored rows."""
    train = labelled_features(spark, tables_dir)
    y = F.when(F.col("attrition") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    (w, b), = logistic.fit_l2_logistic(train, FEATURES, [y])
    model = scoring.LinearModel(name=name, labels=(STAYS, LEAVES), feature_names=tuple(FEATURES),
                                weights=(tuple([0.0] * len(FEATURES)), tuple(w)), intercepts=(0.0, b))
    model_table = model_table or scoring.copy_model_table(
        spark, tables.table_path(tables_dir, "model_coefficients"), run_dir(spark, 'attrition_classifier_train'))
    stored = scoring.append_model(spark, model_table, model)
    return stored.select("model_name", "class_index", "label", "feature_names", "weights", "intercept")


# Records and messages ----------------------------------------------------------------------


def record_payload(df: DataFrame) -> DataFrame:
    """One JSON object per employee with exactly the six record keys (nulls kept)."""
    obj = F.struct(F.col("employee_id"), F.col("company_code").alias("company"), "happiness",
                   "votes", "comments", "upvotes")
    return df.select("employee_id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))


def decode_record(value):
    """The six declared fields of a JSON object payload, plus ok (it is an object)."""
    v = records.parse_json(payloads.utf8_text(value))
    ok = records.is_object(v)
    fields = [F.when(ok, records.field_as(v, f"$.{name}", t)).alias(name) for name, t in RECORD_SCHEMA]
    return fields, ok


def attrition_records_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one attrition record per employee, keyed by employee id, to the records
    topic; returns the decoded fields of what was written."""
    out_dir = out_dir or run_dir(spark, "attrition_records_publish")
    topics = TopicTable(spark, f"{out_dir}/topics")
    written = publish(topics, record_payload(features_table(spark, tables_dir)), RECORDS_TOPIC,
                      key_col="employee_id")
    fields, _ = decode_record(F.col("value"))
    return written.select(*fields)


def records_to_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each employee row as a JSON object (every column, nulls kept, timestamps
    as UTC ISO-8601 with microseconds); returns employee_id and the payload."""
    employees = tables.load(spark, tables_dir, "employees")
    obj = F.struct(*[F.col(c) for c in employees.columns])
    payload = employees.select(
        "employee_id",
        F.to_json(obj, {"ignoreNullFields": "false", "timeZone": "UTC",
                        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"))
    out_dir = out_dir or run_dir(spark, "records_to_json")
    written = publish(TopicTable(spark, f"{out_dir}/topics"), payload, EMPLOYEE_TOPIC, key_col="employee_id")
    return written.select(F.col("key").cast("string").cast("bigint").alias("employee_id"),
                          payloads.utf8_text(F.col("value")).alias("value"))


def topic_messages(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return TopicTable.dump(spark, tables.table_path(tables_dir, "topic_messages")).read(topics=topic)


def json_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition record payloads decoded into the declared typed columns."""
    records.take_last_of_repeated_keys(spark)
    messages = topic_messages(spark, tables_dir, RECORDS_TOPIC)
    fields, ok = decode_record(F.col("value"))
    return messages.select("partition", "offset", *fields, ok.alias("ok"))


def attrition_record_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct record message as an object, an array form or a reject with its
    reason; rejects are written to ``<out_dir>/quarantine``."""
    records.take_last_of_repeated_keys(spark)
    messages = one_copy(topic_messages(spark, tables_dir, RECORDS_TOPIC), ["partition", "offset"], ["value"])
    form, reason, _ = validation.record_form(F.col("value"))
    checked = messages.select("partition", "offset", form.alias("form"), reason.alias("reason"), "value")
    out_dir = out_dir or run_dir(spark, "attrition_record_validation")
    checked.write.partitionBy("form").parquet(f"{out_dir}/checked")
    everything = spark.read.parquet(f"{out_dir}/checked")
    return everything.select("partition", "offset", "form", "reason")



# Accuracy of the margin quantile sketch: the rank error is at most n / accuracy.
MARGIN_QUANTILE_ACCURACY = 10_000


def attrition_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month of the record messages: how many distinct records scored, the share
    labelled leaves, the mean margin and approximate 10th, 50th and 90th percentiles of
    the margin, to see when the stored model drifts from the population it scores."""
    from ferrox.operators.engagement import month_of
    from ferrox.streaming import transforms

    records.take_last_of_repeated_keys(spark)
    model = attrition_model(spark, tables_dir)
    messages = one_copy(topic_messages(spark, tables_dir, RECORDS_TOPIC), ["partition", "offset"],
                        ["topic", "timestamp", "key", "value"])
    stamped = transforms.attrition_scored(messages.withColumn("month", month_of(F.col("timestamp"))), model,
                                          keep=("month",)).where(F.col("status") == "scored")
    q = F.percentile_approx("margin", [0.1, 0.5, 0.9], MARGIN_QUANTILE_ACCURACY)
    return (stamped.groupBy("month").agg(
        F.count(F.lit(1)).alias("scored"), F.avg((F.col("label") == LEAVES).cast("double")).alias("leaves_share"),
        F.avg("margin").alias("mean_margin"), q.alias("_q"))
        .select("month", "scored", "leaves_share", "mean_margin", F.col("_q")[0].alias("p10"),
                F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))



def attrition_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition per company and tenure band: tenure is the whole years from joined_at to
    last_seen_at (employees without last_seen_at have no band and are counted under a
    null band). employees, labelled, leavers and rate = leavers / labelled."""
    employees = tables.load(spark, tables_dir, "employees")
    band = F.floor(F.months_between("last_seen_at", "joined_at", roundOff=False) / 12).cast("int")
    counts = employees.withColumn("tenure_years", band).groupBy("company_code", "tenure_years").agg(
        F.count(F.lit(1)).alias("employees"), F.count("attrition").alias("labelled"),
        F.count(F.when(F.col("attrition") == 1, F.lit(1))).alias("leavers"))
    return counts.withColumn("rate", F.when(F.col("labelled") > 0, F.col("leavers") / F.col("labelled")))



def streak_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition by each employee's longest run of consecutive voting months (0 without
    valid votes): employees, labelled, leavers and rate per streak length, to test
    whether broken voting habits precede leaving. One row per employee on each side of
    the join."""
    from ferrox.plans.votes import vote_streaks

    employees = tables.load(spark, tables_dir, "employees").select("employee_id", "attrition")
    streaks = vote_streaks(spark, tables_dir).select("employee_id", "longest_streak")
    joined = employees.join(streaks, "employee_id", "left").withColumn(
        "longest_streak", F.coalesce(F.col("longest_streak"), F.lit(0)).cast("bigint"))
    counts = joined.groupBy("longest_streak").agg(
        F.count(F.lit(1)).alias("employees"), F.count("attrition").alias("labelled"),
        F.count(F.when(F.col("attrition") == 1, F.lit(1))).alias("leavers"))
    return counts.withColumn("rate", F.when(F.col("labelled") > 0, F.col("leavers") / F.col("labelled")))


# The same results stated in SQL (DuckDB dialect, tables as views of the same names) --------

_FEATURES_CTE = """WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes WHERE happiness BETWEEN 1 AND 4),
vs AS (SELECT employee_id, sum(CAST(happiness AS DOUBLE)) / count(*) AS happiness, count(*) AS votes
       FROM v WHERE employee_id IS NOT NULL GROUP BY employee_id),
c AS (SELECT DISTINCT ON (comment_id) comment_id, employee_id FROM employee_comments),
cs AS (SELECT employee_id, count(*) AS comments FROM c GROUP BY employee_id),
l AS (SELECT c.employee_id, count(DISTINCT r.reaction_id) AS upvotes
      FROM comment_reactions r JOIN c USING (comment_id)
      WHERE lower(trim(r.reaction)) = 'like' GROUP BY c.employee_id),
feats AS (SELECT e.employee_id, e.company_code, e.attrition, vs.happiness, coalesce(vs.votes, 0) AS votes,
                 coalesce(cs.comments, 0) AS comments, coalesce(l.upvotes, 0) AS upvotes
          FROM employees e LEFT JOIN vs USING (employee_id) LEFT JOIN cs USING (employee_id)
          LEFT JOIN l USING (employee_id))"""

ATTRITION_FEATURES_SQL = _FEATURES_CTE + """
SELECT employee_id, company_code, happiness, votes, comments, upvotes FROM feats"""

ATTRITION_RECORDS_PUBLISH_SQL = _FEATURES_CTE + """
SELECT employee_id, company_code AS company, happiness, votes, comments, upvotes FROM feats"""

_LEAVES = """, m AS (SELECT intercept AS b,
                  weights[list_position(feature_names, 'happiness')] AS w_h,
                  weights[list_position(feature_names, 'votes')] AS w_v,
                  weights[list_position(feature_names, 'comments')] AS w_c,
                  weights[list_position(feature_names, 'upvotes')] AS w_u
           FROM model_coefficients WHERE model_name = 'employee_attrition' AND label = 'leaves'),
sc AS (SELECT feats.*, CASE WHEN happiness IS NOT NULL THEN
             (((b + happiness * w_h) + CAST(votes AS DOUBLE) * w_v) + CAST(comments AS DOUBLE) * w_c)
             + CAST(upvotes AS DOUBLE) * w_u END AS margin
       FROM feats CROSS JOIN m)"""

ATTRITION_BATCH_SCORING_SQL = _FEATURES_CTE + _LEAVES + """
SELECT employee_id, margin, CASE WHEN margin > 0 THEN 'leaves' WHEN margin IS NOT NULL THEN 'stays' END AS label
FROM sc"""

ATTRITION_MODEL_EVALUATION_SQL = _FEATURES_CTE + _LEAVES + """,
r AS (SELECT margin, attrition,
             rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2.0 AS avg_rank
      FROM sc WHERE attrition IS NOT NULL AND happiness IS NOT NULL),
k AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE margin > 0 AND attrition = 1) AS tp,
             count(*) FILTER (WHERE margin > 0 AND attrition = 0) AS fp,
             count(*) FILTER (WHERE margin <= 0 AND attrition = 0) AS tn,
             count(*) FILTER (WHERE margin <= 0 AND attrition = 1) AS fn,
             sum(avg_rank) FILTER (WHERE attrition = 1) AS pos_ranks
      FROM r)
SELECT n, tp, fp, tn, fn, CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0
            THEN (pos_ranks - (tp + fn) * (tp + fn + 1) / 2.0) / ((tp + fn) * (tn + fp)) END AS auc
FROM k"""

ATTRITION_RATE_BY_COMPANY_SQL = """
SELECT company_code, count(*) AS employees, count(attrition) AS labelled,
       count(*) FILTER (WHERE attrition = 1) AS leavers,
       CASE WHEN count(attrition) > 0 THEN count(*) FILTER (WHERE attrition = 1) / count(attrition) END AS rate
FROM employees GROUP BY company_code"""

EMPLOYEE_MONTHLY_ENGAGEMENT_SQL = """
WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes
           WHERE happiness BETWEEN 1 AND 4 AND employee_id IS NOT NULL),
c AS (SELECT DISTINCT ON (comment_id) comment_id, employee_id, commented_at FROM employee_comments),
l AS (SELECT comment_id, CAST(date_trunc('month', timezone('UTC', reacted_at)) AS DATE) AS month,
             count(DISTINCT reaction_id) AS likes
      FROM comment_reactions WHERE lower(trim(reaction)) = 'like' GROUP BY ALL),
u AS (SELECT employee_id, CAST(date_trunc('month', timezone('UTC', voted_at)) AS DATE) AS month, 1 AS votes,
             CAST(happiness AS DOUBLE) AS h, 0 AS comments, 0 AS likes FROM v
      UNION ALL
      SELECT employee_id, CAST(date_trunc('month', timezone('UTC', commented_at)) AS DATE), 0, NULL, 1, 0 FROM c
      UNION ALL
      SELECT c.employee_id, l.month, 0, NULL, 0, l.likes FROM l JOIN c USING (comment_id))
SELECT employee_id, month, sum(votes)::BIGINT AS votes,
       CASE WHEN sum(votes) > 0 THEN sum(h) / sum(votes) END AS mean_happiness,
       sum(comments)::BIGINT AS comments, sum(likes)::BIGINT AS likes_received
FROM u GROUP BY employee_id, month"""

ATTRITION_BY_TENURE_SQL = """
SELECT company_code,
       datesub('year', joined_at::DATE, last_seen_at::DATE)::INTEGER AS tenure_years,
       count(*) AS employees, count(attrition) AS labelled, count(*) FILTER (WHERE attrition = 1) AS leavers,
       CASE WHEN count(attrition) > 0 THEN count(*) FILTER (WHERE attrition = 1) / count(attrition) END AS rate
FROM employees GROUP BY ALL"""

STREAK_ATTRITION_SQL = """
WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes WHERE happiness BETWEEN 1 AND 4 AND employee_id IS NOT NULL),
m AS (SELECT DISTINCT employee_id, CAST(date_trunc('month', timezone('UTC', voted_at)) AS DATE) AS month FROM v),
r AS (SELECT employee_id, year(month) * 12 + month(month)
             - row_number() OVER (PARTITION BY employee_id ORDER BY month) AS island FROM m),
s AS (SELECT employee_id, max(len) AS longest_streak
      FROM (SELECT employee_id, island, count(*) AS len FROM r GROUP BY ALL) GROUP BY employee_id),
e AS (SELECT e.employee_id, e.attrition, CAST(coalesce(s.longest_streak, 0) AS BIGINT) AS longest_streak
      FROM employees e LEFT JOIN s USING (employee_id))
SELECT longest_streak, count(*) AS employees, count(attrition) AS labelled,
       count(*) FILTER (WHERE attrition = 1) AS leavers,
       CASE WHEN count(attrition) > 0 THEN count(*) FILTER (WHERE attrition = 1) / count(attrition) END AS rate
FROM e GROUP BY longest_streak"""
