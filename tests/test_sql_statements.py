"""Each job's result equals its SQL statement, on the small tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from ferrox.plans import attrition, comments, flowers, houses, text, topics, votes
from tests.conftest import assert_same_rows

CASES = [
    (flowers.classify_batch, flowers.CLASSIFY_BATCH_SQL),
    (flowers.class_route_counts, flowers.CLASS_ROUTE_COUNTS_SQL),
    (flowers.flower_model_accuracy, flowers.FLOWER_MODEL_ACCURACY_SQL),
    (flowers.route_by_class, flowers.ROUTE_BY_CLASS_SQL),
    (flowers.spread_partitions, flowers.SPREAD_PARTITIONS_SQL),
    (flowers.tag_by_origin, flowers.TAG_BY_ORIGIN_SQL),
    (flowers.model_table_load, flowers.MODEL_TABLE_LOAD_SQL),
    (flowers.flower_input_validation, flowers.FLOWER_INPUT_VALIDATION_SQL),
    (flowers.features_to_json, flowers.FEATURES_TO_JSON_SQL),
    (flowers.table_to_delimited, flowers.TABLE_TO_DELIMITED_SQL),
    (flowers.flower_relay_feed, flowers.FLOWER_RELAY_FEED_SQL),
    (flowers.flower_classify_and_route, flowers.FLOWER_CLASSIFY_AND_ROUTE_SQL),
    (houses.describe_columns, houses.DESCRIBE_COLUMNS_SQL),
    (houses.zscore_fit, houses.ZSCORE_FIT_SQL),
    (houses.zscore_apply, houses.ZSCORE_APPLY_SQL),
    (houses.impute_mean, houses.IMPUTE_MEAN_SQL),
    (houses.index_categories, houses.INDEX_CATEGORIES_SQL),
    (houses.train_test_split, houses.TRAIN_TEST_SPLIT_SQL),
    (attrition.attrition_features, attrition.ATTRITION_FEATURES_SQL),
    (attrition.attrition_records_publish, attrition.ATTRITION_RECORDS_PUBLISH_SQL),
    (attrition.attrition_batch_scoring, attrition.ATTRITION_BATCH_SCORING_SQL),
    (attrition.attrition_model_evaluation, attrition.ATTRITION_MODEL_EVALUATION_SQL),
    (attrition.attrition_rate_by_company, attrition.ATTRITION_RATE_BY_COMPANY_SQL),
    (attrition.employee_monthly_engagement, attrition.EMPLOYEE_MONTHLY_ENGAGEMENT_SQL),
    (votes.vote_dedup, votes.VOTE_DEDUP_SQL),
    (votes.happiness_daily_company, votes.HAPPINESS_DAILY_COMPANY_SQL),
    (votes.late_vote_report, votes.LATE_VOTE_REPORT_SQL),
    (comments.comment_reaction_totals, comments.COMMENT_REACTION_TOTALS_SQL),
    (comments.comment_word_count, comments.COMMENT_WORD_COUNT_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (topics.message_dedup, topics.MESSAGE_DEDUP_SQL),
    (topics.topic_partition_summary, topics.TOPIC_PARTITION_SUMMARY_SQL),
    (topics.topic_subscribe, topics.TOPIC_SUBSCRIBE_SQL),
    (topics.topic_assign, topics.TOPIC_ASSIGN_SQL),
    (topics.topic_replay, topics.TOPIC_REPLAY_SQL),
    (topics.topic_drain, topics.TOPIC_DRAIN_SQL),
    (flowers.slice_features, flowers.SLICE_FEATURES_SQL),
    (houses.project_columns, houses.PROJECT_COLUMNS_SQL),
    (text.preview_rows, text.PREVIEW_ROWS_SQL),
    (votes.company_engagement_trend, votes.COMPANY_ENGAGEMENT_TREND_SQL),
    (comments.company_comment_sentiment, comments.COMPANY_COMMENT_SENTIMENT_SQL),
    (attrition.attrition_by_tenure, attrition.ATTRITION_BY_TENURE_SQL),
    (votes.vote_streaks, votes.VOTE_STREAKS_SQL),
    (attrition.streak_attrition, attrition.STREAK_ATTRITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_tables, odd_tables, job, sql, which):
    tables_dir = small_tables if which == "small" else odd_tables
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
