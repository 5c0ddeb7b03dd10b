"""Every job with reference SQL is compared with DuckDB on the same tables.

Runs on the smallest scale and on the folder of odd rows (nulls, repeated
rows, repeated keys, malformed ids).
"""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_for
from helpers import assert_same_rows
from quizlens.plans import activity, evaluation, features, ingestion, profile, questions, sequences
from quizlens.streaming import feed_stream

CASES = [
    (profile.user_stats, profile.USER_STATS_SQL),
    (profile.item_stats, profile.ITEM_STATS_SQL),
    (profile.sheet_stats, profile.SHEET_STATS_SQL),
    (profile.tag_stats, profile.TAG_STATS_SQL),
    (profile.user_tag_stats, profile.USER_TAG_STATS_SQL),
    (profile.dataset_profile, profile.DATASET_PROFILE_SQL),
    (profile.describe_entity_stats, profile.DESCRIBE_ENTITY_STATS_SQL),
    (profile.item_id_prefixes, profile.ITEM_ID_PREFIXES_SQL),
    (profile.id_consistency, profile.ID_CONSISTENCY_SQL),
    (profile.sheet_id_middles, profile.SHEET_ID_MIDDLES_SQL),
    (profile.test_log_profile, profile.TEST_LOG_PROFILE_SQL),
    (profile.null_profile, profile.NULL_PROFILE_SQL),
    (profile.item_difficulty_drift, profile.ITEM_DIFFICULTY_DRIFT_SQL),
    (activity.user_cohort_by_mean, activity.USER_COHORT_BY_MEAN_SQL),
    (activity.user_cohort_by_quartiles, activity.USER_COHORT_BY_QUARTILES_SQL),
    (activity.attempt_count_deciles, activity.ATTEMPT_COUNT_DECILES_SQL),
    (activity.rate_by_activity_decile, activity.RATE_BY_ACTIVITY_DECILE_SQL),
    (activity.rate_by_attempt_count, activity.RATE_BY_ATTEMPT_COUNT_SQL),
    (activity.rate_by_count_bins, activity.RATE_BY_COUNT_BINS_SQL),
    (activity.attempts_per_user_histogram, activity.ATTEMPTS_PER_USER_HISTOGRAM_SQL),
    (activity.time_class_histogram, activity.TIME_CLASS_HISTOGRAM_SQL),
    (activity.count_rate_correlation, activity.COUNT_RATE_CORRELATION_SQL),
    (activity.entity_rate_histograms, activity.ENTITY_RATE_HISTOGRAMS_SQL),
    (activity.cohort_rate_density, activity.COHORT_RATE_DENSITY_SQL),
    (activity.decile_rate_histogram, activity.DECILE_RATE_HISTOGRAM_SQL),
    (activity.count_rate_trends, activity.COUNT_RATE_TRENDS_SQL),
    (activity.trend_band, activity.TREND_BAND_SQL),
    (activity.count_bin_trend, activity.COUNT_BIN_TREND_SQL),
    (sequences.plot_trend_bands, sequences.PLOT_TREND_BANDS_SQL),
    (features.feature_time_quartiles, features.FEATURE_TIME_QUARTILES_SQL),
    (activity.activity_rate_report, activity.ACTIVITY_RATE_REPORT_SQL),
    (sequences.running_totals, sequences.RUNNING_TOTALS_SQL),
    (sequences.learning_curves, sequences.LEARNING_CURVES_SQL),
    (sequences.rolling_rate, sequences.ROLLING_RATE_SQL),
    (sequences.user_history, sequences.USER_HISTORY_SQL),
    (sequences.order_interactions, sequences.ORDER_INTERACTIONS_SQL),
    (sequences.elapsed_seconds, sequences.ELAPSED_SECONDS_SQL),
    (sequences.rate_by_elapsed, sequences.RATE_BY_ELAPSED_SQL),
    (sequences.elapsed_trend, sequences.ELAPSED_TREND_SQL),
    (sequences.gap_quartile_bins, sequences.GAP_QUARTILE_BINS_SQL),
    (sequences.top_active_users, sequences.TOP_ACTIVE_USERS_SQL),
    (sequences.median_users_by_count, sequences.MEDIAN_USERS_BY_COUNT_SQL),
    (sequences.median_users_by_rate, sequences.MEDIAN_USERS_BY_RATE_SQL),
    (sequences.median_cohort_curves, sequences.MEDIAN_COHORT_CURVES_SQL),
    (sequences.top_user_rolling_curves, sequences.TOP_USER_ROLLING_CURVES_SQL),
    (sequences.skill_learning_curves, sequences.SKILL_LEARNING_CURVES_SQL),
    (sequences.sheet_sittings, sequences.SHEET_SITTINGS_SQL),
    (profile.train_test_shift, profile.TRAIN_TEST_SHIFT_SQL),
    (questions.forgetting_curve, questions.FORGETTING_CURVE_SQL),
    (questions.question_discrimination, questions.QUESTION_DISCRIMINATION_SQL),
    (questions.skill_prerequisites, questions.SKILL_PREREQUISITES_SQL),
    (questions.measure_answer_times, questions.MEASURE_ANSWER_TIMES_SQL),
    (questions.answer_time_report, questions.ANSWER_TIME_REPORT_SQL),
    (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    (features.retry_flag, features.RETRY_FLAG_SQL),
    (features.time_features, features.TIME_FEATURES_SQL),
    (features.level_features, features.LEVEL_FEATURES_SQL),
    (features.build_feature_table, features.BUILD_FEATURE_TABLE_SQL),
    (features.combine_splits, features.COMBINE_SPLITS_SQL),
    (features.memory_features, features.MEMORY_FEATURES_SQL),
    (features.holdout_feature_rows, features.HOLDOUT_FEATURE_ROWS_SQL),
    (features.user_sequence_segments, features.USER_SEQUENCE_SEGMENTS_SQL),
    (features.rate_by_feature, features.RATE_BY_FEATURE_SQL),
    (features.retry_value_counts, features.RETRY_VALUE_COUNTS_SQL),
    (features.rate_by_level_quintile, features.RATE_BY_LEVEL_QUINTILE_SQL),
    (features.feature_separation_report, features.FEATURE_SEPARATION_REPORT_SQL),
    (features.filter_time_above, features.FILTER_TIME_ABOVE_SQL),
    (evaluation.latest_model_scores, evaluation.LATEST_MODEL_SCORES_SQL),
    (evaluation.auroc, evaluation.AUROC_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.evaluate_model_scores, evaluation.EVALUATE_MODEL_SCORES_SQL),
    (evaluation.ensemble_submission, evaluation.ENSEMBLE_SUBMISSION_SQL),
    (evaluation.rule_based_scores, evaluation.RULE_BASED_SCORES_SQL),
    (evaluation.validation_auroc, evaluation.VALIDATION_AUROC_SQL),
    (ingestion.parse_attempt_feed, ingestion.PARSE_ATTEMPT_FEED_SQL),
    (ingestion.ingest_attempt_feed, ingestion.INGEST_ATTEMPT_FEED_SQL),
    (ingestion.feed_late_rows, ingestion.FEED_LATE_ROWS_SQL),
    (ingestion.clean_attempt_log, ingestion.CLEAN_ATTEMPT_LOG_SQL),
    (ingestion.merge_feed_into_log, ingestion.MERGE_FEED_INTO_LOG_SQL),
    (ingestion.holdout_last, ingestion.HOLDOUT_LAST_SQL),
    (ingestion.entity_summary_tables, ingestion.ENTITY_SUMMARY_TABLES_SQL),
    (feed_stream.stream_attempt_feed, feed_stream.STREAM_ATTEMPT_FEED_SQL),
    (feed_stream.streaming_user_rates, feed_stream.STREAMING_USER_RATES_SQL),
    (feed_stream.hourly_feed_windows, feed_stream.HOURLY_FEED_WINDOWS_SQL),
    (feed_stream.stream_merge_feed_into_log, feed_stream.STREAM_MERGE_FEED_INTO_LOG_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {name: duck_for(data_dir(name)) for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, ducks, folder, job, sql):
    want = ducks[folder].execute(sql).df()
    got = job(spark, data_dir(folder))
    assert_same_rows(got, want)
