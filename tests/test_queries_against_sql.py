"""Test every query expressible in SQL against its reference SQL in DuckDB."""

from functools import partial

import pytest

from fitloom.plans import (
    bills,
    bills_sql,
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    news,
    news_sql,
    passengers,
    passengers_sql,
    training_runs,
    training_runs_sql,
    venues,
    venues_sql,
)
from tests.support import assert_matches_sql, get_sample_dir

REFERENCE_SQL_BY_QUERY = {
    venues.venue_code_names: venues_sql.CODE_NAMES,
    venues.bill_histogram: venues_sql.BILL_HISTOGRAM,
    venues.bill_group_mean_median: venues_sql.GROUP_MEANS_AND_MEDIANS,
    venues.bill_mode_by_rubrics: venues_sql.MODE_BY_RUBRICS,
    venues.cafe_city_bill_gap: venues_sql.CAFE_BILL_GAP,
    venues.bill_rating_correlation: venues_sql.RATING_CORRELATION,
    venues.rating_box_stats: venues_sql.RATING_BOX_STATISTICS,
    bills.bill_model_comparison: bills_sql.MODEL_COMPARISON,
    bills.bill_cross_validation: bills_sql.CROSS_VALIDATION,
    bills.bill_key_median_submission: bills_sql.KEY_MEDIAN_SUBMISSION,
    bills.bill_multi_hot_matrix: bills_sql.MULTI_HOT_MATRIX,
    bills.bill_baseline_predictions: bills_sql.BASELINE_PREDICTIONS,
    bills.bill_rubric_city_predictions: bills_sql.RUBRIC_CITY_PREDICTIONS,
    bills.bill_per_class_hits: bills_sql.PER_CLASS_HITS,
    bills.bill_regression_errors: bills_sql.REGRESSION_ERRORS,
    customers.customer_auto_preprocess: customers_sql.PREPROCESSED_TABLE,
    customers.customer_column_kinds: customers_sql.COLUMN_KINDS,
    customers.customer_impute_median: customers_sql.IMPUTED_MONEY,
    customers.customer_class_balance: customers_sql.CLASS_BALANCE,
    customers.customer_head_rows: customers_sql.HEAD_ROWS,
    customers.customer_row_ids: customers_sql.ROW_IDS,
    passengers.passenger_submission_file: passengers_sql.BASELINE_SUBMISSIONS,
    passengers.passenger_ordinal_encode: passengers_sql.ORDINAL_CODES,
    passengers.passenger_csv_scan: passengers_sql.CSV_ROUND_TRIP,
    news.news_clean: news_sql.CLEAN_ARTICLES,
    news.news_extract_domain: news_sql.DOMAINS,
    news.news_model_inputs: news_sql.MODEL_INPUTS,
    news.news_corpus_summary: news_sql.CORPUS_SUMMARY,
    news.news_top_domains: news_sql.TOP_SOURCES,
    evaluation.scores_to_classes: evaluation_sql.PREDICTIONS,
    evaluation.model_roc_auc: evaluation_sql.ROC_AUC,
    evaluation.model_confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.model_classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.model_summary_metrics: evaluation_sql.SUMMARY_METRICS,
    evaluation.model_cross_entropy: evaluation_sql.CROSS_ENTROPY,
    training_runs.history_concat_stages: training_runs_sql.JOINED_STAGES,
    training_runs.history_early_stopping: training_runs_sql.EARLY_STOPPING,
    training_runs.history_reduce_lr: training_runs_sql.PLATEAU_RATES,
    training_runs.history_best_checkpoints: training_runs_sql.BEST_CHECKPOINTS,
    features.table_missing_profile: features_sql.MISSING_PROFILE,
    features.document_tokens: features_sql.DOCUMENT_TOKENS,
    features.document_tfidf: features_sql.DOCUMENT_TFIDF,
    features.align_feature_blocks: features_sql.ALIGNED_BLOCKS,
    features.coo_to_sparse_rows: features_sql.SPARSE_ROWS,
    features.zip_vector_pairs: features_sql.VECTOR_PAIRS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


def check(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])


@parametrize_queries
def test_on_sample_tables(spark, together):
    together(partial(check, spark, get_sample_dir("sf0.01")))
