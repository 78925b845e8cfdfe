"""Tests that every job expressible in SQL matches its reference query in DuckDB."""

import pytest

from leadsieve.plans import (
    association,
    association_sql,
    audits,
    audits_sql,
    conversion,
    conversion_sql,
    duplicates,
    duplicates_sql,
    evaluation,
    evaluation_sql,
    imported_model,
    imported_model_sql,
    model_inputs,
    model_inputs_sql,
    order_table,
    order_table_sql,
    profiling,
    profiling_sql,
)
from leadsieve.streaming import calls as call_streams
from leadsieve.streaming import labels as label_streams
from leadsieve.streaming import metrics as metric_streams
from leadsieve.streaming import results_sql
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    order_table.upsert_incoming_orders: order_table_sql.CURRENT_ORDERS,
    duplicates.duplicate_columns: duplicates_sql.EQUAL_COLUMNS,
    duplicates.conflicting_order_versions: duplicates_sql.CONFLICTING_VERSIONS,
    duplicates.propagate_paid_label: duplicates_sql.PROPAGATED_LABELS,
    duplicates.duplicate_group_summary: duplicates_sql.GROUP_SUMMARY,
    duplicates.duplicate_chain_roots: duplicates_sql.CHAIN_ROOTS,
    duplicates.payments_lost_in_folding: duplicates_sql.LOST_PAYMENTS,
    audits.rejected_orders: audits_sql.REJECTED_ORDERS,
    audits.orders_without_teacher: audits_sql.ORDERS_WITHOUT_TEACHER,
    audits.link_integrity: audits_sql.LINK_INTEGRITY,
    audits.joined_null_counts: audits_sql.JOINED_NULL_COUNTS,
    audits.cleaning_retention: audits_sql.CLEANING_RETENTION,
    audits.label_balance: audits_sql.LABEL_BALANCE,
    profiling.table_profile: profiling_sql.TABLE_PROFILE,
    profiling.missingness_map: profiling_sql.MISSINGNESS_MAP,
    profiling.duplicate_row_stats: profiling_sql.REPEATED_ROW_COUNTS,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    profiling.class_shares: profiling_sql.CLASS_SHARES,
    profiling.monthly_volume: profiling_sql.MONTHLY_VOLUME,
    profiling.distinct_counts: profiling_sql.DISTINCT_COUNTS,
    profiling.describe_numeric: profiling_sql.NUMERIC_DESCRIPTION,
    profiling.box_stats: profiling_sql.BOX_STATISTICS,
    profiling.teacher_flag_balance: profiling_sql.FLAG_BALANCE,
    profiling.off_value_share: profiling_sql.OFF_VALUE_SHARE,
    profiling.distinct_examples: profiling_sql.DISTINCT_EXAMPLES,
    association.pair_chi2: association_sql.ORDER_CHI2,
    conversion.teacher_conversion: conversion_sql.TEACHER_CONVERSION,
    conversion.conversion_by_month_and_price: conversion_sql.MONTH_AND_PRICE_CONVERSION,
    conversion.conversion_by_segment: conversion_sql.SEGMENT_CONVERSION,
    conversion.term_payment_rates: conversion_sql.WORD_CONVERSION,
    model_inputs.scaler_statistics: model_inputs_sql.FEATURE_STATISTICS,
    model_inputs.standardize_features: model_inputs_sql.STANDARDIZED_FEATURES,
    model_inputs.assemble_incoming_features: model_inputs_sql.INCOMING_FEATURE_ARRAYS,
    model_inputs.text_vocabulary: model_inputs_sql.VOCABULARY,
    model_inputs.encode_text_terms: model_inputs_sql.ENCODED_TEXTS,
    imported_model.score_with_stored_trees: imported_model_sql.STORED_TREE_SCORES,
    evaluation.scorer_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.metrics_by_source: evaluation_sql.METRICS_BY_SOURCE,
    evaluation.triage_tiers: evaluation_sql.TRIAGE_TIERS,
    evaluation.triage_gain_table: evaluation_sql.GAIN_TABLE,
    model_inputs.feature_drift: model_inputs_sql.FEATURE_DRIFT,
    model_inputs.client_history_features: model_inputs_sql.CLIENT_HISTORY,
    label_streams.fold_duplicates_stream: results_sql.AGGREGATED_LABELS,
    call_streams.validate_calls_stream: results_sql.DAILY_CALL_COUNTS,
    metric_streams.running_metrics_stream: results_sql.MONTHLY_METRICS,
}

BROADCAST_JOBS = [
    order_table.upsert_incoming_orders,
    duplicates.duplicate_chain_roots,
    conversion.term_payment_rates,
    model_inputs.standardize_features,
    model_inputs.encode_text_terms,
    imported_model.score_with_stored_trees,
    evaluation.metrics_by_source,
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql_on_dirty_skewed_tables(spark, dirty_folder, job):
    assert_matches_sql(job(spark, dirty_folder), dirty_folder, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", BROADCAST_JOBS)
def test_job_matches_reference_sql_on_broadcastable_tables(spark, small_folder, job):
    assert_matches_sql(job(spark, small_folder), small_folder, SQL_BY_JOB[job])
