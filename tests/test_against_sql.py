"""Each named query against its DuckDB statement over the same Parquet tables."""

import pytest

from tests.oracle import assert_same
from tidemark.plans import control, dimension, messages, profiles, transactions

CASES = {
    "validate_transactions": (transactions.validate_transactions, transactions.VALID_TRANSACTIONS_SQL),
    "dedupe_transactions": (transactions.dedupe_transactions, transactions.DEDUPED_TRANSACTIONS_SQL),
    "transaction_run_metrics": (transactions.transaction_run_metrics, transactions.TRANSACTION_RUN_METRICS_SQL),
    "refine_transactions": (transactions.refine_transactions, transactions.refined_transactions_sql()),
    "refine_transactions_exactly_once": (transactions.refine_transactions_exactly_once,
                                         transactions.refined_transactions_sql(exactly_once=True)),
    "refine_transactions_three_runs": (transactions.refine_transactions_three_runs,
                                       transactions.three_run_transactions_sql()),
    "refine_transactions_rerun_after_crash": (transactions.refine_transactions_rerun_after_crash,
                                              transactions.rerun_after_crash_sql()),
    "rebuild_silver_days": (transactions.rebuild_silver_days, transactions.rebuilt_days_sql()),
    "silver_cross_run_duplicates": (transactions.silver_cross_run_duplicates,
                                    transactions.cross_run_duplicates_sql()),
    "empty_increment_run": (transactions.empty_increment_run, transactions.EMPTY_INCREMENT_SQL),
    "missing_source_run": (transactions.missing_source_run, transactions.MISSING_SOURCE_SQL),
    "validate_profiles": (profiles.validate_profiles, profiles.VALID_PROFILES_SQL),
    "dedupe_profiles": (profiles.dedupe_profiles, profiles.DEDUPED_PROFILES_SQL),
    "latest_profile_per_customer": (profiles.latest_profile_per_customer, profiles.STAGED_PROFILES_SQL),
    "staging_length_violations": (profiles.staging_length_violations, profiles.LENGTH_VIOLATIONS_SQL),
    "profile_run_metrics": (profiles.profile_run_metrics, profiles.PROFILE_RUN_METRICS_SQL),
    "refine_profiles": (profiles.refine_profiles, profiles.refined_profiles_sql()),
    "refine_profiles_exactly_once": (profiles.refine_profiles_exactly_once,
                                     profiles.refined_profiles_sql(exactly_once=True)),
    "refine_profiles_three_runs": (profiles.refine_profiles_three_runs, profiles.three_run_profiles_sql()),
    "current_dimension_rows": (dimension.current_dimension_rows, dimension.CURRENT_ROWS_SQL),
    "dimension_as_of": (dimension.dimension_as_of, dimension.as_of_sql()),
    "dimension_integrity_check": (dimension.dimension_integrity_check, dimension.INTEGRITY_SQL),
    "customer_change_log": (dimension.customer_change_log, dimension.CHANGE_LOG_SQL),
    "classify_staged_rows": (dimension.classify_staged_rows, dimension.CLASSIFY_SQL),
    "staged_change_set": (dimension.staged_change_set, dimension.CHANGE_SET_SQL),
    "new_customer_rows": (dimension.new_customer_rows, dimension.new_rows_sql()),
    "versions_to_expire": (dimension.versions_to_expire, dimension.expire_sql()),
    "scd2_merge": (dimension.merge_staged, dimension.merge_sql()),
    "load_customer_dimension": (dimension.load_customer_dimension, dimension.load_dimension_sql()),
    "replay_dimension_load": (dimension.replay_dimension_load, dimension.merge_sql(limits=True)),
    "customer_history_three_runs": (dimension.customer_history_three_runs, dimension.three_run_history_sql()),
    "replay_silver_history": (dimension.replay_silver_history, dimension.REPLAY_SILVER_SQL),
    "read_job_mark": (control.read_job_mark, control.READ_MARK_SQL),
    "seed_job_marks": (control.seed_job_marks, control.seed_marks_sql()),
    "advance_job_mark": (control.advance_job_mark, control.advance_mark_sql()),
    "pending_increment_size": (control.pending_increment_size, control.PENDING_SQL),
    "run_history_summary": (control.run_history_summary, control.SUMMARY_SQL),
    "latest_run_per_job": (control.latest_run_per_job, control.LATEST_RUN_SQL),
    "run_conservation_check": (control.run_conservation_check, control.CONSERVATION_SQL),
    "batch_cycle": (control.batch_cycle, control.batch_cycle_sql()),
    "parse_transaction_messages": (messages.parse_transaction_messages, messages.PARSED_TRANSACTIONS_SQL),
    "parse_profile_messages": (messages.parse_profile_messages, messages.PARSED_PROFILES_SQL),
    "transaction_message_roundtrip": (messages.transaction_message_roundtrip, messages.ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_small_scale(spark, sf01, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_dirty_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)
