"""Each ready-made job returns the same rows as its reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from rxrecon import queries, queries_sql
from tests.conftest import assert_same_rows, duckdb_rows

PAIRS = [
    ("clean_pharmacies", "CLEAN_PHARMACIES_SQL"),
    ("clean_claims", "CLEAN_CLAIMS_SQL"),
    ("clean_reverts", "CLEAN_REVERTS_SQL"),
    ("claims_with_chain", "CLAIMS_WITH_CHAIN_SQL"),
    ("matched_reverts", "MATCHED_REVERTS_SQL"),
    ("flagged_claims", "FLAGGED_CLAIMS_SQL"),
    ("active_claims", "ACTIVE_CLAIMS_SQL"),
    ("pharmacy_drug_metrics", "PHARMACY_DRUG_METRICS_SQL"),
    ("metrics_without_reverts", "METRICS_WITHOUT_REVERTS_SQL"),
    ("chain_drug_prices", "CHAIN_DRUG_PRICES_SQL"),
    ("cheapest_chains", "CHEAPEST_CHAINS_SQL"),
    ("cheapest_chains_flat", "CHEAPEST_CHAINS_FLAT_SQL"),
    ("quantity_counts", "QUANTITY_COUNTS_SQL"),
    ("common_quantities", "COMMON_QUANTITIES_SQL"),
    ("common_quantities_flat", "COMMON_QUANTITIES_FLAT_SQL"),
    ("drug_metrics", "DRUG_METRICS_SQL"),
    ("chain_drug_metrics", "CHAIN_DRUG_METRICS_SQL"),
    ("chain_revert_rates", "CHAIN_REVERT_RATES_SQL"),
    ("pharmacy_totals", "PHARMACY_TOTALS_SQL"),
    ("daily_drug_activity", "DAILY_DRUG_ACTIVITY_SQL"),
    ("monthly_chain_revenue", "MONTHLY_CHAIN_REVENUE_SQL"),
    ("revert_delay_by_chain", "REVERT_DELAY_BY_CHAIN_SQL"),
    ("reverts_before_claim", "REVERTS_BEFORE_CLAIM_SQL"),
    ("unit_price_outliers", "UNIT_PRICE_OUTLIERS_SQL"),
    ("late_deliveries", "LATE_DELIVERIES_SQL"),
    ("top_pharmacies_per_chain", "TOP_PHARMACIES_PER_CHAIN_SQL"),
    ("chain_share_by_drug", "CHAIN_SHARE_BY_DRUG_SQL"),
    ("metrics_rollup", "METRICS_ROLLUP_SQL"),
    ("rejected_claims", "REJECTED_CLAIMS_SQL"),
    ("rejected_reverts", "REJECTED_REVERTS_SQL"),
    ("validation_counts", "VALIDATION_COUNTS_SQL"),
    ("duplicate_claim_ids", "DUPLICATE_CLAIM_IDS_SQL"),
    ("multi_chain_pharmacies", "MULTI_CHAIN_PHARMACIES_SQL"),
    ("ndc_format_issues", "NDC_FORMAT_ISSUES_SQL"),
    ("unknown_pharmacy_claims", "UNKNOWN_PHARMACY_CLAIMS_SQL"),
    ("orphan_reverts", "ORPHAN_REVERTS_SQL"),
    ("pharmacy_drug_metrics_as_of", "PHARMACY_DRUG_METRICS_AS_OF_SQL"),
    ("metrics_restatements", "METRICS_RESTATEMENTS_SQL"),
    ("pharmacy_price_index", "PHARMACY_PRICE_INDEX_SQL"),
    ("skipped_feed_files", "SKIPPED_FEED_FILES_SQL"),
    ("table_report_job", "TABLE_REPORT_JOB_SQL"),
    ("write_report_files", "WRITE_REPORT_FILES_SQL"),
    ("ingest_claim_files_incremental", "INGEST_CLAIM_FILES_INCREMENTAL_SQL"),
    ("merge_late_reverts", "MERGE_LATE_REVERTS_SQL"),
    ("refresh_pharmacy_dimension", "REFRESH_PHARMACY_DIMENSION_SQL"),
    ("withdraw_claim_files", "WITHDRAW_CLAIM_FILES_SQL"),
    ("claim_history", "CLAIM_HISTORY_SQL"),
    ("report_file_diff", "REPORT_FILE_DIFF_SQL"),
    ("fill_month_development", "FILL_MONTH_DEVELOPMENT_SQL"),
    ("pharmacy_statements", "PHARMACY_STATEMENTS_SQL"),
    ("chain_revenue_drivers", "CHAIN_REVENUE_DRIVERS_SQL"),
    ("cheapest_chain_savings", "CHEAPEST_CHAIN_SAVINGS_SQL"),
    ("pharmacy_silences", "PHARMACY_SILENCES_SQL"),
    ("pharmacy_id_suggestions", "PHARMACY_ID_SUGGESTIONS_SQL"),
]


@pytest.mark.parametrize("job,sql_name", PAIRS)
def test_job_matches_reference_sql(spark, sf_small, job, sql_name):
    df = getattr(queries, job)(spark, sf_small)
    expected = duckdb_rows(sf_small, getattr(queries_sql, sql_name))
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("job,sql_name", PAIRS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql_name):
    df = getattr(queries, job)(spark, odd_dir)
    expected = duckdb_rows(odd_dir, getattr(queries_sql, sql_name))
    assert_same_rows(df.collect(), expected)
