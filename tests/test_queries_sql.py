"""Every job with reference SQL agrees with it (DuckDB) on the small tables."""

import os

import pytest

from enrichkit.plans import attribution, audit, customers, profiles, raw_files, spend, uploads, visits
from tests.helpers import assert_same

CASES = [
    (visits.site_counts_job, visits.SITE_COUNTS_SQL),
    (visits.site_counts_dedup_job, visits.SITE_COUNTS_DEDUP_SQL),
    (visits.visits_per_site_job, visits.VISITS_PER_SITE_SQL),
    (visits.top_sites_job, visits.TOP_SITES_SQL),
    (visits.favorite_site_per_user_job, visits.FAVORITE_SITE_PER_USER_SQL),
    (visits.distinct_sites_per_user_job, visits.DISTINCT_SITES_PER_USER_SQL),
    (visits.daily_active_visitors_job, visits.DAILY_ACTIVE_VISITORS_SQL),
    (spend.amount_totals_job, spend.AMOUNT_TOTALS_SQL),
    (spend.amount_totals_exact_job, spend.AMOUNT_TOTALS_EXACT_SQL),
    (spend.amount_totals_dedup_job, spend.AMOUNT_TOTALS_DEDUP_SQL),
    (spend.top_spenders_job, spend.TOP_SPENDERS_SQL),
    (spend.daily_spend_job, spend.DAILY_SPEND_SQL),
    (spend.late_transactions_job, spend.LATE_TRANSACTIONS_SQL),
    (spend.transactions_by_file_job, spend.TRANSACTIONS_BY_FILE_SQL),
    (spend.spend_distribution_job, spend.SPEND_DISTRIBUTION_SQL),
    (profiles.customer_profiles_job, profiles.CUSTOMER_PROFILES_SQL),
    (profiles.parse_api_documents_job, profiles.PARSE_API_DOCUMENTS_SQL),
    (profiles.validate_api_documents_job, profiles.VALIDATE_API_DOCUMENTS_SQL),
    (profiles.quarantined_responses_job, profiles.QUARANTINED_RESPONSES_SQL),
    (profiles.duplicate_profiles_job, profiles.DUPLICATE_PROFILES_SQL),
    (profiles.profile_key_collisions_job, profiles.PROFILE_KEY_COLLISIONS_SQL),
    (profiles.profile_null_rates_job, profiles.PROFILE_NULL_RATES_SQL),
    (profiles.profile_upsert_job, profiles.PROFILE_UPSERT_SQL),
    (profiles.profile_history_job, profiles.PROFILE_HISTORY_SQL),
    (customers.final_customers_job, customers.FINAL_CUSTOMERS_SQL),
    (customers.final_customers_with_count_job, customers.FINAL_CUSTOMERS_WITH_COUNT_SQL),
    (customers.final_customers_redacted_job, customers.FINAL_CUSTOMERS_REDACTED_SQL),
    (customers.final_customers_current_job, customers.FINAL_CUSTOMERS_CURRENT_SQL),
    (customers.customer_end_to_end_raw_files_job, customers.CUSTOMER_END_TO_END_RAW_FILES_SQL),
    (customers.spend_by_nationality_job, customers.SPEND_BY_NATIONALITY_SQL),
    (customers.top_customers_per_nationality_job, customers.TOP_CUSTOMERS_PER_NATIONALITY_SQL),
    (audit.unmatched_transaction_users_job, audit.UNMATCHED_TRANSACTION_USERS_SQL),
    (audit.unmatched_visit_users_job, audit.UNMATCHED_VISIT_USERS_SQL),
    (audit.profiles_without_activity_job, audit.PROFILES_WITHOUT_ACTIVITY_SQL),
    (audit.join_key_audit_job, audit.JOIN_KEY_AUDIT_SQL),
    (audit.user_activity_summary_job, audit.USER_ACTIVITY_SUMMARY_SQL),
    (uploads.launch_on_upload_job, uploads.LAUNCH_ON_UPLOAD_SQL),
    (uploads.new_data_files_job, uploads.NEW_DATA_FILES_SQL),
    (raw_files.ingest_transaction_files_job, raw_files.INGEST_TRANSACTION_FILES_SQL),
    (raw_files.validate_transaction_files_job, raw_files.VALIDATE_TRANSACTION_FILES_SQL),
    (raw_files.amount_totals_from_files_job, raw_files.AMOUNT_TOTALS_FROM_FILES_SQL),
    (raw_files.transaction_files_retry_dedup_job, raw_files.TRANSACTION_FILES_RETRY_DEDUP_SQL),
    (attribution.purchases_with_profile_job, attribution.PURCHASES_WITH_PROFILE_SQL),
    (attribution.spend_by_last_site_job, attribution.SPEND_BY_LAST_SITE_SQL),
    (customers.validate_outputs_job, customers.VALIDATE_OUTPUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[:-4] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[:-4] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no copy of the tables with odd rows next to the test data")
    assert_same(job(spark, odd), odd, sql)
