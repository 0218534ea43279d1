"""Each deterministic job equals its plain-SQL restatement, run on DuckDB over the same tables."""

import pytest
from conftest import data_dir
from helpers import assert_same_rows

from recordflow import jobs
from recordflow.operators import quality, release, repair, reports, store_checks, transform

CASES = {
    "feed_rule_failures": quality.RULE_FAILURES_SQL,
    "rule_failure_counts": quality.RULE_FAILURE_COUNTS_SQL,
    "feed_quality_metrics": quality.QUALITY_METRICS_SQL,
    "feed_rejects": quality.FEED_REJECTS_SQL,
    "valid_feed_rows": quality.VALID_FEED_ROWS_SQL,
    "reject_rate_by_file": quality.REJECT_RATE_BY_FILE_SQL,
    "near_duplicate_people": quality.NEAR_DUPLICATE_PEOPLE_SQL,
    "valid_people_without_postcode": quality.VALID_PEOPLE_WITHOUT_POSTCODE_SQL,
    "clean_people_clear": transform.clean_people_sql(quality.VALID_FEED_ROWS_SQL),
    "load_postcodes": transform.POSTCODE_ROWS_SQL,
    "users_by_authority": reports.USERS_BY_AUTHORITY_SQL,
    "users_by_country": reports.USERS_BY_COUNTRY_SQL,
    "feed_people_by_authority": reports.FEED_PEOPLE_BY_AUTHORITY_SQL,
    "feed_people_by_country": reports.FEED_PEOPLE_BY_COUNTRY_SQL,
    "users_with_postcode": reports.USERS_WITH_POSTCODE_SQL,
    "unmatched_user_postcodes": reports.UNMATCHED_USER_POSTCODES_SQL,
    "terminated_postcode_users": reports.TERMINATED_POSTCODE_USERS_SQL,
    "postcode_duplicates": reports.POSTCODE_DUPLICATES_SQL,
    "unknown_country_codes": reports.UNKNOWN_COUNTRY_CODES_SQL,
    "table_row_counts": reports.TABLE_ROW_COUNTS_SQL,
    "store_integrity_check": store_checks.STORE_INTEGRITY_CHECK_SQL,
    "store_key_duplicates": store_checks.STORE_KEY_DUPLICATES_SQL,
    "rule_change_impact": quality.RULE_CHANGE_IMPACT_SQL,
    "recover_rejects": repair.recovered_sql(quality.FEED_REJECTS_SQL, quality.FLAGGED_FEED_SQL),
    "shareable_users": release.SHAREABLE_USERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, CASES[name])
