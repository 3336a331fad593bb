"""Each named view equals its DuckDB reference SQL over the feed tables."""

import pytest

from claimslake import views
from claimslake.plans import claim_events, claims_batch, diagnosis, gold, members, providers, reports, reviews
from tests.oracle import compare

CASES = {
    "normalize_claims_batch": claims_batch.NORMALIZE_CLAIMS_BATCH_SQL,
    "validate_claims_batch": claims_batch.VALIDATE_CLAIMS_BATCH_SQL,
    "silver_claims_batch": claims_batch.SILVER_CLAIMS_BATCH_SQL,
    "claims_batch_quarantine": claims_batch.CLAIMS_BATCH_QUARANTINE_SQL,
    "parse_claim_events": claim_events.PARSE_CLAIM_EVENTS_SQL,
    "validate_claim_events": claim_events.VALIDATE_CLAIM_EVENTS_SQL,
    "silver_claim_events": claim_events.SILVER_CLAIM_EVENTS_SQL,
    "claim_events_quarantine": claim_events.CLAIM_EVENTS_QUARANTINE_SQL,
    "normalize_members": members.NORMALIZE_MEMBERS_SQL,
    "validate_members": members.VALIDATE_MEMBERS_SQL,
    "silver_members": members.SILVER_MEMBERS_SQL,
    "members_quarantine": members.MEMBERS_QUARANTINE_SQL,
    "parse_providers": providers.PARSE_PROVIDERS_SQL,
    "flatten_providers": providers.FLATTEN_PROVIDERS_SQL,
    "validate_providers": providers.VALIDATE_PROVIDERS_SQL,
    "silver_providers": providers.SILVER_PROVIDERS_SQL,
    "providers_quarantine": providers.PROVIDERS_QUARANTINE_SQL,
    "normalize_diagnosis": diagnosis.NORMALIZE_DIAGNOSIS_SQL,
    "validate_diagnosis": diagnosis.VALIDATE_DIAGNOSIS_SQL,
    "silver_diagnosis": diagnosis.SILVER_DIAGNOSIS_SQL,
    "diagnosis_quarantine": diagnosis.DIAGNOSIS_QUARANTINE_SQL,
    "unify_claims": gold.UNIFY_CLAIMS_SQL,
    "lookup_diagnosis": gold.LOOKUP_DIAGNOSIS_SQL,
    "describe_codes": gold.DESCRIBE_CODES_SQL,
    "claims_with_members": gold.CLAIMS_WITH_MEMBERS_SQL,
    "claims_with_providers": gold.CLAIMS_WITH_PROVIDERS_SQL,
    "claims_enriched": gold.CLAIMS_ENRICHED_SQL,
    "claims_with_fraud_score": gold.CLAIMS_WITH_FRAUD_SCORE_SQL,
    "provider_monthly_summary": gold.PROVIDER_MONTHLY_SUMMARY_SQL,
    "provider_status_pivot": gold.PROVIDER_STATUS_PIVOT_SQL,
    "provider_status_pivot_weighted": gold.PROVIDER_STATUS_PIVOT_WEIGHTED_SQL,
    "masked_members": gold.MASKED_MEMBERS_SQL,
    "fraud_by_plan": reports.FRAUD_BY_PLAN_SQL,
    "claims_by_provider": reports.CLAIMS_BY_PROVIDER_SQL,
    "amount_by_month": reports.AMOUNT_BY_MONTH_SQL,
    "claims_by_specialty_month": reports.CLAIMS_BY_SPECIALTY_MONTH_SQL,
    "high_risk_claims_by_provider": reports.HIGH_RISK_CLAIMS_BY_PROVIDER_SQL,
    "claims_by_member": reports.CLAIMS_BY_MEMBER_SQL,
    "orphan_claims": reports.ORPHAN_CLAIMS_SQL,
    "cross_feed_claim_conflicts": reports.CROSS_FEED_CLAIM_CONFLICTS_SQL,
    "claims_by_diagnosis": reports.CLAIMS_BY_DIAGNOSIS_SQL,
    "unknown_diagnosis_codes": reports.UNKNOWN_DIAGNOSIS_CODES_SQL,
    "claim_amount_outliers": reports.CLAIM_AMOUNT_OUTLIERS_SQL,
    "members_with_plan_changes": reports.MEMBERS_WITH_PLAN_CHANGES_SQL,
    "duplicate_keys": reports.DUPLICATE_KEYS_SQL,
    "required_key_violations": reports.REQUIRED_KEY_VIOLATIONS_SQL,
    "quarantine_error_counts": reports.QUARANTINE_ERROR_COUNTS_SQL,
    "feed_quality_scorecard": reports.FEED_QUALITY_SCORECARD_SQL,
    "file_lineage_summary": reports.FILE_LINEAGE_SUMMARY_SQL,
    "late_arrivals": reports.LATE_ARRIVALS_SQL,
    "claims_by_region_month": reports.CLAIMS_BY_REGION_MONTH_SQL,
    "claim_status_by_feed": reports.CLAIM_STATUS_BY_FEED_SQL,
    "claim_lifecycle_paths": reports.CLAIM_LIFECYCLE_PATHS_SQL,
    "unresolved_rejections": reviews.UNRESOLVED_REJECTIONS_SQL,
    "claim_event_schema_drift": reviews.CLAIM_EVENT_SCHEMA_DRIFT_SQL,
    "services_billed_twice": reviews.SERVICES_BILLED_TWICE_SQL,
    "claims_before_coverage": reviews.CLAIMS_BEFORE_COVERAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_view_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    assert compare(getattr(views, name)(spark, folder), folder, CASES[name]) == []


@pytest.mark.parametrize("name", ["claims_enriched", "provider_monthly_summary", "duplicate_keys",
                                  "late_arrivals", "claim_amount_outliers"])
def test_view_matches_reference_sql_larger(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    assert compare(getattr(views, name)(spark, folder), folder, CASES[name]) == []


@pytest.mark.parametrize("name", ["normalize_claims_batch", "parse_claim_events", "validate_members",
                                  "provider_monthly_summary", "late_arrivals"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert compare(getattr(views, name)(spark, folder), folder, CASES[name]) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
