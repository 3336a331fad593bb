"""Every named query as ``f(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the raw feeds as Parquet tables named
``batch_claims``, ``claim_events``, ``members``, ``providers`` and
``diagnosis_ref`` (columns as landed, plus ``source_file`` and
``landed_at`` for file feeds).  Silver here is what one full refresh over
those tables produces, built lazily as one plan; the refresh jobs in
:mod:`claimslake.jobs` produce the same tables through bronze files,
streams and upserts.

Time-dependent rules (member age, effective date), the member landing time
and the audit time use the run's logical time: the ``run_time`` argument,
else the session setting ``spark.claimslake.runTime`` (ISO-8601), else
:data:`DEFAULT_RUN_TIME`, so that rerunning a query over the same tables
reproduces its result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimslake.operators.rules import split_valid
from claimslake.plans import claim_events as ce
from claimslake.plans import claims_batch as cb
from claimslake.plans import diagnosis as dg
from claimslake.plans import gold
from claimslake.plans import members as mb
from claimslake.plans import providers as pv
from claimslake.plans import reports as rp
from claimslake.plans import reviews as rv

RUN_TIME_CONF = "spark.claimslake.runTime"
# Logical run time used when neither the caller nor the session gives one.
DEFAULT_RUN_TIME = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class RunTime:
    """The logical time of a run: rule date, landing time and audit time."""

    instant: dt.datetime

    @property
    def as_of(self) -> dt.date:
        return self.instant.astimezone(dt.timezone.utc).date()

    @property
    def ingest_ts(self) -> dt.datetime:
        return self.instant

    @property
    def audit_ts(self) -> dt.datetime:
        return self.instant


def run_time(spark: SparkSession, value: dt.datetime | None = None) -> RunTime:
    """Resolve the run's logical time (argument, session setting, default)."""
    if value is None:
        text = spark.conf.get(RUN_TIME_CONF, None)
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00")) if text else DEFAULT_RUN_TIME
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return RunTime(value)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw feed table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# ---- typed and validated feeds -------------------------------------------

def normalize_claims_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch claim rows renamed and typed, every row kept."""
    return cb.normalize_claims_batch(read_table(spark, tables_dir, "batch_claims"))


def parse_claim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim event lines parsed into typed claim fields, every line kept."""
    return ce.parse_claim_events_source(read_table(spark, tables_dir, "claim_events"))


def normalize_members(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Member rows renamed, trimmed, cased and typed, every row kept."""
    rt = run_time(spark, run)
    return mb.normalize_members(read_table(spark, tables_dir, "members"), _ts(rt.ingest_ts))


def parse_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider documents as typed columns, lists and lineage kept."""
    return pv.parse_providers_source(read_table(spark, tables_dir, "providers"))


def flatten_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per specialty and location of each provider record."""
    return pv.flatten_providers(parse_providers(spark, tables_dir))


def normalize_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis codes and descriptions trimmed, codes upper-cased."""
    return dg.normalize_diagnosis(read_table(spark, tables_dir, "diagnosis_ref"))


def validate_claims_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed batch claims with the codes of the claim rules they fail."""
    return cb.validate_claims_batch(normalize_claims_batch(spark, tables_dir))


def validate_claim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed claim events with the codes of the claim rules they fail."""
    return ce.validate_claim_events(parse_claim_events(spark, tables_dir))


def validate_members(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Cleaned members with the codes of the member rules they fail."""
    rt = run_time(spark, run)
    return mb.validate_members(normalize_members(spark, tables_dir, run), rt.as_of)


def validate_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened providers with the codes of the provider rules they fail."""
    return pv.validate_providers(flatten_providers(spark, tables_dir))


def validate_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned diagnosis rows with the codes of the code rules they fail."""
    return dg.validate_diagnosis(normalize_diagnosis(spark, tables_dir))


def _quarantine(validated: DataFrame, audit_ts: dt.datetime) -> DataFrame:
    _, rejected = split_valid(validated)
    return rejected.withColumn("audit_ts", _ts(audit_ts))


def claims_batch_quarantine(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Rejected batch claim rows with their failed rules and the audit time."""
    return _quarantine(validate_claims_batch(spark, tables_dir), run_time(spark, run).audit_ts)


def claim_events_quarantine(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Rejected claim event rows with their failed rules and the audit time."""
    return _quarantine(validate_claim_events(spark, tables_dir), run_time(spark, run).audit_ts)


def members_quarantine(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Rejected member rows, email and birth date masked, with rules and audit time."""
    rejected = _quarantine(validate_members(spark, tables_dir, run), run_time(spark, run).audit_ts)
    return mb.masked(rejected)


def providers_quarantine(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Rejected flattened provider rows with their failed rules and the audit time."""
    return _quarantine(validate_providers(spark, tables_dir), run_time(spark, run).audit_ts)


def diagnosis_quarantine(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Rejected diagnosis rows with their failed rules and the audit time."""
    return _quarantine(validate_diagnosis(spark, tables_dir), run_time(spark, run).audit_ts)


def distinct_diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any one valid description per diagnosis code."""
    return dg.distinct_diagnosis_codes(read_table(spark, tables_dir, "diagnosis_ref"))


# ---- silver ----------------------------------------------------------------

def silver_claims_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid version of each batch claim."""
    return cb.silver_claims_batch(read_table(spark, tables_dir, "batch_claims"))


def silver_claim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid event of each claim."""
    return ce.silver_claim_events(read_table(spark, tables_dir, "claim_events"))


def silver_members(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Newest valid row of each member, from one snapshot."""
    rt = run_time(spark, run)
    return mb.silver_members(read_table(spark, tables_dir, "members"), rt.as_of, _ts(rt.ingest_ts))


def silver_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per provider."""
    return pv.silver_providers(read_table(spark, tables_dir, "providers"))


def silver_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid description per diagnosis code."""
    return dg.silver_diagnosis(read_table(spark, tables_dir, "diagnosis_ref"))


# ---- gold ------------------------------------------------------------------

def unify_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver batch and event claims stacked with common columns."""
    return gold.unify_claims(silver_claims_batch(spark, tables_dir), silver_claim_events(spark, tables_dir))


def lookup_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per diagnosis code of each silver claim, with its description."""
    return gold.lookup_diagnosis(unify_claims(spark, tables_dir), silver_diagnosis(spark, tables_dir))


def describe_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim id, the newline-joined text of its codes and descriptions."""
    return gold.describe_codes(lookup_diagnosis(spark, tables_dir))


def claims_with_members(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Every silver claim with its member's name, region and plan."""
    return gold.claims_with_members(unify_claims(spark, tables_dir), silver_members(spark, tables_dir, run))


def claims_with_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver claim with its provider's name and specialty."""
    return gold.claims_with_providers(unify_claims(spark, tables_dir), silver_providers(spark, tables_dir))


def claims_enriched(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Gold: every silver claim with member, plan, provider, specialty and codes."""
    return gold.claims_enriched(unify_claims(spark, tables_dir), silver_members(spark, tables_dir, run),
                                silver_providers(spark, tables_dir), silver_diagnosis(spark, tables_dir))


def claims_with_fraud_score(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Gold: enriched claims with the rule-based fraud score and flag."""
    return gold.with_fraud_score(claims_enriched(spark, tables_dir, run))


def provider_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: claims, total and mean amount per provider, month and status."""
    return gold.provider_monthly_summary(unify_claims(spark, tables_dir), silver_providers(spark, tables_dir))


def provider_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which statuses occur per provider and month, and the total amount."""
    return gold.provider_status_pivot(provider_monthly_summary(spark, tables_dir), weighted=False)


def provider_status_pivot_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims submitted, approved and rejected per provider and month, and the total."""
    return gold.provider_status_pivot(provider_monthly_summary(spark, tables_dir), weighted=True)


def masked_members(spark: SparkSession, tables_dir: str, privileged: bool = False,
                   run: dt.datetime | None = None) -> DataFrame:
    """Silver members with email and birth date masked for ordinary readers,
    served as the SQL view ``masked_members`` over the registered masks."""
    return gold.serve_masked_members(silver_members(spark, tables_dir, run), "masked_members", privileged)


# ---- reports ---------------------------------------------------------------

def fraud_by_plan(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Claim count and amount per member plan and fraud flag."""
    return rp.fraud_by_plan(unify_claims(spark, tables_dir), silver_members(spark, tables_dir, run))


def claims_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of claims per provider."""
    return rp.claims_by_provider(unify_claims(spark, tables_dir), silver_providers(spark, tables_dir))


def amount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim count and total amount per calendar month."""
    return rp.amount_by_month(unify_claims(spark, tables_dir))


def claims_by_specialty_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, amount and billing providers per specialty and month."""
    return rp.claims_by_specialty_month(unify_claims(spark, tables_dir), silver_providers(spark, tables_dir))


def high_risk_claims_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk claims per provider, split by fraud score."""
    return rp.high_risk_claims_by_provider(unify_claims(spark, tables_dir), silver_providers(spark, tables_dir))


def claims_by_member(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Claims, amount and high-risk claims per known member."""
    return rp.claims_by_member(unify_claims(spark, tables_dir), silver_members(spark, tables_dir, run))


def orphan_claims(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Silver claims whose member or provider is unknown."""
    return rp.orphan_claims(unify_claims(spark, tables_dir), silver_members(spark, tables_dir, run),
                            silver_providers(spark, tables_dir))


def cross_feed_claim_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims present in both feeds, both versions side by side."""
    return rp.cross_feed_claim_conflicts(silver_claims_batch(spark, tables_dir),
                                         silver_claim_events(spark, tables_dir))


def claims_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and amount per diagnosis code used in silver claims."""
    return rp.claims_by_diagnosis(unify_claims(spark, tables_dir), silver_diagnosis(spark, tables_dir))


def unknown_diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis codes used by silver claims that the code list lacks."""
    return rp.unknown_diagnosis_codes(unify_claims(spark, tables_dir), silver_diagnosis(spark, tables_dir))


def claim_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims more than three deviations above their provider's mean."""
    return rp.claim_amount_outliers(unify_claims(spark, tables_dir), silver_providers(spark, tables_dir))


def provider_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per provider."""
    return rp.provider_amount_quantiles_approx(unify_claims(spark, tables_dir),
                                               silver_providers(spark, tables_dir))


def distinct_members_per_provider_approx(spark: SparkSession, tables_dir: str,
                                         run: dt.datetime | None = None) -> DataFrame:
    """Approximate distinct members per provider and month."""
    return rp.distinct_members_per_provider_approx(unify_claims(spark, tables_dir),
                                                   silver_members(spark, tables_dir, run),
                                                   silver_providers(spark, tables_dir))


def members_with_plan_changes(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Members whose rows carry more than one plan type."""
    return rp.members_with_plan_changes(normalize_members(spark, tables_dir, run))


def _keyed(spark: SparkSession, tables_dir: str, run: dt.datetime | None) -> dict:
    return {
        rp.FEED_CLAIMS_BATCH: (normalize_claims_batch(spark, tables_dir), "claim_id"),
        rp.FEED_CLAIM_EVENTS: (parse_claim_events(spark, tables_dir), "claim_id"),
        rp.FEED_MEMBERS: (normalize_members(spark, tables_dir, run), "member_id"),
        rp.FEED_PROVIDERS: (parse_providers(spark, tables_dir), "provider_id"),
        rp.FEED_DIAGNOSIS: (normalize_diagnosis(spark, tables_dir), "code"),
    }


def duplicate_keys(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Key values held by more than one normalized row of a feed."""
    return rp.duplicate_keys(_keyed(spark, tables_dir, run))


def required_key_violations(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Normalized rows with a NULL key, per feed.

    Typing never makes a claim or member id NULL, so these are counted as landed.
    """
    return rp.required_key_violations(_keyed(spark, tables_dir, run) | {
        rp.FEED_CLAIMS_BATCH: (cb.bronze_from_source(read_table(spark, tables_dir, "batch_claims")), "claim_id"),
        rp.FEED_MEMBERS: (mb.bronze_from_source(read_table(spark, tables_dir, "members")), "member_id"),
    })


def quarantine_error_counts(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Quarantined rows per feed and failed rule."""
    return rp.quarantine_error_counts({
        rp.FEED_CLAIMS_BATCH: claims_batch_quarantine(spark, tables_dir, run),
        rp.FEED_CLAIM_EVENTS: claim_events_quarantine(spark, tables_dir, run),
        rp.FEED_MEMBERS: members_quarantine(spark, tables_dir, run),
        rp.FEED_PROVIDERS: providers_quarantine(spark, tables_dir, run),
        rp.FEED_DIAGNOSIS: diagnosis_quarantine(spark, tables_dir, run),
    })


def feed_quality_scorecard(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Rows read, checked, valid, quarantined and published per feed."""
    first = (F.coalesce(F.col("specialty_pos"), F.lit(0)) == 0) & \
        (F.coalesce(F.col("location_pos"), F.lit(0)) == 0)
    return rp.feed_quality_scorecard({
        rp.FEED_CLAIMS_BATCH: (validate_claims_batch(spark, tables_dir), "claim_id", None),
        rp.FEED_CLAIM_EVENTS: (validate_claim_events(spark, tables_dir), "claim_id", None),
        rp.FEED_MEMBERS: (validate_members(spark, tables_dir, run), "member_id", None),
        rp.FEED_PROVIDERS: (validate_providers(spark, tables_dir), "provider_id", first),
        rp.FEED_DIAGNOSIS: (validate_diagnosis(spark, tables_dir), "code", None),
    })


def file_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: checked, valid, quarantined and surviving rows."""
    return rp.file_lineage_summary({
        rp.FEED_CLAIMS_BATCH: (validate_claims_batch(spark, tables_dir), silver_claims_batch(spark, tables_dir)),
        rp.FEED_CLAIM_EVENTS: (validate_claim_events(spark, tables_dir), silver_claim_events(spark, tables_dir)),
        rp.FEED_PROVIDERS: (validate_providers(spark, tables_dir), silver_providers(spark, tables_dir)),
        rp.FEED_DIAGNOSIS: (validate_diagnosis(spark, tables_dir), silver_diagnosis(spark, tables_dir)),
    })


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim file, rows older than a version landed earlier."""
    return rp.late_arrivals({
        rp.FEED_CLAIMS_BATCH: (normalize_claims_batch(spark, tables_dir), "ingest_timestamp"),
        rp.FEED_CLAIM_EVENTS: (parse_claim_events(spark, tables_dir), "event_timestamp"),
    })


def claims_by_region_month(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Claims and amount per member region and month."""
    return rp.claims_by_region_month(unify_claims(spark, tables_dir), silver_members(spark, tables_dir, run))


def claim_status_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, amount and high-risk claims per feed and status."""
    return rp.claim_status_by_feed(unify_claims(spark, tables_dir))


def claim_lifecycle_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per first and final status of their valid events."""
    valid, _ = split_valid(validate_claim_events(spark, tables_dir))
    return rp.claim_lifecycle_paths(valid)


# ---- work lists and reviews ------------------------------------------------

def unresolved_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims that were rejected and never reached silver, with reasons and providers."""
    return rv.unresolved_rejections(validate_claims_batch(spark, tables_dir), validate_claim_events(spark, tables_dir))


def claim_event_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that claim event lines carry beyond the agreed ones, or lack."""
    return rv.claim_event_schema_drift(ce.bronze_from_source(read_table(spark, tables_dir, "claim_events")))


def services_billed_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same procedure for one member, provider and day under several claims."""
    return rv.services_billed_twice(silver_claims_batch(spark, tables_dir))


def claims_before_coverage(spark: SparkSession, tables_dir: str, run: dt.datetime | None = None) -> DataFrame:
    """Claims for treatment before the member's coverage began."""
    return rv.claims_before_coverage(unify_claims(spark, tables_dir), validate_members(spark, tables_dir, run))
