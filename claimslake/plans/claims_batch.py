"""Batch claim CSV rows: typing, claim rules, newest valid version per claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.functions.parsing import parse_amount, parse_iso_date, parse_utc_timestamp, split_codes
from claimslake.operators.rules import Rule, apply_rules, split_valid
from claimslake.operators.shaping import evaluate_once
from claimslake.operators.versioning import ascending_columns, latest_per_key

# Source header names, in file order, and their snake_case names.
SOURCE_FIELDS = [
    "ClaimID", "MemberID", "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status",
    "ICD10Codes", "CPTCodes", "ClaimType", "SubmissionChannel", "Notes", "IngestTimestamp",
]
RENAMES = {
    "ClaimID": "claim_id", "MemberID": "member_id", "ProviderID": "provider_id",
    "ClaimDate": "claim_date", "ServiceDate": "service_date", "Amount": "amount",
    "Status": "status", "ICD10Codes": "icd10_codes", "CPTCodes": "cpt_codes",
    "ClaimType": "claim_type", "SubmissionChannel": "submission_channel", "Notes": "notes",
    "IngestTimestamp": "ingest_timestamp",
}
BRONZE_COLUMNS = [RENAMES[f] for f in SOURCE_FIELDS] + ["_source_file", "_ingest_ts"]
SILVER_COLUMNS = BRONZE_COLUMNS
UNTYPED_COLUMNS = ["claim_id", "member_id", "provider_id", "claim_type", "submission_channel", "notes",
                   "_source_file", "_ingest_ts"]
KEY = "claim_id"
VERSION = "ingest_timestamp"

# Claim statuses a valid claim may carry.
VALID_STATUSES = ["SUBMITTED", "PENDING", "PAID", "REJECTED", "APPROVED"]


def bronze_from_source(raw: DataFrame) -> DataFrame:
    """Source-named rows with ``source_file``/``landed_at`` as bronze rows."""
    return raw.select(*[F.col(f).alias(RENAMES[f]) for f in SOURCE_FIELDS],
                      F.col("source_file").alias("_source_file"),
                      F.col("landed_at").alias("_ingest_ts"))


def type_claims_batch(bronze: DataFrame) -> DataFrame:
    """Type bronze text: dates, amount, status, code lists, version time.

    Ids, claim type, channel and notes stay as they are; status is
    upper-cased but not trimmed; ICD-10 codes are upper-cased before the
    split, CPT codes are not.
    """
    return evaluate_once(bronze.select(
        "claim_id", "member_id", "provider_id",
        parse_iso_date("claim_date").alias("claim_date"),
        parse_iso_date("service_date").alias("service_date"),
        parse_amount("amount").alias("amount"),
        F.upper("status").alias("status"),
        split_codes("icd10_codes", upper=True).alias("icd10_codes"),
        split_codes("cpt_codes").alias("cpt_codes"),
        "claim_type", "submission_channel", "notes",
        parse_utc_timestamp("ingest_timestamp").alias("ingest_timestamp"),
        "_source_file", "_ingest_ts",
    ), unchanged=UNTYPED_COLUMNS)


def normalize_claims_batch(raw: DataFrame) -> DataFrame:
    """Every source row renamed and typed, repeats kept."""
    return type_claims_batch(bronze_from_source(raw))


def claim_rules(with_service_date: bool, statuses: Sequence[str] = VALID_STATUSES) -> list[Rule]:
    """The claim rules in reporting order; ``statuses`` are accepted."""
    rules = [Rule("INVALID_AMOUNT", F.col("amount") >= 0, null_fails=True)]
    if with_service_date:
        rules.append(Rule("SERVICE_AFTER_CLAIM_DATE",
                          F.col("service_date") <= F.col("claim_date"), null_fails=False))
    rules += [
        Rule("INVALID_STATUS", F.col("status").isin(*statuses), null_fails=False),
        Rule("MISSING_MEMBERID", F.col("member_id").isNotNull()),
        Rule("MISSING_PROVIDERID", F.col("provider_id").isNotNull()),
        Rule("MISSING_ICD10_CODES", F.col("icd10_codes").isNotNull()),
        Rule("MISSING_CPT_CODES", F.col("cpt_codes").isNotNull()),
        Rule("MISSING_CLAIMID", F.col("claim_id").isNotNull()),
    ]
    return rules


def validate_claims_batch(typed: DataFrame, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """Typed rows plus ``errors``, the failed claim rule codes in order."""
    return apply_rules(typed, claim_rules(with_service_date=True, statuses=statuses))


def latest_claims_batch(valid: DataFrame) -> DataFrame:
    """One row per claim: newest version, then newest landing, then smallest row."""
    order = [F.col(VERSION).desc_nulls_last(), F.col("_ingest_ts").desc_nulls_last(),
             *ascending_columns(valid)]
    return latest_per_key(valid, [KEY], order)


def silver_claims_batch(raw: DataFrame) -> DataFrame:
    """The silver table one full run over ``raw`` produces."""
    valid, _ = split_valid(validate_claims_batch(normalize_claims_batch(raw)))
    return latest_claims_batch(valid)


# DuckDB reference SQL over the source table ``batch_claims``: typed rows.
NORMALIZE_CLAIMS_BATCH_SQL = r"""
SELECT ClaimID AS claim_id, MemberID AS member_id, ProviderID AS provider_id,
  CASE WHEN regexp_full_match(ClaimDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(ClaimDate, '%Y-%m-%d')::DATE END AS claim_date,
  CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(ServiceDate, '%Y-%m-%d')::DATE END AS service_date,
  CASE WHEN regexp_full_match(Amount, '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(TRY_CAST(Amount AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS amount,
  upper(Status) AS status,
  string_split(upper(ICD10Codes), ';') AS icd10_codes,
  string_split(CPTCodes, ';') AS cpt_codes,
  ClaimType AS claim_type, SubmissionChannel AS submission_channel, Notes AS notes,
  CASE WHEN regexp_full_match(IngestTimestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
       THEN try_strptime(replace(replace(IngestTimestamp, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END
       AS ingest_timestamp,
  source_file AS _source_file, timezone('UTC', landed_at) AS _ingest_ts
FROM batch_claims
"""

# DuckDB reference SQL: typed rows plus the failed rule codes.
VALIDATE_CLAIMS_BATCH_SQL = f"""
SELECT n.*, list_filter([
  CASE WHEN amount IS NULL OR amount < 0 THEN 'INVALID_AMOUNT' END,
  CASE WHEN service_date > claim_date THEN 'SERVICE_AFTER_CLAIM_DATE' END,
  CASE WHEN status IS NOT NULL AND status NOT IN ('SUBMITTED','PENDING','PAID','REJECTED','APPROVED')
       THEN 'INVALID_STATUS' END,
  CASE WHEN member_id IS NULL THEN 'MISSING_MEMBERID' END,
  CASE WHEN provider_id IS NULL THEN 'MISSING_PROVIDERID' END,
  CASE WHEN icd10_codes IS NULL THEN 'MISSING_ICD10_CODES' END,
  CASE WHEN cpt_codes IS NULL THEN 'MISSING_CPT_CODES' END,
  CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIMID' END], lambda x: x IS NOT NULL) AS errors
FROM ({NORMALIZE_CLAIMS_BATCH_SQL}) n
"""

# DuckDB reference SQL: silver batch claims, one row per claim.
SILVER_CLAIMS_BATCH_SQL = f"""
SELECT * EXCLUDE (errors, rn) FROM (
  SELECT v.*, row_number() OVER (PARTITION BY claim_id ORDER BY
    ingest_timestamp DESC NULLS LAST, _ingest_ts DESC NULLS LAST,
    claim_id ASC NULLS LAST, member_id ASC NULLS LAST, provider_id ASC NULLS LAST,
    claim_date ASC NULLS LAST, service_date ASC NULLS LAST, amount ASC NULLS LAST,
    status ASC NULLS LAST, icd10_codes ASC NULLS LAST, cpt_codes ASC NULLS LAST,
    claim_type ASC NULLS LAST, submission_channel ASC NULLS LAST, notes ASC NULLS LAST,
    ingest_timestamp ASC NULLS LAST, _source_file ASC NULLS LAST, _ingest_ts ASC NULLS LAST) AS rn
  FROM ({VALIDATE_CLAIMS_BATCH_SQL}) v WHERE len(errors) = 0
) WHERE rn = 1
"""

# DuckDB reference SQL: rejected rows with the audit time of a run at 2025-09-01 00:00 UTC.
CLAIMS_BATCH_QUARANTINE_SQL = f"""
SELECT v.*, TIMESTAMP '2025-09-01 00:00:00' AS audit_ts FROM ({VALIDATE_CLAIMS_BATCH_SQL}) v WHERE len(errors) > 0
"""
