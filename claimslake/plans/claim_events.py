"""Claim event JSON lines: parsing, claim rules, newest valid event per claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimslake.functions.parsing import parse_iso_date, parse_utc_timestamp, split_codes
from claimslake.operators.rules import apply_rules, split_valid
from claimslake.operators.shaping import evaluate_once
from claimslake.operators.versioning import ascending_columns, latest_per_key
from claimslake.plans.claims_batch import VALID_STATUSES, claim_rules

# JSON keys of an event, matched exactly (case-sensitive), and their names.
EVENT_FIELDS = {
    "ClaimID": "claim_id", "MemberID": "member_id", "ProviderID": "provider_id",
    "ClaimDate": "claim_date", "Amount": "amount", "Status": "status",
    "ICD10Codes": "icd10_codes", "CPTCodes": "cpt_codes", "EventTimestamp": "event_timestamp",
}
# The amount keeps its JSON type, so that a number can be told from text.
EVENT_SCHEMA = T.StructType(
    [T.StructField(k, T.VariantType() if k == "Amount" else T.StringType()) for k in EVENT_FIELDS])
# A second object put behind each line: only one complete object leaves exactly these two.
_END_MARK = "\u0001end"
SILVER_COLUMNS = list(EVENT_FIELDS.values()) + ["_source_file", "_ingest_ts"]
KEY = "claim_id"
VERSION = "event_timestamp"
REQUIRED = ["claim_id", "member_id", "provider_id"]


def bronze_from_source(raw: DataFrame) -> DataFrame:
    """Landed lines with ``source_file``/``landed_at`` as bronze rows."""
    return raw.select("raw_json", F.col("source_file").alias("_source_file"),
                      F.col("landed_at").alias("_ingest_ts"))


def one_json_object(line: Column, schema: T.StructType, text_field: str) -> Column:
    """The line as ``schema`` if it is one complete JSON object, else NULL.

    The line and a marked object are read as one list, which shows text before
    or behind the object, a second object and brackets that close too early.
    ``text_field`` is a text field of ``schema`` for the mark.
    """
    mark = F.to_json(F.struct(F.lit(_END_MARK).alias(text_field)))
    items = F.from_json(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when((F.size(items) == 2) & (items[1][text_field] == _END_MARK), items[0])


def json_number(value: Column) -> Column:
    """A JSON number rounded half away from zero to cents; NULL for text and all else."""
    numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    return F.when(numeric, F.coalesce(exact, F.try_variant_get(value, "$", "decimal(38,2)")).try_cast("decimal(18,2)"))


def parse_claim_events(bronze: DataFrame) -> DataFrame:
    """One typed row per line; a line that is not one JSON object gives NULLs.

    Codes are split but not re-cased; the amount is the JSON number rounded
    half away from zero to cents; timestamps keep microseconds.
    """
    parsed = one_json_object(F.col("raw_json"), EVENT_SCHEMA, "ClaimID")
    # The parsed struct leaves through a one-element generator: filters on
    # the typed fields (such as the rule results) cannot be pushed below it,
    # so each line is parsed once instead of once per referenced field.
    j = bronze.select(F.inline(F.array(F.struct(parsed.alias("j"), "_source_file", "_ingest_ts"))))

    def field(name: str):
        return F.col(f"j.{name}")

    return evaluate_once(j.select(
        field("ClaimID").alias("claim_id"),
        field("MemberID").alias("member_id"),
        field("ProviderID").alias("provider_id"),
        parse_iso_date(field("ClaimDate")).alias("claim_date"),
        json_number(field("Amount")).alias("amount"),
        F.upper(field("Status")).alias("status"),
        split_codes(field("ICD10Codes")).alias("icd10_codes"),
        split_codes(field("CPTCodes")).alias("cpt_codes"),
        parse_utc_timestamp(field("EventTimestamp"), fraction=True).alias("event_timestamp"),
        "_source_file", "_ingest_ts",
    ))


def parse_claim_events_source(raw: DataFrame) -> DataFrame:
    """:func:`parse_claim_events` over the source table."""
    return parse_claim_events(bronze_from_source(raw))


def validate_claim_events(parsed: DataFrame, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """Parsed rows plus ``errors`` (the claim rules without service date)."""
    return apply_rules(parsed, claim_rules(with_service_date=False, statuses=statuses))


def latest_claim_events(valid: DataFrame) -> DataFrame:
    """One row per claim: newest event, then newest landing, then smallest row."""
    order = [F.col(VERSION).desc_nulls_last(), F.col("_ingest_ts").desc_nulls_last(),
             *ascending_columns(valid)]
    return latest_per_key(valid, [KEY], order)


def silver_claim_events(raw: DataFrame) -> DataFrame:
    """The silver table one full run over ``raw`` produces."""
    valid, _ = split_valid(validate_claim_events(parse_claim_events_source(raw)))
    return latest_claim_events(valid)


# DuckDB reference SQL over ``claim_events``: one typed row per line.
PARSE_CLAIM_EVENTS_SQL = r"""
WITH l AS (
  SELECT CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
              THEN raw_json::JSON END AS j, source_file, landed_at FROM claim_events
), f AS (
  SELECT json_extract_string(j, '$.ClaimID') AS c, json_extract_string(j, '$.MemberID') AS m,
         json_extract_string(j, '$.ProviderID') AS p, json_extract_string(j, '$.ClaimDate') AS d,
         json_extract(j, '$.Amount')::VARCHAR AS a, json_extract_string(j, '$.Status') AS s,
         json_extract_string(j, '$.ICD10Codes') AS i, json_extract_string(j, '$.CPTCodes') AS cpt,
         json_extract_string(j, '$.EventTimestamp') AS t, source_file, landed_at FROM l
)
SELECT c AS claim_id, m AS member_id, p AS provider_id,
  CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(d, '%Y-%m-%d')::DATE END AS claim_date,
  CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
       THEN TRY_CAST(TRY_CAST(a AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS amount,
  upper(s) AS status, string_split(i, ';') AS icd10_codes, string_split(cpt, ';') AS cpt_codes,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
       THEN TRY_CAST(replace(replace(t, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_timestamp,
  source_file AS _source_file, timezone('UTC', landed_at) AS _ingest_ts
FROM f
"""

# DuckDB reference SQL: parsed events plus the failed rule codes.
VALIDATE_CLAIM_EVENTS_SQL = f"""
SELECT n.*, list_filter([
  CASE WHEN amount IS NULL OR amount < 0 THEN 'INVALID_AMOUNT' END,
  CASE WHEN status IS NOT NULL AND status NOT IN ('SUBMITTED','PENDING','PAID','REJECTED','APPROVED')
       THEN 'INVALID_STATUS' END,
  CASE WHEN member_id IS NULL THEN 'MISSING_MEMBERID' END,
  CASE WHEN provider_id IS NULL THEN 'MISSING_PROVIDERID' END,
  CASE WHEN icd10_codes IS NULL THEN 'MISSING_ICD10_CODES' END,
  CASE WHEN cpt_codes IS NULL THEN 'MISSING_CPT_CODES' END,
  CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIMID' END], lambda x: x IS NOT NULL) AS errors
FROM ({PARSE_CLAIM_EVENTS_SQL}) n
"""

# DuckDB reference SQL: silver claim events, one row per claim.
SILVER_CLAIM_EVENTS_SQL = f"""
SELECT * EXCLUDE (errors, rn) FROM (
  SELECT v.*, row_number() OVER (PARTITION BY claim_id ORDER BY
    event_timestamp DESC NULLS LAST, _ingest_ts DESC NULLS LAST,
    claim_id ASC NULLS LAST, member_id ASC NULLS LAST, provider_id ASC NULLS LAST,
    claim_date ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
    icd10_codes ASC NULLS LAST, cpt_codes ASC NULLS LAST, event_timestamp ASC NULLS LAST,
    _source_file ASC NULLS LAST, _ingest_ts ASC NULLS LAST) AS rn
  FROM ({VALIDATE_CLAIM_EVENTS_SQL}) v WHERE len(errors) = 0
) WHERE rn = 1
"""

# DuckDB reference SQL: rejected rows with the audit time of a run at 2025-09-01 00:00 UTC.
CLAIM_EVENTS_QUARANTINE_SQL = f"""
SELECT v.*, TIMESTAMP '2025-09-01 00:00:00' AS audit_ts FROM ({VALIDATE_CLAIM_EVENTS_SQL}) v WHERE len(errors) > 0
"""
