"""Member master rows: landing types, cleaning, member rules, one row per member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.functions.parsing import (
    date_of_utc_timestamp, parse_iso_date, parse_utc_timestamp, utc_midnight)
from claimslake.functions.privacy import mask_dob, mask_email
from claimslake.operators.rules import Rule, apply_rules, split_valid
from claimslake.operators.shaping import evaluate_once
from claimslake.operators.versioning import ascending_columns, latest_per_key

SOURCE_FIELDS = ["MemberID", "Name", "DOB", "Gender", "Region", "PlanType", "EffectiveDate",
                 "Email", "IsActive", "LastUpdated"]
BRONZE_COLUMNS = ["member_id", "name", "gender", "dob", "region", "plan_type", "effective_date",
                  "email", "is_active", "last_updated", "_ingest_ts"]
SILVER_COLUMNS = ["member_id", "name", "dob", "gender", "region", "plan_type", "effective_date",
                  "email", "is_active", "last_updated", "_ingest_ts"]
KEY = "member_id"
VERSION = "last_updated"

# Genders a valid member may carry.
VALID_GENDERS = ["M", "F", "O", "U"]
# Shape of an acceptable e-mail address.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
# Earliest acceptable birth date, and the oldest acceptable age in years.
MIN_DOB = "1900-01-01"
MAX_AGE_YEARS = 120


def _lit_ts(ts: dt.datetime | Column | None) -> Column:
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, Column):
        return ts
    return F.lit(ts).cast("timestamp")


def bronze_from_source(source: DataFrame, ingest_ts: dt.datetime | Column | None = None) -> DataFrame:
    """A database snapshot typed for bronze: text kept, dates at UTC midnight.

    ``is_active`` maps 1/0 to true/false; ``_ingest_ts`` is the run's time.
    """
    active = F.col("IsActive")
    return source.select(
        F.col("MemberID").alias("member_id"),
        F.col("Name").alias("name"),
        F.col("Gender").alias("gender"),
        utc_midnight(parse_iso_date("DOB")).alias("dob"),
        F.col("Region").alias("region"),
        F.col("PlanType").alias("plan_type"),
        utc_midnight(parse_iso_date("EffectiveDate")).alias("effective_date"),
        F.col("Email").alias("email"),
        F.when(active == 1, F.lit(True)).when(active == 0, F.lit(False)).alias("is_active"),
        parse_utc_timestamp("LastUpdated", iso_forms=False).alias("last_updated"),
        _lit_ts(ingest_ts).alias("_ingest_ts"),
    )


def clean_members(bronze: DataFrame) -> DataFrame:
    """Trim text, upper-case gender, lower-case email, dates as dates."""
    return evaluate_once(bronze.select(
        F.trim("member_id").alias("member_id"),
        F.trim("name").alias("name"),
        date_of_utc_timestamp("dob").alias("dob"),
        F.upper(F.trim("gender")).alias("gender"),
        F.trim("region").alias("region"),
        F.trim("plan_type").alias("plan_type"),
        date_of_utc_timestamp("effective_date").alias("effective_date"),
        F.lower(F.trim("email")).alias("email"),
        "is_active", "last_updated", "_ingest_ts",
    ), unchanged=["is_active", "last_updated", "_ingest_ts"])


def normalize_members(source: DataFrame, ingest_ts: dt.datetime | Column | None = None) -> DataFrame:
    """Every source row renamed, cleaned and typed, repeats kept."""
    return clean_members(bronze_from_source(source, ingest_ts))


def member_rules(as_of: dt.date | Column | None = None) -> list[Rule]:
    """The member rules in reporting order, evaluated at ``as_of``."""
    today = F.current_date() if as_of is None else (
        as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date"))
    dob = F.col("dob")
    return [
        Rule("MISSING_MEMBERID", F.col("member_id").isNotNull()),
        Rule("INVALID_DOB", (dob >= F.lit(MIN_DOB).cast("date")) & (dob <= today)
             & (dob >= F.add_months(today, -12 * MAX_AGE_YEARS))),
        Rule("INVALID_EMAIL", F.col("email").rlike(EMAIL_PATTERN), null_fails=False),
        Rule("INVALID_EFFECTIVE_DATE", F.col("effective_date") <= today),
        Rule("INVALID_GENDER", F.col("gender").isin(*VALID_GENDERS)),
    ]


def validate_members(clean: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Cleaned rows plus ``errors``, the failed member rule codes in order."""
    return apply_rules(clean, member_rules(as_of))


def newest_first(valid: DataFrame) -> list[Column]:
    """The order in which the first valid row of a key is the one that silver keeps."""
    return [F.col(VERSION).desc_nulls_last(), *ascending_columns(valid)]


def latest_members(valid: DataFrame) -> DataFrame:
    """One row per member: newest version, then the smallest row."""
    return latest_per_key(valid, [KEY], newest_first(valid))


def masked(df: DataFrame, privileged: bool | Column = False) -> DataFrame:
    """``df`` with ``email`` and ``dob`` masked unless ``privileged``."""
    return df.withColumns({"email": mask_email("email", privileged),
                           "dob": mask_dob("dob", privileged)})


def silver_members(source: DataFrame, as_of: dt.date | Column | None = None,
                   ingest_ts: dt.datetime | Column | None = None) -> DataFrame:
    """The silver table one run over a single snapshot produces."""
    valid, _ = split_valid(validate_members(normalize_members(source, ingest_ts), as_of))
    return latest_members(valid)


# DuckDB reference SQL over ``members`` for a run at 2025-09-01 00:00 UTC.
NORMALIZE_MEMBERS_SQL = r"""
SELECT trim(MemberID) AS member_id, trim(Name) AS name,
  CASE WHEN regexp_full_match(DOB, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DOB, '%Y-%m-%d')::DATE END AS dob,
  upper(trim(Gender)) AS gender, trim(Region) AS region, trim(PlanType) AS plan_type,
  CASE WHEN regexp_full_match(EffectiveDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(EffectiveDate, '%Y-%m-%d')::DATE END AS effective_date,
  lower(trim(Email)) AS email,
  CASE WHEN IsActive = 1 THEN true WHEN IsActive = 0 THEN false END AS is_active,
  CASE WHEN regexp_full_match(LastUpdated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(LastUpdated, '%Y-%m-%d %H:%M:%S') END AS last_updated,
  TIMESTAMP '2025-09-01 00:00:00' AS _ingest_ts
FROM members
"""

# DuckDB reference SQL: cleaned members plus failed rule codes, as of 2025-09-01.
VALIDATE_MEMBERS_SQL = f"""
SELECT n.*, list_filter([
  CASE WHEN member_id IS NULL THEN 'MISSING_MEMBERID' END,
  CASE WHEN dob IS NULL OR dob < DATE '1900-01-01' OR dob > DATE '2025-09-01'
         OR dob < DATE '1905-09-01' THEN 'INVALID_DOB' END,
  CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
       THEN 'INVALID_EMAIL' END,
  CASE WHEN effective_date IS NULL OR effective_date > DATE '2025-09-01' THEN 'INVALID_EFFECTIVE_DATE' END,
  CASE WHEN gender IS NULL OR gender NOT IN ('M','F','O','U') THEN 'INVALID_GENDER' END
  ], lambda x: x IS NOT NULL) AS errors
FROM ({NORMALIZE_MEMBERS_SQL}) n
"""

# DuckDB reference SQL: silver members, one row per member.
SILVER_MEMBERS_SQL = f"""
SELECT * EXCLUDE (errors, rn) FROM (
  SELECT v.*, row_number() OVER (PARTITION BY member_id ORDER BY last_updated DESC NULLS LAST,
    member_id ASC NULLS LAST, name ASC NULLS LAST, dob ASC NULLS LAST, gender ASC NULLS LAST,
    region ASC NULLS LAST, plan_type ASC NULLS LAST, effective_date ASC NULLS LAST,
    email ASC NULLS LAST, is_active ASC NULLS LAST, last_updated ASC NULLS LAST) AS rn
  FROM ({VALIDATE_MEMBERS_SQL}) v WHERE len(errors) = 0
) WHERE rn = 1
"""

# DuckDB reference SQL: rejected members, masked, with the audit time of a run at 2025-09-01.
MEMBERS_QUARANTINE_SQL = f"""
SELECT member_id, name, make_date(year(dob), 1, 1) AS dob, gender, region, plan_type, effective_date,
  CASE WHEN email IS NULL THEN NULL
       ELSE substring(email, 1, 1) || '*****' ||
            CASE WHEN strpos(email, '@') > 0 THEN substring(email, strpos(email, '@')) ELSE '' END END AS email,
  is_active, last_updated, _ingest_ts, errors, TIMESTAMP '2025-09-01 00:00:00' AS audit_ts
FROM ({VALIDATE_MEMBERS_SQL}) v WHERE len(errors) > 0
"""
