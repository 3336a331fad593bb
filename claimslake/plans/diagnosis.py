"""ICD-10 code list rows: cleaning, code rules, one description per code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.operators.rules import Rule, apply_rules, split_valid
from claimslake.operators.versioning import distinct_by_key, latest_per_key

SOURCE_FIELDS = ["Code", "Description"]
SILVER_COLUMNS = ["code", "description", "_source_file", "_ingest_ts"]
KEY = "code"
# Shape of a well-formed ICD-10 code; U codes are reserved and rejected.
CODE_PATTERN = r"^[A-TV-Z][0-9][A-Z0-9](\.[A-Z0-9]{1,4})?$"


def bronze_from_source(raw: DataFrame) -> DataFrame:
    """Source rows with ``source_file``/``landed_at`` as bronze rows."""
    return raw.select(F.col("Code").alias("code"), F.col("Description").alias("description"),
                      F.col("source_file").alias("_source_file"), F.col("landed_at").alias("_ingest_ts"))


def clean_diagnosis(bronze: DataFrame) -> DataFrame:
    """Trim both fields and upper-case the code; NULL stays NULL."""
    return bronze.select(F.upper(F.trim("code")).alias("code"), F.trim("description").alias("description"),
                         "_source_file", "_ingest_ts")


def normalize_diagnosis(raw: DataFrame) -> DataFrame:
    """Every source row cleaned, repeats kept."""
    return clean_diagnosis(bronze_from_source(raw))


def diagnosis_rules() -> list[Rule]:
    """The code-list rules in reporting order."""
    return [
        Rule("INVALID_CODE_PATTERN", F.col("code").rlike(CODE_PATTERN)),
        Rule("MISSING_DESCRIPTION", F.length(F.trim("description")) > 0),
    ]


def validate_diagnosis(clean: DataFrame) -> DataFrame:
    """Cleaned rows plus ``errors``, the failed code rules in order."""
    return apply_rules(clean, diagnosis_rules())


def newest_first(valid: DataFrame) -> list[Column]:
    """The order in which the first valid row of a key is the one that silver keeps."""
    return [F.col("_ingest_ts").desc_nulls_last(), F.col("description").asc_nulls_last(),
            F.col("_source_file").asc_nulls_last()]


def latest_diagnosis(valid: DataFrame) -> DataFrame:
    """One row per code: latest landing, then smallest description and file."""
    return latest_per_key(valid, [KEY], newest_first(valid))


def silver_diagnosis(raw: DataFrame) -> DataFrame:
    """The silver table one full run over ``raw`` produces."""
    valid, _ = split_valid(validate_diagnosis(normalize_diagnosis(raw)))
    return latest_diagnosis(valid)


def distinct_diagnosis_codes(raw: DataFrame) -> DataFrame:
    """Any one valid row per code, for when no version column is trusted."""
    valid, _ = split_valid(validate_diagnosis(normalize_diagnosis(raw)))
    return distinct_by_key(valid.select("code", "description"), ["code"])


# DuckDB reference SQL over ``diagnosis_ref``: cleaned rows.
NORMALIZE_DIAGNOSIS_SQL = """
SELECT upper(trim(Code)) AS code, trim(Description) AS description,
  source_file AS _source_file, timezone('UTC', landed_at) AS _ingest_ts
FROM diagnosis_ref
"""

# DuckDB reference SQL: cleaned rows plus failed rule codes.
VALIDATE_DIAGNOSIS_SQL = f"""
SELECT n.*, list_filter([
  CASE WHEN code IS NULL OR NOT regexp_full_match(code, '[A-TV-Z][0-9][A-Z0-9](\\.[A-Z0-9]{{1,4}})?')
       THEN 'INVALID_CODE_PATTERN' END,
  CASE WHEN description IS NULL OR length(trim(description)) = 0 THEN 'MISSING_DESCRIPTION' END
  ], lambda x: x IS NOT NULL) AS errors
FROM ({NORMALIZE_DIAGNOSIS_SQL}) n
"""

# DuckDB reference SQL: silver codes, one description per code.
SILVER_DIAGNOSIS_SQL = f"""
SELECT code, description, _source_file, _ingest_ts FROM (
  SELECT v.*, row_number() OVER (PARTITION BY code ORDER BY _ingest_ts DESC,
    description ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM ({VALIDATE_DIAGNOSIS_SQL}) v WHERE len(errors) = 0
) WHERE rn = 1
"""

# DuckDB reference SQL: rejected rows with the audit time of a run at 2025-09-01 00:00 UTC.
DIAGNOSIS_QUARANTINE_SQL = f"""
SELECT v.*, TIMESTAMP '2025-09-01 00:00:00' AS audit_ts FROM ({VALIDATE_DIAGNOSIS_SQL}) v WHERE len(errors) > 0
"""
