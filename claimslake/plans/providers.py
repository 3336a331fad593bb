"""Provider documents: parsing, flattening, provider rules, one row per provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimslake.functions.parsing import parse_iso_date
from claimslake.operators.rules import Rule, apply_rules, split_valid
from claimslake.operators.versioning import ascending_columns, latest_per_key

LOCATION = T.StructType([T.StructField("Address", T.StringType()),
                         T.StructField("City", T.StringType()),
                         T.StructField("State", T.StringType())])
# Schema of one provider JSON document, keys matched exactly.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("ProviderID", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Specialties", T.ArrayType(T.StringType())),
    T.StructField("Locations", T.ArrayType(LOCATION)),
    T.StructField("IsActive", T.BooleanType()),
    T.StructField("TIN", T.StringType()),
    T.StructField("LastVerified", T.StringType()),
])
SOURCE_FIELDS = [f.name for f in DOCUMENT_SCHEMA.fields]
PARSED_COLUMNS = ["provider_id", "name", "specialties", "locations", "is_active", "tin",
                  "last_verified", "_source_file", "_ingest_ts"]
FLAT_COLUMNS = ["provider_id", "name", "specialty", "specialty_pos", "address", "city", "state",
                "location_pos", "is_active", "tin", "last_verified", "_source_file", "_ingest_ts"]
SILVER_COLUMNS = ["provider_id", "name", "specialty", "address", "city", "state", "is_active",
                  "tin", "last_verified", "_source_file", "_ingest_ts"]
KEY = "provider_id"
VERSION = "last_verified"
# A taxpayer identification number is exactly nine digits.
TIN_PATTERN = r"^[0-9]{9}\z"


def type_providers(docs: DataFrame) -> DataFrame:
    """Document fields (source names) plus lineage to typed provider columns."""
    return docs.select(
        F.col("ProviderID").alias("provider_id"),
        F.col("Name").alias("name"),
        F.col("Specialties").alias("specialties"),
        F.col("Locations").cast(T.ArrayType(LOCATION)).alias("locations"),
        F.col("IsActive").alias("is_active"),
        F.col("TIN").alias("tin"),
        parse_iso_date("LastVerified").alias("last_verified"),
        "_source_file", "_ingest_ts",
    )


def parse_providers(bronze: DataFrame) -> DataFrame:
    """Bronze JSON text (``raw_json`` and lineage) to typed provider rows.

    No row is dropped: a document that does not parse gives NULL fields.
    """
    doc = F.from_json("raw_json", DOCUMENT_SCHEMA)
    # parsed once: see the note in claim_events.parse_claim_events
    j = bronze.select(F.inline(F.array(F.struct(doc.alias("d"), "_source_file", "_ingest_ts"))))
    return type_providers(j.select("d.*", "_source_file", "_ingest_ts"))


def parse_providers_source(raw: DataFrame) -> DataFrame:
    """:func:`parse_providers` over the structured source table."""
    return type_providers(raw.select(*SOURCE_FIELDS, F.col("source_file").alias("_source_file"),
                                     F.col("landed_at").alias("_ingest_ts")))


def flatten_providers(parsed: DataFrame) -> DataFrame:
    """One row per (specialty, location) pair of each record.

    An empty or NULL list counts as one NULL element with a NULL position,
    so every record yields at least one row.
    """
    s = parsed.select("*", F.posexplode_outer("specialties").alias("specialty_pos", "specialty"))
    sl = s.select("*", F.posexplode_outer("locations").alias("location_pos", "location"))
    return sl.select(
        "provider_id", "name", "specialty", "specialty_pos",
        F.col("location.Address").alias("address"), F.col("location.City").alias("city"),
        F.col("location.State").alias("state"), "location_pos",
        "is_active", "tin", "last_verified", "_source_file", "_ingest_ts",
    )


def provider_rules() -> list[Rule]:
    """The provider rules in reporting order."""
    return [
        Rule("MISSING_PROVIDERID", F.col("provider_id").isNotNull()),
        Rule("MISSING_NAME", F.col("name").isNotNull()),
        Rule("INVALID_TIN", F.col("tin").rlike(TIN_PATTERN), null_fails=False),
        Rule("MISSING_SPECIALTY", F.col("specialty").isNotNull()),
        Rule("INCOMPLETE_LOCATION", F.col("address").isNotNull() & F.col("city").isNotNull()
             & F.col("state").isNotNull()),
    ]


def validate_providers(flat: DataFrame) -> DataFrame:
    """Flattened rows plus ``errors``, the failed provider rule codes in order."""
    return apply_rules(flat, provider_rules())


def newest_first(valid: DataFrame) -> list[Column]:
    """The order in which the first valid row of a key is the one that silver keeps."""
    return [F.col(VERSION).desc_nulls_last(), F.col("_ingest_ts").desc_nulls_last(),
            F.col("specialty_pos").asc_nulls_last(), F.col("location_pos").asc_nulls_last(),
            *ascending_columns(valid)]


def latest_providers(valid: DataFrame) -> DataFrame:
    """One row per provider: newest version and landing, first positions."""
    return latest_per_key(valid, [KEY], newest_first(valid)).select(*SILVER_COLUMNS)


def silver_providers(raw: DataFrame) -> DataFrame:
    """The silver table one full run over ``raw`` produces."""
    valid, _ = split_valid(validate_providers(flatten_providers(parse_providers_source(raw))))
    return latest_providers(valid)


# DuckDB reference SQL over ``providers``: typed documents.
PARSE_PROVIDERS_SQL = r"""
SELECT ProviderID AS provider_id, Name AS name, Specialties AS specialties, Locations AS locations,
  IsActive AS is_active, TIN AS tin,
  CASE WHEN regexp_full_match(LastVerified, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(LastVerified, '%Y-%m-%d')::DATE END AS last_verified,
  source_file AS _source_file, timezone('UTC', landed_at) AS _ingest_ts
FROM providers
"""

# DuckDB reference SQL: one row per specialty and location position.
FLATTEN_PROVIDERS_SQL = f"""
WITH p AS ({PARSE_PROVIDERS_SQL}),
s AS (
  SELECT p.*, CASE WHEN len(specialties) > 0 THEN generate_series(0, len(specialties) - 1)
                   ELSE [NULL::BIGINT] END AS s_positions,
              CASE WHEN len(locations) > 0 THEN generate_series(0, len(locations) - 1)
                   ELSE [NULL::BIGINT] END AS l_positions
  FROM p
), e AS (
  SELECT s.*, unnest(s_positions) AS specialty_pos FROM s
), f AS (
  SELECT e.*, unnest(l_positions) AS location_pos FROM e
)
SELECT provider_id, name, specialties[specialty_pos + 1] AS specialty, specialty_pos::INTEGER AS specialty_pos,
  locations[location_pos + 1].Address AS address, locations[location_pos + 1].City AS city,
  locations[location_pos + 1].State AS state, location_pos::INTEGER AS location_pos,
  is_active, tin, last_verified, _source_file, _ingest_ts
FROM f
"""

# DuckDB reference SQL: flattened rows plus failed rule codes.
VALIDATE_PROVIDERS_SQL = f"""
SELECT n.*, list_filter([
  CASE WHEN provider_id IS NULL THEN 'MISSING_PROVIDERID' END,
  CASE WHEN name IS NULL THEN 'MISSING_NAME' END,
  CASE WHEN tin IS NOT NULL AND NOT regexp_full_match(tin, '[0-9]{{9}}') THEN 'INVALID_TIN' END,
  CASE WHEN specialty IS NULL THEN 'MISSING_SPECIALTY' END,
  CASE WHEN address IS NULL OR city IS NULL OR state IS NULL THEN 'INCOMPLETE_LOCATION' END
  ], lambda x: x IS NOT NULL) AS errors
FROM ({FLATTEN_PROVIDERS_SQL}) n
"""

# DuckDB reference SQL: silver providers, one row per provider.
SILVER_PROVIDERS_SQL = f"""
SELECT provider_id, name, specialty, address, city, state, is_active, tin, last_verified,
       _source_file, _ingest_ts FROM (
  SELECT v.*, row_number() OVER (PARTITION BY provider_id ORDER BY last_verified DESC NULLS LAST,
    _ingest_ts DESC NULLS LAST, specialty_pos ASC NULLS LAST, location_pos ASC NULLS LAST,
    provider_id ASC NULLS LAST, name ASC NULLS LAST, specialty ASC NULLS LAST, address ASC NULLS LAST,
    city ASC NULLS LAST, state ASC NULLS LAST, is_active ASC NULLS LAST, tin ASC NULLS LAST,
    _source_file ASC NULLS LAST) AS rn
  FROM ({VALIDATE_PROVIDERS_SQL}) v WHERE len(errors) = 0
) WHERE rn = 1
"""

# DuckDB reference SQL: rejected rows with the audit time of a run at 2025-09-01 00:00 UTC.
PROVIDERS_QUARANTINE_SQL = f"""
SELECT v.*, TIMESTAMP '2025-09-01 00:00:00' AS audit_ts FROM ({VALIDATE_PROVIDERS_SQL}) v WHERE len(errors) > 0
"""
