"""Work lists and reviews: open rejections, schema drift, member changes, double billing, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimslake.functions.privacy import mask_email
from claimslake.functions.scoring import REJECTED
from claimslake.operators.rules import ERRORS, split_valid
from claimslake.operators.versioning import ascending_columns, latest_per_key
from claimslake.plans.claim_events import EVENT_FIELDS, VALIDATE_CLAIM_EVENTS_SQL, one_json_object
from claimslake.plans.claims_batch import SILVER_CLAIMS_BATCH_SQL, VALIDATE_CLAIMS_BATCH_SQL
from claimslake.plans.gold import UNIFY_CLAIMS_SQL
from claimslake.plans.members import VALIDATE_MEMBERS_SQL

UNEXPECTED = "UNEXPECTED"
MISSING = "MISSING"


def unresolved_rejections(batch: DataFrame, events: DataFrame) -> DataFrame:
    """Claims with rejected rows and no valid one in their feed, from both feeds' validated rows."""
    columns = ["claim_id", "provider_id", ERRORS, "_ingest_ts"]
    rows = batch.select(F.lit("claims_batch").alias("feed"), *columns) \
        .unionByName(events.select(F.lit("claim_events").alias("feed"), *columns)).where("claim_id IS NOT NULL")
    claims = rows.groupBy("feed", "claim_id").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.min(F.size(ERRORS)).alias("fewest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(ERRORS)))).alias("error_codes"),
        F.array_sort(F.collect_set("provider_id")).alias("provider_ids"),
        F.min("_ingest_ts").alias("first_landed_at"), F.max("_ingest_ts").alias("last_landed_at"))
    return claims.where(F.col("fewest") > 0).drop("fewest")


def claim_event_schema_drift(bronze: DataFrame) -> DataFrame:
    """Keys that event lines carry beyond the agreed ones, or lack, with their number of lines and first and last landing.

    Lines that are no complete JSON object are left out.
    """
    fields = one_json_object(F.col("raw_json"), T.MapType(T.StringType(), T.StringType()), "ClaimID")
    keys = bronze.select(F.map_keys(fields).alias("keys"), "_ingest_ts").where("keys IS NOT NULL")
    agreed = F.array(*map(F.lit, EVENT_FIELDS))

    def drifted(names: Column, drift: str) -> Column:
        return F.transform(names, lambda name: F.struct(name.alias("key_name"), F.lit(drift).alias("drift")))

    found = F.concat(drifted(F.array_except("keys", agreed), UNEXPECTED), drifted(F.array_except(agreed, "keys"), MISSING))
    return keys.select(F.inline(found), "_ingest_ts").groupBy("key_name", "drift").agg(
        F.count(F.lit(1)).alias("lines"), F.min("_ingest_ts").alias("first_landed_at"), F.max("_ingest_ts").alias("last_landed_at"))


def member_snapshot_changes(clean: DataFrame) -> DataFrame:
    """Plan, active flag and email changes between a member's consecutive snapshots.

    ``clean`` holds cleaned member rows, those of one ``_ingest_ts`` being one
    snapshot.  A snapshot without the member is no change.  Emails are
    compared as they are and shown masked.
    """
    order = [F.col("last_updated").desc_nulls_last(), *ascending_columns(clean)]
    states = latest_per_key(clean.where("member_id IS NOT NULL"), ["member_id", "_ingest_ts"], order)
    fields = {"plan_type": F.col("plan_type"), "is_active": F.col("is_active").cast("string"), "email": F.col("email")}
    states = states.select("member_id", "_ingest_ts", F.struct(*[c.alias(name) for name, c in fields.items()]).alias("now"))
    states = states.withColumn("old", F.lag("now").over(Window.partitionBy("member_id").orderBy("_ingest_ts"))).where("old IS NOT NULL")

    def shown(state: str, name: str) -> Column:
        value = F.col(f"{state}.{name}")
        return mask_email(value, False) if name == "email" else value

    changes = F.array(*[F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"now.{name}")), F.struct(
        F.lit(name).alias("field"), shown("old", name).alias("old_value"), shown("now", name).alias("new_value"))) for name in fields])
    return states.select("member_id", F.col("_ingest_ts").alias("snapshot_at"), F.inline(F.array_compact(changes)))


def services_billed_twice(batch: DataFrame) -> DataFrame:
    """Procedures of one member, provider and day that several silver batch claims bill; rejected claims don't count."""
    billed = batch.where(F.col("service_date").isNotNull() & ~F.col("status").eqNullSafe(REJECTED)).select(
        "member_id", "provider_id", "service_date", F.explode(F.array_distinct("cpt_codes")).alias("cpt_code"), "claim_id", "amount")
    groups = billed.where("cpt_code <> ''").groupBy("member_id", "provider_id", "service_date", "cpt_code").agg(
        F.array_sort(F.collect_list("claim_id")).alias("claim_ids"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    return groups.where(F.size("claim_ids") > 1)


def claims_before_coverage(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Unified claims for treatment before the member's first effective date, from all valid rows of ``members`` (validated)."""
    valid, _ = split_valid(members)
    starts = valid.groupBy(F.col("member_id").alias("covered_id")).agg(F.min("effective_date").alias("coverage_start"))
    treated = claims.withColumn("treatment_date", F.coalesce("service_date", "claim_date"))
    return treated.join(starts, (F.col("member_id") == F.col("covered_id")) & (F.col("treatment_date") < F.col("coverage_start"))) \
        .select("feed", "claim_id", "member_id", "provider_id", "treatment_date", "coverage_start", "amount", "status")


# DuckDB reference SQL over the feed tables.
UNRESOLVED_REJECTIONS_SQL = f"""
WITH v AS (
  SELECT 'claims_batch' AS feed, claim_id, provider_id, errors, _ingest_ts FROM ({VALIDATE_CLAIMS_BATCH_SQL})
  UNION ALL SELECT 'claim_events', claim_id, provider_id, errors, _ingest_ts FROM ({VALIDATE_CLAIM_EVENTS_SQL})
)
SELECT feed, claim_id, count(*) AS rejected_rows, list_sort(list_distinct(flatten(list(errors)))) AS error_codes,
  coalesce(list_sort(list(DISTINCT provider_id) FILTER (WHERE provider_id IS NOT NULL)), []) AS provider_ids,
  min(_ingest_ts) AS first_landed_at, max(_ingest_ts) AS last_landed_at
FROM v WHERE claim_id IS NOT NULL GROUP BY feed, claim_id HAVING min(len(errors)) > 0
"""

CLAIM_EVENT_SCHEMA_DRIFT_SQL = f"""
WITH k AS (
  SELECT json_keys(raw_json) AS keys, timezone('UTC', landed_at) AS landed FROM claim_events
  WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' END
), agreed AS (SELECT unnest({list(EVENT_FIELDS)}) AS key_name), d AS (
  SELECT DISTINCT rowid, key_name, 'UNEXPECTED' AS drift, landed FROM (
    SELECT row_number() OVER () AS rowid, unnest(keys) AS key_name, landed FROM k) WHERE key_name NOT IN (SELECT key_name FROM agreed)
  UNION ALL
  SELECT n, key_name, 'MISSING', landed FROM (SELECT row_number() OVER () AS n, keys, landed FROM k), agreed WHERE NOT list_contains(keys, key_name)
)
SELECT key_name, drift, count(*) AS lines, min(landed) AS first_landed_at, max(landed) AS last_landed_at FROM d GROUP BY ALL
"""

SERVICES_BILLED_TWICE_SQL = f"""
SELECT member_id, provider_id, service_date, cpt_code, list_sort(list(claim_id)) AS claim_ids,
  sum(amount)::DECIMAL(28,2) AS total_amount
FROM (SELECT DISTINCT claim_id, member_id, provider_id, service_date, amount, unnest(cpt_codes) AS cpt_code
      FROM ({SILVER_CLAIMS_BATCH_SQL}) WHERE status IS DISTINCT FROM 'REJECTED' AND service_date IS NOT NULL)
WHERE cpt_code <> '' GROUP BY ALL HAVING count(*) > 1
"""

CLAIMS_BEFORE_COVERAGE_SQL = f"""
WITH s AS (SELECT member_id, min(effective_date) AS coverage_start FROM ({VALIDATE_MEMBERS_SQL}) WHERE len(errors) = 0 GROUP BY ALL)
SELECT feed, claim_id, u.member_id, provider_id, coalesce(service_date, claim_date) AS treatment_date, coverage_start, amount, status
FROM ({UNIFY_CLAIMS_SQL}) u JOIN s ON u.member_id = s.member_id WHERE coalesce(service_date, claim_date) < coverage_start
"""
