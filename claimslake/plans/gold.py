"""Gold views over the silver tables.

Joins to the member and provider dimensions are left equi-joins on the
exact id and never multiply rows (silver ids are unique).  No broadcast is
forced on any table: the planner and adaptive execution choose the strategy
from measured bytes (which sends the short code list to every task), and split
a skewed partition (one provider bills a large share of claims) when needed.

Aggregating views pre-aggregate the claims on the raw key before they meet
a dimension, so the join sees one row per key and group rather than one per
claim, and partial aggregation on the map side absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.functions.parsing import month_start
from claimslake.functions.privacy import mask_dob, mask_email, register_mask_functions
from claimslake.functions.scoring import fraud_flag, fraud_score
from claimslake.plans.claim_events import SILVER_CLAIM_EVENTS_SQL
from claimslake.plans.claims_batch import SILVER_CLAIMS_BATCH_SQL
from claimslake.plans.diagnosis import SILVER_DIAGNOSIS_SQL
from claimslake.plans.members import SILVER_MEMBERS_SQL
from claimslake.plans.providers import SILVER_PROVIDERS_SQL

UNIFIED_COLUMNS = ["feed", "claim_id", "member_id", "provider_id", "claim_date", "service_date",
                   "amount", "status", "icd10_codes", "cpt_codes"]
ENRICHED_COLUMNS = ["claim_id", "claim_date", "amount", "status", "member_id", "member_name",
                    "member_region", "plan_type", "provider_id", "provider_name", "specialty",
                    "icd10_code_descriptions"]
FEED_BATCH = "batch"
FEED_EVENTS = "events"


def unify_claims(batch: DataFrame, events: DataFrame) -> DataFrame:
    """Bag union of both silver claim tables; events have no service date."""
    b = batch.select(F.lit(FEED_BATCH).alias("feed"), *UNIFIED_COLUMNS[1:])
    e = events.select(F.lit(FEED_EVENTS).alias("feed"), "claim_id", "member_id", "provider_id",
                      "claim_date", F.lit(None).cast("date").alias("service_date"), "amount",
                      "status", "icd10_codes", "cpt_codes")
    return b.unionByName(e)


def _codes(diagnosis: DataFrame) -> DataFrame:
    return diagnosis.select(F.col("code").alias("d_code"), "description")


def lookup_diagnosis(unified: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """One row per code position of each claim, with its description.

    Codes match exactly; an empty list gives one row with NULL position and
    code.
    """
    exploded = unified.select("feed", "claim_id",
                              F.posexplode_outer("icd10_codes").alias("code_pos", "code"))
    joined = exploded.join(_codes(diagnosis), F.col("code") == F.col("d_code"), "left")
    return joined.select("feed", "claim_id", "code_pos", "code", "description")


def describe_codes(lookup: DataFrame) -> DataFrame:
    """Per claim id, newline-joined ``code: description`` lines.

    Lines are ordered by feed (batch first) and position; an unknown code
    gives ``code: `` and repeats are kept.  A group holds the codes of at
    most one claim per feed, so the collected list is small.
    """
    line = F.concat(F.coalesce("code", F.lit("")), F.lit(": "), F.coalesce("description", F.lit("")))
    rank = F.when(F.col("feed") == FEED_BATCH, F.lit(0)).otherwise(F.lit(1))
    grouped = lookup.groupBy("claim_id").agg(
        F.array_sort(F.collect_list(F.struct(rank.alias("r"), F.col("code_pos").alias("p"),
                                             line.alias("l")))).alias("lines"))
    return grouped.select("claim_id", F.concat_ws("\n", F.transform("lines", lambda x: x["l"]))
                          .alias("icd10_code_descriptions"))


def attach_descriptions(claims: DataFrame, described: DataFrame) -> DataFrame:
    """Claims with the per-claim-id code text of :func:`describe_codes`.

    A left join on the claim id; :func:`claims_enriched` produces the same
    text in its single pass without this join.
    """
    return claims.join(described, "claim_id", "left")


def _member_dim(members: DataFrame) -> DataFrame:
    return members.select(F.col("member_id").alias("m_member_id"), F.col("name").alias("member_name"),
                          F.col("region").alias("member_region"), "plan_type")


def _provider_dim(providers: DataFrame) -> DataFrame:
    return providers.select(F.col("provider_id").alias("p_provider_id"),
                            F.col("name").alias("provider_name"), "specialty")


def claims_with_members(unified: DataFrame, members: DataFrame) -> DataFrame:
    """Each claim with the silver member whose id equals its own exactly."""
    j = unified.join(_member_dim(members), F.col("member_id") == F.col("m_member_id"), "left")
    return j.select("feed", "claim_id", "member_id", F.col("m_member_id").alias("matched_member_id"),
                    "member_name", "member_region", "plan_type")


def claims_with_providers(unified: DataFrame, providers: DataFrame) -> DataFrame:
    """Each claim with the silver provider whose id equals its own exactly."""
    j = unified.join(_provider_dim(providers), F.col("provider_id") == F.col("p_provider_id"), "left")
    return j.select("feed", "claim_id", "provider_id",
                    F.col("p_provider_id").alias("matched_provider_id"), "provider_name", "specialty")


def claims_enriched(unified: DataFrame, members: DataFrame, providers: DataFrame,
                    diagnosis: DataFrame) -> DataFrame:
    """Every silver claim with member, plan, provider, specialty and code text.

    One pass over the claims: each claim's codes are exploded with the
    claim row carried on its first code only, described through the
    code list, and grouped once by claim id (a group holds at
    most one claim per feed), which yields the shared description text and
    the claim rows together, so silver is computed once and no join on the
    claim id is needed.
    """
    claim_cols = ["claim_id", "claim_date", "amount", "status", "member_id", "provider_id"]
    exploded = unified.select(
        "feed", "claim_id", F.struct(*claim_cols).alias("claim"),
        F.posexplode_outer("icd10_codes").alias("code_pos", "code"))
    described = exploded.join(_codes(diagnosis), F.col("code") == F.col("d_code"), "left")
    first = F.coalesce(F.col("code_pos"), F.lit(0)) == 0
    line = F.concat(F.coalesce("code", F.lit("")), F.lit(": "), F.coalesce("description", F.lit("")))
    rank = F.when(F.col("feed") == FEED_BATCH, F.lit(0)).otherwise(F.lit(1))
    grouped = described.groupBy("claim_id").agg(
        F.array_sort(F.collect_list(F.struct(rank.alias("r"), F.col("code_pos").alias("p"),
                                             line.alias("l")))).alias("lines"),
        F.collect_list(F.when(first, F.col("claim"))).alias("claims"))
    claims = grouped.select(
        F.explode("claims").alias("c"),
        F.concat_ws("\n", F.transform("lines", lambda x: x["l"])).alias("icd10_code_descriptions"))
    j = (claims.select("c.*", "icd10_code_descriptions")
         .join(_member_dim(members), F.col("member_id") == F.col("m_member_id"), "left")
         .join(_provider_dim(providers), F.col("provider_id") == F.col("p_provider_id"), "left"))
    return j.select("claim_id", "claim_date", "amount", "status",
                    F.col("m_member_id").alias("member_id"), "member_name", "member_region",
                    "plan_type", F.col("p_provider_id").alias("provider_id"), "provider_name",
                    "specialty", "icd10_code_descriptions")


def with_fraud_score(enriched: DataFrame) -> DataFrame:
    """Enriched claims plus ``fraud_score`` and ``fraud_flag``."""
    return enriched.withColumns({"fraud_score": fraud_score("amount", "status"),
                                 "fraud_flag": fraud_flag("amount", "status")})


def exact_mean(total: Column, count: Column, scale: int = 6) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    Computed in integer cents, so it is exact for any group size (a
    ``decimal`` average rounds twice, which can differ on very large
    groups).  ``total`` must have two decimal places.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = F.abs(cents) * F.lit(2 * 10 ** (scale - 2)).cast("decimal(38,0)") + n
    den = n * 2
    quotient = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, (signed / F.lit(10 ** scale)).cast(f"decimal({16 + scale},{scale})"))


def provider_monthly_summary(claims: DataFrame, providers: DataFrame | None = None) -> DataFrame:
    """Claim count, total and exact mean amount per provider, month and status.

    With ``providers`` the input is unified silver claims: they are first
    aggregated on their own provider id, then matched to the provider
    dimension (unmatched ids fold into the NULL provider group) and merged.
    Without it the input is already enriched (``provider_id`` matched).
    """
    month = month_start("claim_date").alias("month_start")
    if providers is None:
        agg = claims.groupBy("provider_id", month, "status").agg(
            F.count(F.lit(1)).alias("claim_count"), F.sum("amount").alias("total_amount"))
        return _summary_columns(agg)
    pre = claims.groupBy("provider_id", month, "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    return summary_from_groups(pre, providers)


def summary_from_groups(groups: DataFrame, providers: DataFrame) -> DataFrame:
    """Summary rows from (raw provider id, month, status, n, s) groups.

    Groups are matched to the provider dimension; unknown ids merge into
    the NULL provider group.
    """
    keys = providers.select(F.col("provider_id").alias("p_provider_id"))
    matched = groups.join(keys, F.col("provider_id") == F.col("p_provider_id"), "left")
    agg = matched.groupBy(F.col("p_provider_id").alias("provider_id"), "month_start", "status").agg(
        F.sum("n").alias("claim_count"), F.sum("s").alias("total_amount"))
    return _summary_columns(agg)


def _summary_columns(agg: DataFrame) -> DataFrame:
    return agg.select("provider_id", "month_start", "status",
                      F.col("claim_count").cast("bigint").alias("claim_count"),
                      F.col("total_amount").cast("decimal(28,2)").alias("total_amount"),
                      exact_mean(F.col("total_amount"), F.col("claim_count")).alias("avg_amount"))


def provider_status_pivot(summary: DataFrame, weighted: bool = False) -> DataFrame:
    """Per provider and month: submitted, approved and rejected, and the total.

    Unweighted counts summary rows (0 or 1 per status); weighted sums their
    claim counts.  The total covers every status.
    """
    def measure(status: str) -> Column:
        if weighted:
            return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("claim_count"))),
                              F.lit(0)).cast("bigint")
        return F.count_if(F.col("status") == status)

    return summary.groupBy("provider_id", "month_start").agg(
        measure("SUBMITTED").alias("submitted_count"),
        measure("APPROVED").alias("approved_count"),
        measure("REJECTED").alias("rejected_count"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))


def masked_members(members: DataFrame, privileged: bool | Column = False) -> DataFrame:
    """Silver members as a reader sees them: email and birth date masked
    unless ``privileged``."""
    return members.withColumns({"email": mask_email("email", privileged),
                                "dob": mask_dob("dob", privileged)})


def serve_masked_members(members: DataFrame, view: str = "masked_members",
                         privileged: bool = False) -> DataFrame:
    """Register the SQL masks and serve ``members`` through them as ``view``.

    SQL readers query the view; the masks are the same expressions as
    :func:`masked_members`.
    """
    spark = members.sparkSession
    register_mask_functions(spark)
    flag = F.lit(privileged)
    members.select("member_id", "name", F.call_function("mask_dob", "dob", flag).alias("dob"), "gender", "region",
                   "plan_type", "effective_date", F.call_function("mask_email", "email", flag).alias("email"),
                   "is_active", "last_updated", "_ingest_ts").createOrReplaceTempView(view)
    return spark.table(view)


# ---- DuckDB reference SQL over the raw feed tables -------------------------

# Both silver claim tables stacked.
UNIFY_CLAIMS_SQL = f"""
SELECT 'batch' AS feed, claim_id, member_id, provider_id, claim_date, service_date, amount, status,
       icd10_codes, cpt_codes FROM ({SILVER_CLAIMS_BATCH_SQL}) b
UNION ALL
SELECT 'events' AS feed, claim_id, member_id, provider_id, claim_date, NULL::DATE AS service_date,
       amount, status, icd10_codes, cpt_codes FROM ({SILVER_CLAIM_EVENTS_SQL}) e
"""

# One row per code position of each silver claim, with its description.
LOOKUP_DIAGNOSIS_SQL = f"""
WITH u AS ({UNIFY_CLAIMS_SQL}),
e AS (
  SELECT feed, claim_id, icd10_codes,
         unnest(CASE WHEN len(icd10_codes) > 0 THEN generate_series(0, len(icd10_codes) - 1)
                     ELSE [NULL::BIGINT] END) AS pos
  FROM u
)
SELECT feed, claim_id, pos::INTEGER AS code_pos, icd10_codes[pos + 1] AS code, d.description
FROM e LEFT JOIN ({SILVER_DIAGNOSIS_SQL}) d ON e.icd10_codes[e.pos + 1] = d.code
"""

# Per claim id, the newline-joined code lines.
DESCRIBE_CODES_SQL = f"""
SELECT claim_id, string_agg(coalesce(code, '') || ': ' || coalesce(description, ''), chr(10)
       ORDER BY CASE WHEN feed = 'batch' THEN 0 ELSE 1 END, code_pos) AS icd10_code_descriptions
FROM ({LOOKUP_DIAGNOSIS_SQL}) l GROUP BY claim_id
"""

# Every silver claim with member, provider and code text.
CLAIMS_ENRICHED_SQL = f"""
SELECT u.claim_id, u.claim_date, u.amount, u.status, m.member_id, m.name AS member_name,
       m.region AS member_region, m.plan_type, p.provider_id, p.name AS provider_name, p.specialty,
       d.icd10_code_descriptions
FROM ({UNIFY_CLAIMS_SQL}) u
LEFT JOIN ({DESCRIBE_CODES_SQL}) d ON u.claim_id = d.claim_id
LEFT JOIN ({SILVER_MEMBERS_SQL}) m ON u.member_id = m.member_id
LEFT JOIN ({SILVER_PROVIDERS_SQL}) p ON u.provider_id = p.provider_id
"""

# Enriched claims with fraud score and flag.
CLAIMS_WITH_FRAUD_SCORE_SQL = f"""
SELECT e.*,
  (CASE WHEN amount > 5000 THEN 0.9 WHEN status = 'REJECTED' AND amount > 1000 THEN 0.8 ELSE 0.1 END)::DECIMAL(2,1)
    AS fraud_score,
  CASE WHEN amount > 5000 OR status = 'REJECTED' THEN 'HIGH_RISK' ELSE 'NORMAL' END AS fraud_flag
FROM ({CLAIMS_ENRICHED_SQL}) e
"""

# Claims, total and exact half-up mean per provider, month and status.
PROVIDER_MONTHLY_SUMMARY_SQL = f"""
WITH g AS (
  SELECT provider_id, date_trunc('month', claim_date)::TIMESTAMP AS month_start, status,
         count(*)::BIGINT AS claim_count, sum(amount) AS total,
         (sum(amount) * 100)::HUGEINT AS cents
  FROM ({CLAIMS_ENRICHED_SQL}) e GROUP BY ALL
), q AS (
  SELECT *, (abs(cents) * 20000 + claim_count) // (2 * claim_count) AS q6 FROM g
)
SELECT provider_id, month_start, status, claim_count, total::DECIMAL(28,2) AS total_amount,
  ((CASE WHEN cents < 0 THEN '-' ELSE '' END) || (q6 // 1000000)::VARCHAR || '.'
    || lpad((q6 % 1000000)::VARCHAR, 6, '0'))::DECIMAL(22,6) AS avg_amount
FROM q
"""


def _pivot_sql(weighted: bool) -> str:
    def m(status: str) -> str:
        if weighted:
            return f"coalesce(sum(claim_count) FILTER (WHERE status = '{status}'), 0)::BIGINT"
        return f"(count(*) FILTER (WHERE status = '{status}'))::BIGINT"
    return f"""
SELECT provider_id, month_start, {m('SUBMITTED')} AS submitted_count, {m('APPROVED')} AS approved_count,
       {m('REJECTED')} AS rejected_count, sum(total_amount)::DECIMAL(38,2) AS total_amount
FROM ({PROVIDER_MONTHLY_SUMMARY_SQL}) s GROUP BY provider_id, month_start
"""


# Status presence per provider and month, and the total.
PROVIDER_STATUS_PIVOT_SQL = _pivot_sql(weighted=False)
# Claims per status per provider and month, and the total.
PROVIDER_STATUS_PIVOT_WEIGHTED_SQL = _pivot_sql(weighted=True)

# Silver members, masked for an ordinary reader.
MASKED_MEMBERS_SQL = f"""
SELECT member_id, name, make_date(year(dob), 1, 1) AS dob, gender, region, plan_type, effective_date,
  CASE WHEN email IS NULL THEN NULL
       ELSE substring(email, 1, 1) || '*****' ||
            CASE WHEN strpos(email, '@') > 0 THEN substring(email, strpos(email, '@')) ELSE '' END END AS email,
  is_active, last_updated, _ingest_ts
FROM ({SILVER_MEMBERS_SQL}) m
"""

# Claims with their member attributes.
CLAIMS_WITH_MEMBERS_SQL = f"""
SELECT u.feed, u.claim_id, u.member_id, m.member_id AS matched_member_id, m.name AS member_name,
       m.region AS member_region, m.plan_type
FROM ({UNIFY_CLAIMS_SQL}) u LEFT JOIN ({SILVER_MEMBERS_SQL}) m ON u.member_id = m.member_id
"""

# Claims with their provider attributes.
CLAIMS_WITH_PROVIDERS_SQL = f"""
SELECT u.feed, u.claim_id, u.provider_id, p.provider_id AS matched_provider_id, p.name AS provider_name,
       p.specialty
FROM ({UNIFY_CLAIMS_SQL}) u LEFT JOIN ({SILVER_PROVIDERS_SQL}) p ON u.provider_id = p.provider_id
"""
