"""Reports, data-quality checks and reconciliations.

Claim-level reports that only need one dimension attribute aggregate the
claims on the raw key first and join the (much smaller) aggregate to the
dimension, then merge groups, because unmatched ids all fold into one NULL
group.  Enriched rows never multiply, so counts over unified claims equal
counts over enriched claims.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimslake.functions.parsing import month_start
from claimslake.functions.scoring import FLAG_HIGH, fraud_flag, fraud_score
from claimslake.operators.rules import ERRORS
from claimslake.plans.claim_events import PARSE_CLAIM_EVENTS_SQL, SILVER_CLAIM_EVENTS_SQL, VALIDATE_CLAIM_EVENTS_SQL
from claimslake.plans.claims_batch import (
    NORMALIZE_CLAIMS_BATCH_SQL, SILVER_CLAIMS_BATCH_SQL, VALIDATE_CLAIMS_BATCH_SQL)
from claimslake.plans.diagnosis import NORMALIZE_DIAGNOSIS_SQL, SILVER_DIAGNOSIS_SQL, VALIDATE_DIAGNOSIS_SQL
from claimslake.plans.gold import CLAIMS_ENRICHED_SQL, CLAIMS_WITH_FRAUD_SCORE_SQL, LOOKUP_DIAGNOSIS_SQL, UNIFY_CLAIMS_SQL
from claimslake.plans.members import NORMALIZE_MEMBERS_SQL, SILVER_MEMBERS_SQL, VALIDATE_MEMBERS_SQL
from claimslake.plans.providers import PARSE_PROVIDERS_SQL, SILVER_PROVIDERS_SQL, VALIDATE_PROVIDERS_SQL

# Feed names used in the cross-feed reports.
FEED_CLAIMS_BATCH = "claims_batch"
FEED_CLAIM_EVENTS = "claim_events"
FEED_MEMBERS = "members"
FEED_PROVIDERS = "providers"
FEED_DIAGNOSIS = "diagnosis_ref"
FEEDS = [FEED_CLAIMS_BATCH, FEED_CLAIM_EVENTS, FEED_MEMBERS, FEED_PROVIDERS, FEED_DIAGNOSIS]


def _sum28(c: str | Column) -> Column:
    return F.sum(c).cast("decimal(28,2)")


def _match(pre: DataFrame, dim: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """Left-join a pre-aggregate on ``key`` to the dimension's ``key`` and ``keep``."""
    d = dim.select(F.col(key).alias(f"d_{key}"), *keep)
    return pre.join(d, F.col(key) == F.col(f"d_{key}"), "left")


def fraud_by_plan(unified: DataFrame, members: DataFrame) -> DataFrame:
    """Claim count and amount per member plan and fraud flag."""
    pre = unified.groupBy("member_id", fraud_flag("amount", "status").alias("fraud_flag")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    m = _match(pre, members, "member_id", ["plan_type"])
    return m.groupBy("plan_type", "fraud_flag").agg(F.sum("n").alias("claim_count"),
                                                    _sum28("s").alias("total_amount"))


def claims_by_provider(unified: DataFrame, providers: DataFrame) -> DataFrame:
    """Number of claims per provider; unknown providers form the NULL group."""
    pre = unified.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"))
    m = _match(pre, providers, "provider_id", [F.col("name").alias("provider_name")])
    return m.groupBy(F.col("d_provider_id").alias("provider_id"), "provider_name").agg(
        F.sum("n").alias("claim_count"))


def amount_by_month(unified: DataFrame) -> DataFrame:
    """Claim count and total amount per calendar month of the claim date."""
    return unified.groupBy(month_start("claim_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("claim_count"), _sum28("amount").alias("total_amount"))


def claims_by_specialty_month(unified: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims, amount and distinct billing providers per specialty and month."""
    pre = unified.groupBy("provider_id", month_start("claim_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    m = _match(pre, providers, "provider_id", ["specialty"])
    return m.groupBy("specialty", "month_start").agg(
        F.sum("n").alias("claim_count"), _sum28("s").alias("total_amount"),
        F.countDistinct("d_provider_id").alias("provider_count"))


def high_risk_claims_by_provider(unified: DataFrame, providers: DataFrame) -> DataFrame:
    """Count and amount of high-risk claims per provider, split by score."""
    risky = unified.filter(fraud_flag("amount", "status") == FLAG_HIGH)
    pre = risky.groupBy("provider_id", fraud_score("amount", "status").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    m = _match(pre, providers, "provider_id", [F.col("name").alias("provider_name")])

    def score(v: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("score") == F.lit(v).cast("decimal(1,1)"), F.col("n"))),
                          F.lit(0)).cast("bigint")

    return m.groupBy(F.col("d_provider_id").alias("provider_id"), "provider_name").agg(
        F.sum("n").alias("high_risk_count"), _sum28("s").alias("high_risk_amount"),
        score("0.9").alias("score_09"), score("0.8").alias("score_08"), score("0.1").alias("score_01"))


def claims_by_member(unified: DataFrame, members: DataFrame) -> DataFrame:
    """Claims, total amount and high-risk claims per known member."""
    pre = unified.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claim_count"), _sum28("amount").alias("total_amount"),
        F.count_if(fraud_flag("amount", "status") == FLAG_HIGH).alias("high_risk_count"))
    d = members.select(F.col("member_id").alias("d_member_id"), F.col("name").alias("member_name"),
                       "plan_type")
    j = pre.join(d, F.col("member_id") == F.col("d_member_id"), "inner")
    return j.select("member_id", "member_name", "plan_type", "claim_count", "total_amount",
                    "high_risk_count")


def orphan_claims(unified: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims whose member or provider id matches no silver row exactly."""
    mk = members.select(F.col("member_id").alias("m_key"))
    pk = providers.select(F.col("provider_id").alias("p_key"))
    j = (unified.select("feed", "claim_id", "member_id", "provider_id")
         .join(mk, F.col("member_id") == F.col("m_key"), "left")
         .join(pk, F.col("provider_id") == F.col("p_key"), "left"))
    out = j.select("feed", "claim_id", "member_id", "provider_id",
                   F.col("m_key").isNull().alias("missing_member"),
                   F.col("p_key").isNull().alias("missing_provider"))
    return out.filter(F.col("missing_member") | F.col("missing_provider"))


def cross_feed_claim_conflicts(batch: DataFrame, events: DataFrame) -> DataFrame:
    """Claims in both silver feeds, both versions side by side."""
    b = batch.select("claim_id", F.col("status").alias("batch_status"),
                     F.col("amount").alias("batch_amount"), F.col("claim_date").alias("batch_claim_date"))
    e = events.select(F.col("claim_id").alias("e_claim_id"), F.col("status").alias("event_status"),
                      F.col("amount").alias("event_amount"), F.col("claim_date").alias("event_claim_date"))
    j = b.join(e, F.col("claim_id") == F.col("e_claim_id"), "inner")
    return j.select("claim_id", "batch_status", "event_status", "batch_amount", "event_amount",
                    "batch_claim_date", "event_claim_date",
                    F.col("batch_status").eqNullSafe(F.col("event_status")).alias("same_status"),
                    F.col("batch_amount").eqNullSafe(F.col("event_amount")).alias("same_amount"))


def claims_by_diagnosis(unified: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Per code text in silver claims: description, claims and their amount.

    Each claim counts once per code, however often it lists it; the
    de-duplication happens inside the row, so hot codes only meet partial
    aggregation before the shuffle.
    """
    codes = unified.select("amount", F.explode(F.array_distinct("icd10_codes")).alias("icd10_code"))
    agg = codes.groupBy("icd10_code").agg(F.count(F.lit(1)).alias("claim_count"),
                                          _sum28("amount").alias("total_amount"))
    d = diagnosis.select(F.col("code").alias("d_code"), "description")
    j = agg.join(d, F.col("icd10_code") == F.col("d_code"), "left")
    return j.select("icd10_code", "description", "claim_count", "total_amount")


def unknown_diagnosis_codes(unified: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Code texts in silver claims that the code list does not describe."""
    codes = unified.select("claim_id", F.explode(F.array_distinct("icd10_codes")).alias("icd10_code"))
    agg = codes.groupBy("icd10_code").agg(F.count(F.lit(1)).alias("claim_count"),
                                          F.min("claim_id").alias("example_claim_id"))
    known = diagnosis.select(F.col("code").alias("icd10_code"))
    return agg.join(known, "icd10_code", "left_anti")


def claim_amount_outliers(unified: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims of known providers above their provider's mean + 3 deviations.

    Mean and population deviation come from exact integer sums (count, sum
    and sum of squares in cents), so equal amounts have deviation exactly 0;
    the test ``(n*x - S)^2 > 9 (n*Q - S^2)`` with ``n*x > S`` is exact too.
    Where these numbers pass 38 digits, double precision decides.
    """
    cents = (F.col("amount") * 100).cast("decimal(38,0)")
    stats = unified.groupBy("provider_id").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"), F.sum(cents).alias("S"),
        F.try_sum(cents * cents).alias("Q"), F.avg(F.col("amount").cast("double")).alias("near_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("near_stddev"))
    known = stats.join(providers.select(F.col("provider_id").alias("k")),
                       F.col("provider_id") == F.col("k"), "inner").drop("k")
    known = known.withColumnRenamed("provider_id", "s_provider_id")
    j = unified.select("claim_id", "provider_id", "amount").join(
        known, F.col("provider_id") == F.col("s_provider_id"), "inner")
    x = (F.col("amount") * 100).cast("decimal(38,0)")
    diff = F.col("n") * x - F.col("S")
    var_n2 = F.try_subtract(F.try_multiply("n", "Q"), F.try_multiply("S", "S"))
    exact = F.try_multiply(diff, diff) > F.try_multiply(var_n2, F.lit(9).cast("decimal(1,0)"))
    near = F.col("amount").cast("double") - F.col("near_mean") > 3 * F.col("near_stddev")
    outlier = (diff > 0) & F.coalesce(exact, near)
    mean = (F.col("S").cast("double") / F.col("n").cast("double")) / 100.0
    stddev = F.coalesce(F.sqrt(var_n2.cast("double")) / F.col("n").cast("double") / 100.0, F.col("near_stddev"))
    return j.filter(outlier).select("claim_id", "provider_id", "amount",
                                    mean.alias("provider_mean"), stddev.alias("provider_stddev"))


def provider_amount_quantiles_approx(unified: DataFrame, providers: DataFrame,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amounts per known provider.

    The percentile sketches aggregate partially on the map side, so a
    provider with a large share of claims never lands whole on one task.
    """
    agg = unified.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("q"))
    known = providers.select(F.col("provider_id").alias("k"))
    j = agg.join(known, F.col("provider_id") == F.col("k"), "inner")
    return j.select("provider_id", "claim_count", F.col("q")[0].alias("p50_amount"),
                    F.col("q")[1].alias("p95_amount"))


def distinct_members_per_provider_approx(unified: DataFrame, members: DataFrame, providers: DataFrame,
                                         lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct known members per provider and month.

    Claims are first cut to distinct (provider id, month, member id)
    triples with their claim counts (partial aggregation absorbs hot
    providers), the triples are matched to both dimensions (an unknown
    member counts as none, an unknown provider folds into the NULL group),
    and per group a mergeable HLL sketch estimates the distinct members.
    """
    month = month_start("claim_date").alias("month_start")
    triples = unified.groupBy("provider_id", month, "member_id").agg(F.count(F.lit(1)).alias("n"))
    m = _match(triples, members, "member_id", [])
    mp = _match(m, providers, "provider_id", [])
    return mp.groupBy(F.col("d_provider_id").alias("provider_id"), "month_start").agg(
        F.sum("n").alias("claim_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("d_member_id", lg_config_k)).alias("members_estimate"))


def members_with_plan_changes(clean_members: DataFrame) -> DataFrame:
    """Members whose rows carry more than one plan type, with the latest plan."""
    rows = clean_members.filter(F.col("member_id").isNotNull())
    latest = F.min(F.struct(F.col("last_updated").isNull().alias("a"),
                            (-F.unix_micros("last_updated")).alias("b"),
                            F.col("plan_type").isNull().alias("c"), F.col("plan_type").alias("d")))
    agg = rows.groupBy("member_id").agg(
        F.array_sort(F.collect_set("plan_type")).alias("plan_types"),
        F.count(F.lit(1)).alias("versions"), latest.alias("latest"))
    return agg.filter(F.size("plan_types") > 1).select(
        "member_id", "plan_types", "versions", F.col("latest.d").alias("latest_plan_type"))


def duplicate_keys(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row of a feed.

    ``keyed`` maps a feed name to its normalized rows and key column.
    ``distinct_rows`` compares all typed columns except the lineage.  Rows
    are first counted per key and full row, which partial aggregation
    shrinks on the map side, then per key.
    """
    parts = []
    for feed, (df, key) in keyed.items():
        cols = [c for c in df.columns if c not in ("_source_file", "_ingest_ts")]
        per_row = df.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.filter(F.col("row_count") > 1)
                     .select(F.lit(feed).alias("feed"), "key_value", "row_count", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def quarantine_error_counts(rejected: dict[str, DataFrame]) -> DataFrame:
    """Quarantined rows per feed and failed rule code."""
    parts = [df.select(F.lit(feed).alias("feed"), F.explode(ERRORS).alias("error_code"))
             for feed, df in rejected.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("feed", "error_code").agg(
        F.count(F.lit(1)).alias("rows"))


def feed_quality_scorecard(checked: dict[str, tuple[DataFrame, str, Column | None]]) -> DataFrame:
    """Rows read, checked, valid, quarantined and published, and distinct keys.

    ``checked`` maps a feed to (validated rows, key column, record start):
    the record start marks the one checked row that stands for each source
    row (None when every checked row is a source row; flattened providers
    mark their first specialty and location).  Silver holds one row per
    distinct key among valid rows (every rule set rejects a NULL key), so
    all figures come from one aggregation on the key, which partial
    aggregation shrinks before its shuffle.
    """
    parts = []
    for feed, (validated, key, record_start) in checked.items():
        start = F.lit(True) if record_start is None else record_start
        per_key = validated.groupBy(F.col(key).alias("k")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.size(ERRORS) == 0).alias("v"),
            F.count_if(start).alias("r"))
        totals = per_key.agg(
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("input_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("valid_rows"),
            F.count_if(F.col("k").isNotNull()).alias("distinct_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("v") > 0)).alias("silver_rows"))
        parts.append(totals.select(
            F.lit(feed).alias("feed"), "input_rows", "checked_rows", "valid_rows",
            (F.col("checked_rows") - F.col("valid_rows")).alias("quarantined_rows"),
            "distinct_keys", "silver_rows"))
    return reduce(DataFrame.unionByName, parts)


def file_lineage_summary(files: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per landed file: checked, valid, quarantined and surviving silver rows.

    ``files`` maps a feed to (validated rows, silver rows); both carry
    ``_source_file`` and ``_ingest_ts`` (the file's landing time).
    """
    parts = []
    for feed, (validated, silver) in files.items():
        checked = validated.groupBy("_source_file", "_ingest_ts").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.size(ERRORS) == 0).alias("valid_rows"))
        kept = silver.groupBy(F.col("_source_file").alias("s_file")).agg(
            F.count(F.lit(1)).alias("silver_rows"))
        j = checked.join(kept, F.col("_source_file") == F.col("s_file"), "left")
        parts.append(j.select(
            F.lit(feed).alias("feed"), F.col("_source_file").alias("source_file"),
            F.col("_ingest_ts").alias("landed_at"), "rows", "valid_rows",
            (F.col("rows") - F.col("valid_rows")).alias("quarantined_rows"),
            F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows")))
    return reduce(DataFrame.unionByName, parts)


def required_key_violations(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per feed, normalized rows whose key is NULL; every feed is listed."""
    parts = [df.agg(F.count_if(F.col(key).isNull()).alias("null_key_rows"))
             .select(F.lit(feed).alias("feed"), "null_key_rows")
             for feed, (df, key) in keyed.items()]
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(versions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per claim file, rows older than a version landed earlier for the claim.

    ``versions`` maps a feed to (typed rows, version column).  The newest
    version per claim and landing time is aggregated first (hot claims are
    cut down on the map side), a running maximum over strictly earlier
    landings is taken per claim, and only rows with a claim id and a
    version (the only ones that can be late) are compared with it, so a
    large group of rows without an id never meets a join.
    """
    parts = []
    for feed, (df, version) in versions.items():
        rows = df.select(F.col("_source_file").alias("source_file"),
                         F.col("_ingest_ts").alias("landed_at"), "claim_id", F.col(version).alias("v"))
        totals = rows.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
        known = rows.filter(F.col("claim_id").isNotNull() & F.col("v").isNotNull())
        per_landing = known.groupBy(F.col("claim_id").alias("c"), F.col("landed_at").alias("l")).agg(
            F.max("v").alias("mv"))
        w = Window.partitionBy("c").orderBy("l").rowsBetween(Window.unboundedPreceding, -1)
        earlier = per_landing.select("c", "l", F.max("mv").over(w).alias("earlier_max"))
        late = (known.join(earlier, (F.col("claim_id") == F.col("c")) & (F.col("landed_at") == F.col("l")))
                .filter(F.col("v") < F.col("earlier_max"))
                .groupBy(F.col("source_file").alias("f"), F.col("landed_at").alias("t"))
                .agg(F.count(F.lit(1)).alias("late_rows")))
        j = totals.join(late, (F.col("source_file") == F.col("f")) & (F.col("landed_at") == F.col("t")), "left")
        parts.append(j.select(F.lit(feed).alias("feed"), "source_file", "landed_at", "rows",
                              F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")))
    return reduce(DataFrame.unionByName, parts)


# ---- DuckDB reference SQL over the raw feed tables -------------------------

# Claim count and amount per plan and fraud flag.
FRAUD_BY_PLAN_SQL = f"""
SELECT plan_type, fraud_flag, count(*)::BIGINT AS claim_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM ({CLAIMS_WITH_FRAUD_SCORE_SQL}) s GROUP BY plan_type, fraud_flag
"""

# Claims per provider.
CLAIMS_BY_PROVIDER_SQL = f"""
SELECT provider_id, provider_name, count(*)::BIGINT AS claim_count
FROM ({CLAIMS_ENRICHED_SQL}) e GROUP BY provider_id, provider_name
"""

# Claims and amount per month.
AMOUNT_BY_MONTH_SQL = f"""
SELECT date_trunc('month', claim_date)::TIMESTAMP AS month_start, count(*)::BIGINT AS claim_count,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM ({CLAIMS_ENRICHED_SQL}) e GROUP BY 1
"""

# Claims, amount and providers per specialty and month.
CLAIMS_BY_SPECIALTY_MONTH_SQL = f"""
SELECT specialty, date_trunc('month', claim_date)::TIMESTAMP AS month_start, count(*)::BIGINT AS claim_count,
       sum(amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT provider_id)::BIGINT AS provider_count
FROM ({CLAIMS_ENRICHED_SQL}) e GROUP BY 1, 2
"""

# High-risk claims per provider by score.
HIGH_RISK_CLAIMS_BY_PROVIDER_SQL = f"""
SELECT provider_id, provider_name, count(*)::BIGINT AS high_risk_count,
       sum(amount)::DECIMAL(28,2) AS high_risk_amount,
       (count(*) FILTER (WHERE fraud_score = 0.9))::BIGINT AS score_09,
       (count(*) FILTER (WHERE fraud_score = 0.8))::BIGINT AS score_08,
       (count(*) FILTER (WHERE fraud_score = 0.1))::BIGINT AS score_01
FROM ({CLAIMS_WITH_FRAUD_SCORE_SQL}) s WHERE fraud_flag = 'HIGH_RISK' GROUP BY provider_id, provider_name
"""

# Claims per known member.
CLAIMS_BY_MEMBER_SQL = f"""
SELECT member_id, member_name, plan_type, count(*)::BIGINT AS claim_count,
       sum(amount)::DECIMAL(28,2) AS total_amount,
       (count(*) FILTER (WHERE fraud_flag = 'HIGH_RISK'))::BIGINT AS high_risk_count
FROM ({CLAIMS_WITH_FRAUD_SCORE_SQL}) s WHERE member_id IS NOT NULL GROUP BY member_id, member_name, plan_type
"""

# Claims with an unknown member or provider.
ORPHAN_CLAIMS_SQL = f"""
SELECT u.feed, u.claim_id, u.member_id, u.provider_id, m.member_id IS NULL AS missing_member,
       p.provider_id IS NULL AS missing_provider
FROM ({UNIFY_CLAIMS_SQL}) u
LEFT JOIN ({SILVER_MEMBERS_SQL}) m ON u.member_id = m.member_id
LEFT JOIN ({SILVER_PROVIDERS_SQL}) p ON u.provider_id = p.provider_id
WHERE m.member_id IS NULL OR p.provider_id IS NULL
"""

# Claims in both feeds side by side.
CROSS_FEED_CLAIM_CONFLICTS_SQL = f"""
SELECT b.claim_id, b.status AS batch_status, e.status AS event_status, b.amount AS batch_amount,
       e.amount AS event_amount, b.claim_date AS batch_claim_date, e.claim_date AS event_claim_date,
       b.status IS NOT DISTINCT FROM e.status AS same_status,
       b.amount IS NOT DISTINCT FROM e.amount AS same_amount
FROM ({SILVER_CLAIMS_BATCH_SQL}) b JOIN ({SILVER_CLAIM_EVENTS_SQL}) e ON b.claim_id = e.claim_id
"""

# Claims and amount per code used.
CLAIMS_BY_DIAGNOSIS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT l.feed, l.claim_id, l.code, l.description FROM ({LOOKUP_DIAGNOSIS_SQL}) l WHERE l.code IS NOT NULL
), u AS ({UNIFY_CLAIMS_SQL})
SELECT p.code AS icd10_code, any_value(p.description) AS description, count(*)::BIGINT AS claim_count,
       sum(u.amount)::DECIMAL(28,2) AS total_amount
FROM pairs p JOIN u ON p.feed = u.feed AND p.claim_id = u.claim_id GROUP BY p.code
"""

# Codes used in claims that the code list lacks.
UNKNOWN_DIAGNOSIS_CODES_SQL = f"""
SELECT code AS icd10_code, count(DISTINCT (feed, claim_id))::BIGINT AS claim_count, min(claim_id) AS example_claim_id
FROM ({LOOKUP_DIAGNOSIS_SQL}) l WHERE description IS NULL AND code IS NOT NULL GROUP BY code
"""

# Claims above their provider's mean plus three population deviations.
CLAIM_AMOUNT_OUTLIERS_SQL = f"""
WITH e AS (SELECT claim_id, provider_id, amount, (amount * 100)::HUGEINT AS c
           FROM ({CLAIMS_ENRICHED_SQL}) x WHERE provider_id IS NOT NULL),
s AS (SELECT provider_id, count(*)::HUGEINT AS n, sum(c)::HUGEINT AS sc, sum(c * c)::HUGEINT AS q
      FROM e GROUP BY provider_id)
SELECT e.claim_id, e.provider_id, e.amount, (s.sc::DOUBLE / s.n::DOUBLE) / 100.0 AS provider_mean,
       sqrt((s.n * s.q - s.sc * s.sc)::DOUBLE) / s.n::DOUBLE / 100.0 AS provider_stddev
FROM e JOIN s USING (provider_id)
WHERE s.n * e.c - s.sc > 0 AND (s.n * e.c - s.sc) * (s.n * e.c - s.sc) > 9 * (s.n * s.q - s.sc * s.sc)
"""

# Members with more than one plan type.
MEMBERS_WITH_PLAN_CHANGES_SQL = f"""
WITH n AS ({NORMALIZE_MEMBERS_SQL})
SELECT member_id, list_sort(list(DISTINCT plan_type) FILTER (WHERE plan_type IS NOT NULL)) AS plan_types,
       count(*)::BIGINT AS versions,
       arg_min(plan_type, (last_updated IS NULL, -epoch_us(last_updated), plan_type IS NULL, plan_type))
         AS latest_plan_type
FROM n WHERE member_id IS NOT NULL GROUP BY member_id
HAVING count(DISTINCT plan_type) > 1
"""


def _keyed_sql(feed: str, rows_sql: str, key: str, exclude: list[str]) -> str:
    return f"""
SELECT '{feed}' AS feed, {key} AS key_value, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT * EXCLUDE ({', '.join(exclude)}), count(*) AS n FROM ({rows_sql}) r
      WHERE {key} IS NOT NULL GROUP BY ALL) g
GROUP BY {key} HAVING sum(n) > 1
"""


# Keys held by more than one normalized row, per feed.
DUPLICATE_KEYS_SQL = " UNION ALL ".join([
    _keyed_sql("claims_batch", NORMALIZE_CLAIMS_BATCH_SQL, "claim_id", ["_source_file", "_ingest_ts"]),
    _keyed_sql("claim_events", PARSE_CLAIM_EVENTS_SQL, "claim_id", ["_source_file", "_ingest_ts"]),
    _keyed_sql("members", NORMALIZE_MEMBERS_SQL, "member_id", ["_ingest_ts"]),
    _keyed_sql("providers", PARSE_PROVIDERS_SQL, "provider_id", ["_source_file", "_ingest_ts"]),
    _keyed_sql("diagnosis_ref", NORMALIZE_DIAGNOSIS_SQL, "code", ["_source_file", "_ingest_ts"]),
])

# Normalized rows with a NULL key, per feed.
REQUIRED_KEY_VIOLATIONS_SQL = f"""
SELECT 'claims_batch' AS feed, (count(*) FILTER (WHERE claim_id IS NULL))::BIGINT AS null_key_rows
  FROM ({NORMALIZE_CLAIMS_BATCH_SQL}) a
UNION ALL SELECT 'claim_events', (count(*) FILTER (WHERE claim_id IS NULL))::BIGINT FROM ({PARSE_CLAIM_EVENTS_SQL}) b
UNION ALL SELECT 'members', (count(*) FILTER (WHERE member_id IS NULL))::BIGINT FROM ({NORMALIZE_MEMBERS_SQL}) c
UNION ALL SELECT 'providers', (count(*) FILTER (WHERE provider_id IS NULL))::BIGINT FROM ({PARSE_PROVIDERS_SQL}) d
UNION ALL SELECT 'diagnosis_ref', (count(*) FILTER (WHERE code IS NULL))::BIGINT FROM ({NORMALIZE_DIAGNOSIS_SQL}) e
"""

_VALIDATED = [
    ("claims_batch", VALIDATE_CLAIMS_BATCH_SQL, "claim_id", SILVER_CLAIMS_BATCH_SQL),
    ("claim_events", VALIDATE_CLAIM_EVENTS_SQL, "claim_id", SILVER_CLAIM_EVENTS_SQL),
    ("members", VALIDATE_MEMBERS_SQL, "member_id", SILVER_MEMBERS_SQL),
    ("providers", VALIDATE_PROVIDERS_SQL, "provider_id", SILVER_PROVIDERS_SQL),
    ("diagnosis_ref", VALIDATE_DIAGNOSIS_SQL, "code", SILVER_DIAGNOSIS_SQL),
]

# Quarantined rows per feed and rule code.
QUARANTINE_ERROR_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, error_code, count(*)::BIGINT AS rows FROM "
    f"(SELECT unnest(errors) AS error_code FROM ({sql}) v WHERE len(errors) > 0) x GROUP BY error_code"
    for feed, sql, _, _ in _VALIDATED)


def _scorecard_sql(feed: str, validated: str, key: str, silver: str) -> str:
    raw = {"claims_batch": "batch_claims", "claim_events": "claim_events", "members": "members",
           "providers": "providers", "diagnosis_ref": "diagnosis_ref"}[feed]
    return f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM {raw})::BIGINT AS input_rows,
  count(*)::BIGINT AS checked_rows, (count(*) FILTER (WHERE len(errors) = 0))::BIGINT AS valid_rows,
  (count(*) FILTER (WHERE len(errors) > 0))::BIGINT AS quarantined_rows,
  count(DISTINCT {key})::BIGINT AS distinct_keys, (SELECT count(*) FROM ({silver}) s)::BIGINT AS silver_rows
FROM ({validated}) v
"""


# Per-feed scorecard.
FEED_QUALITY_SCORECARD_SQL = " UNION ALL ".join(_scorecard_sql(*v) for v in _VALIDATED)


def _lineage_sql(feed: str, validated: str, silver: str) -> str:
    return f"""
SELECT '{feed}' AS feed, v._source_file AS source_file, v._ingest_ts AS landed_at, count(*)::BIGINT AS rows,
  (count(*) FILTER (WHERE len(errors) = 0))::BIGINT AS valid_rows,
  (count(*) FILTER (WHERE len(errors) > 0))::BIGINT AS quarantined_rows,
  coalesce(any_value(s.n), 0)::BIGINT AS silver_rows
FROM ({validated}) v
LEFT JOIN (SELECT _source_file, count(*) AS n FROM ({silver}) x GROUP BY 1) s ON v._source_file = s._source_file
GROUP BY 1, 2, 3
"""


# Per landed file: checked, valid, quarantined and silver rows.
FILE_LINEAGE_SUMMARY_SQL = " UNION ALL ".join(
    _lineage_sql(feed, v, s) for feed, v, _, s in _VALIDATED if feed != "members")


def _late_sql(feed: str, typed: str, version: str) -> str:
    return f"""
SELECT '{feed}' AS feed, r._source_file AS source_file, r._ingest_ts AS landed_at, count(*)::BIGINT AS rows,
  (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ({typed}) o WHERE o.claim_id = r.claim_id
     AND o._ingest_ts < r._ingest_ts AND o.{version} > r.{version})))::BIGINT AS late_rows
FROM ({typed}) r GROUP BY 1, 2, 3
"""


# Per claim file, rows older than a version landed earlier.
LATE_ARRIVALS_SQL = " UNION ALL ".join([
    _late_sql("claims_batch", NORMALIZE_CLAIMS_BATCH_SQL, "ingest_timestamp"),
    _late_sql("claim_events", PARSE_CLAIM_EVENTS_SQL, "event_timestamp"),
])


def claims_by_region_month(unified: DataFrame, members: DataFrame) -> DataFrame:
    """Claims and amount per member region and claim month.

    Claims are counted per raw member id and month first, then matched to
    the member dimension; unknown members form the NULL region.
    """
    pre = unified.groupBy("member_id", month_start("claim_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    m = _match(pre, members, "member_id", [F.col("region").alias("member_region")])
    return m.groupBy("member_region", "month_start").agg(
        F.sum("n").alias("claim_count"), _sum28("s").alias("total_amount"))


def claim_status_by_feed(unified: DataFrame) -> DataFrame:
    """Claims, amount and high-risk share per feed and status."""
    return unified.groupBy("feed", "status").agg(
        F.count(F.lit(1)).alias("claim_count"), _sum28("amount").alias("total_amount"),
        F.count_if(fraud_flag("amount", "status") == FLAG_HIGH).alias("high_risk_count"))


# Claims per member region and month.
CLAIMS_BY_REGION_MONTH_SQL = f"""
SELECT member_region, date_trunc('month', claim_date)::TIMESTAMP AS month_start, count(*)::BIGINT AS claim_count,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM ({CLAIMS_ENRICHED_SQL}) e GROUP BY 1, 2
"""

# Claims per feed and status.
CLAIM_STATUS_BY_FEED_SQL = f"""
SELECT feed, status, count(*)::BIGINT AS claim_count, sum(amount)::DECIMAL(28,2) AS total_amount,
       (count(*) FILTER (WHERE amount > 5000 OR status = 'REJECTED'))::BIGINT AS high_risk_count
FROM ({UNIFY_CLAIMS_SQL}) u GROUP BY feed, status
"""


def claim_lifecycle_paths(valid_events: DataFrame) -> DataFrame:
    """How claims move through the event feed: first and final status.

    Per claim, the status of its earliest and of its latest valid event;
    among events with the same timestamp the first is the smallest status
    and the final the largest (NULL lowest).  Struct minima and maxima
    aggregate partially on the map side, so a claim with many events never
    gathers in one task.  Events without a timestamp are left out.
    """
    timed = valid_events.filter(F.col("claim_id").isNotNull() & F.col("event_timestamp").isNotNull())
    per_claim = timed.groupBy("claim_id").agg(
        F.min(F.struct("event_timestamp", "status")).alias("first"),
        F.max(F.struct("event_timestamp", "status")).alias("last"),
        F.count(F.lit(1)).alias("events"))
    return per_claim.groupBy(F.col("first.status").alias("first_status"),
                             F.col("last.status").alias("final_status")).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("events").alias("event_count"))


# Claims per first and final event status.
CLAIM_LIFECYCLE_PATHS_SQL = f"""
WITH v AS (SELECT * FROM ({VALIDATE_CLAIM_EVENTS_SQL}) x
           WHERE len(errors) = 0 AND claim_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT claim_id,
        min({{'t': event_timestamp, 'k': status IS NOT NULL, 's': coalesce(status, '')}}) AS lo,
        max({{'t': event_timestamp, 'k': status IS NOT NULL, 's': coalesce(status, '')}}) AS hi,
        count(*) AS events
      FROM v GROUP BY claim_id)
SELECT CASE WHEN lo.k THEN lo.s END AS first_status, CASE WHEN hi.k THEN hi.s END AS final_status,
       count(*)::BIGINT AS claim_count, sum(events)::BIGINT AS event_count
FROM c GROUP BY 1, 2
"""
