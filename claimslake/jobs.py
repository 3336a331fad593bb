"""The five feed refresh jobs and the scheduled refresh of all feeds.

A lake (:class:`claimslake.sources.tables.Lake`) lives in a shared folder.
Files land in ``landing/<feed>``; the member master is read from a
database.  Each job is safe to rerun and to resume after a stop:

* file feeds drain unseen landed files into bronze exactly once (stream
  checkpoint and sink commit log);
* claim feeds then take only the bronze rows added since their last batch
  and quarantine and upsert them batch by batch (see
  :mod:`claimslake.streaming.incremental`);
* dimension feeds (members, providers, diagnosis) rebuild silver and
  replace their quarantine from all of bronze on each run.

``ingest_ts`` / ``audit_ts`` / ``as_of`` pin the run's times; by default the
wall clock is used.  Where the times at which files landed are known, a drain
takes them as ``arrivals`` (``_source_file``, ``_ingest_ts``).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimslake.functions.privacy import register_mask_functions
from claimslake.operators.rules import require_not_null, split_valid
from claimslake.plans import claim_events as ce
from claimslake.plans import claims_batch as cb
from claimslake.plans import diagnosis as dg
from claimslake.plans import gold
from claimslake.plans import members as mb
from claimslake.plans import providers as pv
from claimslake.plans.gold_views import GOLD_VIEWS
from claimslake.plans.reviews import member_snapshot_changes
from claimslake.sources.files import file_lineage, ingest_csv, ingest_json_lines
from claimslake.sources.jdbc import numbered_key_ranges, publish_tables, read_jdbc, write_jdbc
from claimslake.sources.tables import (
    BUCKET, Lake, append_table, bucket_count, completed_batches, create_tables, current_snapshot, describe_tables, publish_buckets,
    publish_snapshot, read_batches, read_bronze, read_snapshot, register_buckets, register_table, register_views, write_quarantine)
from claimslake.streaming.drain import drain_batches, drain_to_bronze
from claimslake.streaming.history import (
    as_of, audit_trail, by_file, entering_versions, numbered_runs, raise_alerts, read_history, rebuilt_versions,
    record_rejects, snapshot_counts)
from claimslake.streaming.incremental import DEFAULT_BUCKETS, ClaimFeed, apply_again, apply_batch, apply_released, folded_summary

CLAIMS_BATCH = "claims_batch"
CLAIMS_STREAM = "claims_stream"
MEMBERS = "members"
PROVIDERS = "providers"
DIAGNOSIS = "diagnosis_ref"

_TEXT_LINEAGE = [T.StructField("_source_file", T.StringType()),
                 T.StructField("_ingest_ts", T.TimestampType())]
BRONZE_SCHEMAS = {
    CLAIMS_BATCH: T.StructType([T.StructField(c, T.StringType()) for c in cb.BRONZE_COLUMNS[:-2]]
                               + _TEXT_LINEAGE),
    CLAIMS_STREAM: T.StructType([T.StructField("raw_json", T.StringType())] + _TEXT_LINEAGE),
    PROVIDERS: T.StructType([T.StructField("raw_json", T.StringType())] + _TEXT_LINEAGE),
    DIAGNOSIS: T.StructType([T.StructField("code", T.StringType()),
                             T.StructField("description", T.StringType())] + _TEXT_LINEAGE),
}

CLAIM_FEEDS = {
    CLAIMS_BATCH: ClaimFeed(CLAIMS_BATCH, cb.type_claims_batch, cb.validate_claims_batch,
                            cb.latest_claims_batch, cb.KEY, cb.VERSION, (cb.KEY,),
                            tuple(cb.SILVER_COLUMNS)),
    CLAIMS_STREAM: ClaimFeed(CLAIMS_STREAM, ce.parse_claim_events, ce.validate_claim_events,
                             ce.latest_claim_events, ce.KEY, ce.VERSION, tuple(ce.REQUIRED),
                             tuple(ce.SILVER_COLUMNS)),
}


@dataclass(frozen=True)
class Database:
    """Where the member master is read from: JDBC url, table, properties.

    It is read in ``parallel_reads`` ranges of ``key``, the member id as an SQL
    expression that the database can compare (some must cast long text first).
    """

    url: str
    table: str
    properties: dict[str, str]
    key: str = '"MemberID"'
    parallel_reads: int = 16


def _lit_ts(ts: dt.datetime | None):
    return F.lit(ts).cast("timestamp") if ts is not None else None


def _ensure_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


# ---- landing to bronze -------------------------------------------------------

def claims_csv_to_bronze(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                         arrivals: DataFrame | None = None) -> None:
    """Drain new batch claim CSV files into bronze as text with lineage.

    Fields are read by header name; a malformed row fails the load.
    """
    _ensure_dir(spark, lake.landing(CLAIMS_BATCH))
    raw = ingest_csv(spark, lake.landing(CLAIMS_BATCH), cb.SOURCE_FIELDS, strict=True)
    renamed = raw.select(*[F.col(f).alias(cb.RENAMES[f]) for f in cb.SOURCE_FIELDS], "_metadata")
    rows = file_lineage(renamed, lake.landing_root, _lit_ts(ingest_ts), arrivals).drop("_metadata")
    drain_to_bronze(rows, lake.bronze(CLAIMS_BATCH), lake.checkpoint(f"{CLAIMS_BATCH}_bronze"))


def _lines_to_bronze(spark: SparkSession, lake: Lake, feed: str, ingest_ts: dt.datetime | None,
                     arrivals: DataFrame | None) -> None:
    _ensure_dir(spark, lake.landing(feed))
    raw = ingest_json_lines(spark, lake.landing(feed)).select("raw_json", "_metadata")
    rows = file_lineage(raw, lake.landing_root, _lit_ts(ingest_ts), arrivals).drop("_metadata")
    drain_to_bronze(rows, lake.bronze(feed), lake.checkpoint(f"{feed}_bronze"))


def claim_events_to_bronze(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                           arrivals: DataFrame | None = None) -> None:
    """Drain new claim event files into bronze as raw JSON lines with lineage."""
    _lines_to_bronze(spark, lake, CLAIMS_STREAM, ingest_ts, arrivals)


def providers_to_bronze(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                        arrivals: DataFrame | None = None) -> None:
    """Drain new provider JSON-lines files into bronze as raw text with lineage."""
    _lines_to_bronze(spark, lake, PROVIDERS, ingest_ts, arrivals)


def diagnosis_csv_to_bronze(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                            arrivals: DataFrame | None = None) -> None:
    """Drain new diagnosis CSV files into bronze, discarding data that does
    not fit the two-column schema instead of failing."""
    _ensure_dir(spark, lake.landing(DIAGNOSIS))
    raw = ingest_csv(spark, lake.landing(DIAGNOSIS), dg.SOURCE_FIELDS, strict=False)
    renamed = raw.select(F.col("Code").alias("code"), F.col("Description").alias("description"), "_metadata")
    rows = file_lineage(renamed, lake.landing_root, _lit_ts(ingest_ts), arrivals).drop("_metadata")
    drain_to_bronze(rows, lake.bronze(DIAGNOSIS), lake.checkpoint(f"{DIAGNOSIS}_bronze"))


def members_to_database(members: DataFrame, db: Database) -> None:
    """Replace the database member table with the rows of a member master file."""
    write_jdbc(members, db.url, db.table, db.properties)


# Types of the member master file: every field text except the 0/1 flag.
MEMBER_FILE_SCHEMA = T.StructType([T.StructField(f, T.LongType() if f == "IsActive" else T.StringType())
                                   for f in mb.SOURCE_FIELDS])


def member_file_to_database(spark: SparkSession, path: str, db: Database) -> None:
    """Load a headed member master CSV file into the database table, replacing it.

    Text is loaded as it is (no trimming, no date parsing); a malformed row
    fails the load.
    """
    members = (spark.read.schema(MEMBER_FILE_SCHEMA)
               .options(header="true", enforceSchema="false", mode="FAILFAST", quote='"', escape='"')
               .csv(path))
    members_to_database(members, db)


def members_database_to_bronze(spark: SparkSession, lake: Lake, db: Database,
                               ingest_ts: dt.datetime | None = None) -> DataFrame:
    """Append a full, typed snapshot of the member master to bronze.

    The table is read in parallel ranges of member ids, 1000 rows per fetch.
    Returns the rows this run appended.
    """
    ranges = numbered_key_ranges(spark, db.url, db.table, db.key, "M", db.parallel_reads, db.properties)
    snapshot = read_jdbc(spark, db.url, db.table, db.properties, predicates=ranges)
    ts = _lit_ts(ingest_ts if ingest_ts is not None else dt.datetime.now(dt.timezone.utc))
    rows = mb.bronze_from_source(snapshot, ts).select(*mb.BRONZE_COLUMNS)
    append_table(rows, lake.bronze(MEMBERS))
    return spark.read.parquet(lake.bronze(MEMBERS)).filter(F.col("_ingest_ts") == ts)


def member_changes(spark: SparkSession, lake: Lake) -> DataFrame:
    """What changed for members between the database snapshots in bronze."""
    return member_snapshot_changes(mb.clean_members(read_bronze(spark, lake.bronze(MEMBERS), MEMBERS_BRONZE_SCHEMA)))


# ---- bronze to silver ----------------------------------------------------------

def summary_deltas_path(lake: Lake, feed: str) -> str:
    """Where a claim feed records its per-batch monthly-summary changes."""
    return f"{lake.root}/ops/provider_monthly_summary_deltas/{feed}"


def released_deltas_path(lake: Lake, feed: str) -> str:
    """Where rows released from quarantine record their monthly-summary changes."""
    return f"{lake.root}/ops/provider_monthly_summary_releases/{feed}"


def history_path(lake: Lake, feed: str) -> str:
    """Where a claim feed records every version that enters silver."""
    return f"{lake.root}/ops/silver_history/{feed}"


def apply_new_claims(spark: SparkSession, lake: Lake, feed: str, audit_ts: dt.datetime | None = None,
                     max_files_per_batch: int | None = None, buckets: int = DEFAULT_BUCKETS,
                     keep_history: bool = False, steps: list[Column] | None = None) -> None:
    """Quarantine and upsert the bronze rows added since the last batch.

    Each batch also records how it changes the monthly provider summary,
    so that :func:`provider_monthly_summary_incremental` never rescans
    the claims.  ``max_files_per_batch`` bounds a catch-up batch (a claim
    whose versions then fall into different batches keeps the newest one,
    ties going to the version applied first).  ``buckets`` is the number of
    key-hash buckets of a new silver table; a batch rewrites those it touches.

    With ``steps`` a batch of several files is taken step by step, as if each
    step had come as a batch of its own.  With ``keep_history`` every version
    that enters silver is recorded, which audit trails, alerts, freshness
    reports and restores read; steps are then files unless given.
    """
    spec = claim_feed(spark, lake, feed)
    _ensure_dir(spark, lake.bronze(feed))
    reader = spark.readStream.schema(BRONZE_SCHEMAS[feed])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(lake.bronze(feed))

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spec, batch, lake.silver(feed), lake.quarantine(feed), batch_id, audit_ts,
                    summary_deltas_path(lake, feed), buckets, history_path(lake, feed) if keep_history else None, steps)

    drain_batches(stream, handle, lake.checkpoint(f"{feed}_silver"))
    if read_snapshot(spark, lake.silver(feed)) is None:
        # no claim has arrived yet: publish an empty table of the silver shape
        empty = spark.createDataFrame([], BRONZE_SCHEMAS[feed])
        rows = spec.latest(spec.typed(empty)).select(*spec.columns)
        publish_buckets(rows.withColumn(BUCKET, F.lit(0)), lake.silver(feed), buckets)


def refresh_claims_batch(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                         audit_ts: dt.datetime | None = None) -> DataFrame | None:
    """Land new batch claim files, then quarantine and upsert their rows."""
    claims_csv_to_bronze(spark, lake, ingest_ts)
    apply_new_claims(spark, lake, CLAIMS_BATCH, audit_ts)
    return read_snapshot(spark, lake.silver(CLAIMS_BATCH))


def refresh_claim_events(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                         audit_ts: dt.datetime | None = None) -> DataFrame | None:
    """Land new claim event files, then quarantine and upsert their events."""
    claim_events_to_bronze(spark, lake, ingest_ts)
    apply_new_claims(spark, lake, CLAIMS_STREAM, audit_ts)
    return read_snapshot(spark, lake.silver(CLAIMS_STREAM))


def _rebuild_dimension(validated: DataFrame, lake: Lake, feed: str, latest, required: list[str],
                       audit_ts: dt.datetime | None, mask=None, reported=None) -> DataFrame:
    """Replace a dimension's silver and quarantine; ``reported`` picks the rejects to quarantine."""
    validated = validated.persist()
    try:
        valid, rejected = split_valid(validated)
        if reported is not None:
            rejected = rejected.filter(reported)
        audit = _lit_ts(audit_ts) if audit_ts is not None else F.current_timestamp()
        write_quarantine(mask(rejected) if mask else rejected, lake.quarantine(feed), audit)
        silver = require_not_null(latest(valid), required, f"silver {feed}")
        path = publish_snapshot(silver, lake.silver(feed))
    finally:
        validated.unpersist()
    return validated.sparkSession.read.parquet(path)


def refresh_members(spark: SparkSession, lake: Lake, db: Database, as_of: dt.date | None = None,
                    ingest_ts: dt.datetime | None = None, audit_ts: dt.datetime | None = None) -> DataFrame:
    """Snapshot members into bronze, then rebuild silver from all snapshots.

    The newest snapshot's rejects replace the quarantine, with email and birth
    date masked, so a rerun over an unchanged database leaves it as it was.
    """
    ingest_ts = ingest_ts or dt.datetime.now(dt.timezone.utc)
    members_database_to_bronze(spark, lake, db, ingest_ts)
    clean = mb.clean_members(spark.read.parquet(lake.bronze(MEMBERS)))
    current = F.col("_ingest_ts") == _lit_ts(ingest_ts)
    return _rebuild_dimension(mb.validate_members(clean, as_of), lake, MEMBERS,
                              mb.latest_members, [mb.KEY], audit_ts, mask=mb.masked, reported=current)


def refresh_providers(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                      audit_ts: dt.datetime | None = None) -> DataFrame:
    """Land new provider files, then rebuild silver from all of bronze."""
    providers_to_bronze(spark, lake, ingest_ts)
    bronze = read_bronze(spark, lake.bronze(PROVIDERS), BRONZE_SCHEMAS[PROVIDERS])
    if bronze is None:
        bronze = spark.createDataFrame([], BRONZE_SCHEMAS[PROVIDERS])
    flat = pv.flatten_providers(pv.parse_providers(bronze))
    return _rebuild_dimension(pv.validate_providers(flat), lake, PROVIDERS, pv.latest_providers,
                              [pv.KEY], audit_ts)


def refresh_diagnosis(spark: SparkSession, lake: Lake, ingest_ts: dt.datetime | None = None,
                      audit_ts: dt.datetime | None = None) -> DataFrame:
    """Land new code-list files, then rebuild silver from all of bronze."""
    diagnosis_csv_to_bronze(spark, lake, ingest_ts)
    bronze = read_bronze(spark, lake.bronze(DIAGNOSIS), BRONZE_SCHEMAS[DIAGNOSIS])
    if bronze is None:
        bronze = spark.createDataFrame([], BRONZE_SCHEMAS[DIAGNOSIS])
    clean = dg.clean_diagnosis(bronze)
    return _rebuild_dimension(dg.validate_diagnosis(clean), lake, DIAGNOSIS, dg.latest_diagnosis,
                              [dg.KEY], audit_ts)


# ---- relaxed claim rules ---------------------------------------------------------

_RELAXED = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("release", T.IntegerType()),
    T.StructField("statuses", T.ArrayType(T.StringType())),
    T.StructField("last_batch", T.IntegerType()), T.StructField("rejects", T.StringType())])


def _relaxed_rules(spark: SparkSession, lake: Lake) -> dict:
    """Per claim feed, what :func:`accept_claim_statuses` last decided."""
    path = current_snapshot(spark, f"{lake.root}/ops/relaxed_claim_rules")
    return {r["feed"]: r for r in spark.read.schema(_RELAXED).parquet(path).collect()} if path else {}


def claim_feed(spark: SparkSession, lake: Lake, feed: str) -> ClaimFeed:
    """How a claim feed is checked in ``lake``, with all statuses accepted there."""
    spec, relaxed = CLAIM_FEEDS[feed], _relaxed_rules(spark, lake).get(feed)
    return replace(spec, validated=partial(spec.validated, statuses=relaxed["statuses"])) if relaxed else spec


def rejected_claims(spark: SparkSession, lake: Lake, feed: str) -> DataFrame | None:
    """The quarantined rows of a claim feed under the rules in force, or None before its first batch."""
    table, relaxed = lake.quarantine(feed), _relaxed_rules(spark, lake).get(feed)
    if relaxed is None:
        return read_batches(spark, table)
    later = [f"{table}/batch={b:010d}" for b in completed_batches(spark, table) if b > relaxed["last_batch"]]
    paths = [*filter(None, [relaxed["rejects"]]), *later]
    return spark.read.parquet(*paths) if paths else None


def accept_claim_statuses(spark: SparkSession, lake: Lake, statuses: list[str]) -> None:
    """Accept further claim statuses, in quarantined rows as well as in files that land later.

    Quarantined rows are checked again.  Those that now pass compete for their
    claims' places in silver, the others form a new quarantine with the rules
    that they fail now (:func:`rejected_claims`).  The new rule holds once both
    feeds are done; after a stop, run it again.  Batches must not be applied
    meanwhile.  The history kept for audit trails doesn't list released rows.
    """
    before, decided = _relaxed_rules(spark, lake), []
    for feed, spec in CLAIM_FEEDS.items():
        rejects, old = rejected_claims(spark, lake, feed), before.get(feed)
        accepted = sorted({*(old["statuses"] if old else cb.VALID_STATUSES), *statuses})
        release = old["release"] + 1 if old else 0
        if rejects is None:  # no file has come yet
            decided.append((feed, release, accepted, -1, None))
            continue
        valid, rejected = split_valid(spec.validated(rejects.drop("errors"), statuses=accepted))
        apply_released(spec, valid, lake.silver(feed), released_deltas_path(lake, feed), release)
        path = publish_snapshot(rejected.select(rejects.columns), f"{lake.quarantine(feed)}_rechecked")
        decided.append((feed, release, accepted, max(completed_batches(spark, lake.quarantine(feed))), path))
    publish_snapshot(spark.createDataFrame(decided, _RELAXED), f"{lake.root}/ops/relaxed_claim_rules")


# ---- history of silver claims --------------------------------------------------

#: How gold and reports name the claim feeds.
CLAIM_FEED_NAMES = {CLAIMS_BATCH: gold.FEED_BATCH, CLAIMS_STREAM: gold.FEED_EVENTS}


def _history_schema(spark: SparkSession, feed: str) -> T.StructType:
    spec = CLAIM_FEEDS[feed]
    nothing = spark.createDataFrame([], _silver_schema(spark, feed))
    return entering_versions(nothing, None, spec.key, spec.version, by_file()).schema


def claim_history(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """Every version of a feed's claims that entered silver, for feeds applied with ``keep_history``."""
    return read_history(spark, history_path(lake, feed), _history_schema(spark, feed))


def claim_audit_trail(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every state that each silver claim of both feeds ever had."""
    trails = [audit_trail(claim_history(spark, lake, feed), name, CLAIM_FEEDS[feed].key) for feed, name in CLAIM_FEED_NAMES.items()]
    return trails[0].unionByName(trails[1])


def raise_fraud_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Alert once to every claim that new batches made high-risk; returns all alerts so far."""
    parts = []
    for feed, name in CLAIM_FEED_NAMES.items():
        alerts = f"{lake.root}/gold/fraud_alerts/{feed}"
        raise_alerts(spark, history_path(lake, feed), _history_schema(spark, feed), alerts, name, CLAIM_FEEDS[feed].key)
        parts.append(read_batches(spark, alerts))
    parts = [part for part in parts if part is not None]
    if not parts:
        raise RuntimeError("no claim batches with a history applied yet")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def claim_freshness(spark: SparkSession, lake: Lake, schedule: list[Column]) -> DataFrame:
    """Per landed claim file, when the run of ``schedule`` applied it, the delay, and how many of its rows entered silver."""
    reports = []
    for feed, name in ((CLAIMS_BATCH, "claims_batch"), (CLAIMS_STREAM, "claim_events")):
        files = read_bronze(spark, lake.bronze(feed), BRONZE_SCHEMAS[feed]).select("_source_file", "_ingest_ts").distinct()
        entered = claim_history(spark, lake, feed).groupBy("_source_file", "_ingest_ts").agg(F.count(F.lit(1)).alias("applied_rows"))
        applied_at = schedule[0]
        delay = (F.unix_micros(applied_at) - F.unix_micros("_ingest_ts")).cast("decimal(18,0)") / 1_000_000
        reports.append(files.join(entered, ["_source_file", "_ingest_ts"], "left").select(
            F.lit(name).alias("feed"), F.col("_source_file").alias("source_file"), F.col("_ingest_ts").alias("landed_at"),
            applied_at.alias("applied_at"), delay.cast("decimal(18,6)").alias("delay_seconds"),
            F.coalesce("applied_rows", F.lit(0)).alias("applied_rows")))
    return reports[0].unionByName(reports[1])


def restore_silver_claims(spark: SparkSession, lake: Lake, moment: dt.datetime) -> None:
    """Put the silver claims of both feeds back to how they stood at ``moment``, as a new version of each table.

    Needs feeds applied with ``keep_history``.  Bronze, quarantine and earlier
    silver versions stay; :func:`reapply_claims` goes forward again.
    """
    for feed, spec in CLAIM_FEEDS.items():
        buckets = bucket_count(spark, lake.silver(feed))
        past = as_of(claim_history(spark, lake, feed), spec.key, _lit_ts(moment), buckets).select(*spec.columns, BUCKET)
        publish_buckets(past, lake.silver(feed), buckets, whole=True, together=True)


def reapply_claims(spark: SparkSession, lake: Lake, since: dt.datetime) -> None:
    """Apply the claim files that landed after ``since`` once more, after a restore to that moment."""
    for feed in CLAIM_FEEDS:
        later = read_bronze(spark, lake.bronze(feed), BRONZE_SCHEMAS[feed]).where(F.col("_ingest_ts") > _lit_ts(since))
        apply_again(claim_feed(spark, lake, feed), later, lake.silver(feed))


def _validated_dimensions(spark: SparkSession, lake: Lake, as_of_date: dt.date | None) -> dict:
    """Per dimension feed: its checked bronze rows, plan module and the column that dates a row's run."""
    members = read_bronze(spark, lake.bronze(MEMBERS), MEMBERS_BRONZE_SCHEMA)
    providers, diagnosis = (read_bronze(spark, lake.bronze(feed), BRONZE_SCHEMAS[feed]) for feed in (PROVIDERS, DIAGNOSIS))
    return {MEMBERS: (mb.validate_members(mb.clean_members(members), as_of_date), mb),
            PROVIDERS: (pv.validate_providers(pv.flatten_providers(pv.parse_providers(providers))), pv),
            DIAGNOSIS: (dg.validate_diagnosis(dg.clean_diagnosis(diagnosis)), dg)}


def _schedule(feed: str, schedule: list[Column]) -> list[Column]:
    """Members are read from the database by each run itself, files wait for the next run of ``schedule``."""
    return [F.col("_ingest_ts")] if feed == MEMBERS else schedule


def silver_snapshots(spark: SparkSession, lake: Lake, schedule: list[Column], as_of_date: dt.date | None = None) -> DataFrame:
    """Per feed and run of ``schedule``: the rows of silver after it, and how many it added or changed.

    Claims come from the history kept with ``keep_history`` in the same
    ``schedule``; the other feeds' history follows from bronze.
    """
    reports = []
    for feed, name in ((CLAIMS_BATCH, "claims_batch"), (CLAIMS_STREAM, "claim_events")):
        runs = numbered_runs(read_bronze(spark, lake.bronze(feed), BRONZE_SCHEMAS[feed]), schedule)
        reports.append(snapshot_counts(claim_history(spark, lake, feed), runs, name))
    for feed, (validated, plan) in _validated_dimensions(spark, lake, as_of_date).items():
        valid, _ = split_valid(validated)
        steps = _schedule(feed, schedule)
        entries = rebuilt_versions(valid, plan.SILVER_COLUMNS, plan.KEY, plan.newest_first(valid), steps)
        reports.append(snapshot_counts(entries, numbered_runs(validated, steps), feed))
    return reduce(DataFrame.unionByName, reports)


def quarantine_history(spark: SparkSession, lake: Lake, schedule: list[Column], as_of_date: dt.date | None = None) -> DataFrame:
    """Record the rejects of runs not recorded yet, for all feeds, and return those of every run so far."""
    validated = {feed: (spec.validated(spec.typed(read_bronze(spark, lake.bronze(feed), BRONZE_SCHEMAS[feed]))), spec.key)
                 for feed, spec in CLAIM_FEEDS.items()}
    validated |= {feed: (rows, plan.KEY) for feed, (rows, plan) in _validated_dimensions(spark, lake, as_of_date).items()}
    reports = []
    for feed, (rows, key) in validated.items():
        log = f"{lake.root}/ops/quarantine_history/{feed}"
        record_rejects(rows, key, _schedule(feed, schedule), log)
        name = "claim_events" if feed == CLAIMS_STREAM else feed
        recorded = read_batches(spark, log)
        if recorded is not None:
            reports.append(recorded.select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, reports)


# ---- gold ------------------------------------------------------------------------

def _silver(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    df = read_snapshot(spark, lake.silver(feed))
    if df is None:
        raise RuntimeError(f"silver {feed} has no snapshot yet; run its refresh job first")
    return df


def gold_claims_with_fraud_score(spark: SparkSession, lake: Lake) -> DataFrame:
    """Fraud-scored gold claims over the lake's current silver tables."""
    unified = gold.unify_claims(_silver(spark, lake, CLAIMS_BATCH), _silver(spark, lake, CLAIMS_STREAM))
    enriched = gold.claims_enriched(unified, _silver(spark, lake, MEMBERS), _silver(spark, lake, PROVIDERS),
                                    _silver(spark, lake, DIAGNOSIS))
    return gold.with_fraud_score(enriched)


def provider_monthly_summary_incremental(spark: SparkSession, lake: Lake) -> DataFrame:
    """The monthly provider summary kept from per-batch changes.

    The change records of both claim feeds (one compact row per touched
    group and batch) are folded into groups, matched to the current silver
    providers and merged; groups whose count falls to zero disappear.
    Equals the summary recomputed over current silver.
    """
    parts = [read_batches(spark, path(lake, f)) for f in CLAIM_FEEDS for path in (summary_deltas_path, released_deltas_path)]
    parts = [p for p in parts if p is not None]
    if not parts:
        raise RuntimeError("no claim batches applied yet")
    deltas = reduce(DataFrame.unionByName, parts)
    groups = folded_summary(deltas)
    return gold.summary_from_groups(groups, read_snapshot(spark, lake.silver(PROVIDERS)))


def gold_to_reporting_database(claims: DataFrame, summary: DataFrame, url: str, properties: dict[str, str]) -> None:
    """Load the fraud-scored claims and the provider summary for reports, replacing the last load in one step."""
    publish_tables({"claims_with_fraud_score": claims, "provider_monthly_summary": summary}, url, properties)


MEMBERS_BRONZE_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c in ("dob", "effective_date", "last_updated", "_ingest_ts")
                  else T.BooleanType() if c == "is_active" else T.StringType())
    for c in mb.BRONZE_COLUMNS])


def _silver_schema(spark: SparkSession, feed: str) -> T.StructType:
    """The columns that a feed's refresh gives silver."""
    if feed in CLAIM_FEEDS:
        spec = CLAIM_FEEDS[feed]
        return spec.typed(spark.createDataFrame([], BRONZE_SCHEMAS[feed])).select(*spec.columns).schema
    if feed == MEMBERS:
        return mb.clean_members(spark.createDataFrame([], MEMBERS_BRONZE_SCHEMA)).schema
    rows = spark.createDataFrame([], BRONZE_SCHEMAS[feed])
    if feed == PROVIDERS:
        return pv.latest_providers(pv.flatten_providers(pv.parse_providers(rows))).schema
    return dg.clean_diagnosis(rows).schema


def declare_lake(spark: SparkSession, lake: Lake) -> None:
    """Create the layers and the ten typed bronze and silver objects if absent; they are empty before the first refresh."""
    schemas = {f"bronze.{feed}": schema for feed, schema in {**BRONZE_SCHEMAS, MEMBERS: MEMBERS_BRONZE_SCHEMA}.items()}
    schemas |= {f"silver.{feed}": _silver_schema(spark, feed) for feed in (PROVIDERS, DIAGNOSIS)}
    create_tables(spark, lake, schemas | {f"ops.silver_{MEMBERS}": _silver_schema(spark, MEMBERS)})
    for feed in CLAIM_FEEDS:
        if not spark.catalog.tableExists(f"ops.silver_{feed}"):
            register_buckets(spark, f"ops.silver_{feed}", lake.silver(feed), _silver_schema(spark, feed))
    _serve_silver(spark)


def _serve_silver(spark: SparkSession) -> None:
    """Silver views for ordinary readers over the tables in ``ops``: claims whole, members masked."""
    for feed, spec in CLAIM_FEEDS.items():
        spark.sql(f"CREATE OR REPLACE VIEW silver.{feed} AS SELECT {', '.join(spec.columns)} FROM ops.silver_{feed}")
    register_mask_functions(spark, "ops")
    masks = {"dob": "ops.mask_dob(dob, false) AS dob", "email": "ops.mask_email(email, false) AS email"}
    spark.sql(f"CREATE OR REPLACE VIEW silver.{MEMBERS} AS SELECT {', '.join(masks.get(c, c) for c in mb.SILVER_COLUMNS)} "
              f"FROM ops.silver_{MEMBERS}")


def serve_masked_members(spark: SparkSession, lake: Lake, view: str = "masked_members",
                         privileged: bool = False) -> DataFrame:
    """Serve the lake's silver members through the SQL masks as ``view``."""
    return gold.serve_masked_members(_silver(spark, lake, MEMBERS), view, privileged)


def register_lake(spark: SparkSession, lake: Lake) -> None:
    """Serve bronze, silver and gold to SQL users from the catalog, in later sessions too.

    Silver claims are views over partitioned tables in ``ops``, which follow
    the newest version of each bucket.  ``silver.members`` shows masked
    emails and birth dates.  Gold views read stored silver.
    """
    schemas = {**BRONZE_SCHEMAS, MEMBERS: MEMBERS_BRONZE_SCHEMA}
    for feed in schemas:
        if read_bronze(spark, lake.bronze(feed), schemas[feed]) is not None:
            register_table(spark, f"bronze.{feed}", lake.bronze(feed))
    for name, feed in ((f"silver.{PROVIDERS}", PROVIDERS), (f"silver.{DIAGNOSIS}", DIAGNOSIS), (f"ops.silver_{MEMBERS}", MEMBERS)):
        _silver(spark, lake, feed)
        register_table(spark, name, current_snapshot(spark, lake.silver(feed)))
    for feed, spec in CLAIM_FEEDS.items():
        stored = _silver(spark, lake, feed).select(*spec.columns)
        register_buckets(spark, f"ops.silver_{feed}", lake.silver(feed), stored.schema)
    _serve_silver(spark)
    for name, query in GOLD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {query}")


#: What :func:`register_lake` serves.
SERVED = [*(f"{layer}.{feed}" for layer in ("bronze", "silver")
            for feed in (CLAIMS_BATCH, CLAIMS_STREAM, MEMBERS, PROVIDERS, DIAGNOSIS)),
          *(f"gold.{name}" for name in GOLD_VIEWS)]


def served_tables(spark: SparkSession) -> DataFrame:
    """What SQL users find in the catalog: each table's or view's columns and rows."""
    return describe_tables(spark, SERVED)


def refresh_all(spark: SparkSession, lake: Lake, db: Database, as_of: dt.date | None = None,
                ingest_ts: dt.datetime | None = None, audit_ts: dt.datetime | None = None) -> DataFrame:
    """One scheduled refresh: the five feed jobs side by side, then gold.

    The feed jobs do not depend on each other and run as concurrent Spark
    jobs; gold is served from the refreshed silver tables and registered as
    ``gold_claims_with_fraud_score``.
    """
    declare_lake(spark, lake)
    jobs = [
        lambda: refresh_claims_batch(spark, lake, ingest_ts, audit_ts),
        lambda: refresh_claim_events(spark, lake, ingest_ts, audit_ts),
        lambda: refresh_members(spark, lake, db, as_of, ingest_ts, audit_ts),
        lambda: refresh_providers(spark, lake, ingest_ts, audit_ts),
        lambda: refresh_diagnosis(spark, lake, ingest_ts, audit_ts),
    ]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for future in [pool.submit(j) for j in jobs]:
            future.result()
    register_lake(spark, lake)
    serve_masked_members(spark, lake)
    scored = gold_claims_with_fraud_score(spark, lake)
    register_views({"gold_claims_with_fraud_score": scored})
    return scored


def run_on_schedule(refresh: Callable[[], object], interval_seconds: float = 60.0,
                    runs: int | None = None) -> None:
    """Run ``refresh`` every ``interval_seconds``; a run that overlaps the next
    tick delays it (the tick is queued, never run concurrently or skipped)."""
    done = 0
    next_start = time.monotonic()
    while runs is None or done < runs:
        time.sleep(max(0.0, next_start - time.monotonic()))
        refresh()
        done += 1
        next_start += interval_seconds
