"""The history of silver claims on versions made up for the test."""

import datetime as dt

import pytest

from claimslake import jobs
from claimslake.plans.reviews import member_snapshot_changes
from claimslake.sources.tables import Lake, append_table, read_snapshot

UTC = dt.timezone.utc


def _land(spark, lake, *rows):
    """Append (claim, version, amount, status, day of landing in 2025-03) to bronze; each day is a file."""
    fields = [(c, "M1", "P1", "2025-01-01", None, a, s, "A10", "1", None, None, None, v, f"f{d}", dt.datetime(2025, 3, d, tzinfo=UTC))
              for c, v, a, s, d in rows]
    append_table(spark.createDataFrame(fields, jobs.BRONZE_SCHEMAS[jobs.CLAIMS_BATCH]).coalesce(1), lake.bronze(jobs.CLAIMS_BATCH))


def _apply(spark, lake):
    for feed in jobs.CLAIM_FEEDS:
        jobs.apply_new_claims(spark, lake, feed, keep_history=True)


def _silver(spark, lake):
    return {r["claim_id"]: (str(r["amount"]), r["status"]) for r in read_snapshot(spark, lake.silver(jobs.CLAIMS_BATCH)).collect()}


FIRST = [("a", "2025-01-02 00:00:00", "10", "PAID", 1), ("a", "2025-01-05 00:00:00", "6000", "PAID", 2),
         ("a", "2025-01-03 00:00:00", "7", "PAID", 3), ("b", None, "1", "PAID", 1), ("b", None, "2", "REJECTED", 2),
         ("b", "2025-01-01 00:00:00", "3", "PAID", 3), ("b", None, "4", "PAID", 4), ("c", "2025-01-01 00:00:00", "-1", "PAID", 1)]
LATER = [("a", "2025-01-05 00:00:00", "8", "PAID", 10), ("a", "2025-01-09 00:00:00", "9000", "PAID", 11), ("d", "2025-01-01 00:00:00", "1", "REJECTED", 10)]


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(scratch)
    _land(spark, lake, *FIRST)
    _apply(spark, lake)
    return lake


def test_trail_alerts_and_restore(spark, lake):
    alerts = lambda: sorted((r["claim_id"], r["source_file"], str(r["fraud_score"])) for r in jobs.raise_fraud_alerts(spark, lake).collect())
    assert _silver(spark, lake) == {"a": ("6000.00", "PAID"), "b": ("3.00", "PAID")}
    assert alerts() == [("a", "f2", "0.9"), ("b", "f2", "0.1")]
    before = jobs.claim_history(spark, lake, jobs.CLAIMS_BATCH).count()

    _land(spark, lake, *LATER)
    _apply(spark, lake)
    _apply(spark, lake)  # nothing new: nothing is added
    assert alerts() == alerts() == [("a", "f2", "0.9"), ("b", "f2", "0.1"), ("d", "f10", "0.1")]
    assert jobs.claim_history(spark, lake, jobs.CLAIMS_BATCH).count() == before + 2
    trail = {(r["claim_id"], r["version_no"]): r for r in jobs.claim_audit_trail(spark, lake).collect()}
    assert {k: (r["source_file"], r["changed_columns"]) for k, r in trail.items()} == {
        ("a", 0): ("f1", []), ("a", 1): ("f2", ["amount", "ingest_timestamp"]), ("a", 2): ("f11", ["amount", "ingest_timestamp"]),
        ("b", 0): ("f1", []), ("b", 1): ("f2", ["amount", "status"]), ("b", 2): ("f3", ["amount", "status", "ingest_timestamp"]),
        ("d", 0): ("f10", [])}
    assert trail["a", 0]["valid_to"] == trail["a", 1]["valid_from"] and trail["a", 2]["valid_to"] is None

    newest = _silver(spark, lake)
    jobs.restore_silver_claims(spark, lake, dt.datetime(2025, 3, 2, tzinfo=UTC))
    assert _silver(spark, lake) == {"a": ("6000.00", "PAID"), "b": ("2.00", "REJECTED")}
    jobs.reapply_claims(spark, lake, dt.datetime(2025, 3, 2, tzinfo=UTC))
    assert _silver(spark, lake) == newest
    jobs.restore_silver_claims(spark, lake, dt.datetime(2025, 2, 1, tzinfo=UTC))
    assert _silver(spark, lake) == {}
    jobs.reapply_claims(spark, lake, dt.datetime(2025, 2, 1, tzinfo=UTC))
    assert _silver(spark, lake) == newest


def test_member_changes_skip_gaps_and_compare_before_masking(spark):
    at = [dt.datetime(2025, month, 1, tzinfo=UTC) for month in range(1, 5)]
    old = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("M1", "GOLD", "ann@example.org", True, old, at[0]), ("M1", "GOLD", "amy@example.org", True, old, at[1]),
            ("M1", "BASE", "amy@example.org", None, old, at[3]), (None, "X", None, None, None, at[0]), (None, "Y", None, None, None, at[1]),
            ("M2", "GOLD", None, True, None, at[0]), ("M2", "BASE", None, True, old, at[0]), ("M2", "BASE", None, True, old, at[2])]
    changes = member_snapshot_changes(spark.createDataFrame(
        rows, "member_id string, plan_type string, email string, is_active boolean, last_updated timestamp, _ingest_ts timestamp"))
    got = sorted((r["member_id"], r["snapshot_at"].astimezone(UTC).month, r["field"], r["old_value"], r["new_value"]) for r in changes.collect())
    assert got == [("M1", 2, "email", "a*****@example.org", "a*****@example.org"), ("M1", 4, "is_active", "true", None), ("M1", 4, "plan_type", "GOLD", "BASE")]
