"""Landed files reach bronze exactly once; claim batches upsert idempotently."""

import datetime as dt
import os

import pytest

from claimslake import jobs
from claimslake.plans import claims_batch as cb
from claimslake.sources.tables import Lake, read_batches, read_snapshot

HEADER = ",".join(cb.SOURCE_FIELDS)


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _row(claim_id, amount="10.00", status="PAID", ts="2025-01-01 00:00:00", notes=""):
    return f'{claim_id},M1,P1,2025-01-02,2025-01-01,{amount},{status},A10;B20,99201,PRO,WEB,{notes},{ts}'


def test_drain_once_then_new_file(spark, scratch):
    lake = Lake(scratch)
    land = lake.landing(jobs.CLAIMS_BATCH)
    _write(f"{land}/f1.csv", [HEADER, _row("C1", notes='"says ""hi"", ok"'), _row("C2", status=" paid", notes='""')])
    jobs.claims_csv_to_bronze(spark, lake, dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc))
    jobs.claims_csv_to_bronze(spark, lake)
    bronze = spark.read.parquet(lake.bronze(jobs.CLAIMS_BATCH))
    assert bronze.count() == 2
    rows = {r["claim_id"]: r for r in bronze.collect()}
    assert rows["C1"]["notes"] == 'says "hi", ok' and rows["C2"]["notes"] == ""
    assert rows["C2"]["status"] == " paid"
    assert rows["C1"]["_source_file"] == "landing/claims/batch/f1.csv"
    assert rows["C1"]["_ingest_ts"] == dt.datetime(2025, 1, 5)
    _write(f"{land}/f2.csv", [HEADER, _row("C3")])
    jobs.claims_csv_to_bronze(spark, lake)
    assert spark.read.parquet(lake.bronze(jobs.CLAIMS_BATCH)).count() == 3


def test_one_drain_records_when_each_file_landed(spark, scratch):
    lake = Lake(scratch)
    land = lake.landing(jobs.CLAIMS_BATCH)
    for name in ("f1", "f +2%", "f3"):
        _write(f"{land}/{name}.csv", [HEADER, _row(name)])
    times = {"f1": dt.datetime(2025, 1, 5, 1, 2, 3, 456789), "f +2%": dt.datetime(2025, 1, 6)}
    arrivals = spark.createDataFrame([(f"landing/claims/batch/{name}.csv", ts) for name, ts in times.items()],
                                     "_source_file string, _ingest_ts timestamp")
    jobs.claims_csv_to_bronze(spark, lake, dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc), arrivals)
    rows = {r["claim_id"]: r["_ingest_ts"] for r in spark.read.parquet(lake.bronze(jobs.CLAIMS_BATCH)).collect()}
    assert rows == {**times, "f3": dt.datetime(2025, 2, 1)}


def test_malformed_row_and_reordered_header_fail(spark, scratch):
    lake = Lake(scratch)
    land = lake.landing(jobs.CLAIMS_BATCH)
    _write(f"{land}/bad.csv", [HEADER, _row("C1") + ",extra"])
    with pytest.raises(Exception):
        jobs.claims_csv_to_bronze(spark, lake)
    lake2 = Lake(f"{scratch}/second")
    fields = list(cb.SOURCE_FIELDS)
    fields[0], fields[1] = fields[1], fields[0]
    _write(f"{lake2.landing(jobs.CLAIMS_BATCH)}/swap.csv", [",".join(fields), _row("C1")])
    with pytest.raises(Exception):
        jobs.claims_csv_to_bronze(spark, lake2)


def test_lenient_diagnosis_csv_keeps_rows(spark, scratch):
    lake = Lake(scratch)
    _write(f"{lake.landing(jobs.DIAGNOSIS)}/codes.csv", ["Code,Description", "A10,Acute", "B20,Burn,extra", "C30"])
    jobs.diagnosis_csv_to_bronze(spark, lake)
    rows = sorted(tuple(r) for r in spark.read.parquet(lake.bronze(jobs.DIAGNOSIS)).select("code", "description").collect())
    assert rows == [("A10", "Acute"), ("B20", "Burn"), ("C30", None)]


def test_claim_batches_quarantine_once_and_keep_newest(spark, scratch):
    lake = Lake(scratch)
    land = lake.landing(jobs.CLAIMS_BATCH)
    audit = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    _write(f"{land}/f1.csv", [HEADER, _row("C1", ts="2025-01-02 00:00:00"), _row("C2", amount="n/a")])
    jobs.refresh_claims_batch(spark, lake, audit_ts=audit)
    # a newer invalid version and an older valid one arrive late
    _write(f"{land}/f2.csv", [HEADER, _row("C1", amount="-5.00", ts="2025-02-01 00:00:00"),
                              _row("C1", amount="7.00", ts="2025-01-01 00:00:00")])
    jobs.refresh_claims_batch(spark, lake, audit_ts=audit)
    jobs.refresh_claims_batch(spark, lake, audit_ts=audit)
    silver = {r["claim_id"]: r for r in read_snapshot(spark, lake.silver(jobs.CLAIMS_BATCH)).collect()}
    assert list(silver) == ["C1"] and str(silver["C1"]["amount"]) == "10.00"
    q = read_batches(spark, lake.quarantine(jobs.CLAIMS_BATCH))
    assert q.count() == 2
    assert sorted(r["errors"][0] for r in q.collect()) == ["INVALID_AMOUNT", "INVALID_AMOUNT"]


def test_events_refuse_null_keys_in_silver(spark, scratch):
    from claimslake.operators.rules import require_not_null
    df = spark.createDataFrame([("C1", None, "P1")], "claim_id string, member_id string, provider_id string")
    with pytest.raises(Exception, match="NULL member_id"):
        require_not_null(df, ["claim_id", "member_id"], "silver claims_stream").write.parquet(f"{scratch}/x")


def test_quoted_line_breaks_and_absent_fields(spark, scratch):
    lake = Lake(scratch)
    _write(f"{lake.landing(jobs.CLAIMS_BATCH)}/f1.csv", [HEADER, _row("C1", notes='"first\nsecond"'), _row("C2")])
    jobs.claims_csv_to_bronze(spark, lake)
    notes = {r["claim_id"]: r["notes"] for r in spark.read.parquet(lake.bronze(jobs.CLAIMS_BATCH)).collect()}
    assert notes == {"C1": "first\nsecond", "C2": None}


def test_batch_of_rejects_leaves_silver_alone(spark, scratch):
    lake = Lake(scratch)
    land = lake.landing(jobs.CLAIMS_BATCH)
    _write(f"{land}/f1.csv", [HEADER, *[_row(f"C{i}") for i in range(60)]])
    assert jobs.refresh_claims_batch(spark, lake).count() == 60
    _write(f"{land}/f2.csv", [HEADER, _row("C1", amount="-5.00")])
    assert jobs.refresh_claims_batch(spark, lake).count() == 60
    _write(f"{land}/f3.csv", [HEADER])
    assert jobs.refresh_claims_batch(spark, lake).count() == 60


def test_refresh_before_any_file_has_landed(spark, scratch):
    lake = Lake(scratch)
    assert jobs.refresh_providers(spark, lake).count() == 0
    assert jobs.refresh_diagnosis(spark, lake).count() == 0


def test_extra_diagnosis_column_is_discarded(spark, scratch):
    lake = Lake(scratch)
    _write(f"{lake.landing(jobs.DIAGNOSIS)}/f1.csv", ["Code,Description,Chapter", "A12,Some disease,1"])
    row = jobs.refresh_diagnosis(spark, lake).first()
    assert (row["code"], row["description"]) == ("A12", "Some disease")
