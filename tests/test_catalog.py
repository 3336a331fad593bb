"""SQL users find current silver and gold in the catalog, members masked."""

import datetime as dt
import uuid
from collections import Counter

from claimslake import jobs
from claimslake.plans import gold
from claimslake.plans.members import SOURCE_FIELDS
from claimslake.sources.tables import Lake, read_snapshot
from tests.test_streams import HEADER, _row, _write


def test_catalog_serves_stored_tables_and_follows_them(spark, scratch):
    lake = Lake(scratch)
    claims = lake.landing(jobs.CLAIMS_BATCH)
    _write(f"{claims}/f1.csv", [HEADER, *[_row(f"C{i}", amount=f"{i * 700}.05", status="REJECTED") for i in range(40)]])
    _write(f"{lake.landing(jobs.DIAGNOSIS)}/d1.csv", ["Code,Description", "A10,Some disease"])
    # a made-up event, provider and member for the test
    _write(f"{lake.landing(jobs.CLAIMS_STREAM)}/e1.json", [
        '{"ClaimID":"C1","MemberID":"M1","ProviderID":"P9","ClaimDate":"2025-01-03","Amount":5.5,"Status":"PAID",'
        '"ICD10Codes":"","CPTCodes":"1","EventTimestamp":"2025-01-03 00:00:00.000000"}'])
    _write(f"{lake.landing(jobs.PROVIDERS)}/p1.json", [
        '{"ProviderID":"P1","Name":"Clinic","Specialties":["X"],"Locations":[{"Address":"1 Way","City":"A","State":"B"}],'
        '"IsActive":true,"TIN":"123456789","LastVerified":"2025-01-01"}'])
    member = ("M1", "Ann", "1980-05-06", "F", "R1", "GOLD", "2020-01-01", "ann@example.org", 1, "2025-01-01 00:00:00")
    db = jobs.Database(f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", "MEMBERS",
                       {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, 'CAST("MemberID" AS VARCHAR(255))')
    jobs.members_to_database(spark.createDataFrame([member], jobs.MEMBER_FILE_SCHEMA).select(*SOURCE_FIELDS), db)

    jobs.declare_lake(spark, lake)
    declared = {name: spark.table(name).dtypes for name in jobs.SERVED[:10]}
    scored = jobs.refresh_all(spark, lake, db, dt.date(2025, 9, 1))
    assert scored.count() == 41
    rows = lambda df: Counter(map(tuple, df.collect()))
    assert spark.table("gold.claims_with_fraud_score").dtypes == scored.dtypes
    assert rows(spark.table("gold.claims_with_fraud_score")) == rows(scored)
    silver = [read_snapshot(spark, lake.silver(f)) for f in (jobs.CLAIMS_BATCH, jobs.CLAIMS_STREAM, jobs.PROVIDERS)]
    summary = gold.provider_monthly_summary(gold.unify_claims(*silver[:2]), silver[2])
    assert spark.table("gold.provider_monthly_summary").dtypes == summary.dtypes
    assert rows(spark.table("gold.provider_monthly_summary")) == rows(summary)
    seen = spark.table("silver.members").first()
    assert (seen["email"], seen["dob"]) == ("a*****@example.org", dt.date(1980, 1, 1))

    _write(f"{claims}/f2.csv", [HEADER, _row("C1", amount="1.00", ts="2025-02-01 00:00:00"), _row("C99")])
    jobs.refresh_all(spark, lake, db, dt.date(2025, 9, 1))
    later = spark.newSession()
    assert later.table("silver.claims_batch").count() == 41
    assert str(later.table("silver.claims_batch").where("claim_id = 'C1'").first()["amount"]) == "1.00"
    assert later.table("gold.claims_enriched").count() == 42
    listed = {(r["schema_name"], r["object_name"]): r for r in jobs.served_tables(spark).collect()}
    assert len(listed) == 13 and listed["silver", "claims_batch"]["row_count"] == 41
    assert "amount decimal(18,2)" in listed["silver", "claims_batch"]["column_types"]
    assert {name: spark.table(name).dtypes for name in jobs.SERVED[:10]} == declared

    # another, smaller lake takes over: nothing of the first one stays visible
    small = Lake(f"{scratch}/small")
    _write(f"{small.landing(jobs.CLAIMS_BATCH)}/f1.csv", [HEADER, _row("C7")])
    jobs.refresh_all(spark, small, db, dt.date(2025, 9, 1))
    assert [r["claim_id"] for r in spark.table("silver.claims_batch").collect()] == ["C7"]
    assert spark.table("silver.claims_stream").count() == 0
