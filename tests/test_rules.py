"""Every rule passes, fails and handles NULL as specified."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimslake.operators.rules import Rule, apply_rules, require_not_null, split_valid
from claimslake.plans import claim_events as ce
from claimslake.plans import claims_batch as cb
from claimslake.plans import diagnosis as dg
from claimslake.plans import members as mb
from claimslake.plans import providers as pv

CLAIM_COLS = ("claim_id string, member_id string, provider_id string, claim_date date, service_date date, "
              "amount decimal(18,2), status string, icd10_codes array<string>, cpt_codes array<string>")


def _claim(**over):
    row = dict(claim_id="C1", member_id="M1", provider_id="P1", claim_date=dt.date(2025, 1, 2),
               service_date=dt.date(2025, 1, 1), amount=Decimal("10.00"), status="PAID",
               icd10_codes=["A10"], cpt_codes=["99201"])
    row.update(over)
    return tuple(row.values())


def _errors(spark, rows, schema, validate):
    df = spark.createDataFrame(rows, schema)
    return [r["errors"] for r in validate(df).collect()]


def test_claim_rules_pass_fail_and_null(spark):
    rows = [
        _claim(),
        _claim(amount=Decimal("0.00"), service_date=dt.date(2025, 1, 2)),   # edge values are valid
        _claim(amount=Decimal("-1.00")),
        _claim(amount=None),
        _claim(service_date=dt.date(2025, 1, 3)),
        _claim(service_date=None),
        _claim(claim_date=None),
        _claim(status=" PAID"),
        _claim(status="VOID"),
        _claim(status=None),
        _claim(member_id=None, provider_id=None, icd10_codes=None, cpt_codes=None, claim_id=None),
        _claim(member_id="", icd10_codes=[""]),
    ]
    got = _errors(spark, rows, CLAIM_COLS, cb.validate_claims_batch)
    assert got == [
        [], [], ["INVALID_AMOUNT"], ["INVALID_AMOUNT"], ["SERVICE_AFTER_CLAIM_DATE"], [], [],
        ["INVALID_STATUS"], ["INVALID_STATUS"], [],
        ["MISSING_MEMBERID", "MISSING_PROVIDERID", "MISSING_ICD10_CODES", "MISSING_CPT_CODES", "MISSING_CLAIMID"],
        [],
    ]


def test_malformed_event_line_fails_all_but_status(spark):
    # made-up event lines for the test, one of them cut off mid-object
    lines = ['{"ClaimID":"C1","MemberID":"M1","ProviderID":"P1","ClaimDate":"2025-01-01","Amount":12.5,'
             '"Status":"paid","ICD10Codes":"a10;B20","CPTCodes":"","EventTimestamp":"2025-01-02T03:04:05.123456Z"}',
             '{"ClaimID":"C2","MemberID":"M1","Amount":3.0',
             'not json',
             '{"claimId":"C3","MemberID":"M1","ProviderID":"P1","Amount":1,"Status":"PAID",'
             '"ICD10Codes":"A10","CPTCodes":"1","Channel":"web"}']
    bronze = spark.createDataFrame([(line, "f.json", dt.datetime(2025, 1, 1)) for line in lines],
                                   "raw_json string, _source_file string, _ingest_ts timestamp")
    out = ce.validate_claim_events(ce.parse_claim_events(bronze)).collect()
    first = out[0]
    assert first["amount"] == Decimal("12.50") and first["status"] == "PAID"
    assert first["icd10_codes"] == ["a10", "B20"] and first["cpt_codes"] == [""]
    assert first["event_timestamp"] == dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert first["errors"] == []
    every = ["INVALID_AMOUNT", "MISSING_MEMBERID", "MISSING_PROVIDERID", "MISSING_ICD10_CODES",
             "MISSING_CPT_CODES", "MISSING_CLAIMID"]
    assert out[1]["errors"] == every and out[1]["claim_id"] is None
    assert out[2]["errors"] == every
    assert out[3]["claim_id"] is None and out[3]["errors"] == ["MISSING_CLAIMID"]


def test_member_rules(spark):
    as_of = dt.date(2025, 9, 1)
    schema = ("member_id string, dob date, email string, effective_date date, gender string")
    rows = [
        ("M1", dt.date(1905, 9, 1), "a@b.org", dt.date(2025, 9, 1), "M"),   # exactly 120 years
        ("M2", dt.date(1905, 8, 31), None, dt.date(2020, 1, 1), "F"),
        ("M3", dt.date(1899, 12, 31), "bad@host", dt.date(2030, 1, 1), "X"),
        (None, None, "no-at", None, None),
        ("M5", dt.date(2025, 9, 2), "User1@Example.org", dt.date(2020, 1, 1), "U"),
    ]
    got = _errors(spark, rows, schema, lambda df: mb.validate_members(df, as_of))
    assert got == [
        [], ["INVALID_DOB"], ["INVALID_DOB", "INVALID_EMAIL", "INVALID_EFFECTIVE_DATE", "INVALID_GENDER"],
        ["MISSING_MEMBERID", "INVALID_DOB", "INVALID_EMAIL", "INVALID_EFFECTIVE_DATE", "INVALID_GENDER"],
        ["INVALID_DOB"],
    ]


def test_provider_rules(spark):
    schema = "provider_id string, name string, tin string, specialty string, address string, city string, state string"
    rows = [
        ("P1", "N", "123456789", "S", "A", "C", "ST"),
        ("P2", "N", None, "S", "", "", ""),
        ("P3", "N", "12-3456789", None, "A", None, "ST"),
        (None, None, "12345678", "S", "A", "C", "ST"),
    ]
    got = _errors(spark, rows, schema, pv.validate_providers)
    assert got == [[], [], ["INVALID_TIN", "MISSING_SPECIALTY", "INCOMPLETE_LOCATION"],
                   ["MISSING_PROVIDERID", "MISSING_NAME", "INVALID_TIN"]]


def test_diagnosis_rules(spark):
    raw = spark.createDataFrame(
        [(c, d, "f.csv", dt.datetime(2025, 1, 1)) for c, d in [
            ("A00", "x"), (" a15.0 ", "y"), ("S72.001A", "z"), ("U07.1", "u"), ("A1", "w"), ("B15.", "v"),
            ("C12.34567", "t"), (None, "s"), ("A10", " "), ("A11", None)]],
        "Code string, Description string, source_file string, landed_at timestamp")
    got = [r["errors"] for r in dg.validate_diagnosis(dg.normalize_diagnosis(raw)).collect()]
    bad = ["INVALID_CODE_PATTERN"]
    assert got == [[], [], [], bad, bad, bad, bad, bad, ["MISSING_DESCRIPTION"], ["MISSING_DESCRIPTION"]]


def test_split_valid_partitions_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    checked = apply_rules(df, [Rule("NULL_X", F.col("x").isNotNull()), Rule("BIG", F.col("x") < 3, False)])
    valid, rejected = split_valid(checked)
    assert valid.count() + rejected.count() == df.count()
    assert valid.columns == ["x"]
    assert sorted(r["errors"] for r in rejected.collect()) == [["BIG"], ["NULL_X"]]


def test_require_not_null_fails_write(spark, scratch):
    import pytest
    df = spark.createDataFrame([("a",), (None,)], "k string")
    with pytest.raises(Exception, match="NULL k"):
        require_not_null(df, ["k"], "t").write.parquet(f"{scratch}/t")
