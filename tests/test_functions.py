"""Parsing, masks and fraud scoring, including awkward input."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimslake.functions import (
     month_start, parse_amount, parse_iso_date,
    parse_utc_timestamp)


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col).collect()]


def test_parse_amount(spark):
    got = _one(spark, parse_amount("v"), ["12.345", "-1.00", "n/a", "$12.00", "1,250.00", "7", "0.005", None, " 5", ".5"])
    assert got == [Decimal("12.35"), Decimal("-1.00"), None, None, None, Decimal("7.00"), Decimal("0.01"),
                   None, None, None]


def test_parse_dates_and_timestamps(spark):
    assert _one(spark, parse_iso_date("v"), ["2024-02-29", "2024-02-30", "03/15/2024", "2024-2-5", None]) == \
        [dt.date(2024, 2, 29), None, None, None, None]
    got = _one(spark, parse_utc_timestamp("v"),
               ["2025-01-01 10:00:00", "2025-01-01T10:00:00Z", "not recorded", "2025-13-01 00:00:00"])
    assert got == [dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10), None, None]
    got = _one(spark, parse_utc_timestamp("v", fraction=True), ["2025-01-01 10:00:00.123456", "2025-01-01T10:00:00.5Z"])
    assert got == [dt.datetime(2025, 1, 1, 10, 0, 0, 123456), dt.datetime(2025, 1, 1, 10, 0, 0, 500000)]


def test_month_start_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.date(2025, 3, 31),)], "d date")
        micros = df.select(F.unix_micros(month_start("d"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_patterns_refuse_a_final_line_break(spark):
    from claimslake.functions.parsing import parse_amount, parse_iso_date
    row = spark.createDataFrame([("12.00\n", "2025-01-01\n")], "a string, d string").select(parse_amount("a"), parse_iso_date("d")).first()
    assert tuple(row) == (None, None)


def test_event_lines_must_be_one_json_object(spark):
    from claimslake.plans.claim_events import parse_claim_events
    good = '{"ClaimID": "C1", "Amount": 12345678901234.565}'
    lines = [good, good + " trailing", good + good, good + "," + good, "{'ClaimID': 'C1'}", "[]", "", None]
    raw = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, raw_json string") \
        .selectExpr("raw_json", "string(i) AS _source_file", "timestamp '2025-01-01' AS _ingest_ts")
    got = {int(r["_source_file"]): (r["claim_id"], r["amount"]) for r in parse_claim_events(raw).collect()}
    assert got == {0: ("C1", Decimal("12345678901234.57")), **{i: (None, None) for i in range(1, len(lines))}}
