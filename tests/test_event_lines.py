"""Claim event lines, well-formed and broken ones, made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from claimslake.plans.claim_events import parse_claim_events

LINES = [
    ('{"ClaimID":"a","Amount":12.345}', "a", "12.35"),
    ('{"ClaimID":"a","Amount":1.5E7}', "a", "15000000.00"),
    ('{"ClaimID":"a","Amount":-0.005}', "a", "-0.01"),
    ('{"ClaimID":"a","Amount":9999999999999999.99}', "a", "9999999999999999.99"),
    ('{"ClaimID":"a","Amount":"1,250.00"}', "a", None),
    ('{"ClaimID":"a","Amount":"12"}', "a", None),
    ('{"ClaimID":"a","Amount":true}', "a", None),
    ('{"ClaimID":"a","Amount":null}', "a", None),
    ('{"ClaimID":"a","Amount":1}]', None, None),
    ('{"ClaimID":"a","Amount":1}] junk', None, None),
    ('{"ClaimID":"a","Amount":1} {"ClaimID":"b"}', None, None),
    ('{"ClaimID":"a","Amount":1},{"ClaimID":"b"}', None, None),
    ('[{"ClaimID":"a","Amount":1}]', None, None),
    ('{"ClaimID":"a","Amount":1', None, None),
    ("not json", None, None),
    ("", None, None),
]


def test_only_one_complete_object_and_numbers_count(spark):
    lines = spark.createDataFrame([(line,) for line, _, _ in LINES], "raw_json string")
    rows = parse_claim_events(lines.select("raw_json", F.lit("f").alias("_source_file"), F.current_timestamp().alias("_ingest_ts")))
    got = [(r["claim_id"], r["amount"]) for r in rows.collect()]
    assert got == [(claim, None if amount is None else Decimal(amount)) for _, claim, amount in LINES]
