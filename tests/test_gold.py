"""Gold views on small hand-built silver tables."""

import datetime as dt
from decimal import Decimal

from claimslake.plans import gold, providers as pv
from claimslake.operators.rules import split_valid

BATCH = ("claim_id string, member_id string, provider_id string, claim_date date, service_date date, "
         "amount decimal(18,2), status string, icd10_codes array<string>, cpt_codes array<string>")
EVENTS = ("claim_id string, member_id string, provider_id string, claim_date date, "
          "amount decimal(18,2), status string, icd10_codes array<string>, cpt_codes array<string>")
D = dt.date(2025, 2, 10)


def _tables(spark):
    batch = spark.createDataFrame([
        ("C1", "M1", "P1", D, D, Decimal("100.00"), "APPROVED", ["A10", "X99"], ["1"]),
        ("C2", "m1", "P9", D, D, Decimal("6000.00"), "APPROVED", ["A10", "A10"], ["1"]),
        ("C3", "M1", "P1", D, D, Decimal("50.00"), "APPROVED", ["B20"], ["1"]),
        ("C4", "M1", "P1", D, D, Decimal("1.00"), "APPROVED", ["B20"], ["1"]),
    ], BATCH)
    events = spark.createDataFrame([
        ("C1", "M1", "P1", D, Decimal("120.00"), "REJECTED", ["b20", ""], ["1"]),
    ], EVENTS)
    members = spark.createDataFrame([("M1", "Ann", "R1", "GOLD")], "member_id string, name string, region string, plan_type string")
    providers = spark.createDataFrame([("P1", "Clinic", "CARDIOLOGY")], "provider_id string, name string, specialty string")
    diagnosis = spark.createDataFrame([("A10", "Acute strain"), ("B20", "Burn")], "code string, description string")
    return batch, events, members, providers, diagnosis


def test_shared_claim_gives_two_rows_with_merged_text(spark):
    batch, events, members, providers, diagnosis = _tables(spark)
    u = gold.unify_claims(batch, events)
    rows = gold.claims_enriched(u, members, providers, diagnosis).filter("claim_id = 'C1'").collect()
    assert len(rows) == 2
    text = "A10: Acute strain\nX99: \nb20: \n: "
    assert {r["icd10_code_descriptions"] for r in rows} == {text}
    assert {r["amount"] for r in rows} == {Decimal("100.00"), Decimal("120.00")}


def test_unknown_member_and_provider_keep_the_claim(spark):
    batch, events, members, providers, diagnosis = _tables(spark)
    r = gold.claims_enriched(gold.unify_claims(batch, events), members, providers, diagnosis) \
        .filter("claim_id = 'C2'").first()
    assert r["member_id"] is None and r["provider_id"] is None and r["plan_type"] is None
    assert r["icd10_code_descriptions"] == "A10: Acute strain\nA10: Acute strain"


def test_summary_pivot_weighted_and_not(spark):
    batch, events, members, providers, diagnosis = _tables(spark)
    u = gold.unify_claims(batch, events)
    summary = gold.provider_monthly_summary(u, providers)
    p1 = {r["status"]: r for r in summary.filter("provider_id = 'P1'").collect()}
    assert p1["APPROVED"]["claim_count"] == 3
    assert p1["APPROVED"]["avg_amount"] == Decimal("50.333333")
    assert summary.filter("provider_id IS NULL").first()["claim_count"] == 1
    plain = gold.provider_status_pivot(summary).filter("provider_id = 'P1'").first()
    weighted = gold.provider_status_pivot(summary, weighted=True).filter("provider_id = 'P1'").first()
    assert (plain["approved_count"], plain["rejected_count"], plain["submitted_count"]) == (1, 1, 0)
    assert (weighted["approved_count"], weighted["rejected_count"], weighted["submitted_count"]) == (3, 1, 0)
    assert plain["total_amount"] == Decimal("271.00")
    enriched = gold.claims_enriched(u, members, providers, diagnosis)
    from collections import Counter
    assert Counter(map(tuple, gold.provider_monthly_summary(enriched).collect())) == \
        Counter(map(tuple, summary.collect()))


def test_exact_mean_rounds_half_up(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(Decimal("0.01"), 8), (Decimal("2.00"), 3), (Decimal("0.05"), 3)],
                               "t decimal(28,2), n bigint")
    got = [r[0] for r in df.select(gold.exact_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.001250"), Decimal("0.666667"), Decimal("0.016667")]


def test_provider_with_two_specialties_and_three_locations(spark):
    loc = [("1 Main", "X", "S1"), ("2 Main", None, "S1"), ("3 Main", "Z", "S2")]
    docs = spark.createDataFrame(
        [("P1", "N", ["CARD", "PED"], loc, True, "123456789", "2025-01-01", "f", dt.datetime(2025, 1, 1)),
         ("P2", "M", [], None, True, "123456789", "2025-01-01", "f", dt.datetime(2025, 1, 1))],
        "ProviderID string, Name string, Specialties array<string>, "
        "Locations array<struct<Address:string,City:string,State:string>>, IsActive boolean, TIN string, "
        "LastVerified string, _source_file string, _ingest_ts timestamp")
    flat = pv.flatten_providers(pv.type_providers(docs))
    assert flat.filter("provider_id = 'P1'").count() == 6
    p2 = flat.filter("provider_id = 'P2'").collect()
    assert len(p2) == 1 and p2[0]["specialty_pos"] is None and p2[0]["location_pos"] is None
    valid, rejected = split_valid(pv.validate_providers(flat))
    silver = pv.latest_providers(valid).collect()
    assert [(r["provider_id"], r["specialty"], r["address"]) for r in silver] == [("P1", "CARD", "1 Main")]
    assert rejected.filter("provider_id = 'P2'").count() == 1


def test_masked_members_view(spark):
    m = spark.createDataFrame([("M1", "ann@example.org", dt.date(1984, 7, 19))], "member_id string, email string, dob date")
    r = gold.masked_members(m).first()
    assert (r["email"], r["dob"]) == ("a*****@example.org", dt.date(1984, 1, 1))
    assert gold.masked_members(m, privileged=True).first()["email"] == "ann@example.org"


def test_masked_view_agrees_with_column_masks(spark):
    m = spark.createDataFrame(
        [("M1", "N", dt.date(1984, 7, 19), "F", "R", "P", dt.date(2020, 1, 1), "ann@example.org", True,
          dt.datetime(2025, 1, 1), dt.datetime(2025, 9, 1)),
         ("M2", "N", None, "M", "R", "P", dt.date(2020, 1, 1), "ann", None, None, dt.datetime(2025, 9, 1))],
        "member_id string, name string, dob date, gender string, region string, plan_type string, "
        "effective_date date, email string, is_active boolean, last_updated timestamp, _ingest_ts timestamp")
    view = gold.serve_masked_members(m, "masked_members_test")
    assert sorted(view.collect()) == sorted(gold.masked_members(m).select(*view.columns).collect())
    assert spark.sql("SELECT email FROM masked_members_test WHERE member_id = 'M2'").first()[0] == "a*****"


def test_attach_descriptions_equals_the_single_pass(spark):
    from collections import Counter
    batch, events, members, providers, diagnosis = _tables(spark)
    u = gold.unify_claims(batch, events)
    described = gold.describe_codes(gold.lookup_diagnosis(u, diagnosis))
    joined = gold.attach_descriptions(u, described).select("feed", "claim_id", "icd10_code_descriptions")
    single = gold.claims_enriched(u, members, providers, diagnosis).select("claim_id", "icd10_code_descriptions")
    assert Counter(tuple(r)[1:] for r in joined.collect()) == Counter(tuple(r) for r in single.collect())
