"""Approximate reports stay within their stated bounds of the exact answer."""

from collections import defaultdict

from claimslake import views


def test_quantiles_are_amounts_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["provider_id"]: r for r in views.provider_amount_quantiles_approx(spark, folder).collect()}
    amounts = defaultdict(list)
    for r in views.claims_enriched(spark, folder).filter("provider_id IS NOT NULL") \
            .select("provider_id", "amount").collect():
        amounts[r["provider_id"]].append(r["amount"])
    assert set(got) == set(amounts)
    for pid, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[pid]["claim_count"] == n
        for q, col in ((0.5, "p50_amount"), (0.95, "p95_amount")):
            v = got[pid][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (pid, col)
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (pid, col, v)


def test_distinct_member_estimates(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {(r["provider_id"], r["month_start"]): r for r in
           views.distinct_members_per_provider_approx(spark, folder).collect()}
    exact_members, counts = defaultdict(set), defaultdict(int)
    for r in views.claims_enriched(spark, folder).selectExpr(
            "provider_id", "make_timestamp(year(claim_date), month(claim_date), 1, 0, 0, 0, 'UTC') AS m",
            "member_id").collect():
        key = (r["provider_id"], r["m"])
        counts[key] += 1
        if r["member_id"] is not None:
            exact_members[key].add(r["member_id"])
    assert set(est) == set(counts)
    close = 0
    for key, n in counts.items():
        exact = len(exact_members[key])
        e = est[key]["members_estimate"]
        assert est[key]["claim_count"] == n
        if exact == 0:
            assert e == 0
            close += 1
            continue
        assert abs(e - exact) <= 0.15 * exact
        close += abs(e - exact) <= 0.05 * exact
    assert close >= 0.95 * len(counts)


def test_distinct_diagnosis_codes_one_valid_row_per_code(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = views.distinct_diagnosis_codes(spark, folder).collect()
    codes = [r["code"] for r in got]
    assert len(codes) == len(set(codes))
    valid = {(r["code"], r["description"]) for r in
             views.validate_diagnosis(spark, folder).filter("size(errors) = 0").collect()}
    assert {(r["code"], r["description"]) for r in got} <= valid
    assert set(codes) == {c for c, _ in valid}
