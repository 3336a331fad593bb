"""Physical plans: no Python evaluation, no Cartesian products, pruned scans."""

import pytest

from claimslake import views
from tests.test_views_oracle import CASES

NAMES = sorted(CASES) + ["distinct_members_per_provider_approx", "provider_amount_quantiles_approx",
                         "distinct_diagnosis_codes"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(views, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = views.amount_by_month(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ClaimID:string,MemberID:string" in plan
    assert "Notes" in plan  # silver keeps notes for its tie-break, so it is read
    summary = _plan(views.provider_monthly_summary(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in summary


@pytest.mark.parametrize("name,needle", [("silver_claims_batch", "RLIKE(ClaimDate"),
                                         ("silver_claim_events", "from_json("),
                                         ("silver_members", "RLIKE(DOB")])
def test_typing_is_not_repeated_in_filters(spark, data_dir, name, needle):
    plan = _plan(getattr(views, name)(spark, f"{data_dir}/sf0.001"))
    assert needle in plan
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not [line for line in filters if needle in line], plan


def test_key_report_and_key_filters_read_little(spark, data_dir):
    keys = _plan(views.required_key_violations(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<ClaimID:string>" in keys and "ReadSchema: struct<MemberID:string>" in keys
    one = _plan(views.normalize_claims_batch(spark, f"{data_dir}/sf0.001").where("claim_id = 'C1'").select("claim_id", "amount"))
    assert "EqualTo(ClaimID,C1)" in one and "Notes" not in one
