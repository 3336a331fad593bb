"""Invariants over the feed tables: unique silver keys, whole row accounting."""

import os

import pytest

from claimslake import views

FEEDS = [("claims_batch", "silver_claims_batch", "validate_claims_batch", "claims_batch_quarantine", "claim_id"),
         ("claim_events", "silver_claim_events", "validate_claim_events", "claim_events_quarantine", "claim_id"),
         ("members", "silver_members", "validate_members", "members_quarantine", "member_id"),
         ("providers", "silver_providers", "validate_providers", "providers_quarantine", "provider_id"),
         ("diagnosis", "silver_diagnosis", "validate_diagnosis", "diagnosis_quarantine", "code")]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed,silver,validate,quarantine,key", FEEDS)
def test_silver_keys_unique_and_rows_accounted(spark, data_dir, sf, feed, silver, validate, quarantine, key):
    folder = f"{data_dir}/{sf}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    s = getattr(views, silver)(spark, folder)
    assert s.filter(f"{key} IS NULL").count() == 0
    assert s.count() == s.select(key).distinct().count()
    checked = getattr(views, validate)(spark, folder)
    rejected = getattr(views, quarantine)(spark, folder)
    assert checked.filter("size(errors) = 0").count() + rejected.count() == checked.count()


def test_gold_has_one_row_per_silver_claim(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gold = views.claims_with_fraud_score(spark, folder)
    assert gold.count() == views.silver_claims_batch(spark, folder).count() + \
        views.silver_claim_events(spark, folder).count()
