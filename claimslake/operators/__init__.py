"""Reusable DataFrame operators: rules, versioning, shaping and checks."""

from claimslake.operators.rules import Rule, apply_rules, require_not_null, split_valid
from claimslake.operators.versioning import distinct_by_key, latest_per_key, upsert_latest
from claimslake.operators.shaping import add_lineage, evaluate_once, rename_columns

__all__ = [
    "Rule", "apply_rules", "require_not_null", "split_valid",
    "distinct_by_key", "latest_per_key", "upsert_latest",
    "add_lineage", "rename_columns", "evaluate_once",
]
