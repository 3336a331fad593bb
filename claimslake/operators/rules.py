"""Declarative data-quality rules.

A rule is data: an error code, a predicate that is true for a valid row,
and what a NULL predicate means.  :func:`apply_rules` evaluates all rules of
a feed in one projection and lists the failed codes, in rule order, in an
``errors`` array that is empty (never NULL) for a valid row.  Every row ends
up either valid or quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = "errors"


@dataclass(frozen=True)
class Rule:
    """``code`` is reported when ``valid`` is false.

    ``null_fails`` decides a NULL ``valid``: True reports the code, False
    lets the row pass.
    """

    code: str
    valid: Column
    null_fails: bool = True

    def failed(self) -> Column:
        return F.coalesce(~self.valid, F.lit(self.null_fails))


def apply_rules(df: DataFrame, rules: list[Rule], column: str = ERRORS) -> DataFrame:
    """Add ``column`` with the codes of the failed rules, in rule order."""
    checks = [F.when(r.failed(), F.lit(r.code)) for r in rules]
    return df.withColumn(column, F.array_compact(F.array(*checks)))


def split_valid(df: DataFrame, column: str = ERRORS) -> tuple[DataFrame, DataFrame]:
    """Route rows on the errors list: ``(valid without errors, rejected)``."""
    valid = df.filter(F.size(column) == 0).drop(column)
    rejected = df.filter(F.size(column) > 0)
    return valid, rejected


def require_not_null(df: DataFrame, columns: list[str], table: str = "table") -> DataFrame:
    """Fail the job when a required column holds NULL.

    Parquet tables ignore ``NOT NULL`` declarations, so the check is made in
    the plan: the write of a NULL key raises instead of storing it.
    """
    guarded = {
        c: F.when(F.col(c).isNull(),
                  F.raise_error(F.lit(f"NULL {c} may not be written to {table}")))
        .otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(guarded)
