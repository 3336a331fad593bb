"""Renaming, lineage and typing that runs once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Source names to target names; columns not in ``mapping`` are kept."""
    return df.withColumnsRenamed(mapping)


def add_lineage(df: DataFrame, ingest_ts: Column | None = None,
                source_file: Column | None = None) -> DataFrame:
    """Add ``_source_file`` (when given) and ``_ingest_ts``.

    ``ingest_ts`` defaults to the current time; pass a literal for a
    reproducible run.
    """
    cols = {}
    if source_file is not None:
        cols["_source_file"] = source_file
    cols["_ingest_ts"] = ingest_ts if ingest_ts is not None else F.current_timestamp()
    return df.withColumns(cols)


def evaluate_once(df: DataFrame, unchanged: Sequence[str] = ()) -> DataFrame:
    """``df`` behind a one-row-per-row generator that filters cannot pass.

    Catalyst pushes a filter on derived columns below the projection that
    derives them and inlines the expressions, so costly typing (patterns,
    casts, JSON parsing) runs once for the filter and again for the output.
    Routing the rows through ``inline`` keeps such filters above, and every
    expression is evaluated once per row.  Columns that are read as they are
    go around it when listed in ``unchanged``: filters on them reach the
    scan, and those that nobody asks for are not read.
    """
    derived = F.inline(F.array(F.struct(*[F.col(c) for c in df.columns if c not in unchanged])))
    return df.select(*unchanged, derived).select(*df.columns)
