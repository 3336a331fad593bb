"""Keeping the newest version of each record.

``latest_per_key`` is the batch form (one ranked window, which Spark turns
into a ``WindowGroupLimit`` on both sides of the shuffle, so a hot key is
cut down to one row per map partition before it is exchanged).
``upsert_latest`` merges a batch of changes into a table that has no
``MERGE``: a full outer join on the key that picks the whole source or
target row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def ascending_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[Column]:
    """All columns of ``df`` left to right, ascending with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order).

    ``order`` should end with enough columns to break every tie so that the
    choice is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Any one row per key, when no version column can be trusted."""
    return df.dropDuplicates(keys)


def upsert_latest(target: DataFrame, source: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The table after merging ``source`` (at most one row per key) into it.

    A new key is inserted.  An existing row is replaced whole only when the
    source version is strictly newer or the target's is NULL; a NULL source
    version never beats a real one; on equal versions the target stays.
    Nothing is deleted.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols])
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols])
    cond = [F.col(f"t__{k}") == F.col(f"s__{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    t_missing = F.col(f"t__{keys[0]}").isNull()
    s_missing = F.col(f"s__{keys[0]}").isNull()
    tv, sv = F.col(f"t__{version}"), F.col(f"s__{version}")
    take_source = (~s_missing) & (t_missing | tv.isNull() | (sv.isNotNull() & (sv > tv)))
    return joined.select(*[
        F.when(take_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in cols
    ])
