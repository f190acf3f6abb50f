"""Relational building blocks: first row per key, keyed upserts and
conflict-ignoring inserts, written so that a hot key never lands whole in one
task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ascending_nulls_last(c: Column) -> list[Column]:
    """Sort-key parts ordering ``c`` ascending with NULLs after all values."""
    return [c.isNull(), c]


def descending_time(c: Column) -> Column:
    """Sort-key part ordering a timestamp newest first (NULLs first)."""
    return F.timestamp_diff("MICROSECOND", c, F.to_timestamp_ntz(F.lit(_EPOCH)))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; the schema is unchanged.

    ``order`` lists ascending sort-key parts and must make the order total
    within a key. Implemented as a ``min_by`` aggregate instead of a
    ``row_number`` window: the aggregate combines map-side, so a key holding a
    large share of the rows is reduced in every task before the shuffle and
    never sorted whole in one task. A NULL key forms its own group.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    if not payload:
        return df.select(*keys).distinct()
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), sort_key).alias("_first"))
    return first.select(*[F.col(k) if k in keys else F.col(f"_first.{k}").alias(k)
                          for k in df.columns])


def insert_if_absent(stored_keys: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (conflicts are ignored).

    The stored keys are first narrowed to those of the batch. Spark sends a batch that it
    measures as small to the tasks that scan the stored keys, so these are not shuffled.
    """
    stored = stored_keys.select(*keys).join(batch.select(*keys), on=keys, how="left_semi")
    return batch.join(stored, on=keys, how="left_anti")


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows matching an update's key, add new ones, keep the
    rest. ``updates`` must hold at most one row per key."""
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))
