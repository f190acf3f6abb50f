"""Incremental refresh of the product mart.

Two modes:

* ``latest_only`` is the mark-based refresh, kept so existing marts refresh
  as they always have: the mark is the stored mart's newest review time;
  each product with a review at or after the mark is rebuilt from its
  reviews tied at its own newest time only, with monthly trends from a
  two-month lookback, and upserted. Reviews loaded late but
  dated before the mark are missed (see :func:`late_reviews_missed`).
* ``recompute`` rebuilds every product touched by reviews loaded since the
  mart was built, so the result equals a full build: from all of its reviews, or, with
  :func:`refresh_from_months`, from stored monthly sums to which only the new ones are added.

The mark is one scalar, fetched before planning so it becomes a literal
filter that Parquet row-group statistics can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import ts_literal
from revstar.operators.relational import upsert_by_key
from revstar.plans.marts import product_analysis, product_analysis_from_months, product_stats
from revstar.schemas import PRODUCT_ANALYSIS_COLUMNS

LATEST_ONLY = "latest_only"
RECOMPUTE = "recompute"
TREND_LOOKBACK_MONTHS = 2


def review_mark(target: DataFrame | None) -> dt.datetime | None:
    """Newest review time of the stored mart; None for a missing or empty one."""
    if target is None:
        return None
    return target.agg(F.max("last_review_date").alias("m")).first()["m"]


def changed_products(fact: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Products with a review at or after the mark, with their newest such
    review time. No mark gives no rows; NULL review times never qualify."""
    if mark is None:
        return fact.sparkSession.createDataFrame(
            [], "product_id string, latest_review_time timestamp_ntz")
    return (fact.where(F.col("review_time") >= ts_literal(mark))
            .groupBy("product_id").agg(F.max("review_time").alias("latest_review_time")))


def lookback_start(as_of: dt.date, months: int = TREND_LOOKBACK_MONTHS) -> dt.datetime:
    """Start of the calendar month ``months`` before ``as_of``."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    return dt.datetime(index // 12, index % 12 + 1, 1)


def trend_lookback(fact: DataFrame, as_of: dt.date,
                   months: int = TREND_LOOKBACK_MONTHS) -> DataFrame:
    """Reviews from the start of the month ``months`` before ``as_of``."""
    return fact.where(F.col("review_time") >= ts_literal(lookback_start(as_of, months)))


def latest_only_rows(fact: DataFrame, mark: dt.datetime, as_of: dt.date) -> DataFrame:
    """New mart rows of the changed products, each from its reviews at or
    after its own newest review time (ties kept)."""
    changed = changed_products(fact, mark)
    # A product's newest review time is at or after the mark, so filtering by
    # the mark first (a literal, pushed to the scan) keeps every needed row
    # and keeps a product's older history out of the join.
    recent = fact.where(F.col("review_time") >= ts_literal(mark))
    newest = recent.join(changed, on="product_id", how="inner").where(
        F.col("review_time") >= F.col("latest_review_time")).drop("latest_review_time")
    trend_rows = trend_lookback(fact, as_of).join(
        changed.select("product_id"), on="product_id", how="left_semi")
    return product_stats(newest, trend_fact=trend_rows)


def touched_products(fact: DataFrame, loaded_since: dt.datetime) -> DataFrame:
    """Products with a fact row loaded at or after ``loaded_since``; a changed
    product listing always comes with such a row."""
    return (fact.where(F.col("_loaded_at") >= ts_literal(loaded_since))
            .select("product_id").distinct())


def recompute_rows(fact: DataFrame, loaded_since: dt.datetime) -> DataFrame:
    """Full-history mart rows of every touched product."""
    touched = fact.join(touched_products(fact, loaded_since), on="product_id", how="left_semi")
    return product_analysis(touched)


def refresh_from_months(target: DataFrame, months: DataFrame, added: DataFrame,
                        products: DataFrame) -> DataFrame:
    """The mart ``target`` with every product of the ``added`` monthly sums rebuilt from ``months``,
    the sums of all reviews. No earlier review is read, and the result equals a full build: a
    product without new reviews keeps its figures and its category."""
    touched = months.join(added.select("product_id").distinct(), on="product_id", how="left_semi")
    return upsert_by_key(target.select(*PRODUCT_ANALYSIS_COLUMNS), product_analysis_from_months(touched, products),
                         ["product_id"])


def product_analysis_incremental(target: DataFrame | None, fact: DataFrame,
                                 as_of: dt.date | None = None,
                                 mode: str = LATEST_ONLY,
                                 loaded_since: dt.datetime | None = None) -> DataFrame:
    """Refresh the stored mart ``target`` from the fact table and return the
    new mart: rebuilt rows replace theirs, new products are added, all other
    rows stay. With no target this is a full build."""
    if target is None:
        return product_analysis(fact)
    if mode == LATEST_ONLY:
        mark = review_mark(target)
        if mark is None:
            return target.select(*PRODUCT_ANALYSIS_COLUMNS)
        updates = latest_only_rows(fact, mark, as_of or dt.date.today())
    elif mode == RECOMPUTE:
        if loaded_since is None:
            raise ValueError("recompute needs the load time the target was built up to")
        updates = recompute_rows(fact, loaded_since)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return upsert_by_key(target.select(*PRODUCT_ANALYSIS_COLUMNS), updates, ["product_id"])


def late_reviews_missed(fact: DataFrame, mark: dt.datetime | None,
                        loaded_since: dt.datetime) -> DataFrame:
    """Reviews loaded at or after ``loaded_since`` that a mark-based refresh
    misses: dated before the mark (or undated) and of a product it does not
    touch."""
    new = fact.where(F.col("_loaded_at") >= ts_literal(loaded_since))
    if mark is not None:
        new = new.where((F.col("review_time") < ts_literal(mark)) | F.col("review_time").isNull())
    changed = changed_products(fact, mark).select("product_id")
    return (new.join(changed, on="product_id", how="left_anti")
            .select("review_id", "product_id", "review_time", "_loaded_at"))
