"""Star schema: product dimension, review fact table, reviewer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import (
    review_month, reviewer_tier, sentiment, tenure_days, ts_literal,
)
from revstar.operators.relational import ascending_nulls_last, descending_time, first_per_key

FACT_COLUMNS = [
    "review_id", "product_id", "reviewer_id", "reviewer_name", "overall_rating",
    "review_time", "helpful_vote", "verified_purchase", "review_length", "is_helpful",
    "product_category", "_loaded_at", "sentiment", "review_month",
]


def dim_products(staged: DataFrame) -> DataFrame:
    """One row per product (NULL included as one row) across the staged
    categories, taking its most recently loaded listing. Ties go to the
    smallest category, then the smallest parent_asin with NULL last.

    ``staged`` is :func:`revstar.plans.staging.staged_reviews` output.
    """
    # Distinct listings first: a hash aggregate that combines map-side, so
    # the ordered pick below sorts listings, not reviews.
    listings = staged.select(
        "product_id", "parent_asin", F.col("category").alias("product_category"),
        "_loaded_at").distinct()
    order = [descending_time(F.col("_loaded_at")), F.col("product_category"),
             *ascending_nulls_last(F.col("parent_asin"))]
    return first_per_key(listings, ["product_id"], order)


def _review_facts(reviews: DataFrame, *more: str) -> DataFrame:
    return reviews.select(
        "review_id", "product_id", "reviewer_id", "reviewer_name", "overall_rating",
        "review_time", "helpful_vote", "verified_purchase", "review_length", "is_helpful",
        *more, "_loaded_at",
        sentiment("overall_rating").alias("sentiment"),
        review_month("review_time").alias("review_month"),
    )


def known_product_reviews(staged: DataFrame) -> DataFrame:
    """The fact rows without their product's category. The dimension is built from
    the same reviews, so only those without a product are missing from it, and jobs
    that need no category are spared the join."""
    return _review_facts(staged.where(F.col("product_id").isNotNull()))


def fact_reviews(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged review whose product is a known (non-NULL) dimension key,
    with the dimension's category, the sentiment and the review month.

    Nothing is deduplicated: a review staged under two categories gives two
    rows. The join is a plain equi-join, so adaptive execution broadcasts the
    dimension only when its measured size is small and otherwise splits a hot
    product's partition (skew join).
    """
    dim = products.where(F.col("product_id").isNotNull()).select("product_id", "product_category")
    joined = staged.drop("category").join(dim, on="product_id", how="inner")
    return _review_facts(joined, "product_category")


def dim_reviewers(fact: DataFrame, built_at: dt.datetime) -> DataFrame:
    """Activity, tenure and tier per (reviewer_id, reviewer_name); a NULL name
    is its own group. ``built_at`` stamps every row with the build time."""
    agg = fact.groupBy("reviewer_id", "reviewer_name").agg(
        F.count_distinct("product_id").alias("products_reviewed"),
        F.avg("overall_rating").alias("avg_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.min("review_time").alias("first_review_date"),
        F.max("review_time").alias("last_review_date"),
    )
    return agg.select(
        "reviewer_id", "reviewer_name", "products_reviewed", "avg_rating",
        "total_helpful_votes", "first_review_date", "last_review_date",
        tenure_days("first_review_date", "last_review_date").alias("reviewer_tenure_days"),
        reviewer_tier("products_reviewed").alias("reviewer_type"),
        ts_literal(built_at).alias("_loaded_at"),
    )
