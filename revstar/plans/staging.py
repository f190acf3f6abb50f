"""Staging views: one per modelled category, renamed raw columns plus derived
text length, helpful flag and the category's keyword flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar import MODELLED_CATEGORIES
from revstar.functions.columns import is_helpful, mentions, review_length

# Keyword flags each category's staging view adds: (column, word searched for).
KEYWORD_FLAGS = {
    "subscription_boxes": [],
    "gift_cards": [("mentions_redemption", "redeem")],
    "digital_music": [("mentions_streaming", "stream"), ("mentions_download", "download")],
}

STAGING_VIEWS = {f"stg_{c}": c for c in MODELLED_CATEGORIES}


def staged_columns() -> list[Column]:
    """Columns shared by every staging view, in view order."""
    return [
        F.col("review_id"),
        F.col("asin").alias("product_id"),
        F.col("parent_asin"),
        F.col("user_id").alias("reviewer_id"),
        F.col("reviewer_name"),
        F.col("review_text"),
        F.col("overall_rating"),
        F.col("summary").alias("review_title"),
        F.col("review_time"),
        F.col("helpful_vote"),
        F.col("verified_purchase"),
        F.col("images"),
        F.col("_loaded_at"),
        F.col("_source_file"),
        review_length("review_text").alias("review_length"),
        is_helpful("helpful_vote").alias("is_helpful"),
    ]


def stage_category(raw: DataFrame, category: str) -> DataFrame:
    """Staging view of one category: no filter beyond the category, no
    deduplication; the category filter prunes a partitioned raw table."""
    flags = [mentions("review_text", word).alias(name) for name, word in KEYWORD_FLAGS[category]]
    return raw.where(F.col("category") == category).select(*staged_columns(), *flags)


def stg_subscription_boxes(raw: DataFrame) -> DataFrame:
    """Staging view of subscription-box reviews."""
    return stage_category(raw, "subscription_boxes")


def stg_gift_cards(raw: DataFrame) -> DataFrame:
    """Staging view of gift-card reviews with the redeeming flag."""
    return stage_category(raw, "gift_cards")


def stg_digital_music(raw: DataFrame) -> DataFrame:
    """Staging view of digital-music reviews with streaming and download flags."""
    return stage_category(raw, "digital_music")


def staged_reviews(raw: DataFrame, categories=MODELLED_CATEGORIES) -> DataFrame:
    """All staging views stacked, tagged with their category, read in one scan.

    Equal to the union of the per-category views on their shared columns plus
    ``category``; keyword flags are left out because they differ by view.
    """
    return (raw.where(F.col("category").isin(list(categories)))
            .select(*staged_columns(), F.col("category")))
