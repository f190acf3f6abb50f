"""Summaries and audits over the models: categories, reviewer segments,
cross-listed products, listing history, edited reviews, reviewer name
conflicts and keyword mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar import MODELLED_CATEGORIES
from revstar.functions.columns import mentions, safe_ratio
from revstar.operators.relational import ascending_nulls_last, first_per_key
from revstar.plans.staging import KEYWORD_FLAGS

#: What a reviewer can change in a review that is already published.
EDITABLE = ["review_text", "summary", "overall_rating", "helpful_vote", "verified_purchase"]


def distinct_count_with_null(column: str):
    """Distinct values of a column, NULL counted as one value."""
    return (F.count_distinct(F.col(column))
            + F.max(F.col(column).isNull().cast("int")).cast("long"))


def category_review_summary(fact: DataFrame) -> DataFrame:
    """Per fact-table category: reviews, products, reviewers, mean rating and
    sentiment counts. A review stored twice counts twice."""
    return fact.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.avg("overall_rating").alias("avg_rating"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral_reviews"),
    )


def reviewer_segment_counts(reviewer_mart: DataFrame) -> DataFrame:
    """Reviewer mart rows per (activity tier, impact tier) that occurs."""
    return reviewer_mart.groupBy("reviewer_type", "reviewer_impact_category").agg(
        F.count(F.lit(1)).alias("reviewers"))


def cross_category_products(raw: DataFrame, products: DataFrame,
                            categories=MODELLED_CATEGORIES) -> DataFrame:
    """Products listed under two or more modelled categories, with their raw
    row count and the category the product dimension assigns them."""
    listed = (raw.where(F.col("category").isin(list(categories)) & F.col("asin").isNotNull())
              .groupBy("asin").agg(F.count_distinct("category").alias("categories"),
                                   F.count(F.lit(1)).alias("raw_rows"))
              .where(F.col("categories") >= 2))
    dim = products.select(F.col("product_id"), F.col("product_category").alias("assigned_category"))
    return listed.select(F.col("asin").alias("product_id"), "categories", "raw_rows").join(
        dim, on="product_id", how="left")


def product_listing_history(staged: DataFrame) -> DataFrame:
    """The category and parent that the product dimension gave each product after every load,
    as periods; the last one is open. The window sees one row per product and load."""
    listings = staged.where(F.col("product_id").isNotNull()).select(
        "product_id", "_loaded_at", F.col("category").alias("product_category"), "parent_asin").distinct()
    loads = first_per_key(listings, ["product_id", "_loaded_at"],
                          [F.col("product_category"), *ascending_nulls_last(F.col("parent_asin"))])
    by_load = Window.partitionBy("product_id").orderBy("_loaded_at")
    listing = F.struct("product_category", "parent_asin")
    periods = loads.withColumn("before", F.lag(listing).over(by_load)).where(
        F.col("before").isNull() | (F.col("before.product_category") != F.col("product_category"))
        | ~F.col("before.parent_asin").eqNullSafe(F.col("parent_asin")))
    return periods.select("product_id", "product_category", "parent_asin", F.col("_loaded_at").alias("valid_from"),
                          F.lead("_loaded_at").over(by_load).alias("valid_to"))


def edited_reviews(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored reviews whose newest landed line says something else, with the names of the
    columns that differ. ``landed`` holds parsed lines with their load order and place."""
    newest = landed.groupBy("category", "review_id").agg(F.max_by(
        F.struct("source_path", "line_no", *EDITABLE), F.struct("load_order", "line_no")).alias("new"))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in EDITABLE)))
    return (stored.select("category", "review_id", *EDITABLE).distinct().join(newest, ["category", "review_id"])
            .withColumn("changed", changed).where(F.size("changed") > 0)
            .select("category", "review_id", "changed", F.col("review_text").alias("stored_text"),
                    F.col("new.review_text").alias("landed_text"), F.col("new.source_path").alias("source_path"),
                    F.col("new.line_no").alias("line_no")))


def reviewer_name_conflicts(fact: DataFrame) -> DataFrame:
    """Reviewers seen under two or more names (NULL counts as a name)."""
    return (fact.groupBy("reviewer_id").agg(
        distinct_count_with_null("reviewer_name").alias("names"),
        F.count(F.lit(1)).alias("reviews"))
        .where(F.col("names") >= 2))


def keyword_mentions(raw: DataFrame) -> DataFrame:
    """Share of each category's staged reviews that mention its keywords;
    every keyword gets a row, with a NULL share for an empty category.
    One global aggregate covers all keywords."""
    pairs = [(cat, flag, word) for cat, flags in KEYWORD_FLAGS.items() for flag, word in flags]
    cats = sorted({cat for cat, _, _ in pairs})
    counts = raw.where(F.col("category").isin(cats)).agg(
        *[F.count_if(F.col("category") == cat).alias(f"n_{cat}") for cat in cats],
        *[F.count_if((F.col("category") == cat) & mentions("review_text", word)).alias(f"m_{flag}")
          for cat, flag, word in pairs])
    rows = F.array(*[F.struct(F.lit(cat).alias("category"), F.lit(word).alias("keyword"),
                              F.col(f"n_{cat}").alias("reviews"),
                              F.col(f"m_{flag}").alias("mentions"))
                     for cat, flag, word in pairs])
    exploded = counts.select(F.explode(rows).alias("r")).select("r.*")
    return exploded.select("category", "keyword", "reviews", "mentions",
                           safe_ratio("mentions", "reviews").alias("mention_ratio"))
