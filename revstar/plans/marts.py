"""Business marts over the fact table: product analysis, monthly rating
trends and reviewer analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.functions.columns import (
    NEGATIVE_AT_MOST, POSITIVE_AT_LEAST, impact_tier, review_month, safe_ratio,
)
from revstar.operators.aggregates import exact_median, pearson_corr
from revstar.schemas import PRODUCT_ANALYSIS_COLUMNS

# Products with fewer reviews than this, or as many, have no vote outliers.
OUTLIER_MIN_REVIEWS = 10
# Key of the monthly sums.
PRODUCT_MONTH = ["product_id", "review_month"]


def monthly_product_ratings(fact: DataFrame) -> DataFrame:
    """Per product and month with reviews (a NULL month included): review
    count, mean rating, and the mean of the closest earlier month present
    (months ascending, the NULL month last; gaps are not filled).

    The window runs over one row per product-month, so its groups are bounded
    by the number of months, however many reviews a product has.
    """
    monthly = fact.groupBy("product_id", "review_month").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("overall_rating").alias("monthly_avg_rating"),
    )
    by_month = Window.partitionBy("product_id").orderBy(F.col("review_month").asc_nulls_last())
    return monthly.select(
        "product_id", "review_month", "review_count", "monthly_avg_rating",
        F.lag("monthly_avg_rating").over(by_month).alias("previous_month_rating"),
    )


def _monthly_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (product and month): the sums and counts that product
    totals roll up from. Combines map-side, so a product with a large share
    of the reviews leaves one row per month and task."""
    positive = F.col("overall_rating") >= POSITIVE_AT_LEAST
    negative = F.col("overall_rating") <= NEGATIVE_AT_MOST
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall_rating").alias("rating_sum"),
        F.count("overall_rating").alias("rating_n"),
        F.count_if(positive).alias("positive"),
        F.count_if(negative).alias("negative"),
        F.sum("helpful_vote").alias("votes"),
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
        F.sum("review_length").alias("length_sum"),
        F.count("review_length").alias("length_n"),
    )


def _monthly_partials(fact: DataFrame) -> DataFrame:
    """Monthly sums per product of fact rows (which carry the category)."""
    return _monthly_sums(fact, ["product_id", "product_category", "review_month"])


def product_months(reviews: DataFrame) -> DataFrame:
    """Monthly sums per product, from which the product mart can be built and to which later
    reviews can be added."""
    return _monthly_sums(reviews.where(F.col("product_id").isNotNull()), PRODUCT_MONTH)


def add_product_months(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The monthly sums of two disjoint sets of reviews taken together."""
    def together(name: str):
        pick = F.min if name == "first_time" else F.max if name == "last_time" else F.sum
        return pick(name).alias(name)
    return stored.unionByName(added).groupBy(*PRODUCT_MONTH).agg(
        *[together(c) for c in stored.columns if c not in PRODUCT_MONTH])


def product_analysis_from_months(months: DataFrame, products: DataFrame) -> DataFrame:
    """Product mart rows from monthly sums; the dimension only adds the category."""
    dim = products.where(F.col("product_id").isNotNull()).select("product_id", "product_category")
    return _finish(_rollup(months.join(dim, on="product_id", how="inner")))


def _rollup(partials: DataFrame) -> DataFrame:
    """Product totals and the newest two monthly means from monthly sums; the
    trend window partitions by product, so the roll-up adds no shuffle."""
    newest_first = Window.partitionBy("product_id").orderBy(F.col("review_month").desc_nulls_first())
    months = partials.select(
        "*", F.try_divide(F.col("rating_sum"), F.col("rating_n")).alias("month_avg"))
    ranked = months.select(
        "*", F.row_number().over(newest_first).alias("month_rank"),
        F.lead("month_avg").over(newest_first).alias("next_older_avg"))
    return ranked.groupBy("product_id", "product_category").agg(
        *_totals(),
        F.max(F.when(F.col("month_rank") == 1, F.col("month_avg"))).alias("latest_month_rating"),
        F.max(F.when(F.col("month_rank") == 1, F.col("next_older_avg"))).alias("previous_month_rating"),
    )


def product_stats(fact: DataFrame, trend_fact: DataFrame | None = None) -> DataFrame:
    """Product mart rows from fact rows.

    Totals come from ``fact``; the monthly trend (newest month with rows, a
    NULL month counting as newest, and the next newest) from ``trend_fact``,
    which defaults to ``fact``.
    """
    partials = _monthly_partials(fact)
    if trend_fact is None:
        return _finish(_rollup(partials))
    totals = partials.groupBy("product_id", "product_category").agg(*_totals())
    rolled = totals.join(latest_month_trends(trend_fact), on="product_id", how="left")
    return _finish(rolled)


def product_analysis_from_staged(staged: DataFrame, products: DataFrame) -> DataFrame:
    """The full product mart straight from staged reviews and the product
    dimension, equal to :func:`product_analysis` of their fact table.

    Reviews are summed per product and month before the dimension join, so
    the join sees one row per product-month and a hot product cannot skew it;
    the dimension only adds the category and drops NULL products.
    """
    rows = staged.withColumn("review_month", review_month("review_time"))
    return product_analysis_from_months(product_months(rows), products)


def latest_month_trends(fact: DataFrame) -> DataFrame:
    """Per product: mean rating of its newest month with rows (NULL month
    newest) and of the next newest month present."""
    months = fact.groupBy("product_id", "review_month").agg(
        F.avg("overall_rating").alias("month_avg"))
    newest_first = Window.partitionBy("product_id").orderBy(F.col("review_month").desc_nulls_first())
    ranked = months.select(
        "product_id", "month_avg",
        F.row_number().over(newest_first).alias("month_rank"),
        F.lead("month_avg").over(newest_first).alias("next_older_avg"))
    return ranked.where(F.col("month_rank") == 1).select(
        "product_id", F.col("month_avg").alias("latest_month_rating"),
        F.col("next_older_avg").alias("previous_month_rating"))


def _totals():
    return [
        F.sum("n").alias("review_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("avg_rating"),
        F.sum("positive").alias("positive_reviews"),
        F.sum("negative").alias("negative_reviews"),
        F.sum("votes").alias("total_helpful_votes"),
        F.min("first_time").alias("first_review_date"),
        F.max("last_time").alias("last_review_date"),
        F.try_divide(F.sum("length_sum"), F.sum("length_n").cast("double")).alias("avg_review_length"),
    ]


def _finish(rolled: DataFrame) -> DataFrame:
    out = rolled.select(
        "*",
        safe_ratio("positive_reviews", "review_count").alias("positive_review_ratio"),
        safe_ratio("negative_reviews", "review_count").alias("negative_review_ratio"),
        safe_ratio("total_helpful_votes", "review_count").alias("avg_helpful_votes_per_review"),
    )
    return out.select(*PRODUCT_ANALYSIS_COLUMNS)


def product_analysis(fact: DataFrame) -> DataFrame:
    """Full build of the product mart: one row per product of the fact table
    with counts, means, sentiment ratios, votes per review and the last two
    monthly mean ratings. The category is the fact rows' (the dimension's)."""
    return product_stats(fact)


def product_rating_change(analysis: DataFrame) -> DataFrame:
    """Latest minus previous monthly mean rating per product mart row."""
    return analysis.select(
        "product_id", "latest_month_rating", "previous_month_rating",
        (F.col("latest_month_rating") - F.col("previous_month_rating")).alias("rating_change"))


def product_vote_stats(fact: DataFrame, min_reviews: int = OUTLIER_MIN_REVIEWS) -> DataFrame:
    """Mean and sample deviation of helpful votes of each product with more than ``min_reviews`` rows."""
    return (fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("helpful_vote").alias("avg_helpful_votes"),
        F.stddev_samp("helpful_vote").alias("stddev_helpful_votes"))
        .where(F.col("_n") > min_reviews).drop("_n"))


def reviewer_activity(fact: DataFrame) -> DataFrame:
    """Per reviewer id, over all its fact rows whatever the name."""
    return fact.groupBy("reviewer_id").agg(
        F.count_distinct("product_id").alias("unique_products_reviewed"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("overall_rating").alias("avg_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.avg("review_length").alias("avg_review_length"),
        F.min("review_time").alias("first_review_date"),
        F.max("review_time").alias("last_review_date"),
        pearson_corr(F.col("overall_rating"), F.col("helpful_vote").cast("double"))
        .alias("rating_helpfulness_correlation"),
        exact_median(F.col("helpful_vote")).alias("median_helpful_votes"),
    )


def reviewer_analysis(fact: DataFrame, reviewers: DataFrame) -> DataFrame:
    """One row per reviewer dimension row. Figures cover all fact rows of the
    reviewer id, so a reviewer under two names gets two rows with equal
    figures; the impact tier grades the rounded correlation."""
    activity = reviewer_activity(fact)
    rows = reviewers.select("reviewer_id", "reviewer_name", "reviewer_type").join(
        activity, on="reviewer_id", how="inner")
    return rows.select(
        "reviewer_id", "reviewer_name", "reviewer_type", "unique_products_reviewed",
        "total_reviews", "avg_rating", "total_helpful_votes", "avg_review_length",
        "first_review_date", "last_review_date", "rating_helpfulness_correlation",
        "median_helpful_votes",
        safe_ratio("total_helpful_votes", "total_reviews").alias("avg_helpful_votes_per_review"),
        impact_tier("rating_helpfulness_correlation").alias("reviewer_impact_category"),
    )
