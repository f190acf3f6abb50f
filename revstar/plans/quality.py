"""Data-quality checks. Each returns its violations as a DataFrame; an empty
result passes. ``data_quality_report`` runs the 28 declared checks at once.

Every check is an aggregate or an anti-join, so a check over a large table
reduces map-side and never gathers a whole table in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar import MODELLED_CATEGORIES
from revstar.functions.columns import (
    COMPARE_DECIMALS, IMPACT_TIERS, SENTIMENTS, fractional_hours, hour_field,
    hours_between, safe_ratio, ts_literal, z_score,
)
from revstar.plans.models import ReviewModels

# Limits of the custom checks.
MAX_REVIEW_LENGTH = 10000
OUTLIER_Z = 3.0
STALE_AFTER_HOURS = 48
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48
RATING_RANGE = (1.0, 5.0)
RATIO_RANGE = (0.0, 1.0)


# -- generic checks -------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def count_nulls(df: DataFrame, column: str, target: str) -> DataFrame:
    """One row (target, violations): the number of NULLs, 0 included."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations")).select(
        F.lit(target).alias("target"), "violations")


def check_unique(df: DataFrame, column: str, target: str) -> DataFrame:
    """Each non-NULL value seen more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.lit(target).alias("target"), F.col(column).cast("string").alias("value"),
                    F.col("count").alias("n")))


def check_accepted_values(df: DataFrame, column: str, values, target: str) -> DataFrame:
    """Each non-NULL value outside the list, with its count; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).count()
            .select(F.lit(target).alias("target"), F.col(column).cast("string").alias("value"),
                    F.col("count").alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        target: str) -> DataFrame:
    """Non-NULL child values missing from the parent, one row per child row.

    Parent keys are deduplicated first, which combines map-side, so the
    anti-join shuffles distinct keys rather than every parent row."""
    keys = (parent.select(F.col(field).alias("_parent_key"))
            .where(F.col("_parent_key").isNotNull()).distinct())
    missing = child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti")
    return missing.select(F.lit(target).alias("target"), F.col(column).cast("string").alias("value"))


def check_between(df: DataFrame, column: str, low: float, high: float, row_key: str,
                  target: str) -> DataFrame:
    """Values outside the inclusive range; NULL passes."""
    return (df.where(~F.col(column).between(low, high))
            .select(F.lit(target).alias("target"), F.col(row_key).cast("string").alias("row_key"),
                    F.col(column).cast("double").alias("value")))


# -- custom checks ------------------------------------------------------------------

def check_rating_range(fact: DataFrame) -> DataFrame:
    """Fact reviews rated below 1 or above 5 (NULL passes)."""
    low, high = RATING_RANGE
    return fact.where((F.col("overall_rating") < low) | (F.col("overall_rating") > high)).select(
        "review_id", "overall_rating")


def check_review_length(fact: DataFrame, limit: int = MAX_REVIEW_LENGTH) -> DataFrame:
    """Fact reviews whose text has more than ``limit`` characters."""
    return fact.where(F.col("review_length") > limit).select("review_id", "review_length")


def check_vote_outliers(fact: DataFrame, stats: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Reviews more than ``z`` sample deviations from their product's mean votes.

    ``stats`` is :func:`revstar.plans.marts.product_vote_stats` of the same reviews as a stored table. Joining the
    aggregate itself would tie the reviews to its partitions; against a stored table, adaptive
    execution splits the partition of a product with a large share of them.
    """
    scored = fact.select("product_id", "review_id", "helpful_vote").join(
        stats, on="product_id", how="inner")
    scored = scored.select(
        "product_id", "review_id", "helpful_vote", "avg_helpful_votes", "stddev_helpful_votes",
        z_score(F.col("helpful_vote").cast("double"), F.col("avg_helpful_votes"),
                F.col("stddev_helpful_votes")).alias("z_score"))
    return scored.where(F.abs(F.round("z_score", COMPARE_DECIMALS)) > z)


def fact_row_checks(fact: DataFrame) -> DataFrame:
    """Violations of every check that looks at single fact rows, as (check_name, violations), in one pass.
    An unaccepted sentiment counts once however many rows have it."""
    rating, sentiment = F.col("overall_rating"), F.col("sentiment")
    outside = ~rating.between(*RATING_RANGE)
    counts = {
        "not_null_fact_reviews_review_id": F.count_if(F.col("review_id").isNull()),
        "accepted_values_fact_reviews_sentiment": F.count_distinct(F.when(~sentiment.isin(list(SENTIMENTS)), sentiment)),
        "accepted_range_fact_reviews_overall_rating": F.count_if(outside),
        "rating_range": F.count_if(outside),
        "review_length": F.count_if(F.col("review_length") > MAX_REVIEW_LENGTH),
    }
    row = fact.agg(*[c.alias(name) for name, c in counts.items()])
    return row.unpivot([], list(counts), "check_name", "violations")


def raw_profile(raw: DataFrame, categories=MODELLED_CATEGORIES) -> DataFrame:
    """One row per modelled category, empty ones included: staging-view name,
    rows, non-NULL ids, products, reviewers and ratings, and the newest load
    time. One scan of the raw table with a single global
    aggregate (partial in every task) serves the not-null, completeness and
    freshness checks together."""
    cat = F.col("category")

    def per(c: str, name: str, value):
        return value.alias(f"{name}__{c}")
    measures = []
    for c in categories:
        here = cat == c
        measures += [
            per(c, "total_rows", F.count_if(here)),
            per(c, "review_id_count", F.count_if(here & F.col("review_id").isNotNull())),
            per(c, "product_id_count", F.count_if(here & F.col("asin").isNotNull())),
            per(c, "reviewer_id_count", F.count_if(here & F.col("user_id").isNotNull())),
            per(c, "rating_count", F.count_if(here & F.col("overall_rating").isNotNull())),
            per(c, "last_loaded", F.max(F.when(here, F.col("_loaded_at")))),
        ]
    wide = raw.where(cat.isin(list(categories))).agg(*measures)
    names = ["total_rows", "review_id_count", "product_id_count", "reviewer_id_count",
             "rating_count", "last_loaded"]
    rows = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(f"stg_{c}").alias("table_name"),
                              *[F.col(f"{n}__{c}").alias(n) for n in names])
                     for c in categories])
    return wide.select(F.explode(rows).alias("p")).select("p.*")


def check_completeness(raw: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Per staging view: rows, non-NULL ids, products, reviewers and ratings,
    and their percentages; only views with a gap. Empty views pass."""
    profile = raw_profile(raw) if profile is None else profile
    parts = ["review_id", "product_id", "reviewer_id", "rating"]
    out = profile.where(F.col("total_rows") > 0).select(
        "table_name", "total_rows", *[f"{p}_count" for p in parts],
        *[safe_ratio(F.col(f"{p}_count") * 100, "total_rows").alias(f"{p}_completeness")
          for p in parts])
    gap = reduce(lambda a, b: a | b, [F.col(f"{p}_count") != F.col("total_rows") for p in parts])
    return out.where(gap)


def check_freshness(raw: DataFrame, now: dt.datetime, hours: int = STALE_AFTER_HOURS,
                    use_hour_field: bool = False, profile: DataFrame | None = None) -> DataFrame:
    """Staging views whose newest load is more than ``hours`` old; an empty
    view gives no row.

    ``use_hour_field`` compares only the hour component (0 to 23) of the age,
    the legacy form of this check, kept for comparison; it can never fail.
    """
    profile = raw_profile(raw) if profile is None else profile
    age = hour_field if use_hour_field else hours_between
    out = profile.where(F.col("last_loaded").isNotNull()).select(
        "table_name", "last_loaded",
        age(F.col("last_loaded"), ts_literal(now)).cast("long").alias("hours_since_load"))
    return out.where(F.col("hours_since_load") > hours)


def source_freshness(raw: DataFrame, now: dt.datetime, warn_hours: float = WARN_AFTER_HOURS,
                     error_hours: float = ERROR_AFTER_HOURS,
                     categories=MODELLED_CATEGORIES) -> DataFrame:
    """Grade each raw category with rows by the age of its newest load."""
    last = (raw.where(F.col("category").isin(list(categories)))
            .groupBy("category").agg(F.max("_loaded_at").alias("last_loaded")))
    age = fractional_hours(F.col("last_loaded"), ts_literal(now))
    return last.select(
        "category", "last_loaded", age.alias("age_hours"),
        F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass")
        .alias("status"))


# -- the declared suites -----------------------------------------------------------

def not_null_key_counts(models: ReviewModels, profile: DataFrame | None = None) -> DataFrame:
    """Seven rows: NULL count of each key declared not null."""
    profile = raw_profile(models.raw) if profile is None else profile
    raw_rows = profile.select(
        F.concat(F.lit("reviews_raw."), F.col("category"), F.lit(".review_id")).alias("target"),
        (F.col("total_rows") - F.col("review_id_count")).alias("violations"))
    parts = [raw_rows,
             count_nulls(models.dim_products, "product_id", "dim_products.product_id"),
             count_nulls(models.fact_reviews, "review_id", "fact_reviews.review_id"),
             count_nulls(models.product_analysis, "product_id", "product_analysis.product_id"),
             count_nulls(models.reviewer_analysis, "reviewer_id", "reviewer_analysis.reviewer_id")]
    return reduce(DataFrame.unionByName, parts)


def unique_key_violations(models: ReviewModels) -> DataFrame:
    """Duplicated keys of the raw categories, the product dimension and the fact table."""
    raw = models.raw.where(F.col("category").isin(list(MODELLED_CATEGORIES)))
    raw_dups = (raw.where(F.col("review_id").isNotNull())
                .groupBy("category", "review_id").count().where(F.col("count") > 1)
                .select(F.concat(F.lit("reviews_raw."), F.col("category"), F.lit(".review_id"))
                        .alias("target"), F.col("review_id").alias("value"),
                        F.col("count").alias("n")))
    return reduce(DataFrame.unionByName, [
        raw_dups,
        check_unique(models.dim_products, "product_id", "dim_products.product_id"),
        check_unique(models.fact_reviews, "review_id", "fact_reviews.review_id"),
    ])


def accepted_value_violations(models: ReviewModels) -> DataFrame:
    """Category, sentiment and impact values outside their accepted sets."""
    return reduce(DataFrame.unionByName, [
        check_accepted_values(models.dim_products, "product_category", MODELLED_CATEGORIES,
                              "dim_products.product_category"),
        check_accepted_values(models.fact_reviews, "sentiment", SENTIMENTS,
                              "fact_reviews.sentiment"),
        check_accepted_values(models.reviewer_analysis, "reviewer_impact_category", IMPACT_TIERS,
                              "reviewer_analysis.reviewer_impact_category"),
    ])


def relationship_violations(models: ReviewModels) -> DataFrame:
    """Product and reviewer keys missing from the model they refer to."""
    return reduce(DataFrame.unionByName, [
        check_relationships(models.dim_products, "product_id", models.fact_reviews, "product_id",
                            "dim_products.product_id"),
        check_relationships(models.product_analysis, "product_id", models.dim_products,
                            "product_id", "product_analysis.product_id"),
        check_relationships(models.reviewer_analysis, "reviewer_id", models.dim_reviewers,
                            "reviewer_id", "reviewer_analysis.reviewer_id"),
    ])


def value_range_violations(models: ReviewModels) -> DataFrame:
    """Raw and fact ratings outside 1 to 5 and positive ratios outside 0 to 1."""
    low, high = RATING_RANGE
    raw = models.raw.where(F.col("category").isin(list(MODELLED_CATEGORIES)))
    raw_bad = (raw.where(~F.col("overall_rating").between(low, high))
               .select(F.concat(F.lit("reviews_raw."), F.col("category"),
                                F.lit(".overall_rating")).alias("target"),
                       F.col("review_id").alias("row_key"),
                       F.col("overall_rating").alias("value")))
    return reduce(DataFrame.unionByName, [
        raw_bad,
        check_between(models.fact_reviews, "overall_rating", low, high, "review_id",
                      "fact_reviews.overall_rating"),
        check_between(models.product_analysis, "positive_review_ratio", *RATIO_RANGE,
                      "product_id", "product_analysis.positive_review_ratio"),
    ])


def _rows(df: DataFrame, check_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check_name).alias("check_name"), "violations")


def declared_check_names() -> list[str]:
    """The 28 checks in declaration order."""
    names = []
    for c in MODELLED_CATEGORIES:
        names += [f"not_null_{c}_review_id", f"unique_{c}_review_id",
                  f"accepted_range_{c}_overall_rating"]
    names += [
        "not_null_dim_products_product_id", "unique_dim_products_product_id",
        "relationships_dim_products_product_id", "accepted_values_dim_products_product_category",
        "not_null_fact_reviews_review_id", "unique_fact_reviews_review_id",
        "accepted_range_fact_reviews_overall_rating", "accepted_values_fact_reviews_sentiment",
        "not_null_product_analysis_product_id", "relationships_product_analysis_product_id",
        "accepted_range_product_analysis_positive_review_ratio",
        "not_null_reviewer_analysis_reviewer_id", "relationships_reviewer_analysis_reviewer_id",
        "accepted_values_reviewer_analysis_reviewer_impact_category",
        "vote_outliers", "rating_range", "review_length", "completeness", "freshness",
    ]
    return names


def data_quality_report(models: ReviewModels, now: dt.datetime) -> DataFrame:
    """One row per declared check: violation count and pass or fail.

    All checks are lazy parts of one plan, so each runs whatever the others
    find; a check with no violations still gets its row with 0.
    """
    # Row checks of the fact table come from one pass; the other functions would each read it again.
    def besides_fact(violations: DataFrame) -> DataFrame:
        return violations.where(~F.col("target").startswith("fact_reviews."))

    def named(rows: DataFrame, kind: str) -> DataFrame:
        target = F.translate(F.regexp_replace("target", r"^reviews_raw\.", ""), ".", "_")
        return rows.select(F.concat(F.lit(f"{kind}_"), target).alias("check_name"), "violations")

    def counted(violations: DataFrame, kind: str) -> DataFrame:
        return named(violations.groupBy("target").agg(F.count(F.lit(1)).alias("violations")), kind)

    profile = raw_profile(models.raw)
    parts = [
        named(besides_fact(not_null_key_counts(models, profile)), "not_null"),
        counted(unique_key_violations(models), "unique"),
        counted(besides_fact(accepted_value_violations(models)), "accepted_values"),
        counted(relationship_violations(models), "relationships"),
        counted(besides_fact(value_range_violations(models)), "accepted_range"),
        fact_row_checks(models.fact_reviews),
        _rows(check_vote_outliers(models.fact_reviews, models.product_vote_stats), "vote_outliers"),
        _rows(check_completeness(models.raw, profile), "completeness"),
        _rows(check_freshness(models.raw, now, profile=profile), "freshness"),
    ]
    found = reduce(DataFrame.unionByName, parts)
    spark = models.raw.sparkSession
    declared = spark.createDataFrame([(n, i) for i, n in enumerate(declared_check_names())],
                                     "check_name string, position int")
    report = declared.join(found, on="check_name", how="left").select(
        "check_name", "position",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
    return report.select(
        "check_name", "violations",
        F.when(F.col("violations") > 0, "fail").otherwise("pass").alias("status"),
    )
