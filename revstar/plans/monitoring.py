"""Monitors over the raw table and the built models: days with unusually many or few
reviews, the contents of every model column, and what a new build would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revstar.functions.columns import COMPARE_DECIMALS, z_score

#: Days that the expected number of reviews is taken from, and the score that counts as unusual.
BASELINE_DAYS, UNUSUAL_SCORE = 14, 3
#: Doubles of two builds that are no further apart count as the same value.
SAME_WITHIN = 1e-9

CATALOG = ("model string, column_name string, position int, data_type string, row_count bigint, "
           "null_count bigint, distinct_count bigint")


def review_volume_anomalies(raw: DataFrame) -> DataFrame:
    """Reviews per category and calendar day, compared with the ``BASELINE_DAYS`` days before.

    Days without reviews between a category's first and last one count as 0. The first days
    of a category have no expectation. A day is an anomaly if it lies more than
    ``UNUSUAL_SCORE`` sample deviations off; steady days before it give no score. Reviews
    without a time are left out. Only the daily counts are shuffled and sorted.
    """
    daily = raw.where("review_time is not null").groupBy(
        "category", F.col("review_time").cast("date").alias("day")).agg(F.count("*").alias("reviews"))
    days = daily.groupBy("category").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    full = F.count("*").over(before) == BASELINE_DAYS
    steady = F.min("reviews").over(before) == F.max("reviews").over(before)
    scored = days.join(daily, ["category", "day"], "left").withColumn("reviews", F.coalesce("reviews", F.lit(0))).select(
        "category", "day", "reviews", F.when(full, F.avg("reviews").over(before)).alias("expected"),
        F.when(full & steady, 0.0).when(full, F.stddev_samp("reviews").over(before)).alias("deviation"))
    return scored.withColumn("score", F.round(z_score("reviews", "expected", "deviation"), COMPARE_DECIMALS)).withColumn(
        "anomaly", F.coalesce(F.abs("score") > UNUSUAL_SCORE, F.lit(False)))


def _comparable(name: str, kind: str) -> Column:
    """A short value that tells two values of a column apart. Doubles aren't told apart."""
    value = F.col(name)
    if kind in ("double", "float"):
        return F.when(value.isNotNull(), "")
    return F.sha2(value, 256) if kind == "string" else value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """(position, row_count, null_count, distinct_count) of every column that has rows.

    The first aggregate holds each value of a column once and combines before the shuffle,
    so a value that fills a third of a column reaches the next task as a few rows.
    """
    cells = F.array(*(F.struct(F.lit(i).alias("position"), _comparable(name, kind).alias("value"))
                      for i, (name, kind) in enumerate(df.dtypes, 1)))
    values = (df.select(F.explode(cells).alias("cell")).groupBy("cell.position", "cell.value")
              .agg(F.count("*").alias("n")))
    return values.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))


def model_catalog(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, NULLs and different values of every column of the ``models``.

    Text is compared exactly; columns of doubles have no distinct count. An empty model
    still lists its columns.
    """
    columns = spark.createDataFrame(
        [(model, name, i, kind) for model, df in models.items() for i, (name, kind) in enumerate(df.dtypes, 1)],
        "model string, column_name string, position int, data_type string")
    profiles = reduce(DataFrame.unionByName, (column_profile(df).withColumn("model", F.lit(model)) for model, df in models.items()))
    return columns.join(profiles, ["model", "position"], "left").select(
        "model", "column_name", "position", "data_type", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.when(~F.col("data_type").isin("double", "float"), F.coalesce("distinct_count", F.lit(0))).alias("distinct_count"))


def _same(name: str, kind: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    same = old.eqNullSafe(new)
    return same | F.coalesce(F.abs(old - new) <= SAME_WITHIN, F.lit(False)) if kind == "double" else same


def changed_columns(old: DataFrame, new: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Per column outside ``keys``: rows found in one build only, unchanged rows and changed rows.

    ``keys`` tell the rows of each build apart; NULL in a key matches NULL. Doubles up to
    ``SAME_WITHIN`` apart are the same.
    """
    columns = [(name, kind) for name, kind in old.dtypes if name not in (*keys, *ignore)]
    sides = [df.withColumn("found", F.lit(True)).alias(side) for df, side in ((old, "old"), (new, "new"))]
    match = reduce(Column.__and__, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys))
    is_old, is_new = F.col("old.found").isNotNull(), F.col("new.found").isNotNull()
    counts = sides[0].join(sides[1], match, "full").agg(
        F.count_if(~is_new).alias("only_old"), F.count_if(~is_old).alias("only_new"), F.count_if(is_old & is_new).alias("both"),
        *(F.count_if(is_old & is_new & _same(name, kind)).alias(f"same_{name}") for name, kind in columns))
    per_column = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(f"same_{name}").alias("unchanged"))
                           for name, _ in columns))
    return counts.select("only_old", "only_new", "both", F.explode(per_column).alias("c")).select(
        "c.column_name", "only_old", "only_new", "c.unchanged", (F.col("both") - F.col("c.unchanged")).alias("changed"))


#: What tells the rows of each stored model apart, and columns that differ in every build.
MODEL_KEYS = {"dim_products": ["product_id"], "dim_reviewers": ["reviewer_id", "reviewer_name"],
              "product_analysis": ["product_id"], "reviewer_analysis": ["reviewer_id", "reviewer_name"]}
BUILD_STAMPS = {"dim_reviewers": ("_loaded_at",)}


def compare_builds(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """:func:`changed_columns` of the dimensions and marts of two builds, by model name."""
    return reduce(DataFrame.unionByName, (
        changed_columns(old[model], new[model], keys, BUILD_STAMPS.get(model, ())).select(F.lit(model).alias("model"), "*")
        for model, keys in MODEL_KEYS.items()))
