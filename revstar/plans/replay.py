"""Replay of recorded review lines: every file is ingested at the time it was loaded,
then all models are built and checked. For worked examples whose every number is known."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.plans.build import build_models
from revstar.plans.ingest import ingest_landed_reviews
from revstar.plans.models import stored_models
from revstar.plans.quality import data_quality_report
from revstar.schemas import RAW_SCHEMA
from revstar.sources.warehouse import Warehouse


def numbers(table: DataFrame, result: str, item: str) -> DataFrame:
    """Every bigint and double of ``table`` as a row (result, item, measure, value)."""
    measures = [name for name, kind in table.dtypes if kind in ("bigint", "double")]
    rows = table.select(F.col(item).alias("item"), *(F.col(m).cast("double").alias(m) for m in measures))
    return rows.unpivot("item", measures, "measure", "value").select(F.lit(result).alias("result"), "item", "measure", "value")


def replay_review_lines(store: Warehouse, recorded: DataFrame, now: dt.datetime) -> DataFrame:
    """Ingest ``recorded`` lines (file_name, line_no, line, loaded_at) into the empty ``store``,
    one run per file, build all models and run all checks as of ``now``. Returns the numbers
    of both marts and the violations of each check; repeated lines count once."""
    lines = recorded.select(F.col("file_name").alias("source_path"), F.col("line_no").cast("bigint"), "line").distinct()
    files = recorded.groupBy("file_name").agg(F.min("loaded_at").alias("fetched_at")).select(
        F.col("file_name").alias("path"), F.col("file_name").alias("filename"), F.md5("file_name").alias("hash"),
        F.lit(0).cast("bigint").alias("size_bytes"), F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("string").alias("url"))
    for file in files.orderBy("fetched_at", "path").collect():
        ingest_landed_reviews(store, files.where(F.col("path") == file["path"]), lines, file["fetched_at"])
    raw = store.read("reviews_raw")
    if raw is None:
        raw = store.spark.createDataFrame([], RAW_SCHEMA)
    build_models(store, raw, now)
    report = data_quality_report(stored_models(store, raw, now), now)
    parts = [numbers(store.read("product_analysis"), "product_analysis", "product_id"),
             # A reviewer with two names has two rows.
             numbers(store.read("reviewer_analysis").dropDuplicates(["reviewer_id"]), "reviewer_analysis", "reviewer_id"),
             numbers(report, "data_quality_report", "check_name")]
    return reduce(DataFrame.unionByName, parts)
