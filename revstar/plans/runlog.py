"""Run log: per-run counters of model and check results, upserted by run id."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import ts_literal
from revstar.operators.relational import upsert_by_key
from revstar.schemas import RUN_LOG_COLUMNS

SUMMARY_COLUMNS = ["run_id", "status", "models_run", "models_skipped", "models_errored",
                   "tests_run", "tests_failed"]


def run_summary(results: DataFrame) -> DataFrame:
    """One row per run: models succeeded, skipped and errored; tests run
    (``pass`` or ``fail``) and failed; status ``error`` when a model errored
    or a test failed. A result recorded twice counts once."""
    model = F.col("resource_type") == "model"
    test = F.col("resource_type") == "test"
    status = F.col("status")

    def count(cond):
        return F.count_if(cond).cast("int")

    counts = results.dropDuplicates().groupBy("run_id").agg(
        count(model & (status == "success")).alias("models_run"),
        count(model & (status == "skipped")).alias("models_skipped"),
        count(model & (status == "error")).alias("models_errored"),
        count(test & status.isin("pass", "fail")).alias("tests_run"),
        count(test & (status == "fail")).alias("tests_failed"))
    return counts.select(
        "run_id",
        F.when((F.col("models_errored") > 0) | (F.col("tests_failed") > 0), "error")
        .otherwise("success").alias("status"),
        "models_run", "models_skipped", "models_errored", "tests_run", "tests_failed")


def node_run_history(results: DataFrame) -> DataFrame:
    """Per model or check: its results, failures (``fail`` or ``error``) and run times, its
    newest status, and the unbroken series of failures that ends with the newest result.

    Results are ordered by completion (NULL first), run and status. The newest result and the
    newest one that is no failure are maxima, so a node with very many runs is not sorted.
    """
    rows = results.dropDuplicates().select(
        "node_id", "execution_seconds", F.struct("completed_at", "run_id", "status").alias("at"),
        F.coalesce(F.col("status").isin("fail", "error"), F.lit(False)).alias("failed"))
    nodes = rows.groupBy("node_id").agg(
        F.count("*").alias("results"), F.count_if("failed").alias("failures"),
        F.avg("execution_seconds").alias("mean_seconds"), F.max("execution_seconds").alias("max_seconds"),
        F.max("at").alias("newest"), F.max(F.when(~F.col("failed"), F.col("at"))).alias("newest_good"))
    series = (rows.where("failed").join(nodes.select("node_id", "newest_good"), "node_id")
              .where(F.col("newest_good").isNull() | (F.col("at") > F.col("newest_good")))
              .groupBy("node_id").agg(F.count("*").alias("failing_runs"), F.min("at").alias("since")))
    return nodes.join(series, "node_id", "left").select(
        "node_id", "results", "failures", "mean_seconds", "max_seconds",
        F.col("newest.status").alias("last_status"),
        F.coalesce("failing_runs", F.lit(0)).alias("failing_runs"),
        F.col("since.completed_at").alias("failing_since"))


def upsert_run_log(run_log: DataFrame, summary: DataFrame, now: dt.datetime,
                   target: str = "prod", schema: str = "reviews_dw",
                   invocation_args: dict | None = None) -> DataFrame:
    """Write summaries into the log by run id: a logged run keeps its time,
    target, schema and arguments and takes the new status and counters; a new
    run is stamped with ``now`` (whole seconds) and the given settings; runs
    without results keep their rows."""
    kept = run_log.select("run_id", "run_timestamp", "target", "schema", "invocation_args")
    args = json.dumps(invocation_args or {}, sort_keys=True)
    updates = summary.join(kept, on="run_id", how="left").select(
        "run_id",
        F.coalesce("run_timestamp", ts_literal(now.replace(microsecond=0))).alias("run_timestamp"),
        F.coalesce("target", F.lit(target)).alias("target"),
        F.coalesce("schema", F.lit(schema)).alias("schema"),
        "status", "models_run", "models_skipped", "models_errored", "tests_run", "tests_failed",
        F.coalesce("invocation_args", F.lit(args)).alias("invocation_args"))
    return upsert_by_key(run_log.select(*RUN_LOG_COLUMNS), updates, ["run_id"])
