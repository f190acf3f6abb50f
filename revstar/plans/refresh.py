"""End-to-end run: ingest landed files, rebuild the models, run the checks and
record the run in the run log."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.plans.build import ModelOutcome, build_models
from revstar.plans.ingest import ingest_landed_reviews
from revstar.plans.models import stored_models
from revstar.plans.quality import data_quality_report, declared_check_names
from revstar.plans.runlog import run_summary, upsert_run_log
from revstar.schemas import RUN_LOG_SCHEMA
from revstar.session import utc_now
from revstar.sources.warehouse import Warehouse

RESULTS_SCHEMA = ("run_id string, node_id string, resource_type string, status string, "
                  "execution_seconds double, completed_at timestamp_ntz, message string")
# Package of every node id, and the names under which run results list the custom checks.
PACKAGE = "reviews"
CUSTOM_CHECKS = {"vote_outliers": "test_helpful_votes_ratio", "rating_range": "test_rating_range",
                 "review_length": "test_review_length", "completeness": "test_completeness",
                 "freshness": "test_freshness"}


def review_refresh_run(store: Warehouse, landed: DataFrame, lines: DataFrame,
                       now: dt.datetime, run_id: str | None = None,
                       target: str = "prod", schema: str = "reviews_dw",
                       product_mode: str = "recompute", keep_versions: int = 2) -> DataFrame:
    """Run ingestion, the model build and the 28 checks, append the node
    results to ``run_results`` and upsert the run into ``run_log``. Returns
    the run log after the run. Failed checks do not stop the run; after a failed
    model the checks are skipped and the run is still logged. The product
    mart is refreshed incrementally (``recompute``) once a stored mart and its
    watermark exist, and built in full before that. Of the table versions that ``store`` has
    written, ``keep_versions`` of each table stay."""
    run_id = run_id or str(uuid.uuid4())
    ingest_landed_reviews(store, landed, lines, now)
    raw = store.read("reviews_raw")
    outcomes = build_models(store, raw, now, product_mode)
    run_log = log_run(store, outcomes, run_checks(store, raw, outcomes, now), now, run_id, target, schema, "refresh")
    store.prune(keep_versions)
    return run_log


@dataclass
class CheckOutcome:
    """Result of one check. The checks run as one plan and share its run time."""
    name: str
    status: str  # pass, fail, skipped
    message: str | None
    seconds: float
    completed_at: dt.datetime


def run_checks(store: Warehouse, raw: DataFrame, outcomes: list[ModelOutcome],
               now: dt.datetime) -> list[CheckOutcome]:
    """Run all declared checks over the stored models; skip them if a model failed."""
    started = utc_now()
    if any(o.status != "success" for o in outcomes):
        return [CheckOutcome(name, "skipped", "a model failed", 0.0, started) for name in declared_check_names()]
    report = data_quality_report(stored_models(store, raw, now), now).collect()
    ended = utc_now()
    return [CheckOutcome(r["check_name"], r["status"], f"{r['violations']} violations" if r["violations"] else None,
                         (ended - started).total_seconds(), ended) for r in report]


def node_results(store: Warehouse, outcomes: list[ModelOutcome], checks: list[CheckOutcome], run_id: str) -> DataFrame:
    """One row per model and check of a run, as ``run_results`` holds them."""
    results = [(run_id, f"model.{PACKAGE}.{o.model}", "model", o.status, o.seconds, o.completed_at, o.message)
               for o in outcomes]
    results += [(run_id, f"test.{PACKAGE}.{CUSTOM_CHECKS.get(c.name, c.name)}", "test", c.status, c.seconds,
                 c.completed_at, c.message) for c in checks]
    return store.spark.createDataFrame(results, RESULTS_SCHEMA)


def log_run(store: Warehouse, outcomes: list[ModelOutcome], checks: list[CheckOutcome], now: dt.datetime,
            run_id: str, target: str, schema: str, which: str) -> DataFrame:
    """Append the results of models and checks to ``run_results``
    and upsert the run into ``run_log``, which is returned."""
    results_df = node_results(store, outcomes, checks, run_id)
    store.append(results_df, "run_results")
    log = store.read("run_log")
    if log is None:
        log = store.spark.createDataFrame([], RUN_LOG_SCHEMA)
    updated = upsert_run_log(log, run_summary(results_df), now, target, schema,
                             {"which": which, "target": target})
    return store.replace(updated, "run_log")


def build_run(store: Warehouse, raw: DataFrame, now: dt.datetime, run_id: str | None = None,
              target: str = "prod", schema: str = "reviews_dw") -> DataFrame:
    """Build all models without checks and log the run, also when a model fails. Returns
    each model's status and, if it was built, its rows."""
    outcomes = build_models(store, raw, now)
    log_run(store, outcomes, [], now, run_id or str(uuid.uuid4()), target, schema, "build")
    return store.spark.createDataFrame([(o.model, o.status, o.row_count) for o in outcomes],
                                       "model string, status string, row_count bigint")


def timed_build_run(store: Warehouse, raw: DataFrame, now: dt.datetime, run_id: str | None = None,
                    target: str = "prod", schema: str = "reviews_dw") -> DataFrame:
    """Build all models, run all checks and log the run. Returns the result, run time and completion
    time of every model and check, as appended to ``run_results``."""
    run_id = run_id or str(uuid.uuid4())
    outcomes = build_models(store, raw, now)
    log_run(store, outcomes, run_checks(store, raw, outcomes, now), now, run_id, target, schema, "build")
    return store.read("run_results").where(F.col("run_id") == run_id)
