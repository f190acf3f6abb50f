"""The transformation job: staging views, star schema and both marts, built
in dependency order and stored; a failed model stops only its dependents."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import ts_literal
from revstar.plans import core, incremental, marts, staging
from revstar.session import utc_now
from revstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Models in dependency order: (name, kind, models it reads).
MODEL_GRAPH = [
    ("stg_subscription_boxes", "view", []),
    ("stg_gift_cards", "view", []),
    ("stg_digital_music", "view", []),
    ("dim_products", "table", ["stg_subscription_boxes", "stg_gift_cards", "stg_digital_music"]),
    ("fact_reviews", "table", ["stg_subscription_boxes", "stg_gift_cards", "stg_digital_music",
                               "dim_products"]),
    ("product_analysis", "table", ["fact_reviews", "dim_products"]),
    ("dim_reviewers", "table", ["fact_reviews"]),
    ("reviewer_analysis", "table", ["fact_reviews", "dim_reviewers"]),
]


@dataclass
class ModelOutcome:
    """What the build did with one model."""
    model: str
    kind: str
    status: str  # success, error, skipped
    row_count: int | None
    message: str | None = None
    seconds: float = 0.0
    completed_at: dt.datetime | None = None


WATERMARK = "product_analysis_watermark"
PRODUCT_MONTHS = "product_months"
FULL = "full"


def _build_product_mart(store: Warehouse, fact: DataFrame, products: DataFrame, mode: str,
                        as_of: dt.date) -> DataFrame:
    """Write the product mart keyed by product_id.

    ``full`` rebuilds every product and replaces the mart. ``recompute`` reads only
    reviews loaded after the stored watermark (the newest load time the mart has seen), adds
    them to the stored monthly sums and rebuilds their products from these; with
    no stored mart, sums or watermark it falls back to a full build. ``latest_only``
    rebuilds the products reviewed since the stored mart's newest review from their
    newest reviews, with trends from the two months before ``as_of``. The mart, the
    sums and the watermark are committed together.
    """
    stored, months, mark = map(store.read, ("product_analysis", PRODUCT_MONTHS, WATERMARK))
    seen = mark.first()["loaded_until"] if mark is not None else None
    added = None
    if mode != FULL and months is not None and seen is not None:
        new = fact.where(F.col("_loaded_at") > ts_literal(seen))
        added = store.replace(marts.product_months(new), "added_product_months")
    months = marts.product_months(fact) if added is None else marts.add_product_months(months, added)
    months = store.replace(months, "next_product_months")
    if mode == incremental.LATEST_ONLY and stored is not None:
        mart = incremental.product_analysis_incremental(stored, fact, as_of=as_of, mode=mode)
    elif mode == incremental.RECOMPUTE and stored is not None and added is not None:
        mart = incremental.refresh_from_months(stored, months, added, products)
    else:
        mart = marts.product_analysis_from_months(months, products)
    version = store.commit({"product_analysis": mart, PRODUCT_MONTHS: months,
                            WATERMARK: fact.agg(F.max("_loaded_at").alias("loaded_until"))})
    return store.read_version("product_analysis", version)


def _build_one(name: str, raw: DataFrame, built: dict[str, DataFrame], store: Warehouse,
               built_at: dt.datetime, product_mode: str, as_of: dt.date) -> DataFrame:
    if name in staging.STAGING_VIEWS:
        view = staging.stage_category(raw, staging.STAGING_VIEWS[name])
        view.createOrReplaceTempView(name)
        return view
    if name == "dim_products":
        return store.replace(core.dim_products(staging.staged_reviews(raw)), name)
    if name == "fact_reviews":
        staged = staging.staged_reviews(raw)
        return store.replace(core.fact_reviews(staged, built["dim_products"]), name)
    if name == "product_analysis":
        return _build_product_mart(store, built["fact_reviews"], built["dim_products"], product_mode, as_of)
    if name == "dim_reviewers":
        return store.replace(core.dim_reviewers(built["fact_reviews"], built_at), name)
    if name == "reviewer_analysis":
        return store.replace(
            marts.reviewer_analysis(built["fact_reviews"], built["dim_reviewers"]), name)
    raise KeyError(name)


def view_row_counts(raw: DataFrame) -> dict[str, int]:
    """Rows per staged category; one small row per category reaches the driver."""
    counts = (raw.where(F.col("category").isin(list(staging.STAGING_VIEWS.values())))
              .groupBy("category").count().collect())
    return {r["category"]: r["count"] for r in counts}


def build_models(store: Warehouse, raw: DataFrame, built_at: dt.datetime,
                 product_mode: str = FULL, as_of: dt.date | None = None) -> list[ModelOutcome]:
    """Build and store every model; stored tables are re-read by later models
    so each join and aggregate runs once. ``product_mode`` is ``full``,
    ``recompute`` or ``latest_only`` (see :func:`_build_product_mart`); ``as_of`` is the
    day of ``built_at`` unless given."""
    if product_mode not in (FULL, incremental.RECOMPUTE, incremental.LATEST_ONLY):
        raise ValueError(f"unknown product_mode {product_mode!r}")
    built: dict[str, DataFrame] = {}
    outcomes: list[ModelOutcome] = []
    failed: set[str] = set()
    view_rows: dict[str, int] | None = None
    for name, kind, needs in MODEL_GRAPH:
        started = utc_now()
        if failed.intersection(needs):
            failed.add(name)
            outcomes.append(ModelOutcome(name, kind, "skipped", None, "upstream model failed", 0.0, started))
            continue
        try:
            df = _build_one(name, raw, built, store, built_at, product_mode,
                            as_of or built_at.date())
            built[name] = df
            if kind == "view":
                # All views are counted in one grouped pass over the raw table.
                view_rows = view_row_counts(raw) if view_rows is None else view_rows
                rows = view_rows.get(staging.STAGING_VIEWS[name], 0)
            else:
                rows = df.count()
            outcomes.append(ModelOutcome(name, kind, "success", rows))
        except Exception as exc:  # a failed model stops only its dependents
            log.exception("model %s failed", name)
            failed.add(name)
            outcomes.append(ModelOutcome(name, kind, "error", None, str(exc)[:500]))
        outcomes[-1].completed_at = utc_now()
        outcomes[-1].seconds = (outcomes[-1].completed_at - started).total_seconds()
    return outcomes


def outcomes_frame(spark, outcomes: list[ModelOutcome]) -> DataFrame:
    """Model outcomes as rows of (model, kind, row_count)."""
    return spark.createDataFrame(
        [(o.model, o.kind, o.row_count) for o in outcomes],
        "model string, kind string, row_count bigint")


def build_review_marts(store: Warehouse, raw: DataFrame, built_at: dt.datetime,
                       product_mode: str = FULL) -> DataFrame:
    """Run the transformation job; one row per model with its stored rows."""
    return outcomes_frame(store.spark, build_models(store, raw, built_at, product_mode))


def rebuild_report(store: Warehouse, before: list[ModelOutcome], after: list[ModelOutcome]) -> DataFrame:
    """Rows of every model after two builds, and the reviews that the stored marts count."""
    counted = {name: store.read(name).agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
               for name, column in (("product_analysis", "review_count"), ("reviewer_analysis", "total_reviews"))}
    rows = {o.model: o.row_count for o in before}
    return store.spark.createDataFrame(
        [(o.model, rows[o.model], o.row_count, counted.get(o.model)) for o in after],
        "model string, rows_before bigint, rows_after bigint, reviews_counted bigint")
