"""Erasure of reviewers who asked for it, from the raw table and every model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from revstar.functions.review_json import REVIEW_KEY
from revstar.plans.build import MODEL_GRAPH, build_models, view_row_counts
from revstar.plans.ingest import ERASED, ingest_landed_reviews
from revstar.plans.staging import STAGING_VIEWS
from revstar.sources.warehouse import Warehouse


def erase_reviewers(store: Warehouse, requests: DataFrame) -> None:
    """Delete all reviews of the reviewers in ``requests`` (user_id) from the raw table.

    The requests are kept as ``erased_reviewers``, which every ingestion obeys, and are
    committed together with the rewritten raw table. Ids are compared exactly. The files of
    earlier table versions stay where they are: remove them by the storage's own retention rules.
    """
    wanted = requests.select("user_id").where("user_id is not null")
    known = store.read(ERASED)
    erased = store.replace((wanted if known is None else known.unionByName(wanted)).distinct(), "erasure_requests")
    raw = store.read("reviews_raw")
    kept = raw.join(erased, on="user_id", how="left_anti").select(raw.columns)
    store.commit(replaced={"reviews_raw": kept, ERASED: erased}, partition_by={"reviews_raw": ["category"]})


def stored_rows(store: Warehouse) -> dict[str, int | None]:
    """Rows of the raw table and of each model as they are stored; None for a model not built yet."""
    raw = store.read("reviews_raw")
    views = view_row_counts(raw)
    rows: dict[str, int | None] = {"reviews_raw": raw.count()}
    for name, kind, _ in MODEL_GRAPH:
        table = None if kind == "view" else store.read(name)
        rows[name] = views.get(STAGING_VIEWS[name], 0) if kind == "view" else None if table is None else table.count()
    return rows


def erasure_run(store: Warehouse, requests: DataFrame, landed: DataFrame, lines: DataFrame,
                now: dt.datetime, review_key: str = REVIEW_KEY) -> DataFrame:
    """Erase reviewers, ingest what has landed without them and rebuild every model.

    Returns table_name, rows_before and rows_after of the raw table and each model.
    """
    before = stored_rows(store)
    erase_reviewers(store, requests)
    ingest_landed_reviews(store, landed, lines, now, review_key)
    raw = store.read("reviews_raw")
    after = {"reviews_raw": raw.count()} | {o.model: o.row_count for o in build_models(store, raw, now)}
    return store.spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                       "table_name string, rows_before bigint, rows_after bigint")
