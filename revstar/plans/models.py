"""All review models over one raw table, built lazily in dependency order."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from revstar.plans import core, marts, staging
from revstar.session import utc_now
from revstar.sources.warehouse import Warehouse


class ReviewModels:
    """The staging views, star schema and marts of one raw table.

    With a ``store``, every model table is written once when first used and
    later models and checks read it back: each join and aggregate runs once
    however many consumers it has, and the lineage of every consumer starts
    at stored files. Staging views stay lazy, as views.
    """

    def __init__(self, raw: DataFrame, built_at: dt.datetime | None = None,
                 store: Warehouse | None = None):
        self.raw = raw
        self.built_at = built_at or utc_now()
        self.store = store

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.replace(df, name) if self.store is not None else df

    @cached_property
    def staged(self) -> DataFrame:
        return staging.staged_reviews(self.raw)

    def staging_view(self, name: str) -> DataFrame:
        return staging.stage_category(self.raw, staging.STAGING_VIEWS[name])

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._stored("dim_products", core.dim_products(self.staged))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._stored("fact_reviews", core.fact_reviews(self.staged, self.dim_products))

    @cached_property
    def known_product_reviews(self) -> DataFrame:
        return core.known_product_reviews(self.staged)

    @cached_property
    def dim_reviewers(self) -> DataFrame:
        return self._stored("dim_reviewers", core.dim_reviewers(self.fact_reviews, self.built_at))

    @cached_property
    def product_analysis(self) -> DataFrame:
        if self.store is None:
            # No stored fact table to read: build from staged rows, summing
            # per product-month before the dimension join.
            return marts.product_analysis_from_staged(self.staged, self.dim_products)
        return self._stored("product_analysis", marts.product_analysis(self.fact_reviews))

    @cached_property
    def reviewer_analysis(self) -> DataFrame:
        return self._stored("reviewer_analysis",
                            marts.reviewer_analysis(self.fact_reviews, self.dim_reviewers))

    @cached_property
    def product_vote_stats(self) -> DataFrame:
        return self._stored("product_vote_stats", marts.product_vote_stats(self.fact_reviews))


def stored_models(store: Warehouse, raw: DataFrame, built_at: dt.datetime) -> ReviewModels:
    """Models as a build left them in ``store``; staging views stay lazy."""
    models = ReviewModels(raw, built_at, store)
    for name in ("dim_products", "fact_reviews", "dim_reviewers", "product_analysis",
                 "reviewer_analysis"):
        table = store.read(name)
        if table is not None:
            models.__dict__[name] = table
    return models
