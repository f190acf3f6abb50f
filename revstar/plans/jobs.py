"""Runnable jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs whose result is a stored table write it into a warehouse in the
session's shared folder (``spark.checkpoint.dir``) layered over the input
tables, and return the table as read back from storage. Jobs that depend on
the clock take ``now``; it defaults to the current UTC time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.functions.filenames import category_from_filename
from revstar.functions.review_json import REVIEW_KEY, USER_KEY
from revstar.plans import audits, ingest, marts, monitoring, quality, runlog
from revstar.plans.build import MODEL_GRAPH, build_review_marts
from revstar.plans.models import ReviewModels
from revstar.plans.refresh import review_refresh_run, timed_build_run
from revstar.plans.related import related_products
from revstar.plans.replay import replay_review_lines
from revstar.plans.text_sentiment import sentiment_of_unrated
from revstar.schemas import RAW_COLUMNS
from revstar.session import utc_now
from revstar.sources import ledger as ledger_ops
from revstar.sources.tables import SEEDED, read_table, seed_paths, stream_path
from revstar.sources.warehouse import Warehouse, open_warehouse
from revstar.streaming.archives import fingerprints, run_archive_ingest
from revstar.streaming.ingest_stream import run_stream_ingest


def _warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return open_warehouse(spark, seeds=seed_paths(tables_dir))


def _models(spark: SparkSession, tables_dir: str, stored: bool = False) -> ReviewModels:
    raw = read_table(spark, tables_dir, "reviews_raw")
    return ReviewModels(raw, store=_warehouse(spark, tables_dir) if stored else None)


def _view(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    view = _models(spark, tables_dir).staging_view(name)
    view.createOrReplaceTempView(name)
    return view


# -- staging views --------------------------------------------------------------

def stg_subscription_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of subscription-box reviews: renamed raw columns, text length, helpful flag."""
    return _view(spark, tables_dir, "stg_subscription_boxes")


def stg_gift_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of gift-card reviews, with a flag for mentions of redeeming."""
    return _view(spark, tables_dir, "stg_gift_cards")


def stg_digital_music_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of digital-music reviews, with streaming and download mention flags."""
    return _view(spark, tables_dir, "stg_digital_music")


# -- star schema and marts ------------------------------------------------------

def dim_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: one row per product, from its most recently loaded listing; stored."""
    return _models(spark, tables_dir, stored=True).dim_products


def fact_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review fact table: modelled reviews of known products with category, sentiment and month; stored."""
    return _models(spark, tables_dir, stored=True).fact_reviews


def dim_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer dimension: activity, tenure and tier per reviewer id and name; stored."""
    return _models(spark, tables_dir, stored=True).dim_reviewers


def product_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build in one plan from the raw table; only the mart is stored."""
    models = _models(spark, tables_dir)
    return open_warehouse(spark).replace(models.product_analysis, "product_analysis")


def reviewer_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer mart: activity, rating-to-votes correlation, median votes and impact tier; stored."""
    return _models(spark, tables_dir, stored=True).reviewer_analysis


def monthly_product_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean rating per product and the previous month with reviews."""
    return marts.monthly_product_ratings(_models(spark, tables_dir).known_product_reviews)


def product_rating_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest minus previous monthly mean rating per product."""
    return marts.product_rating_change(_models(spark, tables_dir).product_analysis)


def build_review_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformation job: build and store every model in order; rows held by each model."""
    raw = read_table(spark, tables_dir, "reviews_raw")
    return build_review_marts(_warehouse(spark, tables_dir), raw, utc_now())


# -- audits -------------------------------------------------------------------------

def category_review_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact-table category: reviews, products, reviewers, mean rating, sentiment counts."""
    return audits.category_review_summary(_models(spark, tables_dir).fact_reviews)


def reviewer_segment_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer mart rows per (activity tier, impact tier)."""
    return audits.reviewer_segment_counts(
        _models(spark, tables_dir, stored=True).reviewer_analysis)


def cross_category_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed under two or more modelled categories, with the dimension's choice."""
    models = _models(spark, tables_dir)
    return audits.cross_category_products(models.raw, models.dim_products)


def product_listing_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each product kept one category and parent in the dimension; stored."""
    history = audits.product_listing_history(_models(spark, tables_dir).staged)
    return open_warehouse(spark).replace(history, "product_listing_history")


def edited_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews whose newest loadable line has another text, title, rating, votes or
    purchase flag; ingestion keeps the first version and discards such edits."""
    landed = _waiting_rows(spark, tables_dir, REVIEW_KEY)
    return audits.edited_reviews(read_table(spark, tables_dir, "reviews_raw"), landed)


def reviewer_name_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers seen under two or more names, whose mart rows repeat their totals."""
    return audits.reviewer_name_conflicts(_models(spark, tables_dir).known_product_reviews)


def keyword_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staged reviews mentioning each category keyword."""
    return audits.keyword_mentions(read_table(spark, tables_dir, "reviews_raw"))


def products_reviewed_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the ten others whose reviewers overlap most with its own."""
    reviews = _models(spark, tables_dir).known_product_reviews
    pairs = reviews.select("product_id", "reviewer_id").where("reviewer_id is not null").distinct()
    return related_products(open_warehouse(spark).replace(pairs, "product_reviewers"))


def sentiment_of_unrated_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of reviews without a rating, learned from the texts of rated reviews."""
    return sentiment_of_unrated(_models(spark, tables_dir).staged, open_warehouse(spark))


def review_volume_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per category and day, with days that are far off the two weeks before."""
    return monitoring.review_volume_anomalies(read_table(spark, tables_dir, "reviews_raw"))


def warehouse_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, rows, missing and different values of every column of every model; stored."""
    models = _models(spark, tables_dir, stored=True)
    frames = {name: models.staging_view(name) if kind == "view" else getattr(models, name) for name, kind, _ in MODEL_GRAPH}
    return models.store.replace(monitoring.model_catalog(spark, frames), "warehouse_catalog")


# -- checks -------------------------------------------------------------------------

def check_not_null_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every key declared not null (seven targets, 0 included)."""
    return quality.not_null_key_counts(_models(spark, tables_dir, stored=True))


def check_unique_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values seen more than once where the key is declared unique."""
    return quality.unique_key_violations(_models(spark, tables_dir, stored=True))


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, sentiment and impact values outside their accepted sets."""
    return quality.accepted_value_violations(_models(spark, tables_dir, stored=True))


def check_relationships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model keys missing from the model they must refer to."""
    return quality.relationship_violations(_models(spark, tables_dir, stored=True))


def check_value_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and positive ratios outside their declared inclusive ranges."""
    return quality.value_range_violations(_models(spark, tables_dir, stored=True))


def check_rating_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact reviews rated below 1 or above 5."""
    return quality.check_rating_range(_models(spark, tables_dir).known_product_reviews)


def check_review_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact reviews longer than 10,000 characters."""
    return quality.check_review_length(_models(spark, tables_dir).known_product_reviews)


def check_vote_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews more than three deviations from their product's mean helpful votes."""
    reviews = _models(spark, tables_dir).known_product_reviews
    stats = open_warehouse(spark).replace(marts.product_vote_stats(reviews), "product_vote_stats")
    return quality.check_vote_outliers(reviews, stats)


def check_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging views with missing ids, products, reviewers or ratings, with percentages."""
    return quality.check_completeness(read_table(spark, tables_dir, "reviews_raw"))


def check_freshness_job(spark: SparkSession, tables_dir: str,
                        now: dt.datetime | None = None) -> DataFrame:
    """Staging views whose newest load is more than 48 whole hours before ``now``."""
    return quality.check_freshness(read_table(spark, tables_dir, "reviews_raw"), now or utc_now())


def check_freshness_hour_field_job(spark: SparkSession, tables_dir: str,
                                   now: dt.datetime | None = None) -> DataFrame:
    """The freshness check comparing only the hour field of the age; it never fails."""
    return quality.check_freshness(read_table(spark, tables_dir, "reviews_raw"), now or utc_now(),
                                   use_hour_field=True)


def source_freshness_job(spark: SparkSession, tables_dir: str,
                         now: dt.datetime | None = None) -> DataFrame:
    """Each raw category graded pass, warn (over a day) or error (over two days)."""
    return quality.source_freshness(read_table(spark, tables_dir, "reviews_raw"), now or utc_now())


def data_quality_report_job(spark: SparkSession, tables_dir: str,
                            now: dt.datetime | None = None) -> DataFrame:
    """All 28 declared checks with violation counts and pass or fail."""
    now = now or utc_now()
    raw = read_table(spark, tables_dir, "reviews_raw")
    return quality.data_quality_report(ReviewModels(raw, now, _warehouse(spark, tables_dir)), now)


# -- file versions and landed lines -------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "landed_files"), read_table(spark, tables_dir, "file_ledger")


def _ingest_plan(spark: SparkSession, tables_dir: str, review_key: str = USER_KEY):
    """The parsed lines of the pending versions, stored, and what a run would do with each version."""
    landed, ledger = _landing(spark, tables_dir)
    registered = ledger_ops.register_versions(ledger, landed, utc_now())
    waiting = ingest.pending_lines(registered, read_table(spark, tables_dir, "review_lines"))
    parsed = open_warehouse(spark).replace(ingest.parsed_lines(waiting, review_key).drop("line"), "parsed_lines")
    return parsed, ingest.plan_ingestion(landed, registered, parsed)


def _waiting_rows(spark: SparkSession, tables_dir: str, review_key: str = USER_KEY) -> DataFrame:
    """Reviews that the next ingestion run would load, in all their lines."""
    parsed, plan = _ingest_plan(spark, tables_dir, review_key)
    return ingest.version_rows(spark, parsed, plan, ingest.load_stamps(plan, utc_now()))


def file_version_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file name: versions known, loaded and pending, and the newest version."""
    return ledger_ops.file_version_status(read_table(spark, tables_dir, "file_ledger"))


def category_from_filename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-table category of every known file name."""
    names = ledger_ops.known_file_names(*_landing(spark, tables_dir))
    return names.select("file_name", category_from_filename(F.col("file_name")).alias("category"))


def file_version_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed file differs from the newest version its name has in the ledger."""
    return ledger_ops.file_changes(*_landing(spark, tables_dir))


def version_is_new_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the ledger lacks each landed (path, hash)."""
    return ledger_ops.version_is_new(*_landing(spark, tables_dir))


def register_file_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after registering unknown landed versions as not loaded; stored."""
    landed, ledger = _landing(spark, tables_dir)
    registered = ledger_ops.register_versions(ledger, landed, utc_now())
    return _warehouse(spark, tables_dir).replace(registered, "file_ledger")


def pending_file_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions still to load after registration, numbered in load order."""
    landed, ledger = _landing(spark, tables_dir)
    return ledger_ops.pending_versions(ledger_ops.register_versions(ledger, landed, utc_now()))


def validate_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: blank, malformed and key-less line counts and whether it may load."""
    return ingest.validate_landed_files(read_table(spark, tables_dir, "review_lines"))


def bad_landed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine listing of every landed line that blocks its file; stored."""
    bad = ingest.bad_landed_lines(read_table(spark, tables_dir, "review_lines"))
    return _warehouse(spark, tables_dir).replace(bad, "quarantine_lines")


def normalize_review_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable landed line parsed into raw review columns with the loader's defaults."""
    return ingest.normalize_review_lines(read_table(spark, tables_dir, "review_lines"))


def landing_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on several loadable lines, with the winning line and distinct texts."""
    rows = _waiting_rows(spark, tables_dir)
    return ingest.landing_key_conflicts(rows)


def ingest_version_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an ingestion run does with each pending version: load order, line
    counts and status (load, bad, missing or blocked), without loading."""
    return ingest.version_report(spark, _ingest_plan(spark, tables_dir)[1])


# -- ingestion ------------------------------------------------------------------------

def _ingest(spark: SparkSession, tables_dir: str, review_key: str = USER_KEY):
    store = _warehouse(spark, tables_dir)
    result = ingest.ingest_landed_reviews(
        store, read_table(spark, tables_dir, "landed_files"),
        read_table(spark, tables_dir, "review_lines"), utc_now(), review_key)
    return store, result


def ingest_landed_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion job; returns the rows it appended to the raw table."""
    return _ingest(spark, tables_dir)[1].appended


def ingest_landed_reviews_review_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion keyed by review (hash of user, product and time) instead of user."""
    return _ingest(spark, tables_dir, REVIEW_KEY)[1].appended


def raw_after_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw table after ingestion: stored rows plus appended ones."""
    store, _ = _ingest(spark, tables_dir)
    return store.read("reviews_raw")


def ledger_after_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger as ingestion leaves it, loaded versions marked."""
    return _ingest(spark, tables_dir)[1].ledger


def review_refresh_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end run: ingest, build, check, log; returns the run log after the run."""
    return review_refresh_run(
        _warehouse(spark, tables_dir), read_table(spark, tables_dir, "landed_files"),
        read_table(spark, tables_dir, "review_lines"), utc_now())


def timed_build_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and check everything; result and run time of every model and check, as logged."""
    store = open_warehouse(spark, seeds=seed_paths(tables_dir, (*SEEDED, "run_results")))
    return timed_build_run(store, read_table(spark, tables_dir, "reviews_raw"), utc_now())


def replay_example_lines_job(spark: SparkSession, tables_dir: str,
                             now: dt.datetime | None = None) -> DataFrame:
    """The recorded example run from landed lines to check results, every number listed."""
    return replay_review_lines(open_warehouse(spark), read_table(spark, tables_dir, "example_lines"), now or utc_now())


# -- run log --------------------------------------------------------------------------

def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: model and test counters and the overall status from node results."""
    return runlog.run_summary(read_table(spark, tables_dir, "run_results"))


def node_run_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and check: results, failures, run times and the current series of failures."""
    return runlog.node_run_history(read_table(spark, tables_dir, "run_results"))


def upsert_run_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summaries upserted into the run log by run id; stored."""
    store = _warehouse(spark, tables_dir)
    summary = runlog.run_summary(read_table(spark, tables_dir, "run_results"))
    updated = runlog.upsert_run_log(store.read("run_log"), summary, utc_now())
    return store.replace(updated, "run_log")


# -- streams --------------------------------------------------------------------------

def _added(store: Warehouse, columns: list[str], raw: DataFrame) -> DataFrame:
    appended = store.read_appended("reviews_raw")
    if appended is None:
        appended = raw.limit(0).withColumn("file_hash", F.lit(""))
    return appended.select(*columns)


def ingest_reviews_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into the raw table in order of first fetch; the rows it added."""
    raw = read_table(spark, tables_dir, "reviews_raw")
    store = open_warehouse(spark, seeds=seed_paths(tables_dir, names=("reviews_raw",)))
    run_stream_ingest(spark, stream_path(tables_dir, "review_lines"), store, f"{store.root}/progress",
                      landed=read_table(spark, tables_dir, "landed_files"))
    return _added(store, RAW_COLUMNS, raw)


def ingest_compressed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the compressed files that arrived into the raw table; the rows it added."""
    raw = read_table(spark, tables_dir, "reviews_raw")
    store = open_warehouse(spark, seeds=seed_paths(tables_dir, names=("reviews_raw", "file_ledger")))
    run_archive_ingest(spark, stream_path(tables_dir, "landed_archives"), store, f"{store.root}/progress")
    return _added(store, [*RAW_COLUMNS[:-1], "file_hash", "category"], raw)


def fingerprint_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 and size of every compressed file that arrived: the version the ledger knows it by."""
    return fingerprints(read_table(spark, tables_dir, "landed_archives"))
