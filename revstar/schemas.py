"""Column lists and types of the stored tables."""

from __future__ import annotations

RAW_COLUMNS = [
    "review_id", "asin", "parent_asin", "user_id", "reviewer_name", "review_text",
    "overall_rating", "summary", "unix_review_time", "review_time", "helpful_vote",
    "verified_purchase", "images", "_loaded_at", "_source_file", "category",
]

RAW_SCHEMA = (
    "review_id string, asin string, parent_asin string, user_id string, "
    "reviewer_name string, review_text string, overall_rating double, summary string, "
    "unix_review_time bigint, review_time timestamp_ntz, helpful_vote int, "
    "verified_purchase boolean, images string, _loaded_at timestamp_ntz, "
    "_source_file string, category string"
)

LEDGER_COLUMNS = ["file_name", "file_hash", "file_path", "download_time", "loaded_to_dw",
                  "source_url"]

LEDGER_SCHEMA = (
    "file_name string, file_hash string, file_path string, download_time timestamp_ntz, "
    "loaded_to_dw boolean, source_url string"
)

LINES_SCHEMA = "source_path string, line_no bigint, line string"

RUN_LOG_COLUMNS = [
    "run_id", "run_timestamp", "target", "schema", "status", "models_run",
    "models_skipped", "models_errored", "tests_run", "tests_failed", "invocation_args",
]

RUN_LOG_SCHEMA = (
    "run_id string, run_timestamp timestamp_ntz, target string, schema string, "
    "status string, models_run int, models_skipped int, models_errored int, "
    "tests_run int, tests_failed int, invocation_args string"
)

PRODUCT_ANALYSIS_COLUMNS = [
    "product_id", "product_category", "review_count", "avg_rating", "positive_reviews",
    "negative_reviews", "total_helpful_votes", "first_review_date", "last_review_date",
    "avg_review_length", "positive_review_ratio", "negative_review_ratio",
    "avg_helpful_votes_per_review", "latest_month_rating", "previous_month_rating",
]
