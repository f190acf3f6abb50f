"""Boundary cases of the column rules, checks, ledger and loader, on small
rows built here. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from revstar.functions.columns import reviewer_tier, sentiment
from revstar.functions.filenames import category_from_filename
from revstar.operators.aggregates import pearson_corr
from revstar.operators.relational import first_per_key, upsert_by_key
from revstar.plans import audits, marts, quality
from revstar.plans.ingest import ingest_landed_reviews, normalize_review_lines
from revstar.sources.ledger import register_versions
from revstar.sources.warehouse import Warehouse

NOW = dt.datetime(2025, 7, 15)
RAW = ("review_id string, asin string, user_id string, reviewer_name string, "
       "review_text string, overall_rating double, helpful_vote int, "
       "_loaded_at timestamp_ntz, category string")
FACT = ("review_id string, product_id string, reviewer_id string, reviewer_name string, "
        "overall_rating double, review_time timestamp_ntz, helpful_vote int, review_length int, "
        "product_category string, sentiment string, review_month timestamp_ntz")


def test_category_from_filename(spark):
    names = ["Gift_Cards.jsonl.gz", "meta_Digital_Music.jsonl", "Meta_X.jsonl.gz", ".gz",
             "dir/sub/Subscription_Boxes.jsonl.gz", "Handmade_Products.jsonl.gz"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(category_from_filename("n")).collect()]
    assert got == ["gift_cards", "digital_music", "meta_x", "unknown", "subscription_boxes",
                   "handmade_products"]


def test_sentiment_and_tiers(spark):
    df = spark.createDataFrame([(0.0, 3), (2.0, 4), (2.5, 10), (4.0, 11), (6.0, 0), (None, None)],
                               "r double, p int")
    rows = df.select(sentiment("r").alias("s"), reviewer_tier("p").alias("t")).collect()
    assert [r.s for r in rows] == ["negative", "negative", "neutral", "positive", "positive",
                                   "neutral"]
    assert [r.t for r in rows] == ["casual_reviewer", "active_reviewer", "active_reviewer",
                                   "power_reviewer", "casual_reviewer", "casual_reviewer"]


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_vote_outliers_boundary(spark):
    when = dt.datetime(2024, 1, 1)
    eleven = [(f"r{i}", "P", "u", None, 5.0, when, 0, 1, "gift_cards", "positive", when)
              for i in range(10)] + [("hot", "P", "u", None, 5.0, when, 100, 1, "gift_cards",
                                      "positive", when)]
    fact = _fact(spark, eleven)
    out = quality.check_vote_outliers(fact, marts.product_vote_stats(fact)).collect()
    assert [r.review_id for r in out] == ["hot"]
    assert out[0].z_score == pytest.approx(3.015113, abs=1e-6)
    assert marts.product_vote_stats(_fact(spark, eleven[1:])).count() == 0


def test_review_length_boundary(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [("a", "P", "u", None, 5.0, when, 0, 10000, "gift_cards", "positive", when),
            ("b", "P", "u", None, 5.0, when, 0, 10001, "gift_cards", "positive", when)]
    assert [r.review_id for r in quality.check_review_length(_fact(spark, rows)).collect()] == ["b"]


def test_freshness_boundaries(spark):
    rows = [("r", "P", "u", None, "t", 5.0, 0, NOW - dt.timedelta(hours=h), c)
            for h, c in [(48, "subscription_boxes"), (49, "gift_cards"), (72, "digital_music")]]
    raw = spark.createDataFrame(rows, RAW)
    stale = {r.table_name: r.hours_since_load for r in quality.check_freshness(raw, NOW).collect()}
    assert stale == {"stg_gift_cards": 49, "stg_digital_music": 72}
    assert quality.check_freshness(raw, NOW, use_hour_field=True).count() == 0
    graded = [("r", "P", "u", None, "t", 5.0, 0, NOW - dt.timedelta(hours=h), c)
              for h, c in [(12, "subscription_boxes"), (36, "gift_cards"), (60, "digital_music")]]
    status = {r.category: r.status for r in
              quality.source_freshness(spark.createDataFrame(graded, RAW), NOW).collect()}
    assert status == {"subscription_boxes": "pass", "gift_cards": "warn", "digital_music": "error"}


def test_empty_staging_passes(spark):
    raw = spark.createDataFrame([], RAW)
    assert quality.check_completeness(raw).count() == 0
    assert quality.check_freshness(raw, NOW).count() == 0


def test_constant_ratings_give_null_correlation_across_partitions(spark):
    rows = [(4.0, float(i % 7)) for i in range(196)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(4)
    assert df.agg(pearson_corr(F.col("x"), F.col("y")).alias("c")).first().c is None
    varied = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5)], "x double, y double")
    assert varied.agg(pearson_corr(F.col("x"), F.col("y")).alias("c")).first().c > 0.9


def test_null_month_is_the_latest(spark):
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    rows = [("a", "P", "u", None, 1.0, jan, 0, 1, "gift_cards", "negative", dt.datetime(2024, 1, 1)),
            ("b", "P", "u", None, 5.0, feb, 0, 1, "gift_cards", "positive", dt.datetime(2024, 2, 1)),
            ("c", "P", "u", None, 3.0, None, 0, 1, "gift_cards", "neutral", None)]
    row = marts.product_analysis(_fact(spark, rows)).first()
    assert (row.latest_month_rating, row.previous_month_rating) == (3.0, 5.0)


def test_reviewer_under_two_names_gets_two_equal_rows(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [("a", "P", "u", "Ann", 5.0, when, 1, 1, "gift_cards", "positive", when),
            ("b", "Q", "u", "Anne", 3.0, when, 2, 1, "gift_cards", "neutral", when)]
    fact = _fact(spark, rows).withColumn("is_helpful", F.lit(True))
    from revstar.plans.core import dim_reviewers
    mart = marts.reviewer_analysis(fact, dim_reviewers(fact, NOW)).collect()
    assert sorted(r.reviewer_name for r in mart) == ["Ann", "Anne"]
    assert {(r.total_reviews, r.unique_products_reviewed) for r in mart} == {(2, 2)}
    conflicts = audits.reviewer_name_conflicts(fact).collect()
    assert [(c.reviewer_id, c.names, c.reviews) for c in conflicts] == [("u", 2, 2)]


def test_first_per_key_and_upsert(spark):
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), (None, 5, "x"), (None, 3, "y")],
                               "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {"k": "early", None: "y"}
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(upsert_by_key(target, updates, ["k"]).collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_loader_defaults_absent_versus_null(spark):
    # Made-up landed lines: absent keys take defaults, explicit nulls stay NULL.
    lines = [json.dumps({"user_id": "u1", "rating": 5}),
             json.dumps({"user_id": "u2", "rating": 5.0, "helpful_vote": None,
                         "verified_purchase": None, "images": None}),
             "   ", '{"user_id": "u3", "rating": 4', json.dumps({"title": "no user"}), "[1, 2]"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)],
                               "source_path string, line_no bigint, line string")
    rows = {r.user_id: r for r in normalize_review_lines(df).collect()}
    assert set(rows) == {"u1", "u2"}
    assert (rows["u1"].helpful_vote, rows["u1"].verified_purchase, rows["u1"].images) == (0, False, "[]")
    assert (rows["u2"].helpful_vote, rows["u2"].verified_purchase, rows["u2"].images) == (None, None, "null")
    assert rows["u1"].overall_rating == rows["u2"].overall_rating == 5.0


LANDED = ("path string, filename string, hash string, size_bytes bigint, "
          "fetched_at timestamp_ntz, url string")
LEDGER = ("file_name string, file_hash string, file_path string, download_time timestamp_ntz, "
          "loaded_to_dw boolean, source_url string")


def test_ledger_versions_same_changed_reverted(spark):
    ledger = spark.createDataFrame([], LEDGER)
    t = dt.datetime(2025, 1, 1)

    def landing(h):
        return spark.createDataFrame([(f"landing/{h[:8]}_G.jsonl.gz", "G.jsonl.gz", h, 1, t, "u")] * 2,
                                     LANDED)
    ledger = register_versions(ledger, landing("a" * 32), t)
    assert ledger.count() == 1
    ledger = register_versions(ledger, landing("a" * 32), t)
    assert ledger.count() == 1
    ledger = register_versions(ledger, landing("b" * 32), t)
    assert ledger.count() == 2
    ledger = register_versions(ledger, landing("a" * 32), t)
    assert ledger.count() == 2


def test_bad_file_stays_pending_and_blocks_later_versions(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="revstar-edge-"))
    good = json.dumps({"user_id": "u1", "asin": "A", "rating": 5})
    lines = spark.createDataFrame(
        [("landing/aaaaaaaa_G.jsonl.gz", 1, good),
         ("landing/bbbbbbbb_G.jsonl.gz", 1, good), ("landing/bbbbbbbb_G.jsonl.gz", 2, '{"user_id"'),
         ("landing/cccccccc_G.jsonl.gz", 1, json.dumps({"user_id": "u9", "asin": "B"}))],
        "source_path string, line_no bigint, line string")
    landed = spark.createDataFrame(
        [(f"landing/{c * 8}_G.jsonl.gz", "G.jsonl.gz", c * 32, 1, dt.datetime(2025, 1, i + 1), "u")
         for i, c in enumerate("abc")], LANDED)
    result = ingest_landed_reviews(store, landed, lines, dt.datetime(2025, 2, 1))
    assert [v.status for v in result.plan.versions] == ["load", "bad", "blocked"]
    assert [r.user_id for r in result.appended.collect()] == ["u1"]
    flags = {r.file_hash[0]: r.loaded_to_dw for r in store.read("file_ledger").collect()}
    assert flags == {"a": True, "b": False, "c": False}


def test_cluster_sizing():
    from revstar.session import cluster_conf, shuffle_partitions_for
    assert shuffle_partitions_for(100 * 1024 ** 4, 8000) == 409600
    assert shuffle_partitions_for(1, 8) == 16
    assert cluster_conf(10 ** 12, 64)["spark.sql.shuffle.partitions"] == "3726"
    assert cluster_conf(10 ** 12, 64, shuffled_bytes=10 ** 11)["spark.sql.shuffle.partitions"] == "373"
    assert cluster_conf(10 ** 12, 64, shuffled_bytes=0)["spark.sql.shuffle.partitions"] == "128"


def test_loading_only_blank_lines_appends_nothing(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="revstar-edge-"))
    lines = spark.createDataFrame([("landing/aaaaaaaa_G.jsonl.gz", 1, "   ")],
                                  "source_path string, line_no bigint, line string")
    landed = spark.createDataFrame(
        [("landing/aaaaaaaa_G.jsonl.gz", "G.jsonl.gz", "a" * 32, 1, dt.datetime(2025, 1, 1), "u")],
        LANDED)
    result = ingest_landed_reviews(store, landed, lines, dt.datetime(2025, 2, 1))
    assert result.appended.count() == 0
    assert [r.loaded_to_dw for r in store.read("file_ledger").collect()] == [True]
