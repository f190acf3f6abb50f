"""Results worked out by hand from a few rows, which are made up for the tests."""

from __future__ import annotations

import datetime as dt

from revstar.plans import incremental, marts, quality
from revstar.plans.build import build_models
from revstar.plans.jobs import stg_gift_cards_job
from revstar.plans.models import ReviewModels
from revstar.plans.refresh import timed_build_run
from revstar.schemas import LEDGER_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from revstar.sources.ledger import file_changes, version_is_new
from revstar.sources.warehouse import open_warehouse

MARCH, MAY = dt.datetime(2025, 3, 9), dt.datetime(2025, 5, 20)
LOADED = dt.datetime(2025, 6, 1)


def raw_table(spark, rows: list[dict]):
    blank = dict.fromkeys(RAW_COLUMNS) | {"images": "[]", "_loaded_at": LOADED, "category": "gift_cards", "_source_file": "f"}
    return spark.createDataFrame([tuple((blank | {"review_id": f"r{i}", "user_id": "u"} | row)[n] for n in RAW_COLUMNS)
                                  for i, row in enumerate(rows)], RAW_SCHEMA)


def test_keyword_and_helpful_flags(spark):
    texts = ["Please REDEEM it", "redeeming", "red eem", None, ""]
    votes = [0, 1, None, -1, 7]
    cards = ReviewModels(raw_table(spark, [{"review_text": t, "helpful_vote": v} for t, v in zip(texts, votes)]))
    found = {r["review_id"]: r for r in cards.staging_view("stg_gift_cards").collect()}
    assert [found[f"r{i}"]["mentions_redemption"] for i in range(5)] == [True, True, False, False, False]
    assert [found[f"r{i}"]["is_helpful"] for i in range(5)] == [False, True, False, False, True]
    music = ReviewModels(raw_table(spark, [{"review_text": t, "category": "digital_music"} for t in
                                           ("Mainstream", "Down load", "DOWNLOADS and streams", None)]))
    found = {r["review_id"]: (r["mentions_streaming"], r["mentions_download"])
             for r in music.staging_view("stg_digital_music").collect()}
    assert [found[f"r{i}"] for i in range(4)] == [(True, False), (False, False), (True, True), (False, False)]
    boxes = ReviewModels(raw_table(spark, [{"review_text": "ab c", "category": "subscription_boxes"}]))
    assert boxes.staging_view("stg_subscription_boxes").first()["review_length"] == 4


def test_a_published_view_can_be_read_by_name(spark, tmp_path):
    raw_table(spark, [{"review_text": "redeem"}, {"category": "digital_music"}]).write.parquet(f"{tmp_path}/reviews_raw.parquet")
    stg_gift_cards_job(spark, str(tmp_path))
    assert spark.sql("select review_id from stg_gift_cards where mentions_redemption").collect() == [("r0",)]


def test_previous_month_skips_gaps_and_puts_undated_reviews_last(spark):
    rows = [{"asin": "A", "review_time": t, "overall_rating": r}
            for t, r in ((MAY, 2.0), (MARCH, 5.0), (MARCH, 4.0), (None, 1.0))]
    found = {r["review_month"]: (r["review_count"], r["monthly_avg_rating"], r["previous_month_rating"])
             for r in marts.monthly_product_ratings(ReviewModels(raw_table(spark, rows)).known_product_reviews).collect()}
    assert found == {dt.datetime(2025, 3, 1): (2, 4.5, None), dt.datetime(2025, 5, 1): (1, 2.0, 4.5), None: (1, 1.0, 2.0)}


def test_bad_values_are_reported(spark):
    table = spark.createDataFrame([("a", "x", 0.5), ("b", "y", 1.5), ("c", "y", None), (None, None, -0.5)],
                                  "k string, v string, n double")
    assert quality.check_accepted_values(table, "v", ["x"], "t.v").collect() == [("t.v", "y", 2)]
    assert quality.check_relationships(table, "k", table.where("n > 0"), "k", "t.k").collect() == [("t.k", "c")]
    assert sorted(quality.check_between(table, "n", 0, 1, "k", "t.n").collect(), key=str) == [
        ("t.n", "b", 1.5), ("t.n", None, -0.5)]


def test_new_changed_reverted_and_unchanged_files(spark):
    def version(name: str, digit: str, day: int, loaded: bool = True) -> tuple:
        return name, digit * 32, f"landing/{digit * 8}_{name}", dt.datetime(2025, 1, day), loaded, None
    ledger = spark.createDataFrame([version("same", "a", 1), version("changed", "a", 1), version("reverted", "a", 1),
                                    version("reverted", "b", 2)], LEDGER_SCHEMA)
    names = {"same": "a", "changed": "b", "reverted": "a", "new": "a"}
    landed = spark.createDataFrame([(f"landing/{d * 8}_{n}", n, d * 32) for n, d in names.items()],
                                   "path string, filename string, hash string")
    changes = {r["filename"]: (r["changed"], r["versioned_name"]) for r in file_changes(landed, ledger).collect()}
    assert changes == {"same": (False, "aaaaaaaa_same"), "changed": (True, "bbbbbbbb_changed"),
                       "reverted": (True, "aaaaaaaa_reverted"), "new": (True, "aaaaaaaa_new")}
    fresh = {r["path"].split("_")[1]: r["is_new"] for r in version_is_new(landed, ledger).collect()}
    assert fresh == {"same": False, "changed": True, "reverted": False, "new": True}


def test_refresh_from_monthly_sums_equals_a_full_build(spark):
    old = [{"asin": a, "review_time": t, "overall_rating": r, "helpful_vote": 1}
           for a, t, r in (("A", MARCH, 5.0), ("A", None, 1.0), ("B", MAY, 3.0), (None, MAY, 2.0))]
    new = [{"asin": "A", "review_time": MARCH, "overall_rating": 2.0, "category": "digital_music"},
           {"asin": "C", "review_time": MAY, "overall_rating": 4.0}]
    new = [row | {"_loaded_at": LOADED + dt.timedelta(days=1), "review_id": f"n{i}"} for i, row in enumerate(new)]
    store, everything = open_warehouse(spark), raw_table(spark, old + new)
    build_models(store, raw_table(spark, old), LOADED, incremental.RECOMPUTE)
    build_models(store, everything, LOADED, incremental.RECOMPUTE)
    refreshed = {r["product_id"]: r for r in store.read("product_analysis").collect()}
    full = {r["product_id"]: r for r in ReviewModels(everything).product_analysis.collect()}
    assert refreshed == full
    assert (refreshed["A"]["review_count"], refreshed["A"]["product_category"], refreshed["A"]["latest_month_rating"],
            refreshed["A"]["previous_month_rating"]) == (3, "digital_music", 1.0, 3.5)
    assert store.read("added_product_months").count() == 2


def test_every_model_and_check_has_its_run_time(spark):
    store = open_warehouse(spark)
    rows = timed_build_run(store, raw_table(spark, [{"asin": "A", "overall_rating": 9.0}]), LOADED).collect()
    assert len(rows) == 36 and all(r["execution_seconds"] >= 0 for r in rows)
    ended = {r["node_id"]: r["completed_at"] for r in rows}
    assert ended["model.reviews.dim_products"] <= ended["model.reviews.fact_reviews"]
    assert max(t for n, t in ended.items() if n.startswith("model.")) <= ended["test.reviews.test_rating_range"]
    assert {r["status"] for r in rows if r["node_id"] == "test.reviews.test_rating_range"} == {"fail"}
    assert store.read("run_log").first()["tests_run"] == 28
