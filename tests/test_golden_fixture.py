"""End to end on nine hand-made review lines in three files, with expected
values worked out by hand: ingestion, marts, the 28 checks and both refresh
modes. All rows are made up for the test."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import tempfile

import pytest

from revstar.plans import incremental
from revstar.plans.ingest import ingest_landed_reviews
from revstar.plans.models import ReviewModels
from revstar.plans.quality import data_quality_report
from revstar.sources.warehouse import Warehouse

SB, GC, DM = "Subscription_Boxes.jsonl.gz", "Gift_Cards.jsonl.gz", "Digital_Music.jsonl.gz"
ABSENT = object()


def millis(text: str) -> int:
    when = dt.datetime.fromisoformat(text)
    return calendar.timegm(when.timetuple()) * 1000 + when.microsecond // 1000


def line(user, asin, parent, rating, votes, when, text) -> str:
    obj = {"user_id": user, "asin": asin, "parent_asin": parent, "rating": rating,
           "timestamp": millis(when), "text": text}
    if votes is not ABSENT:
        obj["helpful_vote"] = votes
    return json.dumps(obj)


LINES = {
    SB: [line("u1", "A", "PA", 5, 4, "2024-01-10 23:00:00.999", "Great box"),
         line("u2", "A", "PA", 2, ABSENT, "2024-03-05 12:00:00", "Late"),
         line("u1", "B", "PB", 1, 9, "2024-02-01 00:00:00", "Again"),
         line("u3", "C", "PC1", 3, None, "2024-02-15 08:00:00", None)],
    GC: [line("u1", "C", "PC2", 4, 2, "2024-02-20 10:00:00", "Easy to REDEEM"),
         line("u4", None, None, 5, 0, "2024-02-21 00:00:00", ""),
         line("u2", "C", "PC2", 2, 1, "2024-02-25 00:00:00", "No redemption")],
    DM: [line("u1", "D", "PD", 1, 0, "2024-03-12 01:00:00", "Mainstream download"),
         line("u5", "D", "PD", None, 0, "2024-03-13 00:00:00", "ok")],
}
LOAD_TIMES = {SB: dt.datetime(2024, 4, 1, 0), GC: dt.datetime(2024, 4, 1, 1),
              DM: dt.datetime(2024, 4, 1, 2)}


@pytest.fixture(scope="module")
def loaded(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="revstar-golden-"))
    rows = [(f"landing/{i:08x}_{name}", n + 1, text)
            for i, name in enumerate(LINES) for n, text in enumerate(LINES[name])]
    lines = spark.createDataFrame(rows, "source_path string, line_no bigint, line string")
    for i, name in enumerate(LINES):
        landed = spark.createDataFrame(
            [(f"landing/{i:08x}_{name}", name, f"{i:08x}" * 4, 100, LOAD_TIMES[name],
              "https://example.invalid/" + name)],
            "path string, filename string, hash string, size_bytes bigint, "
            "fetched_at timestamp_ntz, url string")
        ingest_landed_reviews(store, landed, lines, LOAD_TIMES[name])
    raw = store.read("reviews_raw")
    models = ReviewModels(raw, dt.datetime(2024, 4, 1, 3), store)
    return store, raw, models


def test_raw_keeps_first_row_per_user_and_category(loaded):
    _, raw, _ = loaded
    rows = raw.collect()
    assert len(rows) == 8
    u1_sb = [r for r in rows if r["category"] == "subscription_boxes" and r["review_id"] == "u1"]
    assert [r["asin"] for r in u1_sb] == ["A"]
    assert u1_sb[0]["unix_review_time"] == 1704927600999
    assert u1_sb[0]["review_time"] == dt.datetime(2024, 1, 10, 23, 0, 0)
    u2_sb = [r for r in rows if r["category"] == "subscription_boxes" and r["review_id"] == "u2"]
    assert u2_sb[0]["helpful_vote"] == 0 and u2_sb[0]["images"] == "[]"
    u3 = [r for r in rows if r["review_id"] == "u3"][0]
    assert u3["helpful_vote"] is None


def test_product_mart(loaded):
    _, _, models = loaded
    mart = {r["product_id"]: r for r in models.product_analysis.collect()}
    expected = {
        "A": (2, 3.5, 1, 1, 4, 6.5, 2.0, 2.0, 5.0),
        "C": (3, 3.0, 1, 1, 3, 13.5, 1.0, 3.0, None),
        "D": (2, 1.0, 0, 1, 0, 10.5, 0.0, 1.0, None),
    }
    assert set(mart) == set(expected)
    for product, values in expected.items():
        r = mart[product]
        got = (r["review_count"], r["avg_rating"], r["positive_reviews"], r["negative_reviews"],
               r["total_helpful_votes"], r["avg_review_length"],
               r["avg_helpful_votes_per_review"], r["latest_month_rating"],
               r["previous_month_rating"])
        assert got[:-1] == pytest.approx(values[:-1])
        assert got[-1] == (pytest.approx(values[-1]) if values[-1] is not None else None)
    assert mart["C"]["product_category"] == "gift_cards"


def test_fact_and_dimension(loaded):
    _, _, models = loaded
    fact = models.fact_reviews.collect()
    assert len(fact) == 7
    line4 = [r for r in fact if r["review_id"] == "u3"][0]
    assert line4["product_category"] == "gift_cards" and line4["sentiment"] == "neutral"
    dims = {r["product_id"]: r for r in models.dim_products.collect()}
    assert None in dims and dims["C"]["parent_asin"] == "PC2"


def test_reviewer_mart(loaded):
    _, _, models = loaded
    mart = {r["reviewer_id"]: r for r in models.reviewer_analysis.collect()}
    assert set(mart) == {"u1", "u2", "u3", "u5"}
    assert {r["reviewer_type"] for r in mart.values()} == {"casual_reviewer"}
    u1 = mart["u1"]
    assert u1["unique_products_reviewed"] == 3 and u1["total_helpful_votes"] == 6
    assert u1["avg_rating"] == pytest.approx(10 / 3)
    assert u1["rating_helpfulness_correlation"] == pytest.approx(0.960769, abs=1e-6)
    assert u1["median_helpful_votes"] == 2.0 and u1["reviewer_impact_category"] == "high_impact"
    assert mart["u2"]["rating_helpfulness_correlation"] is None
    assert mart["u2"]["median_helpful_votes"] == 0.5
    assert mart["u3"]["total_helpful_votes"] is None and mart["u3"]["median_helpful_votes"] is None
    assert mart["u5"]["avg_rating"] is None and mart["u5"]["median_helpful_votes"] == 0.0
    dims = {r["reviewer_id"]: r for r in models.dim_reviewers.collect()}
    assert dims["u1"]["reviewer_tenure_days"] == 61.0 and dims["u2"]["reviewer_tenure_days"] == 9.0


def test_three_checks_fail(loaded):
    _, _, models = loaded
    report = {r["check_name"]: r for r in
              data_quality_report(models, dt.datetime(2024, 4, 1, 3)).collect()}
    assert len(report) == 28
    failed = {name: r["violations"] for name, r in report.items() if r["status"] == "fail"}
    assert failed == {"not_null_dim_products_product_id": 1, "unique_fact_reviews_review_id": 2,
                      "completeness": 2}


def test_incremental_rerun_without_new_data(loaded):
    _, _, models = loaded
    target = models.product_analysis
    latest = {r["product_id"]: r for r in incremental.product_analysis_incremental(
        target, models.fact_reviews, as_of=dt.date(2024, 4, 1)).collect()}
    d = latest["D"]
    assert (d["review_count"], d["avg_rating"], d["negative_reviews"], d["avg_review_length"],
            d["latest_month_rating"]) == (1, None, 0, 2.0, 1.0)
    full = {r["product_id"]: r.asDict() for r in target.collect()}
    assert latest["A"].asDict() == full["A"] and latest["C"].asDict() == full["C"]
    recomputed = {r["product_id"]: r.asDict() for r in incremental.product_analysis_incremental(
        target, models.fact_reviews, mode="recompute",
        loaded_since=dt.datetime(2024, 4, 1, 3)).collect()}
    assert recomputed == full


def test_rerun_loads_nothing(loaded, spark):
    store, raw, _ = loaded
    before = raw.count()
    lines = spark.createDataFrame([("landing/00000000_" + SB, 1, LINES[SB][0])],
                                  "source_path string, line_no bigint, line string")
    landed = spark.createDataFrame(
        [("landing/00000000_" + SB, SB, "00000000" * 4, 100, LOAD_TIMES[SB], "u")],
        "path string, filename string, hash string, size_bytes bigint, "
        "fetched_at timestamp_ntz, url string")
    result = ingest_landed_reviews(store, landed, lines, dt.datetime(2024, 5, 1))
    assert result.appended.count() == 0 and store.read("reviews_raw").count() == before
    assert store.read("file_ledger").count() == 3


def test_build_refreshes_product_mart_from_watermark(spark):
    from revstar.plans.build import build_models
    store = Warehouse(spark, tempfile.mkdtemp(prefix="revstar-build-"))
    rows = [(f"landing/{i:08x}_{name}", n + 1, text)
            for i, name in enumerate(LINES) for n, text in enumerate(LINES[name])]
    lines = spark.createDataFrame(rows, "source_path string, line_no bigint, line string")
    schema = ("path string, filename string, hash string, size_bytes bigint, "
              "fetched_at timestamp_ntz, url string")

    def land(i, name):
        return spark.createDataFrame([(f"landing/{i:08x}_{name}", name, f"{i:08x}" * 4, 100,
                                       LOAD_TIMES[name], "u")], schema)
    ingest_landed_reviews(store, land(0, SB), lines, LOAD_TIMES[SB])
    build_models(store, store.read("reviews_raw"), dt.datetime(2024, 4, 1), "recompute")
    for i, name in [(1, GC), (2, DM)]:
        ingest_landed_reviews(store, land(i, name), lines, LOAD_TIMES[name])
    outcomes = build_models(store, store.read("reviews_raw"), dt.datetime(2024, 4, 2), "recompute")
    assert all(o.status == "success" for o in outcomes)
    refreshed = {r["product_id"]: r.asDict() for r in store.read("product_analysis").collect()}
    full = {r["product_id"]: r.asDict()
            for r in ReviewModels(store.read("reviews_raw")).product_analysis.collect()}
    assert refreshed.keys() == full.keys()
    for product in full:
        for column, value in full[product].items():
            assert refreshed[product][column] == (pytest.approx(value) if isinstance(value, float)
                                                  else value)
