"""Hand-worked histories, edits and failed builds. All rows are made up."""

from __future__ import annotations

import datetime as dt

from revstar.plans.audits import edited_reviews, product_listing_history
from revstar.plans.refresh import build_run
from revstar.plans.replay import replay_review_lines
from revstar.plans.runlog import node_run_history
from revstar.schemas import RAW_SCHEMA, RUN_LOG_SCHEMA
from revstar.sources.warehouse import Warehouse, open_warehouse


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 3, n)


def test_node_run_history(spark):
    rows = [("r1", "a", "fail", 1.0, day(1)), ("r2", "a", "success", 3.0, day(2)), ("r3", "a", "error", None, day(3)),
            ("r4", "a", "fail", 5.0, day(4)), ("r4", "a", "fail", 5.0, day(4)),
            ("r1", "b", "error", None, None), ("r2", "b", "fail", None, day(1)),
            ("r1", "c", "fail", 2.0, day(1)), ("r2", "c", "skipped", None, day(2))]
    found = node_run_history(spark.createDataFrame(
        rows, "run_id string, node_id string, status string, execution_seconds double, completed_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 4, 3, 3.0, 5.0, "fail", 2, day(3)),
        ("b", 2, 2, None, None, "fail", 2, None),
        ("c", 2, 1, 2.0, 2.0, "skipped", 0, None)]


def test_product_listing_history(spark):
    rows = [("p", "music", "x", day(1)), ("p", "music", "x", day(2)), ("p", "cards", "x", day(3)),
            ("p", "music", "x", day(3)), ("p", "music", "x", day(4)), ("q", "cards", None, day(1)),
            ("q", "cards", None, day(2)), ("q", "cards", "y", day(3)), (None, "cards", "y", day(3))]
    found = product_listing_history(spark.createDataFrame(
        rows, "product_id string, category string, parent_asin string, _loaded_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[3])) == [
        ("p", "music", "x", day(1), day(3)), ("p", "cards", "x", day(3), day(4)), ("p", "music", "x", day(4), None),
        ("q", "cards", None, day(1), day(3)), ("q", "cards", "y", day(3), None)]


def test_edited_reviews(spark):
    values = "review_text string, summary string, overall_rating double, helpful_vote int, verified_purchase boolean"
    stored = spark.createDataFrame(
        [("c", "1", "good", None, 5.0, 0, True), ("c", "2", "good", "t", 5.0, 0, True), ("c", "3", None, "t", 1.0, 0, None)],
        f"category string, review_id string, {values}")
    landed = spark.createDataFrame(
        [("c", "1", "f1", 1, 9, "good", "t", 5.0, 0, True), ("c", "1", "f2", 2, 1, "Good", None, 5.0, 3, True),
         ("c", "2", "f1", 1, 1, "bad", "t", 5.0, 0, True), ("c", "2", "f1", 1, 2, "good", "t", 5.0, 0, True),
         ("c", "3", "f1", 1, 3, None, "t", 1.0, 0, False), ("d", "1", "f1", 1, 4, "new", "t", 1.0, 0, False)],
        f"category string, review_id string, source_path string, load_order int, line_no bigint, {values}")
    assert sorted(map(tuple, edited_reviews(stored, landed).collect())) == [
        ("c", "1", ["review_text", "helpful_vote"], "good", "Good", "f2", 1),
        ("c", "3", ["verified_purchase"], None, None, "f1", 3)]


class BrokenStore(Warehouse):
    def replace(self, df, name, partition_by=None):
        if name == "dim_products":
            raise OSError("no space")
        return super().replace(df, name, partition_by)


def test_failed_build_is_logged(spark):
    store = BrokenStore(spark, open_warehouse(spark).root)
    store.replace(spark.createDataFrame([("old", day(1), "t", "s", "success", 8, 0, 0, 0, 0, "{}")], RUN_LOG_SCHEMA), "run_log")
    found = build_run(store, spark.createDataFrame([], RAW_SCHEMA), day(2), run_id="new")
    assert {r["model"]: r["status"] for r in found.collect() if r["status"] != "success"} == {
        "dim_products": "error", "fact_reviews": "skipped", "product_analysis": "skipped",
        "dim_reviewers": "skipped", "reviewer_analysis": "skipped"}
    log = {r["run_id"]: (r["status"], r["models_run"], r["models_skipped"], r["models_errored"], r["tests_run"])
           for r in store.read("run_log").collect()}
    assert log == {"old": ("success", 8, 0, 0, 0), "new": ("error", 3, 4, 1, 0)}


def test_replay_of_recorded_lines(spark):
    """Two files: the second one repeats a reviewer in another category; one rating is low."""
    rows = [("Gift_Cards.jsonl.gz", 1, '{"user_id":"u1","asin":"A","rating":5,"timestamp":1704927600000}', day(1)),
            ("Gift_Cards.jsonl.gz", 2, '{"user_id":"u2","asin":"A","rating":2,"timestamp":1704927600000}', day(1)),
            ("Gift_Cards.jsonl.gz", 3, '{"user_id":"u1","asin":"B","rating":1,"timestamp":1704927600000}', day(1)),
            ("Digital_Music.jsonl.gz", 1, '{"user_id":"u1","asin":"C","rating":0,"timestamp":1704927600000}', day(2))]
    recorded = spark.createDataFrame(rows + rows[:2], "file_name string, line_no bigint, line string, loaded_at timestamp_ntz")
    found = replay_review_lines(open_warehouse(spark), recorded, day(3)).collect()
    values = {(r["item"], r["measure"]): r["value"] for r in found}
    assert len(values) == len(found)
    assert (values["A", "review_count"], values["A", "avg_rating"]) == (2, 3.5)
    assert (values["C", "review_count"], values["C", "avg_rating"]) == (1, 0)
    assert ("B", "review_count") not in values
    assert values["u1", "total_reviews"] == 2
    assert values["unique_fact_reviews_review_id", "violations"] == 1
    assert values["rating_range", "violations"] == 1
