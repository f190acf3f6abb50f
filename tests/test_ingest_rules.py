"""Rules of ingestion on lines, names and clocks that would lose or repeat data. All lines are made up."""

from __future__ import annotations

import datetime as dt
from revstar.plans.ingest import classify_lines, ingest_landed_reviews, normalize_review_lines
from revstar.sources.ledger import register_versions

NOW = dt.datetime(2025, 7, 1)
LINES = {
    '{"user_id":"a","asin":"p"}': None,
    '  {"user_id":"a"} ': None,
    '{"user_id":"a","user_id":"b"}': None,
    '{"user_id":"a","end of line":2}': None,
    '{"user_id":"a"} {"user_id":"b"}': "malformed",
    '{"user_id":"a"} junk}': "malformed",
    '{"user_id":"a"},"x":{"user_id":"b"}': "malformed",
    '{"user_id":"a"': "malformed",
    '["user_id"]': "malformed",
    '"{}"': "malformed",
    '{"user_id":"a"}],[{"user_id":"b"}': "malformed",
    '{"user_id":"a"},"landed line":{"user_id":"b"}': "malformed",
    '{"asin":"p"}': "missing_user_id",
    '': None,
}


def line_table(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(p, i + 1, x) for p, lines in files.items() for i, x in enumerate(lines)],
                                 "source_path string, line_no bigint, line string")


def landed_table(spark, names: list[str]):
    return spark.createDataFrame([(f"landing/{n}", n, f"{i:032x}", 1, NOW, None) for i, n in enumerate(names)],
                                 "path string, filename string, hash string, size_bytes bigint, "
                                 "fetched_at timestamp_ntz, url string")


def test_a_line_loads_only_as_one_object(spark):
    lines = line_table(spark, {"f": list(LINES)})
    assert {r.line: r.reason for r in classify_lines(lines).collect()} == LINES
    found = {r.line_no: r.user_id for r in normalize_review_lines(lines).collect()}
    assert found == {1: "a", 2: "a", 3: "b", 4: "a"}
