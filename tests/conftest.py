"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter

import pytest

from revstar.session import build_session
from revstar.sources.tables import INPUT_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="revstar-test-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": folder})
    yield session
    session.stop()


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(value, digits: int, as_json: bool = False):
    if as_json and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of_spark(df, columns=None, digits: int = 6, json_columns=()) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c], digits, c in json_columns) for c in columns)
                   for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns, digits: int = 6, json_columns=()) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(rec[c], digits, c in json_columns) for c in columns)] += 1
    return out


def assert_same_rows(actual: Counter, expected: Counter, label: str = ""):
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:5]
    extra = list((actual - expected).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected;"
        f"\n missing {missing}\n extra {extra}")
