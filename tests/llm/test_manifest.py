"""Merkle manifest against a tree built row by row."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from revstar.llm.manifest import build_manifest, id_bitmaps, popcount_directory, verify
from revstar.llm.ranks import numbered

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, at int, digest int"


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [joined(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    """Rows for sources of given sizes, with ids far apart, below zero and close together."""
    rows = []
    for place, (source, size) in enumerate(sizes.items()):
        ids = [(-5000 if i % 3 else 2**40) + i * 37 + place for i in range(size)]
        rows += [(i, source, None, i % 7, None if i % 5 == 0 else f"Text é {i}", "x", 1, 2) for i in ids]
    return rows


def test_every_row_proves_the_root(spark):
    rows = rows_of({"b": 300, None: 1, "": 16, "é": 17, "a": 33, **{f"s{i}": 2 for i in range(15)}})
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = build_manifest(docs)
    trees = defaultdict(list)
    for row in sorted(rows):
        trees[row[1]].append(leaf(row))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: root_of(trees[s]) for s in names}
    assert manifest.root == root_of([subroots[s] for s in names])
    changed = docs.withColumn("text", F.when(F.col("n_chars") == 3, F.upper("text")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in verify(manifest, changed).collect()}
    assert len(found) == len(rows)
    for row in rows:
        result = found[row[0]]
        same = row[3] != 3 or row[4] is None
        assert (result["leaf"], result["subroot"], result["verified"]) == (leaf(row), subroots[row[1]], same)
        assert (result["folded_root"] == manifest.root) == same


def test_repeated_null_and_unknown_ids(spark):
    first = (1, "a", None, 1, "one", None, None, None)
    other = (1, "a", None, 1, "two", None, None, None)
    unnamed = (None, "a", None, 1, "none", None, None, None)
    docs = spark.createDataFrame([first, first, other, unnamed], SCHEMA)
    manifest = build_manifest(docs)
    kept = min(leaf(first), leaf(other))
    assert manifest.root == kept
    unknown = spark.createDataFrame([(9, "b", None, 1, "new", None, None, None)], SCHEMA)
    found = [(r["leaf"], r["verified"]) for r in verify(manifest, docs.unionByName(unknown)).collect()]
    expected = [(kept, leaf(r) == kept) for r in (first, first, other)] + [(None, False)] * 2
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None
    assert verify(manifest, docs).count() == 0


def test_directory_in_steps_counts_the_ids_before(spark):
    ids = sorted({(i * i * 7919) % 10_000_019 - 4_000_000 for i in range(400)})
    blocks = id_bitmaps(spark.createDataFrame([("t", i) for i in ids], "tree string, id bigint"))
    before = {r["block"]: r["before"] for r in popcount_directory(blocks, widest=4).collect()}
    assert before == {i >> 10: sum(1 for j in ids if j >> 10 < i >> 10) for i in ids}


def test_numbered_ranges(spark):
    values = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("value")).repartition(5)
    assert all(r["value"] == r["place"] for r in numbered(values, [F.col("value")], "place").collect())
