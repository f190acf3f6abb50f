"""Duplicate operators against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from revstar.llm.components import connected_components
from revstar.llm.exact_duplicates import directory, exact_duplicates
from revstar.llm.near_duplicates import band_rows, confirmed, most_different_bits, near_duplicates, parities
from revstar.llm.repeated_spans import _passages, remove_repeated_spans, window_routes
from revstar.llm.similar_lines import _candidates, similar_lines
from revstar.llm.staging import stored
from tests.llm.conftest import make_words


def test_exact_duplicates(odd_docs, odd_rows, no_docs):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in odd_rows}
    found = {r.doc_id: r for r in exact_duplicates(odd_docs, bucket_rows=4).collect()}
    assert found.keys() == plain.keys()
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), i == min(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_count_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    found = sorted(map(tuple, exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]


def test_directory_splits_only_overfull_buckets():
    depth, slots = directory({0: 9, 1: 9, 2: 1, 6: 3}, bits=3, bucket_rows=10)
    assert depth == 3 and slots[0] != slots[1]
    assert slots[2] == slots[3] and len(set(slots[4:])) == 1
    assert directory({0: 10**9}, bits=2, bucket_rows=10)[0] == 2


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    sets = {i: shingle_set(t) for i, t in odd_rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd_docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 40
    assert near_duplicates(no_docs).count() == 0


def test_signature_filters_follow_the_similarity():
    assert (band_rows(85), most_different_bits(85)) == (5, 26)
    for percent in (50, 80, 85, 95):
        rows, share = band_rows(percent), percent / 100
        assert (1 - share ** rows) ** (120 // rows) <= 1e-6
        differing = np.random.default_rng(percent).binomial(120, (1 - share) / 2, 1_000_000)
        assert (differing > most_different_bits(percent)).sum() <= 5


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 60, 3000):
        both, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (size, size // 5, size // 7))
        odd = [parities(np.concatenate([both, own])) for own in (a, b)]
        assert sum(((x ^ y) % 2**64).bit_count() for x, y in zip(*odd)) <= len(a) + len(b)


def test_few_pairs_are_sent_to_the_sets(spark):
    sets = stored(spark.range(3000).selectExpr("id", "transform(sequence(0, 19), x -> if(x < 18, x, x + id)) AS shingles"), "sets")
    pairs = spark.createDataFrame([(1, 2), (1, 900), (5, 5)], "a bigint, b bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
        links = confirmed(pairs, sets, 85)
        assert links._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") == 2
        assert sorted(map(tuple, links.collect())) == [(1, 2), (5, 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_connected_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 150)}


def test_repeated_spans(odd_docs, odd_rows, no_docs):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in remove_repeated_spans(odd_docs, length=50).collect()}
    assert found.keys() == {i for i, _ in odd_rows}
    for i, text in odd_rows:
        data, gone, own = (text or "").encode(), bytearray(len((text or "").encode())), []
        for at in range(len(data) - 49):
            if data[at:at + 50] in seen:
                gone[at:at + 50] = b"\1" * 50
            own.append(data[at:at + 50])
        seen.update(own)
        rest = bytes(c for c, g in zip(data, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(data), sum(gone), rest)
        assert found[i].n_spans == len(re.findall(b"\1+", gone))
        assert found[i].kept_sha256 == hashlib.sha256(rest).hexdigest()
    assert sum(r.n_removed for r in found.values()) > 1000
    assert remove_repeated_spans(no_docs).count() == 0


def test_copies_of_a_passage_are_sent_on_once(spark):
    passage = " ".join(make_words(7, 30))
    docs = spark.createDataFrame([(i, passage) for i in range(50, 0, -1)], "doc_id bigint, text string").coalesce(1)
    routes = [int(r) for r in set(window_routes(passage.encode(), 50)[0])]
    rows = _passages(docs.withColumn("routes", F.array(*map(F.lit, routes)).cast("array<bigint>")), 50).collect()
    assert {r.doc_id for r in rows if r.passage is not None} == {1}
    assert {r.doc_id for r in rows} == set(range(1, 51))
    assert sum(r.n_removed for r in remove_repeated_spans(docs, length=50).collect()) == 49 * len(passage)


def edit_distance(a, b, most=2):
    """Edits between two texts, or any number above ``most`` if there are more."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        if min(new) > most:  # the rows below can't hold less
            return most + 1
        row = new
    return row[-1]


def test_similar_lines(odd_docs, odd_rows, no_docs):
    lines = [(i, n, line) for i, t in odd_rows if t is not None and len(t) < 5000 for n, line in enumerate(t.split("\n"))]
    places: dict[str, list] = {}
    for i, n, line in lines:
        places.setdefault(line, []).append((i, n))
    near = {a: {b for b in places if a != b and min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) <= 2
                and edit_distance(a, b) <= (2 if min(len(a), len(b)) >= 20 else 1)} for a in places}
    docs = odd_docs.where("text is null or length(text) < 5000")
    found = {(r.doc_id, r.line_no): r for r in similar_lines(docs).collect()}
    assert found.keys() == {(i, n) for i, n, _ in lines}
    for i, n, line in lines:
        row, first = found[i, n], min(places[line])
        earlier = any(min(places[other]) < first for other in near[line])
        assert ((row.class_doc_id, row.class_line_no), row.copies, row.links) == (first, len(places[line]), len(near[line]))
        assert row.kept == ((i, n) == first and not earlier)
    assert sum(map(len, near.values())) >= 6
    assert similar_lines(no_docs).count() == 0


def test_short_lines_allow_fewer_edits(spark):
    rng = random.Random(6)
    lines = set()
    for size in [8, 9, 10, 11, 15, 18, 19, 20, 21, 22] * 2:
        line = "".join(rng.choices("abcdef ", k=size))
        for edits in (0, 1, 1, 1, 2, 2, 2, 3):
            changed = line
            for _ in range(edits):
                at = rng.randrange(len(changed))
                changed = changed[:at] + rng.choice(["", "x", changed[at] + "y"]) + changed[at + 1:]
            lines.add(changed)
    lines = sorted(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    found = {lines[r.doc_id]: r.links for r in similar_lines(docs).collect()}

    def linked(a: str, b: str) -> bool:
        shorter = min(len(a), len(b))
        return a != b and shorter >= 10 and abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= (2 if shorter >= 20 else 1)
    assert found == {a: sum(linked(a, b) for b in lines) for a in lines}
    assert sum(n for line, n in found.items() if len(line) < 20) > 20


def test_exact_duplicates_survive_long_chains_of_copies(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    assert near_duplicates(docs).where("component_id = 0").count() == 5000


def test_lines_seek_each_other_with_ids_alone(spark):
    texts = ["a line of thirty characters or", "a line of thirty characters oR", "a line of thirty characters", "something else of some length"]
    lines = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "id bigint, line string, size int")
    found = _candidates(lines.where("id <> 2"), 2)
    assert {tuple(r) for r in found.collect()} == {(0, 1)}
    assert {tuple(r) for r in _candidates(lines.where("id in (0, 2)"), 3).collect()} == {(2, 0)}
    plan = found._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    assert [plan.children().apply(i).output().length() for i in (0, 1)] == [2, 2]
