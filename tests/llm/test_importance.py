"""Importance sampling and secret search against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from revstar.llm.importance import BUCKETS, importance_sample
from revstar.llm.secret_scan import find_secrets, ordinary_strings, randomness


def runs(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(r.encode()) % BUCKETS for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_sample_equals_plain_version(spark, odd_docs, odd_rows):
    target = spark.createDataFrame([(odd_rows[6][1],), (None,), ("é中文 and",)], "text string")
    ours, theirs = Counter(), Counter()
    for _, text in odd_rows:
        ours.update(runs(text))
    for row in target.collect():
        theirs.update(runs(row["text"]))
    expected = {}
    for doc_id, text in odd_rows:
        found = runs(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + BUCKETS)
                                            / ((ours[b] + 1) * (theirs.total() + BUCKETS)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected[doc_id] = [len(found), weight, score, None]
    long = sorted((i for i, (n, *_) in expected.items() if n >= 39), key=lambda i: (-expected[i][2], i))
    for rank, doc_id in enumerate(long[:len(long) // 4], 1):
        expected[doc_id][3] = rank
    found = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]]
             for r in importance_sample(odd_docs, target).collect()}
    assert found == expected


def test_sample_of_repeated_null_and_no_rows(spark, no_docs):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id bigint, text string")
    target = spark.createDataFrame([("word",)], "text string")
    found = importance_sample(docs, target, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert importance_sample(no_docs, target).count() == 0
    assert importance_sample(docs, target.where("false")).count() == 4


# All keys and passwords below are made up for the tests.

def test_known_secrets(spark, no_docs):
    texts = ["é my Password = 'hunter22' and api-key: none", "token:abc", "secret:token:abcdefgh", "ſecret=abcdefgh",
             "AKIA" + "A" * 15 + " AKIA" + "B" * 16, "x" + "0a" * 12 + " " + "0a" * 11 + "b", None, "", "API_KEY=" + "ab12" * 6]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, known string")
    found = {r["doc_id"]: r for r in find_secrets(docs).collect()}
    spans = ["assign:5:25", "", "", "", "access:20:40", "hex:1:25", "", "", "assign:0:32,hex:8:32"]
    assert [found[i]["spans"] for i in range(len(texts))] == spans
    assert [found[i]["base_sha256"] for i in range(len(texts))] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]
    assert (found[8]["n_assign"], found[8]["n_access"], found[8]["n_hex"]) == (1, 0, 1)
    assert find_secrets(no_docs).count() == 0


def test_random_strings_are_found_and_ordinary_ones_left_alone(spark):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ("the of and to in is that it was for on are as with his they at be this have from or had by not "
             "but what some we can out other were all there when up use your how said an each she").split()
    plain = ["internationalisation_of_documents", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "abcdefghijklmnopqrstuvwxyzabcdef",
             "getElementsByTagNameAndAttributeValue", "2024-01-01-2024-01-02-2024-01-03"]
    rows, planted = [], set()
    for i in range(200):
        text = " ".join(rng.choices(words, k=120))
        if i % 4 == 0:
            text += " " + "".join(rng.choices(letters, k=44))
            planted.add(i)
        elif i % 4 == 1:
            text += " " + plain[i // 4 % len(plain)]
        rows.append((i, text))
    found = {r["doc_id"] for r in find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()
             if "random" in r["spans"]}
    assert len(found & planted) >= 0.8 * len(planted)
    assert len(found - planted) <= 0.1 * len(found)


def test_ordinary_text_is_learned_from_whole_texts(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    draw = lambda n: "".join(rng.choices(letters, k=n))
    start = "the words at the start of each text look like a language " * 5
    # Where the words after the start are as random as the strings, these don't stand out.
    for rest, least, most in ((lambda: "and so do the others " * 40, 32, 40), (lambda: " ".join(draw(8) for _ in range(100)), 0, 2)):
        rows = [(i, f"{start}{rest()} {draw(44)}") for i in range(40)]
        found = find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).where("spans like '%random%'").count()
        assert least <= found <= most
    counts = ordinary_strings(["ab cd, " * 100, None, "é" + "x" * 19])
    assert {length: n.sum() for length, n in counts.items()} == {20: 20, 28: 14, 40: 10, 64: 6}


def test_randomness_is_low_for_each_kind_of_order():
    rng = random.Random(5)
    assert randomness("".join(rng.choices("0123456789abcdef", k=64))) > 0.01
    uneven = "".join(rng.choices("0123456789abcdef", weights=[9] * 4 + [1] * 12, k=64))
    alternating = "0f" * 8 + "1e2d3c4b5a697887" * 3
    rising = "".join(sorted(rng.choices("0123456789abcdef", k=64)))
    assert max(map(randomness, (uneven, alternating, rising))) < 0.001
