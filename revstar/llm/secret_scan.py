"""Search for secrets in texts: known forms, and strings that look random."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.staging import stored

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
TOKEN = re.compile("[A-Za-z0-9+/_-]{20,}")
#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of common encodings, the smallest first.
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER,
             UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_")
SIZES = np.array([len(a) for a in ALPHABETS])
#: For each alphabet, the place of every byte in it.
PLACES = np.array([max(a.find(chr(b)), 0) for a in ALPHABETS for b in range(256)])
#: For every byte, one bit for each alphabet that has it, and the smallest alphabet in each set of such bits.
MEMBERS = np.array([sum((chr(b) in a) << i for i, a in enumerate(ALPHABETS)) for b in range(256)], dtype=np.uint8)
SMALLEST = np.array([max(0, (bits & -bits).bit_length() - 1) for bits in range(256)])
SEPARATORS = bytes(b for b in range(256) if b >= 128 or not chr(b).isalnum())
#: Least lengths of the classes in which strings are judged.
LENGTHS = (20, 28, 40, 64)
#: Steps in which likeness to a random string is counted.
STEPS = 1000

SPANS = "array<struct<start:int,kind:int,end:int>>"
STRINGS = "array<struct<start:int,end:int,length:int,step:int>>"
FOUND = f"doc_id bigint, known {SPANS}, tokens {STRINGS}"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of assigned values, access keys and long hexadecimal numbers."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def likeness(strings: np.ndarray) -> np.ndarray:
    """How well each row of ASCII codes passes for independent draws from its alphabet: the least of three p-values.

    The alphabet is the smallest of ALPHABETS that has all its characters. Chi-squared compares
    their counts with equal ones, the runs test counts changes between the halves of the
    alphabet, and the last test correlates neighbours.
    """
    rows, n = strings.shape
    alphabet = SMALLEST[np.bitwise_and.reduce(MEMBERS[strings], axis=1)]
    size = SIZES[alphabet]
    codes = PLACES[alphabet[:, None] * 256 + strings]
    places = codes + SIZES.max() * np.arange(rows)[:, None]
    counts = np.bincount(places.ravel(), minlength=SIZES.max() * rows).reshape(rows, SIZES.max())
    chi_squared = size / n * np.einsum("ij,ij->i", counts, counts) - n
    uniformity = (chi_squared - size + 1) / np.sqrt(2 * (size - 1) * (n - 1) / n)
    upper = codes >= size[:, None] / 2
    runs = (2 * np.count_nonzero(upper[:, 1:] != upper[:, :-1], axis=1) - n + 1) / math.sqrt(n - 1)
    centred = codes - (size[:, None] - 1) / 2
    correlation = np.einsum("ij,ij->i", centred[:, :-1], centred[:, 1:]) / ((size**2 - 1) / 12 * math.sqrt(n - 1))
    worst = np.abs([uniformity, runs, correlation]).max(axis=0) / math.sqrt(2)
    return np.array([math.erfc(z) for z in worst.tolist()])


def randomness(string: str) -> float:
    """The likeness of a single string."""
    return float(likeness(np.frombuffer(string.encode(), dtype=np.uint8)[None])[0])


def judged(string: str, start: int = 0) -> tuple[int, int, int, int]:
    """Start, end, length class and likeness in steps of ``string``."""
    length = LENGTHS[bisect_right(LENGTHS, len(string)) - 1]
    return start, start + len(string), length, min(int(randomness(string) * STEPS), STEPS - 1)


def ordinary_strings(texts: list[str | None]) -> dict[int, np.ndarray]:
    """For each length class, how many ordinary strings have each likeness in steps.

    They are the words of each whole text without the spaces between them and without tokens, cut into
    strings of that length; only an end too short for another one is left.
    """
    letters = [TOKEN.sub("", t or "").encode("utf-8", "surrogatepass").translate(None, SEPARATORS) for t in texts]
    counts = {}
    for length in LENGTHS:
        cut = b"".join(t[:len(t) // length * length] for t in letters)
        strings, counts[length] = np.frombuffer(cut, dtype=np.uint8).reshape(-1, length), np.zeros(STEPS, dtype=np.int64)
        for at in range(0, len(strings), 5000):  # bounds memory for very long texts
            steps = (likeness(strings[at:at + 5000]) * STEPS).astype(np.int64)
            counts[length] += np.bincount(np.minimum(steps, STEPS - 1), minlength=STEPS)
    return counts


def count_ordinary(docs: DataFrame) -> DataFrame:
    """(length, step, n): the ordinary strings in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, n in ordinary_strings(batch.column(0).to_pylist()).items():
                steps = np.flatnonzero(n)
                yield pa.record_batch([pa.array(np.full(len(steps), length)), pa.array(steps), pa.array(n[steps])],
                                      ["length", "step", "n"])
    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "length bigint, step bigint, n bigint")
            .groupBy("length", "step").agg(F.sum("n").alias("n")))


def scan_texts(docs: DataFrame) -> DataFrame:
    """Known secrets and long tokens of each text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {name: pa.list_(pa.struct([(field, pa.int32()) for field in fields])) for name, fields in (
            ("known", ("start", "kind", "end")), ("tokens", ("start", "end", "length", "step")))}
        for batch in batches:
            texts = [value.as_py() or "" for value in batch["text"]]
            found = {"known": map(known_secrets, texts),
                     "tokens": ([judged(m[0], m.start()) for m in TOKEN.finditer(t)] for t in texts)}
            arrays = []
            for name, rows in found.items():
                fields = [f.name for f in types[name].value_type]
                arrays.append(pa.array([[dict(zip(fields, row)) for row in r] for r in rows], types[name]))
            yield pa.record_batch([batch["doc_id"], *arrays], ["doc_id", *found])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, FOUND)


def least_steps(found: DataFrame, ordinary: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class, the least likeness from which tokens count as random.

    Tokens of a class are taken from the likeness on at which the ordinary strings of that length
    let expect at most ``false_share`` ordinary ones among them. Short strings tell less, so
    their bound is higher; without a safe one, it is out of reach.
    """
    tokens = found.select(F.explode("tokens").alias("s")).groupBy("s.length", "s.step").agg(F.count("*").alias("n"))
    counts: dict[tuple[int, bool], np.ndarray] = {(n, o): np.zeros(STEPS) for n in LENGTHS for o in (False, True)}
    for row in tokens.withColumn("ordinary", F.lit(False)).unionByName(ordinary.withColumn("ordinary", F.lit(True))).collect():
        counts[row["length"], row["ordinary"]][row["step"]] = row["n"]
    bounds = dict.fromkeys(LENGTHS, STEPS)
    for length in LENGTHS:
        judged_tokens, usual = (np.cumsum(counts[length, o][::-1])[::-1] for o in (False, True))
        expected = judged_tokens[0] * (usual + 1) / (usual[0] + 1)
        safe = np.flatnonzero((judged_tokens > 0) & (expected <= false_share * judged_tokens))
        if len(safe):
            bounds[length] = int(safe[0])
    return bounds


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text), as spans of code points with exclusive ends.

    Known forms are values assigned to a password, token or key, access keys, and hexadecimal
    numbers of 24 digits or more. Other tokens of 20 characters or more are added as ``random``
    where they overlap none of these and pass the randomness tests better than ordinary text
    does. Returns doc_id, the counts n_assign, n_access and n_hex, base_sha256 of the listed
    known spans, and all spans as text. A null text is empty; repeated rows are scanned each,
    further columns are ignored, and an empty table gives no rows.
    """
    found = stored(scan_texts(docs), "secrets")
    known = F.col("known")
    least = F.create_map(*[F.lit(x) for pair in least_steps(found, count_ordinary(docs), false_share).items() for x in pair])
    random = F.filter("tokens", lambda t: (t["step"] >= least[t["length"]]) & ~F.exists(
        known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    added = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"),
                                                   t["end"].alias("end")))

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda k: k["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.concat(known, added)).alias("spans"))
