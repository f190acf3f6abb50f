"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.components import connected_components
from revstar.llm.shingles import mix, shingles, sliced_words
from revstar.llm.staging import stored

PERMUTATIONS = 60
#: Highest probability that no band holds a linked pair together, and that the signature bits
#: of one differ too much.
MISSED_BY_BANDS, MISSED_BY_BITS = 1e-6, 5e-7
#: Pairs per member up to which all that share a band are compared at once.
PAIRS_PER_MEMBER = 5
#: Four words of 64 bits that hold the parities of a set, see ``parities``.
PARITIES = ["odd_0", "odd_1", "odd_2", "odd_3"]
SKETCH = ["low", "high", *PARITIES]


def band_rows(percent: int) -> int:
    """Most signature values per band with which bands find a pair at ``percent`` similarity."""
    values = 2 * PERMUTATIONS
    return max((rows for rows in range(1, values + 1) if values % rows == 0
                and (1 - (percent / 100) ** rows) ** (values // rows) <= MISSED_BY_BANDS), default=1)


def most_different_bits(percent: int) -> int:
    """In how many of the lowest signature bits two sets at ``percent`` similarity may differ.

    Each bit differs for half of the values that the sets do not share.
    """
    bits, differs = 2 * PERMUTATIONS, (1 - percent / 100) / 2
    beyond, most = 1.0, -1
    while beyond > MISSED_BY_BITS and most < bits:
        most += 1
        beyond -= comb(bits, most) * differs ** most * (1 - differs) ** (bits - most)
    return most


def min_max_signature(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation: two samples per hash."""
    low = np.full(len(multipliers), 2**32 - 1, dtype=np.uint32)
    high = np.zeros(len(multipliers), dtype=np.uint32)
    keys = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(keys), 4096):
        hashed = multipliers[:, None] * keys[None, i:i + 4096]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values; equal keys mark candidates."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
    return keys.view(np.int64)


def low_bits(signature: np.ndarray) -> list[int]:
    """The lowest bit of every signature value, as two numbers."""
    return [int(x) for x in np.packbits((signature & 1).astype(np.uint8).reshape(2, -1), axis=1, bitorder="little")
            .astype(np.int64) @ (1 << 8 * np.arange(-(-PERMUTATIONS // 8), dtype=np.int64))]


def parities(values: np.ndarray) -> list[int]:
    """Deal a set over 256 slots and say of each slot whether it got an odd number of values.

    What two sets have in common cancels out, so at least as many values differ as slots do.
    """
    odd = np.bincount((values & np.uint64(255)).astype(np.int64), minlength=256).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).tolist()


def sketches(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal shingle sets), band keys, low signature bits
    and parities of each document. A band has ``rows`` signature values."""
    multipliers = np.random.default_rng(7).integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, ids, bands, bits = [], [], [], []
            for words in sliced_words(b.column(1).to_pylist()):
                values = np.unique(shingles(words, width))
                sizes.append(len(values))
                ids.append(blake2b(values.tobytes(), digest_size=16).hexdigest() if len(values) else None)
                signature = min_max_signature(values, multipliers)
                bands.append(band_keys(signature, rows) if len(values) else None)
                bits.append(low_bits(signature) + parities(values))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(bands, pa.list_(pa.int64())), *(pa.array(x, pa.int64()) for x in zip(*bits))],
                names=["doc_id", "n_shingles", "set_id", "bands", *SKETCH])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id string, bands array<bigint>, "
             + ", ".join(f"{x} bigint" for x in SKETCH))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) with the distinct shingle hashes of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                sets = [np.unique(shingles(words, width)).view(np.int64)
                        for words in sliced_words(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["id", "shingles"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "id bigint, shingles array<bigint>")


def _may_link(percent: int) -> str:
    """What two members must meet before their sets are fetched: sets that could not reach the
    similarity if they had all their ``shared`` shingles in common, or that differ in too many
    parities, never do, and signatures that differ more hardly ever do."""
    common = "least(shared, other_shared)"
    differing = " + ".join(f"bit_count({x} ^ other_{x})" for x in PARITIES)
    return (f"{100 + percent} * ({differing}) <= {100 - percent} * (n + other_n) and "
            f"100 * {common} >= {percent} * (n + other_n - {common}) and "
            f"bit_count(low ^ other_low) + bit_count(high ^ other_high) <= {most_different_bits(percent)}")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of at least ``percent``.

    The pairs are stored first: Spark then knows their size and sends few of them to the sets,
    once for either end, so that only the sets of pairs are shuffled.
    """
    pairs = stored(pairs.select("a", "b"), "pairs")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"), ["a", "b"]))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def shared_shingles(sets: DataFrame) -> DataFrame:
    """(id, shared): how many shingles of each set occur in at least one other set."""
    single = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1")
              .groupBy("id").agg(F.count("*").alias("single")))
    return sets.select("id", F.size("shingles").alias("n")).join(single, "id", "left").select(
        "id", F.expr("n - coalesce(single, 0)").alias("shared"))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Enough confirmed links between ``members`` (band, id, n, shared and sketch) to connect all that are linked.

    Comparing all members of a band grows with the square of its size. So each band first
    compares its members with one center: the one with the least text of its own, as the text
    that the others were made from has. Members that a confirmed path joins need no more
    comparisons. While that halves the open pairs, further rounds take a center among the
    members in the smallest groups so far; the last round compares every remaining pair.
    """
    found = before = None
    groups = members.withColumn("component", F.col("id"))
    while True:
        # Members that are alone with their group in a band have nothing left to compare.
        own = groups.groupBy("band", "component").agg(F.count("*").alias("n_own"))
        sizes = own.groupBy("band").agg(
            F.sum("n_own").alias("n_all"), F.sum(F.col("n_own") * F.col("n_own")).alias("squares"),
            F.count("*").alias("n_groups")).where("n_groups > 1")
        open_pairs, rows = sizes.agg(F.sum(F.expr("(n_all * n_all - squares) / 2")), F.sum("n_all")).first()
        if not open_pairs:
            break
        last = open_pairs <= PAIRS_PER_MEMBER * rows or (before is not None and 2 * open_pairs > before)
        before = open_pairs
        left = groups.join(sizes.select("band", "n_all"), "band")
        other = left.select("band", F.col("id").alias("b"), F.col("component").alias("c"),
                            *(F.col(x).alias(f"other_{x}") for x in ("n", "shared", *SKETCH)))
        if last:
            pairs = left.withColumnRenamed("id", "a").join(other, "band").where("a < b and component <> c")
        else:
            centers = left.join(own, ["band", "component"]).groupBy("band").agg(
                F.max(F.struct(-F.col("n_own"), F.col("shared") / F.col("n"), "n", "id")).alias("top")).select(
                "band", F.col("top.id").alias("b"))
            pairs = (left.withColumnRenamed("id", "a").join(centers.join(other, ["band", "b"]), "band")
                     .where("component <> c"))
        pairs = pairs.where(_may_link(percent)).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = stored(confirmed(pairs, sets, percent), "links")
        found = links if found is None else found.unionByName(links)
        if last:
            break
        labels = connected_components(found)
        # Groups only grow, so a band whose members are all in one group stays settled.
        groups = stored(left.select(*members.columns).join(labels.withColumnRenamed("node", "id"), "id", "left").select(
            *members.columns, F.coalesce("component", "id").alias("component")), "groups")
    return found


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Groups of near-duplicate documents of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``width`` words. Documents with a Jaccard
    similarity of at least ``percent`` are linked. Candidates share a band of their min-max
    signature, whose bands are cut to ``percent``: a linked pair is missed with a probability
    of about one in a million. Every link is confirmed on the whole sets. Documents with equal sets are
    compared once. Returns doc_id, n_shingles, component_id (smallest doc_id that links
    lead to) and kept. Null, empty and blank texts have no shingles and stay alone; repeated
    rows with one doc_id count as one document; a row without doc_id is returned as kept and
    alone; further columns are ignored; an empty table gives no rows.
    """
    sketch = stored(sketches(docs, width, band_rows(percent)), "sketches")
    known = sketch.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    member = stored(known.join(classes, "set_id"), "members")
    sketched = member.where("doc_id = id").withColumnRenamed("n_shingles", "n")
    # Most bands hold one document. Only what tells documents apart is shuffled to find the others.
    bands = sketched.select("id", "n", "low", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    meeting = stored(bands.join(shared.select("band"), "band").distinct(), "bands")
    members = stored(meeting.join(sketched.select("id", "n", *SKETCH).distinct(), ["id", "n", "low"])
                     .select("band", "id", "n", *SKETCH), "members")
    # Stored first: where they are few, Spark sends the ids to the texts instead of shuffling these.
    involved = stored(members.select(F.col("id").alias("doc_id")).distinct(), "involved")
    texts = docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(shingle_sets(texts, width), "shingles")
    # Most of a set must occur elsewhere, or it has no partner.
    able = stored(shared_shingles(sets), "shared")
    members = members.join(able, "id").where(f"100 * shared >= {percent} * n")
    links = _links(members, sets, percent)
    labels = (classes.select("id", F.col("id").alias("component")).limit(0) if links is None
              else connected_components(links).withColumnRenamed("node", "id"))
    found = (member.select("doc_id", "id").distinct().join(labels, "id", "left")
             .select("doc_id", F.coalesce("component", "id").alias("component_id")))
    return sketch.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
