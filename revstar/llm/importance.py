"""Sampling of documents that resemble a target text, by importance weights of hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.ranks import numbered
from revstar.llm.staging import stored

BUCKETS = 10_000
#: Maps ASCII letters to lower case and all other ASCII bytes but digits to spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32
                   for b in range(256))


def run_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern for each number of words; the space before a run and the one after it bound it."""
    return [regex.compile(rb" ([^ ]+(?: [^ ]+){%d})(?= )" % more) for more in range(longest)]


def run_buckets(text: str | None, patterns: list[regex.Pattern]) -> list[np.ndarray]:
    """Buckets of the runs of words in ``text``, repeats included: one array for each pattern.

    With separators collapsed to single spaces, each run is one span of the bytes, so
    overlapping matches give the runs as they are hashed, without joining words.
    """
    line = b" %b " % b" ".join((text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split())
    return [np.fromiter(map(zlib.crc32, map(itemgetter(1), p.finditer(line, overlapped=True))), np.uint32) % BUCKETS
            for p in patterns]


def hashed_runs(docs: DataFrame, longest: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its words, and the buckets of its runs of up to
    ``longest`` words as little-endian unsigned 16-bit integers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(longest)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [run_buckets(text.as_py(), patterns) for text in part["text"]]
                yield pa.record_batch(
                    [part["doc_id"], pa.array([len(f[0]) for f in found], pa.int64()),
                     pa.array([np.concatenate(f).astype("<u2").tobytes() for f in found], pa.binary())],
                    ["doc_id", "n_words", "buckets"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, n_words bigint, buckets binary")


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many runs fall into each bucket. Every task sends at most one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for value in batch["buckets"]:
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    sums = runs.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source,
    both with one run added to every bucket; rounded down."""
    all_target, all_source = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist())], dtype=np.int64)


def importance_weights(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Mean gain of each document's runs, rounded down; 0 without runs."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), "<u2") for value in batch["buckets"]]
            yield pa.record_batch(
                [batch["doc_id"], batch["n_words"], pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])
    return runs.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                      longest: int = 2, seed: int = 7) -> DataFrame:
    """Draw documents of ``docs`` (doc_id, text) so that they resemble ``target`` (text).

    Of the documents with ``least_words`` words or more, ``percent`` percent are drawn without
    replacement: each gets its weight plus a random value that depends only on ``seed`` and
    doc_id, and the highest scores win, ties by the smaller doc_id. Returns every document's
    doc_id, n_features, weight, score and rank (from 1; null if not drawn).

    A null text has no words. A null doc_id draws its random value as an empty one and comes last
    among ties. Rows repeated with one doc_id have one score and are drawn each. Further columns
    are ignored; an empty ``docs`` gives no rows, and an empty ``target`` prefers rare words.
    """
    runs = stored(hashed_runs(docs, longest), "word-runs")
    wanted = hashed_runs(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), longest)
    weighed = importance_weights(runs, bucket_gains(bucket_counts(wanted), bucket_counts(runs)))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 2**32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    place = numbered(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    ranked = place.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).drop("n_words")
