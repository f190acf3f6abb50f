"""Exact duplicate detection through an extendible hash index on shared files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.staging import new_folder, stored

INDEX = "key bigint, text_sha256 string, keep_id bigint, group_size bigint, bucket int"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text) -> F.Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def prefix(key, depth: int) -> F.Column:
    """The first ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(key, 64 - depth)


def directory(counts: dict[int, int], bits: int, bucket_rows: int) -> tuple[int, list[int]]:
    """Depth of the directory and the bucket of each of its slots.

    ``counts`` has the entries under each prefix of ``bits`` bits. It starts with two slots and
    doubles while a bucket is overfull; only overfull buckets split, so several slots may share one.
    """
    sums = [[counts.get(i, 0) for i in range(1 << bits)]]
    for _ in range(bits):
        sums.append([a + b for a, b in zip(sums[-1][::2], sums[-1][1::2])])
    sums.reverse()  # sums[d][p]: entries under the d-bit prefix p
    depth, slots = 0, [(0, 0)]  # the local depth and prefix of each slot's bucket
    while depth < bits and (not depth or any(sums[d][p] > bucket_rows for d, p in slots)):
        depth += 1
        slots = [(d + 1, 2 * p + low) if d == depth - 1 and (not d or sums[d][p] > bucket_rows) else (d, p)
                 for d, p in slots for low in (0, 1)]
    numbers = {bucket: i for i, bucket in enumerate(dict.fromkeys(slots))}
    return depth, [numbers[s] for s in slots]


def build_index(docs: DataFrame, bucket_rows: int = 200_000) -> DataFrame:
    """Index of the distinct normalised texts of ``docs`` (doc_id, text), stored by bucket.

    The directory is built from hashes alone. It sends every text to its bucket, where texts
    are compared byte by byte, so those whose hashes collide stay apart: they form a chain.
    Copies are combined before they are sent, so a text with very many copies makes no
    bucket large. Entries carry the smallest doc_id, the number of copies and the text's SHA-256.
    """
    spark = docs.sparkSession
    text = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("key", F.xxhash64("body"))
    hashes = stored(text.select("key").distinct(), "hashes")
    # The prefixes counted here, and so the directory, grow with hashes / bucket_rows.
    bits = max(1, (8 * hashes.count() // bucket_rows).bit_length())
    counts = {r[0]: r[1] for r in hashes.groupBy(prefix(F.col("key"), bits)).count().collect()}
    depth, slots = directory(counts, bits, bucket_rows)
    table = spark.createDataFrame(list(enumerate(slots)), "slot bigint, bucket int")
    path = new_folder(spark, "hash-index")
    (text.withColumn("slot", prefix(F.col("key"), depth)).join(F.broadcast(table), "slot")
     .groupBy("bucket", "key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
     .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size", "bucket")
     .repartition("bucket").sortWithinPartitions("bucket", "key", "keep_id")
     .write.partitionBy("bucket").parquet(path))
    return spark.read.schema(INDEX).parquet(path)


def exact_duplicates(docs: DataFrame, bucket_rows: int = 200_000) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the row of its text that stays.

    Texts are equal when identical after white-space runs are made single spaces; null
    equals empty. Returns doc_id, keep_id (smallest doc_id of the text), group_size, kept
    and text_sha256. Rows repeated with one doc_id are counted each and all kept; a null
    doc_id never stays where the text has another. Further columns are ignored; an empty
    table gives no rows.
    """
    index = build_index(docs, bucket_rows)
    body = normalised(F.col("text"))
    rows = docs.select("doc_id", F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
