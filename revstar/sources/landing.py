"""Reading landed files: JSON lines with their line numbers, and the content
fingerprint (MD5 of the compressed bytes) that names a file version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Largest file that is hashed as one value, and bytes read at once from larger ones.
VALUE_BYTES, CHUNK_BYTES = 2**30, 2**24


def scan_jsonl(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of gzip or plain JSON-lines files as (source_path, line_no, line).

    Text sources expose no row index, so line numbers are derived exactly and
    in a distributed way: every line gets a ``monotonically_increasing_id``,
    which is consecutive within one file split (a gzip file is one split; a
    large plain file is several). Per split, the first id and the line count
    are aggregated; a window over the splits of a file, in file-offset order,
    gives each split its number of preceding lines. The window sees one row
    per split, never the lines themselves. Lines are kept as text so a
    malformed line can be reported instead of silently parsed.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"))
    splits = text.groupBy("source_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines"))
    earlier = (Window.partitionBy("source_path").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("source_path", "_block", "_first_id",
                           F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = text.join(splits, on=["source_path", "_block"], how="inner")
    return numbered.select(
        "source_path",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
        "line")


def _streamed_md5(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MD5 of each file, read in chunks."""
    for batch in batches:
        hashes = []
        for path in batch["path"]:
            system, name = fs.FileSystem.from_uri(path.as_py().replace("file:/", "file:///", 1))
            digest = hashlib.md5()
            with system.open_input_stream(name, compression=None) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digest.update(chunk)
            hashes.append(digest.hexdigest())
        yield pa.record_batch([batch["path"], pa.array(hashes, pa.string()), batch["size_bytes"]],
                              ["path", "hash", "size_bytes"])


def file_fingerprint(spark: SparkSession, paths: list[str] | str, most_bytes: int = VALUE_BYTES) -> DataFrame:
    """MD5 and size of each file's bytes as (path, hash, size_bytes).

    Spark holds a whole file in one value, which cannot exceed 2 GiB. Files over ``most_bytes``
    are read in chunks by the executors instead, through a file system that Arrow knows
    (local or mounted folders, HDFS, S3, GCS).
    """
    files = spark.read.format("binaryFile").load(paths)
    whole = files.where(F.col("length") <= most_bytes).select(
        "path", F.md5("content").alias("hash"), F.col("length").alias("size_bytes"))
    large = files.where(F.col("length") > most_bytes).select("path", F.col("length").alias("size_bytes"))
    return whole.unionByName(large.mapInArrow(_streamed_md5, "path string, hash string, size_bytes bigint"))
