"""The file ledger: which content versions of which landed files are known,
and which of them are already loaded.

A version is a (file name, MD5 of the compressed bytes) pair. The ledger grows
with the landing history (a few rows per landing), not with review volume, so
ordering it in one window is cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.functions.columns import ts_literal
from revstar.functions.filenames import versioned_name
from revstar.schemas import LEDGER_COLUMNS


def newest_versions(ledger: DataFrame) -> DataFrame:
    """Per file name, the version with the latest download time (ties to the
    larger hash): file_name, newest_hash, newest_download, newest_loaded."""
    newest = ledger.groupBy("file_name").agg(
        F.max(F.struct("download_time", "file_hash", "loaded_to_dw")).alias("m"))
    return newest.select(
        "file_name", F.col("m.file_hash").alias("newest_hash"),
        F.col("m.download_time").alias("newest_download"),
        F.col("m.loaded_to_dw").alias("newest_loaded"))


def file_changes(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct landed (path, filename, hash): ``changed`` when the ledger
    has no version of the name or its newest version has another hash, and
    the versioned name the file lands under."""
    files = landed.select("path", "filename", "hash").distinct()
    newest = newest_versions(ledger).select(F.col("file_name").alias("filename"), "newest_hash")
    joined = files.join(newest, on="filename", how="left")
    return joined.select(
        "path", "filename", "hash",
        (F.col("newest_hash").isNull() | (F.col("newest_hash") != F.col("hash"))).alias("changed"),
        versioned_name("hash", "filename").alias("versioned_name"))


def register_versions(ledger: DataFrame, landed: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger plus one not-loaded row per landed (filename, hash) it lacks.

    A known version is never added again, loaded or not, whatever its path or
    fetch time. When a version is listed twice, its earliest fetch (then the
    smallest path) gives the path and URL. ``now`` stamps the new rows, or the
    microsecond after the newest stored time where the clock is behind it.
    """
    candidates = landed.groupBy(F.col("filename").alias("file_name"),
                                F.col("hash").alias("file_hash")).agg(
        F.min(F.struct("fetched_at", "path", "url")).alias("first"))
    unknown = candidates.join(ledger.select("file_name", "file_hash"),
                              on=["file_name", "file_hash"], how="left_anti")
    newest = ledger.agg(F.max("download_time").alias("t")).first()["t"]
    if newest is not None:
        now = max(now, newest + dt.timedelta(microseconds=1))
    added = unknown.select(
        "file_name", "file_hash", F.col("first.path").alias("file_path"),
        ts_literal(now).alias("download_time"), F.lit(False).alias("loaded_to_dw"),
        F.col("first.url").alias("source_url"))
    return ledger.select(*LEDGER_COLUMNS).unionByName(added)


def pending_versions(ledger: DataFrame) -> DataFrame:
    """Versions not loaded yet, numbered from 1 in load order: download time,
    then file name, then hash."""
    order = Window.orderBy("download_time", "file_name", "file_hash")
    return (ledger.where(~F.col("loaded_to_dw"))
            .select("file_path", "file_name", "file_hash",
                    F.row_number().over(order).cast("int").alias("load_order")))


def mark_loaded(ledger: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Set the loaded flag on every row whose path was loaded; flags already
    set stay set. ``loaded_paths`` has one column ``file_path``."""
    hits = loaded_paths.select("file_path").distinct().withColumn("_hit", F.lit(True))
    joined = ledger.join(hits, on="file_path", how="left")
    return joined.select(
        "file_name", "file_hash", "file_path", "download_time",
        (F.col("loaded_to_dw") | F.coalesce(F.col("_hit"), F.lit(False))).alias("loaded_to_dw"),
        "source_url")


def version_is_new(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct landed (path, hash): true when no ledger row has this
    exact path and hash, whatever its loaded flag."""
    files = landed.select("path", "hash").distinct()
    known = (ledger.select(F.col("file_path").alias("path"), F.col("file_hash").alias("hash"))
             .distinct().withColumn("_known", F.lit(True)))
    joined = files.join(known, on=["path", "hash"], how="left")
    return joined.select("path", "hash", F.col("_known").isNull().alias("is_new"))


def file_version_status(ledger: DataFrame) -> DataFrame:
    """Per file name: versions known, loaded and pending, and the newest."""
    counts = ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("loaded_to_dw")).alias("loaded"),
        F.count_if(~F.col("loaded_to_dw")).alias("pending"))
    return counts.join(newest_versions(ledger), on="file_name", how="inner").select(
        "file_name", "versions", "loaded", "pending", "newest_hash", "newest_download",
        "newest_loaded")


def known_file_names(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct file names of the landing and the ledger."""
    return (landed.select(F.col("filename").alias("file_name"))
            .unionByName(ledger.select("file_name")).distinct())
