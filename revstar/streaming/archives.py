"""Streaming ingestion of compressed review files, straight from their bytes.

Files arrive as rows (path, file_name, fetched_at, content). Structured Streaming
tracks in its checkpoint what it has processed. Each micro-batch:

1. fingerprints every file by the MD5 of its bytes and skips versions that the ledger
   marks as loaded or that were set aside before; of equal versions the first stays;
2. unpacks the others into lines; a file that is not complete gzip data of UTF-8 text,
   or holds a line that may not load, is set aside whole and blocks no other;
3. keeps the first row per (category, review_id) by arrival, then line, and drops keys
   already stored;
4. commits the new rows, the quarantined files and the ledger at once.

A batch that is replayed after a stop finds either nothing of its first attempt or all
of it, so no file is skipped or loaded twice.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.functions.columns import ts_literal
from revstar.functions.filenames import category_from_filename
from revstar.functions.review_json import REVIEW_KEY
from revstar.operators.relational import first_per_key, insert_if_absent, upsert_by_key
from revstar.plans.ingest import RAW_KEY, parsed_lines, review_rows, without_erased
from revstar.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, RAW_COLUMNS
from revstar.session import utc_now
from revstar.sources.warehouse import Warehouse

VERSION = ["file_name", "file_hash"]
QUARANTINE = "quarantine_files"
BROKEN = "not complete gzip data of UTF-8 text"
#: Characters of unpacked lines that are handed to Spark at once.
SLICE_CHARS = 4_000_000


def fingerprints(archives: DataFrame) -> DataFrame:
    """(path, file_name, fetched_at, file_hash, size_bytes) of compressed files."""
    return archives.select("path", "file_name", "fetched_at", F.md5("content").alias("file_hash"),
                           F.length("content").cast("bigint").alias("size_bytes"))


def _unpacked(path: str, content: bytes | None) -> Iterator[list[tuple]]:
    """Slices of (path, line_no, line, problem); a broken file ends with a row that says so."""
    rows, size, number = [], 0, 0
    try:
        if not content:
            raise EOFError
        with io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(content)), encoding="utf-8") as text:
            for number, line in enumerate(text, 1):
                rows.append((path, number, line.rstrip("\n"), None))
                size += len(line)
                if size >= SLICE_CHARS:
                    yield rows
                    rows, size = [], 0
    except (EOFError, OSError, zlib.error, UnicodeDecodeError):
        rows.append((path, number + 1, None, BROKEN))
    yield rows


def unpack(archives: DataFrame) -> DataFrame:
    """Lines of compressed files as (path, line_no, line, problem), unpacked in slices."""
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(*b.columns):
                for rows in _unpacked(path.as_py(), content.as_py()):
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                         names=["path", "line_no", "line", "problem"])

    return archives.select("path", "content").mapInArrow(run, "path string, line_no bigint, line string, problem string")


class ArchiveLoader:
    """``foreachBatch`` handler that loads a micro-batch of compressed files."""

    def __init__(self, store: Warehouse, review_key: str = REVIEW_KEY):
        self.store = store
        self.review_key = review_key

    def _new_files(self, batch: DataFrame, ledger: DataFrame) -> DataFrame:
        """First arrival of each version that is neither loaded nor set aside."""
        done = ledger.where("loaded_to_dw").select(*VERSION)
        aside = self.store.read_appended(QUARANTINE)
        if aside is not None:
            done = done.unionByName(aside.select(*VERSION))
        first = first_per_key(fingerprints(batch), VERSION, [F.col("fetched_at"), F.col("path")])
        return first.join(done, on=VERSION, how="left_anti")

    def _judged(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """``files`` with the first line that keeps each from loading, and the reason."""
        first = (lines.select("path", "line_no", F.coalesce("problem", "reason").alias("reason")).where("reason is not null")
                 .groupBy("path").agg(F.min(F.struct("line_no", "reason")).alias("first")))
        return files.join(first, on="path", how="left").select(*files.columns, "first.line_no", "first.reason")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, now = self.store, ts_literal(utc_now())
        ledger = store.read("file_ledger")
        if ledger is None:
            ledger = store.spark.createDataFrame([], LEDGER_SCHEMA)
        files = store.replace(self._new_files(batch, ledger), "arrived_files")
        unpacked = unpack(batch.join(files.select("path"), on="path", how="left_semi"))
        lines = store.replace(parsed_lines(unpacked, self.review_key).drop("line"), "arrived_lines")
        judged = store.replace(self._judged(files, lines), "judged_files")

        good = judged.where("reason is null").select("path", "file_name", "file_hash", "fetched_at")
        rows = review_rows(lines).join(good, on="path").select(
            "*", now.alias("_loaded_at"), F.col("file_name").alias("_source_file"),
            category_from_filename("file_name").alias("category")).select(
            *RAW_COLUMNS, "file_hash", "fetched_at", "path", "line_no")
        first = first_per_key(without_erased(store, rows), RAW_KEY, [F.col("fetched_at"), F.col("path"), F.col("line_no")])
        new_rows = store.replace(first.select(*RAW_COLUMNS, "file_hash"), "arrived_reviews")
        stored = store.read("reviews_raw")
        if stored is not None:
            new_rows = insert_if_absent(stored.select(*RAW_KEY), new_rows, RAW_KEY)

        versions = judged.select(*VERSION, F.col("path").alias("file_path"), now.alias("download_time"),
                                 F.col("reason").isNull().alias("loaded_to_dw"),
                                 F.lit(None).cast("string").alias("source_url"))
        store.commit(replaced={"file_ledger": upsert_by_key(ledger.select(*LEDGER_COLUMNS), versions, VERSION)},
                     appended={"reviews_raw": new_rows, QUARANTINE: judged.where("reason is not null")},
                     partition_by={"reviews_raw": ["category"]})


def run_archive_ingest(spark: SparkSession, archives: str, store: Warehouse, checkpoint: str,
                       review_key: str = REVIEW_KEY) -> None:
    """Load every compressed file that the Parquet table ``archives`` holds by now, and stop.

    All rows that wait form one micro-batch, so ``fetched_at`` orders them whatever Parquet
    file they are in. Run it again to load what has arrived since.
    """
    stream = spark.readStream.schema(spark.read.parquet(archives).schema).parquet(archives)
    query = (stream.writeStream.foreachBatch(ArchiveLoader(store, review_key))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
