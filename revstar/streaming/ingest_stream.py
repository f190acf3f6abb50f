"""Streaming front end of ingestion.

Landed lines arrive as Parquet files (columns ``source_path, line_no, line``); all lines
of a landed file must arrive together. Structured Streaming tracks which files it
has processed in its checkpoint, so a restart neither skips nor repeats a
file. Each micro-batch:

1. counts every file's malformed and key-less lines; a file with any is set
   aside whole into the quarantine table and blocks nothing;
2. parses the other files' lines as the batch loader does (review_id is the
   user id, category from the file name without its hash prefix);
3. keeps the first row per (category, review_id) in arrival order - the landed
   file's first fetch where a manifest is given, else the arrival of the Parquet
   file; then path and line - and drops keys already stored;
4. appends the rows to the raw table, partitioned by category, in one commit with
   the lines set aside.

Steps 3 and 4 make a replayed batch append nothing twice. Files are
identified by path, not content hash, unlike the batch job's ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.functions.columns import ts_literal
from revstar.functions.filenames import category_from_filename, unversioned_name
from revstar.functions.review_json import USER_KEY
from revstar.operators.relational import ascending_nulls_last, first_per_key, insert_if_absent
from revstar.plans.ingest import bad_lines, file_counts, parsed_lines, review_rows, without_erased
from revstar.schemas import LINES_SCHEMA, RAW_COLUMNS
from revstar.session import utc_now
from revstar.sources.warehouse import Warehouse

RAW_KEY = ["category", "review_id"]
QUARANTINE = "quarantine_lines"


def landed_lines_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-line files of ``folder`` as a stream, with each file's path and
    arrival (modification) time."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(
        "source_path", "line_no", "line",
        F.col("_metadata.file_modification_time").alias("_arrived"),
        F.col("_metadata.file_path").alias("_file"))


class StreamBatchLoader:
    """``foreachBatch`` handler appending a micro-batch of landed lines."""

    def __init__(self, store: Warehouse, review_key: str = USER_KEY, landed: DataFrame | None = None):
        self.store = store
        self.review_key = review_key
        self.landed = landed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Validation, quarantine and load all read the stored rows, so each line is parsed once.
        parsed = parsed_lines(batch, self.review_key)
        bad = F.when(F.col("reason").isNotNull(), F.col("line"))
        self._load(self.store.replace(parsed.withColumn("line", bad), "stream_lines"))

    def _files(self, batch: DataFrame) -> DataFrame:
        """Per landed file whether it may load, and its first fetch if known."""
        files = file_counts(batch).select("source_path", "loadable")
        if self.landed is None:
            return files.withColumn("fetched_at", F.lit(None).cast("timestamp"))
        first = self.landed.groupBy(F.col("path").alias("source_path")).agg(F.min("fetched_at").alias("fetched_at"))
        return files.join(first, on="source_path", how="left")

    def _load(self, batch: DataFrame) -> None:
        files = self.store.replace(self._files(batch), "stream_files")
        rows = review_rows(batch).join(files.where("loadable"), on="source_path").select(
            "*", ts_literal(utc_now()).alias("_loaded_at"),
            unversioned_name("source_path").alias("_source_file"),
            category_from_filename(unversioned_name("source_path")).alias("category"))
        arrival = (["_arrived", "_file"] if self.landed is None
                   else [*ascending_nulls_last(F.col("fetched_at")), "source_path"])
        first = first_per_key(without_erased(self.store, rows), RAW_KEY, [F.col(c) if isinstance(c, str) else c for c in [*arrival, "line_no"]])
        stored = self.store.read("reviews_raw")
        new_rows = self.store.replace(first.select(*RAW_COLUMNS), "stream_batch")
        if stored is not None:
            new_rows = insert_if_absent(stored.select(*RAW_KEY), new_rows, RAW_KEY)
        aside = batch.join(files.where("not loadable"), on="source_path", how="left_semi")
        self.store.commit(appended={"reviews_raw": new_rows, QUARANTINE: self._not_listed(aside)},
                          partition_by={"reviews_raw": ["category"]})

    def _not_listed(self, lines: DataFrame) -> DataFrame:
        """Bad lines that the quarantine does not list yet."""
        listing = bad_lines(lines)
        stored = self.store.read_appended(QUARANTINE)
        if stored is not None:
            listing = listing.join(stored.select("source_path", "line_no"),
                                   on=["source_path", "line_no"], how="left_anti")
        return listing


def run_stream_ingest(spark: SparkSession, folder: str, store: Warehouse, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      review_key: str = USER_KEY, landed: DataFrame | None = None) -> None:
    """Process every file now in ``folder`` (available-now trigger) and stop.
    Run again later to pick up newly arrived files. ``landed`` (path, fetched_at)
    gives the order in which landed files count as arrived."""
    stream = landed_lines_stream(spark, folder, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(StreamBatchLoader(store, review_key, landed))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
