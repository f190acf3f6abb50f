"""Ingestion: landed review lines to the raw review table, once per content
version, first row per key wins.

Order of work in :func:`ingest_landed_reviews`:

1. register landed versions unknown to the ledger (and store that ledger);
2. parse the lines of the pending versions once and store them as rows;
3. number the versions in load order and count each file's blank, malformed and
   key-less lines - only these per-file counts reach the driver;
4. load every version ordered before the first bad one: keep the first row per
   (category, review_id), drop keys already stored (the deduplicated batch is
   stored first, so Spark knows its size);
5. append the rows to the raw table, partitioned by category, and store the ledger
   with the loaded versions marked; one commit makes both visible.

A run that stops before that commit leaves the versions pending and none of their
rows visible; the next run loads them.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.functions.filenames import category_from_filename
from revstar.functions.review_json import (
    MALFORMED, MISSING_USER_ID, USER_KEY, is_blank, line_problem, parse_line, review_columns,
)
from revstar.operators.relational import first_per_key, insert_if_absent
from revstar.schemas import LEDGER_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from revstar.sources.ledger import mark_loaded, pending_versions, register_versions
from revstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_KEY = ["category", "review_id"]
#: Stored table of the reviewers whose reviews were erased and may not come back.
ERASED = "erased_reviewers"


# -- line-level work ------------------------------------------------------------

def parsed_lines(lines: DataFrame, review_key: str = USER_KEY) -> DataFrame:
    """``lines`` with a blank flag, the reason for a line that blocks its file (``malformed`` or
    ``missing_user_id``), and the raw review columns, filled with the loader's defaults."""
    parsed = lines.select("*", parse_line("line").alias("_v"))
    return parsed.select(*lines.columns, is_blank("line").alias("blank"),
                         line_problem("line", F.col("_v")).alias("reason"),
                         *review_columns("line", F.col("_v"), review_key))


def review_rows(parsed: DataFrame) -> DataFrame:
    """The parsed lines that hold a review."""
    return parsed.where(F.col("reason").isNull() & ~F.col("blank"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their blank flag and, for a line that blocks its file, the reason."""
    return parsed_lines(lines).select("source_path", "line_no", "line", "blank", "reason")


def file_counts(parsed: DataFrame) -> DataFrame:
    """Per landed file: lines, blank, malformed and key-less line counts, and
    whether it may load (blank lines do not block)."""
    counts = parsed.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("reason") == MALFORMED).alias("malformed_lines"),
        F.count_if(F.col("reason") == MISSING_USER_ID).alias("missing_user_lines"))
    return counts.select("*", ((F.col("malformed_lines") == 0)
                               & (F.col("missing_user_lines") == 0)).alias("loadable"))


def validate_landed_files(lines: DataFrame) -> DataFrame:
    """The line counts of every landed file (see :func:`file_counts`)."""
    return file_counts(classify_lines(lines))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Every parsed line that blocks its file, with the reason, as landed."""
    return parsed.where(F.col("reason").isNotNull()).select("source_path", "line_no", "reason", "line")


def bad_landed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line that blocks its file, with the reason, as landed."""
    return bad_lines(classify_lines(lines))


def normalize_review_lines(lines: DataFrame, review_key: str = USER_KEY) -> DataFrame:
    """Every JSON-object line with a user id, parsed into raw review columns
    with the loader's defaults; no keys, ledger or deduplication."""
    return review_rows(parsed_lines(lines, review_key)).drop("line", "blank", "reason")


# -- version planning ---------------------------------------------------------------

@dataclass
class VersionPlan:
    """What one run does with each pending version."""
    file_path: str
    file_name: str
    file_hash: str
    load_order: int
    lines: int
    blank_lines: int
    malformed_lines: int
    missing_user_lines: int
    status: str  # load, bad, missing, blocked


@dataclass
class IngestPlan:
    """The registered ledger and the decision for every pending version."""
    registered: DataFrame
    versions: list[VersionPlan] = field(default_factory=list)

    @property
    def to_load(self) -> list[VersionPlan]:
        return [v for v in self.versions if v.status == "load"]

    @property
    def first_bad(self) -> VersionPlan | None:
        return next((v for v in self.versions if v.status in ("bad", "missing")), None)


def pending_lines(registered: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed lines of the versions in a ledger that wait to be loaded."""
    waiting = registered.where("not loaded_to_dw").select(F.col("file_path").alias("source_path")).distinct()
    return lines.join(waiting, on="source_path", how="left_semi")


def plan_ingestion(landed: DataFrame, registered: DataFrame, parsed: DataFrame) -> IngestPlan:
    """Decide which pending versions of the ``registered`` ledger load: those
    ordered before the first version with a malformed or key-less line among its
    ``parsed`` lines. A file
    without lines loads empty if the landing lists it; otherwise it is missing and
    blocks as well. Only one small row per pending version is collected."""
    pending = pending_versions(registered)
    counts = file_counts(parsed)
    listed = landed.select(F.col("path").alias("file_path")).distinct().withColumn("_listed", F.lit(True))
    joined = (pending.join(counts, pending.file_path == counts.source_path, "left")
              .join(listed, "file_path", "left"))
    rows = joined.select("file_path", "file_name", "file_hash", "load_order",
                         F.coalesce("lines", F.lit(0)).alias("lines"),
                         F.coalesce("blank_lines", F.lit(0)).alias("blank_lines"),
                         F.coalesce("malformed_lines", F.lit(0)).alias("malformed_lines"),
                         F.coalesce("missing_user_lines", F.lit(0)).alias("missing_user_lines"),
                         (F.col("source_path").isNull() & F.col("_listed").isNull()).alias("missing")).collect()
    plan = IngestPlan(registered)
    blocked = False
    for r in sorted(rows, key=lambda r: r["load_order"]):
        if blocked:
            status = "blocked"
        elif r["missing"]:
            status, blocked = "missing", True
        elif r["malformed_lines"] or r["missing_user_lines"]:
            status, blocked = "bad", True
        else:
            status = "load"
        plan.versions.append(VersionPlan(
            r["file_path"], r["file_name"], r["file_hash"], r["load_order"], r["lines"],
            r["blank_lines"], r["malformed_lines"], r["missing_user_lines"], status))
    return plan


def version_report(spark: SparkSession, plan: IngestPlan) -> DataFrame:
    """One row per pending version: load order, line counts and what the run
    does with it (``load``, ``bad``, ``missing`` or ``blocked``)."""
    return spark.createDataFrame(
        [(v.file_path, v.file_name, v.file_hash, v.load_order, v.lines, v.blank_lines,
          v.malformed_lines, v.missing_user_lines, v.status) for v in plan.versions],
        "file_path string, file_name string, file_hash string, load_order int, lines bigint, "
        "blank_lines bigint, malformed_lines bigint, missing_user_lines bigint, status string")


def load_stamps(plan: IngestPlan, now: dt.datetime) -> dict[str, dt.datetime]:
    """One load time per loaded version, increasing in load order."""
    return {v.file_path: now + dt.timedelta(microseconds=i)
            for i, v in enumerate(plan.to_load)}


def version_rows(spark: SparkSession, parsed: DataFrame, plan: IngestPlan,
                 stamps: dict[str, dt.datetime]) -> DataFrame:
    """Parsed rows of the versions to load, with category, source file, load
    time, and the version order and line number that decide first-wins."""
    versions = spark.createDataFrame(
        [(v.file_path, v.file_name, v.load_order, stamps[v.file_path]) for v in plan.to_load],
        "file_path string, _source_file string, load_order int, _loaded_at timestamp_ntz")
    joined = review_rows(parsed).join(versions, parsed.source_path == versions.file_path, "inner")
    return joined.withColumn("category", category_from_filename(F.col("_source_file"))).select(
        *RAW_COLUMNS, "load_order", "line_no", "source_path")


def without_erased(store: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` without those of reviewers whose erasure the store has on record."""
    erased = store.read(ERASED)
    return rows if erased is None else rows.join(erased.select("user_id"), on="user_id", how="left_anti").select(rows.columns)


def first_rows(rows: DataFrame) -> DataFrame:
    """First row per (category, review_id) by version order, then line."""
    first = first_per_key(rows, RAW_KEY, [F.col("load_order"), F.col("line_no")])
    return first.select(*RAW_COLUMNS)


def landing_key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys on two or more loadable lines, with the winning line and the
    number of distinct texts (NULL counted as one)."""
    return (rows.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct("load_order", "line_no", "source_path")).alias("w"),
        (F.count_distinct("review_text")
         + F.max(F.col("review_text").isNull().cast("int")).cast("long")).alias("distinct_texts"))
        .where(F.col("lines") >= 2)
        .select(*RAW_KEY, "lines", F.col("w.source_path").alias("winner_path"),
                F.col("w.line_no").alias("winner_line_no"), "distinct_texts"))


# -- the job ------------------------------------------------------------------------

@dataclass
class IngestResult:
    """Rows a run appended, the ledger it left, and its plan."""
    appended: DataFrame
    ledger: DataFrame
    plan: IngestPlan

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per pending version of the run with its outcome."""
        return version_report(spark, self.plan)


def ingest_landed_reviews(store: Warehouse, landed: DataFrame, lines: DataFrame,
                          now: dt.datetime, review_key: str = USER_KEY) -> IngestResult:
    """Register the landing, load every loadable pending version into the
    store's raw table once and mark it in the ledger.

    The ledger and raw table are the store's ``file_ledger`` and
    ``reviews_raw``; the new rows and the loaded flags are committed together.
    """
    spark = store.spark
    ledger = store.read("file_ledger")
    if ledger is None:
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    raw = store.read("reviews_raw")
    if raw is None:
        raw = spark.createDataFrame([], RAW_SCHEMA)
    registered = store.replace(register_versions(ledger, landed, now), "file_ledger")
    parsed = store.replace(parsed_lines(pending_lines(registered, lines), review_key).drop("line"), "parsed_lines")
    plan = plan_ingestion(landed, registered, parsed)
    if plan.first_bad is not None:
        log.warning("version %s of %s is %s; it and %d later versions stay pending",
                    plan.first_bad.file_hash, plan.first_bad.file_name, plan.first_bad.status,
                    sum(1 for v in plan.versions if v.status == "blocked"))
    if not plan.to_load:
        empty = spark.createDataFrame([], raw.select(*RAW_COLUMNS).schema)
        return IngestResult(empty, registered, plan)
    stamps = load_stamps(plan, now)
    batch = store.replace(first_rows(without_erased(store, version_rows(spark, parsed, plan, stamps))), "ingest_batch")
    # The categories of the loaded files, a handful, keep the scan to their partitions.
    categories = [r["category"] for r in batch.select("category").distinct().collect()]
    stored = raw.where(F.col("category").isin(categories)).select(*RAW_KEY)
    new_rows = insert_if_absent(stored, batch, RAW_KEY)
    loaded = spark.createDataFrame([(p,) for p in stamps], "file_path string")
    version = store.commit(replaced={"file_ledger": mark_loaded(registered, loaded)},
                           appended={"reviews_raw": new_rows}, partition_by={"reviews_raw": ["category"]})
    appended = store.read_appended("reviews_raw", version)
    if appended is None:  # nothing appended yet, e.g. only blank lines loaded
        appended = spark.createDataFrame([], RAW_SCHEMA)
    return IngestResult(appended.select(*RAW_COLUMNS), store.read("file_ledger"), plan)


def ingest_landing_folder(store: Warehouse, landing_dir: str, now: dt.datetime,
                          url_prefix: str = "", review_key: str = USER_KEY) -> IngestResult:
    """Ingest the files of a landing folder: fingerprint every file (MD5 of its
    bytes), describe it as a landed version named without its hash prefix,
    scan its lines and run :func:`ingest_landed_reviews`. Running it again on
    the same folder registers and loads nothing new."""
    from revstar.functions.filenames import unversioned_name
    from revstar.sources.landing import file_fingerprint, scan_jsonl
    spark = store.spark
    files = spark.read.format("binaryFile").load(landing_dir).select("path", "modificationTime")
    prints = file_fingerprint(spark, landing_dir).join(files, on="path")
    landed = prints.select(
        "path", unversioned_name("path").alias("filename"), "hash", "size_bytes",
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.concat(F.lit(url_prefix), unversioned_name("path")).alias("url"))
    return ingest_landed_reviews(store, landed, scan_jsonl(spark, landing_dir), now, review_key)
