"""Reading the input tables of a run from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a run reads, each stored as ``<folder>/<name>.parquet``.
INPUT_TABLES = ("review_lines", "landed_files", "file_ledger", "reviews_raw",
                "run_results", "run_log")


def table_path(folder: str, name: str) -> str:
    """Path of ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The same path as a pattern: a stream takes a plain path for a folder, but a
    table can be a single file."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; Parquet column pruning and filter pushdown apply.

    Also applies the library's runtime settings (UTC session zone, adaptive
    execution) to the session, since every job starts by reading a table.
    """
    from revstar.session import ensure_session_conf
    ensure_session_conf(spark)
    return spark.read.parquet(table_path(folder, name))


# Tables that a warehouse goes on from.
SEEDED = ("reviews_raw", "file_ledger", "run_log")


def seed_paths(folder: str, names=SEEDED) -> dict[str, str]:
    """Stored tables of a snapshot folder, as seeds of a warehouse."""
    return {name: table_path(folder, name) for name in names}
