"""Parquet tables under one root folder that every executor can reach.

Two kinds of table:

* **Replaced tables** (models, marts, ledger, run log). Each write lands in a
  fresh folder ``<root>/<name>/data/<version>``; the folder being read is never
  overwritten (Parquet has no MERGE or UPDATE).
* **Append-only tables** (raw reviews, quarantine). New rows are added as new
  files under ``<root>/<name>/rows``; existing files are never touched.

Nothing written is visible until one row in ``<root>/_commits`` names its version.
:meth:`Warehouse.commit` publishes several tables by one such row, so a crash at any
point leaves all of them or none: a file's rows never show without its loaded flag.

A table can be both: rows appended after its newest replaced version count on top of it, so an
append-only table can be rewritten once in a while.

A warehouse can be layered on a read-only snapshot: ``seeds`` maps a table name
to an existing Parquet path whose rows count as already stored. Appends add to
the seed; a replaced table shows the seed until its first own version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# What Spark reports for a folder that does not exist or holds no file yet.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Partition column of appended rows: the version that publishes them.
COMMIT = "commit_version"
COMMITS_SCHEMA = ("version string, replaced array<string>, appended array<string>, "
                  "committed_at timestamp_ntz")


def _new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        # Versions this object committed or already looked up; the store has
        # one writer, so a version seen here stays the newest.
        self._versions: dict[str, str | None] = {}
        # Versions this object wrote itself, oldest first: the only ones it may remove.
        self._written: dict[str, list[str]] = {}

    # -- paths ---------------------------------------------------------------
    def path(self, name: str) -> str:
        """Folder of a table."""
        return f"{self.root}/{name}"

    def _read_parquet(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in NO_TABLE:
                return None
            raise

    def _seed(self, name: str) -> DataFrame | None:
        path = self.seeds.get(name)
        return self.spark.read.parquet(path) if path else None

    # -- publishing ----------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        return self._read_parquet(f"{self.root}/_commits", COMMITS_SCHEMA)

    def publish(self, version: str, replaced: list[str], appended: list[str]) -> None:
        """Make everything written under ``version`` visible."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(version, replaced, appended, now)], COMMITS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def commit(self, replaced: dict[str, DataFrame] | None = None,
               appended: dict[str, DataFrame] | None = None,
               partition_by: dict[str, list[str]] | None = None) -> str:
        """Write new contents of some tables and new rows of others, then publish
        all of them at once. Returns their common version."""
        version, partition_by = _new_version(), partition_by or {}
        replaced, appended = replaced or {}, appended or {}
        for name, df in replaced.items():
            writer = df.write.mode("errorifexists")
            if name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(f"{self.path(name)}/data/{version}")
        for name, df in appended.items():
            (df.withColumn(COMMIT, F.lit(version)).write.mode("append")
             .partitionBy(*partition_by.get(name, []), COMMIT).parquet(f"{self.path(name)}/rows"))
        self.publish(version, list(replaced), list(appended))
        self._versions.update(dict.fromkeys(replaced, version))
        for name in replaced:
            self._written.setdefault(name, []).append(version)
        return version

    # -- replaced tables -----------------------------------------------------
    def current_version(self, name: str) -> str | None:
        """Newest committed version of a replaced table, or None."""
        if name not in self._versions:
            commits = self.versions(name)
            row = None if commits is None else commits.agg(F.max("version").alias("v")).first()
            self._versions[name] = row["v"] if row else None
        return self._versions[name]

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new content of ``name`` and return it read back."""
        version = self.commit({name: df}, partition_by={name: partition_by} if partition_by else None)
        return self.read_version(name, version, df.columns)

    def versions(self, name: str) -> DataFrame | None:
        """Committed versions of a replaced table with their commit times;
        any of them can be read back with :meth:`read_version`."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.where(F.array_contains("replaced", name)).select("version", "committed_at")

    def read_version(self, name: str, version: str, columns: list[str] | None = None) -> DataFrame:
        """One committed version of a replaced table."""
        df = self.spark.read.parquet(f"{self.path(name)}/data/{version}")
        return df.select(*columns) if columns else df

    def read(self, name: str) -> DataFrame | None:
        """Current content of a table: its newest version, or else its seed, with the rows
        appended since. None when the table does not exist."""
        version = self.current_version(name)
        base = self._seed(name) if version is None else self.read_version(name, version)
        frames = [f for f in (base, self.read_appended(name, after=version)) if f is not None]
        if not frames:
            return None
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    def prune(self, keep: int = 2) -> None:
        """Remove all but the newest ``keep`` versions of each replaced table among those that
        this object wrote. Frames that read an older one can't be used afterwards."""
        if keep < 1:
            raise ValueError("the newest version must stay")
        for name, versions in self._written.items():
            while len(versions) > keep:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/data/{versions.pop(0)}")
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    # -- append-only tables --------------------------------------------------
    def read_appended(self, name: str, version: str | None = None, after: str | None = None) -> DataFrame | None:
        """Only the rows this warehouse appended to ``name``, those of one commit, or
        those appended ``after`` a version. None when there are no rows."""
        rows = self._read_parquet(f"{self.path(name)}/rows")
        if rows is None:
            return None
        if version is not None:
            return rows.where(F.col(COMMIT) == version).drop(COMMIT)
        commits = self._commits()
        if commits is None:
            return None
        known = commits.where(F.array_contains("appended", name)).select(F.col("version").alias(COMMIT))
        if after is not None:
            known = known.where(F.col(COMMIT) > after)
        return rows.join(known, on=COMMIT, how="left_semi").drop(COMMIT)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Add rows as new files; existing files stay as they are."""
        self.commit(appended={name: df}, partition_by={name: partition_by} if partition_by else None)


def open_warehouse(spark: SparkSession, root: str | None = None,
                   seeds: dict[str, str] | None = None) -> Warehouse:
    """A warehouse at ``root``, or in a fresh folder under the session's shared
    folder (``spark.checkpoint.dir``) when no root is given."""
    if root is None:
        from revstar.session import shared_dir
        root = f"{shared_dir(spark)}/warehouse-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, root, seeds)
