"""Spark session setup and the shared working folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution
# (runtime broadcast choice, partition coalescing, skew-join splitting).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A category named like a number stays text, and the last of repeated JSON keys counts.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "revstar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


RUNTIME_KEYS = ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.coalescePartitions.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.parquet.inferTimestampNTZ.enabled",
                "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.sources.partitionColumnTypeInference.enabled",
                "spark.sql.variant.allowDuplicateKeys")


def ensure_session_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of BASE_CONF to an existing session."""
    for key in RUNTIME_KEYS:
        if spark.conf.get(key, None) != BASE_CONF[key]:
            spark.conf.set(key, BASE_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """Folder all executors can reach, taken from ``spark.checkpoint.dir``.

    A cluster names it; the library never invents one there. Only a local-mode
    session without the setting gets a fresh temporary folder, which then also
    becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="revstar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


# Target bytes of one shuffle partition before adaptive coalescing; keeps a
# task's sort and aggregation buffers well inside executor memory.
TARGET_SHUFFLE_PARTITION_BYTES = 256 * 1024 ** 2


def shuffle_partitions_for(shuffled_bytes: int, cores: int,
                           target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for a shuffle of ``shuffled_bytes``: enough that
    each holds about ``target_bytes``, and at least twice the cores. Adaptive
    execution then coalesces small partitions and splits skewed ones."""
    return max(2 * cores, -(-shuffled_bytes // target_bytes))


def cluster_conf(input_bytes: int, cores: int, shuffled_bytes: int | None = None) -> dict[str, str]:
    """Settings for a large run, to pass as ``build_session(extra_conf=...)``.

    ``shuffled_bytes`` is the size of the job's largest shuffle, as an earlier run shows it.
    Jobs that drop the review texts or aggregate before they shuffle move a small part of
    their input, and each partition too many costs every map task a block. Without it the
    whole input counts as shuffled, which is safe for memory.
    """
    partitions = shuffle_partitions_for(input_bytes if shuffled_bytes is None else shuffled_bytes, cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(TARGET_SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def utc_now() -> dt.datetime:
    """Current UTC time as a naive datetime, the form of every stored time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
