"""Input tables and intermediate results of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revstar.session import shared_dir


#: Rows that Spark hands to a Python worker at once. Whole documents are long, and both sides hold a batch.
ROWS_PER_BATCH = 1000
#: Removes the shuffle files of a query when it ends, not when the driver's memory is cleaned.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches of documents that go to Python workers small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """Fresh path for one result under the folder that all executors share."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage:
    a lost executor costs later steps nothing but a new read. What was shuffled for it is
    not needed any more and leaves the executors' disks at once."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
