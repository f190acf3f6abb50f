"""Token ids of a corpus as ORC files in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revstar.llm.tokens import encoder, text_slices

STORED = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize every text of ``docs`` (doc_id, text) and write the ids to ``path``.

    The rows are dealt by range of doc_id and sorted, so files, stripes and row groups
    each cover a range of ids. ORC stores the ids run-length encoded; row indexes and Bloom
    filters on doc_id let a reader skip stripes and row groups when it looks up documents.
    ``part`` and ``part_start`` say where a document's ids start within its range. ``end_id``
    follows each document; null and empty texts hold it alone. Null ids come first, repeated
    rows are kept, further columns are ignored, and an empty table gives files without rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for b in batches:
            doc_ids, texts = b.column(0), b.column(1).to_pylist()
            for lo, hi in text_slices(texts):
                ids = [x + end for x in encode(texts[lo:hi])]
                sizes = np.array([len(x) // 4 for x in ids])
                ends = start + np.cumsum(sizes)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(lo, hi - lo), pa.array(np.full(hi - lo, part, dtype=np.int32)),
                     pa.array(ends - sizes), pa.array(sizes),
                     pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype="<i4"))],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start = int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(run, STORED).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").option("orc.stripe.size", str(64 * 1024 ** 2))
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of ``path`` with their ids and ``start``: the ids of all documents before."""
    files = spark.read.schema(STORED).orc(path)
    # One row per written range: this window never sees a document.
    before = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    return (files.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(3)
            values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            crc = [zlib.crc32(values[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
