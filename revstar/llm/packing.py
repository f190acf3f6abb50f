"""Harmonic packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.tokens import encoder, text_slices

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths of a document's pieces, each with its class.

    Class k holds lengths of at most ``capacity // k`` and its sequences take exactly k
    pieces. A rest that fills its share of a sequence to within 1/256 stays whole;
    otherwise the largest length that fills the next class is cut off it.
    """
    while n_tokens >= capacity:
        yield capacity, 1
        n_tokens -= capacity
    while n_tokens:
        k = capacity // n_tokens
        if capacity // k - n_tokens > n_tokens // 256:
            k += 1
        length = min(n_tokens, capacity // k)
        yield length, k
        n_tokens -= length


def refill(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences of the pieces that no class could complete: full ones, then one for
    each power of two in what is left, so that none of them needs padding."""
    left = sum(length for _, _, length, _ in pieces)
    room, sequence = min(capacity, 1 << left.bit_length() >> 1), []
    for doc, start, length, total in pieces:
        while length:
            took = min(length, room)
            sequence.append((doc, start, took, total))
            start, length, room, left = start + took, length - took, room - took, left - took
            if not room:
                yield sequence
                room, sequence = min(capacity, 1 << left.bit_length() >> 1), []


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Every task cuts its documents into pieces, fills the sequences of each length class
    on its own and joins what is left at its end, so nothing is shuffled and a task holds
    at most one open sequence per class. Returns one row per piece: its document, where
    it starts there, its ``ids`` (little-endian unsigned 32-bit), the document's tokens
    with ``end_id``, and its sequence and offset. Null and empty texts give one piece with
    the end id alone; repeated rows are packed each; further columns are ignored; an
    empty table gives no rows. Sequence ids are unique but not consecutive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 33
        waiting: dict[int, list[tuple]] = defaultdict(list)
        texts: dict[int, bytes] = {}  # ids of pieces that wait, by piece number
        rows: list[tuple] = []
        number = 0

        def close(pieces: list[tuple], ids_of) -> None:
            nonlocal sequence_id
            offset = 0
            for piece in pieces:
                doc, start, length, total = piece
                rows.append((doc[0], start, length, ids_of(doc, start, length), total, sequence_id, offset))
                offset += length
            sequence_id += 1

        def ids_of(doc: tuple, start: int, length: int) -> bytes:
            _, piece, first = doc
            return texts[piece][4 * (start - first):4 * (start - first + length)]

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows))],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return out

        for b in batches:
            doc_ids, all_texts = b.column(0).to_pylist(), b.column(1).to_pylist()
            for lo, hi in text_slices(all_texts):
                for doc_id, ids in zip(doc_ids[lo:hi], encode(all_texts[lo:hi])):
                    ids += end
                    total, start = len(ids) // 4, 0
                    for length, k in cut(total, capacity):
                        number += 1
                        texts[number] = ids[4 * start:4 * (start + length)]
                        waiting[k].append(((doc_id, number, start), start, length, total))
                        start += length
                        if len(waiting[k]) == k:
                            done = waiting.pop(k)
                            close(done, ids_of)
                            for (_, piece, _), *_ in done:
                                del texts[piece]
                if rows:
                    yield batch()
        for pieces in refill([p for k in sorted(waiting) for p in waiting[k]], capacity):
            close(pieces, ids_of)
        if rows:
            yield batch()

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(run, PIECES)
