"""Long strings that documents share, removed from all but the earliest document."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.llm.shingles import mix
from revstar.llm.staging import stored
from revstar.llm.tokens import text_slices

SAMPLE = 16  # bytes of the substrings that route a window
ROUTE_BITS = 40  # of a hash; passages that meet by chance have no window in common
BYTE_KEYS = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
PASSAGES = "route bigint, doc_id bigint, start bigint, stop bigint, passage binary"
SUMMARY = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def window_routes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``length`` bytes that have the same smallest sampled hash.

    Returns each run's hash, first window and end. The hash depends on nothing but the
    window's own bytes, so equal windows of any two texts have the same one.
    """
    n = len(text) - length + 1
    if n < 1:
        return (np.empty(0, dtype=np.int64),) * 3
    hashes = BYTE_KEYS[np.frombuffer(text, dtype=np.uint8)]
    size = 1
    while size < SAMPLE:  # hashes of substrings of 2, 4, 8 and 16 bytes
        hashes = mix(hashes[:-size] * np.uint64(3) + hashes[size:])
        size *= 2
    least, width, span = hashes, 1, length - SAMPLE + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:][:n])
    starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    return (least[starts] >> np.uint64(64 - ROUTE_BITS)).view(np.int64), starts, np.append(starts[1:], n)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _routes(docs: DataFrame, length: int) -> DataFrame:
    """(route, doc_id): the distinct hashes of each document's windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                routes = [np.unique(window_routes(as_bytes(t.as_py()), length)[0]) for t in part.column(1)]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(routes)), [len(r) for r in routes])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(routes)), ids], names=["route", "doc_id"])

    return _texts(docs).where("doc_id is not null").mapInArrow(run, "route bigint, doc_id bigint")


def _shared_routes(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, route) for the routes that a document shares with another one.

    Sorted by route, such a row has a neighbour from another document.
    """
    row = Window.partitionBy("route").orderBy("doc_id")
    near = _routes(docs, length).select("route", "doc_id", F.lag("doc_id").over(row).alias("before"),
                                        F.lead("doc_id").over(row).alias("after"))
    return near.where("before <> doc_id or after <> doc_id").select("doc_id", "route")


def _passages(docs: DataFrame, length: int) -> DataFrame:
    """The passages of each document that belong to its shared ``routes``, with their place.

    Of copies that meet in one batch only those of the earliest document keep their bytes;
    the others are known to go, so frequent passages are not sent on with every copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).to_pylist()
            for lo, hi in text_slices(texts):
                rows: list[tuple] = []
                first: dict[bytes, int] = {}
                for doc_id, text, shared in zip(b.column(0)[lo:hi].to_pylist(), texts[lo:hi], b.column(2)[lo:hi]):
                    text = as_bytes(text)
                    routes, starts, ends = window_routes(text, length)
                    at = np.flatnonzero(np.isin(routes, shared.values.to_numpy()))
                    for route, i, j in zip(routes[at].tolist(), starts[at].tolist(), (ends[at] + length - 1).tolist()):
                        passage = text[i:j]
                        first[passage] = min(doc_id, first.get(passage, doc_id))
                        rows.append((route, doc_id, i, j, passage))
                if rows:
                    *places, passages = zip(*rows)
                    kept = [p if first[p] == doc_id else None for p, doc_id in zip(passages, places[1])]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in places), pa.array(kept, pa.binary())],
                                                     names=["route", "doc_id", "start", "stop", "passage"])

    return docs.mapInArrow(run, PASSAGES)


def _ranked(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The rank of each of the ``wanted`` keys among them; other places hold 0."""
    ranks = np.zeros(len(keys), dtype=np.int64)
    ranks[wanted] = np.unique(keys[wanted], return_inverse=True)[1]
    return ranks


def earliest_owner(passages: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every window of each passage, the smallest of ``owners`` whose passage holds it.

    Sorts the suffixes of all passages by their first ``length`` bytes: ranks of 8, 16, 32, ...
    bytes are joined in pairs until they cover a window. Equal ranks are equal windows.
    Strings that reach into the next passage are never ranked.
    """
    sizes = np.array([len(p) for p in passages])
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(ends[-1])
    keys, width = np.frombuffer(b"".join(passages), dtype=np.uint8).astype(np.uint64), 1
    while 2 * width <= min(8, length):  # so few bytes are a number themselves
        keys, width = (keys[:-width] << np.uint64(8 * width)) + keys[width:], 2 * width
    ranks = _ranked(keys, room[:len(keys)] >= width)
    while width < length:
        step = min(width, length - width)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        width += step
        ranks = _ranked(pairs, room[:len(pairs)] >= width)
    inside = room[:len(ranks)] >= length
    owner = np.repeat(owners, sizes)[:len(ranks)]
    least = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, ranks[inside], owner[inside])
    found = least[ranks]
    return [found[e - s:e - length + 1] for e, s in zip(ends.tolist(), sizes.tolist())]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _repeats(passages: DataFrame, length: int, batch_bytes: int = 1_000_000) -> DataFrame:
    """(doc_id, start, stop): the bytes of each passage that an earlier document holds too.

    A document after the first holder of a passage loses all of it. The first may lose parts,
    if other passages have the same route. All passages with one route come in one run of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: list[tuple[bytes, int, list[int]]] = []  # distinct passages, first holder, where it has them
        cuts: list[tuple[int, int, int]] = []
        size = same_route = 0
        route = passage = None

        def solve() -> None:
            owners = np.array([doc_id for _, doc_id, _ in firsts])
            for (_, own, places), least in zip(firsts, earliest_owner([p for p, *_ in firsts], owners, length)):
                for i, j in zip(*(edge.tolist() for edge in _runs(least < own))):
                    cuts.extend((own, start + i, start + j + length - 1) for start in places)
            firsts.clear()

        def found() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*cuts)], names=["doc_id", "start", "stop"])
            cuts.clear()
            return out

        for b in batches:
            for now, doc_id, start, stop, text in zip(*(c.to_pylist() for c in b.columns)):
                if now == route and text == passage:
                    if doc_id > firsts[-1][1]:
                        cuts.append((doc_id, start, stop))
                    else:
                        firsts[-1][2].append(start)
                    continue
                if now != route:
                    if same_route == 1:  # nothing else to compare it with
                        size -= len(firsts.pop()[0])
                    if size >= batch_bytes:
                        solve()
                        size = 0
                    same_route = 0
                route, passage = now, text
                firsts.append((text, doc_id, [start]))
                size += len(text)
                same_route += 1
            if cuts:
                yield found()
        if same_route == 1:
            firsts.pop()
        if firsts:
            solve()
        if cuts:
            yield found()

    return (passages.repartition("route").sortWithinPartitions("route", "passage", "doc_id")
            .mapInArrow(run, "doc_id bigint, start bigint, stop bigint"))


def _without(docs: DataFrame) -> DataFrame:
    """Take the ranges in ``cuts`` out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text, cuts in zip(*b.columns):
                data, kept, end, removed, spans = as_bytes(text.as_py()), [], 0, 0, 0
                for start, stop in sorted((c["start"], c["stop"]) for c in cuts.as_py() or []):
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                rest = b"".join([*kept, data[end:]])
                rows.append((doc_id.as_py(), len(data), removed, spans, sha256(rest).hexdigest(), rest))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[
                    "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text", "cuts").mapInArrow(run, SUMMARY)


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) what an earlier document says too.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with
    a smaller doc_id. Documents meet through the smallest hash among the substrings of each
    such string; only passages whose hash occurs in two documents are collected. Of equal passages
    one is compared with others: their suffixes are sorted to find the earliest document of each string.
    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the ``kept`` bytes. Null
    texts count as empty; a row without doc_id keeps its text; rows with one doc_id never
    remove each other's text, but should differ in their ids; further columns are ignored;
    an empty table gives no rows.
    """
    texts = _texts(docs)
    shared = stored(_shared_routes(docs, length), "routes")
    wanted = shared.groupBy("doc_id").agg(F.collect_set("route").alias("routes"))
    passages = stored(_passages(texts.join(wanted, "doc_id"), length), "passages")
    known = passages.where("passage is null").select("doc_id", "start", "stop")
    cuts = stored(known.unionByName(_repeats(passages.where("passage is not null"), length)), "cuts")
    by_doc = cuts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    return _without(texts.join(by_doc, "doc_id", "left"))
