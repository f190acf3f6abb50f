"""Text quality as perplexity under a Kneser-Ney model of pieces of words in trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.shingles import mix, run_keys, shingles
from revstar.llm.staging import stored
from revstar.llm.tokens import text_slices

ORDER = 3
#: Characters per piece; up to three code points fit into one number.
PIECE = 2
SPACES = np.array([c for c in range(0x3001) if chr(c).isspace()], dtype=np.uint32)
START, END = np.uint64(1), np.uint64(2)
GRAMS = [f"gram_{k}" for k in range(1, ORDER + 1)]
CONTEXTS = [f"context_{k}" for k in range(2, ORDER + 1)]
#: Runs of the model that every task knows; the others are looked up by a join.
COMMON_RUNS = 1_000_000
#: Leading bits of a key that say in which bit of a fixed table it is marked.
MARK_BITS = 26


def piece_codes(text: str | None) -> np.ndarray:
    """Words cut into pieces of PIECE characters, between marks for the edges of the text.

    Pieces know whether they start a word, so white space needs none of its own.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    at = np.flatnonzero(~np.isin(codes, SPACES))
    first = np.diff(at, prepend=-2) > 1
    place = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    starts = np.flatnonzero(place % PIECE == 0)
    shifted = (codes[at].astype(np.uint64) + np.uint64(1)) << (21 * (place % PIECE)).astype(np.uint64)
    pieces = np.add.reduceat(shifted, starts) if len(at) else shifted
    pieces = pieces | first[starts].astype(np.uint64) << np.uint64(63)
    return np.concatenate([np.full(ORDER - 1, START), pieces, [END]])


def text_pieces(text: str | None) -> np.ndarray:
    """Hashes of the pieces of a text, see ``piece_codes``."""
    return mix(piece_codes(text))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each run of ORDER pieces occurs in the texts of ``docs`` (text), as ``n``, with
    the keys of its own endings (gram_1, ...) and of what precedes their last piece.

    The runs are shuffled as pieces, which compress well; their keys are made afterwards."""
    pieces = [f"piece_{i}" for i in range(ORDER)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).to_pylist()
            for lo, hi in text_slices(texts):
                codes = [piece_codes(t) for t in texts[lo:hi]]
                runs = np.concatenate([np.lib.stride_tricks.sliding_window_view(c, ORDER) for c in codes])
                found = np.concatenate([shingles(mix(c), ORDER) for c in codes])
                at, n = np.unique(found, return_index=True, return_counts=True)[1:]
                yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in runs[at].T.copy()), pa.array(n)],
                                                 names=[*pieces, "n"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mixed = [mix(b.column(i).to_numpy().view(np.uint64)) for i in range(ORDER)]
            columns = [run_keys(mixed[-k:]) for k in range(1, ORDER + 1)] + [run_keys(mixed[-k:-1]) for k in range(2, ORDER + 1)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), b.column(ORDER)],
                                             names=[*GRAMS, *CONTEXTS, "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(run, ", ".join(f"{c} bigint" for c in [*pieces, "n"]))
            .groupBy(pieces).agg(F.sum("n").alias("n"))
            .mapInArrow(keys, ", ".join(f"{c} bigint" for c in [*GRAMS, *CONTEXTS, "n"])))


def discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of 1, 2, and 3 or more."""
    sizes = dict(counts.where("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (sizes.get(i, 0) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]  # too few rare counts to estimate from
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.01), top) for d, top in
            ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 2), (3 - 4 * y * n4 / n3, 3))]


def train(trusted: DataFrame) -> tuple[DataFrame, float]:
    """Learn from ``trusted`` (text): what each run of pieces adds to the log-probability of a
    text that holds it and how often it was seen, as (gram, value, seen), and what every piece adds.

    Interpolated smoothing multiplies the weight of each known context with the probability
    after a shorter one; a known run corrects the product. So the logarithm is a sum over all
    runs of a text, and the table grows with the trusted text without having to fit anywhere.
    Shorter runs count the distinct pieces seen before them.
    """
    by_order = {ORDER: stored(count_grams(trusted).withColumn("seen", F.col("n")), "grams")}
    for k in range(ORDER - 1, 0, -1):
        by_order[k] = stored(by_order[k + 1].groupBy(GRAMS[:k] + CONTEXTS[:k - 1])
                             .agg(F.count("*").alias("n"), F.sum("seen").alias("seen")), "grams")
    words = by_order[1].count() + 1  # one for all unknown pieces
    values = below = None
    every = 0.0
    for k in range(1, ORDER + 1):
        one, two, more = discounts(by_order[k])
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.col(f"context_{k}") if k > 1 else F.lit(0).cast("bigint")
        table = by_order[k].select(F.col(f"gram_{k}").alias("gram"), context.alias("context"), "n", "seen", off.alias("off"),
                                   F.col(f"gram_{max(1, k - 1)}").alias("suffix"))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight"),
                                                F.sum("seen").alias("followed"))
        if k == 1:
            total, weight = (contexts.select("total", "weight").first() or (1, 1.0))
            every = float(np.log(weight / words))
            joined = table.select("*", F.lit(total).alias("total"), F.lit(weight).alias("weight"), F.lit(1 / words).alias("lower"))
        else:
            joined = table.join(contexts, "context").join(
                below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        lower = F.col("weight") * F.col("lower")
        p = (F.col("n") - F.col("off")) / F.col("total") + lower
        below = stored(joined.select("gram", p.alias("p"), F.log(p / lower).alias("value"), "seen"), "probabilities")
        parts = below.select("gram", "value", "seen")
        if k > 1:
            parts = parts.unionByName(contexts.select(
                F.col("context").alias("gram"), F.log("weight").alias("value"), F.col("followed").alias("seen")))
        values = parts if values is None else values.unionByName(parts)
    return stored(values.groupBy("gram").agg(F.sum("value").alias("value"), F.max("seen").alias("seen")), "model"), every


def common_runs(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``most`` runs of ``model`` at most, those seen most often: their keys in order, and their values."""
    size = model.count()
    if size > most:
        least = model.agg(F.percentile_approx("seen", 1 - most / size, 100_000)).first()[0]
        model = model.where(F.col("seen") > least)
    table = model.select("gram", "value").toArrow()
    grams, values = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(grams)
    return grams[order], values[order]


def marks(model: DataFrame) -> np.ndarray:
    """One bit for each value of the first MARK_BITS bits of a key, set if ``model`` has such a run."""
    word = F.shiftrightunsigned("gram", 64 - MARK_BITS + 6).cast("int")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - MARK_BITS}) & 63 as int))")
    found = model.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << MARK_BITS - 6, dtype=np.uint64)
    table[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return table


def rate_texts(docs: DataFrame, grams: np.ndarray, values: np.ndarray, marked: np.ndarray) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, text): its ``pieces``, the ``known`` sum of the values of
    its runs in ``grams``, and with their counts its ``other`` runs that ``marked`` allows to be in the model."""
    shared = docs.sparkSession.sparkContext.broadcast((grams, values, marked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, values, marked = shared.value
        for b in batches:
            sizes, known, others, counts = [], [], [], []
            for text in b.column(2):
                pieces = text_pieces(text.as_py())
                # The start counts as a context, but only once.
                found, n = np.unique(np.concatenate([shingles(pieces, k)[max(0, ORDER - 1 - k):] for k in range(1, ORDER + 1)]),
                                     return_counts=True)
                at = np.searchsorted(grams, found)
                hit = np.zeros(len(found), dtype=bool)
                inside = at < len(grams)
                hit[inside] = grams[at[inside]] == found[inside]
                sizes.append(len(pieces) - ORDER + 1)
                known.append(float(n[hit] @ values[at[hit]]))
                found, n = found[~hit], n[~hit]
                bits = found >> np.uint64(64 - MARK_BITS)
                maybe = (marked[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
                others.append(found[maybe])
                counts.append(n[maybe])
            if sizes:
                runs = pa.StructArray.from_arrays([pa.array(np.concatenate(others).view(np.int64)), pa.array(np.concatenate(counts))],
                                                  names=["gram", "n"])
                ends = np.cumsum([0, *map(len, others)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:2], pa.array(sizes, pa.int64()), pa.array(known), pa.ListArray.from_arrays(ends, runs)],
                    names=["doc_id", "lang", "pieces", "known", "other"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang string, pieces bigint, known double, other array<struct<gram: bigint, n: bigint>>")


def perplexities(docs: DataFrame, model: DataFrame, every: float, common: int = COMMON_RUNS) -> DataFrame:
    """(doc_id, lang, perplexity) per piece of every text of ``docs``, see ``train``.

    Most of a text are runs that are common in trusted text. The ``common`` most frequent ones
    are summed where the text is read, and most runs that the model lacks are seen to be missing
    there, so that only the rarer ones have to be joined to it.
    """
    rows = stored(rate_texts(docs, *common_runs(model, common), marks(model)).withColumn("id", F.monotonically_increasing_id()), "rated")
    rarer = (rows.select("id", F.inline("other")).join(model.select("gram", "value"), "gram")
             .groupBy("id").agg(F.sum(F.col("n") * F.col("value")).alias("rarer")))
    mean = (F.col("known") + F.coalesce("rarer", F.lit(0.0))) / F.col("pieces") + F.lit(every)
    return rows.drop("other").join(rarer, "id", "left").select("doc_id", "lang", F.exp(-mean).alias("perplexity"))


def score_quality(docs: DataFrame, trusted_ids: DataFrame, low: float = 0.001, high: float = 0.99) -> DataFrame:
    """Keep the documents of ``docs`` (doc_id, text, lang) that read like trusted ones.

    The model learns from four fifths of the documents in ``trusted_ids`` (doc_id); the others
    show how it rates trusted text that it has not seen. A document is kept if its perplexity is
    at most the ``high`` quantile of these in its language, and at least the ``low`` quantile of
    all trusted documents in it: those learned from, and copies of them, are more predictable than
    others. Languages without any, null among them, use the bounds of all languages. Returns doc_id, lang,
    perplexity, the two bounds and kept. A null text counts as empty. Without trusted
    documents the bounds are null and everything is kept. Repeated rows are scored each;
    further columns are ignored; an empty table gives no rows.
    """
    ids = trusted_ids.select("doc_id").distinct()
    measured = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Stored first, so that the shuffled texts are gone before their runs are shuffled.
    model = train(stored(docs.select("doc_id", "text").join(ids.where(~measured), "doc_id", "left_semi").select("text"), "trusted"))
    scored = stored(perplexities(docs, *model), "perplexities")
    bounds = F.array(F.percentile_approx("perplexity", low, 10_000),
                     F.percentile_approx(F.when(measured, F.col("perplexity")), high, 10_000))
    trusted = scored.join(ids, "doc_id", "left_semi")
    overall = trusted.agg(bounds.alias("b")).first()["b"] or [None, None]
    by_lang = trusted.where("lang is not null").groupBy("lang").agg(bounds.alias("b"))
    lowest, highest = (F.coalesce(F.col("b")[i], F.lit(overall[i]).cast("double")) for i in (0, 1))
    return (scored.join(by_lang, "lang", "left")
            .select("doc_id", "lang", "perplexity", lowest.alias("lowest"), highest.alias("highest"))
            .withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))))
