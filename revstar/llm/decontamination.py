"""Benchmark items that occur in training documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.shingles import hashed_words, shingles, sliced_words

K1, B = 1.2, 0.75
#: Blocks of items with their own highest impacts; few enough to bound a whole text at once.
BLOCKS = 16
FILTER_SIZE = 1 << 20
WIDTH = 5
FOUND = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def edits_allowed(words: int, overlap: float) -> int:
    """How many words may be edited where ``overlap`` of them must stay; one, if that leaves any."""
    return max(min(1, words - 1), int((1 - overlap) * words + 1e-9))


def fewest_edits(part: list[int], passage: list[int]) -> int:
    """Words to insert, delete or replace to turn ``part`` into some stretch of ``passage``.

    Myers' bit-parallel search: each step adds a word of the passage to all alignments at once.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(part)) - 1
    last = every ^ every >> 1
    up, down, edits = every, 0, len(part)
    fewest = edits
    for word in passage:
        equal = places.get(word, 0)
        across = ((equal & up) + up ^ up) | equal
        more, less = down | every & ~(across | up), up & across
        edits += bool(more & last) - bool(less & last)
        fewest = min(fewest, edits)
        more, less, equal = more << 1 & every, less << 1 & every, equal | down
        up, down = less | every & ~(equal | more), more & equal
    return fewest


class ItemIndex:
    """BM25 inverted index of test items with the highest impact of each term per block.

    Impacts are shares of the item's own full score, so a passage scores 1 if it holds all of
    an item's words. Items are sorted by length before they are dealt to blocks, which keeps
    the highest impacts of a block close to those of its items.
    """

    def __init__(self, items: list[tuple[int, str, str]], threshold: float, overlap: float):
        """``items``: id, question and answer. A passage is retrieved from ``threshold`` up, or
        from what an item still scores with as many edits as ``overlap`` allows, if that is less."""
        kept = []
        for item_id, question, answer in items:
            q, a = hashed_words([question, answer], marks=False)
            if len(q) + len(a):
                kept.append((item_id, q, a))
        kept.sort(key=lambda item: len(item[1]) + len(item[2]))
        self.overlap = overlap
        self.ids = [item[0] for item in kept]
        #: For question and answer: their words and the distinct runs of these.
        self.parts = [[(words, np.unique(shingles(words, WIDTH))) for words in item[1:]] for item in kept]
        edits = [sum(edits_allowed(len(words), overlap) for words in item[1:] if len(words)) for item in kept]
        terms = [Counter(np.concatenate(item[1:]).tolist()) for item in kept]
        sizes = [sum(t.values()) for t in terms]
        self.passage_words = max((size + n for size, n in zip(sizes, edits)), default=1)
        mean = sum(sizes) / max(1, len(sizes))
        frequency = Counter(term for t in terms for term in t)
        rows = []
        self.least = np.full(len(kept), float(threshold))  # the score that retrieves each item
        for number, (own, size) in enumerate(zip(terms, sizes)):
            impact = {t: math.log(1 + (len(kept) - frequency[t] + 0.5) / (frequency[t] + 0.5))
                      * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for t, n in own.items()}
            total = sum(impact.values())
            rows += [(t, number, x / total) for t, x in impact.items()]
            lost = sum(sorted(impact.values(), reverse=True)[:edits[number]]) / total
            self.least[number] = min(threshold, 1 - lost)
        rows.sort()
        self.vocabulary = np.array(sorted(frequency), dtype=np.uint64)
        self.postings = self._lists(rows)
        self._bound_blocks()

    def _lists(self, rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each term's list starts, and all lists' numbers and impacts."""
        term, number, impact = zip(*rows) if self.ids else ((), (), ())
        starts = np.searchsorted(np.array(term, dtype=np.uint64), self.vocabulary)
        return np.append(starts, len(term)), np.array(number, dtype=np.int64), np.array(impact, dtype=np.float64)

    def _bound_blocks(self) -> None:
        """Set ``bounds``, the highest impact of each term in each block, and ``needed``, what a
        passage must reach with these. Terms of many items bound little and occur everywhere, so
        they are left out, and ``needed`` allows for the most that they add to any item of a block.
        """
        starts, item, impact = self.postings
        frequency = np.diff(starts)
        term = np.repeat(np.arange(len(self.vocabulary)), frequency)
        self.block = np.arange(len(self.ids)) * BLOCKS // max(1, len(self.ids))
        for limit in sorted(set(frequency.tolist())):
            common = frequency[term] > limit
            extra = np.bincount(item[common], impact[common], minlength=len(self.ids))
            if (extra <= self.least / 3).all():
                break
        else:
            common, extra = np.zeros(len(term), dtype=bool), np.zeros(len(self.ids))
        self.needed = np.full(BLOCKS, np.inf)
        np.minimum.at(self.needed, self.block, self.least - extra - 1e-6)
        rare = np.unique(term[~common])
        self.rare_terms = self.vocabulary[rare]
        self.bounds = np.zeros((len(rare), BLOCKS))
        np.maximum.at(self.bounds, (np.searchsorted(rare, term[~common]), self.block[item[~common]]), impact[~common])
        self.maybe_rare = np.zeros(FILTER_SIZE, dtype=bool)  # spares most words the exact look-up
        self.maybe_rare[self.rare_terms % np.uint64(FILTER_SIZE)] = True

    def _scores(self, terms: np.ndarray) -> np.ndarray:
        """Score of every item for a passage with these distinct terms."""
        starts, item, impact = self.postings
        counts = starts[terms + 1] - starts[terms]
        at = np.repeat(starts[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(item[at], impact[at], minlength=len(self.ids))

    def search(self, words: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
        """(item, score, words of the passage) of every passage that retrieves an item.

        Passages are twice as long as the longest item and overlap by half, so each item that a
        text holds lies in one of them whole. Only passages that a block's highest impacts let
        retrieve an item are scored.
        """
        if not self.ids or not len(words):
            return
        at = np.flatnonzero(self.maybe_rare[words & np.uint64(FILTER_SIZE - 1)])
        if not len(at):
            return
        terms = np.searchsorted(self.rare_terms, words[at])
        known = self.rare_terms[np.minimum(terms, len(self.rare_terms) - 1)] == words[at]
        size = self.passage_words
        n = (len(words) - 1) // size + 1
        halves = np.unique(at[known] // size * len(self.rare_terms) + terms[known])  # distinct terms of each half
        half, term = np.divmod(halves, len(self.rare_terms))
        ends = np.searchsorted(half, np.arange(n + 1))
        sums = np.concatenate([np.zeros((1, BLOCKS)), np.cumsum(self.bounds[term], axis=0)])
        last = np.minimum(np.arange(n) + 2, n)
        reach = sums[ends[last]] - sums[ends[:-1]] >= self.needed
        for i in np.flatnonzero(reach.any(axis=1)):
            passage = words[i * size:last[i] * size]
            scores = self._scores(np.flatnonzero(np.isin(self.vocabulary, passage)))
            for item in np.flatnonzero(scores >= self.least - 1e-9):
                yield int(item), float(scores[item]), passage

    def shares(self, item: int, passage: np.ndarray) -> list[float] | None:
        """Shares of an item's question and answer that a passage holds, or None if too little.

        A part counts by its runs of words, which may be in any order, or by its words without
        those edited, whichever is more. One edit takes more than its share from a part of a few
        words. It is allowed there if the part stands next to the other one, where a few
        words in common are no chance, and if any of its words are left.
        """
        parts = self.parts[item]
        shares = [float(np.isin(runs, shingles(passage, WIDTH if len(words) >= WIDTH else len(words))).mean())
                  if len(words) else 1.0 for words, runs in parts]
        if min(shares) >= self.overlap:
            return shares
        for words, _ in parts:
            if np.isin(words, passage).sum() < len(words) - edits_allowed(len(words), self.overlap):
                return None
        text = passage.tolist()
        question, answer = (words.tolist() for words, _ in parts)
        edits = [fewest_edits(part, text) if part else 0 for part in (question, answer)]
        shares = [max(share, 1 - n / len(part)) if part else 1.0
                  for share, n, part in zip(shares, edits, (question, answer))]
        if min(shares) >= self.overlap - 1e-9:
            return shares
        both = fewest_edits(question + answer, text)
        if min(shares) <= 0 or both > (1 - self.overlap) * len(question + answer) + 1e-9:
            return None
        near = [share >= self.overlap - 1e-9 or both - other <= 1 for share, other in zip(shares, edits[::-1])]
        return shares if all(near) else None

    def matches(self, words: np.ndarray) -> dict[int, tuple[int, float, float, float]]:
        """Confirmed items of a text: id, score and the shares of question and answer found."""
        found: dict[int, tuple[int, float, float, float]] = {}
        for item, score, passage in self.search(words):
            if item in found and score <= found[item][1]:
                continue
            if shares := self.shares(item, passage):
                found[item] = (self.ids[item], score, *shares)
        return found


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, overlap: float = 0.8,
                 items_per_index: int = 20_000) -> DataFrame:
    """Benchmark items found in the texts of ``docs`` (doc_id, text).

    ``items`` has item_id, question and answer. Every passage of every document queries a
    BM25 index of the items; those that score at least ``threshold`` of an item's full score,
    or less where edited words explain it, are compared with the item: both question and answer
    must occur to at least ``overlap``, by runs of five words or with single words edited.
    In a part of a few words one may be edited; a single word must occur as it is. One index holds at most ``items_per_index`` items, which bounds what is sent
    to the tasks; a larger collection takes several, one after the other. Returns a row per
    document and item with the score and both shares. Null, empty or blank texts and items
    match nothing; an item without an answer is judged by its question; repeated rows are
    reported each; further columns are ignored; empty tables give no rows.
    """
    spark = docs.sparkSession
    columns = items.select(F.col("item_id").cast("bigint"), F.coalesce(F.col("question").cast("string"), F.lit("")),
                           F.coalesce(F.col("answer").cast("string"), F.lit("")))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def search(part: list[tuple]) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex(part, threshold, overlap))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(doc_id.as_py(), *match) for doc_id, words in
                        zip(b.column(0), sliced_words(b.column(1).to_pylist(), marks=False))
                        for match in index.value.matches(words).values()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[
                        "doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return texts.mapInArrow(run, FOUND)

    found, part = spark.createDataFrame([], FOUND), []
    for row in columns.toLocalIterator():
        part.append(tuple(row))
        if len(part) == items_per_index:
            found, part = found.unionByName(search(part)), []
    return found.unionByName(search(part)) if part else found
