"""Language identification by spans of words, for texts that mix languages."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.tokens import text_slices

#: First code point of each script range; ranges end where the next begins.
SCRIPT_STARTS = {
    0x0: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "armenian", 0x590: "hebrew", 0x600: "arabic",
    0x900: "devanagari", 0x980: "bengali", 0xA00: "gurmukhi", 0xA80: "gujarati", 0xB00: "odia", 0xB80: "tamil",
    0xC00: "telugu", 0xC80: "kannada", 0xD00: "malayalam", 0xD80: "sinhala", 0xE00: "thai", 0xE80: "lao",
    0xF00: "tibetan", 0x1000: "myanmar", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic",
    0x1780: "khmer", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other",
    0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
}
GRAM_BITS = 16
N_GRAMS = 1 << GRAM_BITS
#: Cost in log-probability of changing the language between two words.
SWITCH_PENALTY = 12.0
#: A language takes part in a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.001
CODE_POINTS = 0x33480
SPANS = "array<struct<start:int,length:int,lang:string>>"


@functools.cache
def letter_table() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(CODE_POINTS, dtype=np.uint32)
    for code in range(CODE_POINTS):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def script_of(codes: np.ndarray) -> np.ndarray:
    names = list(dict.fromkeys(SCRIPT_STARTS.values()))
    numbers = np.array([names.index(s) for s in SCRIPT_STARTS.values()])
    return numbers[np.searchsorted(np.array(list(SCRIPT_STARTS)), codes, side="right") - 1]


class Words:
    """Words (runs of letters) of several texts with the hashed trigram at each letter."""

    def __init__(self, texts: list[str | None]):
        joined = "\n".join(t or "" for t in texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        low = letter_table()[np.minimum(codes, CODE_POINTS - 1)]
        padded = np.concatenate([[0], low, [0]]).astype(np.uint32)
        at = np.flatnonzero(low)
        hashed = (padded[at] * np.uint32(0x9E3779B1) + padded[at + 1] * np.uint32(0x85EBCA77)
                  + padded[at + 2] * np.uint32(0xC2B2AE3D))
        hashed ^= hashed >> np.uint32(15)
        self.grams = (hashed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - GRAM_BITS)
        self.first = np.flatnonzero(padded[at] == 0)  # index of each word's first letter
        self.letters = np.diff(np.append(self.first, len(at)))
        self.starts = at[self.first]
        self.scripts = script_of(low[self.starts])
        self.text_starts = np.concatenate([[0], np.cumsum([len(t or "") + 1 for t in texts])])
        #: Words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, self.text_starts)


def count_features(docs: DataFrame) -> DataFrame:
    """(lang, feature, n): trigrams of each language, and below zero its letters per script."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        scripts = len(set(SCRIPT_STARTS.values()))
        for b in batches:
            langs, texts = b.column(0).to_pylist(), b.column(1).to_pylist()
            for lo, hi in text_slices(texts):
                words = Words(texts[lo:hi])
                for i, lang in enumerate(langs[lo:hi]):
                    a, z = words.bounds[i:i + 2]
                    if a < z:
                        own = counts.setdefault(lang, np.zeros(N_GRAMS + scripts, dtype=np.int64))
                        last = words.first[z] if z < len(words.first) else len(words.grams)
                        np.add.at(own, words.grams[words.first[a]:last], 1)
                        np.add.at(own, N_GRAMS + words.scripts[a:z], words.letters[a:z])
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(own[seen])],
                                             names=["lang", "feature", "n"])

    partial = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "lang string, feature bigint, n bigint")
    return partial.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Trigram log-probabilities per language and the languages written in each script.

    Its size is bounded by the number of languages: 2**16 trigram classes for each.
    """

    def __init__(self, counts):
        self.languages = sorted(set(counts["lang"]))
        table = np.zeros((N_GRAMS + len(set(SCRIPT_STARTS.values())), max(1, len(self.languages))))
        number = {lang: i for i, lang in enumerate(self.languages)}
        table[counts["feature"], counts["lang"].map(number).astype(int)] = counts["n"]
        grams, scripts = table[:N_GRAMS], table[N_GRAMS:]
        self.scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * N_GRAMS)).astype(np.float32)
        used = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
        used[~used.any(axis=1)] = True  # a script never seen leaves every language open
        self.barred = np.where(used, 0, -1e4).astype(np.float32)

    def label(self, words: Words) -> np.ndarray:
        """Language number of every word: the best path per text, by Viterbi.

        All texts advance together, longest first, so each step works on those with words left.
        """
        n_langs = len(self.languages)
        score = np.empty((len(words.first), n_langs), dtype=np.float32)
        for lang in range(n_langs):
            score[:, lang] = np.add.reduceat(self.scores[words.grams, lang], words.first)
        score += self.barred[words.scripts]
        sizes = np.diff(words.bounds)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = words.bounds[:-1][order], sizes[order]
        alive = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than each step
        came = np.tile(np.arange(n_langs, dtype=np.int16), (len(score), 1))
        total = score[begin[:alive[0]]].copy()
        ends = np.empty(len(sizes), dtype=np.int64)
        for step in range(1, sizes[0] + 1):
            n = alive[step] if step < sizes[0] else 0
            ends[n:len(total)] = total[n:].argmax(axis=1)
            total = total[:n]
            if n:
                rows, best = begin[:n] + step, total.argmax(axis=1)
                switched = total[np.arange(n), best][:, None] - SWITCH_PENALTY
                came[rows] = np.where(switched > total, best[:, None], came[rows])
                total = np.maximum(total, switched) + score[rows]
        label = np.empty(len(score), dtype=np.int64)
        now = np.empty(len(sizes), dtype=np.int64)
        for step in range(sizes[0] - 1, -1, -1):
            n, longer = alive[step], alive[step + 1] if step + 1 < sizes[0] else 0
            now[longer:n] = ends[longer:n]
            label[begin[:n] + step] = now[:n]
            now[:n] = came[begin[:n] + step, now[:n]]
        return label

    def describe(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """Main language, its share of the letters, and the spans of each text."""
        words = Words(texts)
        if not len(words.first) or not self.languages:
            yield from (("und", 0.0, []) for _ in texts)
            return
        label = self.label(words)
        for i, (a, z) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if a == z:
                yield "und", 0.0, []
                continue
            own, letters = label[a:z], words.letters[a:z]
            by_lang = np.bincount(own, weights=letters)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
            starts = words.starts[a:z] - words.text_starts[i]
            last = np.append(cuts[1:], z - a) - 1
            spans = [{"start": int(starts[c]), "length": int(starts[e] + letters[e] - starts[c]),
                      "lang": self.languages[own[c]]} for c, e in zip(cuts, last)]
            main = int(by_lang.argmax())
            yield self.languages[main], float(by_lang[main] / letters.sum()), spans


def train(docs: DataFrame) -> LanguageModel:
    """Model of the texts of ``docs`` (lang, text); rows without lang are left out."""
    return LanguageModel(count_features(docs.where("lang is not null")).toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text of ``docs`` (doc_id, text), found from the text alone.

    The script of a word narrows the languages it can be in; a Viterbi path over the word
    scores, with a cost for each change, labels spans of one language. Returns doc_id,
    lang_pred (the language with most letters; the first in order on a tie), score (its share
    of the letters) and ``spans`` in characters. A null text, or one without letters, is
    ``und`` with score 0 and no spans, as is everything when the model knows no language.
    Repeated rows are labelled each; further columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).to_pylist()
            for lo, hi in text_slices(texts):
                langs, scores, spans = zip(*shared.value.describe(texts[lo:hi]))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(lo, hi - lo), pa.array(langs), pa.array(scores), pa.array(spans, kind)],
                    names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id bigint, lang_pred string, score double, spans {SPANS}")
