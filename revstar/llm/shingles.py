"""Hashed words and word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from revstar.llm.tokens import text_slices

SPACES = b" \t\n\v\f\r"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Odd 64-bit multipliers, one for each word of a shingle.
PLACES = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A random value for every byte; white space adds nothing to a word.
BYTE_VALUES = np.random.default_rng(6).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[list(SPACES)] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: list[str | None], marks: bool = True) -> list[np.ndarray]:
    """64-bit hashes of the words of each text: runs without ASCII white space, A-Z in lower case.

    Without ``marks``, only the wording counts: ASCII punctuation separates words as well, and
    case is folded in all scripts. Null is an empty text.
    """
    encoded = [((t or "") if marks else (t or "").casefold()).encode("utf-8", "surrogatepass") for t in texts]
    joined = (b"\n".join(encoded) + b"\n").lower()
    if not marks:
        joined = joined.translate(bytes.maketrans(MARKS, b" " * len(MARKS)))
    values = BYTE_VALUES[np.frombuffer(joined, dtype=np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return [np.empty(0, dtype=np.uint64) for _ in texts]
    lengths = np.diff(np.append(starts, len(values)))
    places = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    values[starts[0]:] *= places[np.arange(starts[0], len(values)) - np.repeat(starts, lengths)]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in encoded[:-1]])
    return np.split(mix(np.add.reduceat(values, starts)), np.searchsorted(starts, text_starts[1:]))


def sliced_words(texts: list[str | None], marks: bool = True) -> Iterator[np.ndarray]:
    """The hashed words of one text after the other, with bounded memory for all."""
    for lo, hi in text_slices(texts, 500_000):
        yield from hashed_words(texts[lo:hi], marks)


def run_keys(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of runs of words, given as one array for each place in the run."""
    total = np.full(len(words[0]), len(words), dtype=np.uint64)
    for place, values in zip(PLACES, words):
        total += values * place
    return mix(total)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words in order; a shorter sequence counts as one run."""
    size = min(width, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    return run_keys([words[i:i + n] for i in range(size)])
