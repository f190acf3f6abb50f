"""Token ids of whole texts, with a cache of the ids of single words."""

from __future__ import annotations

import functools
import os
import re
from array import array
from operator import attrgetter

import numpy as np

CACHED_WORDS = 300_000
LONGEST_CACHED_WORD = 40
#: A control character that is a token of its own and hardly occurs in texts.
MARK = "\x01"
ODD_SPACE = re.compile(r" (?:\s|$)")
#: Latin letters that stay letters in lower case, and at most one mark after them.
MARKS = ".,;:!?"
PLAIN_WORD = re.compile(f"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+[{MARKS}]?")


class WordCacheEncoder:
    """Encodes texts word by word with a ``tokenizers`` file.

    Both supported kinds of pre-tokenizer (byte-level, where a space belongs to the
    word after it, and word-end, where white space is dropped) start a new token at a
    space followed by a visible character. The ids of a text are therefore the ids of
    its pieces between such spaces, and most pieces repeat.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._cache: dict[str, bytes] = {}
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._space = self._bytes.pre_tokenize_str(" ")[0][0]
        keeps_space = self._tokenizer.encode(" a", add_special_tokens=False).tokens[0].startswith(self._space)
        self._lead = self._space if keeps_space else ""

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch(pieces, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of many words, each after a space, from few long texts with marks between them."""
        mark = self._tokenizer.encode(" " + MARK, add_special_tokens=False).ids
        ids: list[bytes] = []
        groups = [words[i:i + 2000] for i in range(0, len(words), 2000)]
        texts = [f" {MARK} ".join(["", *group, ""]) for group in groups]
        for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            flat = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(flat == mark[-1])
            data, before = flat.tobytes(), 4 * (len(mark) - 1)
            at = (4 * ends).tolist()
            ids += [data[i + 4:j - before] for i, j in zip(at, at[1:])]
        return ids

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, each after a space, straight from the tokenizer's model.

        Splitting a text into words costs several times as much as the model does, and
        here it is known what it would find: the letters, then the mark.
        """
        tokenize, token_id = self._tokenizer.model.tokenize, attrgetter("id")
        stems = [w.rstrip(MARKS) for w in words]
        letters = list(set(stems))
        text = " ".join(letters)
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        spelled = self._bytes.pre_tokenize_str(text)[0][0].split(self._space) if text else []
        ids = {w: array("I", map(token_id, tokenize(self._lead + s))).tobytes() for w, s in zip(letters, spelled)}
        marks = {m: array("I", map(token_id, tokenize(m))).tobytes() for m in MARKS} | {"": b""}
        return [ids[stem] + marks[w[len(stem):]] for w, stem in zip(words, stems)]

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """Pieces after the first, without the space each of them starts with."""
        parts = text.split(" ")
        if not ODD_SPACE.search(text):
            return parts
        pieces = parts[:1]
        for part in parts[1:]:
            if part and not part[0].isspace():
                pieces.append(part)
            else:
                pieces[-1] += " " + part
        return pieces

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        split = [self._pieces(t) if t else [""] for t in texts]
        words = set().union(*(pieces[1:] for pieces in split))
        new = words.difference(self._cache)
        if len(self._cache) > CACHED_WORDS:  # only words that came up again stay
            self._cache = {w: self._cache[w] for w in words.difference(new)}
        odd = [p for p in new if len(p) > LONGEST_CACHED_WORD or MARK in p]
        own = dict(zip(odd, self._ids([" " + p for p in odd])))
        new.difference_update(odd)
        plain = list(filter(PLAIN_WORD.fullmatch, new))
        self._cache.update(zip(plain, self._plain_ids(plain)))
        mixed = list(new.difference(plain))
        self._cache.update(zip(mixed, self._word_ids(mixed)))
        known = self._cache | own if own else self._cache
        first = self._ids([pieces[0] for pieces in split])
        return [a + b"".join(map(known.__getitem__, pieces[1:])) for a, pieces in zip(first, split)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordCacheEncoder:
    """One encoder per worker process, so later tasks find the cache filled."""
    return WordCacheEncoder(path)


def text_slices(texts: list, most_chars: int = 2_000_000):
    """Ranges of ``texts`` with about ``most_chars`` characters each, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
