"""Token files and packing as exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revstar.llm.packing import cut, pack
from revstar.llm.staging import new_folder
from revstar.llm.token_files import read_token_files, token_checksums, write_token_files
from revstar.llm.tokens import WordCacheEncoder
from tests.llm.conftest import tokenizer_path

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def whole_ids(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", " \n", "\x01", "\x1c", "a", "Word", "'s", "é", "é", "12", "!?", "中文", "　",
             "\xa0", "<|endoftext|>", "x" * 50, "ΑΣ", "́", ".", "😀", "\x85", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + [None]
    encoder = WordCacheEncoder(tokenizer_path(name))
    found = [np.frombuffer(ids, "<u4").tolist() for part in (texts[:1500], texts[1500:]) for ids in encoder.encode(part)]
    assert found == whole_ids(name, texts)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_words_of_latin_letters_and_marks(name, monkeypatch):
    monkeypatch.setattr("revstar.llm.tokens.CACHED_WORDS", 500)  # so that words leave the cache and come back
    rng = random.Random(4)
    letters = [chr(c) for c in range(0xC0, 0x260)] + list("etaoinETAOIN" * 30)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ".", ",", "?!", "'s", "-"])
             for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(400)]
    encoder = WordCacheEncoder(tokenizer_path(name))
    found = [np.frombuffer(ids, "<u4").tolist() for i in range(0, 400, 50) for ids in encoder.encode(texts[i:i + 50])]
    assert found == whole_ids(name, texts)


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs):
    path = new_folder(spark, "test-tokens")
    write_token_files(odd_docs, path, tokenizer_path(BYTES), end_id=2)
    tokens = read_token_files(spark, path)
    found = {r.doc_id: r for r in tokens.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(tokens).collect()}
    start = 0
    for (i, _), ids in zip(odd_rows, whole_ids(BYTES, [t for _, t in odd_rows])):
        ids.append(2)
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    path = new_folder(spark, "test-tokens")
    write_token_files(no_docs, path, tokenizer_path(BYTES), end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_cut_covers_a_document_in_lengths_of_its_classes():
    for n in range(1, 6000, 7):
        pieces = list(cut(n, 2048))
        assert sum(length for length, _ in pieces) == n
        assert all(0 < length <= 2048 // k for length, k in pieces)


def test_packing_keeps_every_token_once_and_pads_little(odd_docs, odd_rows, no_docs):
    expected = {i: ids + [1] for (i, _), ids in zip(odd_rows, whole_ids(WORDS, [t for _, t in odd_rows]))}
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in pack(odd_docs, tokenizer_path(WORDS), end_id=1, capacity=256).collect():
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert len(ids) == row.length and row.doc_tokens == len(expected[row.doc_id])
        documents[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {i: [t for _, ids in sorted(pieces) for t in ids] for i, pieces in documents.items()} == expected
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size <= 256
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.01 * sum(map(len, expected.values()))
    assert pack(no_docs, tokenizer_path(WORDS), end_id=1).count() == 0
