"""Small document tables for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = ("doc_id bigint, text string, lang string, key bigint, id int, size int, band int, bucket int, "
           "route int, line string, kept boolean, shingles int")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: null, empty, blank and long texts, copies, near copies, shared passages."""
    base = make_words(1, 200)
    passage = " ".join(make_words(2, 30))
    texts = [None, "", "   \n\t", "?!", "short one", "Short  One", " ".join(base), " ".join(base),
             " ".join(base).replace(" ", " \n"), " ".join(base[:100] + ["new"] + base[101:]),
             " ".join(base[:60] + ["other"] + base[61:100] + ["new"] + base[101:]),
             " ".join(make_words(3, 60)) + " " + passage + " " + " ".join(make_words(4, 60)),
             passage, "x" * 300, "x" * 301, " ".join(make_words(5, 20000)), "é中文 ß word's <|endoftext|> \x01 end",
             "the same line with a number 17 in it\nand more\nthe same line with a number 18 in it",
             "the same line with a number 1 in it\n\nand more"]
    texts += [" ".join(base[:i] + [f"w{i}"] + base[i + 1:]) for i in range(20, 60)]
    return [(i * 3 - 6, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns that carry names which operators use themselves."""
    rows = [(i, t, None, *[None] * 9) for i, t in odd_rows]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
