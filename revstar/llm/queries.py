"""Corpus jobs over a folder of input tables, one result per function."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.llm.decontamination import contaminated
from revstar.llm.exact_duplicates import exact_duplicates
from revstar.llm.importance import importance_sample
from revstar.llm.languages import identify_languages, train
from revstar.llm.near_duplicates import near_duplicates
from revstar.llm.packing import pack
from revstar.llm.perplexity import score_quality
from revstar.llm.repeated_spans import remove_repeated_spans
from revstar.llm.secret_scan import find_secrets
from revstar.llm.similar_lines import similar_lines
from revstar.llm.staging import new_folder, read_input
from revstar.llm.token_files import read_token_files, token_checksums, write_token_files
from revstar.llm.url_filter import filter_urls, hosts_naming

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Parts of host names that put a host on the block list.
UNWANTED_HOST_WORDS = ["adult", "casino", "pills", "spam"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(read_input(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_checksums(read_token_files(spark, path))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens; one row per piece, ids as a checksum."""
    pieces = pack(read_input(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the corpus and the document that stays for each."""
    return exact_duplicates(read_input(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    pages = read_input(spark, folder, "pages")
    return filter_urls(pages, URL_RULES, hosts_naming(pages, UNWANTED_HOST_WORDS))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates(read_input(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never sees a third of the labels.

    Documents with ``held_out`` true took no part in training and measure its accuracy.
    """
    docs = read_input(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = train(docs.where(fold != 1))
    return identify_languages(docs, model).select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score", "spans")


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items as question and answer: the text before its last line break, and after it."""
    text = F.coalesce("text", F.lit(""))
    last_line = r"(?s)^(.*\S)\s*\n\s*(\S[^\n]*)\s*$"
    has_answer = text.rlike(last_line)
    return read_input(spark, folder, "benchmark").select(
        "item_id", F.when(has_answer, F.regexp_extract(text, last_line, 1)).otherwise(text).alias("question"),
        F.when(has_answer, F.regexp_extract(text, last_line, 2)).otherwise("").alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents of the corpus hold."""
    return contaminated(read_input(spark, folder, "documents"), benchmark_items(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether it stays."""
    trusted = read_input(spark, folder, "labels").where("quality = 1")
    return score_quality(read_input(spark, folder, "documents"), trusted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return remove_repeated_spans(read_input(spark, folder, "documents"), length=50).drop("kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the corpus that repeat with at most two edits."""
    return similar_lines(read_input(spark, folder, "documents"), edits=2)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that they resemble the benchmark's texts."""
    return importance_sample(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in the corpus."""
    return find_secrets(read_input(spark, folder, "documents"))
