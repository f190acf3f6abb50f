"""Turn a raw document corpus into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstar.llm.decontamination import contaminated
from revstar.llm.exact_duplicates import exact_duplicates
from revstar.llm.languages import identify_languages, train
from revstar.llm.near_duplicates import near_duplicates
from revstar.llm.packing import pack
from revstar.llm.queries import benchmark_items, tokenizer_file
from revstar.llm.staging import bound_batches, read_input, stored

#: Share of a document's letters that its main language must hold.
LEAST_LANGUAGE_SHARE = 0.4
#: Percent of their word runs that documents must share to count as near copies.
NEAR_COPY_PERCENT = 80


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``, which is stored first: where it turns out
    small, Spark sends it to the texts instead of shuffling them."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a main language. Where no document has a
    known language to learn from, all stay."""
    bound_batches(spark)
    model = train(docs)
    if not model.languages:
        return docs
    return without(docs, identify_languages(docs, model).where(f"lang_pred = 'und' or score < {LEAST_LANGUAGE_SHARE}"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, near_duplicates(docs, percent=NEAR_COPY_PERCENT).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, contaminated(docs, benchmark_items(spark, folder)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, as pieces of training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
