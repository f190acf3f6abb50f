"""Sentiment of reviews without a rating, learned from the texts of those with one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import SENTIMENTS, sentiment
from revstar.sources.warehouse import Warehouse

LABELS = sorted(SENTIMENTS)
WORD = r"[\p{L}\p{Nd}]+"
#: Log weights that are no further apart are a tie: sums of doubles depend on their order.
TIE_WITHIN = 1e-9


def _words(text: str):
    return F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("word")


def word_counts(examples: DataFrame) -> DataFrame:
    """How often each word occurs in the ``examples`` (review_text, label) of each label."""
    return examples.select("label", _words("review_text")).groupBy("word").agg(
        *(F.count_if(F.col("label") == x).alias(x) for x in LABELS))


def sentiment_of_unrated(staged: DataFrame, store: Warehouse) -> DataFrame:
    """(category, review_id, sentiment, probability) of each staged review without a rating.

    Naive Bayes on word counts with one added to each count; words in no rated review are
    ignored. Reviews without text take no part. Ties go to the alphabetically first label, and a
    label without rated reviews is never given; without any rated review, both results are NULL.
    The word counts are stored as ``sentiment_words``, and equal texts are scored once.
    """
    texts = staged.where("review_text is not null")
    examples = texts.where("overall_rating is not null").select("review_text", sentiment("overall_rating").alias("label"))
    words = store.replace(word_counts(examples), "sentiment_words")
    totals = words.agg(F.count("*").alias("vocabulary"), *(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in LABELS)).first()
    shares = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    labels = [x for x in LABELS if x in shares]

    unrated = texts.where("overall_rating is null").select("category", "review_id", "review_text", F.sha2("review_text", 256).alias("digest"))
    if not labels:
        return unrated.select("category", "review_id", F.lit(None).cast("string").alias("sentiment"),
                              F.lit(None).cast("double").alias("probability"))
    distinct = unrated.groupBy("digest").agg(F.first("review_text").alias("review_text"))
    evidence = distinct.select("digest", _words("review_text")).join(words, "word").groupBy("digest").agg(
        *(F.sum(F.log((F.col(x) + 1) / F.lit(float(totals[x] + totals["vocabulary"])))).alias(x) for x in labels))
    weights = [(F.coalesce(x, F.lit(0.0)) + F.log(F.lit(shares[x] / sum(shares.values())))).alias(x) for x in labels]
    scored = unrated.drop("review_text").join(evidence, "digest", "left").select("category", "review_id", *weights)
    best = F.array_max(F.array(*labels))
    first = F.coalesce(*(F.when(F.col(x) >= F.col("best") - TIE_WITHIN, F.lit(x)) for x in labels))
    others = sum((F.exp(F.col(x) - F.col("best")) for x in labels), F.lit(0.0))
    return scored.withColumn("best", best).select("category", "review_id", first.alias("sentiment"), (1 / others).alias("probability"))
