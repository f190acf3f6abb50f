"""Lines that repeat in a corpus with a few edits, joined by their segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.staging import stored


def _segment(line: Column, size: Column, number: int, edits: int, shift: int = 0) -> Column:
    """Hash of segment ``number`` of a line of ``size`` characters, or of the same place
    moved by ``shift``. The segments are even; the last ones take a character more each."""
    parts = edits + 1
    base = F.floor(size / parts)
    longer = size % parts
    before = F.greatest(F.lit(0), F.lit(number) - (F.lit(parts) - longer))
    start = base * number + before + 1 + shift
    length = base + F.when(F.lit(number) >= F.lit(parts) - longer, 1).otherwise(0)
    return F.xxhash64(F.lit(number), size.cast("int"), F.substring(line, start.cast("int"), length.cast("int")))


def index_keys(edits: int) -> Column:
    """A line's own ``edits + 1`` segments: any change within ``edits`` leaves one untouched."""
    return F.array(*(_segment(F.col("line"), F.col("size"), i, edits) for i in range(edits + 1)))


def probe_keys(edits: int, shorter_by: range) -> Column:
    """Substrings that can equal a segment of a line shorter by a number of characters in ``shorter_by``.

    The edits before and after a matching segment must add up, which leaves few places.
    """
    keys = []
    for shorter in shorter_by:
        for i in range(edits + 1):
            after = edits - i
            for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                keys.append(_segment(F.col("line"), F.col("size") - shorter, i, edits, shift))
    return F.array_distinct(F.array(*keys))


def _candidates(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b) of ``lines`` (id, line, size) that have a segment in common, b not the shorter one.

    Nearly all keys are met by no other line, so their rows hold no more than an id: as it is
    where a shorter line is sought, and as -1 - id where one of the same size is.
    """
    indexed = lines.select(F.explode(index_keys(edits)).alias("key"), F.col("id").alias("a"))
    same_size = lines.select(F.explode(probe_keys(edits, range(1))).alias("key"), (-1 - F.col("id")).alias("b"))
    shorter = lines.select(F.explode(probe_keys(edits, range(1, edits + 1))).alias("key"), F.col("id").alias("b"))
    # Of two lines of one size, each seeks the other: one pair is enough.
    return (indexed.join(same_size.unionByName(shorter), "key").where("if(b < 0, a < -1 - b, a <> b)")
            .select("a", F.expr("if(b < 0, -1 - b, b)").alias("b")))


def similar_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """For each line of the texts of ``docs`` (doc_id, text): its class and whether it stays.

    Lines are linked if at most ``edits`` insertions, deletions and replacements tell them
    apart. Where the shorter one has under ``min_chars`` characters, half as many edits count,
    and under half of ``min_chars``, where edits say little, only equal lines are one. Equal
    lines are one class and are compared once. Returns doc_id, line_no (from 0), class_doc_id
    and class_line_no (where the line first occurs), copies, links (different lines linked to
    it) and kept: true for the first copy of a line that has no link to an earlier one. Null
    texts have no lines, empty lines are lines; rows with one doc_id should differ in it, or
    their equal line numbers are all kept; null doc_ids are left out; further columns are
    ignored; an empty table gives no rows.
    """
    lines = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # A position in the corpus as one number, so that its minimum combines before the shuffle.
    place = (F.col("doc_id").cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + F.col("line_no")).cast("decimal(31,0)")
    classes = stored(
        lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("id"), "line", "first", "copies",
                F.char_length("line").alias("size"), F.md5("line").alias("digest")), "lines")
    few = edits // 2
    pairs = _candidates(classes.where(F.col("size") >= min_chars), edits).unionByName(
        _candidates(classes.where(F.col("size").between(min_chars // 2, min_chars - 1 + few)), few)).distinct()
    allowed = F.when(F.least(F.char_length("line_a"), F.char_length("line_b")) >= min_chars, edits).otherwise(few)
    text = classes.select("id", "line", "first")
    near = (pairs.join(text.toDF("a", "line_a", "first_a"), "a").join(text.toDF("b", "line_b", "first_b"), "b")
            .where(F.levenshtein("line_a", "line_b", edits).between(0, allowed)))
    links = stored(near.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), (F.col("first_b") < F.col("first_a")).alias("later")),
        F.struct(F.col("b").alias("id"), (F.col("first_a") < F.col("first_b")).alias("later")))).alias("x"))
        .select("x.*").groupBy("id").agg(F.count("*").alias("links"), F.max("later").alias("later")), "links")
    known = classes.join(links, "id", "left").select(
        "digest", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("later", F.lit(False)).alias("later"))
    first_doc = F.floor(F.col("first") / F.lit(2**32).cast("decimal(10,0)")).cast("bigint")
    return (lines.select("doc_id", "line_no", place.alias("place"), F.md5("line").alias("digest")).join(known, "digest")
            .select("doc_id", "line_no", first_doc.alias("class_doc_id"),
                    F.pmod("first", F.lit(2**32).cast("decimal(10,0)")).cast("int").alias("class_line_no"),
                    "copies", "links", ((F.col("place") == F.col("first")) & ~F.col("later")).alias("kept")))
