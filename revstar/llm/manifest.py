"""Merkle manifest of a dataset: one digest for all rows, and proofs for single ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstar.llm.ranks import numbered
from revstar.llm.staging import stored

#: Nodes that share a parent, and the bits of a position that number them.
WIDTH, SHIFT = 16, 4
#: Bits of an id that one bitmap covers, and that one step of the directory above them adds.
WORD_BITS, BLOCK_BITS, STEP_BITS = 6, 10, 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest() -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else byte count, ``:`` and value."""
    values = [F.col(name).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def tree_name(source: Column) -> Column:
    """Name of a source's tree; names sort as the sources do, null first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """Bitmaps of the ids (tree, id): blocks of 1024 ids, each with those words of 64 bits that are not 0."""
    bit = F.expr(f"shiftleft(1L, cast(id & {2**WORD_BITS - 1} as int))")
    words = (ids.select("tree", F.shiftright("id", WORD_BITS).alias("word"), bit.alias("bit"))
             .groupBy("tree", "word").agg(F.bit_or("bit").alias("bits")))
    return (words.groupBy("tree", F.shiftright("word", BLOCK_BITS - WORD_BITS).alias("block"))
            .agg(F.collect_list(F.struct("word", "bits")).alias("words"),
                 F.sum(F.bit_count("bits")).cast("bigint").alias("n")))


def popcount_directory(blocks: DataFrame, widest: int = 2**STEP_BITS) -> DataFrame:
    """For each block (tree, block, n): ``before``, the ids in the blocks before it in its tree.

    Blocks are summed in steps until no tree has more than ``widest`` sums left, so that
    running totals, which go back down the steps, never span more rows than that.
    """
    steps = [blocks.select("tree", "block", "n")]
    while (steps[-1].groupBy("tree").count().agg(F.max("count")).first()[0] or 0) > widest:
        above = steps[-1].groupBy("tree", F.shiftright("block", STEP_BITS).alias("block"))
        steps.append(stored(above.agg(F.sum("n").alias("n")), "directory"))
    before = steps[-1].select("tree", F.lit(0).cast("bigint").alias("above"), F.lit(0).cast("bigint").alias("start")).distinct()
    for step in reversed(steps):
        above = F.lit(0).cast("bigint") if step is steps[-1] else F.shiftright("block", STEP_BITS)
        earlier = Window.partitionBy("tree", "above").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        counted = step.withColumn("above", above).withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        before = counted.join(before, ["tree", "above"]).select(
            "tree", F.col("block").alias("above"), (F.col("start") + F.col("earlier")).alias("start"))
    return before.select("tree", F.col("above").alias("block"), F.col("start").alias("before"))


def ranked(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per tree and id of ``rows`` (tree, id, digest), with the rank ``at`` of its id in its
    tree and the tree's ids ``n``. Rows that share an id have one place, which holds the smallest of their digests."""
    word = F.shiftright("id", WORD_BITS)
    lower_bits = F.expr(f"~shiftleft(-1L, cast(id & {2**WORD_BITS - 1} as int))")

    def add(total: Column, entry: Column) -> Column:
        bits = F.when(entry["word"] < word, entry["bits"]).when(entry["word"] == word, entry["bits"].bitwiseAND(lower_bits))
        return total + F.coalesce(F.bit_count(bits), F.lit(0))

    found = rows.withColumn("block", F.shiftright("id", BLOCK_BITS)).join(blocks, ["tree", "block"])
    at = F.aggregate("words", F.col("before"), add)
    return (found.select("tree", "block", "id", at.alias("at"), "n", "digest").groupBy("tree", "block", "id", "at", "n")
            .agg(F.min("digest").alias("digest")).drop("block"))


def parents(nodes: DataFrame) -> DataFrame:
    """Runs of up to 16 consecutive ``nodes`` (tree, at, digest, n: the tree's nodes), each as a node
    with its members' digests in ``slots``. A tree's only node passes through unchanged."""
    slots = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
    runs = nodes.groupBy("tree", F.shiftright("at", SHIFT).alias("at")).agg(slots.alias("slots"), F.max("n").alias("below"))
    joined = F.when(F.col("below") > 1, F.sha2(F.array_join("slots", ""), 256)).otherwise(F.col("slots")[0])
    return runs.withColumn("digest", joined).withColumn("n", F.shiftright(F.col("below") + WIDTH - 1, SHIFT))


def climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """All levels above ``nodes``, the lowest first, where no tree has more than ``most`` nodes."""
    levels = []
    while not levels or most > 1:
        nodes = stored(parents(nodes), "merkle-level")
        levels.append(nodes)
        most = -(-most // WIDTH)
    return levels


def with_siblings(at: Column) -> Column:
    """``path`` of the member ``at`` of a run: what stands left and right of it, then the run's own path."""
    slot = at.bitwiseAND(WIDTH - 1).cast("int")
    beside = F.struct(F.array_join(F.slice("slots", F.lit(1), slot), "").alias("left"),
                      F.array_join(F.slice("slots", slot + 2, F.lit(WIDTH)), "").alias("right"))
    return F.when(F.col("below") > 1, F.concat(F.array(beside), "path")).otherwise(F.col("path"))


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with the path of each run, from the path of each tree's top node (tree, path).
    Further columns of ``tops`` reach every run of the tree."""
    more = [c for c in tops.columns if c not in ("tree", "path")]
    known = tops.withColumn("at", F.lit(0).cast("bigint"))
    for level in reversed(levels[1:]):
        members = level.join(known, ["tree", "at"]).select("*", F.posexplode("slots").alias("slot", "member"))
        at = F.col("at") * WIDTH + F.col("slot")
        known = members.select("tree", *more, at.alias("at"), with_siblings(at).alias("path"))
    return levels[0].drop("digest", "n").join(known, ["tree", "at"])


@dataclass
class Manifest:
    """``root`` covers all rows. ``leaves`` (tree, id, at, digest) has one row per document, and ``runs``
    (tree, subroot, at, slots, below, path) the siblings of 16 leaves each."""
    root: str | None
    leaves: DataFrame
    runs: DataFrame


def build_manifest(docs: DataFrame) -> Manifest:
    """Merkle tree over ``docs`` (doc_id, source, lang, n_chars, text).

    Every source has a tree of its rows by doc_id, and a tree over all sources, by name with null
    first, gives the root. Bitmaps of the ids tell each row its place, so rows are not sorted. Rows
    without doc_id are left out; rows that share source and doc_id have one leaf, the smallest of
    their digests. Further columns are ignored. Without rows, the root is null.
    """
    rows = stored(docs.where("doc_id is not null").select(
        tree_name(F.col("source")).alias("tree"), F.col("doc_id").cast("bigint").alias("id"),
        row_digest().alias("digest")), "row-digests")
    blocks = stored(id_bitmaps(rows), "id-bitmaps")
    sizes = blocks.groupBy("tree").agg(F.sum("n").alias("n"))
    directory = blocks.drop("n").join(popcount_directory(blocks), ["tree", "block"]).join(sizes, "tree")
    leaves = stored(ranked(rows, directory), "leaves")
    levels = climb(leaves, sizes.agg(F.max("n")).first()[0] or 0)
    sources = numbered(levels[-1].select("tree", F.col("digest").alias("subroot")), [F.col("tree")], "at")
    sources = stored(sources, "subroots")
    n_sources = sources.count()
    above = climb(sources.select(F.lit("").alias("tree"), "at", F.col("subroot").alias("digest"),
                                 F.lit(n_sources).cast("bigint").alias("n")), n_sources)
    top = above[-1].select("tree", F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    groups = descend(above, top).select(F.col("at").alias("run"), "slots", "below", "path")
    paths = sources.join(groups, F.shiftright("at", SHIFT) == F.col("run")).select(
        "tree", "subroot", with_siblings(F.col("at")).alias("path"))
    root = above[-1].first()
    return Manifest(root and root["digest"], leaves.drop("n"), stored(descend(levels, paths), "proofs"))


def verify(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Check ``rows`` (columns as in :func:`build_manifest`) against a manifest, each by its own proof.

    Returns doc_id, the leaf and subroot of the manifest, its root, the SHA-256 of the row's siblings
    from leaf to root, the root that the row's present content leads to, and whether it is the
    manifest's. A row that the manifest lacks has null leaf, subroot and proof and is not verified.
    """
    present = rows.select("doc_id", tree_name(F.col("source")).alias("tree"),
                          F.col("doc_id").cast("bigint").alias("id"), row_digest().alias("present"))
    placed = (present.join(manifest.leaves, ["tree", "id"], "left").withColumn("run", F.shiftright("at", SHIFT))
              .join(manifest.runs.withColumnRenamed("at", "run"), ["tree", "run"], "left")
              .withColumn("path", with_siblings(F.col("at"))))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("present"),
                         lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
    root = F.lit(manifest.root).cast("string")
    return placed.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False)))
