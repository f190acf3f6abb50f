"""Related products: those whose reviewers overlap most."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs of a product and a reviewer per group of products that is compared at once, and the least number of groups.
BLOCK_PAIRS = 250_000
LEAST_GROUPS = 32
RELATED = "product_id string, rank int, related_product_id string, shared_reviewers bigint, similarity double"


def most_related(reviewers: pa.Table, most: int | None) -> pa.Table:
    """The ``most`` products (None: all) that are closest to each of the ``own`` products of ``reviewers``.

    Each row lists all products of one reviewer (product_id, n) and which of them are to be
    compared here. Every reviewer of an own product has a row, so its overlaps are complete.
    """
    lists, own = reviewers["products"].combine_chunks(), reviewers["own"].combine_chunks()
    products = lists.flatten()
    names = pc.unique(products.field("product_id"))
    names = names.take(pc.sort_indices(names))
    codes = pc.index_in(products.field("product_id"), names).to_numpy()
    sizes = np.zeros(len(names), dtype=np.int64)
    sizes[codes] = products.field("n").to_numpy()
    by_reviewer = np.split(codes, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])
    wanted, reviewer = pc.index_in(own.flatten(), names).to_numpy(), pc.list_parent_indices(own).to_numpy()
    order = np.argsort(wanted, kind="stable")
    starts = np.flatnonzero(np.diff(wanted[order], prepend=-1))
    found = []
    for product, rows in zip(wanted[order][starts], np.split(reviewer[order], starts[1:])):
        other, shared = np.unique(np.concatenate([by_reviewer[r] for r in rows.tolist()]), return_counts=True)
        kept = (shared > 1) & (other != product)
        other, shared = other[kept], shared[kept]
        similarity = shared / (sizes[product] + sizes[other] - shared)
        best = np.lexsort((other, -shared, -similarity))[:most]
        found.append((np.full(len(best), product), np.arange(1, len(best) + 1), other[best], shared[best], similarity[best]))
    product, rank, other, shared, similarity = map(np.concatenate, zip(*found))
    return pa.table({"product_id": names.take(pa.array(product)), "rank": pa.array(rank, pa.int32()),
                     "related_product_id": names.take(pa.array(other)), "shared_reviewers": shared, "similarity": similarity})


def related_products(pairs: DataFrame, most: int | None = 10, block: int = BLOCK_PAIRS) -> DataFrame:
    """The ``most`` products (None: all) whose reviewers overlap most with those of each product.

    ``pairs`` holds distinct (product_id, reviewer_id) without NULLs. Similarity is the share
    of the reviewers of either product who reviewed both; ties go to more shared reviewers, then to
    the smaller id. Products with a single shared reviewer are not related.

    Products are dealt over groups, and a reviewer's list of products goes once to each group that
    has one of them. Pairs of products, whose number grows with the square of a list, exist
    for one product at a time and are never shuffled.
    """
    groups = max(LEAST_GROUPS, pairs.count() // block)
    sizes = pairs.groupBy("product_id").agg(F.count("*").alias("n")).where("n > 1")
    lists = (pairs.join(sizes, "product_id").groupBy("reviewer_id")
             .agg(F.collect_list(F.struct("product_id", "n")).alias("products")).where("size(products) > 1"))

    def group(product):
        return F.pmod(F.xxhash64(product["product_id"]), F.lit(groups)).cast("int")

    dealt = lists.select("products", F.explode(F.array_distinct(F.transform("products", group))).alias("group"))
    own = F.transform(F.filter("products", lambda p: group(p) == F.col("group")), lambda p: p["product_id"])
    return (dealt.select("group", "products", own.alias("own")).groupBy("group")
            .applyInArrow(lambda reviewers: most_related(reviewers, most), RELATED))


def shared_reviewers(pairs: DataFrame, block: int = BLOCK_PAIRS) -> DataFrame:
    """(a, b, shared) for products a < b that at least two reviewers have in common."""
    return related_products(pairs, None, block).where("product_id < related_product_id").select(
        F.col("product_id").alias("a"), F.col("related_product_id").alias("b"), F.col("shared_reviewers").alias("shared"))
