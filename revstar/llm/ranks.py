"""Positions of rows in a global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstar.llm.staging import stored


def numbered(rows: DataFrame, order: list[Column], position: str) -> DataFrame:
    """``rows`` with their place in ``order``, counted from 0, in a new column ``position``.

    The sorted rows are written in ranges. Each range numbers its own rows, and a window
    over one row per range adds how many rows the ranges before it hold.
    """
    ranged = stored(rows.orderBy(*order).withColumn(position, F.monotonically_increasing_id()), "ranges")
    part = F.shiftright(position, 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(part.alias("part")).count().select(
        F.col("part").alias("_part"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col(position).bitwiseAND(2**33 - 1)
    return ranged.join(before, part == F.col("_part")).select(*rows.columns, place.alias(position))
