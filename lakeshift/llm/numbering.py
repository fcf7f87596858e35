"""Consecutive row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits that ``monotonically_increasing_id`` has for the place within a partition.
_PLACE_BITS = 33


def number_rows(rows: DataFrame, *order: Column, into: str = "row_number") -> DataFrame:
    """Number all rows 0, 1, 2, ... in the given order.

    Rows are dealt out by ranges of the order and numbered where they land;
    only the row count of each partition is brought together. Rows that tie
    are numbered in no particular order, but still spread over partitions. The
    numbered rows are checkpointed, so they are the same on every later read.
    """
    tie, place = "_".join([*rows.columns, "tie"]), "_".join([*rows.columns, "place"])  # names that no column has
    dealt = rows.withColumn(tie, F.monotonically_increasing_id())
    placed = (
        dealt.repartitionByRange(*order, F.col(f"`{tie}`"))
        .sortWithinPartitions(*order, F.col(f"`{tie}`"))
        .drop(tie)
        .withColumn(place, F.monotonically_increasing_id())
        .checkpoint()
    )
    partition = F.shiftright(F.col(f"`{place}`"), _PLACE_BITS)
    before = F.sum("partition_rows").over(Window.orderBy("partition_id").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy(partition.alias("partition_id")).agg(F.count("*").alias("partition_rows"))
    first = sizes.select(F.col("partition_id").alias(f"{place}_partition"), F.coalesce(before, F.lit(0)).alias(f"{place}_first"))
    numbered = placed.join(F.broadcast(first), partition == F.col(f"`{place}_partition`"))  # a row per partition
    number = F.col(f"`{place}_first`") + F.col(f"`{place}`") - F.shiftleft(partition, _PLACE_BITS)
    return numbered.withColumn(into, number).drop(place, f"{place}_partition", f"{place}_first")
