"""Connected components of link tables that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, up: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``up`` moves the neighbours above the node; otherwise those below it and
    the node itself move.
    """
    if up:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    moved = sides.join(lowest, "a")
    if up:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two columns ``a`` and ``b`` of one type. The result has one
    row (node, component) per node that has a link to another one. Stars are
    merged in turns (Kiveris et al., "Connected Components in MapReduce and
    Beyond"), so chains take a logarithmic number of turns; each turn is
    checkpointed, and only its row count and checksum reach the driver.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        links = _star(_star(links, up=True), up=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
