"""A live board of orders: status, item count and total price.

Two streams keep it. The first remembers what each item last added to which
order. When a newer version of the item arrives, it writes how the totals move:
the old part is taken back from the old order and the new one is added. The
second stream sums these moves for each order, beside the order's own newest
version, so an item counts whether it arrives before or after its order. No
row is too late: neither stream has a watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeshift.operators import cdc
from lakeshift.streaming import live

TOTALS = ["items", "amount", "unpriced_items"]
MOVES_SCHEMA = "order_id bigint, items bigint, amount bigint, unpriced_items bigint"
#: Neighbouring item ids that share a state. They are created together, so a batch touches few states.
ITEMS_PER_STATE = 1024
#: Numbers of an item's version: item, source time, ``seq``, order and totals.
_WIDTH = 7


def _moves(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How new versions of some items move the totals of their orders."""
    before = np.frombuffer(state.get[0] if state.exists else b"", dtype=np.int64).reshape(-1, _WIDTH)
    versions = np.concatenate([before, *(np.stack(batch["version"].to_numpy()) for batch in batches)])[::-1]
    versions = versions[np.lexsort((versions[:, 2], versions[:, 1], versions[:, 0]))]  # of equal versions, the first to arrive is last
    newest = versions[np.append(versions[1:, 0] != versions[:-1, 0], True)]
    state.update((newest.tobytes(),))
    orders, place = np.unique(np.concatenate([newest[:, 3], before[:, 3]]), return_inverse=True)
    totals = np.zeros((len(orders), len(TOTALS)), dtype=np.int64)
    np.add.at(totals, place, np.concatenate([newest[:, 4:], -before[:, 4:]]))
    moved = totals.any(axis=1)
    if moved.any():
        yield pd.DataFrame({"move": list(np.column_stack([orders, totals])[moved])})


def stream_item_moves(
    items: DataFrame, products: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write how each item change moves the totals of orders.

    An item's newest version, by source time and ``seq``, counts; a deleted
    item, or one without an order, adds nothing. Items without a quantity or a
    known product add to ``unpriced_items`` instead of ``amount``.
    """
    priced = items.join(products.select("product_id", "price"), "product_id", "left")
    amount = F.col("quantity").cast("long") * F.col("price")
    counts = (F.col("__op") != "d") & F.col("order_id").isNotNull()
    parts = [F.col("order_id"), F.lit(1), F.coalesce(amount, F.lit(0)), amount.isNull().cast("int")]
    version = F.array("order_item_id", "__EVENT_TS", "seq", *(F.when(counts, part).otherwise(0).cast("long") for part in parts))
    group = F.floor(F.col("order_item_id") / ITEMS_PER_STATE).alias("items")
    moves = priced.select(group, version.alias("version")).groupBy("items").applyInPandasWithState(
        _moves, "move array<bigint>", "versions binary", "append", GroupStateTimeout.NoTimeout)
    columns = [F.col("move")[i].alias(name) for i, name in enumerate(["order_id", *TOTALS])]
    return live.append_to_table(moves.select(*columns), target, checkpoint, available_now)


def stream_order_totals(
    orders: DataFrame, item_moves: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the board current: each batch logs the orders that it changed.

    ``item_moves`` is the table of :func:`stream_item_moves`, read as a stream.
    """
    version = F.struct(F.col("__EVENT_TS").alias("event_ts"), "seq", "customer_id", "status_id", F.col("__op").alias("op"))
    versions = orders.select("order_id", version.alias("version"), *(F.lit(0).cast("long").alias(c) for c in TOTALS))
    both = versions.unionByName(item_moves, allowMissingColumns=True)
    board = both.groupBy("order_id").agg(F.max("version").alias("version"), *(F.sum(c).alias(c) for c in TOTALS))
    return live.stream_batch_log(
        board, lambda batch: batch, target, checkpoint, output_mode="update", available_now=available_now,
        fold=lambda log: cdc.latest_by_key(log, ["order_id"], [live.BATCH_COLUMN]))


def read_order_totals(spark: SparkSession, target: str) -> DataFrame:
    """One row per order that exists, with the totals of its items."""
    board = cdc.latest_by_key(live.read_batch_log(spark, target), ["order_id"], [live.BATCH_COLUMN])
    return board.where(F.col("version.op") != "d").select("order_id", "version.customer_id", "version.status_id", *TOTALS)
