"""Streaming writers for the live tables.

Every writer is restartable from its checkpoint: the file sink's commit log
or, for ``foreachBatch`` writers, a per-batch output folder that a retried
batch overwrites, so a batch is never applied twice. Nothing is dropped for
lateness: no writer here sets a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.operators import cdc, lifecycle, tables
from lakeshift.session import is_complete, subfolders

BATCH_COLUMN = "batch_id"
#: Batches after which a log is folded into a base; readers read at most this many and the base.
FOLD_EVERY = 50


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def append_to_table(
    sdf: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits."""
    w = sdf.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint).option("path", target)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, available_now, interval).start()


def stream_live_table(
    sdf: DataFrame,
    view: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a live-table view to each arriving block and append the result."""
    return append_to_table(view(sdf), target, checkpoint, available_now)


def write_batch_log(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch's rows to ``{target}/batch_id=N``; a retried
    batch overwrites its own folder, so each batch is applied once."""
    batch.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")


def stream_batch_log(
    sdf: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """``foreachBatch`` writer: each batch is reduced and logged by batch id.

    ``fold`` reduces the log to the rows that readers need; see
    :func:`fold_batch_log`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_log(reduce(batch), batch_id, target)
        if fold is not None and (batch_id + 1) % FOLD_EVERY == 0:
            fold_batch_log(batch.sparkSession, target, fold, batch_id)

    w = sdf.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(handle), available_now, None).start()


def fold_batch_log(
    spark: SparkSession, target: str, fold: Callable[[DataFrame], DataFrame], batch_id: int
) -> None:
    """Reduce all batches up to ``batch_id`` into a base, which readers take in their place.

    A base counts once it is complete, and the batches stay, so a failure at
    any point loses nothing. The owner may remove batches that a base covers.
    """
    base = fold(read_batch_log(spark, target))
    base.write.mode("overwrite").parquet(f"{target}/{BASES}/{batch_id}")


BASES = "_bases"


def read_batch_log(spark: SparkSession, target: str) -> DataFrame:
    """The newest base and all later batches, with their ``batch_id``."""
    complete = [int(name) for name in subfolders(spark, f"{target}/{BASES}")
                if is_complete(spark, f"{target}/{BASES}/{name}")]
    if not complete:
        return spark.read.option("mergeSchema", "true").parquet(target)
    last = max(complete)
    log = spark.read.parquet(f"{target}/{BASES}/{last}")
    later = [name for name in subfolders(spark, target)
             if name.startswith(f"{BATCH_COLUMN}=") and int(name.split("=")[1]) > last]
    if later:
        batches = spark.read.option("basePath", target).option("mergeSchema", "true").parquet(
            *[f"{target}/{name}" for name in later])
        log = log.unionByName(batches, allowMissingColumns=True)
    return log


# ------------------------------------------------------- latest state


def stream_latest_state(
    sdf: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a latest-version table current: each batch logs its newest row
    per key; readers take the newest row per key over all batches, so a late
    row with a lower ``order_by`` never replaces a newer one."""
    return stream_batch_log(
        sdf, lambda b: cdc.latest_by_key(b, keys, order_by), target, checkpoint,
        available_now=available_now, fold=lambda log: cdc.latest_by_key(log, keys, order_by),
    )


def read_latest_state(
    spark: SparkSession, target: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The current latest-version table from its batch log."""
    log = read_batch_log(spark, target).drop(BATCH_COLUMN)
    return cdc.latest_by_key(log, keys, order_by)


# ----------------------------------------------------- live lifecycle


def stream_lifecycle(
    sdf: DataFrame,
    target: str,
    checkpoint: str,
    keys: Sequence[str] = ("order_id", "customer_id"),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the lifecycle report current as changes stream in.

    The milestone maxima are a streaming aggregation in update mode (state
    in the checkpoint, no watermark, so late rows still update their order).
    Each batch logs the groups it changed; readers keep each group's last
    logged version. Maxima ignore repeats, so redeliveries change nothing.
    """
    wide = lifecycle.pivot_milestones_millis(lifecycle.without_deletes(sdf), keys)
    return stream_batch_log(wide, lambda b: b, target, checkpoint,
                            output_mode="update", available_now=available_now,
                            fold=lambda log: cdc.latest_by_key(log, keys, [BATCH_COLUMN]))


def read_lifecycle(
    spark: SparkSession, target: str, keys: Sequence[str] = ("order_id", "customer_id")
) -> DataFrame:
    """The lifecycle report from its update log (latest batch per group)."""
    latest = cdc.latest_by_key(read_batch_log(spark, target), keys, [BATCH_COLUMN])
    return lifecycle.finish_lifecycle(latest.drop(BATCH_COLUMN), keys)


# --------------------------------------------------- deduplication


def stream_deduplicated(
    sdf: DataFrame,
    identity: Sequence[str],
    order_by: Sequence[str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    event_time: str | None = None,
    within: str | None = None,
) -> StreamingQuery:
    """Remove redelivered changes across restarts.

    Changes are grouped on their ``identity`` columns (NULL equal to NULL)
    with a streaming ``min_by`` on ``order_by``; the state lives in the
    checkpoint, so a redelivery after a restart is still recognised. Each
    batch logs the identities it changed.

    That state grows with the number of distinct changes. With
    ``event_time`` (a timestamp column) and ``within`` (such as
    ``"3 days"``), ``dropDuplicatesWithinWatermark`` bounds it instead: a
    redelivery later than ``within`` is no longer recognised, and the first
    copy to arrive is kept rather than the lowest ``order_by``.
    """
    if event_time and within:
        deduped = sdf.withWatermark(event_time, within).dropDuplicatesWithinWatermark(list(identity))
        return append_to_table(deduped, target, checkpoint, available_now)
    others = [c for c in sdf.columns if c not in identity] or list(order_by)  # the identity is in the state's key already
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*[F.col(c) for c in order_by]))
    agg = sdf.groupBy(*identity).agg(first.alias("_row")).select(
        *[F.col(f"`{c}`" if c in identity else f"_row.`{c}`").alias(c) for c in sdf.columns])
    return stream_batch_log(agg, lambda b: b, target, checkpoint,
                            output_mode="update", available_now=available_now,
                            fold=lambda log: cdc.earliest_by_key(log, identity, order_by))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk,
    checkpointed incrementally) unless the session chose a provider.

    Per-order aggregation state grows with the number of orders; the
    default in-memory provider would hold all of it on the heap. RocksDB
    doesn't count its rows, which would cost a read for each write.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(ROCKSDB_ROW_COUNT, None) is None:
        spark.conf.set(ROCKSDB_ROW_COUNT, "false")


def read_deduplicated(
    spark: SparkSession, target: str, identity: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """One row per identity, the first by ``order_by`` over the whole log."""
    log = read_batch_log(spark, target).drop(BATCH_COLUMN)
    return cdc.earliest_by_key(log, identity, order_by)


def live_view(name: str) -> Callable[[DataFrame], DataFrame]:
    """A live-table projection by name (``orders``, ``order_item`` ...)."""
    views = {
        "orders": tables.live_orders,
        "order_item": tables.live_order_item,
        "orders_legacy": tables.live_orders_legacy,
    }
    return views[name]
