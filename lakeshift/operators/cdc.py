"""Change-data operators on flat change rows and topic records.

Everything is a grouped aggregate, an equi-join or a filter. "Latest row per
key" uses ``max_by`` over a struct, which aggregates partially before the
shuffle: a key holding a third of all rows still sends one partial row per
task, never the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.operators.lifecycle import without_deletes


def _struct_of(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in cols])


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the row with the highest ``order_by`` of each key; all columns kept."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.max_by(_struct_of(cols), _struct_of(order_by)).alias("_row"))
    return agg.select(*[F.col(f"_row.`{c}`").alias(c) for c in cols])


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` of each key; all columns kept."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.min_by(_struct_of(cols), _struct_of(order_by)).alias("_row"))
    return agg.select(*[F.col(f"_row.`{c}`").alias(c) for c in cols])


def table_as_of(
    changes: DataFrame,
    before: Column,
    keys: Sequence[str] = ("order_id",),
    order_by: Sequence[str] = ("seq",),
    op_col: str = "__op",
) -> DataFrame:
    """Rebuild a table from its changes: the latest row per key among rows
    satisfying ``before``, leaving out keys whose latest row is a delete."""
    return without_deletes(latest_by_key(changes.where(before), keys, order_by), op_col)


def snapshot_then_changes(
    snapshot: DataFrame, changes: DataFrame, op_col: str = "__op"
) -> DataFrame:
    """Emit a snapshot as ``r`` events followed by the later changes.

    Adds ``phase`` ('snapshot' or 'change'); change rows keep all columns.
    """
    snap = snapshot.withColumn(op_col, F.lit("r")).withColumn("phase", F.lit("snapshot"))
    chg = changes.withColumn("phase", F.lit("change"))
    cols = ["phase"] + [c for c in changes.columns]
    return snap.select(*cols).unionByName(chg.select(*cols))


def derive_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """``c``/``u``/``d`` events that turn table version ``old`` into ``new``.

    Rows are compared as structs of ``compare`` with NULL equal to NULL. Both
    versions hold one row per key, so the full outer join cannot fan out.
    """
    o = old.select(*keys, _struct_of(compare).alias("before"))
    n = new.select(*keys, _struct_of(compare).alias("after"))
    j = o.join(n, list(keys), "full_outer")
    op = (
        F.when(F.col("before").isNull(), "c")
        .when(F.col("after").isNull(), "d")
        .when(~F.col("before").eqNullSafe(F.col("after")), "u")
    )
    return j.select(*keys, op.alias("op"), "before", "after").where(F.col("op").isNotNull())


def apply_changes(
    old: DataFrame, events: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Apply ``derive_changes`` events to ``old``; the inverse law of that operator."""
    touched = events.select(*keys)
    kept = old.join(touched, list(keys), "left_anti").select(*keys, *compare)
    upserts = events.where(F.col("op") != "d").select(
        *keys, *[F.col(f"after.`{c}`").alias(c) for c in compare]
    )
    return kept.unionByName(upserts)


def flag_deletes(df: DataFrame, op_col: str = "__op", flag_col: str = "__deleted") -> DataFrame:
    """Add ``__deleted``: the string 'true' for delete rows, else 'false'."""
    return df.withColumn(
        flag_col, F.when(F.col(op_col).eqNullSafe("d"), "true").otherwise("false")
    )


def upsert_table(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("seq",),
    op_col: str = "__op",
) -> DataFrame:
    """Apply a change batch to a table: the newest row per key over both.

    Deleted keys stay as rows flagged ``__deleted = 'true'``. Re-applying the
    same batch changes nothing (idempotent), since the newest row still wins.
    """
    cols = [c for c in changes.columns if c != "__deleted"]
    base = target.select(*[c for c in cols if c in target.columns])
    merged = base.unionByName(changes.select(*cols), allowMissingColumns=True)
    return flag_deletes(latest_by_key(merged, keys, order_by), op_col)


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Set ``columns`` of existing rows from the last update of their key.

    Updates apply in ``order_by`` order, so the last one wins; a NULL in it is
    written as NULL. Keys missing from ``target`` are ignored and add no row.
    """
    last = latest_by_key(updates.select(key, *columns, *order_by), [key], order_by)
    upd = last.select(key, F.struct(*columns).alias("_upd"))
    j = target.join(upd, key, "left")
    out = [
        F.when(F.col("_upd").isNotNull(), F.col(f"_upd.`{c}`")).otherwise(F.col(c)).alias(c)
        if c in columns
        else F.col(c)
        for c in target.columns
    ]
    return j.select(*out)


class Inserted(NamedTuple):
    table: DataFrame
    rejected: DataFrame


def insert_rows(
    target: DataFrame, rows: DataFrame, key: str, order_by: Sequence[str] = ("seq",)
) -> Inserted:
    """Append ``rows`` to ``target``, rejecting rows whose key already exists.

    Rows are taken in ``order_by`` order: the first row of a new key is
    accepted, later rows of that key and rows of keys in ``target`` are
    rejected one by one, never failing the batch. Returns the new table and
    the rejected rows (a bag difference, so exact copies are rejected too).
    """
    fresh = rows.join(target.select(key), key, "left_anti")
    accepted = earliest_by_key(fresh, [key], order_by)
    table = target.unionByName(accepted.select(*target.columns), allowMissingColumns=True)
    rejected = rows.exceptAll(accepted.select(*rows.columns))
    return Inserted(table, rejected)


def sequence_changes(
    df: DataFrame,
    keys: Sequence[str] = ("order_id",),
    order_by: Sequence[str] = ("__EVENT_TS", "seq"),
    first_n: int | None = None,
    number_col: str = "change_no",
) -> DataFrame:
    """Number each key's rows 1, 2, 3... in ``order_by`` order.

    Rows are range partitioned on (keys, order), so a big key is spread over
    consecutive partitions, and numbered per key within their partition. A key
    that goes on from earlier partitions is shifted by its rows there. At most
    one key crosses each partition boundary, so the table of shifts has no more
    rows than there are partitions and is broadcast. The numbered rows are
    checkpointed first: planned twice, the range exchange could deal them out
    differently. With ``first_n`` only the first n rows per key are kept.
    """
    ranged = df.repartitionByRange(*keys, *order_by).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", *keys).orderBy(*order_by)
    local = ranged.withColumn("_local", F.row_number().over(within).cast("long")).checkpoint()
    pieces = local.groupBy("_pid", *keys).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(
        F.col("_pid").alias("_shift_pid"), *[F.col(f"`{k}`").alias(f"_shift_{k}") for k in keys],
        F.sum("_n").over(earlier).alias("_before"),
    ).where(F.col("_before").isNotNull())
    same = F.col("_pid") == F.col("_shift_pid")
    for k in keys:
        same = same & F.col(f"`{k}`").eqNullSafe(F.col(f"`_shift_{k}`"))
    number = F.col("_local") + F.coalesce("_before", F.lit(0))
    out = local.join(F.broadcast(shifts), same, "left").select(*df.columns, number.alias(number_col))
    return out if first_n is None else out.where(F.col(number_col) <= first_n)


def distinct_keys(df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """The distinct keys of a change set (partial aggregation, then one shuffle)."""
    return df.select(*keys).distinct()


def compact_changelog(
    records: DataFrame,
    as_of: Column,
    tombstone_ttl_seconds: int = 24 * 3600,
) -> DataFrame:
    """Keep the last record per (topic, key), as log compaction would.

    Only records with ``timestamp <= as_of`` take part; the record with the
    highest (partition, offset) survives, exact repeats counting once. A
    surviving tombstone (NULL value) older than ``as_of`` minus the retention
    is removed.
    """
    live = records.where(F.col("timestamp") <= as_of)
    last = latest_by_key(live, ["topic", "key"], ["partition", "offset"])
    expired = F.col("value").isNull() & (
        F.col("timestamp") < as_of - F.make_interval(secs=F.lit(tombstone_ttl_seconds))
    )
    return last.where(~expired)


def expire_changelog(
    records: DataFrame, as_of: Column, retention_hours: int = 168
) -> DataFrame:
    """Drop records older than the retention; ``-1`` keeps all history.

    Records after ``as_of`` are not yet in the log and are left out.
    """
    cond = F.col("timestamp") <= as_of
    if retention_hours >= 0:
        cond = cond & (
            F.col("timestamp") >= as_of - F.make_interval(hours=F.lit(retention_hours))
        )
    return records.where(cond)
