"""Table projections, schema conformance and integrity checks.

The live tables are projections of change rows: times become epoch seconds
(rounded down), integers are widened, and a few columns are narrowed. Narrow
casts use ``try_cast`` so an overflow becomes NULL and is reported instead of
failing the whole job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from lakeshift.functions.times import epoch_seconds, to_milli_precision
from lakeshift.operators.lifecycle import without_deletes

# ----------------------------------------------------------- live tables


def live_user(rows: DataFrame) -> DataFrame:
    """User rows as the live user table: times as epoch seconds, gender a byte."""
    return rows.select(
        F.col("id").cast("long").alias("id"),
        "first_name", "last_name", "email", "address",
        epoch_seconds("birthdate").alias("birthdate"),
        F.col("gender").try_cast("tinyint").alias("gender"),
        "phone_number",
        epoch_seconds("created_at").alias("created_at"),
    )


def live_vendor(rows: DataFrame) -> DataFrame:
    """Vendor rows as the live vendor table: creation time as epoch seconds."""
    return rows.select(
        F.col("id").cast("long").alias("id"),
        "title", "description", "email", "address",
        epoch_seconds("created_at").alias("created_at"),
    )


def live_order_status(rows: DataFrame) -> DataFrame:
    """The status table in live form; ``updated_at`` is not carried."""
    return rows.select(
        F.col("status_id").cast("long").alias("status_id"),
        "title", "description",
        epoch_seconds("created_at").alias("created_at"),
    )


class Narrowed(NamedTuple):
    table: DataFrame
    rejects: DataFrame


def live_customer(rows: DataFrame) -> Narrowed:
    """Customer rows in live form; gender narrowed to a byte.

    A gender outside -128..127 becomes NULL in the table and its source row
    is returned in ``rejects``. Text is never trimmed or recased.
    """
    gender = F.col("gender").try_cast("tinyint")
    table = rows.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        "first_name", "last_name", "email", "address",
        epoch_seconds("birthdate").alias("birthdate"),
        gender.alias("gender"),
        "phone_number",
        epoch_seconds("created_at").alias("created_at"),
    )
    rejects = rows.where(F.col("gender").isNotNull() & gender.isNull())
    return Narrowed(table, rejects)


def live_product(rows: DataFrame) -> DataFrame:
    """Product rows with integers widened to bigint."""
    return rows.select(
        F.col("product_id").cast("long").alias("product_id"),
        "title", "description",
        F.col("price").cast("long").alias("price"),
        F.col("vendor_id").cast("long").alias("vendor_id"),
    )


def live_orders(changes: DataFrame) -> DataFrame:
    """Order changes as live order rows, one per non-delete change."""
    return without_deletes(changes).select(
        "order_id", "customer_id",
        F.col("status_id").cast("long").alias("status_id"),
        epoch_seconds("created_at").alias("created_at"),
        epoch_seconds("updated_at").alias("updated_at"),
    )


def live_order_item(changes: DataFrame) -> DataFrame:
    """Order item changes as live item rows, integers widened."""
    return without_deletes(changes).select(
        *[F.col(c).cast("long").alias(c) for c in ("order_item_id", "order_id", "product_id", "quantity")]
    )


def live_orders_legacy(changes: DataFrame) -> DataFrame:
    """Legacy order changes (text status) as rows of the latest-version table.

    The status is kept exactly as stored; ``created_at`` becomes its decimal
    text and ``updated_at`` a millisecond timestamp.
    """
    return without_deletes(changes).select(
        "order_id", "customer_id", "order_status",
        F.col("created_at").cast("string").alias("created_at"),
        to_milli_precision("updated_at").alias("updated_at"),
    )


# ----------------------------------------------------- derived columns


def derive_columns(
    df: DataFrame,
    exprs: Mapping[str, Column] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add computed columns beside the existing ones, then rename."""
    out = df.withColumns(dict(exprs or {}))
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    return out


class Conformed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _cast_to(c: Column, src: DataType, dst: DataType, epoch_unit: str) -> Column:
    numeric = src.typeName() in ("long", "integer", "short", "byte")
    if isinstance(dst, TimestampType) and numeric:
        if epoch_unit == "ms":
            return F.timestamp_millis(c)
        if epoch_unit == "s":
            return F.timestamp_seconds(c)
        raise ValueError(f"unknown epoch unit {epoch_unit!r}")
    return c.cast(dst)


def conform_schema(
    df: DataFrame,
    schema: StructType,
    by: str = "name",
    on_null: str = "keep",
    required: Sequence[str] = (),
    defaults: Mapping[str, object] | None = None,
    epoch_unit: str = "ms",
) -> Conformed:
    """Cast ``df`` to ``schema`` by column name or position.

    Integer epochs cast to timestamps are read in ``epoch_unit``. NULL in a
    ``required`` column is handled by ``on_null``: ``keep`` leaves it,
    ``default`` fills ``defaults[col]``, ``error`` quarantines the row into
    ``rejects`` and ``raise`` fails the job when such a row is read.
    """
    if by == "name":
        sources = [df[f.name] for f in schema.fields]
        types = [df.schema[f.name].dataType for f in schema.fields]
    elif by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(
                f"{len(df.columns)} columns cannot fill {len(schema.fields)} by position"
            )
        sources = [df[f"`{c}`"] for c in df.columns]
        types = [f.dataType for f in df.schema.fields]
    else:
        raise ValueError(f"unknown matching {by!r}; use name or position")
    cast = [
        _cast_to(s, t, f.dataType, epoch_unit).alias(f.name)
        for s, t, f in zip(sources, types, schema.fields)
    ]
    out = df.select(*cast)
    if not required or on_null == "keep":
        return Conformed(out, out.limit(0))
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    if on_null == "default":
        defaults = defaults or {}
        filled = out.withColumns({c: F.coalesce(F.col(c), F.lit(defaults[c])) for c in required})
        return Conformed(filled, out.limit(0))
    if on_null == "error":
        return Conformed(out.where(~missing), out.where(missing))
    if on_null == "raise":
        # A filter, not a dropped column: column pruning would skip the check.
        failure = F.when(missing, F.raise_error(F.lit(f"NULL in a required column of {list(required)}")))
        checked = out.where(F.coalesce(failure.cast("boolean"), F.lit(True)))
        return Conformed(checked, out.limit(0))
    raise ValueError(f"unknown NULL policy {on_null!r}")


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill columns the input omits with defaults; explicit NULLs stay NULL."""
    fill = {
        c: (v if isinstance(v, Column) else F.lit(v))
        for c, v in defaults.items()
        if c not in df.columns
    }
    return df.withColumns(fill)


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    start: int = 1,
    id_col: str = "surrogate_id",
) -> DataFrame:
    """Consecutive surrogate keys ``start, start + 1, ...`` in ``order_by`` order.

    ``order_by`` must be a total order. Rows are range partitioned and sorted,
    numbered within each partition, and shifted by the row counts of the
    partitions before them. Only the per-partition counts (one row per
    partition) meet in a global window; no row-level global window is used.
    The sorted rows are checkpointed before they are counted and shifted:
    planned twice, the range exchange could deal them out differently.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    joined = numbered.join(F.broadcast(offsets), "_pid")
    return joined.select(
        *df.columns,
        (F.lit(start) + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).alias(id_col),
    )


# ------------------------------------------------------------- integrity


def check_constraints(
    df: DataFrame,
    key: str,
    not_null: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    primary_key: bool = True,
) -> DataFrame:
    """Rows breaking NOT NULL, length and primary-key rules.

    One row per (key, column_name, rule) broken: ``not_null``, ``max_length``
    (characters are code points) and ``primary_key`` (a key on more than one
    row). Checks of one row are one ``explode`` over a fixed array, so the
    scan is read once; the key rule is a grouped count.
    """
    max_lengths = dict(max_lengths or {})
    checks = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for c, n in max_lengths.items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"))))
    row_rules = (
        df.select(F.col(key).alias(key), F.explode(F.array(*checks)).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select(key, "_c.column_name", "_c.rule")
    )
    out = row_rules
    if primary_key:
        dup = (
            df.groupBy(key).count().where(F.col("count") > 1)
            .select(key, F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"))
        )
        out = out.unionByName(dup)
    return out.distinct()


def find_orphans(
    child: DataFrame,
    parent: DataFrame,
    fk: str,
    pk: str,
    child_table: str,
    child_key: str,
    seq_col: str = "seq",
) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key.

    The distinct foreign-key values are anti-joined with the parent keys first
    (partial aggregation, so a value carried by a third of the rows sends one
    row per task). The child rows are then joined with what is left; adaptive
    execution broadcasts few orphan values and splits a frequent one.
    """
    keys = parent.select(F.col(pk).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    values = child.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    orphan_values = values.join(keys, "_fk", "left_anti")
    matched = child.join(orphan_values, child[fk] == orphan_values["_fk"], "left_semi")
    return matched.select(
        F.lit(child_table).alias("child_table"),
        F.col(seq_col).alias("seq"),
        F.col(child_key).cast("long").alias("child_key"),
        F.lit(fk).alias("fk_column"),
        F.col(fk).cast("long").alias("fk_value"),
    )
