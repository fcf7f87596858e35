"""Nested order history: status and item lists folded per order.

Lists are built from one ``collect_list`` of structs sorted with
``array_sort``, so parallel lists stay in step and NULL entries survive
(``collect_list`` of a bare column would drop them and misalign the lists).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.times import DATETIME_FORMAT, format_epoch_millis


def _fold(df: DataFrame, keys, order_by, values: dict[str, str]) -> DataFrame:
    """Group by ``keys``; one list per value column, sorted by ``order_by``."""
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(src).alias(f"_v{i}") for i, src in enumerate(values.values())]
    agg = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_l"))
    return agg.select(
        *keys,
        *[F.transform("_l", _field(f"_v{i}")).alias(name) for i, name in enumerate(values)],
    )


def _field(name: str):
    """A one-argument lambda picking struct field ``name`` (for ``transform``)."""
    return lambda x: x[name]


def collect_status_history(
    changes: DataFrame,
    order_by: Sequence[str] = ("__EVENT_TS", "seq"),
    keep_nulls: bool = True,
    cluster_by_order: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per (order_id, created_at text, customer_id): parallel status/time lists.

    ``order_status_id_list`` and ``updated_at_list`` (``yyyy-MM-dd HH:mm:ss``)
    are ordered by ``order_by``; NULL times stay as NULL entries unless
    ``keep_nulls`` is false. ``by`` adds grouping columns (such as a load
    day). With ``cluster_by_order`` the rows are hash partitioned on
    (``by``, ``order_id``) first: that partitioning satisfies the grouping
    and a later join on the same columns, saving a shuffle.
    """
    rows = changes.select(
        *by,
        "order_id",
        format_epoch_millis("created_at").alias("created_at"),
        "customer_id",
        "status_id",
        format_epoch_millis("updated_at").alias("updated_at"),
        *order_by,
    )
    if cluster_by_order:
        rows = rows.repartition(*by, "order_id")
    out = _fold(
        rows,
        [*by, "order_id", "created_at", "customer_id"],
        order_by,
        {"order_status_id_list": "status_id", "updated_at_list": "updated_at"},
    )
    if not keep_nulls:
        out = out.withColumn(
            "updated_at_list", F.filter("updated_at_list", lambda x: x.isNotNull())
        )
    return out


def collect_order_items(
    items: DataFrame,
    order_by: Sequence[str] = ("order_item_id", "seq"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Per order_id: parallel item id, product id and quantity lists.

    Repeated inserts and updates each add an entry, in ``order_by`` order.
    ``by`` adds grouping columns (such as a load day).
    """
    return _fold(
        items,
        [*by, "order_id"],
        order_by,
        {
            "order_item_id_list": "order_item_id",
            "product_id_list": "product_id",
            "quantity_list": "quantity",
        },
    )


def join_history_items(
    history: DataFrame, items: DataFrame, how: str = "inner", by: Sequence[str] = ()
) -> DataFrame:
    """Equi-join folded statuses and folded items on ``order_id`` (and ``by``).

    The right side holds one row per order, so the join cannot fan out;
    ``how="left"`` keeps orders without items.
    """
    return history.join(items, [*by, "order_id"], how)


def cast_history_columns(
    df: DataFrame, time_format: str = DATETIME_FORMAT, by: Sequence[str] = ()
) -> DataFrame:
    """Warehouse types: status ids as text, quantities as longs, time parsed."""
    return df.select(
        *by,
        "order_id",
        F.to_timestamp("created_at", time_format).alias("created_at"),
        "customer_id",
        F.col("order_status_id_list").cast("array<string>").alias("order_status_id_list"),
        "updated_at_list",
        F.col("order_item_id_list").cast("array<bigint>").alias("order_item_id_list"),
        F.col("product_id_list").cast("array<bigint>").alias("product_id_list"),
        F.col("quantity_list").cast("array<bigint>").alias("quantity_list"),
    )


def explode_history(
    df: DataFrame,
    keys: Sequence[str] = ("order_id", "created_at", "customer_id"),
    lists: dict[str, str] | None = None,
) -> DataFrame:
    """One row per list position of parallel lists; the inverse of the fold.

    ``lists`` maps output column -> list column. Lists of different lengths
    in one row raise an error instead of being padded with NULLs.
    """
    lists = lists or {"status_id": "order_status_id_list", "updated_at": "updated_at_list"}
    cols = list(lists.values())
    sizes_equal = F.lit(True)
    for c in cols[1:]:
        sizes_equal = sizes_equal & (F.size(cols[0]) == F.size(c))
    checked = df.withColumn(
        "_z",
        F.when(sizes_equal, F.arrays_zip(*[F.col(c).alias(f"_{i}") for i, c in enumerate(cols)]))
        .otherwise(F.raise_error(F.lit("parallel lists differ in length"))),
    )
    exploded = checked.select(*keys, F.posexplode("_z").alias("pos", "_e"))
    return exploded.select(
        *keys,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_e")[f"_{i}"].alias(name) for i, name in enumerate(lists)],
    )
