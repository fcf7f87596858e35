"""Daily order history: per lake day, each order's status changes and items
folded into parallel arrays, written to the transformed lake and loaded into
the warehouse history table (one partition per load day).

Shuffles: the order rows are hash partitioned on ``order_id`` once; that
partitioning serves both the status fold and the join, and the item fold
shuffles the item rows once. The backfill processes every day in the same
single pass by adding the load day to the grouping and join keys, instead
of looping over days on the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lakeshift.functions.times import on_local_day
from lakeshift.operators import history
from lakeshift.operators.lifecycle import without_deletes
from lakeshift.session import read_table, run_dir, use_utc
from lakeshift.sinks import lake as lake_sink
from lakeshift.sources import lake as lake_source
from lakeshift.specs import (
    LAKE_ZONE,
    ORDER_CHANGES_SCHEMA,
    ORDER_ITEM_CHANGES_SCHEMA,
    ORDER_ITEMS_TOPIC,
    ORDERS_TOPIC,
    WAREHOUSE_HISTORY_SCHEMA,
)

HISTORY_TABLE_SCHEMA = StructType(
    list(WAREHOUSE_HISTORY_SCHEMA.fields) + [StructField("load_date", DateType())]
)


def _order_changes(spark, table_dir):
    return read_table(spark, table_dir, "order_changes")


def _item_changes(spark, table_dir):
    return read_table(spark, table_dir, "order_item_changes")


# ----------------------------------------------------------- table views

def collect_status_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Status and update-time lists per (order, creation time, customer)."""
    use_utc(spark)
    return history.collect_status_history(without_deletes(_order_changes(spark, table_dir)))


def collect_order_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Item, product and quantity lists per order."""
    use_utc(spark)
    return history.collect_order_items(without_deletes(_item_changes(spark, table_dir)))


def join_history_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Folded statuses joined with folded items; orders missing a side dropped."""
    use_utc(spark)
    return history.join_history_items(
        history.collect_status_history(without_deletes(_order_changes(spark, table_dir))),
        history.collect_order_items(without_deletes(_item_changes(spark, table_dir))),
    )


def cast_history_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The joined history converted to the warehouse column types."""
    return history.cast_history_columns(join_history_items(spark, table_dir))


def explode_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The status lists expanded back to one row per list position."""
    return history.explode_history(collect_status_history(spark, table_dir))


# -------------------------------------------------------------- the lake

def archive_order_tables(
    spark: SparkSession, table_dir: str, lake_root: str, tz: str = LAKE_ZONE, day: str | dt.date | None = None
) -> str:
    """Archive the order and item change tables into the day-partitioned lake
    (local day of the connector time), as the lake connector does. With
    ``day`` only that day is read and written."""
    tables = ((ORDERS_TOPIC, _order_changes(spark, table_dir)), (ORDER_ITEMS_TOPIC, _item_changes(spark, table_dir)))
    for topic, changes in tables:
        if day is None:
            lake_sink.archive_to_lake(changes, lake_root, topic, "__KAFKA_EVENT_TS", tz)
        else:
            rows = changes.where(on_local_day("__KAFKA_EVENT_TS", day, tz))
            lake_sink.write_day(rows, lake_root, topic, day)
    return lake_root


ROW_SCHEMAS = (ORDER_CHANGES_SCHEMA, ORDER_ITEM_CHANGES_SCHEMA)


def _lake_topic(spark, lake_root, topic, schema: StructType) -> DataFrame:
    return lake_source.scan_topic(spark, lake_root, topic, schema)


def history_rows(orders: DataFrame, items: DataFrame, by=()) -> DataFrame:
    """Warehouse history rows from order and item change rows (deletes dropped)."""
    folded = history.join_history_items(
        history.collect_status_history(without_deletes(orders), by=by),
        history.collect_order_items(without_deletes(items), by=by),
        by=by,
    )
    return history.cast_history_columns(folded, by=by)


def ensure_history_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the warehouse history table (partitioned by load day) if missing."""
    lake_sink.ensure_table(spark, table, HISTORY_TABLE_SCHEMA, location, ("load_date",))


def daily_order_history_run(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    table: str,
    day: str | dt.date,
    row_schemas: tuple[StructType, StructType] = ROW_SCHEMAS,
) -> DataFrame:
    """Fold lake day ``day``, write it to the transformed lake and load it.

    The day's transformed folder is rewritten and the table's partition for
    the day replaced, so a rerun leaves both unchanged. Returns the loaded
    partition (without the ``load_date`` column).
    """
    use_utc(spark)
    d = dt.date.fromisoformat(str(day))
    orders, items = (
        lake_source.scan_day_parquet(spark, lake_root, topic, d, schema)
        for topic, schema in zip((ORDERS_TOPIC, ORDER_ITEMS_TOPIC), row_schemas)
    )
    lake_sink.write_day(history_rows(orders, items), out_root, ORDERS_TOPIC, d, "parquet", mode="overwrite")
    written = lake_source.scan_day_parquet(spark, out_root, ORDERS_TOPIC, d)
    lake_sink.replace_partition(written, table, {"load_date": str(d)})
    return spark.table(table).where(F.col("load_date") == F.lit(d)).drop("load_date")


def backfill_order_history_run(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    table: str,
    row_schemas: tuple[StructType, StructType] = ROW_SCHEMAS,
) -> DataFrame:
    """Fold every lake day at once, write the transformed lake and replace the
    table partitions of those days. Days already loaded are replaced, never
    duplicated, so reruns and earlier single-day loads give the same table."""
    use_utc(spark)
    orders = _lake_topic(spark, lake_root, ORDERS_TOPIC, row_schemas[0]).withColumnRenamed(
        "lake_day", "load_date")
    items = _lake_topic(spark, lake_root, ORDER_ITEMS_TOPIC, row_schemas[1]).withColumnRenamed(
        "lake_day", "load_date")
    rows = history_rows(orders, items, by=("load_date",))
    out = rows.select(
        *[c for c in rows.columns if c != "load_date"],
        F.date_format("load_date", "yyyy").alias("year"),
        F.date_format("load_date", "MM").alias("month"),
        F.date_format("load_date", "dd").alias("day"),
    )
    (  # each day's rows together, and only large days split, so that files are not small
        out.hint("rebalance", "year", "month", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day")
        .parquet(lake_source.topic_path(out_root, ORDERS_TOPIC))
    )
    written = lake_source.scan_topic(
        spark, out_root, ORDERS_TOPIC, WAREHOUSE_HISTORY_SCHEMA
    ).drop("year", "month", "day").withColumnRenamed("lake_day", "load_date")
    lake_sink.replace_partitions(written.hint("rebalance", "load_date"), table)
    return spark.table(table)


def _run_layout(spark: SparkSession, job: str) -> tuple[str, str, str, str]:
    base = run_dir(spark, job)
    table = f"order_history_{uuid.uuid4().hex[:12]}"
    return base, f"{base}/lake", f"{base}/transformed", table


def daily_order_history(
    spark: SparkSession, table_dir: str, day: str = "2024-02-09"
) -> DataFrame:
    """Archive the change tables to a lake, then run the daily history for
    ``day`` and return the loaded day."""
    use_utc(spark)
    base, lake_root, out_root, table = _run_layout(spark, "daily_order_history")
    archive_order_tables(spark, table_dir, lake_root, day=day)
    ensure_history_table(spark, table, f"{base}/warehouse")
    return daily_order_history_run(spark, lake_root, out_root, table, day)


def backfill_order_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive the change tables to a lake, then backfill every lake day in
    one pass; the table holds exactly one load per day."""
    use_utc(spark)
    base, lake_root, out_root, table = _run_layout(spark, "backfill_order_history")
    archive_order_tables(spark, table_dir, lake_root)
    ensure_history_table(spark, table, f"{base}/warehouse")
    backfill_order_history_run(spark, lake_root, out_root, table)
    out = spark.table(table)
    return out.select("load_date", *[c for c in out.columns if c != "load_date"])


def write_day_csv(spark: SparkSession, table_dir: str, day: str = "2024-02-09") -> DataFrame:
    """Write the daily history of ``day`` as headerless CSV and read it back."""
    use_utc(spark)
    rows = daily_order_history(spark, table_dir, day)
    root = run_dir(spark, "write_day_csv")
    lake_sink.write_day(rows, root, ORDERS_TOPIC, day, "csv")
    return lake_source.scan_day_csv(spark, root, ORDERS_TOPIC, day)


# DuckDB statements stating what the history views return.

_DT = "strftime(epoch_ms(floor({c} / 1000.0)::BIGINT * 1000), '%Y-%m-%d %H:%M:%S')"

COLLECT_STATUS_HISTORY_SQL = f"""
SELECT order_id, {_DT.format(c='created_at')} AS created_at, customer_id,
  list(status_id ORDER BY __EVENT_TS, seq) AS order_status_id_list,
  list({_DT.format(c='updated_at')} ORDER BY __EVENT_TS, seq) AS updated_at_list
FROM order_changes WHERE __op IS DISTINCT FROM 'd'
GROUP BY order_id, {_DT.format(c='created_at')}, customer_id
"""

COLLECT_ORDER_ITEMS_SQL = """
SELECT order_id,
  list(order_item_id ORDER BY order_item_id, seq) AS order_item_id_list,
  list(product_id ORDER BY order_item_id, seq) AS product_id_list,
  list(quantity ORDER BY order_item_id, seq) AS quantity_list
FROM order_item_changes WHERE __op IS DISTINCT FROM 'd'
GROUP BY order_id
"""

JOIN_HISTORY_ITEMS_SQL = f"""
SELECT h.*, i.order_item_id_list, i.product_id_list, i.quantity_list
FROM ({COLLECT_STATUS_HISTORY_SQL}) h JOIN ({COLLECT_ORDER_ITEMS_SQL}) i USING (order_id)
"""

_LAKE_DAY = "CAST(epoch_ms(__KAFKA_EVENT_TS + 12600000) AS DATE)"

_DAY_HISTORY_SQL = f"""
WITH o AS (SELECT *, {_LAKE_DAY} AS load_date FROM order_changes WHERE __op IS DISTINCT FROM 'd'),
i AS (SELECT *, {_LAKE_DAY} AS load_date FROM order_item_changes WHERE __op IS DISTINCT FROM 'd'),
h AS (
  SELECT load_date, order_id, epoch_ms(floor(created_at / 1000.0)::BIGINT * 1000) AS created_at, customer_id,
    list(CAST(status_id AS VARCHAR) ORDER BY __EVENT_TS, seq) AS order_status_id_list,
    list({_DT.format(c='updated_at')} ORDER BY __EVENT_TS, seq) AS updated_at_list
  FROM o GROUP BY ALL
), t AS (
  SELECT load_date, order_id,
    list(order_item_id ORDER BY order_item_id, seq) AS order_item_id_list,
    list(product_id ORDER BY order_item_id, seq) AS product_id_list,
    list(CAST(quantity AS BIGINT) ORDER BY order_item_id, seq) AS quantity_list
  FROM i GROUP BY ALL
)
SELECT h.load_date, h.order_id, h.created_at, h.customer_id, h.order_status_id_list, h.updated_at_list,
  t.order_item_id_list, t.product_id_list, t.quantity_list
FROM h JOIN t USING (load_date, order_id)
"""

BACKFILL_ORDER_HISTORY_SQL = _DAY_HISTORY_SQL

DAILY_ORDER_HISTORY_SQL = f"""
SELECT order_id, created_at, customer_id, order_status_id_list, updated_at_list,
  order_item_id_list, product_id_list, quantity_list
FROM ({_DAY_HISTORY_SQL}) WHERE load_date = DATE '2024-02-09'
"""

CAST_HISTORY_COLUMNS_SQL = f"""
SELECT order_id, CAST(created_at AS TIMESTAMP) AS created_at, customer_id,
  CAST(order_status_id_list AS VARCHAR[]) AS order_status_id_list, updated_at_list,
  order_item_id_list, product_id_list, CAST(quantity_list AS BIGINT[]) AS quantity_list
FROM ({JOIN_HISTORY_ITEMS_SQL})
"""

EXPLODE_HISTORY_SQL = f"""
SELECT order_id, created_at, customer_id, CAST(pos - 1 AS INTEGER) AS pos,
  order_status_id_list[pos] AS status_id, updated_at_list[pos] AS updated_at
FROM ({COLLECT_STATUS_HISTORY_SQL}) h,
  LATERAL (SELECT unnest(range(1, len(h.order_status_id_list) + 1)) AS pos)
"""
