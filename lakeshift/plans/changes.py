"""Row-level views of the change tables: latest rows, numbering, time
columns and the live projections. All are single scans with projections or
one grouped aggregation; none collects data to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import times
from lakeshift.operators import cdc, tables
from lakeshift.session import read_table, run_dir, use_utc
from lakeshift.sinks import lake as lake_sink
from lakeshift.sinks.topics import publish_to_files
from lakeshift.specs import LAKE_ZONE, ORDER_CHANGE_COLUMNS, ORDERS_TOPIC


def _order_changes(spark, table_dir):
    return read_table(spark, table_dir, "order_changes")


def latest_by_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest change of every order (highest seq), deletes included."""
    return cdc.latest_by_key(_order_changes(spark, table_dir), ["order_id"], ["seq"])


def distinct_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """The distinct order ids of the change table."""
    return cdc.distinct_keys(_order_changes(spark, table_dir), ["order_id"])


def sequence_changes(
    spark: SparkSession, table_dir: str, first_n: int | None = None
) -> DataFrame:
    """Each order's changes numbered in (__EVENT_TS, seq) order."""
    numbered = cdc.sequence_changes(_order_changes(spark, table_dir), first_n=first_n)
    return numbered.select("order_id", "seq", "status_id", "change_no")


def format_epoch_millis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Creation and update times as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    use_utc(spark)
    return _order_changes(spark, table_dir).select(
        "order_id", "seq",
        times.format_epoch_millis("created_at").alias("created_at_text"),
        times.format_epoch_millis("updated_at").alias("updated_at_text"),
    )


def to_second_precision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source times as whole epoch seconds and second-precision timestamps."""
    use_utc(spark)
    return _order_changes(spark, table_dir).select(
        "order_id", "seq",
        times.epoch_seconds("__EVENT_TS").alias("event_seconds"),
        times.to_second_precision("__EVENT_TS").alias("event_time"),
    )


def to_milli_precision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Legacy source times as millisecond timestamps."""
    use_utc(spark)
    return read_table(spark, table_dir, "legacy_order_changes").select(
        "order_id", "seq", times.to_milli_precision("__EVENT_TS").alias("event_time")
    )


def minutes_between(spark: SparkSession, table_dir: str) -> DataFrame:
    """Minutes from creation to each change: boundaries crossed and elapsed."""
    return _order_changes(spark, table_dir).select(
        "order_id", "seq",
        times.minutes_between("created_at", "updated_at", "boundary").alias("boundary_minutes"),
        times.minutes_between("created_at", "updated_at", "elapsed").alias("elapsed_minutes"),
    )


def value_if(spark: SparkSession, table_dir: str) -> DataFrame:
    """The update time of changes into the paid status, else NULL."""
    return _order_changes(spark, table_dir).select(
        "order_id", "seq",
        times.value_if(F.col("status_id") == 3, "updated_at").alias("paid_at"),
    )


def day_partition_columns(
    spark: SparkSession, table_dir: str, tz: str = LAKE_ZONE
) -> DataFrame:
    """Zero-padded lake year, month and day of each change's record time."""
    use_utc(spark)
    return _order_changes(spark, table_dir).select(
        "order_id", "seq", *times.day_partition_columns("__KAFKA_EVENT_TS", tz)
    )


def derive_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The change rows plus readable creation and update times."""
    use_utc(spark)
    return tables.derive_columns(
        _order_changes(spark, table_dir),
        {
            "created_at_datetime": times.format_epoch_millis("created_at"),
            "updated_at_datetime": times.format_epoch_millis("updated_at"),
        },
    )


def live_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live orders table: one row per non-delete change, epoch seconds."""
    return tables.live_orders(_order_changes(spark, table_dir))


def live_order_item(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live order item table, integers widened."""
    return tables.live_order_item(read_table(spark, table_dir, "order_item_changes"))


def live_orders_legacy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Legacy order changes as rows of the latest-version table."""
    use_utc(spark)
    return tables.live_orders_legacy(read_table(spark, table_dir, "legacy_order_changes"))


def publish_changes(
    spark: SparkSession, table_dir: str, topic: str = ORDERS_TOPIC, partitions: int = 6
) -> DataFrame:
    """Order changes encoded as keyed topic records, written to a record
    folder partitioned like the topic, and read back with their seq."""
    path = publish_to_files(
        _order_changes(spark, table_dir), ["order_id"], topic,
        f"{run_dir(spark, 'publish_changes')}/records", partitions, ORDER_CHANGE_COLUMNS,
    )
    back = spark.read.parquet(path).withColumn(
        "seq", F.get_json_object(F.col("value").cast("string"), "$.seq").cast("long"))
    return back.select("seq", "topic", "key", "value")


def write_sorted_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live order rows written as a table clustered by order_id, read back."""
    base = run_dir(spark, "write_sorted_table")
    name = "live_orders_sorted_" + base.rsplit("-", 1)[-1]
    rows = tables.live_orders(_order_changes(spark, table_dir))
    lake_sink.write_sorted_table(spark, rows, name, f"{base}/table", ("order_id",), replace=True)
    lake_sink.write_sorted_table(spark, rows, name, f"{base}/table", ("order_id",), replace=True)
    return spark.table(name)


_NOT_D = "WHERE __op IS DISTINCT FROM 'd'"
_FMT = "strftime(epoch_ms(floor({c} / 1000.0)::BIGINT * 1000), '%Y-%m-%d %H:%M:%S')"
_SEC = "floor({c} / 1000.0)::BIGINT"

LATEST_BY_KEY_SQL = """
SELECT order_id, customer_id, status_id, created_at, updated_at, __op, __EVENT_TS, __KAFKA_EVENT_TS, seq
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM order_changes)
WHERE rn = 1
"""

DISTINCT_KEYS_SQL = "SELECT DISTINCT order_id FROM order_changes"

SEQUENCE_CHANGES_SQL = """
SELECT order_id, seq, status_id,
  row_number() OVER (PARTITION BY order_id ORDER BY __EVENT_TS, seq) AS change_no
FROM order_changes
"""

FORMAT_EPOCH_MILLIS_SQL = f"""
SELECT order_id, seq, {_FMT.format(c='created_at')} AS created_at_text,
  {_FMT.format(c='updated_at')} AS updated_at_text FROM order_changes
"""

TO_SECOND_PRECISION_SQL = f"""
SELECT order_id, seq, {_SEC.format(c='__EVENT_TS')} AS event_seconds,
  epoch_ms({_SEC.format(c='__EVENT_TS')} * 1000) AS event_time FROM order_changes
"""

TO_MILLI_PRECISION_SQL = """
SELECT order_id, seq, epoch_ms(__EVENT_TS) AS event_time FROM legacy_order_changes
"""

MINUTES_BETWEEN_SQL = """
SELECT order_id, seq,
  (floor(updated_at / 60000.0) - floor(created_at / 60000.0))::BIGINT AS boundary_minutes,
  trunc((updated_at - created_at) / 60000.0)::BIGINT AS elapsed_minutes
FROM order_changes
"""

VALUE_IF_SQL = """
SELECT order_id, seq, CASE WHEN status_id = 3 THEN updated_at END AS paid_at FROM order_changes
"""

DAY_PARTITION_COLUMNS_SQL = """
SELECT order_id, seq,
  strftime(epoch_ms(__KAFKA_EVENT_TS + 12600000), '%Y') AS year,
  strftime(epoch_ms(__KAFKA_EVENT_TS + 12600000), '%m') AS month,
  strftime(epoch_ms(__KAFKA_EVENT_TS + 12600000), '%d') AS day
FROM order_changes
"""

DERIVE_COLUMNS_SQL = f"""
SELECT *, {_FMT.format(c='created_at')} AS created_at_datetime,
  {_FMT.format(c='updated_at')} AS updated_at_datetime FROM order_changes
"""

LIVE_ORDERS_SQL = f"""
SELECT order_id, customer_id, CAST(status_id AS BIGINT) AS status_id,
  {_SEC.format(c='created_at')} AS created_at, {_SEC.format(c='updated_at')} AS updated_at
FROM order_changes {_NOT_D}
"""

WRITE_SORTED_TABLE_SQL = LIVE_ORDERS_SQL

LIVE_ORDER_ITEM_SQL = f"""
SELECT CAST(order_item_id AS BIGINT) AS order_item_id, CAST(order_id AS BIGINT) AS order_id,
  CAST(product_id AS BIGINT) AS product_id, CAST(quantity AS BIGINT) AS quantity
FROM order_item_changes {_NOT_D}
"""

LIVE_ORDERS_LEGACY_SQL = f"""
SELECT order_id, customer_id, order_status, CAST(created_at AS VARCHAR) AS created_at,
  epoch_ms(updated_at) AS updated_at
FROM legacy_order_changes {_NOT_D}
"""

PUBLISH_CHANGES_SQL = """
SELECT seq, 'shop.shopdb.orders' AS topic,
  encode(CAST(to_json({'order_id': order_id}) AS VARCHAR)) AS key,
  encode(CAST(to_json({'order_id': order_id, 'customer_id': customer_id, 'status_id': status_id,
    'created_at': created_at, 'updated_at': updated_at, '__op': __op, '__EVENT_TS': __EVENT_TS,
    '__KAFKA_EVENT_TS': __KAFKA_EVENT_TS, 'seq': seq}) AS VARCHAR)) AS value
FROM order_changes
"""
