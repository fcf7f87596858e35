"""Lake day writes: one topic-day folder per call, refusing to overwrite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshift.functions.times import on_local_day
from lakeshift.session import read_table, run_dir, use_utc
from lakeshift.sinks import lake as lake_sink
from lakeshift.sources import lake as lake_source
from lakeshift.specs import LAKE_ZONE, ORDER_CHANGES_SCHEMA, ORDERS_TOPIC


def day_rows(df: DataFrame, day: str | dt.date, time_col: str = "__KAFKA_EVENT_TS",
             tz: str = LAKE_ZONE) -> DataFrame:
    """Rows whose lake day (local date of ``time_col``) is ``day``; the day is
    a pushed-down range on the raw time column."""
    return df.where(on_local_day(time_col, day, tz))


def _write_day(spark, table_dir, day, fmt) -> str:
    use_utc(spark)
    rows = day_rows(read_table(spark, table_dir, "order_changes"), day)
    root = run_dir(spark, f"write_day_{fmt}")
    lake_sink.write_day(rows, root, ORDERS_TOPIC, day, fmt)
    return root


def write_day_parquet(spark: SparkSession, table_dir: str, day: str = "2024-02-09") -> DataFrame:
    """Write one lake day of order changes as Parquet and read it back."""
    root = _write_day(spark, table_dir, day, "parquet")
    return lake_source.scan_day_parquet(spark, root, ORDERS_TOPIC, day)


def write_day_json(spark: SparkSession, table_dir: str, day: str = "2024-02-09") -> DataFrame:
    """Write one lake day of order changes as JSON lines and read it back
    with the change table's schema."""
    root = _write_day(spark, table_dir, day, "json")
    return lake_source.scan_day_json(spark, root, ORDERS_TOPIC, day, schema=ORDER_CHANGES_SCHEMA)


_DAY_ROWS_SQL = """
SELECT * FROM order_changes
WHERE CAST(epoch_ms(__KAFKA_EVENT_TS + 12600000) AS DATE) = DATE '2024-02-09'
"""

WRITE_DAY_PARQUET_SQL = _DAY_ROWS_SQL
WRITE_DAY_JSON_SQL = _DAY_ROWS_SQL
