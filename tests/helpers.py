"""Shared helpers: bag comparison with DuckDB and small DataFrame builders."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = [
    "order_changes", "order_item_changes", "legacy_order_changes", "customer_profiles",
    "menu_products", "order_status", "topic_records", "value_schemas", "legacy_status_map", "orders",
]

CHANGE_SCHEMA = (
    "order_id bigint, customer_id bigint, status_id int, created_at bigint, updated_at bigint, "
    "__op string, __EVENT_TS bigint, __KAFKA_EVENT_TS bigint, seq bigint"
)


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def assert_same_bag(spark_rows, sql_rows):
    a, b = bag(spark_rows), bag(sql_rows)
    assert a == b, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())}; "
        f"extra {list((a - b).elements())[:3]}; missing {list((b - a).elements())[:3]}"
    )


def ms(hhmmss: str, day: str = "2024-02-01") -> int:
    """Epoch milliseconds of a UTC wall-clock time."""
    t = dt.datetime.fromisoformat(f"{day} {hhmmss}").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)
