"""Daily loads replace their own day and leave all others as they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshift.plans import history
from lakeshift.session import run_dir
from lakeshift.sinks.lake import write_day
from lakeshift.sources.lake import topic_path
from lakeshift.specs import ORDER_CHANGES_SCHEMA, ORDERS_TOPIC


@pytest.fixture
def warehouse(spark):
    base = run_dir(spark, "history_loads")
    table = "history_" + base.rsplit("-", 1)[1]
    history.ensure_history_table(spark, table, f"{base}/warehouse")
    return base, table


def loaded(spark, table):
    return {r["load_date"]: r["n"] for r in spark.table(table).groupBy("load_date").agg(F.count("*").alias("n")).collect()}


def test_days_are_replaced_one_by_one(spark, small, warehouse):
    base, table = warehouse
    ninth, tenth = dt.date(2024, 2, 9), dt.date(2024, 2, 10)
    for day in (ninth, tenth):
        history.archive_order_tables(spark, small, f"{base}/lake", day=day)
    run = lambda day: history.daily_order_history_run(spark, f"{base}/lake", f"{base}/out", table, day).count()
    n9, n10 = run(ninth), run(tenth)
    assert n9 and n10 and loaded(spark, table) == {ninth: n9, tenth: n10}
    assert run(ninth) == n9 and loaded(spark, table) == {ninth: n9, tenth: n10}
    empty = spark.createDataFrame([], ORDER_CHANGES_SCHEMA)
    write_day(empty, f"{base}/lake", ORDERS_TOPIC, ninth, mode="overwrite")
    assert run(ninth) == 0 and loaded(spark, table) == {tenth: n10}


def test_backfill_keeps_days_that_the_lake_lacks(spark, small, warehouse):
    base, table = warehouse
    ninth, tenth = dt.date(2024, 2, 9), dt.date(2024, 2, 10)
    history.archive_order_tables(spark, small, f"{base}/old", day=ninth)
    n9 = history.daily_order_history_run(spark, f"{base}/old", f"{base}/out", table, ninth).count()
    history.archive_order_tables(spark, small, f"{base}/lake", day=tenth)
    history.backfill_order_history_run(spark, f"{base}/lake", f"{base}/backfill", table)
    assert loaded(spark, table).keys() == {ninth, tenth} and loaded(spark, table)[ninth] == n9


def test_backfill_writes_few_files_for_a_small_day(spark, small, warehouse):
    base, table = warehouse
    history.archive_order_tables(spark, small, f"{base}/lake")
    history.backfill_order_history_run(spark, f"{base}/lake", f"{base}/out", table)
    written = spark.read.parquet(topic_path(f"{base}/out", ORDERS_TOPIC))
    for rows, days in ((spark.table(table), ["load_date"]), (written, ["year", "month", "day"])):
        files = rows.select(*days, F.input_file_name()).distinct().groupBy(*days).count()
        assert {row["count"] for row in files.collect()} == {1}
