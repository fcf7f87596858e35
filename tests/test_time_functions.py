"""Worked examples for the time expressions. The timestamps are made up."""

from pyspark.sql import functions as F

from helpers import ms
from lakeshift.functions import times


def one(spark, value, *cols):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(value,)], "t bigint")
    return df.select(*cols).first()


def test_fraction_is_dropped(spark):
    r = one(spark, ms("12:00:00") + 999, times.format_epoch_millis("t").alias("x"),
            times.epoch_seconds("t").alias("s"))
    assert r["x"] == "2024-02-01 12:00:00"
    assert r["s"] == ms("12:00:00") // 1000


def test_before_1970_rounds_down(spark):
    r = one(spark, -1500, times.epoch_seconds("t").alias("s"),
            times.format_epoch_millis("t").alias("x"))
    assert r["s"] == -2
    assert r["x"] == "1969-12-31 23:59:58"


def test_milli_precision_is_kept(spark):
    r = one(spark, 1706811051649,
            F.date_format(times.to_milli_precision("t"), "yyyy-MM-dd HH:mm:ss.SSS").alias("x"))
    assert r["x"] == "2024-02-01 18:10:51.649"


def test_lake_day_turns_at_local_midnight(spark):
    before = one(spark, ms("20:29:59", "2024-02-09"), *times.day_partition_columns("t"))
    after = one(spark, ms("20:30:00", "2024-02-09"), *times.day_partition_columns("t"))
    assert tuple(before) == ("2024", "02", "09")
    assert tuple(after) == ("2024", "02", "10")
    start, end = times.local_day_range("2024-02-10")
    assert start == ms("20:30:00", "2024-02-09") and end - start == 86_400_000


def test_value_if_needs_a_true_condition(spark):
    df = spark.createDataFrame([(3, 10), (2, 20), (None, 30)], "status_id int, updated_at bigint")
    got = [r[0] for r in df.select(times.value_if(F.col("status_id") == 3, "updated_at")).collect()]
    assert got == [10, None, None]
