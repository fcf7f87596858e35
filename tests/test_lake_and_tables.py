"""Lake writes and scans, compaction, warehouse loads and sorted tables."""

import contextlib
import io
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshift.plans import history
from lakeshift.session import read_table, run_dir, stream_table
from lakeshift.sinks import compaction
from lakeshift.sinks import lake as lake_sink
from lakeshift.sources import lake as lake_source
from lakeshift.specs import ORDERS_TOPIC, WAREHOUSE_HISTORY_SCHEMA
from lakeshift.streaming import archive, live


def test_day_write_refuses_overwrite_and_unknown_format(spark, small, tmp_path):
    rows = read_table(spark, small, "order_changes").limit(20)
    root = str(tmp_path / "lake")
    lake_sink.write_day(rows, root, ORDERS_TOPIC, "2024-02-09")
    with pytest.raises(AnalysisException):
        lake_sink.write_day(rows.limit(1), root, ORDERS_TOPIC, "2024-02-09")
    assert lake_source.scan_day_parquet(spark, root, ORDERS_TOPIC, "2024-02-09").count() == 20
    with pytest.raises(ValueError):
        lake_sink.write_day(rows, root, ORDERS_TOPIC, "2024-02-10", fmt="avro")
    with pytest.raises(ValueError):
        lake_source.scan_day(spark, root, ORDERS_TOPIC, "2024-02-09", fmt="xml")
    with pytest.raises(AnalysisException):
        lake_source.scan_day_parquet(spark, root, ORDERS_TOPIC, "2024-03-09").count()
    assert not os.path.exists(lake_source.day_path(root, ORDERS_TOPIC, "2024-02-10"))


def test_csv_day_round_trips_nested_history(spark, small, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = history.cast_history_columns(spark, small).limit(50)
    root = str(tmp_path / "csv")
    lake_sink.write_day(rows, root, ORDERS_TOPIC, "2024-02-09", fmt="csv")
    back = lake_source.scan_day_csv(spark, root, ORDERS_TOPIC, "2024-02-09")
    parsed = back.select(
        F.col("_c0").cast("long").alias("order_id"),
        F.to_timestamp("_c1", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        F.col("_c2").cast("long").alias("customer_id"),
        F.from_json("_c3", "array<string>").alias("order_status_id_list"),
        F.from_json("_c4", "array<string>").alias("updated_at_list"),
        F.from_json("_c5", "array<bigint>").alias("order_item_id_list"),
        F.from_json("_c6", "array<bigint>").alias("product_id_list"),
        F.from_json("_c7", "array<bigint>").alias("quantity_list"),
    )
    assert parsed.exceptAll(rows).count() == 0 and rows.exceptAll(parsed).count() == 0


def test_compaction_keeps_rows_and_reduces_files(spark, small, tmp_path):
    folder = str(tmp_path / "day")
    rows = read_table(spark, small, "order_changes")
    rows.repartition(8).write.option("maxRecordsPerFile", "100").parquet(folder)
    before = compaction.data_files(spark, folder)
    replaced = compaction.compact_folder(spark, folder, max_records_per_file=1000)
    after = compaction.data_files(spark, folder)
    assert len(after) < len(before)
    assert max(n for _, n in after) <= 1000
    back = spark.read.parquet(folder)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert spark.read.parquet(replaced).count() == rows.count()


def test_compaction_reads_many_small_files_in_few_tasks(spark, tmp_path):
    folder, files, tasks = str(tmp_path / "day"), 400, spark.sparkContext.defaultParallelism
    spark.range(0, files * 2, 1, 1).write.option("maxRecordsPerFile", "2").parquet(folder)
    size, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {name: spark.conf.get(name) for name in (size, cost)}
    spark.conf.set(size, "16m")
    spark.sparkContext.setJobGroup("compaction", "compaction of many small files")
    try:
        compaction.compact_folder(spark, folder)
        assert spark.conf.get(cost) == before[cost]
    finally:
        spark.conf.set(size, before[size])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("compaction") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) <= max(10, tasks + 1)
    assert spark.read.parquet(folder).count() == files * 2


def test_warehouse_load_reads_only_parquet_and_appends(spark, small, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = str(tmp_path / "day")
    rows = history.cast_history_columns(spark, small)
    rows.write.parquet(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not data\n")
    lake_sink.ensure_table(spark, "wh_test", WAREHOUSE_HISTORY_SCHEMA, str(tmp_path / "wh"))
    lake_sink.load_warehouse_day(spark, folder, "wh_test")
    lake_sink.load_warehouse_day(spark, folder, "wh_test")
    table = spark.table("wh_test")
    assert table.count() == 2 * rows.count()
    assert table.exceptAll(rows.unionAll(rows)).count() == 0


def test_sorted_table_files_do_not_overlap(spark, small, tmp_path):
    rows = read_table(spark, small, "order_changes").select("order_id", "seq")
    lake_sink.write_sorted_table(spark, rows.repartition(6), "sorted_test", str(tmp_path / "t"), ("order_id",))
    with pytest.raises(ValueError):
        lake_sink.write_sorted_table(spark, rows, "sorted_test", str(tmp_path / "t"), ("order_id",))
    lake_sink.write_sorted_table(spark, rows, "sorted_test", str(tmp_path / "t"), ("order_id",), replace=True)
    per_file = (
        spark.table("sorted_test").withColumn("f", F.input_file_name())
        .groupBy("f").agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
        .orderBy("lo").collect()
    )
    for a, b in zip(per_file, per_file[1:]):
        assert a["hi"] < b["lo"]
    assert spark.table("sorted_test").count() == rows.count()


def test_daily_history_reads_one_lake_day(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    from lakeshift.session import run_dir

    base = run_dir(spark, "plan-check")
    history.archive_order_tables(spark, small, f"{base}/lake")
    orders = read_table(spark, small, "order_changes")
    scan = lake_source.scan_topic(spark, f"{base}/lake", ORDERS_TOPIC, orders.schema).where(
        F.col("lake_day") == F.lit("2024-02-09").cast("date"))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    files = {r[0] for r in scan.select(F.input_file_name()).distinct().collect()}
    assert files and all("day=09" in f and "month=02" in f for f in files)


def test_daily_rerun_and_backfill_keep_one_load_per_day(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    from lakeshift.session import run_dir

    base = run_dir(spark, "history-check")
    lake_root, out_root = f"{base}/lake", f"{base}/out"
    history.archive_order_tables(spark, small, lake_root)
    history.ensure_history_table(spark, "hist_check", f"{base}/wh")
    first = history.daily_order_history_run(spark, lake_root, out_root, "hist_check", "2024-02-09")
    first_rows = first.collect()
    folder_rows = lake_source.scan_day_parquet(spark, out_root, ORDERS_TOPIC, "2024-02-09").collect()
    again = history.daily_order_history_run(spark, lake_root, out_root, "hist_check", "2024-02-09")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first_rows))
    assert sorted(map(repr, lake_source.scan_day_parquet(spark, out_root, ORDERS_TOPIC, "2024-02-09").collect())) \
        == sorted(map(repr, folder_rows))
    once = history.backfill_order_history_run(spark, lake_root, out_root, "hist_check").collect()
    twice = history.backfill_order_history_run(spark, lake_root, out_root, "hist_check").collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    day = [r for r in twice if str(r["load_date"]) == "2024-02-09"]
    assert len(day) == len(first_rows)


def test_table_partition_compaction_swaps_location(spark, small, tmp_path):
    rows = read_table(spark, small, "order_changes").withColumn("day", F.col("status_id").cast("string"))
    rows.write.partitionBy("day").option("maxRecordsPerFile", "50").option(
        "path", str(tmp_path / "t")).saveAsTable("compaction_check")
    before = spark.table("compaction_check").where("day = '2'").collect()
    old_files = spark.table("compaction_check").where("day = '2'").select(F.input_file_name()).distinct().count()
    folder = compaction.compact_table_partition(spark, "compaction_check", {"day": "2"}, 10_000)
    part = spark.table("compaction_check").where("day = '2'")
    assert part.select(F.input_file_name()).distinct().count() < old_files
    assert sorted(map(repr, part.collect())) == sorted(map(repr, before))
    assert spark.table("compaction_check").count() == rows.count()
    assert "/_compacted/" in folder
    assert spark.read.parquet(str(tmp_path / "t")).count() == rows.count()


def test_day_selection_is_pushed_to_the_scan(spark, small):
    from lakeshift.plans.lake import day_rows
    from lakeshift.functions.times import local_date, local_day_range

    changes = read_table(spark, small, "order_changes")
    picked = day_rows(changes, "2024-02-09")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        picked.explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(__KAFKA_EVENT_TS" in pushed and "LessThan(__KAFKA_EVENT_TS" in pushed
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    by_date = changes.where(local_date("__KAFKA_EVENT_TS") == F.lit("2024-02-09").cast("date"))
    assert picked.exceptAll(by_date).count() == 0 and by_date.exceptAll(picked).count() == 0
    assert local_day_range("2024-02-09", "Asia/Tehran") == (1707424200000, 1707510600000)


def test_streamed_archives(spark, small):
    base = run_dir(spark, "rolled")
    changes = stream_table(spark, small, "order_changes")
    live.run_until_done(archive.roll_lake_files(
        changes, base, ORDERS_TOPIC, f"{base}/checkpoint", "__KAFKA_EVENT_TS", "Asia/Tehran", max_records=50))
    day = lake_source.scan_day_parquet(spark, base, ORDERS_TOPIC, "2024-02-09")
    assert day.columns == changes.columns and day.count() > 0
    with pytest.raises(ValueError, match="stream"):
        compaction.compact_folder(spark, lake_source.day_path(base, ORDERS_TOPIC, "2024-02-09"))
