"""Streams equal batch: changes arrive in two phases with a stop and restart
in between, including late rows and repeats; nothing is lost or repeated."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from lakeshift.operators import cdc, lifecycle, tables
from lakeshift.session import read_table
from lakeshift.sources.lake import lake_schema, topic_path
from lakeshift.specs import ORDER_CHANGES_SCHEMA, ORDERS_TOPIC
from lakeshift.streaming import archive, live

SPLIT = 1707955200000  # 2024-02-15 00:00:00 UTC, connector time


@pytest.fixture(scope="module")
def feed(spark, odd, tmp_path_factory):
    """The odd change table split by connector time into two arrival phases."""
    base = tmp_path_factory.mktemp("feed")
    changes = read_table(spark, odd, "order_changes")
    first = changes.where(F.col("__KAFKA_EVENT_TS") < SPLIT)
    second = changes.where(F.col("__KAFKA_EVENT_TS") >= SPLIT)
    return str(base), changes, first, second


def run_phases(spark, feed, start):
    """Feed phase one, run to completion, feed phase two, restart."""
    base, _, first, second = feed
    src = f"{base}/in-{start.__name__}"
    first.write.parquet(f"{src}/part=1")
    live.run_until_done(start(src))
    second.write.parquet(f"{src}/part=2")
    live.run_until_done(start(src))
    live.run_until_done(start(src))


def stream_of(spark, src):
    return spark.readStream.schema(ORDER_CHANGES_SCHEMA).option("recursiveFileLookup", "true").parquet(src)


def test_lifecycle_stream_equals_batch(spark, feed, tmp_path):
    _, changes, _, _ = feed
    target, ckpt = str(tmp_path / "report"), str(tmp_path / "ckpt")

    def start(src):
        return live.stream_lifecycle(stream_of(spark, src), target, ckpt)

    start.__name__ = "lifecycle"
    run_phases(spark, feed, start)
    got = live.read_lifecycle(spark, target)
    want = lifecycle.order_lifecycle(lifecycle.without_deletes(changes))
    assert_same_bag(got.collect(), want.collect())


def test_resume_removes_redeliveries_across_restart(spark, feed, tmp_path):
    _, changes, _, _ = feed
    identity = ["order_id", "customer_id", "status_id", "created_at", "updated_at", "__op", "__EVENT_TS"]
    target, ckpt = str(tmp_path / "dedup"), str(tmp_path / "ckpt")

    def start(src):
        return live.stream_deduplicated(stream_of(spark, src), identity, ["seq"], target, ckpt)

    start.__name__ = "resume"
    run_phases(spark, feed, start)
    got = live.read_deduplicated(spark, target, identity, ["seq"])
    want = cdc.earliest_by_key(changes, identity, ["seq"])
    assert_same_bag(got.collect(), want.select(*got.columns).collect())


def test_latest_state_ignores_late_lower_seq(spark, feed, tmp_path):
    _, changes, _, _ = feed
    target, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def start(src):
        return live.stream_latest_state(stream_of(spark, src), ["order_id"], ["seq"], target, ckpt)

    start.__name__ = "latest"
    run_phases(spark, feed, start)
    got = live.read_latest_state(spark, target, ["order_id"], ["seq"])
    assert_same_bag(got.collect(), cdc.latest_by_key(changes, ["order_id"]).collect())


def test_live_table_appends_every_row_once(spark, feed, tmp_path):
    _, changes, _, _ = feed
    target, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")

    def start(src):
        return live.stream_live_table(stream_of(spark, src), tables.live_orders, target, ckpt)

    start.__name__ = "live"
    run_phases(spark, feed, start)
    assert_same_bag(spark.read.parquet(target).collect(), tables.live_orders(changes).collect())


def test_rolled_lake_files_are_bounded(spark, feed, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, changes, _, _ = feed
    root, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")

    def start(src):
        return archive.roll_lake_files(stream_of(spark, src), root, ORDERS_TOPIC, ckpt,
                                       "__KAFKA_EVENT_TS", "Asia/Tehran", max_records=500)

    start.__name__ = "roll"
    run_phases(spark, feed, start)
    lake = spark.read.schema(lake_schema(ORDER_CHANGES_SCHEMA)).parquet(topic_path(root, ORDERS_TOPIC))
    assert_same_bag(lake.drop("year", "month", "day").collect(), changes.collect())
    folders = {r[0].rsplit("/", 2)[1].split("=")[0] for r in lake.select(F.input_file_name()).distinct().collect()}
    assert folders == {"day"}
    per_file = lake.groupBy(F.input_file_name()).agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("__KAFKA_EVENT_TS") - F.min("__KAFKA_EVENT_TS")).alias("span"),
        F.countDistinct(F.floor((F.col("__KAFKA_EVENT_TS") + 12600000) / 3600000)).alias("hours"),
    ).collect()
    assert max(r["n"] for r in per_file) <= 500
    assert max(r["span"] for r in per_file) < 3600000
    assert max(r["hours"] for r in per_file) == 1


def test_archive_keeps_late_rows_in_their_day(spark, feed, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, changes, _, _ = feed
    root, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")

    def start(src):
        return archive.stream_to_lake(stream_of(spark, src), root, ORDERS_TOPIC, ckpt,
                                      "__KAFKA_EVENT_TS", "Asia/Tehran")

    start.__name__ = "archive"
    run_phases(spark, feed, start)
    lake = spark.read.schema(lake_schema(ORDER_CHANGES_SCHEMA)).parquet(topic_path(root, ORDERS_TOPIC))
    assert_same_bag(lake.drop("year", "month", "day").collect(), changes.collect())
    local = F.from_utc_timestamp(F.timestamp_millis("__KAFKA_EVENT_TS"), "Asia/Tehran")
    wrong = lake.where(F.date_format(local, "dd") != F.col("day"))
    assert wrong.count() == 0


def test_topic_subscriptions_match_whole_names(spark, odd, tmp_path):
    from lakeshift.sources.topics import stream_records, stream_topics

    src = str(tmp_path / "records")
    records = read_table(spark, odd, "topic_records")
    extra = records.limit(3).withColumn("topic", F.lit("src_pg.public.users_old"))
    records.unionByName(extra).write.parquet(src)
    by_pattern = stream_topics(stream_records(spark, src), pattern=r"src_pg\.public\.(users|vendor)")
    by_list = stream_topics(stream_records(spark, src), topics=["src_pg.public.users", "src_pg.public.vendor"])
    for name, sdf in (("by_pattern", by_pattern), ("by_list", by_list)):
        q = sdf.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        live.run_until_done(q)
    want = records.where(F.col("topic").isin("src_pg.public.users", "src_pg.public.vendor"))
    assert_same_bag(spark.table("by_pattern").collect(), want.collect())
    assert_same_bag(spark.table("by_list").collect(), want.collect())


def test_a_long_log_is_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "FOLD_EVERY", 3)
    source, target = str(tmp_path / "in"), str(tmp_path / "state")
    schema = "id bigint, value string, seq bigint"
    for i in range(8):
        spark.createDataFrame([(i % 2, f"v{i}", i), (9, "late", -i)], schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    live.run_until_done(live.stream_latest_state(stream, ["id"], ["seq"], target, str(tmp_path / "checkpoint")))
    read = lambda: {r.id: r.seq for r in live.read_latest_state(spark, target, ["id"], ["seq"]).collect()}
    assert read() == {0: 6, 1: 7, 9: 0}
    log = live.read_batch_log(spark, target)
    assert len({f.rsplit("/", 2)[1] for f in log.inputFiles()}) == 3  # the base up to batch 5, batches 6 and 7
    (tmp_path / "state" / "_bases" / "5" / "_SUCCESS").unlink()  # as if folding had been cut off
    assert read() == {0: 6, 1: 7, 9: 0}
