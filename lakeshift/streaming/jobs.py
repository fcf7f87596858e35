"""Streaming jobs over the change tables.

Each job reads its table as a file stream, runs an ``availableNow`` query
until nothing is left, and returns the target read back. Started again from
its checkpoint, a query takes up only what is new. The working folders come
from the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import envelopes
from lakeshift.session import run_dir, stream_table, use_utc
from lakeshift.sources.lake import lake_schema, topic_path
from lakeshift.specs import LAKE_ZONE, ORDER_CHANGE_COLUMNS, ORDERS_TOPIC, TOPIC_RECORD_COLUMNS
from lakeshift.streaming import archive, live


def stream_live_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live orders table after streaming every order change."""
    base = run_dir(spark, "stream_live_table")
    live.run_until_done(live.stream_live_table(
        stream_table(spark, table_dir, "order_changes"), live.live_view("orders"),
        f"{base}/live_orders", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/live_orders")


def stream_latest_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest-version legacy orders table kept current from its stream."""
    use_utc(spark)
    base = run_dir(spark, "stream_latest_state")
    live.run_until_done(live.stream_latest_state(
        stream_table(spark, table_dir, "legacy_order_changes").where(
            ~F.col("__op").eqNullSafe("d")),
        ["order_id"], ["seq"], f"{base}/state", f"{base}/checkpoint"))
    state = live.read_latest_state(spark, f"{base}/state", ["order_id"], ["seq"])
    return live.live_view("orders_legacy")(state)


def stream_lifecycle(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lifecycle report kept current while order changes stream in."""
    use_utc(spark)
    live.use_rocksdb_state(spark)
    base = run_dir(spark, "stream_lifecycle")
    live.run_until_done(live.stream_lifecycle(
        stream_table(spark, table_dir, "order_changes"), f"{base}/report", f"{base}/checkpoint"))
    return live.read_lifecycle(spark, f"{base}/report")


CHANGE_IDENTITY = ["order_id", "customer_id", "status_id", "created_at", "updated_at",
                   "__op", "__EVENT_TS"]


def stream_resume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order changes with redeliveries removed; the checkpoint remembers them across restarts."""
    live.use_rocksdb_state(spark)
    base = run_dir(spark, "stream_resume")
    live.run_until_done(live.stream_deduplicated(
        stream_table(spark, table_dir, "order_changes"), CHANGE_IDENTITY, ["seq"],
        f"{base}/changes", f"{base}/checkpoint"))
    return live.read_deduplicated(spark, f"{base}/changes", CHANGE_IDENTITY, ["seq"]).select(
        *ORDER_CHANGE_COLUMNS)


def _read_lake(spark: SparkSession, root: str, template: DataFrame) -> DataFrame:
    return spark.read.schema(lake_schema(template.schema)).parquet(topic_path(root, ORDERS_TOPIC))


def archive_changes_to_lake(spark: SparkSession, table_dir: str, tz: str = LAKE_ZONE) -> DataFrame:
    """The orders topic archived from a stream into local-day folders."""
    use_utc(spark)
    base = run_dir(spark, "archive_changes_to_lake")
    src = stream_table(spark, table_dir, "order_changes")
    live.run_until_done(archive.stream_to_lake(
        src, f"{base}/lake", ORDERS_TOPIC, f"{base}/checkpoint", "__KAFKA_EVENT_TS", tz))
    return _read_lake(spark, f"{base}/lake", src)


def roll_lake_files(
    spark: SparkSession, table_dir: str, max_records: int = 50000, tz: str = LAKE_ZONE
) -> DataFrame:
    """The orders topic archived with files bounded by count and by hour."""
    use_utc(spark)
    base = run_dir(spark, "roll_lake_files")
    src = stream_table(spark, table_dir, "order_changes")
    live.run_until_done(archive.roll_lake_files(
        src, f"{base}/lake", ORDERS_TOPIC, f"{base}/checkpoint", "__KAFKA_EVENT_TS", tz,
        max_records=max_records))
    return _read_lake(spark, f"{base}/lake", src)


def stream_topic(spark: SparkSession, table_dir: str, topic: str = "src_pg.public.users") -> DataFrame:
    """Every record of one topic consumed as a stream."""
    base = run_dir(spark, "stream_topic")
    live.run_until_done(live.append_to_table(
        envelopes.select_topics(stream_table(spark, table_dir, "topic_records"), topics=[topic]).select(
            *TOPIC_RECORD_COLUMNS),
        f"{base}/records", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/records").select(*TOPIC_RECORD_COLUMNS)


def stream_topics_by_pattern(
    spark: SparkSession, table_dir: str, pattern: str = r"src_pg\.public\.(users|vendor)"
) -> DataFrame:
    """Every record of the topics whose whole name matches ``pattern``."""
    base = run_dir(spark, "stream_topics_by_pattern")
    live.run_until_done(live.append_to_table(
        envelopes.select_topics(stream_table(spark, table_dir, "topic_records"), pattern=pattern).select(
            *TOPIC_RECORD_COLUMNS),
        f"{base}/records", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/records").select(*TOPIC_RECORD_COLUMNS)


_NOT_D = "WHERE __op IS DISTINCT FROM 'd'"

STREAM_LIVE_TABLE_SQL = f"""
SELECT order_id, customer_id, CAST(status_id AS BIGINT) AS status_id,
  floor(created_at / 1000.0)::BIGINT AS created_at, floor(updated_at / 1000.0)::BIGINT AS updated_at
FROM order_changes {_NOT_D}
"""

STREAM_LATEST_STATE_SQL = f"""
SELECT order_id, customer_id, order_status, CAST(created_at AS VARCHAR) AS created_at,
  epoch_ms(updated_at) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
      FROM legacy_order_changes {_NOT_D}) WHERE rn = 1
"""

STREAM_RESUME_SQL = """
SELECT order_id, customer_id, status_id, created_at, updated_at, __op, __EVENT_TS, __KAFKA_EVENT_TS, seq
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id, customer_id, status_id, created_at, updated_at, __op, __EVENT_TS
        ORDER BY seq) AS rn FROM order_changes) WHERE rn = 1
"""

_LAKE = """
SELECT *, strftime(epoch_ms(__KAFKA_EVENT_TS + 12600000), '%Y') AS year,
  strftime(epoch_ms(__KAFKA_EVENT_TS + 12600000), '%m') AS month,
  strftime(epoch_ms(__KAFKA_EVENT_TS + 12600000), '%d') AS day
FROM order_changes
"""

ARCHIVE_CHANGES_TO_LAKE_SQL = _LAKE
ROLL_LAKE_FILES_SQL = _LAKE

STREAM_TOPIC_SQL = "SELECT * FROM topic_records WHERE topic = 'src_pg.public.users'"
STREAM_TOPICS_BY_PATTERN_SQL = (
    "SELECT * FROM topic_records WHERE topic IN ('src_pg.public.users', 'src_pg.public.vendor')"
)

