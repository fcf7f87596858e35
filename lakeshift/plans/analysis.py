"""Analyses over the change tables: backlog, coverage, late rows, versions, baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.times import floor_div, local_date
from lakeshift.operators import cdc, lifecycle
from lakeshift.plans.topics import USERS_TOPIC, VENDOR_TOPIC, decoded_topic
from lakeshift.session import read_table, use_utc
from lakeshift.specs import LAKE_ZONE, MILESTONES

HOUR_MS = 3_600_000


def _legacy_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Legacy changes with their ``status_id``; null where the status is missing or unknown.

    Statuses are matched without regard to case and outer white space.
    """
    use_utc(spark)
    changes = lifecycle.without_deletes(read_table(spark, table_dir, "legacy_order_changes"))
    known = read_table(spark, table_dir, "legacy_status_map").select("legacy_status", "status_id")
    status = F.lower(F.regexp_replace("order_status", r"^\s+|\s+$", ""))
    return changes.withColumn("legacy_status", status).join(known, "legacy_status", "left")


def legacy_order_lifecycle(spark: SparkSession, table_dir: str) -> DataFrame:
    """The order lifecycle report for orders with free-text statuses.

    Changes whose status is missing or unknown add nothing; see
    :func:`legacy_order_lifecycle_rejects`.
    """
    return lifecycle.order_lifecycle(_legacy_changes(spark, table_dir).where(F.col("status_id").isNotNull()))


def legacy_order_lifecycle_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The legacy changes that the report sets aside, since their status is missing or unknown."""
    changes = _legacy_changes(spark, table_dir).where(F.col("status_id").isNull())
    return changes.drop("legacy_status", "status_id")


LEGACY_ORDER_LIFECYCLE_REJECTS_SQL = """
SELECT order_id, customer_id, order_status, created_at, updated_at, __op, __EVENT_TS, __KAFKA_EVENT_TS, seq
FROM legacy_order_changes WHERE __op IS DISTINCT FROM 'd' AND (order_status IS NULL
  OR lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT legacy_status FROM legacy_status_map))
"""


def user_version_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per version of each user, with the time span in which it held.

    A version starts where a user first appears, reappears after a delete, or
    differs from the record before; it ends at the next version or delete.
    """
    use_utc(spark)
    decoded, fields = decoded_topic(spark, table_dir, USERS_TOPIC)
    events = decoded.where(F.col("value").isNotNull() & F.col("op").isNotNull()).select(
        F.coalesce("after.id", "before.id").alias("key"), "op", "after",
        F.col("source.ts_ms").alias("at"), "offset")
    in_order = Window.partitionBy("key").orderBy("at", "offset")
    deleted = F.col("op") == "d"
    seen = events.withColumns({"op_before": F.lag("op").over(in_order), "row_before": F.lag("after").over(in_order)})
    starts = ~deleted & (
        F.col("op_before").isNull() | (F.col("op_before") == "d") | ~F.col("after").eqNullSafe(F.col("row_before")))
    ends = seen.where(starts | deleted).withColumn("until", F.lead("at").over(in_order))
    versions = ends.where(~deleted).withColumn("version", F.row_number().over(in_order).cast("long"))
    return versions.select(
        F.col("key").alias("id"), "version", *[F.col(f"after.`{f}`").alias(f) for f in fields if f != "id"],
        F.timestamp_millis("at").alias("valid_from"), F.timestamp_millis("until").alias("valid_to"),
        F.col("until").isNull().alias("is_current"),
    )


def order_backlog_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every full UTC hour, how many orders stood in each status.

    Each change adds one order to its status from the next full hour on, and
    takes it away at the hour that follows the order's next change. Only the
    sums per hour and status are accumulated over time.
    """
    use_utc(spark)
    changes = read_table(spark, table_dir, "order_changes")
    hour = -floor_div(-F.col("__EVENT_TS"), HOUR_MS)
    in_order = Window.partitionBy("order_id").orderBy("__EVENT_TS", "seq")
    stays = changes.select(
        hour.alias("from_hour"), F.lead(hour).over(in_order).alias("to_hour"), "status_id", "__op")
    moves = stays.where(~F.col("__op").eqNullSafe("d")).select("status_id", F.inline(F.array(
        F.struct(F.col("from_hour").alias("hour"), F.lit(1).alias("orders")),
        F.struct(F.col("to_hour").alias("hour"), F.lit(-1).alias("orders")),
    )))
    net = moves.where("hour IS NOT NULL").groupBy("status_id", "hour").agg(F.sum("orders").alias("orders"))
    first, last = changes.agg(F.min(hour), F.max(hour)).first()
    if first is None:
        first, last = 0, 0
    hours = net.select("status_id").distinct().select(
        "status_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour"), F.lit(0).cast("long").alias("orders"))
    until_now = Window.partitionBy("status_id").orderBy("hour")
    per_hour = net.unionByName(hours).groupBy("status_id", "hour").agg(F.sum("orders").alias("moved"))
    return per_hour.withColumn("orders", F.sum("moved").over(until_now)).where("orders > 0").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "status_id", "orders")


def history_coverage_report(spark: SparkSession, table_dir: str, tz: str = LAKE_ZONE) -> DataFrame:
    """Per lake day, the order changes that the daily history leaves out.

    The history joins orders and items of one day, so an order is lost on a day
    on which none of its items arrived.
    """
    use_utc(spark)
    by_day = lambda name: lifecycle.without_deletes(read_table(spark, table_dir, name)).select(
        local_date("__KAFKA_EVENT_TS", tz).alias("lake_day"), "order_id")
    orders = by_day("order_changes").groupBy("lake_day", "order_id").agg(F.count("*").alias("rows"))
    items = by_day("order_item_changes").where("order_id IS NOT NULL").distinct()
    covered = items.withColumn("covered", F.lit(True))
    has_items = items.select("order_id").distinct().withColumn("has_items", F.lit(True))
    found = orders.join(covered, ["lake_day", "order_id"], "left").join(has_items, "order_id", "left")
    lost, known = F.col("covered").isNull(), F.col("has_items").isNotNull()
    return found.groupBy("lake_day").agg(
        F.sum("rows").alias("order_rows"),
        F.sum(F.when(lost, F.col("rows")).otherwise(0)).alias("lost_rows"),
        F.count_if(lost).alias("lost_orders"),
        F.count_if(lost & known).alias("items_on_other_day"),
        F.count_if(lost & ~known).alias("no_items"),
    )


def late_rows_report_impact(spark: SparkSession, table_dir: str, tz: str = LAKE_ZONE) -> DataFrame:
    """Per lake day, the lifecycle report rows that its late-delivered changes add or alter.

    Milestones are maxima, so each report row needs only its maxima per day, of
    changes on time and of late ones, and their running maximum over the days.
    """
    use_utc(spark)
    keys, names = ["order_id", "customer_id"], [name for _, name in MILESTONES]
    changes = lifecycle.without_deletes(read_table(spark, table_dir, "order_changes")).withColumn(
        "lake_day", local_date("__KAFKA_EVENT_TS", tz))
    changes = changes.withColumn("late", local_date("__EVENT_TS", tz) < F.col("lake_day"))
    wide = lifecycle.pivot_milestones_millis(changes.withColumn("rows", F.lit(1)), [*keys, "lake_day", "late"])
    counts = changes.groupBy(*keys, "lake_day", "late").agg(F.count("*").alias("rows"))
    same_group = [F.col(f"w.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*keys, "lake_day", "late"]]
    parts = wide.alias("w").join(counts.alias("c"), same_group).select("w.*", "c.rows")
    times = lambda late: F.struct(*[F.max(F.when(F.col("late") == late, F.col(n))).alias(n) for n in names])
    days = parts.groupBy(*keys, "lake_day").agg(
        times(False).alias("on_time"), times(True).alias("delayed"),
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).alias("late_rows"),
        F.count_if(~F.col("late")).alias("has_on_time"))
    earlier = Window.partitionBy(*keys).orderBy("lake_day").rowsBetween(Window.unboundedPreceding, -1)
    seconds = lambda c: floor_div(c, 1000)
    changed = F.lit(False)
    for name in names:
        before = F.max(F.greatest(f"on_time.{name}", f"delayed.{name}")).over(earlier)
        without = F.greatest(before, F.col(f"on_time.{name}"))
        changed = changed | ~seconds(without).eqNullSafe(seconds(F.greatest(without, F.col(f"delayed.{name}"))))
    present = (F.count("*").over(earlier) > 0) | (F.col("has_on_time") > 0)
    judged = days.select("lake_day", "late_rows", present.alias("present"), changed.alias("changed"))
    return judged.groupBy("lake_day").agg(
        F.sum("late_rows").alias("late_rows"),
        F.count_if(~F.col("present")).alias("new_rows"),
        F.count_if(F.col("present") & F.col("changed")).alias("changed_rows"),
    )


def products_bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every pair of products, the baskets that hold both, and the lift over chance.

    Pairs are made inside an order, which holds few products; products are
    never paired across orders.
    """
    items = cdc.table_as_of(
        read_table(spark, table_dir, "order_item_changes"), F.lit(True), ["order_item_id"], ["__EVENT_TS", "seq"])
    baskets = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    n = baskets.agg(F.countDistinct("order_id")).first()[0]
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_both"))
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_both") * F.lit(float(n)) / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


#: Per audited table: columns that may be NULL, longest texts in characters, columns without a negative value.
SOURCE_RULES = {
    "customer": ((), {"first_name": 50, "last_name": 50, "email": 50, "address": 200, "phone_number": 20}, ()),
    "product": (("description",), {"title": 100, "description": 100}, ()),
    "vendor": (("email", "address"), {"title": 30, "description": 30, "email": 50, "address": 100}, ("id",)),
}


def audit_source_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many rows of the customer, product and vendor tables break each declared rule.

    Vendors are taken from their change topic, as their last records leave
    them. Each table is read once, whatever the number of rules.
    """
    use_utc(spark)
    decoded, fields = decoded_topic(spark, table_dir, VENDOR_TOPIC)
    last = cdc.latest_by_key(decoded.select("key", "offset", "op", "after"), ["key"], ["offset"])
    tables = {
        "customer": read_table(spark, table_dir, "customer_profiles"),
        "product": read_table(spark, table_dir, "menu_products"),
        "vendor": last.where("op <> 'd'").select(*[F.col(f"after.`{f}`").alias(f) for f in fields]),
    }
    audits = [_audit(rows, name, *SOURCE_RULES[name]) for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, audits)


def _audit(rows: DataFrame, table: str, nullable, max_lengths: dict[str, int], unsigned) -> DataFrame:
    """One row per rule of a table, with the rows checked and those that break it."""
    broken = {(c, "not_null"): F.col(c).isNull() for c in rows.columns if c not in nullable}
    broken |= {(c, "max_length"): F.char_length(c) > n for c, n in max_lengths.items()}
    broken |= {(c, "unsigned"): F.col(c) < 0 for c in unsigned}
    counts = [F.count_if(rule).alias(f"rule_{i}") for i, rule in enumerate(broken.values())]
    found = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col("checked"), F.col(f"rule_{i}").alias("violations"))
        for i, (column, rule) in enumerate(broken)
    ])
    return rows.agg(F.count("*").alias("checked"), *counts).select(F.inline(found))


# DuckDB statements stating what the analyses return.

ORDER_BACKLOG_BY_HOUR_SQL = """
WITH h AS (
  SELECT unnest(range(CAST(ceil(min(__EVENT_TS) / 3600000.0) AS BIGINT), CAST(ceil(max(__EVENT_TS) / 3600000.0) AS BIGINT) + 1)) AS hour
  FROM order_changes
), s AS (
  SELECT *, lead(__EVENT_TS) OVER (PARTITION BY order_id ORDER BY __EVENT_TS, seq) AS next_ts FROM order_changes
)
SELECT epoch_ms(hour * 3600000) AS hour, status_id, count(*) AS orders
FROM h JOIN s ON __EVENT_TS <= hour * 3600000 AND (next_ts IS NULL OR next_ts > hour * 3600000)
WHERE __op IS DISTINCT FROM 'd' GROUP BY ALL
"""

HISTORY_COVERAGE_REPORT_SQL = """
WITH o AS (
  SELECT CAST(epoch_ms(__KAFKA_EVENT_TS + 12600000) AS DATE) AS lake_day, order_id
  FROM order_changes WHERE __op IS DISTINCT FROM 'd'
), i AS (
  SELECT DISTINCT CAST(epoch_ms(__KAFKA_EVENT_TS + 12600000) AS DATE) AS lake_day, order_id
  FROM order_item_changes WHERE __op IS DISTINCT FROM 'd' AND order_id IS NOT NULL
), m AS (
  SELECT o.*, (lake_day, order_id) NOT IN (SELECT (lake_day, order_id) FROM i) AS lost,
    order_id IN (SELECT order_id FROM i) AS known FROM o
)
SELECT lake_day, count(*) AS order_rows, count(*) FILTER (lost) AS lost_rows,
  count(DISTINCT order_id) FILTER (lost) AS lost_orders,
  count(DISTINCT order_id) FILTER (lost AND known) AS items_on_other_day,
  count(DISTINCT order_id) FILTER (lost AND NOT known) AS no_items
FROM m GROUP BY lake_day
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY __EVENT_TS DESC, seq DESC) AS rn
                 FROM order_item_changes) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'
), b AS (SELECT DISTINCT order_id, product_id FROM l WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
c AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, pa.orders AS orders_a, pb.orders AS orders_b,
  orders_both * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (pa.orders * pb.orders) AS lift
FROM c JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""
