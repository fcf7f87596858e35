"""Master data tables (customers, products, statuses) and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakeshift.operators import tables
from lakeshift.session import read_table, run_dir, use_utc
from lakeshift.sinks import lake as lake_sink
from lakeshift.specs import CUSTOMER_MAX_LENGTHS

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "address",
    "birthdate", "gender", "phone_number", "created_at",
]


def live_customer(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live customer table; genders that do not fit a byte become NULL."""
    return tables.live_customer(read_table(spark, table_dir, "customer_profiles")).table


def live_customer_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customer rows whose gender does not fit in a byte."""
    return tables.live_customer(read_table(spark, table_dir, "customer_profiles")).rejects


def live_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live product table, integers widened."""
    return tables.live_product(read_table(spark, table_dir, "menu_products"))


def live_order_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live status table: four columns, creation time in epoch seconds."""
    return tables.live_order_status(read_table(spark, table_dir, "order_status"))


LEGACY_TARGET_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_status", StringType()),
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
])


def conform_legacy(spark: SparkSession, table_dir: str) -> tables.Conformed:
    """Legacy order changes cast to the target schema; rows missing a
    required customer or status are quarantined."""
    use_utc(spark)
    return tables.conform_schema(
        read_table(spark, table_dir, "legacy_order_changes"),
        LEGACY_TARGET_SCHEMA,
        by="name",
        on_null="error",
        required=("customer_id", "order_status"),
        epoch_unit="ms",
    )


def conform_schema(spark: SparkSession, table_dir: str) -> DataFrame:
    """The accepted rows of the conformed legacy order changes."""
    return conform_legacy(spark, table_dir).rows


def conform_schema_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Legacy order changes quarantined for NULL in a required column."""
    return conform_legacy(spark, table_dir).rejects


def assign_ids(spark: SparkSession, table_dir: str, start: int = 1) -> DataFrame:
    """Consecutive surrogate ids for customers ordered by creation time."""
    return tables.assign_ids(
        read_table(spark, table_dir, "customer_profiles").select("customer_id", "created_at"),
        ["created_at", "customer_id"],
        start,
    ).select("customer_id", "surrogate_id")


def check_constraints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customer rows breaking the source table's NOT NULL, length and key rules."""
    return tables.check_constraints(
        read_table(spark, table_dir, "customer_profiles"),
        key="customer_id",
        not_null=CUSTOMER_COLUMNS,
        max_lengths=CUSTOMER_MAX_LENGTHS,
    )


def find_orphans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change rows whose foreign keys point at no parent row (four references)."""
    orders = read_table(spark, table_dir, "order_changes")
    items = read_table(spark, table_dir, "order_item_changes")
    customers = read_table(spark, table_dir, "customer_profiles")
    statuses = read_table(spark, table_dir, "order_status")
    products = read_table(spark, table_dir, "menu_products")
    parts = [
        tables.find_orphans(orders, customers, "customer_id", "customer_id", "order_changes", "order_id"),
        tables.find_orphans(orders, statuses, "status_id", "status_id", "order_changes", "order_id"),
        tables.find_orphans(items, orders, "order_id", "order_id", "order_item_changes", "order_item_id"),
        tables.find_orphans(items, products, "product_id", "product_id", "order_item_changes", "order_item_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_orc_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The customer table stored as an external ORC table, read back by name."""
    base = run_dir(spark, "write_orc_table")
    name = "customer_orc_" + base.rsplit("-", 1)[-1]
    return lake_sink.write_orc_table(
        spark, read_table(spark, table_dir, "customer_profiles"), name, f"{base}/customer"
    )


_SEC = "floor({c} / 1000.0)::BIGINT"

LIVE_CUSTOMER_SQL = f"""
SELECT customer_id, first_name, last_name, email, address, {_SEC.format(c='birthdate')} AS birthdate,
  TRY_CAST(gender AS TINYINT) AS gender, phone_number, {_SEC.format(c='created_at')} AS created_at
FROM customer_profiles
"""

LIVE_PRODUCT_SQL = """
SELECT CAST(product_id AS BIGINT) AS product_id, title, description,
  CAST(price AS BIGINT) AS price, CAST(vendor_id AS BIGINT) AS vendor_id FROM menu_products
"""

LIVE_ORDER_STATUS_SQL = f"""
SELECT CAST(status_id AS BIGINT) AS status_id, title, description,
  {_SEC.format(c='created_at')} AS created_at FROM order_status
"""

CONFORM_SCHEMA_SQL = """
SELECT order_id, customer_id, order_status, epoch_ms(created_at) AS created_at,
  epoch_ms(updated_at) AS updated_at
FROM legacy_order_changes WHERE customer_id IS NOT NULL AND order_status IS NOT NULL
"""

CONFORM_SCHEMA_REJECTS_SQL = """
SELECT order_id, customer_id, order_status, epoch_ms(created_at) AS created_at,
  epoch_ms(updated_at) AS updated_at
FROM legacy_order_changes WHERE customer_id IS NULL OR order_status IS NULL
"""

LIVE_CUSTOMER_REJECTS_SQL = """
SELECT * FROM customer_profiles WHERE gender IS NOT NULL AND TRY_CAST(gender AS TINYINT) IS NULL
"""

ASSIGN_IDS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY created_at, customer_id) AS surrogate_id
FROM customer_profiles
"""

CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT customer_id, column_name, rule FROM (
  SELECT customer_id, c.column_name, 'not_null' AS rule FROM customer_profiles,
    (SELECT unnest(['customer_id','first_name','last_name','email','address','birthdate',
                    'gender','phone_number','created_at']) AS column_name) c
  WHERE (c.column_name = 'customer_id' AND customer_id IS NULL)
     OR (c.column_name = 'first_name' AND first_name IS NULL)
     OR (c.column_name = 'last_name' AND last_name IS NULL)
     OR (c.column_name = 'email' AND email IS NULL)
     OR (c.column_name = 'address' AND address IS NULL)
     OR (c.column_name = 'birthdate' AND birthdate IS NULL)
     OR (c.column_name = 'gender' AND gender IS NULL)
     OR (c.column_name = 'phone_number' AND phone_number IS NULL)
     OR (c.column_name = 'created_at' AND created_at IS NULL)
  UNION ALL SELECT customer_id, 'first_name', 'max_length' FROM customer_profiles WHERE length(first_name) > 50
  UNION ALL SELECT customer_id, 'last_name', 'max_length' FROM customer_profiles WHERE length(last_name) > 50
  UNION ALL SELECT customer_id, 'email', 'max_length' FROM customer_profiles WHERE length(email) > 50
  UNION ALL SELECT customer_id, 'address', 'max_length' FROM customer_profiles WHERE length(address) > 200
  UNION ALL SELECT customer_id, 'phone_number', 'max_length' FROM customer_profiles WHERE length(phone_number) > 20
  UNION ALL SELECT customer_id, 'customer_id', 'primary_key' FROM customer_profiles
    GROUP BY customer_id HAVING count(*) > 1
)
"""

FIND_ORPHANS_SQL = """
SELECT 'order_changes' AS child_table, seq, order_id AS child_key, 'customer_id' AS fk_column, customer_id AS fk_value
FROM order_changes o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_changes', seq, order_id, 'status_id', CAST(status_id AS BIGINT)
FROM order_changes o WHERE status_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.status_id = o.status_id)
UNION ALL
SELECT 'order_item_changes', seq, order_item_id, 'order_id', order_id
FROM order_item_changes i WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_changes o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_item_changes', seq, order_item_id, 'product_id', product_id
FROM order_item_changes i WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM menu_products p WHERE p.product_id = i.product_id)
"""

WRITE_ORC_TABLE_SQL = "SELECT * FROM customer_profiles"
