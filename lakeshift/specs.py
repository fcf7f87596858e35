"""Domain preset: the order service's tables, statuses and lake layout."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Lake days are local days of the service's zone (UTC+03:30 all year).
LAKE_ZONE = "Asia/Tehran"

# Topic names of the order tables in the lake.
ORDERS_TOPIC = "shop.shopdb.orders"
ORDER_ITEMS_TOPIC = "shop.shopdb.order_item"

# Order statuses by id, as in the source database's status table.
STATUS_CREATED = 1
STATUS_WAIT_TO_PAYMENT = 2
STATUS_PAID = 3
STATUS_PAYMENT_CANCELLED = 4
STATUS_WAIT_TO_APPROVE = 5
STATUS_REJECTED = 6
STATUS_APPROVED = 7
STATUS_CANCELLED = 8
STATUS_FINALIZED = 9

# Milestone column per status id, in report order. The spellings are the
# report's published column names.
MILESTONES = [
    (1, "creation_date"),
    (2, "wait_to_payment_date"),
    (3, "paied_date"),
    (4, "payment_cancelled_date"),
    (5, "wait_to_approve_date"),
    (6, "rejected_date"),
    (7, "approved_date"),
    (8, "cancelled_date"),
    (9, "finalized_date"),
]

# Durations of the lifecycle report: (column, from status, to status).
TRANSITIONS = [
    ("from_creation_to_wait_to_payment", 1, 2),
    ("from_wait_to_payment_to_paid", 2, 3),
    ("from_wait_to_paymment_to_payment_cancelled", 2, 4),
    ("from_paied_to_wait_to_approve", 3, 5),
    ("from_wait_to_approve_ro_reject", 5, 6),
    ("from_wait_to_approve_to_approved", 5, 7),
    ("from_approved_to_finalized", 7, 9),
    ("from_approved_to_cancelled", 7, 8),
]

# The five status paths an order may follow.
ALLOWED_PATHS = [
    [1, 2, 4],
    [1, 2, 3, 5, 6],
    [1, 2, 3, 5, 7],
    [1, 2, 3, 5, 7, 9],
    [1, 2, 3, 5, 7, 8],
]

ORDER_CHANGE_COLUMNS = [
    "order_id", "customer_id", "status_id", "created_at", "updated_at",
    "__op", "__EVENT_TS", "__KAFKA_EVENT_TS", "seq",
]

ORDER_CHANGES_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("status_id", IntegerType()),
    StructField("created_at", LongType()),
    StructField("updated_at", LongType()),
    StructField("__op", StringType()),
    StructField("__EVENT_TS", LongType()),
    StructField("__KAFKA_EVENT_TS", LongType()),
    StructField("seq", LongType()),
])

ORDER_ITEM_CHANGES_SCHEMA = StructType([
    StructField("order_item_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("__op", StringType()),
    StructField("__EVENT_TS", LongType()),
    StructField("__KAFKA_EVENT_TS", LongType()),
    StructField("seq", LongType()),
])

TOPIC_RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Warehouse order history table (one row per order, day and customer).
WAREHOUSE_HISTORY_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("customer_id", LongType()),
    StructField("order_status_id_list", ArrayType(StringType())),
    StructField("updated_at_list", ArrayType(StringType())),
    StructField("order_item_id_list", ArrayType(LongType())),
    StructField("product_id_list", ArrayType(LongType())),
    StructField("quantity_list", ArrayType(LongType())),
])

# Source table rules of the customer table: column -> maximum length.
CUSTOMER_MAX_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 50,
    "address": 200,
    "phone_number": 20,
}
