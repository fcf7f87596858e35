"""Jobs around the people who order: one record per person, one document per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import cdc, envelopes, lifecycle
from lakeshift.operators.graphs import connected_components
from lakeshift.plans.topics import VENDOR_TOPIC, decoded_topic
from lakeshift.session import read_table, use_utc


def _current(changes: DataFrame, key: str, *columns: str) -> DataFrame:
    """``columns`` of each key's newest change by source time; deleted keys are left out."""
    rows = changes.select(key, *columns, "__op", "__EVENT_TS", "seq")
    newest = cdc.latest_by_key(rows, [key], ["__EVENT_TS", "seq"])
    return lifecycle.without_deletes(newest).select(key, *columns)


def people(profiles: DataFrame) -> DataFrame:
    """Which accounts belong to one person: (customer_id, person_id), the person being its smallest account.

    Accounts that share an email or a phone number are one person's, also over
    a chain of other accounts. Emails count without case and outer white space,
    phone numbers without any; null and empty ones match nothing. An account is
    linked to the smallest one with the same contact, not to all of them, so a
    contact that many accounts share costs one link for each.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    phone = F.regexp_replace("phone_number", r"\s", "")
    contact = F.explode(F.array(F.struct(F.lit("email").alias("kind"), email.alias("value")),
                                F.struct(F.lit("phone").alias("kind"), phone.alias("value"))))
    contacts = profiles.select("customer_id", contact.alias("contact")).where("contact.value <> ''")
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    links = contacts.join(first, "contact").select(F.col("customer_id").alias("a"), "b")
    found = connected_components(links).select(F.col("node").alias("customer_id"), "component")
    return profiles.select("customer_id").distinct().join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def merge_duplicate_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per account, its person, the person's number of accounts, and the orders placed with any of them.

    Orders are counted per account before they are joined, so an account with
    a large share of all orders is one row there.
    """
    changes = read_table(spark, table_dir, "order_changes")
    orders = _current(changes, "order_id", "customer_id").groupBy("customer_id").agg(F.count("*").alias("orders"))
    accounts = people(read_table(spark, table_dir, "customer_profiles")).checkpoint()
    totals = accounts.join(orders, "customer_id", "left").groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    return accounts.join(totals, "person_id").select("customer_id", "person_id", "accounts", "orders")


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE contacts AS (
  SELECT customer_id, 'email' AS kind, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS contact FROM customer_profiles
  UNION SELECT customer_id, 'phone', regexp_replace(phone_number, '\s', '', 'g') FROM customer_profiles
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM contacts a JOIN contacts b ON a.kind = b.kind AND a.contact = b.contact AND a.contact <> ''
), reached AS (
  SELECT customer_id AS a, customer_id AS b FROM customer_profiles
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), people AS (
  SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a
), states AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY __EVENT_TS DESC, seq DESC) = 1
), totals AS (
  SELECT person_id, count(DISTINCT p.customer_id) AS accounts, count(DISTINCT order_id) AS orders
  FROM people p LEFT JOIN (SELECT * FROM states WHERE __op IS DISTINCT FROM 'd') s ON s.customer_id = p.customer_id
  GROUP BY person_id
)
SELECT customer_id, person_id, accounts, orders FROM people JOIN totals USING (person_id)
"""


def _vendor_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """The name in each vendor's last record; null where that is a delete."""
    records, _ = decoded_topic(spark, table_dir, VENDOR_TOPIC)
    name = F.when(~F.col("op").eqNullSafe("d"), F.col("after.title"))
    return records.groupBy(envelopes.record_key_field("id").cast("long").alias("vendor_id")).agg(
        F.max_by(name, F.struct("offset", "partition")).alias("vendor"))


def order_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """One document per order: its status, its customer, and its items with their products and vendors.

    References that lead nowhere leave nulls and drop nothing; an order without
    items has an empty list. Products get their vendor before items get their
    product, so the items, by far the longer table, are joined once.
    """
    use_utc(spark)
    menu = read_table(spark, table_dir, "menu_products").select(
        "product_id", F.col("title").alias("product"), "price", "vendor_id")
    menu = menu.join(_vendor_names(spark, table_dir), "vendor_id", "left")
    changes = read_table(spark, table_dir, "order_item_changes")
    items = _current(changes, "order_item_id", "order_id", "product_id", "quantity").where("order_id IS NOT NULL")
    item = F.struct("order_item_id", "product_id", "product", "vendor", "quantity", "price")
    baskets = items.join(menu, "product_id", "left").groupBy("order_id").agg(F.array_sort(F.collect_list(item)).alias("items"))

    statuses = read_table(spark, table_dir, "order_status").select("status_id", F.col("title").alias("status"))
    customer = F.struct("first_name", "last_name", "email", "phone_number", "address")
    customers = read_table(spark, table_dir, "customer_profiles").select("customer_id", customer.alias("customer"))
    orders = _current(read_table(spark, table_dir, "order_changes"), "order_id", "customer_id", "status_id", "created_at")
    whole = orders.join(statuses, "status_id", "left").join(customers, "customer_id", "left").join(baskets, "order_id", "left")
    none = F.array().cast(baskets.schema["items"].dataType)
    return whole.select(
        "order_id", F.timestamp_millis("created_at").alias("created_at"), "status", "customer_id", "customer",
        F.coalesce("items", none).alias("items"))


ORDER_DOCUMENTS_SQL = """
WITH vendors AS (
  SELECT CAST(json_extract_string(decode(key), '$.id') AS BIGINT) AS vendor_id,
    CASE WHEN json_extract_string(decode(value[6:]), '$.op') <> 'd'
      THEN json_extract_string(decode(value[6:]), '$.after.title') END AS vendor
  FROM topic_records WHERE topic = 'src_pg.public.vendor'
  QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY "offset" DESC) = 1
), items AS (
  SELECT * FROM order_item_changes
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY __EVENT_TS DESC, seq DESC) = 1
), baskets AS (
  SELECT i.order_id, list({'order_item_id': i.order_item_id, 'product_id': i.product_id, 'product': m.title,
    'vendor': v.vendor, 'quantity': i.quantity, 'price': m.price} ORDER BY i.order_item_id) AS items
  FROM items i LEFT JOIN menu_products m ON m.product_id = i.product_id LEFT JOIN vendors v ON v.vendor_id = m.vendor_id
  WHERE i.__op IS DISTINCT FROM 'd' GROUP BY i.order_id
), orders_now AS (
  SELECT * FROM order_changes
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY __EVENT_TS DESC, seq DESC) = 1
)
SELECT o.order_id, epoch_ms(o.created_at) AS created_at, s.title AS status, o.customer_id,
  CASE WHEN c.customer_id IS NOT NULL THEN {'first_name': c.first_name, 'last_name': c.last_name, 'email': c.email,
    'phone_number': c.phone_number, 'address': c.address} END AS customer,
  coalesce(b.items, []) AS items
FROM orders_now o LEFT JOIN order_status s ON s.status_id = o.status_id
  LEFT JOIN customer_profiles c ON c.customer_id = o.customer_id LEFT JOIN baskets b ON b.order_id = o.order_id
WHERE o.__op IS DISTINCT FROM 'd'
"""
