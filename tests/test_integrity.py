"""Planted violations are found, and no others. The customer and order rows
are made up for the test."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakeshift.operators import tables
from lakeshift.specs import CUSTOMER_MAX_LENGTHS

CUSTOMER = (
    "customer_id bigint, first_name string, last_name string, email string, address string, "
    "birthdate bigint, gender smallint, phone_number string, created_at bigint"
)
COLUMNS = [c.split()[0] for c in CUSTOMER.split(", ")]


def customer(i, **over):
    row = dict(customer_id=i, first_name="Ana", last_name="Lee", email=f"a{i}@x.test",
               address="1 Road", birthdate=-86400000, gender=1, phone_number="+00 1",
               created_at=1_700_000_000_000 + i)
    row.update(over)
    return tuple(row[c] for c in COLUMNS)


def test_planted_constraint_violations(spark):
    rows = [
        customer(1),
        customer(2, address=None),
        customer(3, first_name="é" * 51),
        customer(4, first_name="é" * 50, address="line\nbreak" * 10),
        customer(5),
        customer(5, email=None),
        customer(6, phone_number="1" * 21, birthdate=None),
    ]
    df = spark.createDataFrame(rows, CUSTOMER)
    got = {tuple(r) for r in tables.check_constraints(
        df, "customer_id", not_null=COLUMNS, max_lengths=CUSTOMER_MAX_LENGTHS).collect()}
    assert got == {
        (2, "address", "not_null"),
        (3, "first_name", "max_length"),
        (5, "email", "not_null"),
        (5, "customer_id", "primary_key"),
        (6, "phone_number", "max_length"),
        (6, "birthdate", "not_null"),
    }


def test_narrow_gender_is_reported(spark):
    df = spark.createDataFrame([customer(1, gender=300), customer(2, gender=-128), customer(3, gender=None)],
                               CUSTOMER)
    out = tables.live_customer(df)
    genders = {r["customer_id"]: r["gender"] for r in out.table.collect()}
    assert genders == {1: None, 2: -128, 3: None}
    assert [r["customer_id"] for r in out.rejects.collect()] == [1]
    assert {r["customer_id"]: r["birthdate"] for r in out.table.collect()}[1] == -86400


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([(1, 10, 100), (2, None, 101), (3, 11, 102), (4, 11, 103)],
                                  "order_id bigint, customer_id bigint, seq bigint")
    parent = spark.createDataFrame([(10,), (None,)], "customer_id bigint")
    got = sorted(tuple(r) for r in tables.find_orphans(
        child, parent, "customer_id", "customer_id", "orders", "order_id").collect())
    assert got == [("orders", 102, 3, "customer_id", 11), ("orders", 103, 4, "customer_id", 11)]


TARGET = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_status", StringType()),
    StructField("created_at", TimestampType()),
])


@pytest.fixture(scope="module")
def legacy(spark):
    return spark.createDataFrame(
        [(1, 5, " Paid ", 1706811051649), (2, None, "created", 0), (3, 7, None, None)],
        "order_id int, customer_id int, order_status string, created_at bigint")


def test_conform_quarantines_required_nulls(legacy):
    out = tables.conform_schema(legacy, TARGET, on_null="error", required=("customer_id", "order_status"))
    kept = out.rows.collect()
    assert [r["order_id"] for r in kept] == [1]
    assert kept[0]["order_status"] == " Paid "
    assert str(kept[0]["created_at"]).endswith("18:10:51.649000") or kept[0]["created_at"].microsecond == 649000
    assert sorted(r["order_id"] for r in out.rejects.collect()) == [2, 3]


def test_conform_by_position_and_defaults(legacy):
    renamed = legacy.toDF("a", "b", "c", "d")
    out = tables.conform_schema(renamed, TARGET, by="position", on_null="default",
                                required=("customer_id",), defaults={"customer_id": -1})
    assert [r["customer_id"] for r in out.rows.orderBy("order_id").collect()] == [5, -1, 7]
    assert out.rows.schema == TARGET or [f.name for f in out.rows.schema.fields] == TARGET.fieldNames()


def test_conform_can_fail_the_job(legacy):
    out = tables.conform_schema(legacy, TARGET, on_null="raise", required=("customer_id",))
    with pytest.raises(Exception, match="required column"):
        out.rows.collect()


def test_defaults_fill_only_omitted_columns(spark):
    with_col = spark.createDataFrame([(1, None)], "order_id bigint, updated_at bigint")
    without = with_col.drop("updated_at")
    assert tables.apply_defaults(with_col, {"updated_at": 9}).first()["updated_at"] is None
    assert tables.apply_defaults(without, {"updated_at": 9}).first()["updated_at"] == 9
    now = tables.apply_defaults(without, {"loaded_at": F.current_timestamp()})
    assert now.first()["loaded_at"] is not None
