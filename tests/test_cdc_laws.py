"""Laws of the change operators over the real change table."""

from pyspark.sql import functions as F

from lakeshift.operators import cdc, tables
from lakeshift.session import read_table

ROW = ["customer_id", "status_id", "created_at", "updated_at"]


def test_insert_rejects_are_the_rest(spark, odd):
    items = read_table(spark, odd, "order_item_changes").where(F.col("__op").isin("c", "r")).select(
        "order_item_id", "order_id", "product_id", "quantity", "seq")
    result = cdc.insert_rows(items.limit(0), items, "order_item_id")
    assert result.table.count() + result.rejected.count() == items.count()
    assert result.table.groupBy("order_item_id").count().where("count > 1").count() == 0
    first = result.table.limit(3)
    again = cdc.insert_rows(result.table, first, "order_item_id")
    assert again.table.count() == result.table.count()
    assert again.rejected.count() == 3


def test_assign_ids_are_consecutive(spark, odd):
    profiles = read_table(spark, odd, "customer_profiles").dropDuplicates(["customer_id"])
    out = tables.assign_ids(profiles.select("customer_id", "created_at").repartition(5),
                            ["created_at", "customer_id"], start=10)
    ids = sorted(r[0] for r in out.select("surrogate_id").collect())
    assert ids == list(range(10, 10 + profiles.count()))
    ordered = [r[0] for r in out.orderBy("surrogate_id").select("customer_id").collect()]
    expected = [r[0] for r in profiles.orderBy("created_at", "customer_id").select("customer_id").collect()]
    assert ordered == expected


def test_update_by_key_ignores_unknown_and_sets_null(spark):
    target = spark.createDataFrame([(1, 5, 1, 100), (2, 6, 1, 100)],
                                   "order_id bigint, customer_id bigint, status_id int, updated_at bigint")
    updates = spark.createDataFrame([(1, 2, None, 10), (1, 3, 300, 9), (9, 4, 400, 11)],
                                    "order_id bigint, status_id int, updated_at bigint, seq bigint")
    out = {r["order_id"]: r for r in cdc.update_by_key(target, updates, "order_id",
                                                       ["status_id", "updated_at"]).collect()}
    assert set(out) == {1, 2}
    assert (out[1]["status_id"], out[1]["updated_at"]) == (2, None)
    assert (out[2]["status_id"], out[2]["updated_at"]) == (1, 100)


def test_sequence_first_n(spark, small):
    changes = read_table(spark, small, "order_changes")
    firsts = cdc.sequence_changes(changes, first_n=2)
    assert firsts.groupBy("order_id").count().where("count > 2").count() == 0
    assert firsts.select("order_id").distinct().count() == changes.select("order_id").distinct().count()


def test_numbers_like_a_window(spark, odd):
    from pyspark.sql import Window

    changes = read_table(spark, odd, "order_changes")
    w = Window.partitionBy("order_id").orderBy("__EVENT_TS", "seq")
    plain = changes.withColumn("change_no", F.row_number().over(w).cast("long"))
    key = ["order_id", "seq", "change_no"]
    a = sorted(map(tuple, cdc.sequence_changes(changes).select(*key).collect()))
    assert a == sorted(map(tuple, plain.select(*key).collect()))


def test_a_million_wide_rows_of_few_keys(spark):
    n = 1_000_000
    df = spark.range(n, numPartitions=8).selectExpr(
        "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN NULL ELSE id END AS order_id",
        "id * 7919 % 1000003 AS __EVENT_TS", "id AS seq", "md5(string(id)) AS note", "id % 5 AS kind")
    out = cdc.sequence_changes(df)
    per_key = out.groupBy("order_id").agg(
        F.count("*").alias("n"), F.countDistinct("change_no").alias("numbers"), F.max("change_no").alias("last"))
    assert out.count() == n
    assert per_key.where("n <> numbers OR n <> last").count() == 0
    assert out.where("order_id = 1").agg(F.corr("change_no", "__EVENT_TS")).first()[0] > 0.999

    ids = tables.assign_ids(df, ["__EVENT_TS", "seq"])
    assert ids.agg(F.countDistinct("surrogate_id"), F.min("surrogate_id"), F.max("surrogate_id")).first() == (n, 1, n)
