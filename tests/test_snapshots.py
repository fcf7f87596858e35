"""A copy taken in chunks of a table that changes. All changes are made up for the test."""

from pyspark.sql import functions as F

from lakeshift.operators import snapshots

COLUMNS = "order_id bigint, status_id int, __op string, __EVENT_TS bigint, seq bigint"


def test_late_changes_neither_replace_nor_revive(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(list(rows), COLUMNS)
    target, marks = f"{tmp_path}/steps", [100, 200]
    chunks = {0: table((2, 5, "u", 90, 9)), 1: table((1, 3, "u", 150, 12))}  # order 4 was deleted at 80
    arrived = {
        0: table((1, 2, "u", 95, 8)),  # before its chunk is read
        1: table((2, 4, "u", 70, 5), (4, 1, "c", 60, 4), (6, 1, "c", 120, 10)),  # late ones, and a new order
        2: table((1, 3, "u", 150, 12), (3, 1, "c", 210, 14), (6, None, "d", 220, 15), (2, 6, "u", 230, 16), (2, 6, "u", 230, 16)),
    }
    for step in (0, 1, 1, 2):  # the second step is stored twice, as after a failure
        snapshots.store_step(step, target, arrived[step], chunks.get(step))
    copy = snapshots.read_copy(spark, target, marks, F.pmod("order_id", F.lit(2)), ["order_id"])
    rows = copy.select("order_id", "status_id", "__EVENT_TS", "origin").orderBy("order_id").collect()
    assert [tuple(r) for r in rows] == [(1, 3, 150, "snapshot"), (2, 6, 230, "change"), (3, 1, 210, "change")]
