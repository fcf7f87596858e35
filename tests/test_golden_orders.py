"""Hand-worked order cases: minute boundaries, creation time, repeated and
NULL statuses, snapshot rows and redeliveries. The rows are made up for the
test."""

import pytest

from helpers import CHANGE_SCHEMA, ms
from lakeshift.operators import history, lifecycle
from lakeshift.operators.lifecycle import without_deletes

# (seq, order_id, customer_id, status_id, created_at, updated_at, op); made up.
GOLDEN = [
    (1, 1, 7, 1, "10:00:59", "10:00:59", "c"),
    (2, 1, 7, 2, "10:00:59", "10:01:00", "u"),
    (3, 1, 7, 3, "10:00:59", "10:12:30", "u"),
    (4, 1, 7, 5, "10:00:59", "10:18:00", "u"),
    (5, 1, 7, 7, "10:00:59", "10:24:59", "u"),
    (6, 1, 7, 9, "10:00:59", "10:35:01", "u"),
    (7, 2, 8, 1, "11:00:00", "10:40:00", "c"),
    (8, 2, 8, 2, "11:00:00", "11:06:00", "u"),
    (9, 2, 8, 4, "11:00:00", "11:12:00", "u"),
    (10, 2, 8, 2, "11:00:00", "11:20:00", "u"),
    (11, 3, 9, 1, "20:25:00", "20:25:00", "c"),
    (12, 3, 9, 2, "20:25:00", "20:31:00", "u"),
    (13, 4, 7, 5, "09:00:00", "09:20:00", "r"),
    (14, 5, 8, 1, "12:00:00", None, "c"),
    (15, 5, 8, 2, "12:00:00", "12:07:00", "u"),
    (16, 5, 8, 2, "12:00:00", "12:07:00", "u"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for seq, oid, cid, st, created, updated, op in GOLDEN:
        upd = ms(updated) if updated else None
        event = upd if upd is not None else ms(created)
        rows.append((oid, cid, st, ms(created), upd, op, event, event + 250, seq))
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_lifecycle_durations(golden):
    out = {r["order_id"]: r.asDict() for r in lifecycle.order_lifecycle(without_deletes(golden)).collect()}
    o1 = out[1]
    assert o1["from_creation_to_wait_to_payment"] == 1
    assert o1["from_wait_to_payment_to_paid"] == 11
    assert o1["from_paied_to_wait_to_approve"] == 6
    assert o1["from_wait_to_approve_to_approved"] == 6
    assert o1["from_approved_to_finalized"] == 11
    assert o1["from_approved_to_cancelled"] is None
    o2 = out[2]
    assert o2["from_creation_to_wait_to_payment"] == 20
    assert o2["from_wait_to_paymment_to_payment_cancelled"] == -8
    assert out[3]["from_creation_to_wait_to_payment"] == 6
    assert out[4]["creation_date"] is None
    assert all(out[4][c] is None for c, _, _ in lifecycle.TRANSITIONS)
    assert out[5]["from_creation_to_wait_to_payment"] == 7
    assert str(o1["creation_date"]) == "2024-02-01 10:00:59"


def test_minute_boundaries_differ_from_elapsed(spark):
    from lakeshift.functions.times import minutes_between

    df = spark.createDataFrame([(ms("10:00:59"), ms("10:01:00")), (ms("10:01:00"), ms("10:00:59")),
                                (None, ms("10:00:00"))], "a bigint, b bigint")
    got = df.select(minutes_between("a", "b").alias("x"),
                    minutes_between("a", "b", "elapsed").alias("y")).collect()
    assert [(r.x, r.y) for r in got] == [(1, 0), (-1, 0), (None, None)]


def test_status_history_keeps_nulls_and_repeats(spark, golden):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = {r["order_id"]: r for r in history.collect_status_history(without_deletes(golden)).collect()}
    assert out[1]["order_status_id_list"] == [1, 2, 3, 5, 7, 9]
    assert out[2]["order_status_id_list"] == [1, 2, 4, 2]
    assert out[5]["order_status_id_list"] == [1, 2, 2]
    assert out[5]["updated_at_list"][0] is None
    assert len(out[5]["updated_at_list"]) == 3
    dropped = history.collect_status_history(without_deletes(golden), keep_nulls=False)
    assert len(dropped.where("order_id = 5").first()["updated_at_list"]) == 2


def test_classify_labels(golden):
    paths = lifecycle.status_paths(without_deletes(golden))
    labels = {r["order_id"]: r["label"] for r in lifecycle.classify_paths(paths).collect()}
    assert labels == {1: "complete", 2: "invalid", 3: "in_progress", 4: "invalid", 5: "invalid"}


def test_history_join_drops_orders_without_items(spark, golden):
    items = spark.createDataFrame(
        [(1, 1, 4, 2, "c", 1), (2, 1, 9, 1, "c", 2), (3, 2, 4, 5, "c", 3), (4, 3, 1, 1, "c", 4),
         (5, 5, 2, 3, "c", 5)],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, __op string, seq bigint",
    )
    joined = history.join_history_items(
        history.collect_status_history(without_deletes(golden)), history.collect_order_items(items))
    got = {r["order_id"]: r["order_item_id_list"] for r in joined.collect()}
    assert got == {1: [1, 2], 2: [3], 3: [4], 5: [5]}
    left = history.join_history_items(
        history.collect_status_history(without_deletes(golden)), history.collect_order_items(items),
        how="left")
    assert left.where("order_id = 4").count() == 1


def test_explode_undoes_fold(golden):
    folded = history.collect_status_history(without_deletes(golden))
    back = history.explode_history(folded)
    assert back.count() == without_deletes(golden).count()
    pairs = sorted((r.order_id, r.pos, r.status_id) for r in back.where("order_id = 2").collect())
    assert pairs == [(2, 0, 1), (2, 1, 2), (2, 2, 4), (2, 3, 2)]


def test_explode_rejects_unequal_lists(spark):
    df = spark.createDataFrame([(1, "x", 2, [1, 2], ["a"])],
                               "order_id bigint, created_at string, customer_id bigint, "
                               "order_status_id_list array<int>, updated_at_list array<string>")
    with pytest.raises(Exception, match="differ in length"):
        history.explode_history(df).collect()
