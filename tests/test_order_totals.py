"""The live board of orders against a plain recomputation. All changes are made up for the tests."""

import random

from lakeshift.specs import ORDER_CHANGES_SCHEMA
from lakeshift.streaming import live, order_totals

ITEMS_SCHEMA = (
    "order_item_id bigint, order_id bigint, product_id bigint, quantity int, __op string, __EVENT_TS bigint, "
    "__KAFKA_EVENT_TS bigint, seq bigint"
)
PRICES = {1: 10, 2: 25}


def changes(seed=3):
    """Orders and items that change, move, repeat, lack parts and are deleted, in any order of arrival."""
    pick = random.Random(seed)
    orders = [(o, o * 7, pick.randint(1, 9), None, None, pick.choice("cuuud"), pick.randint(1, 5), 0, 1000 + i)
              for i, o in enumerate(pick.choices(range(12), k=40))]
    items = [(pick.randrange(25), pick.choice([None, *range(14)]), pick.choice([None, 1, 2, 3]), pick.choice([None, 0, 2, 5]),
              pick.choice("cuuud"), pick.randint(1, 6), 0, 2000 + i) for i in range(150)]
    orders += pick.choices(orders, k=8)
    items += pick.choices(items, k=30)
    pick.shuffle(orders)
    pick.shuffle(items)
    return orders, items


def board(orders, items):
    newest = lambda rows, when: {r[0]: r for r in sorted(rows, key=when)}
    totals = {}
    for _, order, product, quantity, op, *_ in newest(items, lambda r: (r[5], r[7])).values():
        if op != "d":
            count, amount, unpriced = totals.get(order, (0, 0, 0))
            known = quantity is not None and product in PRICES
            totals[order] = (count + 1, amount + (quantity * PRICES[product] if known else 0), unpriced + (not known))
    return sorted((o, r[1], r[2], *totals.get(o, (0, 0, 0)))
                  for o, r in newest(orders, lambda r: (r[6], r[8])).items() if r[5] != "d")


def test_board_equals_a_recomputation_after_each_part(spark, tmp_path):
    orders, items = changes()
    products = spark.createDataFrame(list(PRICES.items()), "product_id bigint, price bigint")
    stream = lambda name, schema: spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
    for part in range(3):  # items come before and after their orders
        new_orders, new_items = orders[part * 16 : part * 16 + 16], items[part * 60 : part * 60 + 60]
        spark.createDataFrame(new_orders, ORDER_CHANGES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/orders")
        spark.createDataFrame(new_items, ITEMS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/items")
        for _ in range(2):  # a restart without anything new changes nothing
            live.run_until_done(order_totals.stream_item_moves(
                stream("items", ITEMS_SCHEMA), products, f"{tmp_path}/moves", f"{tmp_path}/moves-log"))
            live.run_until_done(order_totals.stream_order_totals(
                stream("orders", ORDER_CHANGES_SCHEMA), stream("moves", order_totals.MOVES_SCHEMA),
                f"{tmp_path}/board", f"{tmp_path}/board-log"))
        rows = order_totals.read_order_totals(spark, f"{tmp_path}/board").collect()
        assert sorted(map(tuple, rows)) == board(orders[: part * 16 + 16], items[: part * 60 + 60])


def test_neighbouring_items_move_their_order_once_and_redeliveries_never(spark, tmp_path):
    items = [(i, 5, 1, 2, "c", 1, 0, i) for i in range(500)]
    for price in (10, 99):  # the second delivery finds another price
        spark.createDataFrame(items, ITEMS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/items")
        products = spark.createDataFrame([(1, price)], "product_id bigint, price bigint")
        live.run_until_done(order_totals.stream_item_moves(
            spark.readStream.schema(ITEMS_SCHEMA).parquet(f"{tmp_path}/items"), products, f"{tmp_path}/moves", f"{tmp_path}/log"))
        assert [tuple(row) for row in spark.read.parquet(f"{tmp_path}/moves").collect()] == [(5, 500, 10_000, 0)]
