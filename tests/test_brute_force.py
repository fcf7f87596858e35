"""Random change rows, including NULLs, repeated rows, times before 1970 and
shuffled input order, checked against plain-Python versions of the rules.
The rows are made up for the test."""

import math
import random
from collections import defaultdict

import pytest

from helpers import CHANGE_SCHEMA
from lakeshift.operators import cdc, lifecycle
from lakeshift.operators.lifecycle import without_deletes
from lakeshift.specs import ALLOWED_PATHS, MILESTONES, TRANSITIONS


def make_rows(seed=7, orders=300):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for oid in range(orders):
        cid = rnd.choice([1, 2, 3, None])
        created = rnd.randint(-10**11, 2 * 10**12)
        path = rnd.choice(ALLOWED_PATHS + [[5, 7], [1, 2, 2, 3], [9]])
        t = created
        for status in path[: rnd.randint(1, len(path))]:
            seq += 1
            t += rnd.randint(-120_000, 900_000)
            upd = None if rnd.random() < 0.1 else t
            op = rnd.choice(["c", "u", "u", "r", "d"])
            row = (oid, cid, status if rnd.random() > 0.05 else None, created, upd, op, t, t + 5, seq)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA).repartition(7)


def floor_div(a, b):
    return None if a is None else math.floor(a / b)


def test_lifecycle_against_python(df, rows):
    groups = defaultdict(list)
    for r in rows:
        if r[5] != "d":
            groups[(r[0], r[1])].append(r)
    expected = {}
    for key, rs in groups.items():
        ms = {}
        for status, name in MILESTONES:
            vals = [(r[3] if status == 1 else r[4]) for r in rs if r[2] == status]
            vals = [v for v in vals if v is not None]
            ms[name] = max(vals) if vals else None
        by_status = dict(MILESTONES)
        durs = []
        for name, a, b in TRANSITIONS:
            x, y = ms[by_status[a]], ms[by_status[b]]
            durs.append(None if x is None or y is None else floor_div(y, 60000) - floor_div(x, 60000))
        secs = [None if ms[n] is None else floor_div(ms[n], 1000) for _, n in MILESTONES]
        expected[key] = (secs, durs)
    got = {}
    for r in lifecycle.order_lifecycle(without_deletes(df)).collect():
        secs = [None if r[n] is None else int(r[n].timestamp()) for _, n in MILESTONES]
        got[(r["order_id"], r["customer_id"])] = (secs, [r[n] for n, _, _ in TRANSITIONS])
    assert got == expected


def test_classify_against_python(df, rows):
    paths = defaultdict(list)
    for r in sorted((r for r in rows if r[5] != "d"), key=lambda r: (r[6], r[8])):
        paths[r[0]].append(r[2])
    expected = {}
    for oid, p in paths.items():
        if p in ALLOWED_PATHS:
            expected[oid] = "complete"
        elif any(len(p) < len(a) and a[: len(p)] == p for a in ALLOWED_PATHS):
            expected[oid] = "in_progress"
        else:
            expected[oid] = "invalid"
    got = {r["order_id"]: r["label"] for r in
           lifecycle.classify_paths(lifecycle.status_paths(without_deletes(df))).collect()}
    assert got == expected


def test_latest_and_numbering_against_python(df, rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[8] > latest[r[0]][8]:
            latest[r[0]] = r
    got = {r["order_id"]: tuple(r) for r in cdc.latest_by_key(df, ["order_id"]).collect()}
    assert got == latest
    numbered = cdc.sequence_changes(df)
    per_order = defaultdict(list)
    for r in numbered.collect():
        per_order[r["order_id"]].append((r["__EVENT_TS"], r["seq"], r["change_no"]))
    for oid, items in per_order.items():
        items.sort()
        assert [n for _, _, n in items] == list(range(1, len(items) + 1))


def test_input_order_does_not_matter(spark, rows):
    a = spark.createDataFrame(rows, CHANGE_SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), CHANGE_SCHEMA).repartition(3)
    for build in (lambda d: lifecycle.order_lifecycle(without_deletes(d)),
                  lambda d: lifecycle.status_paths(without_deletes(d))):
        assert sorted(map(repr, build(a).collect())) == sorted(map(repr, build(b).collect()))
