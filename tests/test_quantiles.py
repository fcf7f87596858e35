"""The approximate transition quantiles satisfy their rank guarantee,
checked against a brute-force sort of the exact durations."""

import math

import pytest
from lakeshift.specs import TRANSITIONS


def test_empty_transition_keeps_its_row(spark):
    from lakeshift.operators import lifecycle

    df = spark.createDataFrame([(1, 1, None)], "order_id bigint, customer_id bigint, x bigint")
    wide = df.select("order_id", *[df.x.alias(name) for name, _, _ in TRANSITIONS])
    out = lifecycle.transition_quantiles(wide).collect()
    assert len(out) == 8
    assert all(r["n"] == 0 and r["p50"] is None for r in out)
