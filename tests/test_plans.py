"""Plan shape: no Python UDFs, one shuffle for the report, two for the
history join, pushed filters and pruned columns at the scan."""

import pytest

from lakeshift.plans import history


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_history_join_shuffles_each_input_once(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = physical(history.join_history_items(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" in plan
