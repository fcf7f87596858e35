"""The analyses against reference SQL and plain recomputation."""

from collections import defaultdict

import pytest
from helpers import assert_same_bag, duck
from pyspark.sql import functions as F

from lakeshift.functions.times import local_date
from lakeshift.operators import lifecycle
from lakeshift.plans import analysis
from lakeshift.session import read_table


@pytest.mark.parametrize("job, statement", [
    (analysis.order_backlog_by_hour, analysis.ORDER_BACKLOG_BY_HOUR_SQL),
    (analysis.history_coverage_report, analysis.HISTORY_COVERAGE_REPORT_SQL),
    (analysis.products_bought_together, analysis.PRODUCTS_BOUGHT_TOGETHER_SQL),
])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_analyses_match_their_statements(spark, request, folder, job, statement):
    table_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, table_dir).collect(), duck(table_dir).execute(statement).fetchall())


def test_late_rows_impact_matches_two_reports(spark, odd):
    changes = lifecycle.without_deletes(read_table(spark, odd, "order_changes")).withColumn(
        "day", local_date("__KAFKA_EVENT_TS")).withColumn("late", local_date("__EVENT_TS") < F.col("day"))
    found = {r.lake_day: (r.late_rows, r.new_rows, r.changed_rows) for r in analysis.late_rows_report_impact(spark, odd).collect()}
    days = sorted(found)
    assert {r.day for r in changes.select("day").distinct().collect()} == set(days)
    for day in days[:2] + sorted(days, key=found.get)[-3:]:
        until = changes.where(F.col("day") <= F.lit(day))
        on_time = until.where(~((F.col("day") == F.lit(day)) & F.col("late")))
        full, part = ({tuple(r)[:2]: tuple(r)[2:] for r in lifecycle.order_lifecycle(rows).collect()} for rows in (until, on_time))
        late = until.where((F.col("day") == F.lit(day)) & F.col("late")).count()
        assert found[day] == (late, len(full.keys() - part.keys()), sum(part[k] != full[k] for k in part))


def test_legacy_statuses_are_mapped(spark, small):
    known = {r.legacy_status: r.status_id for r in read_table(spark, small, "legacy_status_map").collect()}
    latest = defaultdict(lambda: None)
    for r in read_table(spark, small, "legacy_order_changes").where("__op <> 'd'").collect():
        status = known.get((r.order_status or "").strip().lower())
        if status == 3:
            latest[r.order_id, r.customer_id] = max(filter(None, [latest[r.order_id, r.customer_id], r.updated_at]), default=None)
    report = analysis.legacy_order_lifecycle(spark, small)
    paid = {(r.order_id, r.customer_id): r.t for r in report.select("order_id", "customer_id", F.unix_seconds("paied_date").alias("t")).collect()}
    assert {k: v for k, v in paid.items() if v} == {k: v // 1000 for k, v in latest.items() if v}


def test_versions_follow_each_other(spark, small):
    versions = analysis.user_version_history(spark, small)
    by_user = defaultdict(list)
    for r in versions.orderBy("id", "version").collect():
        by_user[r.id].append(r)
    assert len(by_user) > 10
    for rows in by_user.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.valid_to is not None and a.valid_to <= b.valid_from for a, b in zip(rows, rows[1:]))
        assert all(r.is_current == (r.valid_to is None) for r in rows)


def test_audit_counts_each_rule(spark, small):
    found = {(r.table_name, r.column_name, r.rule): (r.checked, r.violations) for r in analysis.audit_source_tables(spark, small).collect()}
    customers = read_table(spark, small, "customer_profiles").collect()
    products = read_table(spark, small, "menu_products").collect()
    assert found["customer", "address", "not_null"] == (len(customers), sum(r.address is None for r in customers))
    assert found["customer", "email", "max_length"] == (len(customers), sum(len(r.email) > 50 for r in customers))
    assert found["product", "description", "max_length"] == (len(products), sum(len(r.description or "") > 100 for r in products))
    assert ("product", "description", "not_null") not in found and found["vendor", "id", "unsigned"][1] == 0
    assert len(found) == 9 + 5 + 4 + 2 + 4 + 4 + 1
