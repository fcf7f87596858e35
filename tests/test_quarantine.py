"""Records with faults of every kind. All records are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from lakeshift.streaming import live, quarantine

ROWS = {
    7: [{"name": "id", "type": "long", "nullable": False}, {"name": "size", "type": "int", "nullable": True},
        {"name": "name", "type": "string", "nullable": True}, {"name": "price", "type": "double"}],
    8: [],
}


def framed(text, schema_id=7, first=0):
    return bytes([first]) + schema_id.to_bytes(4, "big") + (text if isinstance(text, bytes) else text.encode())


def row(**fields):
    return framed(json.dumps({"before": None, "after": fields}))


CASES = [
    (None, None), (b"", "frame"), (b"\0\0\0\0", "frame"), (framed("{}", first=1), "frame"), (framed("{}", 9), "schema"),
    (framed("{}", 2**32 - 1), "schema"), (framed(""), "json"), (framed("[1]"), "json"), (framed('{"a": 1'), "json"),
    (framed("{} {}"), "json"), (framed("{}, {}"), "json"), (framed('{}, "b": 1'), "json"), (framed("{}} x"), "json"),
    (framed("{}] x"), "json"), (framed(b'{"a": "\xff"}'), "json"), (framed("null"), "json"), (framed(" {} \n"), None),
    (framed('{"after": null}'), None), (framed('{"after": {"x": 1}}', 8), None), (row(id=1), None), (row(), "field"),
    (row(id=None), "field"), (row(id="1"), "field"), (row(id=1.5), "field"), (row(id=2**70), "field"),
    (row(id=2**40, size=5, name="ü", price=2, more=[1]), None), (row(id=1, size=2**31), "field"), (row(id=1, name=5), "field"),
    (row(id=1, price=0.25, name=None), None), (row(id=1, price=True), "field"), (framed('{"after": "text"}'), "field"),
]


def test_each_fault_has_its_reason(spark):
    records = spark.createDataFrame([(i, value) for i, (value, _) in enumerate(CASES)], "offset int, value binary")
    found = records.select("offset", quarantine.record_problem(F.col("value"), ROWS).alias("reason")).collect()
    assert {r.offset: r.reason for r in found} == {i: reason for i, (_, reason) in enumerate(CASES)}


@pytest.mark.parametrize("batches", [1, 3])
def test_bad_records_do_not_stop_the_stream(spark, tmp_path, batches):
    records = spark.createDataFrame([(i, value) for i, (value, _) in enumerate(CASES)], "offset int, value binary")
    tables = [str(tmp_path / name) for name in ("sound", "quarantine")]
    for part in range(batches):
        records.where(F.col("offset") % batches == part).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = spark.readStream.schema(records.schema).parquet(str(tmp_path / "topic"))
        live.run_until_done(quarantine.split_records(stream, ROWS, *tables, str(tmp_path / "checkpoint")))
    found = quarantine.read_checked(spark, *tables).collect()
    assert sorted((r.offset, r.reason) for r in found) == [(i, reason) for i, (_, reason) in enumerate(CASES)]
    assert spark.read.parquet(tables[1]).where("reason IS NULL").count() == 0
