"""Avro values against a plain encoder. All rows are made up for the tests."""

import datetime as dt
import json
import random
import struct

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lakeshift.functions.avro import decode_avro, encode_avro, parse_schema, spark_type

INNER = {"type": "record", "name": "Inner", "fields": [{"name": "a", "type": "long"}, {"name": "b", "type": ["string", "null"]}]}
SCHEMA = json.dumps({"type": "record", "name": "Row", "fields": [
    {"name": "id", "type": "long"},
    {"name": "small", "type": ["null", "int"], "default": None},
    {"name": "text", "type": ["null", "string"]},
    {"name": "ratio", "type": ["null", "double"]},
    {"name": "part", "type": "float"},
    {"name": "yes", "type": ["null", "boolean"]},
    {"name": "day", "type": ["null", {"type": "int", "logicalType": "date"}]},
    {"name": "at", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}]},
    {"name": "at_millis", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "raw", "type": "bytes"},
    {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["x", "y"]}},
    {"name": "before", "type": ["null", INNER]},
    {"name": "after", "type": ["null", "Inner"]},
]})
EPOCH = dt.datetime(1970, 1, 1)


def number(n):
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def text(s):
    data = s if isinstance(s, bytes) else s.encode()
    return number(len(data)) + data


def optional(value, write, null=0):
    return number(null) if value is None else number(1 - null) + write(value)


def inner(r):
    return number(r[0]) + optional(r[1], text, null=1)


def plain(r):
    """One row, field by field."""
    since = lambda t: (t - EPOCH) // dt.timedelta(microseconds=1)
    return b"\0" + (7).to_bytes(4, "big") + b"".join([
        number(r[0]), optional(r[1], number), optional(r[2], text), optional(r[3], lambda x: struct.pack("<d", x)),
        struct.pack("<f", r[4]), optional(r[5], lambda x: bytes([x])), optional(r[6], lambda x: number((x - EPOCH.date()).days)),
        optional(r[7], lambda x: number(since(x))), number(since(r[8]) // 1000), text(r[9]), number("xy".index(r[10])),
        optional(r[11], inner), optional(r[12], inner),
    ])


def random_rows(n=400, seed=4):
    pick = random.Random(seed)
    maybe = lambda make: make() if pick.random() < 0.7 else None
    integer = lambda bits: pick.choice([0, -1, 2 ** (bits - 1) - 1, -(2 ** (bits - 1)), pick.randint(-100, 100), pick.getrandbits(bits - 2)])
    some_text = lambda: "".join(pick.choices("ab é漢😀\0", k=pick.choice([0, 1, 5, 200])))
    nested = lambda: (integer(64), maybe(some_text))
    moment = lambda: EPOCH + dt.timedelta(microseconds=pick.randint(-(10**15), 10**16))
    return [(
        integer(64), maybe(lambda: integer(32)), maybe(some_text), maybe(lambda: pick.choice([0.0, -1.5, 1e300, pick.random()])),
        float(pick.randint(-9, 9)), maybe(lambda: pick.random() < 0.5), maybe(lambda: moment().date()), maybe(moment),
        moment().replace(microsecond=pick.randrange(1000) * 1000), some_text().encode(), pick.choice("xy"), maybe(nested), maybe(nested),
    ) for _ in range(n)]


def test_rows_survive_both_ways(spark):
    rows = random_rows()
    table = spark.createDataFrame(rows, spark_type(parse_schema(SCHEMA))).repartition(3)
    written = table.select(F.struct("*").alias("row")).withColumn("value", encode_avro(F.col("row"), 7, SCHEMA))
    assert sorted(bytes(r.value) for r in written.select("value").collect()) == sorted(map(plain, rows))
    values = spark.createDataFrame([(plain(r),) for r in rows] + [(None,)], "value binary").repartition(2)
    read = values.select(decode_avro("value", {7: SCHEMA}).alias("row"))
    assert sorted(read.where("row is not null").select("row.*").collect(), key=repr) == sorted(table.collect(), key=repr)
    assert read.where("row is null").count() == 1
    assert values.limit(0).select(decode_avro("value", {7: SCHEMA})).collect() == []


def test_older_schemas_are_read_as_the_newest(spark):
    old = json.dumps({"type": "record", "name": "R", "fields": [{"name": "id", "type": "long"}, {"name": "gone", "type": "string"}]})
    new = json.dumps({"type": "record", "name": "R", "fields": [{"name": "tier", "type": ["null", "string"]}, {"name": "id", "type": "long"}]})
    frame = lambda schema_id, body: (b"\0" + schema_id.to_bytes(4, "big") + body,)
    rows = [frame(1, number(5) + text("x")), frame(300, optional("gold", text) + number(6)), frame(1, number(7) + text(""))]
    read = spark.createDataFrame(rows, "value binary").coalesce(1).select(decode_avro("value", {1: old, 300: new}).alias("r")).select("r.*")
    assert [tuple(r) for r in read.collect()] == [(None, 5), ("gold", 6), (None, 7)]


@pytest.mark.parametrize("value, problem", [
    (b"\1\0\0\0\1\2", "byte 0"), (b"\0\0\0\0\2\2", "unknown schema id 2"), (b"\0\0\0\0\1", "ends within"),
    (b"\0\0", "ends within"), (b"\0\0\0\0\1\2\2", "longer than"), (b"\0\0\0\0\1" + b"\xff" * 11, "more than ten bytes"),
])
def test_bad_values_are_errors(spark, value, problem):
    schema = json.dumps({"type": "record", "name": "R", "fields": [{"name": "id", "type": "long"}]})
    with pytest.raises(PythonException, match=problem):
        spark.createDataFrame([(value,)], "value binary").select(decode_avro("value", {1: schema})).collect()


@pytest.mark.parametrize("kind", [["null", "int", "string"], {"type": "array", "items": "int"}])
def test_unsupported_types_are_named(kind):
    with pytest.raises(ValueError, match="Avro type|unions"):
        parse_schema(json.dumps({"type": "record", "name": "R", "fields": [{"name": "x", "type": kind}]}))
