"""Change envelopes: framing, registry evolution, unwrap modes, log
compaction, routing and the replica. The records are made up for the test."""

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakeshift.operators import cdc, envelopes
from lakeshift.sinks.topics import publish_to_files

TOPIC = "src_pg.public.items"
T0 = dt.datetime(2024, 2, 1, 10, 0, 0)

V1 = {"type": "envelope", "row": [{"name": "id", "type": "long", "nullable": False},
                                  {"name": "title", "type": "string", "nullable": True}],
      "fields": ["before", "after", "source", "op", "ts_ms"]}
V2 = {"type": "envelope", "row": V1["row"] + [{"name": "tier", "type": "string", "nullable": True}],
      "fields": V1["fields"]}


def frame(schema_id, env, magic=0):
    if env is None:
        return None
    return bytes([magic]) + struct.pack(">I", schema_id) + json.dumps(env).encode()


def env(op, before, after, ts):
    return {"before": before, "after": after,
            "source": {"db": "shop", "schema": "public", "table": "items", "ts_ms": ts - 100},
            "op": op, "ts_ms": ts}


# (offset, key id, schema id, envelope); made up for the test.
RECORDS = [
    (0, 1, 31, env("r", None, {"id": 1, "title": "a"}, 1000)),
    (1, 2, 31, env("c", None, {"id": 2, "title": "b"}, 2000)),
    (2, 1, 31, env("u", {"id": 1, "title": "a"}, {"id": 1, "title": None}, 3000)),
    (3, 2, 31, env("d", {"id": 2, "title": "b"}, None, 4000)),
    (4, 2, 31, None),
    (5, 3, 32, env("c", None, {"id": 3, "title": "c", "tier": "gold"}, 6000)),
]


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(
        [(31, f"{TOPIC}-value", 1, json.dumps(V1), T0), (32, f"{TOPIC}-value", 2, json.dumps(V2), T0)],
        "schema_id int, subject string, version int, definition string, registered_at timestamp")


def records_df(spark, rows=RECORDS, topic=TOPIC):
    data = [
        (json.dumps({"id": k}).encode(), frame(sid, e), topic, 0, off, T0 + dt.timedelta(hours=off))
        for off, k, sid, e in rows
    ]
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")


@pytest.fixture(scope="module")
def decoded(spark, registry):
    versions = envelopes.registry_schemas(registry, f"{TOPIC}-value")
    return envelopes.decode_envelopes(records_df(spark), versions, topics=[TOPIC])


def offsets(df):
    return sorted(r["offset"] for r in df.select("offset").collect())


def test_unwrap_drops_deletes_and_tombstones(decoded):
    assert offsets(envelopes.unwrap_envelope(decoded, "drop")) == [0, 1, 2, 5]


def test_rewrite_keeps_delete_as_before_row(decoded):
    out = envelopes.unwrap_envelope(decoded, "rewrite")
    assert offsets(out) == [0, 1, 2, 3, 5]
    flags = {r["offset"]: r["__deleted"] for r in out.collect()}
    assert [o for o, f in flags.items() if f == "true"] == [3]
    assert out.where("offset = 3").first()["_row"]["id"] == 2


def test_older_versions_read_as_newest(decoded):
    rows = {r["offset"]: r["after"] for r in decoded.where("after IS NOT NULL").collect()}
    assert rows[0]["tier"] is None and rows[5]["tier"] == "gold"
    assert rows[2]["title"] is None


def test_metadata_columns(decoded):
    out = envelopes.add_change_metadata(decoded).where("offset = 1").first()
    assert (out["__op"], out["__EVENT_TS"], out["__KAFKA_EVENT_TS"]) == ("c", 1900, 2000)


def test_bad_magic_byte_raises(spark, registry):
    # A deliberately corrupted frame (first byte 1), made up for the test.
    versions = envelopes.registry_schemas(registry, f"{TOPIC}-value")
    bad = spark.createDataFrame(
        [(b"{}", frame(31, env("c", None, {"id": 9}, 1), magic=1), TOPIC, 0, 9, T0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    with pytest.raises(Exception, match="byte 0"):
        envelopes.decode_envelopes(bad, versions, topics=[TOPIC]).collect()


def test_unknown_schema_id_raises(spark, registry):
    versions = envelopes.registry_schemas(registry, f"{TOPIC}-value")
    bad = records_df(spark, [(0, 1, 99, env("c", None, {"id": 1}, 1))])
    with pytest.raises(Exception, match="unknown schema id 99"):
        envelopes.decode_envelopes(bad, versions, topics=[TOPIC]).collect()


def test_other_topics_never_raise(spark, registry):
    versions = envelopes.registry_schemas(registry, f"{TOPIC}-value")
    other = records_df(spark, [(0, 1, 99, env("c", None, {"id": 1}, 1))], topic="elsewhere")
    mixed = other.unionByName(records_df(spark))
    out = envelopes.decode_envelopes(mixed, versions, topics=[TOPIC])
    assert out.where(F.col("after").isNotNull()).count() == 4


def test_incompatible_evolution_rejected(spark):
    changed = dict(V2, row=[{"name": "id", "type": "string", "nullable": False}])
    reg = spark.createDataFrame(
        [(31, "x-value", 1, json.dumps(V1), T0), (32, "x-value", 2, json.dumps(changed), T0)],
        "schema_id int, subject string, version int, definition string, registered_at timestamp")
    with pytest.raises(ValueError, match="changes the type"):
        envelopes.check_evolution(envelopes.registry_schemas(reg, "x-value"))
    dropped = dict(V2, row=[{"name": "title", "type": "string", "nullable": True}])
    reg = spark.createDataFrame(
        [(31, "y-value", 1, json.dumps(V1), T0), (32, "y-value", 2, json.dumps(dropped), T0)],
        "schema_id int, subject string, version int, definition string, registered_at timestamp")
    with pytest.raises(ValueError, match="removes required field"):
        envelopes.check_evolution(envelopes.registry_schemas(reg, "y-value"))


def test_compaction_and_tombstone_retention(spark):
    recs = records_df(spark)
    soon = F.lit(T0 + dt.timedelta(hours=6))
    assert offsets(cdc.compact_changelog(recs, soon, 24 * 3600)) == [2, 4, 5]
    later = F.lit(T0 + dt.timedelta(hours=40))
    assert offsets(cdc.compact_changelog(recs, later, 24 * 3600)) == [2, 5]


def test_expire_changelog(spark):
    recs = records_df(spark)
    as_of = F.lit(T0 + dt.timedelta(hours=4))
    assert offsets(cdc.expire_changelog(recs, as_of, 2)) == [2, 3, 4]
    assert offsets(cdc.expire_changelog(recs, as_of, -1)) == [0, 1, 2, 3, 4]


def test_route_needs_full_match(spark):
    df = spark.createDataFrame([("src_pg.public.users",), ("xsrc_pg.public.users",), ("other",)], "topic string")
    got = [r[0] for r in df.select(envelopes.route_topic("topic", r"src_pg\.([^.]+)\.(.*)", "staging.$1.$2")).collect()]
    assert got == ["staging.public.users", "xsrc_pg.public.users", "other"]
    sel = envelopes.select_topics(
        spark.createDataFrame([("src_pg.public.users",), ("src_pg.public.users_old",)], "topic string"),
        pattern=r"src_pg\.public\.(users|vendor)")
    assert [r[0] for r in sel.collect()] == ["src_pg.public.users"]


def test_encode_then_decode_round_trip(spark):
    from helpers import CHANGE_SCHEMA
    from lakeshift.specs import ORDER_CHANGES_SCHEMA

    rows = [(1, 7, 1, 10, None, "c", 10, 11, 100), (1, 7, 2, 10, 20, "u", 20, 21, 101)]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    rec = envelopes.encode_changes(df, ["order_id"], "t", num_partitions=4)
    assert rec.select("partition").distinct().count() == 1
    assert rec.first()["key"] == b'{"order_id":1}'
    back = rec.select(F.from_json(F.col("value").cast("string"), ORDER_CHANGES_SCHEMA).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert b'"updated_at":null' in rec.where("seq = 100").first()["value"]


def test_published_records_are_not_sorted_by_partition(spark, tmp_path, monkeypatch):
    """A file is open for each partition while the records are written; without that, Spark sorts them in memory."""
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: (seen.append(int(spark.conf.get(setting))), write(*args)))
    before = spark.conf.get(setting)
    path = publish_to_files(spark.range(200), ["id"], "t", f"{tmp_path}/records", 5)
    assert seen == [5] and spark.conf.get(setting) == before
    back = spark.read.parquet(path)
    assert back.select("partition").distinct().count() == 5
    assert sorted(bytes(row.value) for row in back.collect()) == sorted(b'{"id":%d}' % i for i in range(200))


def test_decoding_runs_on_a_stream(spark, registry, tmp_path):
    src = str(tmp_path / "records")
    records_df(spark).write.parquet(src)
    versions = envelopes.registry_schemas(registry, f"{TOPIC}-value")
    stream = spark.readStream.schema(records_df(spark).schema).parquet(src)
    rows = envelopes.unwrap_envelope(envelopes.decode_envelopes(stream, versions, topics=[TOPIC]), "rewrite")
    q = (rows.select("offset", "__deleted").writeStream.format("memory").queryName("decoded_stream")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r["offset"], r["__deleted"]) for r in spark.sql("SELECT * FROM decoded_stream").collect())
    assert got == [(0, "false"), (1, "false"), (2, "false"), (3, "true"), (5, "false")]
