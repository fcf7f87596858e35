"""Jobs over raw change-topic records: decoding, envelope handling, log
compaction and retention, and the live user and vendor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import cdc, envelopes, tables
from lakeshift.plans.params import utc_timestamp
from lakeshift.session import read_table, run_dir, use_utc
from lakeshift.sinks import lake as lake_sink
from lakeshift.sinks.tables import append_evolving, read_target

USERS_TOPIC = "src_pg.public.users"
VENDOR_TOPIC = "src_pg.public.vendor"
PRODUCT_TOPIC = "src_pg.public.product"


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "topic_records")


def _registry(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "value_schemas")


def topic_versions(spark: SparkSession, table_dir: str, topic: str) -> list[envelopes.ValueSchema]:
    """Registered value schemas of one topic, oldest first."""
    return envelopes.registry_schemas(_registry(spark, table_dir), envelopes.subject_for(topic))


def decoded_topic(spark: SparkSession, table_dir: str, topic: str) -> tuple[DataFrame, list[str]]:
    """One topic's records decoded with its registry subject; and its row fields."""
    versions = topic_versions(spark, table_dir, topic)
    recs = envelopes.select_topics(_records(spark, table_dir), topics=[topic])
    return envelopes.decode_envelopes(recs, versions, topics=[topic]), envelopes.row_fields(versions)


def decode_records(spark: SparkSession, table_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Typed change rows of one topic, dispatched on each value's schema id."""
    dec, fields = decoded_topic(spark, table_dir, topic)
    dec = dec.where(F.col("value").isNotNull())
    return dec.select(
        "partition", "offset",
        envelopes.record_key_field("id").cast("long").alias("key_id"),
        "schema_id", "op", "ts_ms",
        F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("before.id").alias("before_id"),
        *[F.col(f"after.`{f}`").alias(f) for f in fields],
    )


def unwrap_envelope(spark: SparkSession, table_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """The new row of each user change; tombstones, deletes and events dropped."""
    dec, fields = decoded_topic(spark, table_dir, topic)
    rows = envelopes.unwrap_envelope(dec, deletes="drop")
    return rows.select("partition", "offset", *envelopes.row_columns(rows, fields))


def add_change_metadata(spark: SparkSession, table_dir: str, topic: str = VENDOR_TOPIC) -> DataFrame:
    """Vendor changes with their operation and times as ``__`` columns."""
    dec, fields = decoded_topic(spark, table_dir, topic)
    rows = envelopes.add_change_metadata(envelopes.unwrap_envelope(dec, deletes="keep"))
    return rows.select(
        "offset", *envelopes.row_columns(rows, fields), "__op", "__EVENT_TS", "__KAFKA_EVENT_TS"
    )


def rewrite_deletes(spark: SparkSession, table_dir: str, topic: str = PRODUCT_TOPIC) -> DataFrame:
    """Product changes with deletes kept as their old row and flagged."""
    dec, fields = decoded_topic(spark, table_dir, topic)
    rows = envelopes.unwrap_envelope(dec, deletes="rewrite")
    return rows.select("offset", *envelopes.row_columns(rows, fields), "__deleted")


def drop_tombstones(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record except tombstones."""
    return envelopes.drop_tombstones(_records(spark, table_dir))


def drop_deletes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record except delete events."""
    return envelopes.drop_deletes(_records(spark, table_dir))


def filter_tables(
    spark: SparkSession, table_dir: str, include: str = r"public\.(users|vendor)"
) -> DataFrame:
    """Row changes of source tables fully matching ``include``."""
    return envelopes.filter_tables(_records(spark, table_dir), include)


def name_topics(spark: SparkSession, table_dir: str, prefix: str = "src_pg") -> DataFrame:
    """Each record's topic name derived from its envelope source."""
    named = envelopes.name_topics(envelopes.drop_tombstones(_records(spark, table_dir)), prefix)
    return named.select("partition", "offset", "topic", "topic_name")


ROUTE_REGEX = r"^src_pg\.([^.]+)\.(.*)$"
ROUTE_REPLACEMENT = "staging.public.$2"


def route_topics(
    spark: SparkSession,
    table_dir: str,
    regex: str = ROUTE_REGEX,
    replacement: str = ROUTE_REPLACEMENT,
) -> DataFrame:
    """Target table name of each distinct topic."""
    topics = _records(spark, table_dir).select("topic").distinct()
    return topics.select("topic", envelopes.route_topic("topic", regex, replacement).alias("target"))


def compact_changelog(
    spark: SparkSession,
    table_dir: str,
    as_of: str = "2024-03-01 00:00:00",
    tombstone_hours: int = 24,
) -> DataFrame:
    """The topic log after compaction as of ``as_of``."""
    return cdc.compact_changelog(
        _records(spark, table_dir), utc_timestamp(as_of), tombstone_hours * 3600
    )


def expire_changelog(
    spark: SparkSession,
    table_dir: str,
    as_of: str = "2024-02-20 00:00:00",
    retention_hours: int = 168,
) -> DataFrame:
    """The topic log after retention as of ``as_of``."""
    return cdc.expire_changelog(_records(spark, table_dir), utc_timestamp(as_of), retention_hours)


def read_evolved(spark: SparkSession, table_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """User rows of every schema version read as the newest version."""
    dec, fields = decoded_topic(spark, table_dir, topic)
    rows = dec.where(F.col("after").isNotNull())
    return rows.select("schema_id", "offset", *[F.col(f"after.`{f}`").alias(f) for f in fields])


def live_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live user table from the users topic (inserts and updates)."""
    dec, fields = decoded_topic(spark, table_dir, USERS_TOPIC)
    rows = dec.where(F.col("op").isin("r", "c", "u"))
    return tables.live_user(rows.select(*[F.col(f"after.`{f}`").alias(f) for f in fields]))


def live_vendor(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live vendor table from the vendor topic (inserts and updates)."""
    dec, fields = decoded_topic(spark, table_dir, VENDOR_TOPIC)
    rows = dec.where(F.col("op").isin("r", "c", "u"))
    return tables.live_vendor(rows.select(*[F.col(f"after.`{f}`").alias(f) for f in fields]))


def archive_avro(spark: SparkSession, table_dir: str) -> DataFrame:
    """All topic records archived as Avro by topic and partition, read back."""
    use_utc(spark)
    path = f"{run_dir(spark, 'archive_avro')}/records"
    lake_sink.archive_avro(spark, _records(spark, table_dir), path)
    return lake_sink.read_avro_archive(spark, path)


def evolve_target(spark: SparkSession, table_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """User rows appended in daily batches (UTC day of the record time) to a
    target created by the first batch. A batch carries the fields of the
    schema versions its records were written with, so columns that appear
    later (``tier``) are added as nullable when they first arrive.

    The topic is decoded once and staged partitioned by day; each batch then
    reads only its own day's partition.
    """
    use_utc(spark)
    versions = topic_versions(spark, table_dir, topic)
    by_id = {v.schema_id: [f.name for f in v.row.fields] for v in versions}
    dec, fields = decoded_topic(spark, table_dir, topic)
    base = run_dir(spark, "evolve_target")
    staged_path, target = f"{base}/staged", f"{base}/target"
    dec.where(F.col("after").isNotNull()).select(
        F.date_format("timestamp", "yyyy-MM-dd").alias("_day"), "schema_id",
        *[F.col(f"after.`{f}`").alias(f) for f in fields],
    ).write.partitionBy("_day").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    batches = staged.groupBy("_day").agg(F.collect_set("schema_id").alias("ids")).orderBy("_day")
    schema = None
    for day, ids in batches.collect():
        present = [f for f in fields if any(f in by_id[i] for i in ids)]
        batch = staged.where(F.col("_day") == F.lit(day)).select(*present)
        schema = append_evolving(spark, batch, target, schema)
    return read_target(spark, target).select(*fields)


# DuckDB statements for the record jobs that need no JSON decoding.

DROP_TOMBSTONES_SQL = "SELECT * FROM topic_records WHERE value IS NOT NULL"

ROUTE_TOPICS_SQL = r"""
SELECT DISTINCT topic,
  CASE WHEN regexp_full_match(topic, '^src_pg\.([^.]+)\.(.*)$')
       THEN 'staging.public.' || regexp_extract(topic, '^src_pg\.([^.]+)\.(.*)$', 2)
       ELSE topic END AS target
FROM topic_records
"""

EXPIRE_CHANGELOG_SQL = """
SELECT * FROM topic_records
WHERE "timestamp" <= TIMESTAMPTZ '2024-02-20 00:00:00+00'
  AND "timestamp" >= TIMESTAMPTZ '2024-02-20 00:00:00+00' - INTERVAL 168 HOURS
"""

COMPACT_CHANGELOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM topic_records WHERE "timestamp" <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
) WHERE rn = 1
  AND NOT (value IS NULL AND "timestamp" < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 24 HOURS)
"""

_BODY = "substr(decode(value), 6)"
_USER_FIELDS = [("id", "BIGINT"), ("first_name", "VARCHAR"), ("last_name", "VARCHAR"),
                ("email", "VARCHAR"), ("address", "VARCHAR"), ("birthdate", "BIGINT"),
                ("gender", "INTEGER"), ("phone_number", "VARCHAR"), ("created_at", "BIGINT"),
                ("tier", "VARCHAR")]


def _json_fields(side: str, fields) -> str:
    return ", ".join(
        f"CAST(json_extract_string({_BODY}, '$.{side}.{name}') AS {t}) AS {name}" for name, t in fields
    )


_OP = f"json_extract_string({_BODY}, '$.op')"

DECODE_RECORDS_SQL = f"""
SELECT "partition", "offset", CAST(json_extract_string(decode(key), '$.id') AS BIGINT) AS key_id,
  ascii(substr(decode(value), 5, 1)) AS schema_id,
  {_OP} AS op, CAST(json_extract_string({_BODY}, '$.ts_ms') AS BIGINT) AS ts_ms,
  CAST(json_extract_string({_BODY}, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
  CAST(json_extract_string({_BODY}, '$.before.id') AS BIGINT) AS before_id,
  {_json_fields('after', _USER_FIELDS)}
FROM topic_records WHERE topic = 'src_pg.public.users' AND value IS NOT NULL
"""

UNWRAP_ENVELOPE_SQL = f"""
SELECT "partition", "offset", {_json_fields('after', _USER_FIELDS)}
FROM topic_records WHERE topic = 'src_pg.public.users' AND value IS NOT NULL
  AND {_OP} IS NOT NULL AND {_OP} <> 'd'
"""

READ_EVOLVED_SQL = f"""
SELECT ascii(substr(decode(value), 5, 1)) AS schema_id, "offset", {_json_fields('after', _USER_FIELDS)}
FROM topic_records WHERE topic = 'src_pg.public.users' AND value IS NOT NULL
  AND json_extract({_BODY}, '$.after') IS NOT NULL AND json_type(json_extract({_BODY}, '$.after')) <> 'NULL'
"""

LIVE_USER_SQL = f"""
SELECT CAST(json_extract_string({_BODY}, '$.after.id') AS BIGINT) AS id,
  json_extract_string({_BODY}, '$.after.first_name') AS first_name,
  json_extract_string({_BODY}, '$.after.last_name') AS last_name,
  json_extract_string({_BODY}, '$.after.email') AS email,
  json_extract_string({_BODY}, '$.after.address') AS address,
  floor(CAST(json_extract_string({_BODY}, '$.after.birthdate') AS BIGINT) / 1000.0)::BIGINT AS birthdate,
  TRY_CAST(json_extract_string({_BODY}, '$.after.gender') AS TINYINT) AS gender,
  json_extract_string({_BODY}, '$.after.phone_number') AS phone_number,
  floor(CAST(json_extract_string({_BODY}, '$.after.created_at') AS BIGINT) / 1000.0)::BIGINT AS created_at
FROM topic_records WHERE topic = 'src_pg.public.users' AND value IS NOT NULL
  AND {_OP} IN ('r', 'c', 'u')
"""

_VENDOR_FIELDS = [("id", "BIGINT"), ("title", "VARCHAR"), ("description", "VARCHAR"),
                  ("email", "VARCHAR"), ("address", "VARCHAR"), ("created_at", "BIGINT")]

ADD_CHANGE_METADATA_SQL = f"""
SELECT "offset",
  {", ".join(f"CAST(json_extract_string({_BODY}, CASE WHEN {_OP} = 'd' THEN '$.before.{n}' ELSE '$.after.{n}' END) AS {t}) AS {n}" for n, t in _VENDOR_FIELDS)},
  {_OP} AS __op, CAST(json_extract_string({_BODY}, '$.source.ts_ms') AS BIGINT) AS __EVENT_TS,
  CAST(json_extract_string({_BODY}, '$.ts_ms') AS BIGINT) AS __KAFKA_EVENT_TS
FROM topic_records WHERE topic = 'src_pg.public.vendor' AND value IS NOT NULL AND {_OP} IS NOT NULL
"""

LIVE_VENDOR_SQL = f"""
SELECT CAST(json_extract_string({_BODY}, '$.after.id') AS BIGINT) AS id,
  json_extract_string({_BODY}, '$.after.title') AS title,
  json_extract_string({_BODY}, '$.after.description') AS description,
  json_extract_string({_BODY}, '$.after.email') AS email,
  json_extract_string({_BODY}, '$.after.address') AS address,
  floor(CAST(json_extract_string({_BODY}, '$.after.created_at') AS BIGINT) / 1000.0)::BIGINT AS created_at
FROM topic_records WHERE topic = 'src_pg.public.vendor' AND value IS NOT NULL
  AND {_OP} IN ('r', 'c', 'u')
"""

_PRODUCT_FIELDS = [("id", "BIGINT"), ("title", "VARCHAR"), ("description", "VARCHAR"),
                   ("price", "BIGINT"), ("vendor_id", "BIGINT")]

REWRITE_DELETES_SQL = f"""
SELECT "offset",
  {", ".join(f"CAST(json_extract_string({_BODY}, CASE WHEN {_OP} = 'd' THEN '$.before.{n}' ELSE '$.after.{n}' END) AS {t}) AS {n}" for n, t in _PRODUCT_FIELDS)},
  CASE WHEN {_OP} = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM topic_records WHERE topic = 'src_pg.public.product' AND value IS NOT NULL AND {_OP} IS NOT NULL
"""

ARCHIVE_AVRO_SQL = "SELECT * FROM topic_records"

DROP_DELETES_SQL = f"""
SELECT * FROM topic_records
WHERE value IS NULL OR json_extract_string({_BODY}, '$.op') IS DISTINCT FROM 'd'
"""

FILTER_TABLES_SQL = rf"""
SELECT * FROM topic_records
WHERE value IS NOT NULL AND json_extract_string({_BODY}, '$.op') IS NOT NULL
  AND regexp_full_match(json_extract_string({_BODY}, '$.source.schema') || '.' ||
                        json_extract_string({_BODY}, '$.source.table'), 'public\.(users|vendor)')
"""

NAME_TOPICS_SQL = f"""
SELECT "partition", "offset", topic,
  'src_pg.' || json_extract_string({_BODY}, '$.source.schema') || '.' ||
  json_extract_string({_BODY}, '$.source.table') AS topic_name
FROM topic_records WHERE value IS NOT NULL
"""
