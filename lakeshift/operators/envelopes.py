"""Topic records and change envelopes.

A topic record is ``key, value, topic, partition, offset, timestamp``. Its
value is framed: byte 0, a 4-byte big-endian schema id, then a UTF-8 JSON
change envelope ``{before, after, source{db, schema, table, ts_ms}, op,
ts_ms}``. A tombstone has a NULL value; a schema-change event has no ``op``.

Decoding stays JVM-side: binary ``substring`` for the frame, ``conv`` for the
id and ``from_json`` for the body. The schema registry is a small, fixed
metadata table; only its rows for one subject are read on the driver, to
build the Spark schemas that ``from_json`` needs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "short": ShortType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

SOURCE_SCHEMA = StructType([
    StructField("db", StringType()),
    StructField("schema", StringType()),
    StructField("table", StringType()),
    StructField("ts_ms", LongType()),
])

# Envelope fields that do not depend on the row schema; rows kept as raw JSON.
HEADER_SCHEMA = StructType([
    StructField("before", StringType()),
    StructField("after", StringType()),
    StructField("source", SOURCE_SCHEMA),
    StructField("op", StringType()),
    StructField("ts_ms", LongType()),
])


# ---------------------------------------------------------------- framing

def frame_magic_ok(value: str | Column = "value") -> Column:
    """True when the value's first byte is 0 (NULL for a tombstone)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.hex(F.substring(v, 1, 1)) == F.lit("00")


def frame_schema_id(value: str | Column = "value") -> Column:
    """The 4-byte big-endian schema id after the magic byte."""
    v = F.col(value) if isinstance(value, str) else value
    return F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long").cast("int")


def frame_body(value: str | Column = "value", strict: bool = True) -> Column:
    """The UTF-8 JSON body after the 5-byte frame header.

    With ``strict``, a non-NULL value whose first byte is not 0 raises.
    """
    v = F.col(value) if isinstance(value, str) else value
    body = F.substring(v, F.lit(6), F.length(v)).cast("string")
    if not strict:
        return body
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(frame_magic_ok(v), body)
        .otherwise(F.raise_error(F.lit("framed value does not start with byte 0")))
    )


def with_header(records: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``schema_id`` and ``_env`` (the envelope with rows as raw JSON).

    With ``strict``, a value whose first byte is not 0 raises.
    """
    value = F.col("value")
    out = records
    if strict:
        out = out.where(_valid_frame(value, frame_schema_id(value), None))
    return out.withColumn("schema_id", frame_schema_id(value)).withColumn(
        "_env", F.from_json(frame_body(value, strict=False), HEADER_SCHEMA)
    )


# ---------------------------------------------------------------- registry

@dataclass(frozen=True)
class ValueSchema:
    schema_id: int
    subject: str
    version: int
    row: StructType
    required: frozenset[str]


def _row_struct(fields: Iterable[dict]) -> tuple[StructType, frozenset[str]]:
    out, required = [], set()
    for f in fields:
        t = _TYPES.get(f["type"])
        if t is None:
            raise ValueError(f"unsupported field type {f['type']!r} for {f['name']!r}")
        out.append(StructField(f["name"], t, True))
        if not f.get("nullable", True):
            required.add(f["name"])
    return StructType(out), frozenset(required)


def registry_schemas(registry: DataFrame, subject: str) -> list[ValueSchema]:
    """Row schemas of one registry subject, oldest version first.

    The registry holds one small row per schema version; reading one
    subject's rows on the driver is metadata access, not a table scan.
    """
    rows = (
        registry.where(F.col("subject") == subject)
        .select("schema_id", "subject", "version", "definition")
        .orderBy("version")
        .collect()
    )
    out = []
    for r in rows:
        d = json.loads(r["definition"])
        if d.get("type") != "envelope":
            continue
        row, required = _row_struct(d["row"])
        out.append(ValueSchema(r["schema_id"], r["subject"], r["version"], row, required))
    if not out:
        raise ValueError(f"no envelope schema registered for subject {subject!r}")
    return out


def check_evolution(versions: Sequence[ValueSchema]) -> StructType:
    """Validate backward-compatible evolution and return the newest row schema.

    Every older field must still exist in the newest version with the same
    type, and a newer version may only add nullable fields. Anything else is
    rejected with ``ValueError``.
    """
    newest = versions[-1]
    types = {f.name: f.dataType for f in newest.row.fields}
    for v in versions[:-1]:
        for f in v.row.fields:
            if f.name not in types:
                if f.name in v.required:
                    raise ValueError(
                        f"schema {newest.schema_id} removes required field {f.name!r} "
                        f"of schema {v.schema_id}"
                    )
                continue
            if types[f.name] != f.dataType:
                raise ValueError(
                    f"schema {newest.schema_id} changes the type of {f.name!r} "
                    f"from {f.dataType.simpleString()} to {types[f.name].simpleString()}"
                )
        old_names = {f.name for f in v.row.fields}
        added_required = [n for n in newest.required if n not in old_names]
        if added_required:
            raise ValueError(
                f"schema {newest.schema_id} adds required fields {added_required} "
                f"unknown to schema {v.schema_id}"
            )
    return newest.row


def subject_for(topic: str) -> str:
    """Registry subject of a topic's values (topic-name strategy)."""
    return f"{topic}-value"


# ---------------------------------------------------------------- decoding

def decode_envelopes(
    records: DataFrame,
    versions: Sequence[ValueSchema],
    strict: bool = True,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Typed envelopes of one subject's records, read as its newest version.

    Each record is parsed once, with the newest row schema: the evolution
    check has shown that it reads every older version, whose missing fields
    are NULL. Unknown schema ids and bad frames raise. Adds ``schema_id``,
    ``op``, ``ts_ms``, ``source`` and the row structs ``before`` and ``after``
    to the record's columns. Tombstones keep NULL envelope fields.

    ``topics`` scopes the checks: records of other topics decode to NULL and
    never raise. The optimizer may evaluate these expressions before a topic
    filter written upstream, so the scope must be part of the expression.
    """
    newest = check_evolution(versions)
    in_scope = F.lit(True) if topics is None else F.col("topic").isin(list(topics))
    value = F.when(in_scope, F.col("value"))
    body = frame_body(value, strict=False)
    sid = frame_schema_id(value)

    envelope = StructType([
        StructField("before", newest),
        StructField("after", newest),
        StructField("source", SOURCE_SCHEMA),
        StructField("op", StringType()),
        StructField("ts_ms", LongType()),
    ])
    known = F.when(sid.isin([v.schema_id for v in versions]), body)
    # an array of one: the optimizer would parse again for every field of a plain struct
    parsed = F.transform(F.array(known), lambda text: F.from_json(text, envelope))[0]
    out = records.withColumn("schema_id", sid).withColumn("_env", parsed)
    if strict:
        out = out.where(_valid_frame(value, sid, [v.schema_id for v in versions]))
    return out.select(
        *records.columns,
        "schema_id",
        F.col("_env.op").alias("op"),
        F.col("_env.ts_ms").alias("ts_ms"),
        F.col("_env.source").alias("source"),
        F.col("_env.before").alias("before"),
        F.col("_env.after").alias("after"),
    )


def _valid_frame(value: Column, sid: Column, known: Sequence[int] | None) -> Column:
    """A filter that is true for every acceptable record and raises otherwise.

    The check is a separate predicate, outside the parsing expression, so
    no branch of the parser ever evaluates an error for a record it skips.
    ``known`` None accepts any schema id.
    """
    problem = F.when(value.isNotNull() & ~frame_magic_ok(value),
                     F.lit("framed value does not start with byte 0"))
    if known is not None:
        problem = problem.when(
            value.isNotNull() & ~F.coalesce(sid.isin(list(known)), F.lit(False)),
            F.concat(F.lit("unknown schema id "), F.coalesce(sid.cast("string"), F.lit("?")),
                     F.lit(f"; registered: {list(known)}")))
    return F.coalesce(F.when(problem.isNotNull(), F.raise_error(problem)).cast("boolean"), F.lit(True))


def row_fields(versions: Sequence[ValueSchema]) -> list[str]:
    """Field names of the newest row schema."""
    return [f.name for f in versions[-1].row.fields]


# ------------------------------------------------------- record operators

def select_topics(
    records: DataFrame, topics: Sequence[str] | None = None, pattern: str | None = None
) -> DataFrame:
    """Records of listed topics (exact names) or topics fully matching a regex."""
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    if topics is not None:
        return records.where(F.col("topic").isin(list(topics)))
    return records.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Remove records whose value is NULL; empty values stay."""
    return records.where(F.col("value").isNotNull())


def drop_deletes(records: DataFrame) -> DataFrame:
    """Remove records whose envelope has op 'd'; tombstones and events stay."""
    value = F.col("value")
    op = F.get_json_object(frame_body(value, strict=False), "$.op")
    checked = records.where(_valid_frame(value, frame_schema_id(value), None))
    return checked.where(~F.coalesce(op == "d", F.lit(False)))


def filter_tables(records: DataFrame, include: str) -> DataFrame:
    """Row changes of source tables whose ``schema.table`` fully matches.

    Events without ``op`` (schema changes) and tombstones are left out.
    """
    env = with_header(records)
    name = F.concat_ws(".", F.col("_env.source.schema"), F.col("_env.source.table"))
    return env.where(
        F.col("_env.op").isNotNull() & name.rlike(f"^(?:{include})$")
    ).select(*records.columns)


def name_topics(records: DataFrame, prefix: str) -> DataFrame:
    """Add ``topic_name`` = prefix.namespace.table from each envelope's source."""
    env = with_header(records)
    return env.withColumn(
        "topic_name",
        F.concat_ws(".", F.lit(prefix), F.col("_env.source.schema"), F.col("_env.source.table")),
    ).drop("_env", "schema_id")


def route_topic(topic: str | Column, regex: str, replacement: str) -> Column:
    """Route a topic name through a fully matching regex and its groups.

    ``$n`` in ``replacement`` is group n. A name that does not match the
    whole regex is kept unchanged (a substring match is not enough).
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    anchored = f"^(?:{regex})$"
    return F.when(t.rlike(anchored), F.regexp_replace(t, anchored, replacement)).otherwise(t)


def unwrap_envelope(decoded: DataFrame, deletes: str = "drop") -> DataFrame:
    """Replace each decoded envelope with its row.

    Tombstones and events without ``op`` are dropped. ``deletes``: ``drop``
    (the default), ``rewrite`` (keep the ``before`` row and add ``__deleted``
    'true'/'false' to every row) or ``keep`` (the ``before`` row, no flag).
    """
    live = decoded.where(F.col("value").isNotNull() & F.col("op").isNotNull())
    if deletes == "drop":
        return live.where(F.col("op") != "d").withColumn("_row", F.col("after"))
    row = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    out = live.withColumn("_row", row)
    if deletes == "rewrite":
        return out.withColumn("__deleted", F.when(F.col("op") == "d", "true").otherwise("false"))
    if deletes == "keep":
        return out
    raise ValueError(f"unknown delete mode {deletes!r}; use drop, rewrite or keep")


def add_change_metadata(
    decoded: DataFrame,
    fields: dict[str, str] | None = None,
) -> DataFrame:
    """Copy envelope fields into prefixed columns (``op`` -> ``__op`` ...)."""
    fields = fields or {"op": "__op", "source.ts_ms": "__EVENT_TS", "ts_ms": "__KAFKA_EVENT_TS"}
    return decoded.withColumns({name: F.col(path) for path, name in fields.items()})


def row_columns(df: DataFrame, fields: Sequence[str], row_col: str = "_row") -> list[Column]:
    """The row struct's fields as top-level columns."""
    return [F.col(f"{row_col}.`{f}`").alias(f) for f in fields]


def record_key_field(field: str) -> Column:
    """A field of the JSON record key, as text."""
    return F.get_json_object(F.col("key").cast("string"), f"$.{field}")


def encode_changes(
    df: DataFrame,
    keys: Sequence[str],
    topic: str,
    columns: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows as keyed topic records; the inverse of decoding.

    ``key`` is the compact JSON object of ``keys``; ``value`` the JSON object
    of ``columns`` in table order with NULL written as null. With
    ``num_partitions``, ``partition`` is a hash of the key, so all records of
    one key land in one partition and keep their relative order.
    """
    columns = list(columns or df.columns)
    opts = {"ignoreNullFields": "false"}
    key = F.to_json(F.struct(*[F.col(k) for k in keys]), opts).cast("binary")
    value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), opts).cast("binary")
    out = df.withColumns({"topic": F.lit(topic), "key": key, "value": value})
    if num_partitions:
        out = out.withColumn("partition", F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int"))
    return out
