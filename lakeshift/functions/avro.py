"""Avro values of topic records: decode them to typed rows, and encode rows.

A framed value is byte 0, a 4-byte big-endian schema id and a record in Avro's
binary encoding. That encoding has no offsets: each field begins where the one
before ended. So a batch of values is decoded field by field, each field for
all rows at once, with one cursor per row.

Supported are records (also nested), unions of null and one other type, enums,
fixed, the plain types, and dates, times of day and timestamps as logical types.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

HEADER_BYTES = 5

_PLAIN: dict[str, DataType] = {
    "null": NullType(), "boolean": BooleanType(), "int": IntegerType(), "long": LongType(), "float": FloatType(),
    "double": DoubleType(), "bytes": BinaryType(), "string": StringType(), "enum": StringType(), "fixed": BinaryType(),
}
#: Logical types, and how many microseconds one unit of a time has.
_LOGICAL: dict[str, tuple[DataType, int]] = {
    "date": (DateType(), 0),
    "timestamp-millis": (TimestampType(), 1000),
    "timestamp-micros": (TimestampType(), 1),
    "local-timestamp-millis": (TimestampNTZType(), 1000),
    "local-timestamp-micros": (TimestampNTZType(), 1),
}


def parse_schema(definition: str) -> dict:
    """An Avro schema with every named type written out where it is used."""
    return _written_out(json.loads(definition), {})


def _written_out(schema, named: dict[str, dict]) -> dict:
    if isinstance(schema, list):
        branches = [_written_out(branch, named) for branch in schema]
        if len(branches) != 2 or sum(branch["type"] == "null" for branch in branches) != 1:
            raise ValueError(f"only unions of null and one other type can be read, not {schema}")
        return {"type": "union", "branches": branches}
    if isinstance(schema, str):
        return named[schema] if schema in named else _written_out({"type": schema}, named)
    if isinstance(schema["type"], (dict, list)):
        return _written_out(schema["type"], named)
    if schema["type"] == "record":
        fields = [{"name": field["name"], "type": _written_out(field["type"], named)} for field in schema["fields"]]
        schema = {"type": "record", "name": schema.get("name"), "fields": fields}
    elif schema["type"] not in _PLAIN:
        raise ValueError(f"unsupported Avro type {schema['type']!r}")
    if schema.get("name"):
        named[schema["name"]] = schema
    return schema


def spark_type(schema: dict) -> DataType:
    """The Spark type of a parsed schema."""
    if schema["type"] == "union":
        return spark_type(next(branch for branch in schema["branches"] if branch["type"] != "null"))
    if schema["type"] == "record":
        fields = StructType()
        for field in schema["fields"]:
            fields = fields.add(field["name"], spark_type(field["type"]))
        return fields
    if schema.get("logicalType") in _LOGICAL:
        return _LOGICAL[schema["logicalType"]][0]
    return _PLAIN[schema["type"]]


# ---------------------------------------------------------------- decoding


class _Cursors:
    """The bytes of a batch of values, and how far each row has been read."""

    def __init__(self, values: pa.Array, skip: int):
        values = values.cast(pa.large_binary())
        offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, values.offset * 8)
        self.data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
        self.at, self.end = offsets[:-1] + skip, offsets[1:]

    def advance(self, rows: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Move past ``size`` bytes of each row; returns where they begin."""
        begin = self.at[rows]
        self.at[rows] = begin + size
        if (self.at[rows] > self.end[rows]).any() or np.any(size < 0):
            raise ValueError("an Avro value ends within a field of its schema")
        return begin

    def fixed(self, rows: np.ndarray, size: int) -> np.ndarray:
        return self.data[self.advance(rows, size)[:, None] + np.arange(size)]

    def numbers(self, rows: np.ndarray) -> np.ndarray:
        """Integers of one to ten bytes, seven bits in each, the sign in the lowest bit."""
        value, going, shift = np.zeros(len(rows), np.uint64), np.arange(len(rows)), 0
        while len(going):
            if shift > 63:
                raise ValueError("an Avro integer has more than ten bytes")
            byte = self.fixed(rows[going], 1)[:, 0]
            value[going] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            going, shift = going[byte > 127], shift + 7
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def texts(self, rows: np.ndarray, size: np.ndarray) -> pa.Array:
        begin = self.advance(rows, size)
        offsets = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[place])]
        return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(pa.binary())


def _read(cursors: _Cursors, schema: dict, rows: np.ndarray) -> pa.Array:
    """The next value of each of ``rows``."""
    kind, arrow = schema["type"], to_arrow_type(spark_type(schema))
    if kind == "record":
        values = [_read(cursors, field["type"], rows) for field in schema["fields"]]
        return pa.StructArray.from_arrays(values, fields=list(arrow)) if values else pa.array([{}] * len(rows), arrow)
    if kind == "union":
        branch = cursors.numbers(rows)
        if ((branch < 0) | (branch > 1)).any():
            raise ValueError("an Avro value names a branch that its union lacks")
        null = [b["type"] for b in schema["branches"]].index("null")
        present = branch != null
        values = _read(cursors, schema["branches"][1 - null], rows[present])
        return values.take(pa.array(np.cumsum(present) - 1, mask=~present))
    if kind == "null":
        return pa.nulls(len(rows))
    if kind == "boolean":
        return pa.array(cursors.fixed(rows, 1)[:, 0] != 0)
    if kind in ("float", "double"):
        size, number = (4, "<f4") if kind == "float" else (8, "<f8")
        return pa.array(np.ascontiguousarray(cursors.fixed(rows, size)).view(number)[:, 0])
    if kind in ("string", "bytes"):
        return cursors.texts(rows, cursors.numbers(rows)).cast(arrow)
    if kind == "fixed":
        return cursors.texts(rows, np.full(len(rows), schema["size"]))
    numbers = cursors.numbers(rows)
    if kind == "enum":
        return pa.array(schema["symbols"], pa.string()).take(pa.array(numbers))
    if unit := _LOGICAL.get(schema.get("logicalType"), (None, 0))[1]:
        return pa.array(numbers * unit, pa.int64()).cast(arrow)
    return pa.array(numbers).cast(pa.int32() if kind == "int" else pa.int64()).cast(arrow)


def _decoder(schemas: Mapping[int, dict]) -> Callable[[pa.Array], pa.Array]:
    newest = spark_type(list(schemas.values())[-1])
    result = to_arrow_type(newest)

    def decode(values: pa.Array) -> pa.Array:
        framed = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
        header = _Cursors(values, 0).fixed(framed, HEADER_BYTES)
        if header[:, 0].any():
            raise ValueError("framed value does not start with byte 0")
        ids = np.ascontiguousarray(header[:, 1:]).view(">u4")[:, 0]
        cursors, parts, order = _Cursors(values, HEADER_BYTES), [pa.nulls(1, result)], np.zeros(len(values), np.int64)
        done = 1  # the row of nulls that missing values point at
        for schema_id in np.unique(ids).tolist():
            if schema_id not in schemas:
                raise ValueError(f"unknown schema id {schema_id}; registered: {sorted(schemas)}")
            rows = framed[ids == schema_id]
            read = _read(cursors, schemas[schema_id], rows)
            if (cursors.at[rows] != cursors.end[rows]).any():
                raise ValueError(f"a value is longer than schema {schema_id} says")
            columns = [read.field(f.name) if read.type.get_field_index(f.name) >= 0 else pa.nulls(len(rows), f.type) for f in result]
            parts.append(pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, result, strict=True)], fields=list(result)))
            order[rows] = done + np.arange(len(rows))
            done += len(rows)
        return pa.concat_arrays(parts).take(pa.array(order))

    return decode


def decode_avro(value: str | Column, definitions: Mapping[int, str]) -> Column:
    """The rows in framed Avro values, as structs.

    ``definitions`` has the registered schemas by id, the newest last. Rows
    have the newest schema's fields; a field that an older one lacks is null.
    A null value gives a null row. Another first byte, an unknown schema id and
    bytes that do not fit the schema are errors.
    """
    schemas = {schema_id: parse_schema(text) for schema_id, text in definitions.items()}

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_decoder(schemas), batches)

    return F.arrow_udf(decode, spark_type(list(schemas.values())[-1]))(value)


# ---------------------------------------------------------------- encoding


def _join(*parts) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.binary()))


def _numbers(values: np.ndarray) -> pa.Array:
    """Integers in as few bytes as they need."""
    rest = ((values << 1) ^ (values >> 63)).view(np.uint64)
    groups = rest[:, None] >> (np.uint64(7) * np.arange(10, dtype=np.uint64))
    more = np.zeros(groups.shape, bool)
    more[:, :-1] = groups[:, 1:] > 0
    used = np.ones(groups.shape, bool)
    used[:, 1:] = more[:, :-1]
    data = ((groups & np.uint64(127)) | (more * np.uint64(128))).astype(np.uint8)[used]
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _same_size(data: np.ndarray, size: int) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(size), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def _write(values: pa.Array, schema: dict) -> pa.Array:
    """The encoding of each value; only unions may hold nulls."""
    kind = schema["type"]
    if kind == "union":
        null = [b["type"] for b in schema["branches"]].index("null")
        present = values.is_valid()
        written = _join(_numbers(np.full(len(values) - values.null_count, 1 - null)), _write(values.drop_null(), schema["branches"][1 - null]))
        place = np.cumsum(present.to_numpy(zero_copy_only=False)) - 1
        absent = pa.scalar(_numbers(np.array([null]))[0].as_py(), pa.binary())
        return written.take(pa.array(place, mask=~present.to_numpy(zero_copy_only=False))).fill_null(absent)
    if values.null_count and kind != "null":
        raise ValueError(f"null in a field of type {kind}")
    if kind == "record":
        return _join(*(_write(values.field(field["name"]), field["type"]) for field in schema["fields"]), pa.array([b""] * len(values), pa.binary()))
    if kind == "null":
        return pa.array([b""] * len(values), pa.binary())
    if kind == "boolean":
        return _same_size(values.to_numpy(zero_copy_only=False).astype(np.uint8), 1)
    if kind in ("float", "double"):
        return _same_size(values.to_numpy(zero_copy_only=False).astype("<f4" if kind == "float" else "<f8"), 4 if kind == "float" else 8)
    if kind == "fixed":
        return values.cast(pa.binary())
    if kind in ("string", "bytes"):
        data = values.cast(pa.binary())
        return _join(_numbers(pc.binary_length(data).to_numpy().astype(np.int64)), data)
    if kind == "enum":
        return _numbers(pc.index_in(values, pa.array(schema["symbols"])).to_numpy().astype(np.int64))
    if isinstance(spark_type(schema), DateType):
        values = values.cast(pa.int32())
    elif unit := _LOGICAL.get(schema.get("logicalType"), (None, 0))[1]:
        values = pa.array(values.cast(pa.int64()).to_numpy() // unit)
    return _numbers(values.to_numpy().astype(np.int64))


def encode_avro(row: Column, schema_id: int, definition: str) -> Column:
    """Structs as framed Avro values; the struct has the schema's fields by name and type."""
    schema = parse_schema(definition)
    header = pa.scalar(b"\0" + schema_id.to_bytes(4, "big"), pa.binary())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield _join(header, _write(rows, schema))

    return F.arrow_udf(encode, "binary")(row)
