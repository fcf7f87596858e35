"""Topic records checked against their registered schemas: bad ones are set aside, and the stream goes on."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.operators import envelopes
from lakeshift.streaming import live

#: The kinds of JSON value that a field of each registered type may hold.
JSON_KINDS = {
    "boolean": "BOOLEAN",
    "double": r"BIGINT|DOUBLE|DECIMAL.*",
    "int": "BIGINT",
    "long": "BIGINT",
    "string": "STRING",
}
INT_RANGE = -(2**31), 2**31 - 1


def registered_rows(registry: DataFrame) -> dict[int, list[dict]]:
    """The row fields (name, type, nullable) of each schema id; none for schemas without a row.

    The registry has one small row per schema version, which is read on the driver.
    """
    found = registry.select("schema_id", "definition").collect()
    return {r.schema_id: json.loads(r.definition).get("row", []) for r in found}


def record_problem(value: Column, rows: Mapping[int, Sequence[dict]]) -> Column:
    """Why a framed value can't be used; null for a sound one, and for a null value.

    The first that applies of ``frame`` (under five bytes, or the first is not
    0), ``schema`` (an unregistered id), ``json`` (not one valid JSON object;
    a key that occurs twice in an object is invalid) and ``field`` (the new row
    lacks a required field, or a field has a value of another type).
    """
    schema_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")  # a bad one may exceed an int
    text = envelopes.frame_body(value, strict=False)
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), text, F.lit(after)))
    # the parser ignores what follows a value, so the text must fit into an object and into a list
    one_object = text.rlike(r"^[ \t\r\n]*\{") & F.is_valid_utf8(text) & inside("[", "]").isNotNull()

    def kind(body: Column, path: str) -> Column:
        return F.schema_of_variant(F.variant_get(body, path, "variant"))

    def bad_field(body: Column, field: dict) -> Column:
        path = f"$.value.after['{field['name']}']"
        found = F.coalesce(kind(body, path), F.lit("VOID"))
        wrong = ~found.rlike(f"^({JSON_KINDS[field['type']]})$")
        if field["type"] == "int":
            wrong |= ~F.coalesce(F.try_variant_get(body, path, "long").between(*INT_RANGE), F.lit(False))
        return F.when(found == "VOID", F.lit(not field.get("nullable", True))).otherwise(wrong)

    def of_body(body: Column) -> Column:
        bad = F.lit(False)
        for number, fields in rows.items():
            for field in fields:
                bad |= (schema_id == number) & bad_field(body, field)
        has_row = F.coalesce(kind(body, "$.value.after"), F.lit("VOID")) != "VOID"
        return F.when(body.isNull() | ~one_object, "json").when(has_row & bad, "field")

    # an array of one, so that the text is parsed once and not for every field
    in_body = F.transform(F.array(inside('{"value":', "}")), of_body)[0]
    framed = (F.length(value) >= 5) & envelopes.frame_magic_ok(value)
    return F.when(value.isNull(), None).when(~framed, "frame").when(~schema_id.isin(list(rows)), "schema").otherwise(in_body)


def split_records(
    records: DataFrame, rows: Mapping[int, Sequence[dict]], sound: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream records into two tables: sound ones, and bad ones with their ``reason``.

    A batch that is tried again replaces its first attempt in both tables.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", record_problem(F.col("value"), rows)).persist()
        try:
            live.write_batch_log(checked.where("reason IS NULL").drop("reason"), batch_id, sound)
            live.write_batch_log(checked.where("reason IS NOT NULL"), batch_id, quarantine)
        finally:
            checked.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_checked(spark: SparkSession, sound: str, quarantine: str) -> DataFrame:
    """All records of both tables; ``reason`` is null for sound ones."""
    good, bad = (live.read_batch_log(spark, table).drop(live.BATCH_COLUMN) for table in (sound, quarantine))
    return good.unionByName(bad, allowMissingColumns=True)
