"""Tables kept current from topics whose values are framed Avro records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions.avro import decode_avro
from lakeshift.functions.times import epoch_seconds
from lakeshift.streaming import live

OFFSET = "__offset"


def append_live_orders(
    records: DataFrame, definitions: Mapping[int, str], target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each orders record to the live orders table, beside its offset and original value.

    Times become epoch seconds. Repeated and late records are appended as they
    come. A value that does not fit its registered schema stops the stream.
    """
    rows = records.select("offset", "value", decode_avro("value", definitions).alias("row"))
    live_rows = rows.select(
        "offset", "value", "row.order_id", "row.customer_id",
        F.col("row.status_id").cast("long").alias("status_id"),
        epoch_seconds("row.created_at").alias("created_at"),
        epoch_seconds("row.updated_at").alias("updated_at"),
    )
    return live.append_to_table(live_rows, target, checkpoint, available_now)


def mirror_table(
    records: DataFrame, definitions: Mapping[int, str], keys: Sequence[str], target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a staging table current from a topic: the newest record of each key, every column in its own type.

    Records without a value are skipped.
    """
    rows = records.where(F.col("value").isNotNull()).select(
        F.col("offset").alias(OFFSET), decode_avro("value", definitions).alias("row"), "value"
    )
    return live.stream_latest_state(rows.select(OFFSET, "row.*", "value"), keys, [OFFSET], target, checkpoint, available_now)


def read_mirror(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The current staging table, one row per key."""
    return live.read_latest_state(spark, target, keys, [OFFSET]).drop(OFFSET)
