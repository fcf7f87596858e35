"""The change lake: ``{root}/topics/{topic}/year=YYYY/month=MM/day=DD/``.

One folder per topic and local day. Reading a day folder directly returns its
rows without partition columns; reading the topic root with a filter on the
partition columns prunes to the same folders and respects the commit log of a
streaming writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FORMATS = ("parquet", "json", "csv")
PARTITION_COLUMNS = ("year", "month", "day")


def check_format(fmt: str) -> str:
    """Reject format names the lake does not support, before any I/O."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown lake format {fmt!r}; use one of {FORMATS}")
    return fmt


def topic_path(root: str, topic: str) -> str:
    """Folder of one topic in the lake."""
    return f"{root.rstrip('/')}/topics/{topic}"


def day_path(root: str, topic: str, day: str | dt.date) -> str:
    """Folder of one topic-day; ``day`` is a date or ``YYYY-MM-DD`` text."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return f"{topic_path(root, topic)}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"


def scan_day(
    spark: SparkSession,
    root: str,
    topic: str,
    day: str | dt.date,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Rows of one topic-day folder, without partition columns.

    Parquet carries its schema; JSON lines are inferred unless ``schema`` is
    given; headerless CSV yields string columns ``_c0``, ``_c1``... A
    missing folder raises.
    """
    check_format(fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = day_path(root, topic, day)
    if fmt == "parquet":  # folders below the day hold more of its rows
        return reader.option("recursiveFileLookup", "true").parquet(path)
    if fmt == "json":
        return reader.json(path)
    return reader.csv(path, header=False)


def scan_day_parquet(spark, root, topic, day, schema=None) -> DataFrame:
    """One topic-day of a Parquet lake."""
    return scan_day(spark, root, topic, day, "parquet", schema)


def scan_day_json(spark, root, topic, day, schema=None) -> DataFrame:
    """One topic-day of a JSON-lines lake, schema inferred unless given."""
    return scan_day(spark, root, topic, day, "json", schema)


def scan_day_csv(spark, root, topic, day, schema=None) -> DataFrame:
    """One topic-day of a headerless CSV lake, as string columns."""
    return scan_day(spark, root, topic, day, "csv", schema)


def lake_schema(row_schema: StructType) -> StructType:
    """Row schema plus string partition columns, for reading a topic root.

    Giving the partition columns as strings keeps ``02`` as text instead of
    letting partition inference turn it into the integer 2.
    """
    return StructType(
        list(row_schema.fields) + [StructField(c, StringType()) for c in PARTITION_COLUMNS]
    )


def scan_topic(
    spark: SparkSession, root: str, topic: str, row_schema: StructType
) -> DataFrame:
    """All days of one Parquet topic, with ``year``, ``month``, ``day`` text
    columns and ``lake_day`` (date). Filters on those prune folders."""
    df = spark.read.schema(lake_schema(row_schema)).parquet(topic_path(root, topic))
    return df.withColumn(
        "lake_day", F.to_date(F.concat_ws("-", "year", "month", "day"))
    )
