"""Writing the change lake and its warehouse tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from lakeshift.functions.times import day_partition_columns
from lakeshift.sources.lake import PARTITION_COLUMNS, check_format, day_path, topic_path


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, since CSV cannot hold arrays or structs."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_day(
    df: DataFrame,
    root: str,
    topic: str,
    day: str | dt.date,
    fmt: str = "parquet",
    mode: str = "error",
) -> str:
    """Write one topic-day folder and return its path.

    The default mode refuses an existing day and leaves it unchanged;
    ``overwrite`` must be asked for. CSV is headerless, NULL as an empty
    field, times as ``yyyy-MM-dd HH:mm:ss`` and nested columns as JSON text.
    An unknown format raises before anything is written.
    """
    check_format(fmt)
    path = day_path(root, topic, day)
    if fmt == "csv":
        (
            _csv_ready(df).write.mode(mode)
            .option("header", "false")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
    else:
        df.write.mode(mode).format(fmt).save(path)
    return path


def write_day_parquet(df, root, topic, day, mode="error") -> str:
    """One topic-day as Parquet."""
    return write_day(df, root, topic, day, "parquet", mode)


def write_day_json(df, root, topic, day, mode="error") -> str:
    """One topic-day as JSON lines."""
    return write_day(df, root, topic, day, "json", mode)


def write_day_csv(df, root, topic, day, mode="error") -> str:
    """One topic-day as headerless CSV."""
    return write_day(df, root, topic, day, "csv", mode)


def with_day_partitions(df: DataFrame, time_col: str, tz: str) -> DataFrame:
    """Add ``year``, ``month``, ``day`` of ``time_col`` (epoch ms) in ``tz``."""
    return df.select("*", *day_partition_columns(time_col, tz))


def archive_to_lake(
    df: DataFrame,
    root: str,
    topic: str,
    time_col: str,
    tz: str,
    max_records_per_file: int | None = None,
    mode: str = "append",
) -> str:
    """Write rows into their topic's local-day folders (batch archive).

    Rows are not shuffled by day: a busy day would then land in one task.
    Each task writes its own rows into the day folders they belong to (the
    writer sorts a task's rows by partition first), and ``max_records_per_file``
    bounds file size. Returns the topic folder.
    """
    path = topic_path(root, topic)
    out = with_day_partitions(df, time_col, tz)
    w = out.write.mode(mode).partitionBy(*PARTITION_COLUMNS)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.parquet(path)
    return path


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create an empty Parquet table at ``location`` unless ``table`` exists."""
    if spark.catalog.tableExists(table):
        return
    w = spark.createDataFrame([], schema).write.format("parquet").option("path", location)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)


def load_warehouse_day(
    spark: SparkSession,
    folder: str,
    table: str,
) -> DataFrame:
    """Append one transformed day folder to ``table`` by column position.

    Only ``*.parquet`` files are read, so stray files in the folder are
    ignored. Columns are matched by position and cast to the table's types.
    A second load of the same day appends again; replacing a day is the job
    of the partitioned history table. Returns the rows that were loaded.
    """
    target = spark.table(table).schema
    day = spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)
    if len(day.columns) != len(target.fields):
        raise ValueError(
            f"{len(day.columns)} columns in {folder} cannot fill the "
            f"{len(target.fields)} columns of {table}"
        )
    conformed = day.select(*[
        F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(day.columns, target.fields)
    ])
    conformed.write.insertInto(table)
    return conformed


def replace_partition(df: DataFrame, table: str, partition: dict[str, str]) -> None:
    """Replace one partition of ``table`` by the rows of ``df``; all others stay.

    ``df`` has the table's other columns, in their order. Without rows the
    partition becomes empty.
    """
    spark = df.sparkSession
    view = f"partition_rows_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    spec = ", ".join(f"{name} = '{value}'" for name, value in partition.items())
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that have rows in ``df``; all others stay.

    Columns are matched by position, partition columns last.
    """
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"  # insertInto has no option for it
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def write_sorted_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    sort_keys: tuple[str, ...],
    schema: StructType | None = None,
    replace: bool = False,
) -> str:
    """Create (or with ``replace``, recreate) a table clustered by ``sort_keys``.

    Rows are range partitioned and sorted on the keys, so each file is sorted
    and the key ranges of files do not overlap; Parquet min/max statistics
    then let filters on the key skip files. Duplicate keys are kept. Each
    version is written to a new folder under ``location`` and the table is
    pointed at it; earlier versions' files are left for the owner to remove.
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if spark.catalog.tableExists(table):
        if not replace:
            raise ValueError(f"table {table} exists; pass replace=True to recreate it")
        spark.sql(f"DROP TABLE {table}")
    folder = f"{location.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .write.format("parquet")
        .option("path", folder)
        .saveAsTable(table)
    )
    return folder


AVRO_FORMAT = "avro"
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def _avro_format(spark: SparkSession) -> str:
    """The Avro data source name; the class name works where the short one
    is not registered."""
    try:
        spark.read.format(AVRO_FORMAT).schema("x int").load()
        return AVRO_FORMAT
    except Exception:
        return AVRO_FORMAT_CLASS


def archive_avro(
    spark: SparkSession, records: DataFrame, path: str, mode: str = "error"
) -> str:
    """Archive topic records as Avro, one folder per topic and partition."""
    fmt = _avro_format(spark)
    records.write.mode(mode).format(fmt).partitionBy("topic", "partition").save(path)
    return path


def read_avro_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro record archive back with its six record columns."""
    fmt = _avro_format(spark)
    df = spark.read.format(fmt).schema(
        "key binary, value binary, offset bigint, timestamp timestamp, topic string, partition int"
    ).load(path)
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def write_orc_table(
    spark: SparkSession, df: DataFrame, table: str, path: str
) -> DataFrame:
    """Store ``df`` as ORC files at ``path`` and register an external table."""
    df.write.format("orc").option("path", path).saveAsTable(table)
    return spark.table(table)
