"""Compaction of a lake folder: many small files into few large ones."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


@contextmanager
def _many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Count the opening of a file as 256 KB when files are dealt to tasks.

    Spark counts it as 4 MB, so that a few tiny files fill a task and
    starting tasks takes longer than reading the files.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "256k")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def compact_folder(
    spark: SparkSession,
    folder: str,
    max_records_per_file: int = 1_000_000,
) -> str:
    """Rewrite a Parquet folder into ``ceil(rows / max)`` files, same rows.

    The new files are written to a sibling staging folder whose name starts
    with ``_`` (ignored by readers), checked to hold exactly the old row
    count, then swapped in by two renames: the old folder moves to a
    ``_replaced-*`` sibling and the staging folder takes its name. A reader
    listing the folder sees the old files or the new ones, never a mix. The
    replaced files are kept for the owner to remove once no reader needs
    them. A folder of a table that a stream writes is refused: the stream's
    log names its files, so readers of the table would miss the new ones.
    Returns the path of the replaced files.
    """
    fs, above = _fs(spark, folder)
    while above is not None:
        if fs.exists(_path(spark, f"{above.toString().rstrip('/')}/_spark_metadata")):
            raise ValueError(f"{above} is written by a stream, whose log names its files; it cannot be compacted")
        above = above.getParent()
    old: DataFrame = spark.read.parquet(folder)
    with _many_files_per_task(spark):
        rows = old.count()
    files = max(1, math.ceil(rows / max_records_per_file))
    parent = folder.rstrip("/").rsplit("/", 1)[0]
    tag = uuid.uuid4().hex[:12]
    staging = f"{parent}/_compacting-{tag}"
    replaced = f"{parent}/_replaced-{tag}"
    with _many_files_per_task(spark):
        (
            old.repartition(files)
            .write.mode("error")
            .option("maxRecordsPerFile", str(max_records_per_file))
            .parquet(staging)
        )
    written = spark.read.parquet(staging).count()
    if written != rows:
        raise RuntimeError(f"compaction wrote {written} rows for {rows}; {folder} left unchanged")
    fs, src = _fs(spark, folder)
    if not fs.rename(src, _path(spark, replaced)):
        raise RuntimeError(f"could not move {folder} aside; compacted files stay in {staging}")
    if not fs.rename(_path(spark, staging), src):
        fs.rename(_path(spark, replaced), src)
        raise RuntimeError(f"could not move compacted files into {folder}; originals restored")
    return replaced


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(name, row count) of each Parquet data file directly in ``folder``.

    Row counts come from a grouped count on ``input_file_name``; only one
    row per file reaches the driver.
    """
    df = spark.read.parquet(folder).select(F.input_file_name().alias("f"))
    return [(r["f"], r["n"]) for r in df.groupBy("f").agg(F.count(F.lit(1)).alias("n")).collect()]


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1].rstrip("/")
    raise ValueError(f"table {table} has no location")


def compact_table_partition(
    spark: SparkSession,
    table: str,
    partition: dict[str, str],
    max_records_per_file: int = 1_000_000,
) -> str:
    """Rewrite one partition of a catalog table into ``ceil(rows / max)`` files
    and point the partition at them.

    The switch is one catalog update (``ALTER TABLE ... PARTITION ... SET
    LOCATION``): readers of the table resolve the partition either to the
    old files or to the new ones, never to a mix and never to nothing. The
    new files go under the table's ``_compacted`` folder, which path-based
    readers ignore; the old files are left for the owner to remove. Returns
    the new partition folder.
    """
    cond = F.lit(True)
    for k, v in partition.items():
        cond = cond & (F.col(k) == F.lit(v))
    rows = spark.table(table).where(cond).drop(*partition)
    with _many_files_per_task(spark):
        n = rows.count()
    files = max(1, math.ceil(n / max_records_per_file))
    spec_path = "/".join(f"{k}={v}" for k, v in partition.items())
    folder = f"{_table_location(spark, table)}/_compacted/{uuid.uuid4().hex[:12]}/{spec_path}"
    with _many_files_per_task(spark):
        (
            rows.repartition(files)
            .write.mode("error")
            .option("maxRecordsPerFile", str(max_records_per_file))
            .parquet(folder)
        )
    written = spark.read.parquet(folder).count()
    if written != n:
        raise RuntimeError(f"compaction wrote {written} rows for {n}; {table} left unchanged")
    spec = ", ".join(f"{k} = '{v}'" for k, v in partition.items())
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return folder
