"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Change times are epoch values in UTC; every text rendering and date cast in
    the jobs assumes a UTC session so results do not depend on the host zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{table_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def stream_table(
    spark: SparkSession, table_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Table ``name`` as a file stream, whether it is one file or a folder of part files.

    File streams take folders or patterns; the braces make the path a pattern
    that matches the table alone.
    """
    reader = spark.readStream.schema(read_table(spark, table_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{table_dir.rstrip('/')}/{{{name}.parquet}}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs never fall back to a machine-local folder: on a cluster
    every executor must see the same path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    return path.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it does not exist."""
    files, folder = _hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote folder ``path`` has finished."""
    files, marker = _hadoop_path(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lakeshift/{job}-{uuid.uuid4().hex[:12]}"
