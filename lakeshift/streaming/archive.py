"""Streaming archive of change topics into the day-partitioned lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.sinks.lake import with_day_partitions
from lakeshift.sources.lake import PARTITION_COLUMNS, topic_path
from lakeshift.streaming.live import append_to_table


def stream_to_lake(
    sdf: DataFrame,
    root: str,
    topic: str,
    checkpoint: str,
    time_col: str,
    tz: str,
    max_records_per_file: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Archive a change stream as Parquet under its topic's local-day folders.

    Every row lands in the day of its own record time, so late rows reach
    earlier days and are never dropped. The file sink's commit log makes a
    restart neither lose nor repeat rows; read the archive from the topic
    folder so only committed files are seen.
    """
    options = {"maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else None
    return append_to_table(
        with_day_partitions(sdf, time_col, tz),
        topic_path(root, topic),
        checkpoint,
        available_now,
        partition_by=PARTITION_COLUMNS,
        options=options,
    )


def roll_lake_files(
    sdf: DataFrame,
    root: str,
    topic: str,
    checkpoint: str,
    time_col: str,
    tz: str,
    max_records: int = 50000,
    available_now: bool = True,
) -> StreamingQuery:
    """Archive a stream with files bounded by record count and record hour.

    Files lie directly in their local-day folders. Rows are dealt to tasks by
    the hour of the day, so a task's rows of one day, which go to one file, are
    of one hour; ``maxRecordsPerFile`` caps the rows per file. It is one
    exactly-once file sink, and an hour's rows are spread over several tasks
    where there are more than 24.
    """
    local = F.from_utc_timestamp(F.timestamp_millis(F.col(time_col)), tz)
    tasks_per_hour = max(1, int(sdf.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 24)
    share = F.pmod(F.xxhash64(time_col), F.lit(tasks_per_hour)).cast("int")
    rows = sdf.repartitionById(24 * tasks_per_hour, F.coalesce(F.hour(local) * tasks_per_hour + share, F.lit(0)))
    return append_to_table(
        with_day_partitions(rows, time_col, tz),
        topic_path(root, topic),
        checkpoint,
        available_now,
        partition_by=PARTITION_COLUMNS,
        options={"maxRecordsPerFile": str(max_records)},
    )
