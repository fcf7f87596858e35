"""Publishing change rows as topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeshift.operators.envelopes import encode_changes

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
#: Each open file buffers one row group; together they take about this much.
BUFFER_BYTES = 128 << 20


def publish_to_kafka(
    df: DataFrame,
    keys: Sequence[str],
    topic: str,
    bootstrap_servers: str,
    columns: Sequence[str] | None = None,
    options: dict | None = None,
) -> None:
    """Write rows to a Kafka topic as keyed JSON records (batch).

    Kafka's partitioner hashes the key, so every record of one key lands in
    one partition and keeps its order there.
    """
    records = encode_changes(df, keys, topic, columns).select("topic", "key", "value")
    w = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def publish_to_files(
    df: DataFrame,
    keys: Sequence[str],
    topic: str,
    path: str,
    partitions: int,
    columns: Sequence[str] | None = None,
) -> str:
    """Write rows as topic records to Parquet files, one folder per topic
    partition (a stand-in for a broker log). Returns ``path``.

    A task keeps one file open for each partition, so it need not sort its
    records by partition, which would hold them in memory.
    """
    records = encode_changes(df, keys, topic, columns, num_partitions=partitions)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, str(partitions))
    try:
        row_group = max(BUFFER_BYTES // partitions, 1 << 20)
        records.write.option("parquet.block.size", str(row_group)).partitionBy("topic", "partition").parquet(path)
    finally:
        conf.set(OPEN_FILES_SETTING, before)
    return path
