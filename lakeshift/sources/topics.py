"""Change topics as batch or streaming DataFrames of topic records.

With a broker, topics are read by Spark's Kafka source; without one, a
folder of topic-record files (the same six columns) stands in for the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators.envelopes import select_topics
from lakeshift.specs import TOPIC_RECORD_COLUMNS

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def stream_records(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of topic records from Parquet files under ``path``."""
    r = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Records from a Kafka cluster via ``subscribe`` or ``subscribePattern``.

    Kafka's pattern subscription matches whole topic names.
    """
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    r = r.option("subscribe", ",".join(topics)) if topics else r.option("subscribePattern", pattern)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(*TOPIC_RECORD_COLUMNS)


def stream_topic(records: DataFrame, topic: str) -> DataFrame:
    """One topic's records from a (streaming or batch) record source."""
    return select_topics(records, topics=[topic]).select(*TOPIC_RECORD_COLUMNS)


def stream_topics(
    records: DataFrame, topics: Sequence[str] | None = None, pattern: str | None = None
) -> DataFrame:
    """Records of listed topics, or of topics whose whole name matches."""
    return select_topics(records, topics=topics, pattern=pattern).select(*TOPIC_RECORD_COLUMNS)
