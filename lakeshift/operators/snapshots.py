"""A first copy of a table, taken in chunks while the table keeps changing.

Each chunk is read as it stands at its own time, and the changes that arrived
meanwhile are taken in with it. The reading time is the chunk's mark: a change
that the source made up to then is in the chunk already, however late it
arrives, so it neither replaces a newer row nor brings back a deleted one.
Every step is stored on its own, so a copy that breaks off goes on with the
step that failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.streaming import live

CHUNK, MARK, FROM_CHUNK = "__chunk", "__mark", "__from_chunk"


def store_step(step: int, target: str, changes: DataFrame, chunk: DataFrame | None = None) -> None:
    """Store one step: the changes that arrived since the last one and, but for a last step, a chunk of the table.

    The chunk has the columns of ``changes``. A step that is stored again
    replaces its first attempt.
    """
    stored = changes.withColumn(FROM_CHUNK, F.lit(False))
    if chunk is not None:
        stored = stored.unionByName(chunk.withColumn(FROM_CHUNK, F.lit(True)))
    live.write_batch_log(stored, step, target)


def read_copy(
    spark: SparkSession, target: str, marks: Sequence[int], chunk_of: Column, keys: Sequence[str],
    source_time: str = "__EVENT_TS", order: str = "seq", op: str = "__op",
) -> DataFrame:
    """The copy after all stored steps, one row per key that the source holds.

    ``marks`` has each chunk's reading time and ``chunk_of`` is the column
    expression for a row's chunk. ``origin`` tells whether a row comes from its
    chunk (``snapshot``) or from a later ``change``.
    """
    times = spark.createDataFrame(list(enumerate(marks)), f"{CHUNK} long, {MARK} long")
    log = live.read_batch_log(spark, target).drop(live.BATCH_COLUMN).withColumn(CHUNK, chunk_of.cast("long"))
    marked = log.join(F.broadcast(times), CHUNK)  # a row per chunk
    counts = F.col(FROM_CHUNK) | (F.col(source_time) > F.col(MARK))
    newest = cdc.latest_by_key(marked.where(counts), keys, [source_time, order])
    origin = F.when(F.col(source_time) <= F.col(MARK), "snapshot").otherwise("change")
    return newest.where(F.col(op) != "d").withColumn("origin", origin).drop(CHUNK, MARK, FROM_CHUNK)
