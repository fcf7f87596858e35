"""Target tables that evolve with their input."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet target at ``path`` with all columns ever added, or None."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def evolve_schema(current: StructType, incoming: StructType) -> StructType:
    """The target schema after adding ``incoming``'s new columns as nullable.

    A column whose type differs from the target's is rejected.
    """
    fields = list(current.fields)
    known = {f.name: f for f in current.fields}
    for f in incoming.fields:
        if f.name in known:
            if known[f.name].dataType != f.dataType:
                raise ValueError(
                    f"column {f.name!r} is {known[f.name].dataType.simpleString()} in the "
                    f"target but {f.dataType.simpleString()} in the batch"
                )
        else:
            fields.append(f.__class__(f.name, f.dataType, True))
    return StructType(fields)


def append_evolving(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    current: StructType | None = None,
) -> StructType:
    """Append ``batch`` to the Parquet target at ``path``.

    The first batch creates the target. Later batches may bring new columns,
    which are added as nullable (earlier rows read them as NULL); existing
    columns keep their types and earlier rows are never rewritten. Returns
    the target schema after the append; pass it back as ``current`` on the
    next call to skip re-reading the target's footers.
    """
    if current is None:
        existing = read_target(spark, path)
        current = None if existing is None else existing.schema
    if current is None:
        batch.write.mode("error").parquet(path)
        return batch.schema
    schema = evolve_schema(current, batch.schema)
    aligned = batch.select(*[
        (F.col(f"`{f.name}`") if f.name in batch.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
    aligned.write.mode("append").parquet(path)
    return schema
