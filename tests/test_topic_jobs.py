"""Topic jobs without a DuckDB statement: the evolving target keeps every
appended row, and gains columns only when a batch brings them."""

from pyspark.sql import functions as F

from helpers import bag
from lakeshift.plans import topics


def test_evolving_target_holds_every_row(spark, small):
    target = topics.evolve_target(spark, small)
    expected = topics.read_evolved(spark, small).drop("schema_id", "offset")
    assert bag(target.collect()) == bag(expected.collect())
    assert target.schema["tier"].nullable


def test_rows_before_the_new_version_have_no_tier(spark, small):
    target = topics.evolve_target(spark, small)
    dec, _ = topics.decoded_topic(spark, small, topics.USERS_TOPIC)
    v1_ids = {r["offset"] for r in dec.where(F.col("schema_id") == 21).select("offset").collect()}
    assert v1_ids
    assert target.where(F.col("tier").isNotNull()).count() <= dec.where(F.col("schema_id") == 22).count()
