import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import sharding
from lakeshift.llm.numbering import number_rows


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 64, 1000, 4097])
def test_the_shuffle_is_a_permutation(n):
    places = sharding.permute(np.arange(n), n)
    assert sorted(places) == list(range(n))
    assert n < 17 or (places != np.arange(n)).any()


def test_rows_are_numbered_in_order_with_ties(spark):
    rows = spark.range(5000, numPartitions=7).selectExpr("id % 3 AS kind", "id AS tie")
    numbered = number_rows(rows, F.col("kind")).collect()
    assert sorted(r.row_number for r in numbered) == list(range(5000))
    by_number = [r.kind for r in sorted(numbered, key=lambda r: r.row_number)]
    assert by_number == sorted(by_number)
    assert number_rows(rows.limit(0), F.col("kind")).count() == 0


def test_shards_are_even_and_computable(spark, docs, tmp_path):
    numbered = number_rows(docs, F.col("doc_id"))
    n = numbered.count()
    assigned = sharding.assign_shards(numbered, n, shards=7)
    slots = {}
    for row in assigned.collect():
        slots.setdefault(row.shard, []).append(row.slot)
        assert (row.shard, row.slot) == sharding.shard_and_slot(row.row_number, n, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sharding.write_shards(assigned, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=3").count() == len(slots[3])
