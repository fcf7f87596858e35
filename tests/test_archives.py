"""Avro record archives and external ORC tables round-trip exactly."""

import os

from helpers import bag
from lakeshift.session import read_table
from lakeshift.sinks import lake as lake_sink


def test_avro_archive_round_trip_by_topic_and_partition(spark, odd, tmp_path):
    records = read_table(spark, odd, "topic_records")
    path = str(tmp_path / "avro")
    lake_sink.archive_avro(spark, records, path)
    back = lake_sink.read_avro_archive(spark, path)
    assert bag(back.collect()) == bag(records.collect())
    topics = {r[0] for r in records.select("topic").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith("topic=")} == topics
    for d in os.listdir(path):
        if d.startswith("topic="):
            assert all(p.startswith("partition=") for p in os.listdir(os.path.join(path, d))
                       if not p.startswith((".", "_")))


def test_orc_table_keeps_text_byte_for_byte(spark, odd, tmp_path):
    customers = read_table(spark, odd, "customer_profiles")
    back = lake_sink.write_orc_table(spark, customers, "customers_orc_check", str(tmp_path / "orc"))
    assert bag(back.collect()) == bag(customers.collect())
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in customers.schema.fields]
    kind = spark.sql("DESCRIBE TABLE EXTENDED customers_orc_check").where("col_name = 'Type'").first()[1]
    assert kind == "EXTERNAL"
