"""Spark-native change-data pipeline for an order service.

The package turns database change streams into analytics tables:

* ``functions``  – column expressions (time conversion, lake-day columns).
* ``operators``  – DataFrame -> DataFrame operators on change rows and topic
  records (unwrap, route, latest-by-key, upsert, history folding, checks).
* ``sources`` / ``sinks`` – the day-partitioned lake, JDBC databases, topic
  record files, Avro / ORC archives and warehouse tables.
* ``plans``      – end-to-end batch jobs (order lifecycle report, daily order
  history, replica state, lake maintenance) taking ``(spark, table_dir)``.
* ``streaming``  – Structured Streaming versions of the live tables.
"""

__version__ = "0.1.0"
