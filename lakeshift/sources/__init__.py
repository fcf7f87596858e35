"""Readers: the day-partitioned change lake, JDBC databases and topic streams."""
