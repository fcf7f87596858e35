"""Streams read a table stored as one file or as a folder of part files."""

import os
import shutil

import pytest
from helpers import bag
from lakeshift.session import read_table
from lakeshift.streaming import jobs


@pytest.fixture(scope="module")
def folders(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("order_changes", "topic_records", "legacy_order_changes"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    shutil.copy(os.path.join(small, "value_schemas.parquet"), root)
    return root


@pytest.mark.parametrize("job", [
    jobs.stream_lifecycle, jobs.stream_latest_state, jobs.stream_topic, jobs.archive_changes_to_lake,
])
def test_folder_and_file_give_the_same_rows(spark, small, folders, job):
    assert bag(job(spark, folders).collect()) == bag(job(spark, small).collect())


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_topic(spark, str(tmp_path))
