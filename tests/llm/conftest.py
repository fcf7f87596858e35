"""Corpora that all tests of the corpus jobs share."""

import pytest
from corpora import COLUMNS, invented_texts


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
