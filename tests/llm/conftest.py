"""Fixtures for the corpus tests, including Spark settings that speed up their many small jobs."""

import os

import pytest

from tests.support.spark import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return os.environ["TOKENIZER_DIR"]
