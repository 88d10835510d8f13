"""Helpers for the corpus operators; every text in these tests is made up."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    def path(name: str) -> str:
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    return path


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make
