import os

import pytest

from barcast.llm import joins


@pytest.fixture(scope="session")
def corpus_dir(market):
    """Directory containing realistic documents, labels and benchmark tables."""
    return market.path


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def as_if_large(monkeypatch, spark):
    """Force the large-input code paths on small data: Bloom-filtered shuffle joins and salting of any repeated key."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
