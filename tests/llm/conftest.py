"""Shared fixtures for the corpus operator tests."""

import random

import pytest
from tokenizers import Tokenizer

from shoptrail.llm import tables
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.licences import train_licence_model
from tests.conftest import get_data_dir


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def small_corpus() -> str:
    """Return a data directory with 1,000 documents."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return a data directory with 10,000 documents, enough to evaluate classifiers."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def codec(spark):
    return ByteBpe(spark, tables.get_vocabulary_path(tables.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tables.get_vocabulary_path(tables.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def licence_model(spark, small_corpus):
    return train_licence_model(tables.documents(spark, small_corpus))
