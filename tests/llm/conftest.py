"""Helpers for the text job tests. All texts in these tests are made up."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts; ids count from 1."""

    def build(*texts, source="a"):
        return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts, 1)], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
