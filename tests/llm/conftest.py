"""Small documents for the corpus operators, odd rows included."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture()
def docs_of(spark):
    """Documents with the given texts, ids from 0 on unless given as pairs."""

    def make(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
