"""Small tables for the tests of this package; all texts are made up."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, size int, score string"


@pytest.fixture
def documents(spark, tmp_path):
    """Writes rows of (doc_id, text[, lang, source]) as Parquet, with columns whose names clash with results."""

    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), 7, "x") for r in rows]
        path = str(tmp_path / f"docs{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(full, DOCS).write.parquet(path)
        return spark.read.parquet(path)

    return make


@pytest.fixture
def vocabularies():
    import os

    return os.environ["TOKENIZER_DIR"]
