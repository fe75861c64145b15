"""Small tables that the corpus tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENT_FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Function of texts, or (doc_id, text) pairs, that makes a documents table."""

    def build(rows, partitions=3):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        full = [(i, text, "en", "made", None if text is None else len(text)) for i, text in rows]
        return spark.createDataFrame(full, DOCUMENT_FIELDS).repartition(partitions)

    return build
