"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, log_weight string, node string, " + ", ".join(
    f"{name} string" for name in ("_node", "_sha", "_keep", "_ties", "text_hash", "component_id", "row", "_text", "keep_id", "text_sha256", "ties"))


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators also use."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", None, "mine", *[None] * 12) for i, t in rows], DOCUMENTS).repartition(3)

    return make
