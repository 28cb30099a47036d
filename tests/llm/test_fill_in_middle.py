"""Rearranged documents against a plain rule for each text. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from stageflow.llm.fill_in_middle import ERROR, RankIndex, fill_in_middle, restored


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_the_index_is_exact_and_its_segments_within_the_error():
    rng = np.random.default_rng(5)
    for steps in (rng.integers(40, 80, 5000), rng.integers(0, 900, 5000), np.zeros(700, int), [5], [1, 10 ** 12, 1]):
        offsets = np.cumsum(steps)
        index = RankIndex.fit(offsets)
        ranks = np.arange(len(offsets))
        assert (index.offset(ranks) == offsets).all()
        assert abs(index.predict(ranks) - offsets).max() <= ERROR + 1
    assert len(RankIndex.fit(np.arange(0, 10 ** 6, 50)).starts) == 1


def test_texts_are_cut_by_their_lines_and_can_be_restored(make_docs):
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "a\nb", "é\n漢字\n😀 x\n" * 40, "<P>\nx", "a <\nS>\n<", "<S", "P>\n<M", "\r\na\r\n", " " * 5000 + "\nz", *["l\n" * k for k in range(30)]]
    rows = [*enumerate(texts), (3, "again\nagain\n"), (None, "no\nid\n"), (100, "word " * 200_000 + "\n" + "x\n" * 50_000)]
    out = fill_in_middle(make_docs(rows))
    got = out.withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((expected(*r) for r in rows), key=str)
    assert sorted(r.text for r in got) == sorted(t or "" for _, t in rows)


def test_shares_of_forms(make_docs):
    docs = make_docs([(i, "a\nb\n") for i in range(400)])
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    forms = [r.form for r in fill_in_middle(docs, percent=50, suffix_first=0).collect()]
    assert 140 < forms.count("plain") < 260 and "spm" not in forms
    assert fill_in_middle(make_docs([])).collect() == []
