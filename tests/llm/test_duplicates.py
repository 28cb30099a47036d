"""Exact and near duplicates against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from hashlib import sha256

from stageflow.llm.components import connected_components
from stageflow.llm.exact_duplicates import drop_duplicates, duplicate_groups
from stageflow.llm.near_duplicates import _merged_keys, drop_near_duplicates, near_duplicate_classes

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows):
    sets = [shingles(t) for _, t in rows]
    names = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                names = [names[i] if n == names[j] else n for n in names]
    return {(rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if names[j] == names[i])) for i in range(len(rows))}


def versions():
    draw = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "one two three four"), (906, "één twee drie"), (907, "word " * 30_000)]
    for group in range(6):
        first = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 20, 80, 300]))]
        for copy in range(25):
            words = list(first)
            for _ in range(copy // 6):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            rows.append((group * 100 + copy, " ".join(words)))
    return rows


def test_near_duplicate_classes_equal_brute_force(make_docs):
    rows = versions()
    got = near_duplicate_classes(make_docs(rows)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == classes(rows)


def test_shingles_that_the_same_sets_share_are_one_key(spark):
    draw = random.Random(5)
    passage = {k: {1, 2} for k in range(300)}
    family = {k: {n for n in range(100, 160) if draw.random() < 0.95} for k in range(300, 400)}
    shared = passage | family | {400: {1, 3}, 401: {2}}
    rows = _merged_keys(spark.createDataFrame([(k, n) for k, nodes in shared.items() for n in nodes], "key long, node long")).collect()
    assert len(rows) < 0.5 * sum(map(len, shared.values()))
    held = {}
    for r in rows:
        held.setdefault(r.node, {})[r.key] = r.weight
    assert sorted(held[1].values()) == [1, 300] and list(held[2].values()) == [300] and list(held[3].values()) == [1]
    for a, b in [(1, 2), (1, 3), (100, 101), (120, 159)]:
        both = sum(min(w, held[b].get(k, 0)) for k, w in held[a].items())
        assert both >= sum(a in nodes and b in nodes for nodes in shared.values())


def test_one_document_of_each_class_stays(make_docs):
    rows = versions()
    kept = drop_near_duplicates(make_docs(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in classes(rows)})
    assert kept.columns == make_docs(rows).columns


def test_a_repeated_id_does_not_take_another_text_along(make_docs):
    copied, alone = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    kept = drop_near_duplicates(make_docs([(1, copied), (5, f"{copied} more"), (5, alone)]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, copied), (5, alone)]


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_exact_copies(make_docs):
    rows = [(1, "Same text"), (7, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (8, "é"), (9, "same text")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in duplicate_groups(make_docs(rows)).collect()}
    texts = {i: (t or "").translate(LOWER) for i, t in rows}
    for i, text in texts.items():
        same = [j for j in texts if texts[j] == text]
        assert got[i] == (max(same), len(same), i == max(same), sha256(text.encode()).hexdigest())
    assert sorted(r.doc_id for r in drop_duplicates(make_docs(rows)).collect()) == sorted(i for i in got if got[i][2])


def test_repeated_rows_leave_one(make_docs):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")]
    assert sorted((r.doc_id or 0, r.kept) for r in duplicate_groups(make_docs(rows)).collect()) == [(0, False), (0, True), (1, False), (1, True), (2, True)]
    assert drop_duplicates(make_docs(rows)).count() == 3


@pytest.mark.parametrize("operator", [near_duplicate_classes, drop_near_duplicates, duplicate_groups, drop_duplicates])
def test_no_rows(make_docs, operator):
    assert operator(make_docs([(1, "a")]).where("false")).count() == 0
