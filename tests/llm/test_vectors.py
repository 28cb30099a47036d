"""Hard negatives and near-duplicate vectors against plain comparisons of all pairs. All
vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stageflow.llm import hard_negatives, similar_vectors
from stageflow.llm.hard_negatives import lookup_scores, mine_hard_negatives, pack_planes, subset_sums, unpack_planes

ROWS = "vec_id long, embedding array<float>, label int, node string, score string, component string"


@pytest.fixture
def make_vectors(spark):
    """Vectors with extra columns whose names the operators also use."""
    def make(rows):
        return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], label, None, "mine", None) for i, v, label in rows], ROWS).repartition(3)

    return make


ODD = [(900, None, 1), (901, [0.0, 0.0, 0.0], 1), (902, [1.0, None, 0.0], 1), (903, [float("nan"), 0.0, 1.0], 1), (904, [float("inf"), 0.0, 1.0], 1), (905, [1.0, 0.0, 0.0], None), (906, [], 1)]


def usable(vector, label):
    return label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def padded(vector, width):
    return np.pad(np.array(vector, np.float32).astype(float), (0, width - len(vector)))


def test_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-256, 257, (40, 13)), rng.integers(-256, 257, (6, 16))
    packed = pack_planes(rows, 10)
    assert (unpack_planes(packed)[:, :13] == rows).all()
    assert (lookup_scores(subset_sums(anchors), packed) == rows @ anchors[:, :13].T).all()


def expected_negatives(rows, anchors):
    kept = [(i, np.floor(256 * padded(v, 12)).astype(int), label) for i, v, label in rows if usable(v, label)]
    found = set()
    for a, vector, label in kept:
        if a not in anchors:
            continue
        scored = sorted((-int(v @ vector), i, other == label) for i, v, other in kept if i != a)
        for minus_p, p, _ in [s for s in scored if s[2]][:3]:
            fits = [(i, -s) for s, i, same in scored if not same and 30 * -minus_p <= 100 * -s <= 90 * -minus_p][:4]
            found |= {(a, p, k + 1, i, -minus_p, s) for k, (i, s) in enumerate(fits)}
    return found


def test_negatives_equal_a_comparison_of_all_rows(make_vectors, monkeypatch):
    """With tied scores, copies, shorter vectors and anchors in several blocks."""
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "_CACHED", 3)
    rng = np.random.default_rng(2)
    rows = [(i, np.round(rng.normal(0.3, 0.4, 12), 1), int(rng.integers(3))) for i in range(120)]
    rows += [(200 + i, rows[5][1], i % 3) for i in range(30)] + [(300, [0.9, 0.7], 1), *ODD]
    anchors = {0, 5, 7, 11, 40, 77, 201, 202, 300, 903, 905}
    got = {tuple(r) for r in mine_hard_negatives(make_vectors(rows), F.col("vec_id").isin(list(anchors)), positives=3, negatives=4).collect()}
    assert got == expected_negatives(rows, anchors)
    assert len({r[0] for r in got}) > 5


def test_no_anchors_give_no_negatives(make_vectors):
    assert mine_hard_negatives(make_vectors(ODD), F.col("vec_id") < 0).collect() == []
    assert mine_hard_negatives(make_vectors([]), F.lit(True)).collect() == []


def expected_classes(rows):
    links = {i: set() for i, *_ in rows}
    kept = [(i, padded(v, 16), label) for i, v, label in rows if usable(v, label) and any(v)]
    for i, v, label in kept:
        for j, w, other in kept:
            if i != j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].add(j)
    found = {}
    for i in sorted(links):
        reached = [i] if i not in found else []
        for j in reached:
            found[j] = i
            reached += [k for k in links[j] if k not in found and k not in reached]
    return {(i, len(links[i]), found[i], found[i] == i) for i in links}


def test_classes_equal_a_comparison_of_all_pairs(make_vectors, monkeypatch):
    """Copies, a large group of near copies in several blocks, chains and equal vectors of two labels."""
    monkeypatch.setattr(similar_vectors, "_TILE", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 16))
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(100 + i, vectors[1], 1) for i in range(20)] + [(130 + i, vectors[1], 0) for i in range(3)]
    rows += [(150 + i, vectors[2] + rng.normal(scale=0.22, size=16), 0) for i in range(90)]
    rows += [(300 + i, [*np.cos([0.3 * i]), *np.sin([0.3 * i])], 1) for i in range(6)] + ODD
    got = {tuple(r) for r in similar_vectors.similar_vectors(make_vectors(rows)).collect()}
    assert got == expected_classes(rows)


def test_isolated_pairs_at_the_threshold_are_found(make_vectors):
    rng = np.random.default_rng(4)
    a = rng.normal(size=(1500, 32))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(1)[:, None] * a
    b = 0.935 * a + np.sqrt(1 - 0.935 ** 2) * side / np.linalg.norm(side, axis=1)[:, None]
    got = similar_vectors.similar_vectors(make_vectors([(i, v, 0) for i, v in enumerate([*a, *b])])).where("n_links > 0").count()
    assert got >= 0.97 * 3000


def test_no_vectors_give_no_classes(make_vectors):
    assert similar_vectors.similar_vectors(make_vectors([])).collect() == []
