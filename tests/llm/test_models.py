"""Learned operators: selection, languages and scores. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stageflow.llm.importance import kth_largest, resample
from stageflow.llm.language import identify_languages
from stageflow.llm.language_model import score_texts


def test_selection_drops_what_targets_never_say(spark, make_docs):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(["sun", "moon", "tree", "lake"]) for _ in range(20)) + (" spam now" if i % 4 == 0 else "")) for i in range(600)]
    rows += [(1000, None), (1001, "")]
    good = spark.createDataFrame([(i,) for i in range(600) if i % 4], "doc_id long")
    kept = resample(make_docs(rows), good)
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {i for i, _ in rows if i % 4 or i >= 1000}
    assert kept.columns[-2:] == ["log_weight_", "sample_key"]
    assert resample(make_docs(rows), good, size=10).count() == 10
    assert resample(make_docs(rows), good.where("false")).count() == len(rows)
    assert resample(make_docs(rows).where("false"), good).count() == 0


def test_kth_largest(spark):
    values = spark.range(1000).select((F.col("id") % 100).cast("double").alias("v"))
    assert [kth_largest(values, k, few=5) for k in (1, 10, 11, 1000)] == [99.0, 99.0, 98.0, 0.0]


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(2)
    sounds = {"xx": ["ka", "to", "mi"], "yy": ["ström", "ält", "öd"], "zz": ["пра", "во", "да"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(8)), lang) for i in range(150) for lang in [list(sounds)[i % 3]]]
    rows += [(500, None, "xx"), (501, "12 !?", "xx"), (502, "kato mika", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:150])
    assert (got[500].lang_pred, got[501].lang_pred, got[502].lang_pred) == ("und", "und", "xx")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(empty).count() == 0


def test_small_languages_in_another_script_are_told_apart(spark):
    draw = random.Random(3)
    letters = {"aa": "abcdefghijklmnopqrstuvwxyz0123456789.,!?-;:", "bb": "біїєґ", "cc": "бщъжю", "dd": "быэёл"}
    langs = ["aa"] * 400 + ["bb", "cc", "dd"] * 12
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(60 if lang == "aa" else 8)), lang) for i, lang in enumerate(langs)]
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: lang for i, _, lang in rows}


def test_scores(make_docs):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(["The cat sat", "a dog ran", f"n{draw.randrange(300)}"]) for _ in range(15))) for i in range(200)] + [(900, None), (901, "the cat"), (902, "zzz " * 20_000)]
    docs = make_docs(rows).withColumn("later", F.col("doc_id") % 5 == 0)
    got = {r.doc_id: r for r in score_texts(docs, "later").collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score <= 0
    later = [r for r in got.values() if r.doc_id % 5 == 0 and r.doc_id < 200]
    assert sum(r.score for r in later) > sum(r.base_score for r in later)
    assert score_texts(docs.where("false"), "later").count() == 0
    assert all(r.score <= 0 for r in score_texts(docs.withColumn("later", F.lit(True)), "later").collect())


def test_scores_count_every_ngram_however_rare(make_docs):
    """Against the model written out over plain counts."""
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(6)))) for i in range(120)]
    seen = [[*t.split(), None] for i, t in rows if i % 4]
    counts = Counter(tuple(t[k:k + n]) for t in seen for n in (1, 2, 3) for k in range(len(t) - n + 1))
    total, distinct = sum(map(len, seen)), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] - 0.75 if counts[gram] else 0.75 * distinct) / total
        seen, shorter = counts[gram[:-1]], chance(gram[1:])
        share = 0.75 * seen ** -0.1 if seen else 1
        return (1 - share) * counts[gram] / max(seen, 1) + share * shorter

    got = {r.doc_id: r.score for r in score_texts(make_docs(rows).withColumn("later", F.col("doc_id") % 4 == 0), "later").collect()}
    for i, text in rows:
        words = [*text.split(), None]
        assert math.isclose(got[i], sum(math.log10(chance(tuple(words[max(0, k - 2):k + 1]))) for k in range(len(words))), rel_tol=1e-9)


def test_scores_do_not_depend_on_how_texts_are_batched(spark, make_docs):
    draw = random.Random(6)
    docs = make_docs([(i, " ".join(draw.choice("abcd") for _ in range(4))) for i in range(90)]).withColumn("later", F.col("doc_id") % 4 == 0)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual, scores = spark.conf.get(size), []
    try:
        for rows in (usual, "1"):
            spark.conf.set(size, rows)
            scores.append({r.doc_id: r.score for r in score_texts(docs, "later").collect()})
    finally:
        spark.conf.set(size, usual)
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-9) for i in range(90))


def _automaton(learned, read=(), bits=48):
    """The automaton of texts of which the first ones are learned from."""
    import numpy as np
    import pyarrow as pa

    from stageflow.llm import language_model as model

    texts = [*learned, *read]
    held_out = [k >= len(learned) for k in range(len(texts))]
    chunk = model._Texts.of(pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "held_out": held_out, "text": texts}))
    counts = model._distinct_runs(chunk, bits)[1]
    tokens = int(chunk.lengths[:len(learned)].sum())
    distinct = len(np.unique(chunk.place[:tokens]))
    return model.Automaton(chunk, bits, counts, tokens, distinct), np.cumsum(chunk.lengths)


def test_next_word_chances_add_up_to_one():
    """Over all words, the end and an unknown word, after states of any length."""
    states = ["", "a", "b", "a b", "b a", "c a", "new a", "a new"]
    reads = [f"{state} {word}".strip() for state in states for word in ("a", "b", "c", "unheard")]
    automaton, ends = _automaton(["a b a c", "b a b", "c a b a a"], reads + states)
    scores, ends = 10.0 ** automaton.walk(), ends[3:]
    for k in range(len(states)):
        words = sum(scores[ends[4 * k + j] - 2] for j in range(4))
        assert math.isclose(words + scores[ends[len(reads) + k] - 1], 1), states[k]


def test_a_failure_leads_to_the_state_without_the_oldest_word():
    """By hand: "c" alone follows "a b", so in "a b d" the last word is read from the state "b"."""
    import numpy as np

    automaton, ends = _automaton(["a b c", "b d"], ["a b d"])
    place = np.array([ends[-1] - 2])
    state, score = automaton.read(automaton.at[2, place - 1], place)
    assert state[0] == automaton.at[2, place[0]]
    from_b = (1 - 0.75 * 2 ** -0.1) * 1 / 2 + 0.75 * 2 ** -0.1 * (1 - 0.75) / 7
    assert math.isclose(10 ** score[0], 0.75 * from_b)


def test_ngrams_of_different_lengths_are_told_apart_when_hashes_meet():
    """With few bits, as many of these n-grams meet as 48 bits would let meet in a large corpus."""
    draw = random.Random(7)
    automaton, ends = _automaton([" ".join(str(draw.randrange(300)) for _ in range(40)) for _ in range(100)], bits=20)
    assert len(automaton.walk()) == ends[-1]
    longer = automaton.length[:-1] > 1
    assert (automaton.length[automaton.failure[:-1]] == automaton.length[:-1] - 1)[longer].all()
