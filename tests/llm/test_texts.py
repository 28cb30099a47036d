"""Operators on texts and URLs: packing, chats, licences, benchmarks and URL lists. All texts,
chat turns and addresses are made up for the tests."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from stageflow.llm.chat_trees import format_conversations, format_turn, parse_turns, read_conversations
from stageflow.llm.contamination import contaminated_documents, drop_contaminated, tile
from stageflow.llm.licences import default_notices, find_licences
from stageflow.llm.packing import pack_documents
from stageflow.llm.tokens import default_vocabulary, encoder
from stageflow.llm.url_lists import judge_urls


def test_packed_pieces_are_the_tokens_of_the_texts(make_docs):
    rows = [(1, "The cat, it's  here\n\n and 123 dogs "), (2, None), (3, ""), (4, " Über alles ​ x²½ "), (5, "long word " * 3000), (5, "long word " * 3000), (None, "a  b"), (6, "\n \n\t tab"), (7, "x" * 5000)]
    pieces = pack_documents(make_docs(rows)).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    found: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.sequence_id, p.offset)):
        found.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
    for doc_id in {i for i, _ in rows}:
        assert found[doc_id] == [x for i, t in rows if i == doc_id for x in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]]
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(a + n == b for (_, a, n), (_, b, _) in zip(places, places[1:]) if b)
    assert all(a + n == 1024 for (_, a, n), (_, b, _) in zip(places, places[1:]) if not b)
    assert pack_documents(make_docs(rows).where("false")).count() == 0


def test_conversations_survive_the_round_trip(spark):
    control = ["\\", "###", "</turn>", "\\### user: x</turn>\n", ": ", "####", "<|endoftext|>", "</turn", "", "a\r\nb", "\\\\###"]
    rows = [(i, turn, ["user", "assistant"][turn % 2], "hello" if turn == 0 else control[(i + turn) % len(control)]) for i in range(60) for turn in range(1 + i % 5)]
    rows += [(100, 0, None, None), (101, None, "a: b\\", "x"), (None, 1, "user", "y"), (102, 0, "user", "twice"), (102, 0, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = format_conversations(turns, pack_tokens=60, pack_conversations=20)
    want = {}
    for i, turn, role, text in rows:
        want.setdefault(i, []).append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in read_conversations(packs).collect()}
    assert got.keys() == want.keys()
    for i, talk in want.items():
        assert [tuple(t) for t in got[i].turns] == [(r, t) for _, r, t in sorted(talk)]
        assert got[i].loss_texts == [t for _, r, t in sorted(talk) if r == "assistant" and t]
    assert format_conversations(turns.where("false")).count() == 0


def test_shared_turns_are_written_once_and_attended_to(spark):
    rows = [(i, t, "user", text) for i, talk in enumerate(["ab", "ac", "abd", "ab"]) for t, text in enumerate(talk)]
    pack, = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), pack_tokens=10**6).coalesce(1).collect()[:1]
    positions = np.frombuffer(pack.positions, "<i4")
    for talk in pack.conversations:
        path = [pack.segments[k] for k in talk.path]
        assert [x for s in path for x in positions[s.start:s.end]] == list(range(sum(s.end - s.start for s in path)))
        for k, s in enumerate(path):
            assert [x for a in s.ancestors for x in range(a.start, a.end)] == [x for a in path[:k] for x in range(a.start, a.end)]


def test_licence_notices(spark, make_docs):
    rows = [(1, "Some prose.\nReleased under the MIT license\nmore"), (2, "we met under the tree"), (3, None), (4, ""), (5, "LICENSED under the Apache License, version 2.0!\r\nLicensed under CC BY-NC 4.0.")]
    got = {(r.doc_id, r.line, r.license_id) for r in find_licences(make_docs(rows), default_notices(spark)).collect()}
    assert got == {(1, 2, "MIT"), (5, 1, "Apache-2.0"), (5, 2, "CC-BY-NC-4.0")}
    assert find_licences(make_docs(rows), default_notices(spark).where("false")).count() == 0


def test_licence_texts_are_found_across_and_within_lines(spark, make_docs):
    header = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    notices = default_notices(spark)
    mit = max((r.text for r in notices.where("license_id = 'MIT'").collect()), key=len)
    other = "Some words of prose that say nothing. " * 30
    rows = [(1, f"{other}\n# {header}\n{other}"), (2, f"{other}{' '.join(header.split())} {other}"), (3, f"{other}\n{' '.join(mit.split())}\n{other}"),
            (4, "Copyright 2024 Acme. Licensed under the MIT License."), (5, other), (6, "Licensed under the MIT License. " * 2)]
    got = sorted((r.doc_id, r.line, r.license_id) for r in find_licences(make_docs(rows), notices).collect())
    assert [g for g in got if g[0] > 2] == [(3, 2, "MIT"), (4, 1, "MIT"), (6, 1, "MIT"), (6, 1, "MIT")]
    assert [(i, line) for i, line, name in got if i < 3 and name.startswith("GPL")] == [(1, 2), (2, 1)]


def test_benchmark_passages_are_found_in_any_order(spark, make_docs):
    item = [f"b{i}" for i in range(40)]
    filler = " ".join(f"f{i}" for i in range(300))
    swapped = f"{' '.join(item[20:])}. {filler} {' '.join(item[:20])}"
    rows = [(1, f"{filler} {' '.join(item).upper()} {filler}"), (2, swapped), (3, f"{filler} {' '.join(item[:12])}"), (4, None), (5, ""), (6, filler)]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (None, "x"), (11, "too short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage, r.tiles) for r in contaminated_documents(make_docs(rows), benchmark, block_bytes=100).collect()}
    assert got == {1: (9, 1.0, 1), 2: (9, 1.0, 2)}
    assert sorted(r.doc_id for r in drop_contaminated(make_docs(rows), benchmark).collect()) == [3, 4, 5, 6]
    assert drop_contaminated(make_docs(rows), benchmark.where("false")).count() == 6


def test_tiles_do_not_overlap():
    item, text = (np.array(x, np.uint64) for x in ([1, 2, 3, 4, 5, 6, 7], [3, 4, 5, 6, 7, 9, 1, 2, 3, 4, 5, 6]))
    assert tile(item, text, 2) == [(0, 6, 6)]


def test_url_verdicts(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1", "http://example.net/de", "http://x.org/fr/", "http://notexample.com/de/", "http://example.com/de/?q=1",
            "http://example.com", None, "no scheme", "http://bad.org/page?utm=1", "http://bad.org/other", "http://net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("https://BAD.org/page#top",), (None,)], "url string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rules, listed).orderBy("page_id").collect()]
    assert got == [("net/", "block"), ("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow"), (None, "allow"), ("example.com/de/", "block"),
                   (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), ("net/", "block")]
    assert judge_urls(pages, rules.where("false"), listed.where("false")).where("verdict = 'block'").count() == 0


def test_benchmark_items_without_an_id_are_found(spark, make_docs):
    item = " ".join(f"b{i}" for i in range(20))
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    docs = make_docs([(1, f"so {item} there"), (2, "nothing of it")])
    assert [(r.doc_id, r.item_id, r.coverage) for r in contaminated_documents(docs, benchmark).collect()] == [(1, None, 1.0)]
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [2]


def test_long_runs_of_blanks_are_encoded():
    """A made-up text with more blanks or line breaks than the splitting pattern can hold."""
    tokens = encoder(default_vocabulary())
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "a \n" * 3 + "\t " * 600_000 + "é"):
        assert tokens.decode(tokens.encode(text)) == text
    text = "<\\ :" * 500_000 + " " * 1_200_000
    assert parse_turns("".join(format_turn("user: x", text))) == [("user: x", text)]
