"""Collocations, licences and the conversation tree against plain Python versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from failcast.llm import collocations, conversation_trie, license_scan

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def phrase_table(rows, longest, least, top):
    """Every phrase counted at every place, and every pair of phrases compared."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = lambda s, p: s[0] == p[0] and len(s) < len(p) and any(p[i : i + len(s) - 1] == s[1:] for i in range(1, len(p)))
    rows = []
    for p, a in found.items():
        if not any(inside(p, q) and 100 * b >= 50 * a for q, b in found.items()):
            score, k = min((10**6 * a * a // (f[p[: k + 1]] * f[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1))
            rows.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[: k + 1]], f[(p[0], *p[k + 1 :])]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    words = ["New", "york", "New York", "new york city", "the", "a", "tea,", "tea.", "é", "No\tway", "x\x0by", "\x1c", "hot  hot", "\x85"]
    rows = [(i, rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randint(0, 40))), 0) for i in range(150)]
    rows += [(None, "en", None, 1), (1, "", "", 2), (2, "long", "a b c " * 5000, 3), rows[0], (3, "w x", "y z " * 12, 0), (4, "w", "x y z " * 12, 0)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, n long")


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations(texts, longest, monkeypatch):
    monkeypatch.setattr(collocations, "_TOGETHER", 70_000 if longest == 3 else 7)  # phrases lie across the borders of what is counted together
    got = collocations.find_collocations(texts, longest=longest, least=10, top=6)
    want = phrase_table([tuple(r) for r in texts.select("lang", "text").collect()], longest, 10, 6)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_words_that_share_a_number_get_new_ones(texts, monkeypatch):
    want = sorted(map(tuple, collocations.find_collocations(texts).collect()))
    real, attempts = collocations._words, []

    def clashing(relation, attempt):
        attempts.append(attempt)
        words = real(relation, attempt)
        return words.union(words.limit(1)) if attempt == 0 else words

    monkeypatch.setattr(collocations, "_words", clashing)
    assert sorted(map(tuple, collocations.find_collocations(texts).collect())) == want and attempts == [0, 1]


def test_no_texts_no_phrases(texts):
    assert collocations.find_collocations(texts.where("false")).count() == 0


def test_licences(spark):
    mit = license_scan.NOTICES[0][2]
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files, to deal in the software without restriction."
    rows = [
        (0, "The MIT License. MIT-license mit LICENSES", 1), (1, None, 2), (2, "", 3), (3, "apache\x00license é General Public License", 4),
        (4, notice, 5), (5, "license " * 20_000 + "mit license", 6), (6, "permission granted to the person", 7), (7, "Licensed under CC BY-NC 4.0.", 8),
        (None, "mit  license", 9), (0, "The MIT License. MIT-license mit LICENSES", 1), (8, "GNU Lesser General Public License", 10), (9, mit.upper(), 11),
        (10, " ".join(reversed(mit.split())), 12), (11, "plain words about a public park", 13),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    got = {(r["doc_id"], r["n_words"]): r for r in license_scan.label_licences(docs).collect()}
    for doc, text, _ in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        starts = [(i, label) for p, label in license_scan.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        row = got[doc, len(words)]
        places = [i for i, _ in starts]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(starts), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in starts})) and 0 <= row["score"] <= 1
        assert (row["score"] > 0) == (row["labels"] != "")
    label = lambda doc: next(r["labels"] for (d, _), r in got.items() if d == doc)
    assert [label(d) for d in (4, 7, 8, 9, 10, 11)] == ["mit", "cc-by-nc", "gpl,lgpl", "mit", "", ""]
    assert license_scan.label_licences(docs).count() == len(rows) and license_scan.label_licences(docs.where("false")).count() == 0


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix of every conversation, with sums over all prefixes that continue it."""
    members, out = defaultdict(list), set()
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(p[:-1] for p in members if p)
    words = lambda p: len(re.findall("[^\x20\x09-\x0d]+", p[-1][1])) if p else 0
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        saved = sum((len(members[p]) - 1) * words(p) for p in below)
        out.add((min(ids), len(prefix), parent, len(ids), children[prefix], sum(not children[p] for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_conversation_tree(spark):
    """Chat turns made up for the test: few texts, so that many beginnings agree, at lengths around those of the rows."""
    rng = random.Random(1)
    told = [("user", "hello there"), ("bot", "hello there"), ("user", ""), ("bot", "a b\tc\n d")]
    chats = {c: [told[min(rng.randrange(9), 3)] for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 40]))] for c in range(-3, 60)}
    chats[70] = chats[71] = chats[7]
    chats[80] = [*chats[7], *told]
    rows = [(c, t if t else None, role, text or None, 0) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth long")
    silent = spark.createDataFrame([(90,), (90,), (5,), (None,)], "conv_id long")
    got = list(map(tuple, conversation_trie.build_trie(turns, silent).collect()))
    assert set(got) == tree(chats | {90: []}) and len(got) == len(set(got))
    assert set(map(tuple, conversation_trie.build_trie(turns).collect())) == tree(chats)
    assert conversation_trie.build_trie(turns.where("false")).count() == 0


def test_many_equal_conversations_are_listed_in_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_IDS", 16)
    turns = spark.range(-50, 500).selectExpr("id as conv_id", "0 as turn", "'user' as role", "'the same' as text")  # made up for the test
    want = hashlib.sha256(",".join(map(str, range(-50, 500))).encode()).hexdigest()
    assert {r["depth"]: r["ends_sha256"] for r in conversation_trie.build_trie(turns).collect()} == {0: hashlib.sha256(b"").hexdigest(), 1: want}
