"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from airshed.llm import minhash, shingles
from airshed.llm.components import components


def brute(rows, words, percent):
    """{doc_id: (set size, component)} by comparing every pair of sets."""
    sets = {}
    for doc_id, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()
    root = {d: d for d in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {d: new if r == old else r for d, r in root.items()}
    return {d: (len(s), root[d]) for d, s in sets.items()}


def made_up_copies():
    """Texts with exact copies, chains of edits and odd rows; all of it is made up for the test."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeÉß", k=rnd.randint(2, 6))) for _ in range(500)]
    rows = []
    for group in range(12):
        text = rnd.choices(words, k=rnd.randint(20, 200))
        for copy in range(10):
            if copy % 3:
                text = list(text)
                for _ in range(rnd.randint(1, 3)):
                    text[rnd.randrange(len(text))] = rnd.choice(words)
            rows.append((group * 100 + copy, rnd.choice([" ", "\t", "\n"]).join(text)))
    return rows + [(5000, None), (5001, ""), (5002, " \n"), (5003, "One"), (5004, "one"), (5005, "one two"), (5006, "x" * 5000), (5007, rows[0][1].upper())]


@pytest.mark.parametrize("words, percent, block", [(3, 85, 1000), (5, 80, 1000), (3, 85, 4)])
def test_matches_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(minhash, "FAMILY_BLOCK", block)
    rows = made_up_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS first", "2 AS component", "3 AS part").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_empty_table(spark):
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_across_blocks(monkeypatch):
    texts = [t or "" for _, t in made_up_copies()]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.r_[0, np.cumsum([len(t.encode()) for t in texts])]
    whole = shingles.word_hashes(data, offsets)
    monkeypatch.setattr(shingles, "BLOCK", 97)
    parts = shingles.word_hashes(data, offsets)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_signature_estimates_likeness():
    rnd = np.random.default_rng(2)
    pool = rnd.integers(0, 2**63, 3000).astype(np.uint64)
    circle = minhash._circle()
    a, b = minhash.signature(pool[:2000], circle), minhash.signature(pool[1000:], circle)
    assert abs((a == b).mean() - 1 / 3) < 0.1


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(50)] + [(5000, 5000)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1051)}
