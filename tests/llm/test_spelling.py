"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from airshed.llm import spelling


def edits(word, letters):
    """Every word that one inserted, deleted or replaced letter makes of ``word``."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def brute(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = sorted({c for w in counts for c in w})
    rows = {}
    for word, n in counts.items():
        near = {w for w in edits(word, letters) if w in counts and w != word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = [best if near and counts[best] >= 2 * n else None, word, n, len(near)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: (form, root, n, near, counts[form] if form else None) for w, (form, root, n, near) in rows.items()}


def made_up_texts():
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcdnoéÿÉ", k=rnd.randint(4, 8))) for _ in range(150)] + ["a" * 300, "b" * 3000]
    texts = []
    for _ in range(300):
        chosen = rnd.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=40)
        for i in range(0, 40, 4):
            at = rnd.randrange(len(chosen[i]))
            chosen[i] = chosen[i][:at] + rnd.choice(["", "a", "É", "Nb"]) + chosen[i][at + 1 :]
        texts.append(rnd.choice([" ", "-", "1", "\n"]).join(chosen))
    return texts + [None, "", " 12 ", "AAAAA aaaaa Aaaaa", *["a" * 299] * 3, *["aaaab"] * 6, *["aaabb"] * 12]


@pytest.mark.parametrize("cell, few", [(5000, 16), (20, 1), (2, 16)])
def test_matches_all_edits(spark, monkeypatch, cell, few):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "FEW", few)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string").selectExpr("*", "1 AS word", "2 AS cell").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == brute(texts)
    assert any(form and root != form for form, root, *_ in got.values())


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("few",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
