"""Repeated-passage removal against a brute-force search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from airshed.llm import suffixes


def brute(rows, length):
    """{doc_id: (removed ranges, kept bytes)} by looking up every window."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.r_[0, gone.astype(int), 0]))
        out[doc_id] = ([tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def made_up_corpus():
    """Random texts that share passages, lines and whole copies; all of it is made up for the test."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rnd.choices(words, k=n))
    passages = [say(40) for _ in range(4)]
    line = say(9)[:60]
    rows = [(i, " ".join([say(rnd.randint(0, 60)), rnd.choice(passages)[rnd.randint(0, 30) :], line, say(5)])) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(5)]
    rows += [(110, None), (111, ""), (112, "x" * 450), (113, "ab" * 200), (114, "x" * 99), (115, say(3000)), (116, "=" * 300 + "\0" * 120)]
    return rows


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_matches_brute_force(spark, frequent):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS start", "1 AS n", "2 AS anchor").repartition(5)
    got = {r.doc_id: ([(x.start, x.end) for x in r.removed], bytes(r.kept)) for r in suffixes.remove_repeats(docs, 100, frequent).collect()}
    assert got == brute(rows, 100)


def test_block_borders(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 700)
    data = np.frombuffer(" ".join(t or "" for _, t in made_up_corpus()).encode(), np.uint8)
    whole = suffixes._runs(data, np.array([len(data)]), 100)
    assert whole[3].sum() == len(data) - 99


def test_suffix_order_and_common_prefixes():
    rnd = np.random.default_rng(1)
    text = np.r_[rnd.integers(97, 100, 500), np.full(90, 98), rnd.integers(97, 99, 300)].astype(np.uint8)
    wanted = rnd.random(len(text)) < 0.7
    raw = text.tobytes()
    order = suffixes.sort_suffixes(text, wanted, 100)
    assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
    keys = [raw[i : i + 100] for i in order]
    assert keys == sorted(keys)
    shared = suffixes.common_prefixes(text, order, 100)
    for k in range(1, len(order)):
        a, b = keys[k - 1].ljust(100, b"\0"), keys[k].ljust(100, b"\0")
        assert shared[k] == next((i for i in range(100) if a[i] != b[i]), 100)


def test_empty_table_and_digest(spark, sf_small):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.remove_repeats(empty).count() == 0
    want = brute([(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()], 100)
    got = {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in suffixes.repeated_passages(spark, sf_small).collect()}
    assert got == {k: (sum(b - a for a, b in s), len(s), hashlib.sha256(t).hexdigest()) for k, (s, t) in want.items()}
