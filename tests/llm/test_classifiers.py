"""Language and line-quality models: held-out accuracy and odd inputs."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa

from airshed.llm import language, line_quality

ODD = [(1, None), (2, ""), (3, "12 34 !"), (4, "\n\n\n"), (5, "word"), (6, "a\nb\n"), (7, "the " * 50_000), (5, "word")]


def test_languages_of_held_out_documents(spark, data_root):
    got = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = got.join(docs, "doc_id").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'xx' AS lang_pred")
    model = language.LanguageModel.build({"en": [int.from_bytes(b"the ", "little")], "xx": [int.from_bytes(b"word", "little")]})
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "und", 5: "xx", 6: "en", 7: "en"}
    empty = language.learn(docs.select("doc_id", "text").selectExpr("*", "CAST(null AS string) AS lang"))
    assert {r.lang_pred for r in language.predict(docs, empty).collect()} == {"und"}
    assert language.predict(docs.limit(0), model).count() == 0


def test_filter_lookups_match_plain_sets():
    rnd = np.random.default_rng(6)
    text = lambda n: "".join(rnd.choice(list("abcdefgh ÉéΩ,7"), n))
    known = {f"l{i}": text(400) for i in range(11)}  # more languages than one byte has bits

    def cut(t):
        plain = "".join(c if c.isalpha() else " " for c in t.lower()).encode()
        return [plain[i : i + 4] for i in range(len(plain) - 3)]

    sets = {name: set(cut(t)) for name, t in known.items()}
    model = language.LanguageModel.build({name: [int.from_bytes(g, "little") for g in grams] for name, grams in sets.items()})
    texts = [*known.values(), text(300), known["l3"][:100] + known["l9"][:200], "abcd", "abc", ""]
    want = [[np.mean([g in grams for g in cut(x)]) if cut(x) else 0 for grams in sets.values()] for x in texts]
    order = [list(known).index(name) for name in model.languages]
    assert np.allclose(model.shares(pa.array(texts)), np.array(want)[:, order], atol=0.01)


def test_quality_of_held_out_documents(spark, data_root):
    rows = line_quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = rows.join(labels, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.97 and np.mean(bad) <= 0.1


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "0 AS score", "1 AS quality")
    labels = spark.createDataFrame([(5, 1), (7, 0), (6, None)], "doc_id long, quality int")
    rows = line_quality.score(docs, line_quality.learn(docs, labels)).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    rows = line_quality.score(docs, line_quality.learn(docs, labels.limit(0))).collect()
    assert {r.score for r in rows} == {0.5}


def test_lines_and_their_neighbours():
    features, size, bounds = line_quality.line_features(pa.array(["ab\nCD\n", None, "", "x\n\ny"]))
    assert size.tolist() == [3, 3, 0, 0, 2, 1, 1] and bounds.tolist() == [0, 2, 3, 4, 7]
    k = line_quality.FEATURES
    assert features[0, 2 * k : 3 * k].tolist() == features[1, :k].tolist() and not features[2, k : 3 * k].any()


def test_marginals_match_all_labelings():
    rnd = np.random.default_rng(4)
    model = line_quality.LineModel(rnd.normal(size=3 * line_quality.FEATURES + 3), rnd.normal(size=(2, 2)))
    column = pa.array(["one two\nTHREE ###\n\nfour, five. five\nsix"])
    features, size, _ = line_quality.line_features(column)
    fit = features @ model.weights
    total = np.zeros(2)
    for labels in np.ndindex(*[2] * len(fit)):
        value = np.exp(fit @ labels + sum(model.steps[a, b] for a, b in zip(labels, labels[1:])))
        total += value * np.array([1, (size + 1) @ labels / (size + 1).sum()])
    assert np.isclose(model.scores(column)[0], total[1] / total[0])


def test_many_line_feeds_take_bounded_memory():
    model = line_quality.LineModel(np.zeros(3 * line_quality.FEATURES + 3), np.zeros((2, 2)))
    script = """
import resource, numpy as np, pyarrow as pa
from airshed.llm import line_quality as q
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
assert q.LineModel(np.ones(3 * q.FEATURES + 3) / 9, np.eye(2)).scores(pa.array(["\\n" * (4 << 20)])).shape == (1,)
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    root = os.path.dirname(os.path.dirname(line_quality.__file__.rsplit("/llm/", 1)[0] + "/"))
    used = subprocess.run([sys.executable, "-c", script], cwd=root, env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True, check=True).stdout
    assert int(used.split()[-1]) < 1000
    assert model.scores(pa.array(["a\n", None])).tolist() == [0.5, 0.5]
