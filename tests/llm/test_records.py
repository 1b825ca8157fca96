"""SentencePiece ids against the library's own, and WARC records read back."""

from __future__ import annotations

import gzip
import json
import os
import random
import time
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
import sentencepiece

from airshed.llm import sentencepieces, warc


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chunk", [sentencepieces.CHUNK, 70])
def test_ids_equal_the_library(spark, sf_small, model, chunk):
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    rnd = random.Random(3)
    odd = [None, "", " ", "  a  b ", "x\n\n  y\t", "ﬁ①é▁z 𝄞", "a" * 500, "acgt" * 90, "=" * 300, "".join(rnd.choices("acgtin", k=900)), "<0x0A> <s> </s>", "end ", "▁a b▁▁c " * 40, "▁" * 300]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").limit(40 if chunk == 70 else 200).collect()}
    texts |= {100_000 + i: t for i, t in enumerate(odd)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS size").repartition(8)
    ids, back = defaultdict(list), defaultdict(str)
    for r in sorted(sentencepieces.decode(sentencepieces.encode(docs, chunk=chunk)).collect(), key=lambda r: r.part):
        ids[r.doc_id] += r.ids
        back[r.doc_id] += r.text
    assert ids.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert ids[doc_id] == plain.encode(text or ""), repr(text)
        assert back[doc_id] == (text or "").replace("▁", " ")


def test_long_rows_without_id_and_repeated_ones(spark, model):
    text = ("long words▁and  spaces " * 3000)[:60_000]
    plain = sentencepiece.SentencePieceProcessor(model_file=model).encode(text)
    rows = spark.createDataFrame([(None, text), (4, text), (4, text)], "doc_id long, text string")
    parts = sentencepieces.encode(rows).collect()
    for doc_id, copies in ((None, 1), (4, 2)):
        found = sorted((r.part, r.ids) for r in parts if r.doc_id == doc_id)
        assert [i for _, ids in found[::copies] for i in ids] == plain and len(found) == 4 * copies


def test_matrices_combine_associatively():
    rnd = np.random.default_rng(1)
    a, b, c = (np.where(rnd.random((4, 4)) < 0.5, 0.0, -np.inf) for _ in range(3))
    assert (sentencepieces.combine(sentencepieces.combine(a, b), c) == sentencepieces.combine(a, sentencepieces.combine(b, c))).all()


class Shown(HTMLParser):
    """The shown text of a page by the standard library's parser."""

    def __init__(self, page):
        super().__init__()
        self.out, self.unseen = [], []
        self.feed(page)
        self.close()
        lines = (" ".join(line.split()) for line in "".join(self.out).split("\n"))
        self.text = "\n".join(line for line in lines if line)

    def handle_starttag(self, tag, attrs):
        self.out += "\n" if tag in warc.BLOCKS and not self.unseen else ""
        self.unseen += [tag] if tag in warc.UNSEEN and not self.unseen else []  # its first end tag ends it

    def handle_endtag(self, tag):
        if tag in self.unseen:
            self.unseen.remove(tag)
        self.out += "\n" if tag in warc.BLOCKS and not self.unseen else ""

    def handle_data(self, data):
        self.out += [] if self.unseen else data


def test_text_equals_the_standard_parser():
    rnd = random.Random(4)

    def made_up(depth):
        kind = rnd.randrange(9 if depth else 3)
        if kind < 3:
            return rnd.choice(["words ", "a &amp; b", "1 < 2", "é\n", "&lt;p>", " "])
        if kind == 3:
            return rnd.choice(["<!-- <p> -->", "<br>", "<!DOCTYPE html>", "<img alt='>'>", "<hr/>"])
        inner = "".join(made_up(depth - 1) for _ in range(rnd.randint(0, 4)))
        if kind == 4:
            return f"<script>if (a<b) '</p>' </script>{inner}"
        name = rnd.choice(["p", "div", "b", "LI", "noscript", "a", "h2"])
        return f"<{name} {rnd.choice(['', 'x=1', 'title=\"a>b\"', 'on'])}>{inner}</{name}>"

    for _ in range(1500):
        page = "".join(made_up(4) for _ in range(4))
        assert warc.plain_text(page) == Shown(page).text, page


def test_time_grows_with_the_page():
    for part in ("<!--", "<a b='", '<p "', "<script>", "<", "</", "<title>", "<head>", "<a href", "<template>", "<x =\"'"):
        start = time.perf_counter()
        warc.plain_text(part * ((1 << 20) // len(part)))
        assert time.perf_counter() - start < 5, part


def test_headers_and_charset():
    headers = [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"], ["Content-Type", "text/html; charset=latin-1"], ["Content-Encoding", "gzip"]]
    block = "HTTP/1.1 200 OK\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    source = warc.record(1, "response", "http://a.example/", "x", "application/http", block.encode() + gzip.compress("<p>é".encode("latin-1")), "sha1:x")
    about, text = warc.derived(source)
    assert json.loads(about["block"])["headers"] == headers and text["block"].decode() == "é"
    assert warc.body_text([["content-type", "text/html; charset=none-such"]], "é".encode()) == "é"


def test_derived_records_link_to_their_response(spark):
    page = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><script>var t="</p>";</script><p title="a>b">One&nbsp;<b>two</b></p><!-- no --><a href='/x?a=1&amp;b=2'>three</a></body></html>"""
    rows = [(1, "http://a.example/", page), (2, None, None), (3, "http://b.example/", ""), (3, "http://b.example/", "")]  # made-up pages
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS type", "'y' AS date")
    sources = warc.archive_pages(pages, "2026-01-01T00:00:00Z")
    by_id = {r.record_id: r for r in sources.collect()}
    made = warc.derive(sources).collect()
    assert len(made) == 8 and len(by_id) == 3
    for r in made:
        source = by_id[r.refers_to]
        assert (r.target_uri, r.date, r.payload_digest) == (source.target_uri, source.date, source.payload_digest)
        assert r.block_digest == warc.digest(bytes(r.block))
    first = {r.type: bytes(r.block) for r in made if r.page_id == 1}
    assert first["conversion"].decode() == "One two\nthree"
    about = json.loads(first["metadata"])
    assert about["title"] == "A & B" and about["links"] == ["/x?a=1&b=2"] and ["Content-Length", str(len(page))] in about["headers"]
    head, _, block = gzip.decompress(warc.serialize(made[0].asDict())).partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.0\r\n") and f"WARC-Refers-To: {made[0].refers_to}".encode() in head and block == bytes(made[0].block) + b"\r\n\r\n"
    assert warc.derive(warc.archive_pages(pages.limit(0), "x")).count() == 0
