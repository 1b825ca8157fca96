"""Packing: ids, places and padding of every piece."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from airshed.llm.packing import CONTEXTS, pack, pack_documents
from airshed.llm.tokens import Encoder, default_folder, read_ranks

ODD = [None, "", " ", "  ", "a  b", "a   b \n c\t d ", "x　 y \x1c z", " lead", "\n\n x", "don't  we'll", "é" * 50, "a" * 3000, "<|endoftext|> a", "a <|endoftext|><|endoftext|>", "<|endoftext|", "\x85 b", "a \x85b"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_plain_tokenizer(spark, sf_small, tokenizer):
    encoder = Encoder(read_ranks(f"{default_folder()}/byte_bpe_50k.tiktoken"))
    rnd = random.Random(1)
    mixed = ["".join(rnd.choices(" \n\t\r ab'é.1 ", k=rnd.randint(1, 30))) for _ in range(2000)]
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()] + [t or "" for t in ODD] + mixed
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert array("I", encoder.encode(text)).tolist() == want.ids, repr(text)


def test_every_id_lies_in_one_piece(spark, sf_small, tokenizer):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    ).selectExpr("*", "0 AS start", "0 AS length")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.repartition(3)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(array("I", ids[at : at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024 and at & (at - 1) == 0


def test_long_pieces_are_filled_from_shorter_tiers():
    rnd = random.Random(2)
    lengths = [rnd.randint(1, 3000) for _ in range(800)]
    made = list(pack(lengths))
    assert sum(length for _, pieces in made for length, _, _ in pieces) == sum(lengths)
    assert sum(context not in CONTEXTS for context, _ in made) <= 9
    assert all(sum(length for length, _, _ in pieces) == context for context, pieces in made)
    assert list(pack([])) == [] and list(pack([1])) == [(1, [(1, 0, 0)])]
