"""Encode texts with a SentencePiece BPE model, giant ones in parallel, and decode them.

A segmentation of a text is what the model gives exactly if the model would keep every two
neighbouring pieces apart.  So encoding is a search for the best path over pieces, where a
step between two pieces weighs 0 if they stay apart and minus infinity if not, and only one
path weighs 0.

A giant text is cut anywhere into chunks.  The pieces that may lie across a cut are its
states.  Each chunk yields a matrix with the weight of the best path from every state at its
start to every state at its end.  Matrices combine associatively (maximum of sums), which
settles the piece at every cut.  Then each chunk is encoded by itself between known piece
borders.  A text shorter than a chunk has no cuts.  Each text is cut once; later steps pass on chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import slices, stored

CHUNK = 1 << 14
#: Text kept on both sides of a chunk: more than the pieces across two neighbouring cuts take.
MARGIN = 64
CACHED = 300_000
#: Model message with "normalizer: add_dummy_prefix false"; later fields override the model's own.
NO_PREFIX = b"\x1a\x02\x18\x00"
BLANK = "▁"
NAMES = ["row", "doc_id", "part", "low", "high", "start", "text"]
TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
WORD_BORDER = re.compile("(?<=[^ ]) ")


class Pieces:
    """A model that encodes parts of a text as they stand, with a cache of words."""

    def __init__(self, model: bytes):
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + NO_PREFIX)
        size = self.plain.vocab_size()
        special = [self.plain.is_byte(i) or self.plain.is_control(i) or self.plain.is_unknown(i) for i in range(size)]
        texts = [self.plain.id_to_piece(i) for i in range(size)]
        self.known = {t.replace(BLANK, " ") for t, s in zip(texts, special, strict=True) if not s}
        self.longest = max(map(len, self.known))
        self.words_apart = not any(" " in t.lstrip(" ") for t in self.known)
        self.bytes_of = [bytes([int(t[3:5], 16)]) if self.plain.is_byte(i) else b"" if self.plain.is_control(i) else " ⁇ ".encode() if self.plain.is_unknown(i) else t.replace(BLANK, " ").encode() for i, t in enumerate(texts)]
        self.words: dict[str, bytes] = {}
        self.apart = lru_cache(CACHED)(self._apart)

    def ids(self, text: str) -> list[int]:
        return self.plain.encode(text)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit bytes of ``text``, which starts at a piece border."""
        parts = text.split(" ")
        if not self.words_apart or "" in parts[1:]:
            return np.array(self.ids(text), np.int32).tobytes()
        out = [np.array(self.ids(parts[0]), np.int32).tobytes()]
        for word in parts[1:]:
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= CACHED:
                    self.words.clear()
                ids = self.words[word] = np.array(self.ids(" " + word), np.int32).tobytes()
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _apart(self, left: str, right: str) -> bool:
        return self.ids(left + right) == self.ids(left) + self.ids(right)

    def from_here(self, text: str, start: int) -> Iterator[int]:
        """Ends of the pieces that may start at ``start``; any single character is one."""
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            if end == start + 1 or text[start:end] in self.known:
                yield end

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """(start, end) of the pieces that may hold the character before ``cut``."""
        return [(s, e) for s in range(max(0, cut - self.longest), cut) for e in self.from_here(text, s) if e >= cut]

    def transfer(self, text: str, low: int, high: int, first: bool) -> np.ndarray:
        """Weights of the best paths from the states at ``low`` to those at ``high``; the text's start is one state."""
        before = [(0, 0)] if first else self.states(text, low)
        reached: dict[int, list[tuple[int, np.ndarray]]] = {}
        for k, (start, end) in enumerate(before):
            reached.setdefault(end, []).append((start, np.where(np.arange(len(before)) == k, 0.0, -np.inf)))
        after = {state: k for k, state in enumerate(self.states(text, high))}
        out = np.full((len(before), len(after)), -np.inf)
        for start, end in before:  # a piece longer than the chunk
            if not first and end >= high and (start, end) in after:
                out[before.index((start, end)), after[start, end]] = 0.0
        # No piece crosses a border before a word, so all paths meet there: between the first
        # and the last border of the chunk nothing depends on the states.
        border = WORD_BORDER.search(text, low + 1, high) if self.words_apart else None
        first_border = last_border = border.start() if border else high
        if border:
            last_border = text.rfind(" ", first_border, high)
            while text[last_border - 1] == " ":
                last_border -= 1
        for at in (*range(low, first_border), *range(last_border, high)):
            if at == last_border:
                reached = {at: [(at, np.max([w for _, w in reached[first_border]], axis=0))]}
            here = reached.pop(at, ())
            for end in self.from_here(text, at) if here else ():
                weights = [w for start, w in here if start == at or self.apart(text[start:at], text[at:end])]
                if weights:
                    best = np.max(weights, axis=0)
                    if end >= high:
                        out[:, after[at, end]] = np.maximum(out[:, after[at, end]], best)
                    if end < high:
                        reached.setdefault(end, []).append((at, best))
        return out


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The weights of the best paths through two neighbouring chunks."""
    return np.max(a[:, :, None] + b[None, :, :], axis=1)


def borders(matrices: list[np.ndarray], ends: list[list[int]]) -> list[int]:
    """The end of the piece at every cut, given each chunk's matrix and the ends of its last states."""
    ahead = [matrices[0]]
    for matrix in matrices[1:]:
        ahead.append(combine(ahead[-1], matrix))
    state = int(ahead[-1][0].argmax())
    out = [ends[-1][state]]
    for k in range(len(matrices) - 1, 0, -1):
        state = int((ahead[k - 1][0] + matrices[k][:, state]).argmax())
        out.append(ends[k - 1][state])
    return out[::-1]


def encode(docs: DataFrame, model_path: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, part, ids`` with the token ids of every text, in one part per ``chunk`` characters.

    A document's ids are those of its parts in order.  Null and empty texts have one part
    without ids.  Every row is encoded, repeated ones and those without ``doc_id`` too.  Other
    columns are ignored.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    # The model puts a space before every text and takes U+2581 for one.
    texts = docs.select("doc_id", F.when(F.length("text") > 0, F.concat(F.lit(" "), F.translate("text", BLANK, " "))).otherwise("").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text once, chunk by chunk, with ``MARGIN`` characters on both sides."""
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                text, row = text.as_py(), row + 1
                for part, low in enumerate(range(0, len(text), chunk)):
                    high, start = min(low + chunk, len(text)), max(low - MARGIN, 0)
                    values = row, doc_id.as_py(), part, low, high, start, text[start : high + MARGIN]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, TYPES, strict=True)], NAMES)

    long = texts.where(F.length("text") > chunk)
    chunks = stored(long.mapInArrow(cut, "row long, doc_id long, part int, low long, high long, start long, text string"), "chunks")

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            for row in batch.to_pylist():
                shift = row["start"]
                matrix = pieces.transfer(row["text"], row["low"] - shift, row["high"] - shift, row["part"] == 0)
                ends = [e + shift for _, e in pieces.states(row["text"], row["high"] - shift)]
                yield pa.RecordBatch.from_pylist([{"row": row["row"], "part": row["part"], "matrix": matrix.tobytes(), "ends": ends}], pa.schema([("row", pa.int64()), ("part", pa.int32()), ("matrix", pa.binary()), ("ends", pa.list_(pa.int64()))]))

    def settle(rows):
        rows = rows.sort_values("part")
        ends = [list(x) for x in rows["ends"]]
        found = borders([np.frombuffer(m).reshape(-1, len(e)) for m, e in zip(rows["matrix"], ends, strict=True)], ends)
        return rows[["row", "part"]].assign(begin=[0, *found[:-1]], end=found)

    cuts = chunks.mapInArrow(matrices, "row long, part int, matrix binary, ends array<long>")
    cuts = cuts.groupBy("row").applyInPandas(settle, "row long, part int, begin long, end long")
    long_parts = chunks.join(cuts, ["row", "part"]).selectExpr("doc_id", "part", "substring(text, int(begin - start) + 1, int(end - begin)) AS text")

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            for some in slices(batch, 2):
                found = [pieces.encode(text) for text in some.column(2).to_pylist()]
                offsets = np.r_[0, np.cumsum([len(x) // 4 for x in found])].astype(np.int32)
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))], ["doc_id", "part", "ids"])

    short = texts.where(F.length("text") <= chunk).select("doc_id", F.lit(0).alias("part"), "text")
    return short.unionByName(long_parts).mapInArrow(ids, "doc_id long, part int, ids array<int>")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, part, ids, text`` with each part's text; U+2581 comes back as a space."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            parts, ids = batch.column(1).to_pylist(), batch.column(2)
            at = np.r_[0, np.cumsum(pa.compute.list_value_length(ids).to_numpy(zero_copy_only=False))].astype(int)
            flat = ids.flatten().to_numpy()
            texts = [pieces.decode(flat[a:b].tolist())[part == 0 :] for part, a, b in zip(parts, at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "part", "ids", "text"])

    return encoded.select("doc_id", "part", "ids").mapInArrow(work, "doc_id long, part int, ids array<int>, text string")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """The ids of every document, part by part, and the length and digest of the text they decode to."""
    decoded = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return decoded.select("doc_id", "part", "ids", F.size("ids").alias("n_ids"), F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
