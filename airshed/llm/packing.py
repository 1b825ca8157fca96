"""Pack tokenised documents into training sequences of several context sizes.

Every document is cut into full windows of the largest context size, and what is left is
routed to the smallest context size that holds it.  The long tier is packed first: a gap
beside a long piece is filled with whole pieces of the shorter tiers, largest first, and
the last bit with a cut from one.  The shorter tiers follow in the same way.  Sequences are
full, so they need no padding; what remains of a batch in the end goes into sequences whose
lengths are powers of two.  Sequences are then dealt to step groups, so that each group has
about the same number of tokens and the same mix of context sizes.

Each batch of rows is packed where it is read.  Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airshed.llm.arrays import slices
from airshed.llm.tokens import Encoder, default_folder, read_ranks

CONTEXTS = (1024, 512, 256)
GROUP_TOKENS = 1 << 16
END_ID = 0
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context long, step_group long"


class Rests:
    """Pieces shorter than the largest context size, by length; the longest that fits is found at once."""

    def __init__(self, size: int):
        self.by_length: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        self.lengths = 0  # bit n is set while there are pieces of length n

    def put(self, length: int, doc: int, start: int) -> None:
        self.by_length[length].append((doc, start))
        self.lengths |= 1 << length

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``most`` tokens as (length, doc, start)."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 0:
            return None
        found = self.by_length[length]
        doc, start = found.pop()
        if not found:
            self.lengths ^= 1 << length
        return length, doc, start


def pack(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """(context size, pieces (length, doc, start)) of each sequence for documents of these lengths."""
    longest = contexts[0]
    rests, left = Rests(longest), 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - longest + 1, longest):
            yield longest, [(longest, doc, start)]
        if rest := length % longest:
            rests.put(rest, doc, length - rest)
            left += rest
    # A tier holds the pieces that are too long for the next one.
    for context, shorter in zip(contexts, (*contexts[1:], 0), strict=True):
        while left >= context and rests.lengths.bit_length() - 1 > shorter:
            yield context, _fill(rests, context)
            left -= context
    while left:
        size = min(longest, 1 << (left.bit_length() - 1))
        yield size, _fill(rests, size)
        left -= size


def _fill(rests: Rests, size: int) -> list[tuple[int, int, int]]:
    """Pieces of exactly ``size`` tokens in all; only the last one may be a cut."""
    pieces, gap = [], size
    while gap:
        piece = rests.take(gap)
        if piece is None:  # all that is left is longer than the gap
            length = (rests.lengths & -rests.lengths).bit_length() - 1
            _, doc, start = rests.take(length)
            piece = gap, doc, start
            rests.put(length - gap, doc, start + gap)
        pieces.append(piece)
        gap -= piece[0]
    return pieces


def pack_documents(docs: DataFrame, folder: str | None = None, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its token ids and the id 0 at the end; a null text is empty, so it has that
    id alone.  ``start`` counts the document's ids before the piece, ``offset`` those before it
    in the sequence.  ``folder`` holds ``byte_bpe_50k.tiktoken``.  ``contexts`` are powers of two
    in falling order.  Repeated rows are packed as often as they occur; other columns are
    ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(f"{folder or default_folder()}/byte_bpe_50k.tiktoken"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        sequence = group = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, 1):
                ids = [encoder.encode(text or "") + END_ID.to_bytes(4, "little") for text in part.column(1).to_pylist()]
                names = part.column(0).to_pylist()
                groups = max(1, sum(map(len, ids)) // 4 // GROUP_TOKENS)
                dealt = dict.fromkeys(contexts, 0)
                rows = []
                for context, pieces in pack([len(x) // 4 for x in ids], contexts):
                    offset = 0
                    turn = dealt[context] = dealt.get(context, 0) + 1
                    for length, doc, start in pieces:
                        crc = zlib.crc32(memoryview(ids[doc])[4 * start : 4 * (start + length)])
                        rows.append((names[doc], start, length, crc, len(ids[doc]) // 4, sequence, offset, context, group + turn % groups))
                        offset += length
                    sequence += 1
                group += groups
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], [x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(work, SCHEMA)


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
