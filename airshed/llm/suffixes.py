"""Remove passages that repeat anywhere in a corpus, byte for byte.

A byte is removed when it lies in a string of ``length`` bytes that also starts earlier: in
a document with a smaller id, or earlier in the same one.  Texts are compared as UTF-8 and
no match crosses a document.

Sorting every suffix of a large corpus would shuffle it a hundred times over, so the work
is narrowed first and the suffix sort sees only text that can repeat:

1. Each window of ``length`` bytes has an anchor, the 32 bytes in it with the smallest
   hash.  Equal windows have equal anchors.  Consecutive windows with one anchor form a
   *run*, and a corpus has about one run for every 35 bytes.
2. Runs meet by anchor.  A run whose whole text was seen before repeats, and a run whose
   anchor is unique does not.  Only runs that share an anchor but differ stay open.
3. The text of open runs is gathered by anchor and suffix-sorted in two stages
   (:func:`sort_suffixes`).  Adjacent suffixes with a common prefix of ``length`` bytes
   are repeats, and all but the earliest of them are removed.

Frequent passages: copies within a batch are settled before the shuffle, and anchors with
very many open runs are settled by window hash, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.arrays import GOLDEN, mix, stored, utf8_view

ANCHOR = 32
BLOCK = 1 << 21
SORT_BYTES = 4 << 20
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
RUN_SCHEMA = "key long, anchor long, run long, doc_id long, start long, n int, state int"
OPEN, REPEATED, SHARED = 0, 1, 2


def _fold(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` neighbours, by doubling; ``join(left, right, size of right)``."""
    out, done, size = None, 0, 1
    while True:
        if width & size:
            if out is None:
                out, done = values, size
            else:
                m = len(out) - size
                out, done = join(out[:m], values[done : done + m], size), done + size
        if size * 2 > width:
            return out
        m = len(values) - size
        values = join(values[:m], values[size : size + m], size)
        size *= 2


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` bytes of ``data``."""
    return _fold(BYTE_CODES[data], width, lambda a, b, size: a * np.uint64(pow(int(GOLDEN), size, 2**64)) + b)


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, text hash, first window, windows) of the runs in ``data``, whose documents end at ``ends``."""
    grams = window_hashes(data, ANCHOR)
    ranked = (mix(grams) >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_fold(ranked, length - ANCHOR + 1, lambda a, b, _: np.minimum(a, b)) & np.uint64(2**24 - 1)).astype(np.int64)
    whole = np.ones(len(anchors) + 1, bool)
    whole[-1] = False
    for end in ends[ends < len(data)]:  # windows that would cross into the next document
        whole[max(0, end - length + 1) : end] = False
    at = np.flatnonzero(whole)
    if not len(at):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    first = np.flatnonzero(np.r_[True, (anchors[at[1:]] != anchors[at[:-1]]) | (at[1:] != at[:-1] + 1)])
    n = np.diff(np.r_[first, len(at)])
    start = at[first]
    texts = window_hashes(data, length)
    both = mix(texts[start] + n.astype(np.uint64)) * np.uint64(3) + mix(texts[start + n - 1] ^ GOLDEN)
    return grams[anchors[start]], both, start, n


def _settle_locally(anchor, run, doc, start) -> tuple[np.ndarray, np.ndarray]:
    """(shuffle key, state) of a block's runs: what the block alone decides is spread at random."""
    order = np.lexsort((start, doc, run, anchor))
    a, r, d, s = anchor[order], run[order], doc[order], start[order]
    new_anchor = np.r_[True, a[1:] != a[:-1]]
    new_run = new_anchor | np.r_[True, r[1:] != r[:-1]]
    head = np.maximum.accumulate(np.where(new_run, np.arange(len(a)), 0))
    nth = np.cumsum(new_run)
    nth -= nth[np.maximum.accumulate(np.where(new_anchor, np.arange(len(a)), 0))]
    state = np.where((d != d[head]) | (s != s[head]), REPEATED, np.where(nth >= 2, SHARED, OPEN)).astype(np.int32)
    spread = mix(d.astype(np.uint64) * GOLDEN + s.astype(np.uint64))
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return np.where(state == OPEN, a, spread)[back], state[back]


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every text, with what their own batch already tells about them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low in range(0, max(len(data) - length + 1, 0), BLOCK):
                part = data[low : low + BLOCK + length - 1]
                near = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(part), "right")] - low
                anchor, run, start, n = _runs(part, near, length)
                if not len(start):
                    continue
                row = np.searchsorted(offsets, start + low, "right") - 1
                start, doc = start + low - offsets[row], ids[row]
                key, state = _settle_locally(anchor, run, doc, start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), pa.array(doc), pa.array(start), pa.array(n.astype(np.int32)), pa.array(state)],
                    ["key", "anchor", "run", "doc_id", "start", "n", "state"],
                )

    return docs.mapInArrow(work, RUN_SCHEMA)


def settle(runs: DataFrame) -> DataFrame:
    """Runs with their final ``state``; runs with a text and an anchor of their own are left out."""
    by_anchor, by_run = Window.partitionBy("key"), Window.partitionBy("key", "run").orderBy("doc_id", "start")
    at = F.struct("doc_id", "start")
    return (
        runs.withColumn("earlier", F.first(at).over(by_run) != at)
        .withColumn("alone", F.min("run").over(by_anchor) == F.max("run").over(by_anchor))
        .where("state > 0 OR earlier OR NOT alone")
        .select("anchor", "doc_id", "start", "n", F.when(F.col("earlier"), REPEATED).when(F.col("state") == OPEN, SHARED).otherwise(F.col("state")).alias("state"))
    )


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` where ``wanted``, in the order of their suffixes' first ``depth`` bytes.

    Two stages.  A suffix smaller than its successor is sorted by comparing bytes.  Any
    other starts with a byte no smaller than the next one, so its place follows from its
    successor's: scanning the buckets of first bytes in order, each sorted suffix puts the
    one before it next in that one's bucket.
    """
    n = len(text)
    after = np.r_[text[1:], np.uint8(0)]
    differs = np.where(text != after, np.arange(n), n - 1)
    differs = np.minimum.accumulate(differs[::-1])[::-1]
    smaller = text[differs] < after[differs]
    # Suffixes that follow a wanted one are needed as far as the next directly sorted one.
    stop = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1]
    at = np.flatnonzero(wanted)
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, stop[at] + 1, -1)
    needed = np.cumsum(change[:n]) > 0
    needed[n - 1] = True

    direct = np.flatnonzero(needed & smaller)
    padded = np.r_[text, np.zeros(depth, np.uint8)]
    strings = np.ndarray((n,), f"S{depth}", padded, strides=(1,))
    direct = direct[np.argsort(strings[direct], kind="stable")]
    starts = np.searchsorted(text[direct], np.arange(257))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced = needed & ~smaller
    pending[text[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(pending[byte]) if pending[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[induced[wave] & (text[wave] == byte)]
        bucket.append(direct[starts[byte] : starts[byte + 1]])
        ordered = np.concatenate(bucket)
        out.append(ordered)
        before = ordered[ordered > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        if len(before):
            first = text[before]
            grouped = before[np.argsort(first, kind="stable")]
            values, counts = np.unique(first, return_counts=True)
            for value, some in zip(values, np.split(grouped, np.cumsum(counts)[:-1]), strict=True):
                pending[value].append(some)
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes, ``depth`` at most, that each suffix in ``order`` shares with the one before it; 0 for the first."""
    rows = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(depth, np.uint8)], depth)
    out = np.zeros(len(order), np.int64)
    for low in range(1, len(order), 1 << 17):
        high = min(low + (1 << 17), len(order))
        differ = rows[order[low:high]] != rows[order[low - 1 : high - 1]]
        out[low:high] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return out


def _repeats(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """The stretches (doc_id, start, n windows) of ``pieces`` that also occur earlier."""
    doc, start, n = (pieces.column(c).to_numpy() for c in ("doc_id", "start", "n"))
    text, offsets = utf8_view(pieces.column("piece").combine_chunks())
    base = np.repeat(offsets[:-1], n)
    row = np.repeat(np.arange(len(n)), n)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    wanted = np.zeros(len(text), bool)
    wanted[base + shift] = True
    order = sort_suffixes(text, wanted, length)
    group = np.cumsum(common_prefixes(text, order, length) < length) - 1
    # Rank windows by document and position; equal places share a rank.
    doc_w, at_w = doc[row], start[row] + shift
    by_place = np.lexsort((at_w, doc_w))
    new = np.r_[True, (np.diff(doc_w[by_place]) != 0) | (np.diff(at_w[by_place]) != 0)]
    rank = np.empty(len(row), np.int64)
    rank[by_place] = np.cumsum(new)
    at_text = np.zeros(len(text), np.int64)
    at_text[base + shift] = rank
    ranks = at_text[order]
    least = np.minimum.reduceat(ranks, np.flatnonzero(np.r_[True, np.diff(group) != 0]))
    again = np.zeros(len(text), bool)
    again[order] = ranks != least[group]
    hit = np.flatnonzero(again[base + shift])
    if not len(hit):
        hit_first, count = hit, hit
    else:
        first = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)])
        hit_first, count = hit[first], np.diff(np.r_[first, len(hit)])
    return pa.RecordBatch.from_arrays([pa.array(doc_w[hit_first]), pa.array(at_w[hit_first]), pa.array(count.astype(np.int32))], ["doc_id", "start", "n"])


def sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Suffix-sort ``pieces`` (anchor, doc_id, start, n, piece) anchor by anchor and return what repeats."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < SORT_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield _repeats(table.slice(0, cut), length)
            held = table.slice(cut).combine_chunks().to_batches()
            size = sum(x.nbytes for x in held)
        if held:
            yield _repeats(pa.Table.from_batches(held), length)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(work, "doc_id long, start long, n int")


def repeated_windows(docs: DataFrame, length: int = 100, frequent: int = 200_000) -> DataFrame:
    """Stretches (doc_id, start, n) of windows whose ``length`` bytes also start earlier in the corpus.

    An anchor with more than ``frequent`` open runs is settled window by window instead of
    in one sort; the result is the same.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    settled = stored(settle(find_runs(docs, length)), "runs")
    shared = settled.where(F.col("state") == SHARED)
    often = shared.groupBy("anchor").count().where(F.col("count") > frequent).select("anchor", F.lit(True).alias("often"))
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    pieces = (
        shared.join(often, "anchor", "left").join(text, "doc_id")
        .select("anchor", "doc_id", "start", "n", "often", F.substring("text", F.col("start").cast("int") + 1, F.col("n") + (length - 1)).alias("piece"))
    )
    single = pieces.where("often").select(
        "anchor", "doc_id", "start", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"), "piece"
    ).select("anchor", F.xxhash64(F.substring("piece", F.col("i") + 1, F.lit(length))).alias("run"), "doc_id", (F.col("start") + F.col("i")).alias("start"))
    by_text = settle(single.select(F.xxhash64("anchor", "run").alias("key"), "anchor", "run", "doc_id", "start", F.lit(1).alias("n"), F.lit(OPEN).alias("state")))
    columns = ["doc_id", "start", "n"]
    return (
        settled.where(F.col("state") == REPEATED).select(columns)
        .unionByName(sorted_repeats(pieces.where("often IS NULL").drop("often"), length))
        .unionByName(by_text.where(F.col("state") == REPEATED).select(columns))
    )


def whole_characters(text: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` of UTF-8 bytes widened so that they cut no character in two."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    out = []
    for low, high in spans:
        while inside(low):
            low -= 1
        while inside(high):
            high += 1
        out.append((max(low, out[-1][1]) if out else low, high))
    return out


def remove_repeats(docs: DataFrame, length: int = 100, frequent: int = 200_000, whole: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    ``removed`` lists the removed byte ranges as (start, end), merged and in order; ``kept``
    is the rest of the UTF-8 text.  With ``whole``, a character that is removed in part goes as a
    whole, and ``kept`` is a valid text.  A null text counts as empty.  Rows that repeat a
    ``doc_id`` are one document; rows without one are returned whole.  Other columns are
    ignored.
    """
    marks = repeated_windows(docs, length, frequent).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))).alias("marks")
    )
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(1))
            lists = batch.column(2)
            removed, kept = [], []
            pairs = lists.flatten()
            bounds = np.r_[0, np.cumsum(np.array([x or 0 for x in pa.compute.list_value_length(lists).to_pylist()], np.int64))]
            low_all, high_all = (pairs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for i in range(batch.num_rows):
                text = data[offsets[i] : offsets[i + 1]]
                low, high = low_all[bounds[i] : bounds[i + 1]], high_all[bounds[i] : bounds[i + 1]]
                if not len(low):
                    removed.append([])
                    kept.append(text.tobytes())
                    continue
                order = np.argsort(low, kind="stable")
                low, reach = low[order], np.maximum.accumulate(high[order])
                first = np.flatnonzero(np.r_[True, low[1:] > reach[:-1]])
                spans = list(zip(low[first].tolist(), reach[np.r_[first[1:], len(low)] - 1].tolist(), strict=True))
                if whole:
                    spans = whole_characters(text, spans)
                removed.append([{"start": a, "end": b} for a, b in spans])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return marked.mapInArrow(work, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier text of 100 bytes or more, and a digest of the rest."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
