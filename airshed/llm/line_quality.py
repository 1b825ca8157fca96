"""Judge documents by their lines with a linear-chain conditional random field.

Every line is good or bad.  How well it fits either label depends on its own features and on
those of the lines before and after it; labels of neighbouring lines depend on each other.
The forward-backward recursion gives each line's probability of being good, and a document's
score is their mean, weighted by the length of the lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import GOLDEN, mix, slices, utf8_view
from airshed.llm.shingles import word_hashes

#: Kinds of bytes whose share of a line is a feature.
KINDS = {
    "letter": [c for c in range(256) if c >= 128 or chr(c).isalpha()],
    "capital": list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digit": list(b"0123456789"),
    "symbol": list(b"#*$%&<>=_~^@{}[]\\/+"),
    "bar": list(b"|"),
    "stop": list(b".,;:"),
    "shout": list(b"!?"),
}
MASKS = np.array([[c in kind for c in range(256)] for kind in KINDS.values()])
FEATURES = len(KINDS) + 7
#: A document with at least this score is good.
GOOD = 0.7


def own_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line, line lengths in bytes, lines before each text's end)."""
    data, offsets = utf8_view(column)
    cuts = np.setdiff1d(np.flatnonzero(data == 10) + 1, offsets)
    starts = np.sort(np.r_[offsets[:-1], cuts])  # every text has a line, an empty one too
    ends = np.r_[starts[1:], len(data)]
    size = ends - starts
    bounds = np.arange(len(offsets)) + np.searchsorted(cuts, offsets)
    own = np.zeros((len(starts), FEATURES), np.float32)
    some = np.maximum(size, 1)
    for i, mask in enumerate(MASKS):
        total = np.r_[0, np.cumsum(mask[data], dtype=np.int64)]
        own[:, i] = (total[ends] - total[starts]) / some
    hashes, before = word_hashes(data, np.r_[starts, len(data)])
    words = np.diff(before)
    again = np.r_[False, hashes[1:] == hashes[:-1]][: len(hashes)]
    near = again | np.r_[False, False, hashes[2:] == hashes[:-2]][: len(hashes)]
    count = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][before])
    sums = np.r_[np.uint64(0), np.cumsum(hashes)]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    line = mix((sums[before[1:]] - sums[before[:-1]]) + text.astype(np.uint64) * GOLDEN)
    _, same, times = np.unique(line, return_inverse=True, return_counts=True)
    k = len(KINDS)
    own[:, k] = np.log1p(size) / 6
    own[:, k + 1] = np.minimum(size / np.maximum(words, 1), 30) / 10
    own[:, k + 2] = count(again) / np.maximum(words, 1)
    own[:, k + 3] = count(near) / np.maximum(words, 1)
    own[:, k + 4] = (times[same] > 1) & (words > 0)
    own[:, k + 5] = words == 0
    own[:, k + 6] = np.log1p(np.diff(bounds))[text] / 6
    return own, size, bounds


def text_edges(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line is the first and the last one of its text."""
    first, last = np.zeros((2, bounds[-1]), bool)
    first[bounds[:-1]] = last[bounds[1:] - 1] = True
    return first, last


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line and its neighbours, line lengths in bytes, lines before each text's end)."""
    own, size, bounds = own_features(column)
    first, last = text_edges(bounds)
    previous = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    following = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.c_[own, previous, following, first, last, np.ones(len(own))], size, bounds


@dataclass
class LineModel:
    """``weights`` of the features for good over bad; ``steps[i, j]`` for label j after label i (0 bad, 1 good)."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The quality of each text between 0 and 1."""
        own, size, bounds = own_features(column)
        first, last = text_edges(bounds)
        # Weighed line by line first: a text of line feeds alone has a line for every byte.
        here, before, after = (own @ self.weights[k * FEATURES : (k + 1) * FEATURES].astype(np.float32) for k in range(3))
        del own
        fit = here + np.where(first, 0, np.roll(before, 1)) + np.where(last, 0, np.roll(after, -1))
        fit = fit + first * self.weights[-3] + last * self.weights[-2] + self.weights[-1]
        fit = np.exp(np.clip(fit, -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.steps).tolist()
        weight = (size + 1).tolist()
        out = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            # Odds of good over bad, from the lines up to here and from those that follow.
            ahead, odds = [], fit[low]
            for e in fit[low + 1 : high]:
                ahead.append(odds)
                odds = min(max(e * (odds * gg + bg) / (odds * gb + bb), 1e-30), 1e30)
            ahead.append(odds)
            behind, total = 1.0, 0.0
            for i in range(high - 1, low - 1, -1):
                both = ahead[i - low] * behind
                total += weight[i] * both / (1 + both)
                behind = (gg * fit[i] * behind + gb) / (bg * fit[i] * behind + bb)
            out.append(total / sum(weight[low:high]))
        return np.array(out)


def fit(documents: list[tuple[np.ndarray, int]], rounds: int = 400, decay: float = 1e-4) -> LineModel:
    """Maximise the likelihood of line labels, where each line has the label of its document."""
    documents = sorted(documents, key=lambda d: -len(d[0]))
    if not documents:
        return LineModel(np.zeros(3 * FEATURES + 3), np.zeros((2, 2)))
    lengths = np.array([len(x) for x, _ in documents])
    label = np.array([y for _, y in documents])
    longest, n = lengths[0], len(documents)
    active = [int((lengths > t).sum()) for t in range(longest)]
    place = np.concatenate([np.arange(k) * 0 + t for t, k in enumerate(active)]), np.concatenate([np.arange(k) for k in active])
    features = np.concatenate([np.array([documents[d][0][t] for d in range(k)]) for t, k in enumerate(active)])
    row_at = np.r_[0, np.cumsum(active)]
    truth = label[place[1]]
    share = 1 / lengths[place[1]]  # a document counts once, however many lines it has
    weights, steps = np.zeros(features.shape[1]), np.zeros((2, 2))
    slope = [np.zeros_like(weights), np.zeros_like(steps)]
    speed = [np.zeros_like(weights), np.zeros_like(steps)]
    for turn in range(1, rounds + 1):
        good = np.clip(features @ weights, -30, 30)
        local = np.exp(np.c_[-good / 2, good / 2])
        move = np.exp(steps)
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, k in enumerate(active):
            here = slice(row_at[t], row_at[t] + k)
            value = local[here] * (forward[row_at[t - 1] : row_at[t - 1] + k] @ move if t else 1)
            forward[here] = value / value.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            k = active[t + 1]
            here, after = slice(row_at[t], row_at[t] + k), slice(row_at[t + 1], row_at[t + 1] + k)
            ahead = local[after] * backward[after]
            value = ahead @ move.T
            backward[here] = value / value.sum(axis=1, keepdims=True)
            joint = forward[here][:, :, None] * move * ahead[:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            joint[np.arange(k), label[:k], label[:k]] -= 1
            pairs -= (joint * share[after][:, None, None]).sum(axis=0)
        both = forward * backward
        error = (truth - both[:, 1] / both.sum(axis=1)) * share
        for k, (value, gradient) in enumerate(((weights, features.T @ error / n - decay * weights), (steps, pairs / n - decay * steps))):
            slope[k] = 0.9 * slope[k] + 0.1 * gradient
            speed[k] = 0.99 * speed[k] + 0.01 * gradient**2
            value += 0.1 * (slope[k] / (1 - 0.9**turn)) / (np.sqrt(speed[k] / (1 - 0.99**turn)) + 1e-8)
    return LineModel(weights, steps)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 6000, lines: int = 100) -> LineModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    About ``sample`` labelled documents of at most ``lines`` lines are used, chosen by a hash of
    ``doc_id``.  Rows without a label are skipped.
    """
    known = labels.select("doc_id", "quality").where("quality IS NOT NULL")
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < sample)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                features, _, bounds = line_features(part.column(0))
                parts = [features[a:b] if b - a <= lines else features[:0] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float32).tobytes() for x in parts]), part.column(1).cast(pa.int32())], ["features", "quality"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality").mapInArrow(work, "features binary, quality int").collect()
    documents = [(np.frombuffer(r.features, np.float32).reshape(-1, 3 * FEATURES + 3).astype(float), int(r.quality > 0)) for r in rows if r.features]
    return fit(sorted(documents, key=lambda d: (d[0].shape, d[0].tobytes())))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` for every row; a null text is empty, and an empty text is one empty line."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 4 << 20):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
