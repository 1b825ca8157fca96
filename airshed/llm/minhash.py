"""Find near copies of documents with circulant MinHash and confirm them on whole shingle sets.

One permutation places every shingle on a circle; a second one, read from that place on,
gives the shingle's value for every coordinate of the signature.  Coordinate k is the least
value k steps on.  So two permutations serve for all coordinates, and a shingle's values lie
next to each other in memory.

Documents with equal shingle sets stand for one.  Signatures are cut into bands; documents
that agree in a band form families, and within a family every pair is compared on its full
sets, so the bands decide only what is compared.  A pair with a likeness of 0.8 is missed
with a probability of 3 in a million, one with 0.85 of 1 in a billion.  Large families are
compared block by block, each pair of blocks in a task of its own; a task returns a
spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import GOLDEN, mix, stored, utf8_view
from airshed.llm.components import components
from airshed.llm.joins import join_counted
from airshed.llm.shingles import shingle_sets

CIRCLE_BITS = 20
BANDS, BAND_ROWS = 54, 7
FAMILY_BLOCK = 1000


def _circle() -> np.ndarray:
    """The second permutation from every starting place: row p holds the values p, p+1, ... steps on."""
    values = np.random.default_rng(5).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.r_[values, values[: BANDS * BAND_ROWS]], BANDS * BAND_ROWS)


def signature(shingles: np.ndarray, circle: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a non-empty shingle set."""
    places = (mix(shingles * GOLDEN) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    return np.min([circle[places[i : i + 1024]].min(axis=0) for i in range(0, len(places), 1024)], axis=0)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        out = mix(out * GOLDEN + rows[:, k])
    return out


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its shingle set, 128 bits that stand for the set, and its bands (null without words)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        circle = _circle()
        for batch in batches:
            size, one, two, keys = [], [], [], []
            for shingles in shingle_sets(*utf8_view(batch.column(1)), words):
                size.append(len(shingles))
                one.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(shingles ^ GOLDEN).sum(dtype=np.uint64).view(np.int64)))
                keys.append(bands(signature(shingles, circle)).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "one", "two", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_shingles long, one long, two long, bands array<long>")


def linked_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that join all sets linked by 100 * intersection >= percent * union, without cycles."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(token, kind="stable")]
    first = np.cumsum(count) - count
    ends = np.cumsum(sizes)
    root = np.arange(len(sets))
    out = []
    for i in range(1, len(sets)):
        tokens = token[ends[i] - sizes[i] : ends[i]]
        n = count[tokens]
        at = np.repeat(first[tokens] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(postings[at], minlength=len(sets))[:i]
        for j in np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[i] + sizes[:i] - common))):
            if root[i] != root[j]:
                root[root == root[i]] = root[j]
                out.append((i, int(j)))
    return out


def _forests(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) found within each group of ``texts`` (part, doc_id, text)."""

    def links(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("doc_id").to_pylist()
        sets = list(shingle_sets(*utf8_view(table.column("text").combine_chunks()), words))
        pairs = linked_forest(sets, percent)
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())], ["a", "b"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            parts = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if held and low < high and held[0].column(0)[0].as_py() != parts[low]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                if low < high:
                    held.append(batch.slice(low, high - low))
        if held:
            yield links(pa.Table.from_batches(held))

    return texts.select("part", "doc_id", "text").repartition("part").sortWithinPartitions("part").mapInArrow(work, "a long, b long")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when ``percent`` of the shingles in either are in both;
    ``component_id`` is the least ``doc_id`` reachable over links, and only that document is
    kept.  A text with fewer words than a shingle is one shingle.  Null texts and texts
    without words are linked with nothing and kept.  Rows that repeat a ``doc_id`` share one
    component; rows without one are kept.  Other columns are ignored.
    """
    sketches = stored(sketch(docs, words), "sketches")
    same = ["one", "two", "n_shingles"]
    firsts = stored(sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "sketches")
    heads = sketches.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    centres = heads.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top").drop("top")
    families = components(heads.join(centres, "band").select(F.col("doc_id").alias("a"), "b").distinct())

    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks"))
    placed = families.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    parts = placed.select(
        F.col("id").alias("doc_id"), "component", "own", F.explode(F.when(F.col("blocks") == 1, other).otherwise(F.array_remove(other, F.col("own")))).alias("with")
    ).select("doc_id", F.xxhash64("component", F.least("own", "with"), F.greatest("own", "with")).alias("part"))
    links = _forests(parts.join(docs.select("doc_id", "text").hint("merge"), "doc_id"), words, percent)

    groups = components(links).withColumnRenamed("id", "first")
    known = stored(firsts.join(groups, "first", "left"), "groups")
    found = join_counted(sketches.drop("bands"), known, same, "copies")
    component = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_copy_groups(spark, data_dir: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, and the one kept of each group."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)
