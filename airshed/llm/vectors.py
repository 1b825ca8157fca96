"""Find near copies among embedding vectors by their cosine.

Vectors are turned so that their coordinates come in order of the variance they carry
(principal components), sorted by the first one and cut into tiles of about equal size.  Two
tiles are compared only if their first coordinates allow a pair with the wanted cosine.
Within two tiles products are added up a few leading coordinates at a time.  What the others can
still add is at most the product of their norms, so most pairs are settled early, and whole
rows and columns drop out.

Equal vectors are compared once.  A tile returns counts and a spanning forest of the links it
finds, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import runs, stored
from airshed.llm.components import components
from airshed.llm.joins import join_counted

#: Vectors in a tile, or one in ``TILES`` of all vectors if that is more.
TILE, TILES = 4096, 1000
BLOCK = 1024
#: Shares of the coordinates after which pairs are sorted out.
STEPS = (1 / 8, 1 / 4, 1 / 2, 1)
#: Allowed for rounding when pairs are sorted out before their product is complete.
SLACK = 1e-9


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of finite numbers scaled to length one; shorter ones go on with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def tails(rows: np.ndarray) -> np.ndarray:
    """Per row the norms of what follows each step; zero after the last."""
    squares = np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]
    ends = [max(1, int(rows.shape[1] * step)) for step in STEPS[:-1]]
    return np.stack([*(np.sqrt(squares[:, end]) if end < rows.shape[1] else np.zeros(len(rows)) for end in ends), np.zeros(len(rows))])


def linked(a: np.ndarray, b: np.ndarray, tails_a: np.ndarray, tails_b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``a``, row of ``b``) of unit vectors with a product of at least ``least``."""
    rows, columns, total, done = np.arange(len(a)), np.arange(len(b)), np.zeros((len(a), len(b))), 0
    for step, share in enumerate(STEPS):
        end = max(1, int(a.shape[1] * share))
        total += a[rows, done:end] @ b[columns, done:end].T
        done = end
        if share == 1:
            i, j = np.nonzero(total >= least)
            return rows[i], columns[j]
        hopeful = total + tails_a[step, rows, None] * tails_b[step, columns] >= least - SLACK
        down, across = hopeful.any(axis=1), hopeful.any(axis=0)
        if not down.any():
            return rows[:0], columns[:0]
        rows, columns, total = rows[down], columns[across], total[np.ix_(down, across)]
    raise AssertionError("the last step returns")


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` holds the least member of each one's group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


class Tile:
    """The vectors of one tile, and what was found about them so far."""

    def __init__(self, parts: list[pa.RecordBatch], turned, least: float):
        self.turned, self.least = turned, least
        self.ids, self.copies, self.rows = self._read(parts)
        self.tails = tails(self.rows)
        self.links, self.root = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        for i in range(0, len(self.ids), BLOCK):
            for j in range(i, len(self.ids), BLOCK):
                a, b = self._compare(self.rows[j : j + BLOCK], self.tails[:, j : j + BLOCK], i)
                b = b + j
                if i == j:
                    a, b = a[a < b], b[a < b]
                np.add.at(self.links, a, self.copies[b])
                np.add.at(self.links, b, self.copies[a])
                unite(self.root, a, b)

    def _read(self, parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        return table.column("vec_id").to_numpy(), table.column("copies").to_numpy(), self.turned(table.column("embedding").combine_chunks())

    def _compare(self, rows: np.ndarray, ends: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = linked(self.rows[low : low + BLOCK], rows, self.tails[:, low : low + BLOCK], ends, self.least)
        return a + low, b

    def visit(self, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare vectors of another tile with all of this one."""
        ids, copies, rows = self._read([part])
        ends, n = tails(rows), len(self.ids)
        links, root = np.zeros(len(ids), np.int64), np.r_[self.root, n + np.arange(len(ids))]
        for j in range(0, len(ids), BLOCK):
            for i in range(0, n, BLOCK):
                a, b = self._compare(rows[j : j + BLOCK], ends[:, j : j + BLOCK], i)
                np.add.at(self.links, a, copies[b + j])
                np.add.at(links, b + j, self.copies[a])
                unite(root, a, b + j + n)
        self.root = root[:n]
        yield _found(ids, links, np.r_[self.ids, ids][root[n:]])

    def result(self) -> pa.RecordBatch:
        return _found(self.ids, self.links, self.ids[self.root])


def _found(ids: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    some = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, other, links)], ["a", "b", "n_links"])


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): ``vec_id, n_links, component_id, kept``.

    Vectors with a cosine of at least ``least`` are linked.  ``n_links`` counts the other vectors that a
    vector is linked with, ``component_id`` is the least ``vec_id`` reachable over links, and only
    that vector is kept.  A vector that is null, zero or holds a null or a number that is not
    finite is linked with nothing and kept.  A shorter vector counts as continued with
    zeros.  Rows that share a ``vec_id`` but not the vector share links and component.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    digest = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(name) for k, name in enumerate(["one", "two"])]
    digests = stored(vectors.select("vec_id", *digest), "vectors")
    distinct = vectors.where(usable).select("vec_id", "embedding", *digest).groupBy("one", "two").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = stored(distinct, "vectors")
    about = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not about[0]:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    count, width = about

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "total"])

    # width x width numbers, however many vectors there are.
    sums = distinct.select("embedding").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()
    _, axes = np.linalg.eigh(sums["total"].to_numpy().reshape(width, width))
    axes = axes[:, ::-1]
    turned = lambda column: unit_rows(column, width) @ axes

    def with_lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("lead", pa.array(turned(batch.column(2))[:, 0]))

    placed = stored(distinct.select("vec_id", "copies", "embedding").mapInArrow(with_lead, f"vec_id long, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, lead double"), "vectors")
    tiles = -(-count // max(TILE, count // TILES))
    cuts = np.array(placed.agg(F.percentile_approx("lead", [i / tiles for i in range(1, tiles)] or [0.5], 100 * tiles)).first()[0][: tiles - 1])
    bottom, top = np.r_[-1.0, cuts], np.r_[cuts, 1.0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its own tile, and to half of the others: two tiles meet in one of them."""
        for batch in batches:
            lead = np.clip(batch.column(3).to_numpy(), -1, 1)
            own = np.searchsorted(cuts, lead)
            for away in range(tiles // 2 + 1):
                tile = (own + away) % tiles
                nearest = np.clip(lead, bottom[tile], top[tile])
                reach = lead * nearest + np.sqrt((1 - lead**2) * (1 - nearest**2)) >= least - SLACK
                if away and 2 * away == tiles:
                    reach &= own < tile
                at = np.flatnonzero(reach)
                if len(at):
                    rows = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([pa.array(tile[at]), pa.array(np.full(len(at), away > 0)), *rows.columns[:3]], ["tile", "visits", *rows.schema.names[:3]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tile, now = None, None
        for (key, visits), part in runs(batches, 2):
            if key != now:
                if held:
                    tile = Tile(held, turned, least)
                if tile:
                    yield tile.result()
                held, tile, now = [], None, key
            if not visits:
                held.append(part)
            elif held or tile:
                if held:
                    tile, held = Tile(held, turned, least), []
                yield from tile.visit(part)
        if held:
            tile = Tile(held, turned, least)
        if tile:
            yield tile.result()

    kind = distinct.schema["embedding"].dataType.simpleString()
    sent = placed.mapInArrow(deal, f"tile long, visits boolean, vec_id long, copies long, embedding {kind}")
    found = stored(sent.repartition("tile").sortWithinPartitions("tile", "visits").mapInArrow(search, "a long, b long, n_links long"), "links")

    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n_links").alias("others"))
    groups = components(found.select("a", "b")).select(F.col("id").alias("vec_id"), "component")
    known = stored(distinct.drop("embedding").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "one", "two", "copies", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ), "vectors")
    rows = join_counted(digests, known, ["one", "two"], "copies")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_vector_groups(spark, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, and the one kept of each group."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
