"""Count what conversations have in common from their start on: a trie of turn prefixes.

Conversations are sorted by id and cut into shards.  A shard lists the distinct prefixes of
its conversations and gives each a slot with a minimal perfect hash; the digest kept in the
slot shows that no two prefixes share one.  Counts are scattered into flat arrays by slot
and summed up from the deepest prefixes to the root through an array of parent slots.

Shards are merged by digest.  A prefix that many conversations share is one row per shard
by then, however many copies there are.  Each distinct prefix is then credited in one of the
shards that hold it, so sums over subtrees are again sums over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import GOLDEN, grouped, mix, runs, stored

SHARD_TURNS = 200_000
SECOND = np.uint64(0xBF58476D1CE4E5B9)
SEEDS = np.random.default_rng(17).integers(0, 2**64, 256, dtype=np.uint64)
NODES = "one long, two long, shard long, slot long, parent long, depth long, bytes long, n_convs long, conv_id long, inner boolean, ends array<long>"
TOTALS = "one long, two long, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class Slots:
    """A minimal perfect hash: each of ``n`` distinct keys gets its own slot below ``n``.

    Keys that are alone in their place of a table twice their number take the next slots;
    the others try again in a smaller table.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, taken = [], 0
        while len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            keys = keys[~alone[places]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ SEEDS[level]) % np.uint64(size)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.levels):
            places = self._places(keys[left], level, len(alone))
            found = alone[places]
            out[left[found]] = slots[places[found]]
            left = left[~found]
        return out


def node_slots(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The slot of each digest (``one``, ``two``); equal digests share one, others never do."""
    for salt in SEEDS:
        keys = mix(one ^ salt) ^ two
        slots = Slots(np.unique(keys))[keys]
        held = np.zeros((2, slots.max() + 1), np.uint64)
        held[:, slots] = one, two
        if (held[0, slots] == one).all() and (held[1, slots] == two).all():
            return slots
    raise ValueError("two digests agree under every seed")


def accumulate(add: np.ufunc, values: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> None:
    """Add the value of every slot to that of its parent, the deepest slots first."""
    order = np.argsort(-depth, kind="stable")
    edges = np.flatnonzero(np.diff(depth[order])) + 1
    for slots in np.split(order, edges)[:-1]:  # the last one is the root
        add.at(values, parent[slots], values[slots])


def shard_nodes(conv: np.ndarray, one: np.ndarray, two: np.ndarray, size: np.ndarray, turn: np.ndarray) -> list[pa.Array]:
    """The node table of whole conversations, sorted by id; rows where ``turn`` is false only name one."""
    ids = np.unique(conv)
    conv, one, two, size = conv[turn], one[turn], two[turn], size[turn]
    first, last = np.searchsorted(conv, ids), np.searchsorted(conv, ids, "right")
    depth = np.arange(len(conv)) - np.repeat(first, last - first) + 1

    def prefix(values: np.ndarray, base: np.uint64) -> np.ndarray:
        """Digest of all turns up to each one: their hashes times powers of ``base``, summed."""
        powers = np.cumprod(np.full(int(depth.max(initial=0)) + 1, base))
        sums = np.r_[np.uint64(0), np.cumsum(values * powers[depth])]
        return sums[1:] - np.repeat(sums[first], last - first)

    # Row 0 is the root, row i the prefix that ends with turn i - 1.
    one, two = np.r_[np.uint64(0), prefix(one, GOLDEN)], np.r_[np.uint64(0), prefix(two, SECOND)]
    slots = node_slots(one, two)
    n = int(slots.max()) + 1
    level, bytes_, parent, digest = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
    digest[:, slots] = one, two
    level[slots[1:]], bytes_[slots[1:]] = depth, size
    parent[slots[1:]] = slots[np.where(depth > 1, np.arange(len(depth)), 0)]
    inner = np.zeros(n, bool)
    inner[parent[slots[1:]]] = True

    at = slots[np.where(last > first, last, 0)]
    ended = np.bincount(at, minlength=n)
    ends = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(ended)], pa.int32()), pa.array(ids[np.argsort(at, kind="stable")], pa.int64()))
    members, least = ended.copy(), np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, at, ids)
    accumulate(np.add, members, parent, level)
    accumulate(np.minimum, least, parent, level)
    return [*map(pa.array, (digest[0].view(np.int64), digest[1].view(np.int64))), *map(pa.array, (np.arange(n), parent, level, bytes_, members, least, inner)), ends]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node tables of the conversations in ``batches``, about ``SHARD_TURNS`` rows at a time."""
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId() << 32

    def nodes(rows: list[np.ndarray]) -> pa.RecordBatch:
        conv, one, two, size, turn = rows
        one, two, *rest = shard_nodes(conv, one.view(np.uint64), two.view(np.uint64), size, turn.astype(bool))
        return pa.RecordBatch.from_arrays([one, two, pa.array(np.full(len(one), shard)), *rest], [c.split()[0] for c in NODES.split(", ")])

    held = [np.zeros(0, np.int64)] * 5
    for batch in batches:
        held = [np.r_[old, np.asarray(new)] for old, new in zip(held, batch.columns, strict=True)]
        cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if cut >= SHARD_TURNS:
            yield nodes([column[:cut] for column in held])
            held, shard = [column[cut:] for column in held], shard + 1
    if len(held[0]):
        yield nodes(held)


def _subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard what its nodes gather from the prefixes that are credited there."""
    for table in grouped(batches):
        column = {name: table.column(name).to_numpy() for name in table.column_names}
        parent, depth, home = column["parent"], column["depth"], column["home"] == column["shard"]
        children = np.zeros(len(parent), np.int64)
        np.add.at(children, parent[home & (depth > 0)], 1)
        leaves = (home & ~column["inner"].astype(bool)).astype(np.int64)
        saved = np.where(home, (column["n_convs"] - 1) * column["bytes"], 0)
        accumulate(np.add, leaves, parent, depth)
        accumulate(np.add, saved, parent, depth)
        above = pa.array(column["conv_id"][parent], mask=depth == 0)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(column[c]) for c in ("one", "two", "conv_id", "depth", "n_convs")), above, *map(pa.array, (children, leaves, saved))],
            [c.split()[0] for c in TOTALS.split(", ")],
        )


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists that come in parts, joined by commas; a long list is never held as a whole."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], ["one", "two", "ends_sha256"])

    key, digest = None, None
    for now, rows in runs(batches, 2):
        for part in rows.column(3).to_pylist():
            if now == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield row()
                key, digest = now, hashlib.sha256()
            digest.update(part.encode())
    if key is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct start of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns (role and text); its members are the
    conversations that start with them.  ``conv_id`` is the least member, ``parent_conv_id``
    that of the node above (null for the root), ``n_convs`` the number of members,
    ``n_children`` that of nodes right below, ``n_leaves`` that of nodes in the subtree with
    none below.  ``saved_tokens`` adds up, over the subtree, the bytes of each node's last text
    times its members but one: what is saved by keeping each prefix once.  ``ends_sha256``
    digests the decimal ids of members with no further turn, in rising order, joined by commas.

    Turns are ordered by ``turn``, null first; rows that share one by their digests.  Null roles
    and texts are empty.  Repeated rows are turns of their own.  Rows without ``conv_id`` are
    left out.  ``conversations`` may name conversations (conv_id) that have no turns; they are members
    of the root.  Without any conversation there is no root.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit("turn"), text, role).alias("two"), F.octet_length(text).cast("long").alias("bytes"), F.lit(1).alias("real"))
    if conversations is not None:
        rows = rows.unionByName(conversations.selectExpr("conv_id", "null turn", "0L one", "0L two", "0L bytes", "0 real"))
    order = ["conv_id", F.asc_nulls_first("turn"), "one", "two"]
    rows = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions(*order)
    shards = stored(rows.select("conv_id", "one", "two", "bytes", "real").mapInArrow(_shards, NODES), "prefixes")

    merged = shards.groupBy("one", "two").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"), F.min("shard").alias("home"))
    local = shards.select("shard", "slot", "parent", "depth", "bytes", "one", "two").join(merged, ["one", "two"])
    totals = local.select("shard", *[c for c in local.columns if c != "shard"]).repartition("shard").sortWithinPartitions("shard", "slot").mapInArrow(_subtotals, TOTALS)
    same, added = ["conv_id", "depth", "n_convs", "parent_conv_id"], ["n_children", "n_leaves", "saved_tokens"]
    nodes = totals.groupBy("one", "two").agg(*[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in added])

    lists = shards.where("size(ends) > 0").select("one", "two", F.get("ends", F.lit(0)).alias("first"), F.array_join(F.col("ends").cast("array<string>"), ",").alias("part"))
    digests = lists.repartition("one", "two").sortWithinPartitions("one", "two", "first").mapInArrow(_list_digests, "one long, two long, ends_sha256 string")
    ended = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(digests, ["one", "two"], "left").select("conv_id", "depth", "parent_conv_id", "n_convs", *added, ended)
