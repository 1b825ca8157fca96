"""Group spelling variants: words that one letter inserted, deleted or replaced turns into each other.

Every word has a vector: how often each letter occurs in it, frequent letters first and rare
ones as one group.  An edit adds one to a count, takes one from a count, or both, so two near
words differ by at most a surplus of one and a deficit of one.  Words are arranged in a trie by
their successive counts.  A depth-first search takes a set of words down the trie at once, lets
each spend its surplus and its deficit, and checks those that reach a leaf letter by letter.

The top of the trie cuts the vocabulary into cells of a bounded share of all words.  A word
is sent to those cells after its own that its budget can reach, so two words meet once, and a
cell is searched in one task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import grouped, stored

#: Letters: A-Z in either case, and those with diacritics (U+00C0 to U+00FF).
RUN = re.compile("[a-zÀ-ÿ]+")
#: Letters with a count of their own, in this order; all others share the last one.
LETTERS = b"etaoinshrdlucmfwypvbgkjqxz"
GROUPS = len(LETTERS) + 1
#: A cell holds at most this many words, or one in ``CELLS`` of all words if that is more.
CELL_WORDS, CELLS = 20_000, 10_000
HELD_WORDS = 500_000
#: Trie nodes with so few words are searched at once.
FEW = 16
PAIRS = 1 << 18
#: Longer words are compared one by one.
WIDTH = 32


def words_of(text: str | None) -> list[str]:
    """The words of a text in order, with A-Z in lower case."""
    return RUN.findall((text or "").encode().lower().decode())


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` for words of ``shortest`` letters or more that occur ``least`` times or more in all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in words_of(text.as_py()) if len(w) >= shortest)
                if len(counts) >= HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def group_counts(words: list[bytes]) -> np.ndarray:
    """One row per word (Latin-1): its letters in each group, 255 for more."""
    owner = np.repeat(np.arange(len(words)), list(map(len, words)))
    group = np.array([LETTERS.find(c) % GROUPS for c in range(256)])[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(owner * GROUPS + group, minlength=GROUPS * len(words))
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)


def reachable(vector: bytes, sizes: dict[bytes, int], limit: int) -> Iterator[tuple[bytes, int]]:
    """(cell, its blocks) for each cell that a word's budget reaches, its own cell first.

    ``sizes`` holds the starts of vectors that more than ``limit`` words share; those are
    divided by the next count.  Words with all counts alike are dealt to blocks.
    """
    open_ = [(b"", True, True)]
    while open_:
        start, more, less = open_.pop()
        if start not in sizes or len(start) == GROUPS:
            yield start, -(-sizes.get(start, 1) // limit)
            continue
        count = vector[len(start)]
        if more and count < 255:
            open_.append((start + bytes([count + 1]), False, less))
        if less and count:
            open_.append((start + bytes([count - 1]), more, False))
        open_.append((start + bytes([count]), more, less))


def search(trie: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``words``, row of ``trie``) within a surplus and a deficit of one, about ``PAIRS`` at a time.

    ``trie`` holds vectors in lexicographic order: the words below a node lie side by side.
    """
    found, size = [], 0
    budget = np.ones(len(words), bool)
    open_ = [(0, len(trie), 0, np.arange(len(words)), budget, budget)]
    while open_:
        low, high, level, ids, more, less = open_.pop()
        if high - low <= FEW or level == GROUPS:
            step = max(1, PAIRS // (high - low))
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                # In 8 bits a gap of one stays what it is; one of 255 may look like it, which only adds a pair.
                gap = words[ids[part], None, level:].astype(np.int8) - trie[None, low:high, level:].astype(np.int8)
                a, b = np.nonzero((np.maximum(gap, 0).sum(2) <= more[part, None]) & (np.minimum(gap, 0).sum(2) >= -less[part, None].astype(int)))
                found.append((ids[part][a], b + low))
                size += len(a)
        else:
            column = trie[low:high, level]
            edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                gap = words[ids, level].astype(np.int16) - column[start]
                on = (gap == 0) | ((gap == 1) & more) | ((gap == -1) & less)
                if on.any():
                    open_.append((low + start, low + end, level + 1, ids[on], (more & (gap != 1))[on], (less & (gap != -1))[on]))
        if found and (size >= PAIRS or not open_):
            yield np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
            found, size = [], 0


def common(a: bytes, b: bytes) -> int:
    """Letters that both words start with."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Words:
    """Words laid out by their first and by their last letter, to compare many pairs at once."""

    def __init__(self, words: list[bytes]):
        self.words, self.size = words, np.array([len(w) for w in words])
        lay = lambda rows: np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH)
        self.ahead = lay([w[:WIDTH].ljust(WIDTH, b"\0") for w in words])
        self.back = lay([w[::-1][:WIDTH].ljust(WIDTH, b"\0") for w in words])

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one letter inserted, deleted or replaced turns word ``a[i]`` into word ``b[i]``, which differs from it.

        What the two have in common at their start and at their end then leaves one letter at most.
        """
        longest = np.maximum(self.size[a], self.size[b])
        near = np.abs(self.size[a] - self.size[b]) <= 1
        # An edit leaves the first two letters alone or the last two.
        ends = (self.ahead[a, :2] == self.ahead[b, :2]).all(1) | (self.back[a, :2] == self.back[b, :2]).all(1)
        near &= ends | (longest < 5)
        at = np.flatnonzero(near)
        short = longest[at] <= WIDTH
        i, j = a[at[short]], b[at[short]]
        shared = lambda rows: np.where((same := rows[i] == rows[j]).all(1), WIDTH, same.argmin(1))
        near[at[short]] = shared(self.ahead) + shared(self.back) >= longest[at[short]] - 1
        for k in at[~short]:
            x, y = self.words[a[k]], self.words[b[k]]
            near[k] = common(x, y) + common(x[::-1], y[::-1]) >= longest[k] - 1
        return near


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a cell or visiting it: how many near words it meets there, and the most frequent one."""
    for cell in grouped(batches):
        cell = cell.sort_by([("visits", "ascending"), ("vector", "ascending")])
        own = cell.num_rows - int(cell.column("visits").to_numpy().sum())
        if not own:
            continue
        names = [w.encode("latin-1") for w in cell.column("word").to_pylist()]
        words, n = Words(names), cell.column("n").to_numpy()
        vectors = np.frombuffer(b"".join(cell.column("vector").to_pylist()), np.uint8).reshape(-1, GROUPS)
        by_rank = np.array(sorted(range(len(names)), key=lambda i: (-n[i], names[i])))
        rank, near, best = np.argsort(by_rank), np.zeros(len(names), np.int64), np.full(len(names), len(names))
        for a, b in search(vectors[:own], vectors):
            once = a > b  # visitors come after all own words
            a, b = a[once], b[once]
            met = words.one_edit(a, b)
            for x, y in ((a[met], b[met]), (b[met], a[met])):
                near += np.bincount(x, minlength=len(near))
                np.minimum.at(best, x, rank[y])
        some = np.flatnonzero(near)
        if len(some):
            word, form = cell.column("word").chunk(0), pa.array(by_rank[best[some]])
            yield pa.RecordBatch.from_arrays([word.take(pa.array(some)), pa.array(near[some]), pa.array(n[by_rank[best[some]]]), word.take(form)], ["word", "n_near", "form_n", "form"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for words (word, n) with near ones: their number and the most frequent of them.

    Of equally frequent ones the first in code-point order counts.
    """

    def with_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = group_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([v.tobytes() for v in vectors], pa.binary())], ["word", "n", "vector"])

    words = stored(vocabulary.select("word", "n").mapInArrow(with_vector, "word string, n long, vector binary"), "words")
    limit = max(CELL_WORDS, words.count() // CELLS)
    starts = words.groupBy("vector").count().select(F.explode(F.sequence(F.lit(0), F.lit(GROUPS))).alias("length"), "vector", "count")
    starts = starts.groupBy(F.expr("substring(vector, 1, length)").alias("start")).agg(F.sum("count").alias("n"))
    # At most CELLS starts of each length are shared by so many words.
    sizes = {bytes(r.start): r.n for r in starts.where(F.col("n") > limit).collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells: dict[bytes, list[tuple[bytes, int]]] = {}
            rows: list[tuple[bytes, bool, int]] = []
            for i, (word, vector) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                if vector not in cells:
                    cells[vector] = list(reachable(vector, sizes, limit))
                cell, blocks = cells[vector][0]
                home = cell, zlib.crc32(word.encode()) % blocks
                rows.append((*home, False, i))
                rows += [(cell, block, True, i) for cell, blocks in cells[vector] for block in range(blocks) if (cell, block) > home]
            if rows:
                cell, block, visits, at = zip(*rows, strict=True)
                taken = batch.take(pa.array(at))
                names = pa.array([c + b"/%d" % k for c, k in zip(cell, block, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([names, pa.array(visits), *taken.columns], ["cell", "visits", "word", "n", "vector"])

    sent = words.mapInArrow(deal, "cell binary, visits boolean, word string, n long, vector binary")
    found = sent.repartition("cell").sortWithinPartitions("cell").mapInArrow(_near, "word string, n_near long, form_n long, form string")
    top = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("top")).select("word", "n_near", (-F.col("top.n")).alias("form_n"), "top.form")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words (word, form) whose forms are followed to the last one.

    Every round doubles the steps taken.  A form occurs at least twice as often as its word, so
    a handful of rounds suffice.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of five letters or more that occurs three times or more in the texts of ``docs``.

    ``form`` is the most frequent near word if it occurs at least twice as often (``form_n``),
    else null; ``root`` is reached by following forms, and is the word itself if it has none.
    ``n`` counts the word and ``n_near`` its near words.  Null and empty texts have no words; every
    repeated row counts.  Other columns are ignored.
    """
    words = stored(count_words(docs), "vocabulary")
    near = stored(words.join(near_words(words), "word", "left"), "near")
    better = F.col("form_n") >= 2 * F.col("n")
    forms = near.where(better)
    return near.join(roots(forms), "word", "left").select(
        "word", F.when(better, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(better, F.col("form_n")).alias("form_n"),
    )
