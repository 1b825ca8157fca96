"""Tell the language of a text with Bloom filters that answer for all languages at once.

A slot of the filter holds one bit for each language.  The slots of an n-gram, combined with
AND, are the set of languages that contain it.  A text's n-grams are looked up this way and
counted per language.  The share that a language's filter would report of n-grams it does not
contain is known from how full it is, and is taken off before the counts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import GOLDEN, mix, slices, utf8_view

GRAM = 4
SLOT_BITS = 19
HASHES = 2
LEAST_SHARE = 2e-5
#: ASCII characters other than letters count as spaces.
LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(every ``GRAM`` bytes of the lower-case texts as a number, text offsets)."""
    data, offsets = utf8_view(pc.utf8_lower(column))
    data = np.r_[LETTERS[data], np.zeros(GRAM, np.uint8)].astype(np.uint32)
    return data[:-4] | data[1:-3] << 8 | data[2:-2] << 16 | data[3:-1] << 24, offsets


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    hashed = mix(grams.astype(np.uint64) * GOLDEN)
    return [(hashed >> np.uint64(k * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageModel:
    """One filter for all languages: ``slots`` has a bit per language, ``false_hits`` the error rate of each."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, list[int]]) -> LanguageModel:
        languages = sorted(grams)
        slots = np.zeros((-(-len(languages) // 8) or 1, 1 << SLOT_BITS), np.uint8)
        for i, language in enumerate(languages):
            for at in _slots(np.array(grams[language], np.uint32)):
                slots[i // 8, at] |= np.uint8(1 << i % 8)
        full = [((slots[i // 8] >> (i % 8)) & 1).mean() for i in range(len(languages))]
        return cls(languages, slots, np.array(full) ** HASHES)

    def shares(self, column: pa.Array) -> np.ndarray:
        """Per text and language, the share of n-grams the language contains, without false hits."""
        grams, offsets = _grams(column)
        first, last = offsets[:-1], np.maximum(offsets[1:] - GRAM + 1, offsets[:-1])
        at = _slots(grams)
        out = np.zeros((len(first), len(self.languages)))
        for row, slots in enumerate(self.slots):
            both = slots[at[0]]
            for more in at[1:]:
                both = both & slots[more]
            for i in range(8 * row, min(8 * row + 8, len(self.languages))):
                hits = np.r_[0, np.cumsum((both >> (i % 8)) & 1, dtype=np.int64)]
                out[:, i] = hits[last] - hits[first]
        out /= np.maximum(last - first, 1)[:, None]
        return np.maximum(out - self.false_hits, 0) / (1 - self.false_hits)


def learn(docs: DataFrame, sample: int = 3000) -> LanguageModel:
    """Fit the filter on rows with a ``text`` and a ``lang``.

    About ``sample`` documents of each language are used, chosen by a hash of ``doc_id``.  A
    language keeps the n-grams that make up at least 1 in 50,000 of its own, so it never has
    more than 50,000.
    """
    known = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), "n") < sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                for part in slices(batch.filter(pa.array(langs == lang)), 1):
                    grams, offsets = _grams(part.column(1))
                    if not len(grams):
                        continue
                    inside = np.ones(len(grams), bool)
                    for back in range(1, GRAM):
                        inside[np.maximum(offsets[1:] - back, 0)] = False
                    values, n = np.unique(grams[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values)), pa.array(values.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    often = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("all"))
    grams: dict[str, list[int]] = {}
    for row in often.select("lang", "gram").toLocalIterator():
        grams.setdefault(row.lang, []).append(row.gram)
    return LanguageModel.build(grams)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; the score is the language's part of all languages' shares.

    A null text, one without a letter, and any text when no language was learned is ``und``
    with score 0.  Ties go to the first language by name.  Other columns are ignored.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for part in slices(batch, 1):
                text = pc.fill_null(part.column(1), "")
                lettered = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
                if model.languages:
                    shares = model.shares(text)
                    best, total = shares.argmax(axis=1), shares.sum(axis=1)
                    score = np.where(lettered, shares.max(axis=1) / np.where(total > 0, total, 1), 0.0)
                else:
                    best, score = np.full(len(text), -1), np.zeros(len(text))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names[np.where(lettered, best, -1)], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that state one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return predict(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
