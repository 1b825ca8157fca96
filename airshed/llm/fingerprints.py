"""Fingerprints of documents: the smallest hashes of their word shingles.

The ``SIZE`` smallest distinct hashes are a fair sample of a text's shingles.  Two samples
taken together show how alike the texts are and how much of one lies in the other, and the
largest hash kept tells how many distinct shingles there are.  The sketch of a text cut into
parts is the smallest hashes of its parts' sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import let, words

SIZE = 128
WORDS = 5


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest hashes of the text's shingles of five words, in order.

    A text with fewer words is one shingle; a null text and one without words have none.
    """
    hashes = lambda found: F.transform(found, lambda word, i: F.hash(word, *[F.get(found, i + k) for k in range(1, WORDS)]))
    shingles = let(words(text), lambda found: F.slice(hashes(found), F.lit(1), F.greatest(F.size(found) - (WORDS - 1), F.lit(1))))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)


def merge(sketches: Column, size: int = SIZE) -> Column:
    """Aggregate: the sketch of a text from the sketches of its parts."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list(sketches)))), 1, size)


def _sample(a: Column, b: Column, size: int) -> Column:
    """The part of both texts' shingles that both sketches know completely."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimate of shared shingles among all of two texts; 1 when both have none."""
    shared = lambda both: F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(let(_sample(a, b, size), shared))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimate of the share of ``a``'s shingles that ``b`` has too; 1 when ``a`` has none."""
    share = lambda own, both: F.size(F.array_intersect(own, b)) / F.greatest(F.size(own), F.lit(1))
    found = let(_sample(a, b, size), lambda both: let(F.array_intersect(both, a), lambda own: share(own, both)))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(found)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimate of a text's distinct shingles; exact below ``size``."""
    below = (F.element_at(a, -1).cast("double") + 2.0**31 + 1) / 2.0**32
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / below)


def text_of(a: Column) -> Column:
    """A sketch as a string."""
    return F.array_join(F.transform(a, lambda x: F.hex(x.cast("long") + 2**31)), ".")


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id, sketch, n_shingles`` for every row; other columns are ignored."""
    return docs.select("doc_id", sketch(F.col("text")).alias("sketch")).withColumn("n_shingles", distinct_shingles(F.col("sketch")))
