"""Keep documents by the votes of simple rules, weighted by how reliable each rule proves.

A rule calls a document good or bad, or abstains.  No rule decides alone: expectation
maximisation estimates from all votes how often each rule calls good and bad documents bad,
and a document is kept by its probability of being good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import stored
from airshed.llm.columns import WHITE, let, words

#: Name, measure, at most this is good, above this is bad; a rule abstains in between.
RULES = [
    ("symbols", "n_symbols / word_chars", 0.01, 0.05),
    ("repeated words", "n_repeat_words / n_words", 0.2, 0.4),
    ("repeated lines", "n_dup_lines / n_lines", 0.2, 0.5),
    ("capitals", "n_capitals / word_chars", 0.15, 0.4),
    ("long words", "word_chars / n_words", 10, 16),
    ("short words", "n_words / word_chars", 0.4, 0.6),
    ("shouting", "n_shouts / n_words", 0.05, 0.3),
]
ROUNDS = 50


def _repeat_words(found: Column) -> Column:
    """Words that lie in a window of three words which occurs twice or more."""
    windows = F.slice(F.transform(found, lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2))), F.lit(1), F.greatest(F.size(found) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda all_: F.filter(all_, lambda x, k: (x["h"] == F.get(all_, k - 1)["h"]) | (x["h"] == F.get(all_, k + 1)["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        new = lambda at: F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(let(starts, new), F.lit(0), lambda total, n: total + n)

    return let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for every row: ``doc_id`` and counts over the whole text.

    Words are separated by ASCII white space; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(F.col("text")), lambda found: F.struct(F.size(found).alias("n"), _repeat_words(found).alias("again")))
    of_lines = let(lines, lambda found: F.struct(F.size(found).alias("n"), F.size(F.array_distinct(found)).alias("distinct")))
    counts = docs.select(
        "doc_id", of_words.alias("w"), of_lines.alias("l"), (F.length(text) - without(WHITE)).alias("word_chars"),
        without(r"[#*$%&|<>]").alias("n_symbols"), without("[A-Z]+").alias("n_capitals"), without("[!?]+").alias("n_shouts"),
    )
    return counts.selectExpr(
        "doc_id", "CAST(w.n AS long) AS n_words", "CAST(word_chars AS long) AS word_chars", "CAST(n_symbols AS long) AS n_symbols",
        "CAST(l.n - l.distinct AS long) AS n_dup_lines", "CAST(w.again AS long) AS n_repeat_words",
        "CAST(l.n AS long) AS n_lines", "CAST(n_capitals AS long) AS n_capitals", "CAST(n_shouts AS long) AS n_shouts",
    )


def estimate(votes: dict[tuple[int, ...], int]) -> tuple[float, list[tuple[float, float]]]:
    """(log odds of a good document, per rule what a bad and a good vote add to them).

    ``votes`` counts documents by their votes: 1 bad, -1 good, 0 none.  There are at most
    3 ** rules kinds of votes, however many documents.
    """
    rules = len(RULES)
    bad = {v: 0.9 if 1 in v else 0.1 for v in votes}
    for _ in range(ROUNDS):
        total = sum(votes.values())
        all_bad = sum(n * bad[v] for v, n in votes.items())
        prior = math.log((total - all_bad + 1) / (all_bad + 1))
        adds = []
        for r in range(rules):
            said = {(s, c): sum(n * (bad[v] if c else 1 - bad[v]) for v, n in votes.items() if v[r] == s) for s in (1, -1) for c in (1, 0)}
            hit = (said[1, 1] + 1) / (said[1, 1] + said[-1, 1] + 2)
            # A rule is never taken to call good documents bad more often than bad ones.
            miss = min((said[1, 0] + 1) / (said[1, 0] + said[-1, 0] + 2), hit)
            adds.append((math.log(miss / hit), math.log((1 - miss) / (1 - hit))))
        odds = {v: prior + sum(adds[r][0] if s == 1 else adds[r][1] if s else 0 for r, s in enumerate(v)) for v in votes}
        bad = {v: 1 / (1 + math.exp(min(max(x, -500), 500))) for v, x in odds.items()}
    return (prior, adds) if votes else (0.0, [(0.0, 0.0)] * rules)


def judge(docs: DataFrame) -> DataFrame:
    """The measures of every row with ``base_failed``, ``probability`` of being good and ``kept``.

    Texts of under 50 words, and those with over half of their words in repeated windows, fail
    the base rules and are not kept whatever their votes, which do not count in the estimate.
    Other columns are ignored.
    """
    counted = stored(measures(docs), "measures")
    cast = [F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {value} <= {good} THEN -1 WHEN {value} > {bad} THEN 1 ELSE 0 END") for _, value, good, bad in RULES]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = counted.withColumn("base_failed", failed).withColumn("votes", F.array(*cast))
    prior, adds = estimate({tuple(r["votes"]): r["count"] for r in voted.where("NOT base_failed").groupBy("votes").count().collect()})
    odds = F.lit(prior)
    for r, (bad, good) in enumerate(adds):
        odds += F.when(F.get("votes", F.lit(r)) == 1, bad).when(F.get("votes", F.lit(r)) == -1, good).otherwise(0.0)
    return voted.withColumn("probability", 1 / (1 + F.exp(-odds))).withColumn("kept", ~failed & (F.col("probability") >= 0.5)).drop("votes")


def judged_documents(spark, data_dir: str) -> DataFrame:
    """Every document's measures, and whether the rules keep it."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
