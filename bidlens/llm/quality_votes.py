"""Judge text quality by weakly supervised rules instead of all-must-pass filters.

Each rule votes good, bad or abstains.  Expectation-maximisation over the
counts of all vote patterns in the corpus estimates how often each rule is
right for good and for bad documents, and every document gets the posterior
probability of being good.  There are at most ``3 ** len(RULES)`` patterns, so
the estimate works on a small table whatever the size of the corpus.

A word is a run of characters other than ASCII white space.  Null text has no
words.  Ties (posterior exactly one half) are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.rows import map_rows
from bidlens.llm.shingles import gram_hashes, word_hashes

WINDOW = 5
SYMBOLS = "#*$%&|<>"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "n_distinct_words", "n_upper", "n_letters", "n_marks", "n_lines", "n_ended_lines"]


def measure(text: str | None) -> tuple[int, ...]:
    """Counts over the whole text, in the order of ``_MEASURES``."""
    text = text or ""
    words = word_hashes(text)
    n = len(words)
    ascii_space = sum(map(text.count, " \t\n\v\f\r"))
    lines, seen, repeated, ended = text.split("\n"), set(), 0, 0
    filled = [line for line in lines if line.strip(" \t\v\f\r")]
    for line in filled:
        repeated += line in seen
        seen.add(line)
        ended += line.rstrip(" \t\v\f\r")[-1] in ".!?\"'"
    grams = gram_hashes(words, WINDOW)
    covered = 0
    if len(grams):
        _, where, counts = np.unique(grams, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[where] > 1)
        if len(starts):
            covered = int(WINDOW + np.minimum(np.diff(starts), WINDOW).sum())
    lower = text.lower()
    # some capitals become two characters, and then each is compared on its own
    upper = sum(a != b for a, b in zip(text, lower if len(text) == len(lower) else map(str.lower, text))) if text != lower else 0
    letters = len(text) - ascii_space
    return (n, letters, sum(map(text.count, SYMBOLS)), repeated, covered,
            len(np.unique(words)), upper, letters, text.count("!"), len(filled), ended)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""

    name: str
    bad: Callable[[], Column]
    good: Callable[[], Column]


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _ordinary() -> Column:
    """Few symbols, capitals and exclamation marks: what a rule asks before it votes good."""
    return (_share("n_symbols", "n_words") < 0.02) & (_share("n_upper", "n_letters") < 0.1) & (_share("n_marks", "n_words") < 0.05)


_NEVER = lambda: F.lit(False)
RULES = [
    Rule("symbols", lambda: _share("n_symbols", "n_words") > 0.1, _NEVER),
    Rule("shouting", lambda: _share("n_upper", "n_letters") > 0.3, _NEVER),
    Rule("exclamations", lambda: _share("n_marks", "n_words") > 0.1, _NEVER),
    Rule("repeated_lines", lambda: _share("n_dup_lines", "n_lines") > 0.4, _NEVER),
    Rule("repeated_words", lambda: _share("n_repeat_words", "n_words") > 0.15,
         lambda: (_share("n_repeat_words", "n_words") < 0.05) & _ordinary()),
    Rule("vocabulary", lambda: _share("n_distinct_words", "n_words") < 0.1,
         lambda: (_share("n_distinct_words", "n_words") > 0.4) & _ordinary()),
    Rule("line_ends", lambda: _share("n_ended_lines", "n_lines") < 0.3,
         lambda: (_share("n_ended_lines", "n_lines") > 0.7) & _ordinary()),
]


def rule_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``votes`` has a row for each pattern and a column for each rule: 1 good,
    0 bad, -1 abstains.  Returns the share of good documents, the chance of
    each vote for bad and for good documents (2 x rules x votes), and the
    posterior of each pattern.  Estimation starts from the surplus of good
    votes; abstaining tells something too, as it may be likelier for one side.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(float)
    posterior = 1 / (1 + np.exp(2.0 * cast[:, :, 1].sum(1) - cast[:, :, 2].sum(1)))
    prior, chance = 0.5, np.full((2, *cast.shape[1:]), 1 / 3)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - posterior), counts * posterior])
        prior = (weight[1].sum() + 1) / (counts.sum() + 2)
        chance = np.einsum("cp,prv->crv", weight, cast) + 0.5
        chance /= chance.sum(2, keepdims=True)
        odds = np.einsum("crv,prv->cp", np.log(chance), cast)
        posterior = 1 / (1 + np.exp(np.clip(odds[0] + np.log1p(-prior) - odds[1] - np.log(prior), -500, 500)))
    return prior, chance, posterior


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, the measures, a vote for each rule, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words or with more than 20 %
    of their words in repeated five-word windows; they are never kept.
    """
    spark = docs.sparkSession
    measured = map_rows(docs.select(id, text), lambda: lambda i, t: [(i, *measure(t))],
                        f"{id} {docs.schema[id].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in _MEASURES))
    vote = [F.when(r.bad(), 0).when(r.good(), 1).otherwise(-1).cast("int").alias(f"vote_{r.name}") for r in RULES]
    voted = measured.select("*", *vote)
    names = [f"vote_{r.name}" for r in RULES]
    patterns = voted.groupBy(*names).count().collect()
    if not patterns:
        return voted.select("*", F.lit(False).alias("base_failed"), F.lit(0.0).alias("p_good"), F.lit(False).alias("kept"))
    table = np.array([tuple(p) for p in patterns])
    _, _, posterior = rule_accuracies(table[:, :-1], table[:, -1].astype(float))
    known = spark.createDataFrame([(*map(int, p[:-1]), float(q)) for p, q in zip(table, posterior, strict=True)],
                                  ", ".join(f"{n} int" for n in names) + ", p_good double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (voted.join(F.broadcast(known), names)
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))
