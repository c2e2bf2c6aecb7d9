"""Score text quality without labels, from heuristics that overlap and err.

Each heuristic votes good, bad or nothing on every document. Expectation
maximisation over all votes estimates how reliable each heuristic is and how
likely each combination of votes means a good text. These probabilities train
a linear scorer on hashed features, which also judges texts that no heuristic
is sure about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.grams import gram_bins, word_hashes
from textlens.llm.logistic import fit_logistic, sigmoid
from textlens.llm.tables import written

BAD, UNSURE, GOOD = 0, 1, 2
BITS = 9
# Symbols of a text's shape: kinds of letters and spaces; ASCII signs stand for themselves.
OTHER, LOWER, UPPER, DIGIT, SPACE, LINE = range(1, 7)
PROSE_SIGNS = ".,;:'\"-?()"


@lru_cache(maxsize=1)
def _shapes() -> np.ndarray:
    """The shape symbol of each code point."""
    shapes = np.full(0x110000, OTHER, np.uint32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            shapes[point] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            shapes[point] = DIGIT
        elif c.isspace():
            shapes[point] = LINE if c == "\n" else SPACE
        elif point < 128:
            shapes[point] = point
    return shapes


@dataclass
class Shape:
    """Shape symbols of a text and, for each word after the first, whether it repeats the last one."""

    symbols: np.ndarray
    words: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> Shape:
        text = text or ""
        words = word_hashes(text)
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        return cls(_shapes()[points], words, words[1:] == words[:-1])


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value <= good_below else BAD if value > bad_above else UNSURE


def votes(shape: Shape) -> tuple[int, ...]:
    """What each heuristic says: repeated words, capitals, odd signs, sentences, vocabulary, length."""
    n = len(shape.words)
    if not n:
        return (BAD,) * 6
    count = np.bincount(shape.symbols, minlength=128)
    letters = count[LOWER] + count[UPPER]
    signs = count[OTHER] + count[32:].sum()
    odd_signs = signs - sum(count[ord(c)] for c in PROSE_SIGNS)
    stops = count[ord(".")] + count[ord("?")] + count[ord("!")]
    return (
        _vote(shape.repeats.mean() if n > 1 else 0.0, 0.02, 0.1),
        _vote(count[UPPER] / max(letters, 1), 0.12, 0.25),
        _vote(odd_signs / n, 0.02, 0.1),
        _vote(n / (stops + 1), 40, 80),
        _vote(1 - len(np.unique(shape.words)) / n, 0.5, 0.8),
        UNSURE if n >= 5 else BAD,
    )


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of a good text for each combination of votes.

    Every heuristic has its own chances of each vote on good and on bad texts;
    it starts as better than chance, from the share of good votes.
    """
    decided = (patterns != UNSURE).sum(axis=1)
    good = ((patterns == GOOD).sum(axis=1) + 0.5) / (decided + 1)
    chosen = patterns[:, :, None] == np.arange(3)
    for _ in range(rounds):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        chances = [(np.einsum("p,phv->hv", counts * w, chosen) + 1) / (counts @ w + 3) for w in (good, 1 - good)]
        evidence = np.log(chances[0] / chances[1])
        good = sigmoid(log_odds + (chosen * evidence).sum(axis=(1, 2)))
    return good


def hashed_features(shape: Shape) -> np.ndarray:
    """A unit vector of hashed shape n-grams and word repetitions."""
    out = np.zeros(1 << BITS)
    for symbols, sizes in ((shape.symbols, (1, 2, 3)), (shape.repeats.astype(np.uint32) + 1000, (1, 2))):
        counts = gram_bins(symbols, sizes, BITS)
        out += np.sqrt(counts / max(counts.sum(), 1))
    return out / (np.linalg.norm(out) or 1.0)


def fit_quality(docs: DataFrame, sample_size: int = 6000, penalty: float = 0.1) -> np.ndarray:
    """Weights of the scorer. Votes are gathered over all documents, the scorer is fitted on about
    ``sample_size`` of them, chosen by a hash of the id."""

    @F.pandas_udf("array<int>")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([list(votes(Shape.of(t))) for t in texts])

    patterns = docs.select(voted("text").alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return np.zeros((1 << BITS) + 1)
    counts = np.array([p["count"] for p in patterns])
    good = vote_posteriors(np.array([p["votes"] for p in patterns]), counts)
    posterior = {tuple(p["votes"]): float(g) for p, g in zip(patterns, good)}

    draw = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shapes = [Shape.of(t) for t in batch["text"]]
            yield pd.DataFrame({"features": [hashed_features(s) for s in shapes],
                                "good": [posterior[votes(s)] for s in shapes]})

    sample = written(docs.filter(draw < sample_size / int(counts.sum())).select("text")
                     .mapInPandas(features, "features array<double>, good double"), "quality-sample").toPandas()
    if sample.empty:
        return np.zeros((1 << BITS) + 1)
    return fit_logistic(np.stack(sample["features"]), sample["good"].to_numpy(), penalty, rounds=12)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and keep (score at least 0.5), from the whole text.

    NULL texts count as empty; texts without words score 0. Repeated rows
    give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        shapes = [Shape.of(t) for t in texts]
        return pd.Series([sigmoid(hashed_features(s) @ shared.value[:-1] + shared.value[-1]) if len(s.words) else 0.0
                          for s in shapes], dtype=float)

    return docs.select("doc_id", score("text").alias("score")).withColumn("keep", F.col("score") >= 0.5)
