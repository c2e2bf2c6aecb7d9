"""Score toxicity with a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case without accents, letters that look like Latin
ones, digits and signs used in place of letters (but not numbers), invisible
characters. Lexicon entries are
word beginnings, so one stem covers its inflected forms. The summed weights of
the matches, normalised by the length of the text, give the score. Matches
inside exception phrases do not count.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.logistic import fit_logistic, sigmoid
from textlens.llm.sampling import sample_per_class
from textlens.llm.tables import written

# Letters of other scripts that look like Latin ones, each above its Latin letter.
LOOK_ALIKES = ("авсԁеһіјкӏмпорѕтухѵԝԛ" "αβεικνορτυχω",
               "abcdehijklmnopstyxvwq" "abeiknoptuxw")
# Digits and signs written in place of letters.
SUBSTITUTES = ("013457@$", "oieasta" "s")
INVISIBLE = "­​‌‍⁠﻿"
ACCENTS = range(0x0300, 0x0370)
FOLDED = (str.maketrans(*LOOK_ALIKES) | str.maketrans(*SUBSTITUTES) | dict.fromkeys(map(ord, INVISIBLE))
          | dict.fromkeys(ACCENTS))
# Digits and signs that no letter touches are numbers and stay out of words.
NUMBER = re.compile(r"(?<![\w@$])[\d@$][\d@$.,]*(?![\w@$])")

# Harmless phrases that hold words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "soap scum", "idiot proof", "stupid simple")

STEM_LENGTHS = range(3, 11)
TRAINING_TASKS = 16
WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    text = NUMBER.sub("#", text or "")
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return text.lower().translate(FOLDED)


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases to ignore, and the weights of the final score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    score_weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton | None:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        for stem, weight in self.weights.items():
            automaton.add_word(stem, (len(stem), weight))
        if not len(automaton):
            return None
        automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def features(self, text: str | None) -> tuple[float, float]:
        """Log of the matched weight, and of that weight per thousand characters."""
        folded = fold(text)
        if not folded or self._automaton is None:
            return 0.0, 0.0
        found, ignored = [], []
        for last, (length, weight) in self._automaton.iter(folded):
            start = last + 1 - length
            if start and folded[start - 1].isalpha():
                continue
            if weight is None:
                ignored.append((start, last))
            else:
                found.append((start, weight))
        total = sum(w for start, w in found if not any(a <= start <= b for a, b in ignored)) if ignored else \
            sum(w for _, w in found)
        return float(np.log1p(total)), float(np.log1p(1000 * total / len(folded)))

    def score(self, texts: list) -> np.ndarray:
        features = np.array([self.features(t) for t in texts]).reshape(-1, 2)
        return sigmoid(features @ self.score_weights[:2] + self.score_weights[2])


def _chosen_stems(toxic: Counter, weights: dict[str, float]) -> dict[str, float]:
    """The shortest stems that cover their words.

    A stem gives way to a longer one that occurs nearly as often, and covers
    all other stems that begin with it.
    """
    longer = Counter()
    for stem, n in toxic.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    chosen: dict[str, float] = {}
    for stem in sorted(weights, key=len):
        if any(stem[:i] in chosen for i in range(1, len(stem))):
            continue
        if longer[stem] < 0.9 * toxic[stem]:
            chosen[stem] = weights[stem]
    return chosen


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_size: int = 6000, min_texts: int = 5,
                min_evidence: float = 18.0, min_weight: float = 2.5, max_stems: int = 20_000,
                exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the lexicon from labelled texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Fitted
    on about ``sample_size`` labelled documents of each class, so the sample
    that joins the documents is bounded. A stem's weight is the log of how
    much more often toxic texts hold it than others. Stems in fewer than
    ``min_texts`` toxic texts or below ``min_weight`` are left out, and those whose
    likelihood ratio statistic is below ``min_evidence``: chance reaches 18 for
    about one stem in 100,000, however common its language is. Copies of a text
    are no further evidence. The ``max_stems`` heaviest stems are kept, of three
    letters and more. Rows with NULL ids or labels teach nothing; without
    labels every score is low.
    """
    chosen = sample_per_class(labels.select("doc_id", "toxic").filter("toxic in (0, 1)"), "toxic", "doc_id",
                              sample_size)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")

    @F.pandas_udf("array<string>")
    def stems(texts: pd.Series) -> pd.Series:
        words = [set(WORD.findall(fold(t))) for t in texts]
        return pd.Series([sorted({w[:n] for w in found for n in STEM_LENGTHS if n <= len(w)}) for found in words])

    texts = sample.dropDuplicates(["text", "toxic"])
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({}, exceptions, (0.0, 0.0, -5.0))
    counts = (texts.repartition(TRAINING_TASKS, "doc_id")
              .select(F.explode(stems("text")).alias("stem"), "toxic").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")))
    weight = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("other") + 0.5) / (sizes[0] + 1))
    share = sizes[1] / (sizes[1] + sizes[0])
    both = F.col("toxic") + F.col("other")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                    + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * (1 - share)))).otherwise(0))
    strong = (counts.withColumn("weight", weight)
              .filter((F.col("toxic") >= min_texts) & (weight >= min_weight) & (evidence >= min_evidence))
              .orderBy(F.desc("weight"), "stem").limit(max_stems).collect())
    lexicon = Lexicon(_chosen_stems(Counter({r["stem"]: r["toxic"] for r in strong}),
                                    {r["stem"]: r["weight"] for r in strong}), exceptions)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([lexicon.features(t) for t in batch["text"]], columns=["total", "density"])
            yield found.assign(toxic=batch["toxic"].to_numpy())

    rows = (sample.select("text", "toxic").mapInPandas(features, "total double, density double, toxic int")
            .toPandas())
    lexicon.score_weights = tuple(fit_logistic(rows[["total", "density"]].to_numpy(),
                                               rows["toxic"].to_numpy(float), penalty=1.0))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) from the text alone; all columns stay.

    NULL and empty texts match nothing and get the score of a clean text.
    Input columns named score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
