"""Identify languages by the nearest of several centroids per language.

A text becomes a unit vector of hashed letter n-grams weighted by TF-IDF. The
training vectors of each language are clustered, and a text takes the language
of the centroid with the largest cosine. A text further from its centroid than
nearly all training texts of that cluster is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.grams import gram_bins
from textlens.llm.sampling import sample_per_class
from textlens.llm.tables import written

BITS = 13
GRAM_SIZES = (1, 2, 3)
UNDETERMINED = "und"
TRAINING_TASKS = 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Bins and dampened counts of the text's letter n-grams; words are set apart by one 0."""
    points = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    if not points.any():
        return np.empty(0, np.int64), np.empty(0)
    points = np.concatenate(([0], points, [0])).astype(np.uint32)
    points = points[(points != 0) | np.append(True, points[:-1] != 0)]
    counts = gram_bins(points, GRAM_SIZES, BITS)
    bins = np.flatnonzero(counts)
    return bins, 1 + np.log(counts[bins])


@dataclass
class Centroids:
    """IDF weights, centroids (one row each), their languages and rejection limits."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is too far from every language."""
        bins, weights = letter_grams(text)
        if not len(bins) or not self.languages:
            return UNDETERMINED, 0.0, True
        weights = weights * self.idf[bins]
        cosines = self.vectors[:, bins] @ weights / (np.linalg.norm(weights) or 1.0)
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < self.limits[best])


def _clustered(vectors: np.ndarray, clusters: int, rounds: int, reject_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from evenly spaced rows; unit centroids and the cosines to reject below."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    limits = [np.quantile(own, reject_share) if len(own := cosines[nearest == i, i]) else 1.0
              for i in range(len(centres))]
    return centres, np.array(limits)


def fit_centroids(labelled: DataFrame, sample_size: int = 1000, clusters: int = 3, rounds: int = 8,
                  reject_share: float = 0.002) -> Centroids:
    """Learn centroids from rows (doc_id, text, lang).

    Fitted on about ``sample_size`` texts of each language; rows without
    language or letters teach nothing. Each language is clustered in its own
    task, and only centroids reach the driver.
    """
    sample = written(sample_per_class(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", sample_size)
                     .repartition(TRAINING_TASKS, "doc_id"), "language-sample")

    def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                bins, _ = letter_grams(text)
                seen[bins] += 1
                texts += len(bins) > 0
        yield pd.DataFrame({"seen": [seen], "texts": [texts]})

    parts = sample.select("text").mapInPandas(document_frequencies, "seen array<long>, texts long").collect()
    seen = np.sum([p["seen"] for p in parts] or [np.zeros(1 << BITS)], axis=0)
    idf = np.log((1 + sum(p["texts"] for p in parts)) / (1 + seen)) + 0.1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        grams = [g for g in map(letter_grams, rows["text"]) if len(g[0])]
        if not grams:
            return pd.DataFrame({"lang": [], "centroid": [], "limit": []})
        vectors = np.zeros((len(grams), 1 << BITS), np.float32)
        for row, (bins, weights) in zip(vectors, grams):
            row[bins] = weights * idf[bins]
            row /= np.linalg.norm(row)
        centres, limits = _clustered(vectors, clusters, rounds, reject_share)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "limit": limits})

    found = (sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, limit double")
             .orderBy("lang", "limit").collect())
    vectors = np.array([f["centroid"] for f in found], np.float32).reshape(len(found), 1 << BITS)
    return Centroids(idf, vectors, [f["lang"] for f in found], np.array([f["limit"] for f in found]))


def identify_languages(docs: DataFrame, model: Centroids) -> DataFrame:
    """Predict from the text alone: doc_id, lang_pred, score (cosine, 0 to 1), rejected.

    NULL texts and texts without a letter get ``und``, score 0 and are
    rejected. Other columns are not read; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.nearest(t) for t in batch["text"]]
            out = pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")
