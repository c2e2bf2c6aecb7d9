"""Topics must describe unseen reviews better than one word distribution for all of them."""

from __future__ import annotations

import os

import numpy as np
import pytest

from textlens.plans import classify, topics


def test_topics_explain_test_reviews(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = str(tmp_path / "topics")
    found = topics.review_topics(spark, folder, out_dir=out).toPandas()
    shares = found.pivot(index="topic", columns="token", values="share")
    assert len(shares) == 5 and shares.min().min() >= 0
    assert shares.sum(axis=1).to_numpy() == pytest.approx(1)
    assert spark.read.parquet(f"{out}/likeliest").count() == 50
    assert spark.read.parquet(f"{out}/mix").select("split").distinct().count() == 2

    vocab = [r.token for r in classify.fit_vocabulary(spark, folder).orderBy("position").collect()]
    rows = classify.count_vectors(spark, folder).join(
        spark.read.parquet(f"{folder}/reviews.parquet").select("review_id", "split"), "review_id").collect()
    counts = {s: np.zeros((sum(r.split == s for r in rows), len(vocab))) for s in ("train", "test")}
    for split, matrix in counts.items():
        for row, r in zip(matrix, [r for r in rows if r.split == split]):
            row[r.indices] = r.counts
    test, word = counts["test"], shares[vocab].to_numpy()
    mix = np.full((len(test), len(word)), 1 / len(word))
    for _ in range(200):  # Expectation maximisation of each review's mix, the topics held fixed.
        mix *= (test / np.maximum(mix @ word, 1e-300)) @ word.T
        mix /= np.maximum(mix.sum(axis=1, keepdims=True), 1e-300)
    common = counts["train"].sum(axis=0) / counts["train"].sum()
    held = test > 0
    gain = (test[held] * (np.log((mix @ word)[held]) - np.log(np.broadcast_to(common, test.shape)[held]))).sum() / test.sum()
    assert gain > 0.03
