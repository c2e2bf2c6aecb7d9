"""Dictionaries, linear scoring, metrics and the sharded trainer on made-up data."""

from __future__ import annotations

import functools
import tracemalloc
import types

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from textlens.operators import  linear
from textlens.operators import features as fx


def test_vocabulary_ties_and_empty(spark):
    docs = spark.createDataFrame([(["b", "a", "c"],), (["a", "b"],), (["c", "b"],)], "kept array<string>")
    vocab = fx.fit_vocabulary(docs, size=2, min_df=2).orderBy("position").collect()
    assert [(r.token, r.n, r.df) for r in vocab] == [("b", 3, 3), ("a", 2, 2)]
    with pytest.raises(ValueError):
        fx.fit_vocabulary(docs, min_df=5)


def test_linear_scores_brute_force(spark):
    weights = spark.createDataFrame([("good", 1.5), ("bad", -2.0)], "term string, weight double")
    docs = spark.createDataFrame([(1, ["good", "good", "bad"]), (2, []), (3, ["other"])], "id long, kept array<string>")
    got = {r.id: r.probability for r in linear.linear_scores(docs, weights, 0.25, "id").collect()}
    sig = lambda z: 1 / (1 + np.exp(-z))
    assert got[1] == pytest.approx(sig(0.25 + 1.0))
    assert got[2] == pytest.approx(sig(0.25))
    assert got[3] == pytest.approx(sig(0.25))


def test_logistic_regression_learns_separable(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(200):
        y = i % 2
        words = list(rng.choice(["w%d" % j for j in range(30)], 10)) + [("pos" if y else "neg")] * 3
        rows.append((i, " ".join(words), y))
    df = spark.createDataFrame(rows, "review_id long, review string, label int")
    model = fx.fit_count_features(df, [], ["pos", "neg"] + [f"w{j}" for j in range(30)])
    lr = linear.logistic_regression().fit(model.transform(df))
    pred = lr.transform(model.transform(df)).select(F.avg((F.col("prediction") == F.col("label")).cast("double")))
    assert pred.first()[0] == 1.0


def _separable(spark, n=400, length=20, seed=5):
    # Made-up id sequences: 15 ids from a shared pool and 5 from the row's class pool.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        y = i % 2
        ids = list(rng.integers(4, 54, 15)) + list(rng.integers(54 + 10 * y, 64 + 10 * y, 5))
        rng.shuffle(ids)
        rows.append((i, [int(v) for v in ids], y, "train" if i % 4 else "validation"))
    return spark.createDataFrame(rows, "seq_id long, ids array<int>, label int, role string")


def test_sparse_vectors_are_never_made_dense(spark):
    size = 1 << 30
    df = spark.createDataFrame([(1, Vectors.sparse(size, [3, size - 1], [0.0, 2.5])), (2, Vectors.sparse(size, [], []))],
                               ["id", "v"])
    got = {r.id: (r.size, r.indices, r["values"]) for r in fx.sparse_arrays(df, "id", "v", size, "values").collect()}
    assert got == {1: (size, [3, size - 1], [0.0, 2.5]), 2: (size, [], [])}
