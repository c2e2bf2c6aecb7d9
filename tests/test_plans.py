"""Whole jobs on small made-up tables, and their behaviour at awkward inputs."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

import oracle
from textlens.functions import text as tx
from textlens.operators import corpus as corpus_ops
from textlens.operators import features as fx
from textlens.plans import embedding, profile


def save_tables(folder, **tables):
    for name, frame in tables.items():
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_stop_words_keep_collocations_apart(spark, tmp_path):
    # Made-up reviews: "new ... york" only ever meet across a stop word, "ice cream" are neighbours.
    texts = ["new the york", "ice cream"] * 30 + ["new york" for _ in range(1)] + [f"filler{i}" for i in range(40)]
    reviews = pd.DataFrame({"review_id": range(len(texts)), "movie_id": 1, "split": "train", "review": texts,
                            "label": "1"})
    stops = pd.DataFrame({"word": ["the"], "list_name": ["default"]})
    found = profile.collocations(spark, save_tables(tmp_path, reviews=reviews, stop_words=stops), threshold=-1e9)
    assert {(r["first"], r["second"]): r.pair_count for r in found.collect()} == {("ice", "cream"): 30,
                                                                                 ("new", "york"): 1}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_new_profiles_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    oracle.assert_same(profile.review_length_by_movie(spark, data), data, profile.REVIEW_LENGTH_BY_MOVIE_SQL)
    oracle.assert_same(profile.labelled_documents(spark, data), data, profile.LABELLED_DOCUMENTS_SQL)


def test_attach_labels_drops_unmatched_keys_only(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "a"), (4, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (9, 1)], "doc_id long, quality int")
    got = sorted(map(tuple, corpus_ops.attach_labels(docs, labels, "doc_id", "quality").collect()))
    assert got == [(1, "a", 0), (2, None, 1), (3, "a", None)]


def test_two_clitics_in_a_row(spark):
    row = spark.createDataFrame([("You shouldn't've gone",)], "t string").select(tx.word_tokenize("t").alias("w")).first()
    assert row.w == ["you", "should", "n't", "'ve", "gone"]


def test_side_table_holds_the_idf_that_is_applied(spark):
    train = spark.createDataFrame([("apple pear",), ("apple",), ("plum",)], "review string")
    _, side = fx.fit_normalized_tfidf(train, [])
    assert {r.token: r.idf for r in side.collect()}["apple"] == pytest.approx(math.log(4 / 3) + 1)


def test_holdout_must_leave_training_rows(spark, data_dir):
    with pytest.raises(ValueError, match="no row to train on"):
        embedding.padded_inputs(spark, data_dir, "head250", head_holdout=10_000)
