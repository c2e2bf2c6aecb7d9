"""Streaming jobs equal their batch counterparts under any batching and a restart."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import linear
from textlens.sources.tables import read_table
from textlens.streaming import hourly
from textlens.streaming import scoring as stream_scoring
from textlens.streaming import term_counts


def _write_part(spark, data_dir, folder, part, parts):
    """Drop one slice of the reviews into ``folder`` as a single Parquet file."""
    df = read_table(spark, data_dir, "reviews").where(F.pmod(F.col("review_id"), F.lit(parts)) == part)
    df.toPandas().to_parquet(os.path.join(folder, f"part{part}.parquet"), index=False)


def _split_files(spark, data_dir, parts):
    src = tempfile.mkdtemp(prefix="textlens-stream-src-")
    for b in range(parts):
        _write_part(spark, data_dir, src, b, parts)
    return src


def test_review_stream_with_restart_equals_batch(spark, data_dir):
    out = tempfile.mkdtemp(prefix="textlens-stream-out-")
    weights, b = linear.model_weights(read_table(spark, data_dir, "term_weights"), "review-counts-lr")
    words = [r.word for r in read_table(spark, data_dir, "stop_words").where("list_name = 'default'").collect()]
    inbox = tempfile.mkdtemp(prefix="textlens-inbox-")
    _write_part(spark, data_dir, inbox, 0, 3)
    first = stream_scoring.score_review_stream(spark, inbox, words, weights, b, out).count()
    _write_part(spark, data_dir, inbox, 1, 3)
    _write_part(spark, data_dir, inbox, 2, 3)
    # The restarted job resumes from its checkpoint and takes only the new files.
    got = stream_scoring.score_review_stream(spark, inbox, words, weights, b, out)
    assert 0 < first < got.count()
    docs = read_table(spark, data_dir, "reviews").select(
        "review_id", "split", tx.valid_label("label").alias("label"),
        tx.remove_stop_words(tx.tokenize("review"), words).alias("kept"))
    want = linear.linear_scores(docs, weights, b, "review_id", keep=("split", "label")).select(got.columns)
    assert got.count() == want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_term_count_stream_equals_batch(spark, data_dir):
    src = _split_files(spark, data_dir, 4)
    out = tempfile.mkdtemp(prefix="textlens-stream-out-")
    words = [r.word for r in read_table(spark, data_dir, "stop_words").where("list_name = 'default'").collect()]
    got = term_counts.stream_term_counts(spark, src, words, out, files_per_batch=1)
    toks = read_table(spark, data_dir, "reviews").select(F.explode(tx.tokenize("review")).alias("token"))
    want = toks.where(~F.lower("token").isin(words)).groupBy("token").count().withColumnRenamed("count", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_request_stream_drops_copies_across_batches(spark, data_dir):
    reqs = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"]).toPandas()
    reqs["received_at"] = pd.to_datetime(reqs["received_at"]).dt.tz_localize("UTC")
    opts = {"index": False, "coerce_timestamps": "us", "allow_truncated_timestamps": True}
    inbox = tempfile.mkdtemp(prefix="textlens-requests-")
    out = tempfile.mkdtemp(prefix="textlens-requests-out-")
    half = len(reqs) // 2
    reqs.iloc[:half].to_parquet(os.path.join(inbox, "a.parquet"), **opts)
    weights = read_table(spark, data_dir, "term_weights")
    first = stream_scoring.score_request_stream(spark, inbox, weights, out).count()
    # The second file repeats three requests of the first one, as at-least-once delivery does.
    pd.concat([reqs.iloc[half:], reqs.iloc[:3]]).to_parquet(os.path.join(inbox, "b.parquet"), **opts)
    got = stream_scoring.score_request_stream(spark, inbox, weights, out)
    keys = [(r.request_id, r.position) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert first < len(keys)
    ids = {r.request_id for r in got.select("request_id").distinct().collect()}
    assert ids <= set(reqs["request_id"])


def test_hourly_figures_do_not_depend_on_batching(spark, data_dir):
    """Late requests, copies in far batches and a restart give the figures of the whole log."""
    reqs = read_table(spark, data_dir, "score_requests").toPandas()
    reqs["received_at"] = pd.to_datetime(reqs["received_at"]).dt.tz_localize("UTC")
    # Made up: the first file comes last in time, and the last one repeats requests of the first.
    parts = [reqs.iloc[30:], reqs.iloc[:15], pd.concat([reqs.iloc[15:30], reqs.iloc[30:45]])]
    inbox, out = (tempfile.mkdtemp(prefix="textlens-hourly-") for _ in range(2))
    weights = read_table(spark, data_dir, "term_weights")
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(inbox, f"{i}.parquet"), index=False, coerce_timestamps="us",
                        allow_truncated_timestamps=True)
        if i != 1:  # The restarted job finds two new files.
            got = hourly.stream_hourly_scoring(spark, inbox, weights, out, files_per_batch=1)
    got = {(r.endpoint, r.hour_start): r[2:] for r in got.collect()}

    scored = stream_scoring.score_request_stream_job(spark, data_dir).toPandas()
    distinct = reqs.drop_duplicates("request_id")
    assert sum(v[0] for v in got.values()) == len(distinct)
    want = {}
    for key, rows in distinct.groupby(["endpoint", distinct["received_at"].dt.floor("h").dt.tz_localize(None)]):
        found = scored[scored["request_id"].isin(rows["request_id"])]
        mean = found["probability"].mean() if len(found) else None
        want[key] = (len(rows), found["request_id"].nunique(), len(found), found["label"].sum(), mean)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][:4] == values[:4]
        assert got[key][4] == (None if values[4] is None else pytest.approx(values[4]))
