"""Serving skew, suspect labels, penalties and calibrated scores against plain Python and their own laws."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from textlens.plans import validation


def expected_skew(folder: str) -> tuple[dict, dict]:
    trained = Counter()
    lines = pd.read_parquet(f"{folder}/train_lines.parquet")
    for value in lines[lines["split"] == "train"]["value"]:
        pieces = re.findall(r"[^ \t]+", re.sub("\r$", "", value))
        if pieces and pieces[0] in ("__label__0", "__label__1"):
            trained.update(pieces[1:])
    live, senders = defaultdict(Counter), defaultdict(set)
    requests = pd.read_parquet(f"{folder}/score_requests.parquet").drop_duplicates("request_id")
    for r in requests[requests["content_type"] == "application/json"].itertuples():
        try:
            texts = json.loads(r.body)["instances"]
        except ValueError:
            continue
        tokens = [t for text in texts if isinstance(text, str) for t in text.split(" ") if t]
        if tokens:
            live[r.received_at.date()].update(tokens)
            senders[r.received_at.date()].add(r.request_id)
    days, added = {}, {}
    for day, counts in live.items():
        parts = {}
        for token in counts.keys() | trained.keys():
            p, q = counts[token] / counts.total(), trained[token] / trained.total()
            parts[token] = sum(x * np.log2(2 * x / (p + q)) for x in (p, q) if x) / 2
        unseen = sum(n for t, n in counts.items() if t not in trained)
        days[day] = (len(senders[day]), counts.total(), unseen, pytest.approx(sum(parts.values())))
        added[day] = sorted(parts.values(), reverse=True)[:25]
    return days, added


def test_calibrated_scores_rise_and_fit(spark, data_dir, tmp_path):
    rows = validation.calibrate_scores(spark, data_dir, str(tmp_path / "c")).toPandas().sort_values("probability")
    assert rows["calibrated"].is_monotonic_increasing
    fitted = rows[(rows["split"] == "train") & rows["label"].notna()]
    assert fitted["calibrated"].mean() == pytest.approx(fitted["label"].mean())
    # Pool adjacent scores until their means rise.
    blocks = []
    for _, same in fitted.groupby(fitted["probability"].round(9)):
        blocks.append([same["label"].sum(), len(same)])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += n
    assert fitted["calibrated"].to_numpy() == pytest.approx(np.concatenate([[t / n] * n for t, n in blocks]))


def test_suspect_labels_follow_the_other_folds(spark, data_dir):
    rows = validation.suspect_labels(spark, data_dir).toPandas()
    assert len(rows) == spark.read.parquet(f"{data_dir}/reviews.parquet").count()
    labelled = rows[rows["label"].notna()]
    assert (labelled["prediction"] == labelled["label"]).mean() > 0.7
    one = labelled[labelled["label"] == 1]["probability"].mean()
    negative = labelled[labelled["label"] == 0]
    assert (negative["suspect"] == (negative["probability"] >= one)).all()
    assert rows[rows["label"].isna()]["suspect"].isna().all() and rows["probability"].notna().all()


def test_penalties_are_chosen_by_loss(spark, data_dir, tmp_path):
    out = str(tmp_path / "tuned")
    rows = validation.tune_penalty(spark, data_dir, penalties=(0.01, 0.1), out_dir=out).toPandas()
    assert len(rows) == 4 and rows["chosen"].sum() == 1
    assert rows[rows["chosen"]]["log_loss"].iloc[0] == rows["log_loss"].min()
    assert (rows[rows["l1_share"] == 0]["zero_weights"] < rows[rows["l1_share"] > 0]["zero_weights"].min()).all()
    assert spark.read.parquet(f"{out}/accuracy").select(F.col("split")).first()[0] == "test"
