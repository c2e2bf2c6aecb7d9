"""Term statistics against brute-force counts on small made-up corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import corpus as corpus_ops
from textlens.operators import sketches, terms

# Made-up reviews for the test (the small corpus of the worked examples).
TINY = [(0, "Great film br br great cast", 1), (1, "The film was dull", 0), (2, "great  fun", 1),
        (3, "dull dull plot and a dull cast", 0)]
STOP = ["the", "was", "and", "a", "br"]


def kept(spark):
    df = spark.createDataFrame(TINY, "id long, text string, label int")
    return df.select("id", "label", F.explode(tx.tokenize("text")).alias("token")).where(
        ~F.col("token").isin(STOP))


def test_filtered_and_class_counts(spark):
    counts = {r.token: r.n for r in terms.term_counts(kept(spark)).collect()}
    assert counts == {"dull": 4, "great": 3, "cast": 2, "film": 2, "fun": 1, "plot": 1}
    top = terms.top_terms(terms.term_counts(kept(spark), by=("label",)), 2, by=("label",)).collect()
    assert sorted((r.label, r.rank, r.token, r.n) for r in top) == [
        (0, 1, "dull", 4), (0, 2, "cast", 1), (1, 1, "great", 3), (1, 2, "cast", 1)]


def test_frequency_spectrum(spark):
    spec = terms.frequency_spectrum(terms.term_counts(kept(spark)), 5).collect()
    assert [(r.frequency, r.terms) for r in spec] == [(2, 2), (1, 2), (4, 1), (3, 1)]


def test_length_stats_picks_smallest_key(spark):
    df = spark.createDataFrame([(5, "s", 3), (2, "s", 3), (9, "s", 1)], "id long, split string, length int")
    r = terms.length_stats(df).first()
    assert (r.documents, r.max_tokens, r.max_id) == (3, 3, 2)
    assert abs(r.mean_tokens - 7 / 3) < 1e-12


def test_length_histogram_holds_every_row(spark):
    df = spark.createDataFrame([(i,) for i in [0, 1, 1, 5, 10, 10]], "length int")
    rows = terms.length_histogram(df, 5).orderBy("bin").collect()
    assert [r.n for r in rows] == [3, 0, 1, 0, 2]
    same = terms.length_histogram(spark.createDataFrame([(4,), (4,)], "length int"), 5).collect()
    assert [(r.bin, r.n) for r in same] == [(0, 2)]


def test_log_histogram_density_sums_to_one(spark):
    rng = random.Random(3)
    rows = [("all", f"t{i}", rng.randint(1, 200)) for i in range(300)]
    hist = terms.log_frequency_histogram(spark.createDataFrame(rows, "scope string, token string, n long"))
    total = sum(r.density * (r.upper - r.lower) for r in hist.collect())
    assert abs(total - 1.0) < 1e-9
    dens = terms.log_frequency_density(spark.createDataFrame(rows, "scope string, token string, n long"))
    pts = sorted((r.point, r.x, r.density) for r in dens.collect())
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - 1.0) < 0.01


def test_cloud_weights_fold_plurals(spark):
    counts = spark.createDataFrame([("film", 3), ("films", 2), ("class", 4), ("dog's", 2), ("2024", 9),
                                    ("the", 10)], "token string, n long")
    got = {r.word: (r.n, r.weight) for r in terms.cloud_term_weights(counts, ["the"]).collect()}
    assert got == {"film": (5, 1.0), "class": (4, 0.8), "dog": (2, 0.4)}


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(7)
    words = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(6)
    exact = Counter(words)
    total = len(words)
    got = sketches.heavy_hitters(df, k=10, epsilon=0.01).collect()
    assert len(got) == 10
    for r in got:
        assert exact[r.token] <= r.n_est <= exact[r.token] + 0.01 * total
    kth = sorted(exact.values(), reverse=True)[9]
    must = {t for t, n in exact.items() if n > kth + 0.01 * total}
    assert must <= {r.token for r in got}


def test_approx_distinct_within_five_percent(spark):
    rows = [(i % 2, f"tok{i % 7000}") for i in range(30_000)]
    df = spark.createDataFrame(rows, "label int, token string")
    got = {r.scope: r.distinct_terms for r in terms.approx_distinct_terms(df).collect()}
    exact = {"all": 7000, "0": 3500, "1": 3500}
    for scope, n in exact.items():
        assert abs(got[scope] - n) <= 0.05 * n


def test_row_index_with_many_buckets_matches_exact(spark):
    rng = random.Random(1)
    keys = rng.sample(range(10**9), 5000)
    rows = [(k, "train" if k % 3 else "test") for k in keys]
    df = spark.createDataFrame(rows, "seq_id long, split string").repartition(7)
    got = corpus_ops.assign_row_index(df, "seq_id", ["split"], rows_per_bucket=400).collect()
    by_split = {}
    for k, s in sorted(rows):
        by_split.setdefault(s, []).append(k)
    want = {k: i for s, ks in by_split.items() for i, k in enumerate(ks)}
    assert {r.seq_id: r.row_index for r in got} == want


def test_holdouts(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "seq_id long")
    tail = {r.seq_id: r.role for r in corpus_ops.holdout_tail(df, "seq_id", 0.4).collect()}
    assert [tail[i] for i in range(10)] == ["train"] * 6 + ["validation"] * 4
    head = {r.seq_id: r.role for r in corpus_ops.holdout_head(df, "seq_id", 3).collect()}
    assert [head[i] for i in range(10)] == ["validation"] * 3 + ["train"] * 7
    everything = corpus_ops.holdout_head(df, "seq_id", 50).where(F.col("role") == "validation").count()
    assert everything == 10


def test_collocations_brute_force(spark):
    # Made-up word lists: one strong pair repeated, plus filler.
    docs = [["new", "york", "city"]] * 40 + [["big", "apple"], ["new", "idea"], ["york", "minster"]] * 5
    df = spark.createDataFrame([(d,) for d in docs], "words array<string>")
    got = {(r.first, r.second): r.g2 for r in terms.collocations(df, [], 0.0).collect()}
    words = [w for d in docs for w in d]
    uni = Counter(words)
    pairs = Counter((a, b) for d in docs for a, b in zip(d, d[1:]))
    n = len(words)

    def ll(k, m, x):
        return k * math.log(max(x, 1e-10)) + (m - k) * math.log(max(1 - x, 1e-10))

    for (a, b), c12 in pairs.items():
        c1, c2 = uni[a], uni[b]
        p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
        g2 = -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))
        if g2 > 0:
            assert abs(got[(a, b)] - g2) < 1e-6
