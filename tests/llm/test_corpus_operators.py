"""Near duplicates, source mixing, vector searches and the pipeline on small rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textlens.llm import collision_search, hamming_search, mixing, ngram_join
from textlens.llm.components import connected_components
from textlens.llm.tables import read


def brute_components(rows, words, percent):
    """Set sizes and components by comparing every pair; rows are (doc_id, text)."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and \
                    100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    smallest = {}
    for r, (doc_id, _) in zip(root, rows):
        smallest[r] = min(smallest.get(r, doc_id), doc_id)
    return sorted((d, len(s), smallest[r]) for (d, _), s, r in zip(rows, sets, root))


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"w{x}" for x in rng.integers(0, 400, n)] for n in (5, 12, 40, 41, 200, 900)]
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c", "a b c d"]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 20):
            changed = list(words)
            for at in rng.integers(0, len(words), edits):
                changed[at] = f"x{rng.integers(0, 9)}"
            texts.append(" ".join(changed))
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    for words, percent in ((3, 90), (5, 80)):
        found = sorted(map(tuple, ngram_join.near_duplicates(docs, words, percent).collect()))
        assert found == brute_components(rows, words, percent)


def test_row_blocks_lose_no_link(spark, monkeypatch):
    # Blocks of a few texts only, so that links run between blocks.
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 300)
    rng = np.random.default_rng(6)
    words = [f"w{x}" for x in rng.integers(0, 400, 100)]
    rows = []
    for i in range(60):
        changed = list(words)
        for at in rng.integers(0, 100, i % 6):
            changed[at] = f"x{i}"
        rows.append((i, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.near_duplicates(docs, 3, 90).collect())) == brute_components(rows, 3, 90)


def test_short_linked_sets_agree_in_a_column_group():
    rng = np.random.default_rng(3)
    for size in [5, 6, 9, 10, 11, 20, 45] * 100:
        whole = np.sort(rng.integers(0, 2**63, size).astype(np.uint64))
        part = np.delete(whole, rng.choice(size, size // 5, replace=False))
        hashes = [ngram_join.column_group_hashes(s, percent=80) for s in (whole, part)]
        assert len(np.intersect1d(*hashes))


def test_a_group_over_many_partitions_stays_whole(spark):
    sets = spark.range(5000).selectExpr("id as set_id", "array(7L, 100 + id) as groups").repartition(8)
    found = ngram_join._candidates(sets)
    assert found.count() == 5000 and found.select("component").distinct().count() == 1


def test_texts_that_share_a_passage_are_no_candidates(spark):
    rng = np.random.default_rng(8)
    passage = " ".join(f"p{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{passage} {' '.join(f'w{x}' for x in rng.integers(0, 10**6, 40))}")
                                  for i in range(400)], "doc_id long, text string")
    sets = ngram_join._ngram_sets(docs, 5, 80).persist()
    assert ngram_join._candidates(sets).count() > 100
    # Only groups at the border of two partitions are taken as they are.
    assert ngram_join._candidates(sets, 80).count() < 100


def test_sketches_admit_every_link():
    rng = np.random.default_rng(9)
    for size in [1, 2, 9, 45, 250, 270, 1030, 5000] * 20:
        whole = rng.integers(0, 2**63, size).astype(np.uint64)
        changed = np.concatenate([whole[size // 9:], rng.integers(0, 2**63, size // 9).astype(np.uint64)])
        sets = [whole, changed, whole[:size - size // 5], rng.integers(0, 2**63, size).astype(np.uint64)]
        links = ngram_join.near_links([ngram_join.parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
        assert {0, 1, 2} <= {place for link in links for place in link} or size == 1
        assert size < 45 or len(links) == 2


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 150)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_mix_reaches_targets_and_repeats(spark, data_dir):
    docs = read(spark, data_dir, "documents").withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs, weights=[1, 2, 3])
    rows = (mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("source_size"),
                                        F.first("target").alias("target"), F.max("copies").alias("copies"),
                                        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect())
    assert all(r.size == r.source_size and r.copies <= 3 and abs(r.taken / r.target - 1) < 0.05 for r in rows)
    assert np.isclose(sum(r.target for r in rows), sum(r.size for r in rows))
    assert mixing.repeated(mixed, ["doc_id"]).count() == mixed.agg(F.sum("copies")).first()[0]
    again = mixing.mix_sources(docs.repartition(5), weights=[1, 2, 3])
    assert again.select("doc_id", "copies").exceptAll(mixed.select("doc_id", "copies")).isEmpty()


def test_mix_caps_small_sources_and_takes_odd_rows(spark):
    rows = [(i, "w " * 100, "big") for i in range(30)] + [(50, "one two", "c"), (51, None, "d"), (None, "x y", None)]
    found = {r.source: r for r in mixing.mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=[1, 2, 3]).collect()}
    assert (found["c"].target, found[None].target, found["d"].target) == (6.0, 6.0, 0.0)
    assert np.isclose(found["big"].target, 3004 - 12)
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty, weights=[1]).isEmpty()


def vectors(spark, data, extra=()):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + list(extra)
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


ODD_VECTORS = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [None] + [1.0] * 15), (9005, [float("nan")] * 16),
               (9006, [float("inf")] * 16), (None, [1.0] * 16)]


def test_nearest_by_inner_product_recall(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    data[700:900] = data[40]  # one very common vector
    found = collision_search.nearest_by_inner_product(vectors(spark, data, ODD_VECTORS), F.col("vec_id") % 20 == 0, 20)
    hits, rows = 0, found.orderBy("query_id", "rank").collect()
    exact = data.astype(float)
    for q in range(0, 1500, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        own = [r for r in rows if r.query_id == q]
        assert [r["rank"] for r in own] == list(range(1, 21)) and all(np.isclose(r.score, scores[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 20 * 75 and len(rows) == 20 * 75


def test_nearest_codes_are_exact(spark):
    data = np.random.default_rng(2).standard_normal((700, 24)).astype(np.float32)
    data[300:400] = data[100]
    found = hamming_search.nearest_codes(vectors(spark, data), F.col("vec_id") % 100 == 0, 5)
    signs, expected = data > 0, []
    for q in range(0, 700, 100):
        distance = (signs != signs[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(700), distance)) if i != q][:5]
        expected += [(q, n + 1, i, distance[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_fewer_vectors_than_asked_for(spark):
    few = vectors(spark, np.eye(16)[:3], ODD_VECTORS)
    every = F.lit(True)
    assert collision_search.nearest_by_inner_product(few, every, 20).count() == 6
    assert hamming_search.nearest_codes(few, every, 20).count() == 6
    assert hamming_search.nearest_codes(few.limit(0), every).isEmpty()


def test_pipeline_stages(spark, odd_dir):
    docs = read(spark, odd_dir, "documents").withColumn("size", F.lit(1))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = docs.withColumn("score", F.lit("clash"))
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert corpus_pipeline.STAGES[4][1](spark, docs, odd_dir).filter("length > 4096").isEmpty()


@pytest.mark.parametrize("same_side", [True, False])
def test_links_span_the_components_of_all_pairs(same_side):
    rng = np.random.default_rng(4)
    for _ in range(20):
        bases = [rng.choice(400, 30, replace=False) for _ in range(rng.integers(1, 6))]
        sets = []
        for _ in range(40):
            one = bases[rng.integers(len(bases))].copy()
            changed = rng.integers(0, 6)
            one[:changed] = rng.integers(0, 400, changed)
            sets.append(np.unique(one).astype(np.uint64))
        rows, columns = (np.arange(40),) * 2 if same_side else (np.arange(20), np.arange(20, 40))
        linked = [(i, j) for i in rows for j in columns if i != j and
                  100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
        got = ngram_join.spanning_links(sets, rows, columns, 80)
        assert set(got) <= set(linked) | {(j, i) for i, j in linked}
        assert components(got) == components(linked)


def components(links):
    groups = list(range(40))
    for i, j in links:
        low, high = sorted((groups[i], groups[j]))
        groups = [low if g == high else g for g in groups]
    return groups


def test_search_compares_few_vectors_and_finds_nearly_all(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, queries = np.arange(4000), np.arange(0, 4000, 100)
    compared = np.zeros(len(queries), int)
    found = collision_search.search_block(queries, vectors[queries], ids, vectors, 20, 7, compared)
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    true = {(q, v) for q, row in zip(queries, np.argsort(-scores)[:, :20]) for v in row}
    assert len({(q, v) for q, v, _ in found} & true) >= 0.9 * len(true)
    assert compared.mean() < 0.5 * len(ids)
