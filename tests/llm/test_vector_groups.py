"""Near-duplicate vectors, whitening and spelling variants against plain versions on small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from textlens.llm import cross_polytope, spelling_variants, whitening

ROWS = "vec_id long, embedding array<double>, label int, kept string"


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    x = np.random.default_rng(0).standard_normal((5, 16))
    turned = cross_polytope.hadamard(x)
    assert np.allclose(np.linalg.norm(turned, axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(cross_polytope.hadamard(turned), x)


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "BUCKET_ROWS", 20)  # Cuts the buckets of the large group into parts.
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 12))
    member = np.concatenate([np.zeros(80, int), rng.integers(0, 30, 150)])
    vectors = centres[member] + rng.normal(0, 0.06, (230, 12))
    vectors[200:] = vectors[:30] * 2  # Equal directions.
    vectors[190:200] = vectors[180]  # Equal vectors.
    labels = rng.integers(0, 2, 230)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    got = cross_polytope.near_duplicate_vectors(spark.createDataFrame(rows, ROWS)).toPandas().set_index("vec_id")

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(230)
    for _ in range(230):
        component = np.where(linked, component, 230).min(axis=1)
    got = got.loc[range(230)]
    assert got["n_links"].tolist() == (linked.sum(axis=1) - 1).tolist()
    assert got["component_id"].tolist() == component.tolist()
    assert got["kept"].tolist() == (component == np.arange(230)).tolist()


def test_unusable_vectors_link_with_nothing(spark):
    same = [1.0, 2.0]
    rows = [(1, same, 1, ""), (2, same, 1, ""), (3, same, None, ""), (4, None, 1, ""), (5, [0.0, 0.0], 1, ""),
            (6, [0.0, 0.0], 1, ""), (7, [float("nan"), 1.0], 1, ""), (8, [None, 1.0], 1, ""), (9, [], 1, ""),
            (10, [1.0, 2.0, 0.0], 1, ""), (None, same, 1, "")]
    got = cross_polytope.near_duplicate_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id in (1, 2)} == {
        1: (1, 1, True), 2: (1, 1, False)}
    assert all((r.n_links, r.component_id) == (0, r.vec_id) and r.kept for r in got if r.vec_id and r.vec_id > 2)
    assert len(got) == len(rows)
    assert cross_polytope.near_duplicate_vectors(spark.createDataFrame([], ROWS)).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("crowded", [3, 2000])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling_variants, "CROWDED", crowded)
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 10))) for _ in range(300)}
    counts = {w: int(n) for w, n in zip(sorted(words), rng.choice([1, 2, 3, 25, 300], len(words)))}
    runs = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr(
        "word", "explode(sequence(1, n)) as copy")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants.spelling_variants(runs).collect()}

    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_roots_follow_long_chains(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    runs = spark.createDataFrame([(w, 3 ** i * 2) for i, w in enumerate(chain)], "word string, n int").selectExpr(
        "word", "explode(sequence(1, n)) as copy")
    got = spelling_variants.spelling_variants(runs, ratio=3).collect()
    assert {r.root for r in got} == {"aaabbbb"}


def test_letter_runs_are_whole_and_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Straße ÉCOLE_abc x1Yz"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.letter_runs(docs, 3).collect()] == ["straße", "École", "abc"]
    assert spelling_variants.spelling_variants(docs.selectExpr("text as word").limit(0)).count() == 0


def test_near_pairs_of_very_long_words():
    long = "ab" * 5000
    words = sorted([long, long + "a", long[:4000] + "x" + long[4001:], "b" + long])
    a, b = spelling_variants.near_pairs(words, np.array([0]))
    assert {frozenset((words[i], words[j])) for i, j in zip(a, b)} == {
        frozenset(p) for p in itertools.combinations(words, 2) if one_edit_apart(*p)}


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((2500, 5)) @ rng.standard_normal((5, 5)) + 1e6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(-1, None, ""), (-2, [1.0, None, 1.0, 1.0, 1.0], ""), (-3, [float("inf")] * 5, ""), (-4, [1.0], ""), (-5, [], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string").repartition(7)
    result, learned = whitening.whiten(df, components=3)
    got = result.toPandas().set_index("vec_id").sort_index()
    assert got.index.tolist() == list(range(2500))
    white = np.stack(got["whitened"])
    assert np.abs(white.T @ white / 2500 - np.eye(3)).max() < 1e-8
    assert learned.identity_error < 1e-8
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(learned.variances, variances[:3])
    assert np.isclose(learned.total_variance, variances.sum())
    assert np.allclose(white, (x - x.mean(axis=0)) @ learned.components / np.sqrt(variances[:3]), atol=1e-6)


def test_whitening_leaves_out_components_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 3.0]) for i in range(10)], schema)
    result, learned = whitening.whiten(line)
    assert learned.variances.shape == (1,) and len(result.first().whitened) == 1
    for rows in ([], [(1, [1.0, 2.0])]):
        result, learned = whitening.whiten(spark.createDataFrame(rows, schema))
        assert result.count() == len(rows) and learned.components.size == 0
