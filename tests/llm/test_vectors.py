"""Neighbour search and vector groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from orderlake.llm import nearest, vector_dedup
from orderlake.llm.nearest import nearest_neighbours
from orderlake.llm.vector_dedup import group_vectors

SCHEMA = "vec_id long, embedding array<float>, core string"


def made_up_vectors():
    """Random vectors, three clusters of near copies (one larger than a neighbour list), exact copies and odd rows."""
    rng = np.random.default_rng(2)
    rows = list(rng.standard_normal((1500, 32)))
    for size, spread in ((3, 0.02), (40, 0.03), (60, 0.045)):
        centre = rng.standard_normal(32)
        rows += [centre + spread * np.linalg.norm(centre) * rng.standard_normal(32) for _ in range(size)]
    rows += [rows[0], rows[0] * 3, rows[1]]
    vectors = [(i, [float(np.float32(x)) for x in row], "x") for i, row in enumerate(rows)]
    n = len(vectors)
    odd = [(n, None, "x"), (n + 1, [0.0] * 32, "x"), (n + 2, [None] + [1.0] * 31, "x"), (n + 3, [float("nan")] + [1.0] * 31, "x"), (n + 4, [float("inf")] + [1.0] * 31, "x")]
    return vectors, odd


@pytest.fixture(scope="module")
def cosines():
    vectors, _ = made_up_vectors()
    x = np.array([v for _, v, _ in vectors])
    x /= np.linalg.norm(x, axis=1)[:, None]
    return x @ x.T


def test_groups_match_all_pairs(spark, cosines):
    vectors, odd = made_up_vectors()
    found = {r.vec_id: r for r in group_vectors(spark.createDataFrame(vectors + odd, SCHEMA)).collect()}
    linked = cosines >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1))
    assert [found[i].component_id for i in range(len(vectors))] == label.tolist()
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)


def at_cosine(rng, vector, cosine):
    """A random unit vector at the given cosine to a unit vector."""
    aside = rng.standard_normal(len(vector))
    aside -= (aside @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


def as_table(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in row], "x") for i, row in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("block", [2048, 16])
def test_groups_of_copies_that_are_linked(spark, monkeypatch, block):
    """Two groups of 20 copies at cosine 0.96 are one component, in one block or several."""
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(4)
    u = at_cosine(rng, np.eye(32)[0], 0.0)
    v = at_cosine(rng, u, 0.96)
    found = group_vectors(as_table(spark, [u] * 20 + [v] * 20 + list(rng.standard_normal((60, 32))))).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 39, 0) if i < 40 else (i, 0, i) for i in range(100)]


def test_few_links_among_many_vectors(spark):
    """Lone pairs just above the least cosine are found where a sample of the table would show none."""
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((16_000, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    pairs = [(i, len(rows) + i) for i in range(60)]
    found = group_vectors(as_table(spark, [*rows, *(at_cosine(rng, rows[i], 0.951) for i, _ in pairs)]))
    linked = found.where("n_links > 0").select("component_id", "vec_id").where("component_id <> vec_id").collect()
    assert sorted(map(tuple, linked)) == pairs


@pytest.mark.parametrize("mean", [0.0, 0.8])
def test_groups_in_a_crowded_space_match_all_pairs(spark, monkeypatch, mean):
    """Clusters, copies and lone pairs, in many small sections; with a mean cosine of 0.8 all vectors lie on one side."""
    monkeypatch.setattr(vector_dedup, "SECTION", 256)
    monkeypatch.setattr(vector_dedup, "BLOCK", 512)
    rng = np.random.default_rng(12)
    centre = np.eye(48)[0]
    loose = [at_cosine(rng, centre, mean**0.5) for _ in range(5000)]
    rows = loose + [at_cosine(rng, v, 0.951) for v in loose[:60]]
    for size, cosine in ((40, 0.99), (300, 0.98), (700, 0.985)):
        rows += [at_cosine(rng, loose[size], cosine) for _ in range(size)]
    rows += [loose[100]] * 30 + [at_cosine(rng, loose[100], 0.96)] * 30
    x = np.array(rows, np.float32)[rng.permutation(len(rows))]
    found = sorted(group_vectors(as_table(spark, x)).collect())

    unit = x.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label, before = np.arange(len(x)), None
    while not np.array_equal(label, before):
        before = label
        label = np.array([label[row].min() for row in linked])
    assert [r.n_links for r in found] == (linked.sum(1) - 1).tolist()
    assert [r.component_id for r in found] == label.tolist()


def test_nearest_recall_and_order(spark, cosines):
    vectors, odd = made_up_vectors()
    df = spark.createDataFrame(vectors + odd, SCHEMA)
    found = {}
    for r in nearest_neighbours(df, df.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, len(vectors), 10))
    hits = 0
    for q, rows in found.items():
        assert len(rows) == 5 and q not in dict(rows)
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert all(abs(score - cosines[q, v]) < 1e-12 for v, score in rows)
        others = [(-c, i) for i, c in enumerate(cosines[q].round(12)) if i != q]
        hits += len({i for _, i in sorted(others)[:5]} & {v for v, _ in rows})
    assert hits >= 0.9 * 5 * len(found)


@pytest.mark.parametrize("length, blocks", [(64, 1), (256, 1), (64, 6)])
def test_nearest_recall_in_random_space(spark, monkeypatch, length, blocks):
    """Random vectors have no near ones, which is the hardest case for a hash."""
    monkeypatch.setattr(nearest, "INDEX_BLOCK", 6000 // blocks)
    x = np.random.default_rng(3).standard_normal((6000, length)).astype(np.float32)
    df = as_table(spark, x)
    found = nearest_neighbours(df, df.where("vec_id % 60 = 0")).select("query_id", "vec_id").collect()
    unit = x.astype(np.float64) / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, len(x), 60):
        near = unit @ unit[q]
        near[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 5 * 100


def test_fewer_vectors_are_verified_where_neighbours_are_near():
    rng = np.random.default_rng(4)
    loose = rng.standard_normal((4000, 64))
    near = np.repeat(loose[:400], 10, 0) + 0.3 * rng.standard_normal((4000, 64))
    share = lambda x, k: nearest.share_to_verify(x, x[::80], k)[0]
    assert share(near, 5) <= 0.02 < share(loose, 5)
    assert share(loose, 2) <= share(loose, 5)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x"), (3, [0.0, 1.0], "x")], SCHEMA)
    assert [(r.rank, r.vec_id, r.score) for r in nearest_neighbours(df, df.where("vec_id = 3")).orderBy("rank").collect()] == [(1, 1, 0.0), (2, 2, 0.0)]
    assert sorted(tuple(r) for r in group_vectors(df).collect()) == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True)]
    none = df.where("vec_id > 9")
    assert nearest_neighbours(none, df).count() == nearest_neighbours(df, none).count() == group_vectors(none).count() == 0
