"""Whitening against numpy over the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from orderlake.llm import whitening
from orderlake.llm.whitening import fixed_point, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


def made_up_rows():
    """Correlated vectors far from the origin, one of them repeated, a zero vector and unusable ones."""
    rng = np.random.default_rng(8)
    mix = rng.standard_normal((12, 12)) * np.geomspace(3, 0.05, 12)
    rows = [(i, [float(np.float32(x)) for x in mix @ rng.standard_normal(12) + 40], "x") for i in range(700)]
    rows += [rows[0], (None, [1.0] * 12, "x"), (900, [0.0] * 12, "x")]
    bad = [(901, None, "x"), (902, [None] + [1.0] * 11, "x"), (903, [float("nan")] * 12, "x"), (904, [float("-inf")] * 12, "x"), (905, [], "x")]
    return rows, bad


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_whitening_equals_numpy(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rows, bad = made_up_rows()
    fixed = fixed_point(spark.createDataFrame(rows + bad, SCHEMA), 1024, 100_000)
    found = whiten_vectors(fixed, 5).collect()

    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:5]
    expected = centred @ directions[:, order] / np.sqrt(variances[order])
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]

    key = lambda r: (str(r[0]), int(r[1]))
    mine = sorted(((r.vec_id, r.deviation, r.whitened) for r in found), key=key)
    theirs = sorted(zip([r[0] for r in rows], exact, expected.tolist()), key=key)
    assert [(i, int(d)) for i, d, _ in mine] == [(i, d) for i, d, _ in theirs]
    a, b = np.array([w for *_, w in mine]), np.array([w for *_, w in theirs])
    assert np.abs(a * np.sign((a * b).sum(0)) - b).max() < 1e-7
    assert {r.n for r in found} == {n} and len({tuple(r.explained) for r in found}) == 1
    assert found[0].explained == pytest.approx(variances[order] / variances.sum(), rel=1e-9)
    assert 0 <= found[0].identity_error < 1e-9


def test_large_deviations_are_exact(spark):
    """Squares beyond 64 bits do not overflow."""
    df = spark.createDataFrame([(1, [3_000_000_000, 0]), (2, [-3_000_000_000, 1])], "vec_id long, vector array<long>")
    assert {int(r.deviation) for r in whiten_vectors(df).collect()} == {6_000_000_000**2 + 1}


def test_without_variance(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, vector array<long>")
    found = whiten_vectors(df).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in found] == [(2, 0, [], [], 0.0)] * 2
    none = whiten_vectors(df.where("false"))
    assert none.count() == 0 and none.columns == whiten_vectors(df).columns
