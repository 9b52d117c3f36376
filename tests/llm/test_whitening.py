"""Whitening against the eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from impressionist.llm import whitening

KIND = "vec_id long, embedding array<float>, x string"


def bidiagonal_cases():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.standard_normal((24, 24)))[0]
    yield "random", rng.standard_normal((200, 24))
    yield "graded", rng.standard_normal((200, 24)) * np.logspace(0, -5, 24)
    yield "equal values", turn @ np.diag([5.0] * 8 + [1.0] * 16) @ turn.T
    yield "dependent columns", rng.standard_normal((200, 5)) @ rng.standard_normal((5, 24))
    yield "diagonal with zeros", np.diag([3.0, 3, 0, 2, 0])
    yield "one column", np.full((3, 1), 2.0)


@pytest.mark.parametrize("name, a", list(bidiagonal_cases()))
def test_singular_values_and_directions(name, a):
    r = np.linalg.qr(a, mode="r")
    diagonal, above, right = whitening.bidiagonal(r)
    values = whitening.squared_singular_values(diagonal, above)
    want = np.linalg.svd(a, compute_uv=False) ** 2
    assert values == pytest.approx(want, rel=1e-11, abs=1e-13 * want[0])
    kept = values[values > whitening.LEAST_VARIANCE * values[0]]
    v = right @ whitening.directions(diagonal, above, kept)
    assert np.abs(v.T @ v - np.eye(len(kept))).max() < 1e-10
    assert np.abs(a.T @ (a @ v) - v * kept).max() < 1e-12 * values[0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    data += [data[0]] * 150
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, 2.0], [float("inf")] + [0.0] * 5, [1e30] * 6]
    rows = [(i, v, "") for i, v in enumerate(data + odd)] + [(3, data[3], "")]
    table = spark.createDataFrame(rows, KIND).repartition(20)
    found = whitening.whiten(whitening.fixed_point(table, 64, 1_000_000), 4).collect()
    kept = [(i, v) for i, v, _ in rows if i < len(data)]
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v in kept], object)
    n, sums = len(x), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = centred @ vectors / np.sqrt(values)
    assert len(found) == 4 * n
    want = {(i, k + 1): (((n * x[row] - sums) ** 2).sum(), abs(white[row, k])) for row, (i, _) in enumerate(kept) for k in range(4)}
    signs = {}
    for r in found:
        assert (r.n, r.deviation) == (n, want[r.vec_id, r.component][0])
        assert abs(r.whitened) == pytest.approx(want[r.vec_id, r.component][1], abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum()) and r.identity_error < 1e-10
        row = next(k for k, (i, _) in enumerate(kept) if i == r.vec_id)
        if abs(r.whitened) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened) == np.sign(white[row, r.component - 1]))
    assert all(len(s) == 1 for s in signs.values())


def test_few_or_equal_vectors(spark):
    make = lambda rows: whitening.whiten(whitening.fixed_point(spark.createDataFrame(rows, KIND), 64))
    assert make([]).count() == make([(1, None, "")]).count() == make([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]).count() == 0
    two = make([(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")]).collect()
    assert sorted((r.component, round(abs(r.whitened), 9), r.explained) for r in two) == [(1, 1.0, 1.0)] * 2


def test_deviations_beyond_a_long_are_null(spark):
    huge = whitening.Whitening(10**6, [10**13, 0], np.ones(1), 1.0, np.ones((2, 1)))
    centred, deviation = huge.centred(np.array([[10**7 + 3, 1], [10**7 + 10**6, 0]]))
    assert deviation.tolist() == [10**13, -1] and centred.tolist() == [[3.0, 1.0], [1e6, 0.0]]
