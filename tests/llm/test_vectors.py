"""Whitening and vector codes against plain versions. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetmart.llm import eigen, jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row string, x double, near int"


def rows_with_odd_ones(count=300, length=24, seed=5):
    """Vectors around a few centres, with copies, ties, incomplete vectors and missing labels."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, length))
    rows = [(i * 7 % count, (centres[i % 7] + rng.normal(size=length) * 0.3).astype(np.float32).tolist(), i % 4 or None) for i in range(count)]
    same = rows[5][1]
    rows += [(1000 + i, same, 2) for i in range(count // 2)] + [rows[3], rows[3]]
    bad = [None, [], [None] * length, same[:-1] + [math.nan], same[:-1] + [math.inf], same[:-1] + [-math.inf], same[:5]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(bad)]
    random.Random(seed).shuffle(rows)
    return [(*r, "own", 1.0, 3) for r in rows]


def whole(rows, length=24):
    return [r for r in rows if r[1] and len(r[1]) == length and all(c is not None and math.isfinite(c) for c in r[1])]


@pytest.fixture()
def folder(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
        return scratch
    return write


def test_whitening_matches_a_direct_solution(spark, folder):
    rows = rows_with_odd_ones()
    got = jobs.whitened_vectors(spark, folder(rows)).collect()
    grid = [(r[0], tuple(math.floor(64 * c) + 1_000_000 for c in r[1])) for r in whole(rows)]
    points = sorted({x for _, x in grid})
    n, sums = len(points), [sum(c) for c in zip(*points)]
    centred = np.array([[c - s / n for c, s in zip(p, sums)] for p in points])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 16 * len(grid)
    found = defaultdict(list)
    for r in got:
        found[r.vec_id, r.component].append(r)
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    for component in range(1, 17):
        signs = set()
        for key, x in grid:
            r = found[key, component][0]
            assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
            expected = (np.array(x) - np.array(sums) / n) @ vectors[:, component - 1] / math.sqrt(values[component - 1])
            assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-6)
            if abs(expected) > 1e-3:
                signs.add(r.whitened * expected > 0)
        assert len(signs) == 1


def test_whitening_of_few_or_equal_vectors(spark, folder):
    df = spark.createDataFrame([(i, [1.0, 2.0, float(i // 5)]) for i in range(10)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(df)
    assert model.n == 2 and len(model.variances) == 1 and model.identity_error < 1e-9
    assert sorted({round(r.whitened[0], 6) for r in whitening.whiten(df, model).collect()}) == [-1.0, 1.0]
    flat = whitening.fit_whitening(df.where("vec_id < 5"))
    assert flat.n == 1 and not len(flat.variances)
    assert [r.whitened for r in whitening.whiten(df.limit(3), flat).collect()] == [[]] * 3
    assert jobs.whitened_vectors(spark, folder([])).collect() == []


def test_deviations_stay_exact_beyond_64_bits(spark):
    model = whitening.Whitening(64, 1_000_000, 10**12 + 7, [10**18 + 5 * 10**12], np.ones(1), 1.0, np.ones((1, 1)), 0.0)
    df = spark.createDataFrame([(1, [3.0])], "vec_id long, embedding array<double>")
    assert int(whitening.whiten(df, model).first().deviation) == (model.n * 1_000_192 - model.sums[0]) ** 2


def test_eigenvectors_of_hard_matrices():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    spectra = [np.ones(40), np.r_[np.full(20, 3.0), np.full(20, 1.0)], np.r_[1e6, np.geomspace(1, 1e-9, 39)], np.linspace(1, 1 + 1e-12, 40), np.zeros(40)]
    matrices = [q @ np.diag(s) @ q.T for s in spectra] + [np.diag(np.arange(40.0)), np.array([[2.0]]), np.array([[1.0, 1.0], [1.0, 1.0]])]
    for a in matrices:
        a = (a + a.T) / 2
        values, vectors = eigen.leading(a, 16)
        norm = max(abs(a).sum(axis=1).max(), 1e-300)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:16], rtol=0, atol=1e-13 * norm)
        assert abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
        assert abs(a @ vectors - vectors * values).max() <= 1e-12 * norm


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codebooks and codes by comparing every part with every entry in every round, in whole numbers."""
    grid = [(r[0], r[2], tuple(math.floor(4096 * c) for c in r[1])) for r in whole(rows)]
    size = len(grid[0][2]) // parts
    cut = lambda x: [x[p * size:(p + 1) * size] for p in range(parts)]
    order = sorted((r[0] is None, r[0] or 0, r[2]) for r in grid)[:entries]
    books = [[list(cut(x)[p]) for *_, x in order] for p in range(parts)]
    far = lambda a, b: sum((i - j) ** 2 for i, j in zip(a, b))
    nearest = lambda part, book: min((far(part, e), j) for j, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for *_, x in grid:
                held[nearest(cut(x)[p], book)[1]].append(cut(x)[p])
            books[p] = [[sum(c) // len(held[j]) for c in zip(*held[j])] if held[j] else e for j, e in enumerate(book)]
    coded = [(i, label, [nearest(part, book) for part, book in zip(cut(x), books)]) for i, label, x in grid]
    totals = defaultdict(int)
    for _, label, found in coded:
        totals[label] += sum(d for d, _ in found)
    checksum = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return sorted((i, "".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found), totals[label], checksum) for i, label, found in coded)


@pytest.mark.parametrize("count", [300, 6])
def test_vector_codes_match_plain_rounds(spark, folder, count):
    rows = rows_with_odd_ones(count)
    got = jobs.compressed_vectors(spark, folder(rows)).collect()
    assert sorted(map(tuple, got)) == plain_codes(rows)


def test_vector_codes_of_an_empty_table(spark, folder):
    assert jobs.compressed_vectors(spark, folder([])).collect() == []


def test_bounds_never_change_the_nearest_entry_and_save_comparisons():
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (2000, 3)) + rng.integers(0, 4, (2000, 1)) * 400
    book = x[:8].copy()
    history, near, others, stamp = [], np.zeros(2000, np.int64), np.zeros(2000), np.zeros(2000, np.int64)
    compared = []
    for _ in range(8):
        history.append(book.copy())
        squares, anew = vector_codes.settle(x, history, near, others, stamp, vector_codes.farthest_moves(history))
        plain = ((x[:, None, :] - book[None]) ** 2).sum(axis=2)
        assert (near == plain.argmin(axis=1)).all() and (squares == plain.min(axis=1)).all()
        compared.append(anew)
        for j in range(8):
            if (near == j).any():
                book[j] = x[near == j].sum(axis=0) // (near == j).sum()
    assert compared[0] == 2000 and compared[-1] < 1000
