"""Whitening against numpy on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from venuescope.llm import whitening


def check(rows: list, vectors: dict[int, list[int]], components: int) -> None:
    fit = np.unique(np.array(list(vectors.values()), np.int64), axis=0)
    n, centre = len(fit), fit.sum(axis=0)
    covariance = np.cov((fit - fit.mean(axis=0)).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    assert sorted(r["vec_id"] for r in rows) == sorted(vectors)
    signs = None
    for r in rows:
        x = np.array(vectors[r["vec_id"]], object)
        assert r["n"] == n and int(r["deviation"]) == sum((n * a - int(s)) ** 2 for a, s in zip(x, centre))
        want = (x.astype(float) - fit.mean(axis=0)) @ directions / np.sqrt(values)
        got = np.array(r["whitened"])
        signs = np.sign(got * want) if signs is None else signs
        assert np.allclose(got * signs, want, atol=1e-7)
        assert np.allclose(r["explained"], values / np.trace(covariance)) and r["identity_error"] < 1e-9


@pytest.mark.parametrize("block", [1024, 4])
def test_whitening_equals_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK", block)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    draw = np.random.default_rng(1)
    values = (draw.normal(size=(120, 6)) * [9, 7, 5, 4, 3, 2]).tolist()
    rows = [(i, v, "x") for i, v in enumerate(values + [values[0]] * 40)]
    odd = [(900, None, ""), (901, [1.0, None] * 3, ""), (902, [float("nan")] * 6, ""), (903, [float("-inf")] * 6, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, index string")
    whole = whitening.whole_numbers(table)
    vectors = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v, _ in rows}
    check(whitening.whiten(whole, 4).collect(), vectors, 4)


def test_vectors_of_several_lengths_and_without_variance(spark):
    rows = [(1, [5, 5]), (1, [5, 5]), (None, [7, 5]), (2, [1, 2, 3]), (3, []), (4, None)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).collect()
    assert sorted((str(r["vec_id"]), r["n"], int(r["deviation"]), [abs(x) for x in r["whitened"]]) for r in found) == [
        ("1", 2, 4, [1.0]), ("1", 2, 4, [1.0]), ("2", 1, 0, []), ("3", 1, 0, []), ("None", 2, 4, [1.0])]
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<long>")).count() == 0
