"""Whitened vectors against a decomposition of the whole covariance matrix at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import whitening
from skein.llm.queries import whitened_embeddings


def scatter(rows: np.ndarray) -> np.ndarray:
    away = rows - rows.mean(axis=0)
    return away.T @ away


def same(spectrum: whitening.Spectrum, rows: np.ndarray) -> None:
    whole = scatter(rows)
    assert spectrum.n == len(rows) and np.allclose(spectrum.mean, rows.mean(axis=0))
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(rows.shape[1]))
    rebuilt = (spectrum.vectors * spectrum.values) @ spectrum.vectors.T
    assert np.allclose(rebuilt, whole, atol=1e-8 * max(np.trace(whole), 1))


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_updates_and_deflation(monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK", block)
    draw = np.random.default_rng(1)
    plain = draw.normal(size=(200, 9)) * np.arange(1, 10)
    flat = plain.copy()
    flat[:, 3:] = 0
    cases = [plain, flat, np.repeat(plain[:3], 40, axis=0), np.eye(9), np.zeros((5, 9)), plain[:1], plain + 1e6]
    for rows in [*cases, draw.integers(0, 2, (60, 9)).astype(float)]:
        one, other = (whitening.add_vectors(whitening.empty_spectrum(9), half) for half in (rows[::3], rows[1::3]))
        same(one, rows[::3])
        same(whitening.add_vectors(one, rows[1::3]), np.concatenate([rows[::3], rows[1::3]]))
        same(whitening.combine_spectra(one, other), np.concatenate([rows[::3], rows[1::3]]))


def brute_force(rows: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(scatter(rows) / len(rows))
    order = np.argsort(-values)[:components]
    return (rows - rows.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_table_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = {row.vec_id: row.embedding for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    table = {i: v for i, v in table.items() if v is not None and None not in v and np.isfinite(v).all()}
    steps = np.floor(np.array([*table.values()]) * 64).astype(np.int64) + 1_000_000
    want, explained = brute_force(steps, 32)
    got = whitened_embeddings(spark, folder).toPandas()
    assert len(got) == want.size and set(got["n"]) == {len(table)}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    whitened = got.pivot(index="vec_id", columns="component", values="whitened").loc[[*table]].to_numpy()
    signs = np.sign((whitened * want).sum(axis=0))
    assert np.allclose(whitened * signs, want, atol=1e-7)
    assert np.allclose(got.drop_duplicates("component").sort_values("component")["explained"], explained)
    deviations = ((len(table) * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert got.groupby("vec_id")["deviation"].first().loc[[*table]].tolist() == deviations.tolist()


def test_odd_rows(spark):
    rows = [[1, 5, 0], [2, 5, 0], [4, 5, 0], [4, 5, 0], None, [], [1, None, 3], [1, 2], [1 << 40, 5, 0]]
    vectors = spark.createDataFrame([*enumerate(rows)], "n LONG, v ARRAY<LONG>").withColumnRenamed("n", "id")
    found = whitening.whiten(vectors.repartition(4), "v").collect()
    assert sorted(row.id for row in found) == [0, 1, 2, 3, 8]
    want = [sum((5 * x - sum(r[i] for r in rows if r and len(r) == 3 and None not in r)) ** 2 for i, x in enumerate(r))
            for r in (rows[row.id] for row in found)]
    assert [int(row.deviation) for row in found] == want
    assert all(len(row.whitened) == 1 and row.explained == [1.0] for row in found)
    same_vector = vectors.where("id IN (2, 3)")
    assert [row.whitened for row in whitening.whiten(same_vector, "v").collect()] == [[], []]
    assert whitening.whiten(vectors.limit(0), "v").count() == 0
    clashing = vectors.where("id < 3").withColumn("size", F.lit(1)).withColumn("n", F.lit("x"))
    assert whitening.whiten(clashing, "v").count() == 3
