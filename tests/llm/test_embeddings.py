"""Close embeddings against all pairs, for one and for many cells. The vectors are made up for the tests."""

import numpy as np
import pytest

from chargeline.llm import near_vectors


@pytest.mark.parametrize("cell_rows", [6000, 25])
def test_links_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([centres[rng.integers(12, size=220)] + rng.normal(size=(220, 8)) * 0.22, np.repeat(centres[:1], 40, axis=0)])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    component = np.arange(len(x))
    while True:
        lower = np.array([min([component[i], *component[near[i]]]) for i in range(len(x))])
        if (lower == component).all():
            break
        component = lower
    for i in range(len(x)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (near[i].sum(), component[i], component[i] == i)
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


def test_vectors_without_an_id_link_like_others(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.99, 0.05, 0.0], [0.0, 1.0, 0.0]
    rows = [(None, a), (7, b), (5, c), (None, [0.0, 0.99, 0.1]), (9, b), (None, [0.0, 0.0, 1.0]), (5, c)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 7, False), (7, 2, 7, True), (9, 2, 7, False), (5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True)], key=str)


def test_cells_out_of_reach_hold_no_close_vector():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 6))[rng.integers(40, size=1500)] + rng.normal(size=(1500, 6)) * 0.25
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cell, near = near_vectors.cells_in_reach(x, x[:40], reach := 0.3)
    i, j = np.nonzero(np.linalg.norm(x[:, None] - x[None], axis=2) <= reach)
    assert near[i, cell[j]].all()
    assert near.mean() < 0.5


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.near_vectors(empty).count() == 0
