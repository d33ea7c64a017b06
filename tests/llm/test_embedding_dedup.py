"""Vector near-duplicates against a comparison of all pairs."""

import numpy as np
import pytest

from tollgate.llm import embedding_dedup
from tollgate.llm.embedding_dedup import near_duplicate_vectors, nearest_points


def all_pairs(rows, least=0.95):
    """(vec_id, n_links, component_id, kept) by comparing every two vectors."""
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    unit = [np.array(v) / np.abs(v).max() if ok else None for (_, v), ok in zip(rows, usable)]
    unit = [None if v is None else v / np.linalg.norm(v) for v in unit]
    near = [[j for j, b in enumerate(unit) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= least] for i, a in enumerate(unit)]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            todo += (new := set(near[todo.pop()]) - reached)
            reached |= new
        first = min(rows[j][0] for j in reached)
        out.append((vec_id, len(near[i]), first, first == vec_id))
    return out


@pytest.mark.parametrize("together", [2048, 7])
def test_links_and_groups(spark, monkeypatch, together):
    monkeypatch.setattr(embedding_dedup, "TOGETHER", together)
    random = np.random.default_rng(4)
    made = []
    for size in [1] * 60 + [2] * 20 + [3, 5, 8, 40]:
        base = random.normal(size=16)
        made += [(base + random.normal(size=16) * 0.12).tolist() for _ in range(size)]
    made += [made[70]] * 30 + [[2 * x for x in made[71]], None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1e200] * 16, [1e-200] * 16, made[0][:8], made[0][:7] + [None]]
    rows = [(int(i), v) for i, v in zip(random.permutation(len(made)), made)]
    found = near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, vector string"))
    assert sorted(map(tuple, found.collect())) == sorted(all_pairs(rows))


def test_close_pairs_meet():
    random = np.random.default_rng(5)
    a, b = random.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    mine, theirs = embedding_dedup.cells(a), embedding_dedup.cells(0.95 * a + np.sqrt(1 - 0.95**2) * b)
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(mine, theirs)]) > 0.99


def test_lattice_points_are_the_nearest():
    y = np.random.default_rng(6).normal(size=(500, 8)) * 3
    point = nearest_points(y)
    off = ((y - point) ** 2).sum(axis=1)
    assert not (point.sum(axis=1) % 2).any() and (off <= 1 + 1e-9).all()
    around = point[:, None, :] + embedding_dedup._shortest()
    assert (((y[:, None, :] - around) ** 2).sum(axis=2).min(axis=1) >= off - 1e-9).all()


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
