"""Hard negatives against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from kindred.llm import hard_negatives


def _by_brute_force(rows, anchors, positives, negatives, least, most):
    out = []
    for a in anchors:
        label, v = rows[a]
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in rows.items() if i != a}
        best = sorted((i for i in scores if rows[i][0] == label), key=lambda i: (-scores[i], i))
        others = sorted((i for i in scores if rows[i][0] != label), key=lambda i: (-scores[i], i))
        for p in best[:positives]:
            hard = [i for i in others if least * scores[p] <= 100 * scores[i] <= most * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_values,zones,anchors", [(1 << 19, 4096, 1024), (60, 5, 7)])
@pytest.mark.parametrize("spread", [1.0, 3e5])
def test_equals_search_of_all_rows(spark, monkeypatch, block_values, zones, anchors, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(hard_negatives, "ZONES", zones)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(3)
    table = [(i, int(rng.integers(4)), (spread * (rng.normal(size=5) + 0.5)).tolist()) for i in range(150)]
    # Equal vectors under both labels, a shorter vector, and rows that take no part.
    table += [(200 + i, i % 2, [spread] * 5) for i in range(30)] + [(300, 1, [0.5 * spread])]
    odd = [(400, None, [1.0] * 5), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("inf")]), (None, 1, [1.0]), table[3]]
    vectors = hard_negatives.labelled_vectors(
        spark.createDataFrame(table + odd, "id long, kind int, x array<double>"), "id", "x", "kind")
    got = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 7 = 0")).collect()
    rows = {i: (label, [int(np.floor(256 * c)) for c in x]) for i, label, x in table}
    wanted = _by_brute_force(rows, [i for i in rows if i % 7 == 0], 5, 3, 50, 95)
    assert sorted(map(tuple, got)) == wanted and len(wanted) > 100


def test_empty_table(spark):
    vectors = hard_negatives.labelled_vectors(
        spark.createDataFrame([], "id long, kind int, x array<double>"), "id", "x", "kind")
    assert hard_negatives.mine_hard_negatives(vectors, vectors).count() == 0


def test_curve_visits_every_cell_and_steps_to_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
