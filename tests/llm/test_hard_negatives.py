"""Hard negatives against plain Python over all pairs of rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dumpforge.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, cell int"
ODD = [(300, None, 1), (301, [1.0, None, 0.0, 0.0, 0.0], 1), (302, [1.0, math.nan, 0.0, 0.0, 0.0], 1), (303, [math.inf] * 5, 1),
       (304, [1.0] * 5, None), (None, [1.0] * 5, 1), (305, [], 1), (306, [1.0, 1.0], 2)]


def made_up_rows(count: int) -> list[tuple]:
    """Clustered vectors with ties: every sixth is a copy of one vector."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    same = [0.5, -0.25, 1.0, 0.0, 0.75]
    return [(i, same if i % 6 == 0 else [c + rng.gauss(0, 0.3) for c in centres[i % 5]], rng.randrange(3)) for i in range(count)]


def expected(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    found = set()
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, x)), i, y) for i, x, y in rows if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [s for s in scores if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:negatives]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("limits", [{}, {"sample": 30, "cell_rows": 8, "first_rows": 20}], ids=["few cells", "many cells"])
def test_equals_all_pairs(spark, monkeypatch, limits):
    monkeypatch.setattr(H, "ROW_BLOCK", 16)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 4)
    rows = made_up_rows(250)
    table = H.quantized(spark.createDataFrame([(*r, "own", 1) for r in rows + ODD], SCHEMA))
    whole = [(i, [math.floor(256 * float(np.float32(v))) for v in x], y) for i, x, y in rows]
    found = [tuple(r) for r in H.hard_negatives(spark, table, F.col("vec_id") % 10 == 0, 3, 4, **limits).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(whole, 3, 4)


def test_no_rows(spark):
    assert H.hard_negatives(spark, H.quantized(spark.createDataFrame([], SCHEMA)), F.col("vec_id") > 0).count() == 0


def test_cells_come_by_falling_bound_and_bounds_hold():
    rng = np.random.default_rng(2)
    x = rng.integers(-200, 200, (300, 6))
    cells = H.Cells([H.codebook(x[:, :3].astype(float), 5), H.codebook(x[:, 3:].astype(float), 5)])
    of_rows, (a, b) = cells.of_rows(x)
    for cell in np.unique(of_rows):
        own = of_rows == cell
        cells.add(int(cell), int(own.sum()), (a[own].max(), b[own].max()))
    for query in x[:20]:
        visits = list(cells.visits(query))
        assert sorted(c for _, c in visits) == sorted(cells.rows)
        assert [bound for bound, _ in visits] == sorted((bound for bound, _ in visits), reverse=True)
        assert all((x[of_rows == cell] @ query).max() <= bound for bound, cell in visits)
