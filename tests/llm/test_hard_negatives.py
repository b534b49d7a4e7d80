"""Hard negatives against a search through all rows, with exact whole numbers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliveryaudit.llm import hard_negatives as module
from deliveryaudit.llm.hard_negatives import MultiIndex, by_bound, fit_codes, hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank string"


def _expected(rows, step, positives=5, negatives=3):
    rows = [r[:3] for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
    out = []
    for anchor in rows:
        if anchor[0] % step:
            continue
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(r[2], anchor[2])), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for s, positive, _ in [x for x in scored if x[2] == anchor[1]][:positives]:
            fits = [x for x in scored if x[2] != anchor[1] and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out += [(anchor[0], positive, k, x[1], -s, -x[0]) for k, x in enumerate(fits[:negatives], 1)]
    return sorted(out)


def _rows(seed, n=400, size=8, spread=40):
    draw = random.Random(seed)
    middles = [[draw.randint(-200, 200) for _ in range(size)] for _ in range(12)]
    rows = [(i, draw.randint(0, 3), [float(x + draw.randint(-spread, spread)) for x in draw.choice(middles)], "r") for i in range(n)]
    # Ties: many copies of one vector, under several labels.
    return rows + [(n + i, i % 4, rows[0][2], "r") for i in range(60)] + [
        (None, 1, rows[1][2], "r"), (5000, None, rows[1][2], "r"), (5010, 1, None, "r"), (5020, 1, [None] * size, "r"), (5030, 2, [0.0] * size, "r")]


@pytest.mark.parametrize("row_block, anchor_block", [(10_000, 2_000), (50, 7)])
def test_equals_a_full_search(spark, monkeypatch, row_block, anchor_block):
    monkeypatch.setattr(module, "ROW_BLOCK", row_block)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", anchor_block)
    rows = _rows(row_block)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows, 10) and len(got) > 300


def test_large_numbers_stay_exact(spark):
    rows = [(i, i % 2, [float(2**30 + i), float(2**30 - 3 * i), 1.0], None) for i in range(30)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, low_percent=50, high_percent=95).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows, 10)


def test_empty_and_lone_rows(spark):
    rows = [(0, 1, [1.0, 2.0], None), (0, 1, [1.0, 2.0], None)]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_cells_come_by_falling_bounds():
    left, right = np.array([3.0, -1.0, 7.0]), np.array([0.0, 2.5])
    found = list(by_bound(left, right))
    assert [x[0] for x in found] == sorted((a + b for a in left for b in right), reverse=True) and len({x[1:] for x in found}) == 6


def test_search_stops_before_the_end(monkeypatch):
    rows = np.array([r[2] for r in _rows(3, n=20_000, spread=3) if r[2] and None not in r[2]])
    index = MultiIndex(np.arange(len(rows)), np.zeros(len(rows), np.int64), rows, (fit_codes(rows[:, :4]), fit_codes(rows[:, 4:])))
    scored = []
    monkeypatch.setattr(module, "scores", lambda rows, anchor: scored.append(len(rows)) or (rows @ anchor).astype(np.int64))
    index.search(5, 0, rows[5], True, [(-2**62, 2**62)], 5)
    assert sum(scored) < len(rows) // 2
