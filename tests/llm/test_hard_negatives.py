"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchledger.llm import hard_negatives
from matchledger.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block int, x string, ids long"


def _rows(n: int, size: int) -> list[tuple]:
    """Made-up vectors in a few heaps, with exact copies, odd components and missing parts."""
    chance = np.random.default_rng(3)
    heaps = chance.normal(size=(6, size))
    rows = []
    for i in range(n):
        x = heaps[i % 6] + chance.normal(size=size) * chance.choice([0, 0.1, 0.5])
        rows.append((i, (x / np.linalg.norm(x) * chance.choice([1, 1, 3])).astype(np.float32).tolist(), int(chance.integers(3)), 1, "x", 2))
    odd = [None, [], [0.0] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [None] * size, [1.0] * (size + 1), [2.0] * (size + 1), [3e30] * size]
    return rows + [(n + i, v, 1, 1, "x", 2) for i, v in enumerate(odd)] + [(n + 50, [1.0] * size, None, 1, "x", 2), (None, [1.0] * size, 1, 1, "x", 2)]


def _plain(rows: list[tuple], every: int) -> list[tuple]:
    good = {r[0]: ([math.floor(256 * v) for v in r[1]], r[2]) for r in rows if None not in r[:3]
            and all(v is not None and math.isfinite(v) for v in r[1])}
    clip = lambda s: max(-hard_negatives.MOST, min(hard_negatives.MOST, s))
    out = []
    for a, (x, label) in good.items():
        if a % every:
            continue
        scores = [(-clip(sum(p * q for p, q in zip(x, y))), b, k) for b, (y, k) in good.items() if b != a and len(y) == len(x)]
        for p, b, _ in sorted(s for s in scores if s[2] == label)[:5]:
            near = sorted(s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)[:5]
            out += [(a, b, i + 1, c, -p, -s) for i, (s, c, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("rows, anchors", [(8192, 1024), (40, 7)])
def test_same_as_comparing_all_rows(spark, monkeypatch, rows, anchors):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    made = _rows(300, 8)
    found = mine_hard_negatives(spark.createDataFrame(made, SCHEMA).repartition(3), F.col("vec_id") % 4 == 0)
    want = _plain(made, 4)
    assert want and sorted(map(tuple, found.collect())) == want


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
