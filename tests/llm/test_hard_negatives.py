"""Hard negatives against a plain search over all rows. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from payguard.llm import hard_negatives


def plain(rows, every):
    """All triples, by scoring every row for every anchor."""
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and None not in v]
    rows = list({i: (i, label, v) for i, label, v in sorted(rows, reverse=True)}.values())
    out = []
    for i, label, vector in rows:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), j, other) for j, other, v in rows)
        for p, j in [(-s, j) for s, j, other in scored if other == label and j != i][:5]:
            found = [(-s, k) for s, k, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:5]
            out += [(i, j, rank, k, p, s) for rank, (s, k) in enumerate(found, 1)]
    return sorted(out)


def test_strassen_is_exact():
    draw = np.random.default_rng(1)
    for m, k, n in ((1, 1, 1), (0, 5, 3), (33, 34, 35), (70, 129, 101), (128, 64, 200)):
        a, b = draw.integers(-(2**26), 2**26, (m, k)), draw.integers(-(2**26), 2**26, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART", 90)
    monkeypatch.setattr(hard_negatives, "ROWS", 32)
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(0, 3)), (draw.integers(-3, 12, 40)).tolist()) for i in range(300)]
    rows += [(i, i % 3, [5] * 40) for i in range(300, 380)]  # many copies of one vector
    rows += [(10, 1, [1] * 40), rows[20], (None, 1, [1] * 40), (400, None, [1] * 40), (410, 1, None), (420, 1, [None, 1]), (430, 1, [9, 9]), (440, 2, [])]
    points = spark.createDataFrame([(*row, "x") for row in rows], "id long, label int, vector array<long>, rank string")
    found = hard_negatives.hard_negatives(points, F.col("id") % 10 == 0)
    want = plain(rows, 10)
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want
    assert hard_negatives.hard_negatives(points.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(points, F.lit(False)).count() == 0
