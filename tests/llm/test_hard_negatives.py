import math

import numpy as np
import pytest

from pricelens.llm import hard_negatives as mining
from pricelens.llm.hard_negatives import bit_planes, hard_negatives, products, subset_sums


def expected(anchors, rows, positives=5, negatives=5, percent=80):
    """Every score, computed and sorted in full."""
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v)}
    out = []
    for anchor, own, a in {(i, label, tuple(v)) for i, label, v in anchors if None not in (i, label, v)}:
        scored = {(-sum(x * y for x, y in zip(a, v)), i, label == own) for i, label, v in rows if len(v) == len(a)}
        for p, positive in sorted({(s, i) for s, i, same in scored if same and i != anchor})[:positives]:
            near = sorted({(s, i) for s, i, same in scored if not same and percent * -p <= 100 * -s <= 100 * -p})
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("most, length", [(0, 8), (1, 1), (130, 64), (1 << 20, 13)])
def test_products_are_exact(most, length):
    random = np.random.default_rng(5)
    anchors, vectors = (random.integers(-most - 1, most + 1, (n, length)) for n in (9, 50))
    assert (products(subset_sums(anchors), bit_planes(vectors)) == vectors @ anchors.T).all()


def test_against_every_score(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_PER_PASS", 7)  # several passes
    rows = [(i, i % 3, [round(9 * math.sin(i * j + j)) for j in range(1, 12)]) for i in range(150)]
    rows += [(200 + i, i % 2, rows[10][2]) for i in range(12)]  # ties
    rows += [rows[0], rows[0], (10, 1, rows[0][2]), (None, 1, rows[0][2]), (301, None, rows[0][2]), (310, 1, None)]  # repeats and gaps
    rows += [(320, 1, [5, 5]), (321, 1, [4, 5]), (322, 2, [4, 5]), (330, 1, []), (331, 1, [])]  # other lengths
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, label int, vector array<long>, rank int")
    anchors = table.where("vec_id % 10 = 0")
    found = sorted(map(tuple, hard_negatives(anchors, table).collect()))
    assert found and found == expected([row for row in rows if row[0] is not None and row[0] % 10 == 0], rows)
    assert hard_negatives(anchors.limit(0), table).collect() == []
    assert hard_negatives(anchors, table.limit(0)).collect() == []
