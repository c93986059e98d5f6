"""Hard negatives against a search of all rows, on made-up vectors."""

import math

import numpy as np

from lakeshot.llm import hard_negatives as module
from lakeshot.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def _mined(rows, anchors):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows if label is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, v in rows:
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in rows)
            for s, positive, _ in [x for x in scored if x[2] == own and x[1] != anchor][:5]:
                fits = [x for x in scored if x[2] != own and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
                out += [(anchor, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(fits, 1)]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 8))
    rows = [(k, (centres[k % 6] + rng.standard_normal(8) * 0.4).tolist(), int(rng.integers(3)), "x") for k in range(400)]
    rows += [(400 + k, rows[5][1], k % 2, "x") for k in range(60)]  # equal vectors: ties
    odd = [None, [], [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0], [0.0] * 8]
    return rows + [(500 + k, v, 1, None) for k, v in enumerate(odd)] + [(600, [1.0] * 8, None, None), (601, [1.0] * 8, 77, None)]


def test_negatives_match_a_search_of_all_rows(spark, monkeypatch):
    rows, anchors = _rows(), [0, 5, 17, 401, 500, 506, 600, 601, 9999]
    table, asked = spark.createDataFrame(rows, VECTORS), spark.createDataFrame([(a,) for a in anchors], "vec_id long")
    assert sorted(map(tuple, hard_negatives(table, asked).collect())) == _mined(rows, anchors)
    # Many small cells and blocks, large cells in several blocks, several slices of searches.
    for name, value in (("CELL_ROWS", 10), ("BLOCK_ROWS", 16), ("FIRST_ROWS", 20), ("SLICE_SEARCHES", 4), ("SAMPLE", 100)):
        monkeypatch.setattr(module, name, value)
    assert sorted(map(tuple, hard_negatives(table, asked).collect())) == _mined(rows, anchors)
    assert hard_negatives(table.limit(0), asked).count() == hard_negatives(table, asked.limit(0)).count() == 0
