"""Chunking, positions and staged files against brute-force versions."""

import json
import os
from pyspark.sql import functions as F

from lakeshot.operators.positions import with_positions


def brute_chunks(sizes, limit):
    out, cur, count = [], [], 0
    for i, s in enumerate(sizes):
        cur.append(i)
        count += s
        if count >= limit:
            out.append((cur[0], cur[-1]))
            cur, count = [], 0
    if cur:
        out.append((cur[0], cur[-1]))
    return out


def test_positions_are_dense_and_ordered(spark):
    rows = [("a", o, f"p{o}") for o in (5, 1, 3, 3, 9)] + [("b", 2, "x")] + [(None, 1, "n"), (None, 0, "m")]
    df = spark.createDataFrame(rows, "source_table string, row_offset long, payload string")
    got = with_positions(df, "source_table", ["row_offset"], num_ranges=3).collect()
    by = {}
    for r in got:
        by.setdefault(r.source_table, []).append((r.row_pos, r.row_offset))
    for t, v in by.items():
        v.sort()
        assert [p for p, _ in v] == list(range(len(v)))
        assert [o for _, o in v] == sorted(o for _, o in v)
