"""Records served twice across a page edge, against a brute-force version.

The rows are made up for the test: a table whose page-edge record repeats, a
repeated whole row (one page served twice), a null payload pair, a table with
no rows in the manifest, and entries without a usable page size."""

import datetime as dt
import hashlib
import os
from collections import Counter

import pytest

from lakeshot.operators import page_overlap

T0 = dt.datetime(2026, 5, 1)

RECORDS = [
    # (source_table, row_offset, payload, updated_at)
    ("a", 0, '{"id":1}', T0),
    ("a", 1, '{"id":2}', T0),
    ("a", 2, '{"id":2}', T0),  # repeats across the edge of 2-row pages
    ("a", 3, '{"id":3}', T0),
    ("a", 3, '{"id":3}', T0),  # whole row served twice
    ("a", 5, '{"id":4}', None),  # gap in offsets, undated
    ("a", 6, '{"id":4}', None),  # same payload at positions 4 and 5, inside a page of either size
    ("b", 10, None, T0),
    ("b", 11, None, T0),  # null payload pair
    ("b", 12, "42", T0),
    ("b", 13, "42", T0),
    ("b", 14, "[]", T0),
]

ENTRIES = [
    # (entry_id, env, source_table, page_size)
    (1, "DEV", "a", 2),
    (2, "PROD", "a", 3),
    (3, "DEV", "b", 1),
    (4, "PROD", "b", 2),
    (5, "DEV", "empty_table", 5),
    (6, "DEV", None, 2),
    (7, "PROD", "a", 0),
]


def _brute(records, entries):
    def first_null(v, empty):
        return (v is not None, empty if v is None else v)

    digest = lambda text: text if text is None else hashlib.sha256(text.encode()).hexdigest()
    rows = sorted(records, key=lambda r: (r[0], first_null(r[1], 0), first_null(digest(r[2]), "")))
    by_table = {}
    for r in rows:
        by_table.setdefault(r[0], []).append(r[2])
    out = []
    for entry_id, env, table, size in entries:
        if table is None or not size or size <= 0:
            continue
        payloads = by_table.get(table, [])
        n = len(payloads)
        edges = max(-(-n // size) - 1, 0)
        overlaps = sum(1 for k in range(n - 1) if (k + 1) % size == 0 and payloads[k] == payloads[k + 1])
        out.append((entry_id, env, table, size, n, edges, overlaps))
    return Counter(out)


def _frames(spark):
    recs = spark.createDataFrame(RECORDS, "source_table string, row_offset bigint, payload string, updated_at timestamp")
    ents = spark.createDataFrame(ENTRIES, "entry_id int, env string, source_table string, page_size int")
    return recs, ents


def test_page_overlap_matches_brute_force(spark):
    recs, ents = _frames(spark)
    got = Counter(tuple(r) for r in page_overlap.page_overlap_of(recs, ents).collect())
    assert got == _brute(RECORDS, ENTRIES)
    # Pages of 2 put all three repeated records of the table on edges.
    assert dict((k[0], k[6]) for k in got)[1] == 3
