"""One typed table from all snapshots, on made-up lines."""

import json
from collections import defaultdict

from lakeshot.plans import snapshot_archive
from lakeshot.session import new_work_dir

LINES = "source_table string, stamp string, line string"


def archived(spark, rows, database="archive_test"):
    return {tuple(r) for r in snapshot_archive.archive(spark, spark.createDataFrame(rows, LINES), new_work_dir(spark, "test_archive"), database).collect()}


def test_types_hold_the_values_of_all_snapshots(spark):
    rows = [
        ("a", "1", '{"n": 1, "Big": 9223372036854775808, "mixed": 1.5, "list": [], "flag": true, "none": null, "stamp": "s", "o": {"X": 1}}'),
        ("a", "1", '{"n": "", "mixed": {"k": "v"}, "list": [1, 2.5], "flag": "", "none": "", "only_empty": {}}'),
        ("a", "2", '{"N": 2.5, "big": 7, "mixed": "", "o": {"x": "", "y": {}}, "a b`c": 0, "long": 1%s}' % ("0" * 40)),
        ("a", "2", '{"n": 2}'), ("a", "2", '{"n": 2}'),
        ("a", "2", '{"n": 1, "N": 1}'), ("a", "2", '{"n": 1, "n": 1}'), ("a", "2", "[1]"), ("a", "2", None), ("b", "1", "{}"), ("c", "1", "x"),
    ]
    assert archived(spark, rows) == {
        ("a", "n", "double", 2, 4), ("a", "big", "decimal", 2, 2), ("a", "mixed", "string", 1, 2), ("a", "list", "array", 1, 2),
        ("a", "flag", "boolean", 1, 1), ("a", "stamp", "string", 1, 1), ("a", "o", "struct", 2, 2), ("a", "a b`c", "bigint", 1, 1), ("a", "long", "string", 1, 1),
    }
    table = spark.table("archive_test.a")
    assert table.count() == 5 and spark.table("archive_test.b").count() == 1 and spark.table("archive_test.c").count() == 0
    assert {r.mixed for r in table.collect()} == {"1.5", '{"k":"v"}', "", None}
    assert sorted(r.o.x or 0 for r in table.where("o IS NOT NULL").collect()) == [0, 1]
    assert spark.table("archive_test.quarantined_lines").count() == 5


def test_no_snapshots(spark):
    assert archived(spark, [], "archive_empty") == set()


def test_counts_match_the_lines(spark, odd_dir):
    stamps, values, shown = defaultdict(set), defaultdict(int), set()
    for r in spark.read.parquet(f"{odd_dir}/snapshot_lines.parquet").collect():
        try:
            record = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(record, dict) or len({n.lower() for n in record}) < len(record):
            continue
        for name, value in record.items():
            key = r.source_table, name.lower()
            if value not in (None, ""):
                stamps[key].add(r.stamp)
                values[key] += 1
                if value != {}:
                    shown.add(key)
    got = {(r.source_table, r.field): (r.n_snapshots, r.n_values) for r in snapshot_archive.archive_snapshots(spark, odd_dir, "archive_odd").collect()}
    assert got == {key: (len(stamps[key]), values[key]) for key in shown}
