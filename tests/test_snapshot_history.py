"""Type changes and record histories over snapshots, on small made-up tables."""

from collections import defaultdict

import pytest

from lakeshot.operators import snapshot_history as H

SCHEMA = "source_table string, stamp string, line_no bigint, line string"


def lines(spark, *snapshots, table="t"):
    return spark.createDataFrame(
        [(table, f"2026010{day}_000000", n, line) for day, snapshot in enumerate(snapshots, 1) for n, line in enumerate(snapshot)], SCHEMA
    )


@pytest.mark.parametrize("values,expected", [
    (["true", "null"], "boolean"), (["1", '""'], "bigint"), (["1", "9223372036854775808"], "decimal"),
    (["-9223372036854775808"], "bigint"), (["1", "1.0"], "double"), (["1", "1e3"], "double"), (["1", '"a"'], "string"),
    (["null"], "string"), (["[]"], "array<string>"), (["[1]", "[2.5]"], "array<double>"), (["[{}]"], None), (["{}", "null"], None),
    (['{"b":1}', '{"a":null,"c":{}}'], "struct<a:string,b:bigint>"), (['{"b":1}', "[1]"], "string"),
])
def test_type_follows_from_all_values(spark, values, expected):
    got = H.field_types(lines(spark, ['{"f":%s}' % v for v in values])).collect()
    assert [(r.field, r.type) for r in got] == [("f", expected)]


def test_only_the_last_two_snapshots_are_compared(spark):
    three = lines(spark, ['{"a":"x"}'], ['{"a":1,"b":1,"s":1}', "[1]"], ['{"a":1.5,"s":2}', '{"S":2}', "not json"])
    single = lines(spark, ['{"a":1}'], table="single")
    got = {(r.source_table, r.field, r.old_type, r.new_type) for r in H.schema_changes(three.union(single)).collect()}
    assert got == {("t", "a", "bigint", "double"), ("t", "b", "bigint", None), ("t", "S", None, "bigint")}


@pytest.mark.parametrize("a,b", [
    ('{"a":1,"B":"x"}', '{"b":"x","A":1.0}'), ('{"a":"10"}', '{"a":1e1}'), ('{"a":"true"}', '{"a":true}'),
    ('{"a":{"b":1}}', '{"a":"{\\"b\\": 1.0}"}'), ('{"a":null,"b":"","c":{},"d":{"e":null}}', "{}"), ('{"a":-0.0}', '{"a":0}'),
])
def test_same_record(a, b):
    assert H.record_key(a) == H.record_key(b) is not None


@pytest.mark.parametrize("a,b", [
    ('{"a":1}', '{"a":2}'), ('{"a":"x"}', '{"a":"X"}'), ('{"a":"01"}', '{"a":1}'), ('{"a":" 1"}', '{"a":1}'),
    ('{"a":[1,2]}', '{"a":[2,1]}'), ('{"a":9007199254740993}', '{"a":9007199254740992}'), ('{"a":"null"}', "{}"), ('{"a":false}', '{"a":0}'),
])
def test_other_record(a, b):
    assert H.record_key(a) != H.record_key(b)


@pytest.mark.parametrize("line", ["[1]", "null", "", '{"a":1} {"b":2}', '{"a":1,"A":2}', '{"a":NaN}'])
def test_no_record(line):
    assert H.record_key(line) is None


def test_history_breaks_where_a_record_is_missing(spark):
    table = lines(spark, ["[]", '{"a":1}', '{"a":1}'], ['{"A":1.0}', '{"a":2}'], ['{"a":2}'], ['{"a":1}'])
    got = {(r.valid_from[7], r.valid_to and r.valid_to[7], r.line_no, r.line) for r in H.history_of(table).collect()}
    assert got == {("1", "3", 1, '{"a":1}'), ("2", "4", 1, '{"a":2}'), ("4", None, 0, '{"a":1}')}


def test_history_matches_a_walk_over_the_snapshots(spark, odd_dir):
    snapshots = defaultdict(lambda: defaultdict(dict))
    for r in spark.read.parquet(f"{odd_dir}/snapshot_lines.parquet").collect():
        held = snapshots[r.source_table][r.stamp]
        key = H.record_key(r.line)
        if key is not None:
            held[key] = min(held.get(key, (r.line_no, r.line)), (r.line_no, r.line))
    expected = set()
    for table, by_stamp in snapshots.items():
        open_runs = {}
        for stamp in sorted(by_stamp):
            for key in [k for k in open_runs if k not in by_stamp[stamp]]:
                start, first = open_runs.pop(key)
                expected.add((table, start, stamp, *first))
            for key, first in by_stamp[stamp].items():
                open_runs.setdefault(key, (stamp, first))
        expected |= {(table, start, None, *first) for start, first in open_runs.values()}
    got = [tuple(r) for r in H.record_history(spark, odd_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("line,key", [
    ('{"code":"x","ID":12.0}', "12"), ('{"id":"12"}', "12"), ('{"id":null,"event_id":"","code":"A 1"}', "A 1"), ('{"id":1.2e3}', "1200"),
    ('{"id":-0.05}', "-0.05"), ('{"id":12.5}', "12.5"), ('{"id":9007199254740993}', "9007199254740993"), ('{"id":"true"}', "true"), ('{"id":0}', "0"),
])
def test_key_of_a_record(line, key):
    assert H.key_and_digest(line, H.KEY_NAMES)[0] == key


@pytest.mark.parametrize("line", ['{"id":true}', '{"id":[1]}', '{"name":"x"}', "[1]", '{"id":1,"ID":1}', "{"])
def test_no_key(line):
    assert H.key_and_digest(line, H.KEY_NAMES) is None


def test_changes_from_each_snapshot_to_the_next(spark):
    table = lines(
        spark,
        ['{"id":1,"a":1,"b":{"c":1}}', '{"id":2}', '{"id":3,"a":"old"}', '{"id":3,"a":"x"}'],
        ['{"ID":"1","A":1.0,"b":"{\\"c\\": 1}"}', '{"id":3,"a":"y","New":0}', '{"id":4}', "[]"],
        ["no record at all"],
        ['{"id":2}'],
    )
    got = {(r.stamp[7], r.record_key, r.change, tuple(r.fields)) for r in H.changes_of(table).collect()}
    assert got == {
        ("2", "2", "removed", ()), ("2", "3", "changed", ("a", "new")), ("2", "4", "added", ()),
        ("3", "1", "removed", ()), ("3", "3", "removed", ()), ("3", "4", "removed", ()), ("4", "2", "added", ()),
    }


def test_changes_match_a_walk_over_the_snapshots(spark, odd_dir):
    snapshots = defaultdict(lambda: defaultdict(dict))
    for r in sorted(spark.read.parquet(f"{odd_dir}/snapshot_lines.parquet").collect(), key=lambda r: (r.line_no or 0, r.line.encode())):
        held = snapshots[r.source_table][r.stamp]
        found = H.key_and_digest(r.line, H.KEY_NAMES)
        if found:
            held[found[0]] = r.line
    expected = set()
    for table, by_stamp in snapshots.items():
        stamps = sorted(by_stamp)
        for old, new in zip(stamps, stamps[1:]):
            a, b = by_stamp[old], by_stamp[new]
            expected |= {(table, new, k, "removed", ()) for k in a.keys() - b.keys()} | {(table, new, k, "added", ()) for k in b.keys() - a.keys()}
            differing = {k: tuple(H.changed_fields(a[k], b[k])) for k in a.keys() & b.keys()}
            expected |= {(table, new, k, "changed", names) for k, names in differing.items() if names}
    got = [(*tuple(r)[:4], tuple(r.fields)) for r in H.record_changes(spark, odd_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected
