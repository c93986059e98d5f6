"""Erasing persons from snapshots; all addresses are made up for the test."""

import pytest

from lakeshot.plans import erasure


@pytest.mark.parametrize("line,found", [
    ('{"a":{"b":["Write to ANN@x.example, please"]}}', True), ('{"ann@x.example":1}', True), ('{"a":"ann\\u0040x.example"}', True),
    ("no json: ann@x.example", True), ('{"a":"<ann@x.example.>"}', True), ('{"a":"ann@x.example.org"}', True), ('{"a":"{\\"m\\":\\"ann@x.example\\"}"}', True),
    ('{"a":"joann@x.example"}', False), ('{"a":"jo.ann@x.example"}', False), ('{"a":"ann@x.examples"}', False), ('{"a":"ann@x.example-b"}', False), ("[1]", False),
])
def test_a_mention_is_a_whole_address(line, found):
    assert erasure.mentions(line, "ann@x.example") == found
    if found:
        assert any(erasure.address_key("ann@x.example") in erasure.keys_in(text) for text in erasure.line_texts(line))


def test_contacts_that_left_are_in_no_snapshot(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/snapshot_lines.parquet")
    gone = [r.address for r in erasure.departed_contacts(lines).collect()]
    expected = {}
    for r in lines.collect():
        counts = expected.setdefault((r.source_table, r.stamp), [0, 0])
        counts[any(erasure.mentions(r.line or "", address) for address in gone)] += 1
    assert gone and {(r.source_table, r.stamp): [r.n_kept, r.n_erased] for r in erasure.erase_persons(spark, odd_dir).collect()} == expected
