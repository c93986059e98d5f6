"""Results of reports over the load list and the request log, computed again in plain Python."""

from collections import Counter
from datetime import timezone

from lakeshot.operators import requests


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def entries(spark, folder):
    return [r for r in table(spark, folder, "manifest_entries") if r.is_mapping and r.source_table is not None]


def test_merged_requests_keep_every_row(spark, odd_dir):
    expected = Counter()
    for r in table(spark, odd_dir, "http_exchanges"):
        if r.request_kind == "token":
            expected[(r.exchange_id, r.run_id, None, None, None, r.status_code, None, r.elapsed_ms)] += 1
        elif r.request_kind == "page":
            expected[(r.exchange_id, r.run_id, r.source_table, r.param_skip, r.param_top, r.status_code, r.n_records, None)] += 1
    assert Counter(tuple(r) for r in requests.merge_batches(spark, odd_dir).collect()) == expected


def test_merged_batches_share_a_type(spark):
    numbers = spark.createDataFrame([(1, 2)], "a int, n int")
    texts = spark.createDataFrame([("x", 2.5)], "a string, n double")
    merged = requests.merge_batches_of([numbers, texts])
    assert merged.dtypes == [("a", "string"), ("n", "double")] and {tuple(r) for r in merged.collect()} == {("1", 2.0), ("x", 2.5)}
