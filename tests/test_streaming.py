"""Streaming jobs survive restarts without losing or repeating output."""

import os

from pyspark.sql import functions as F

from helpers import rows_of_spark
from lakeshot.session import new_work_dir
from lakeshot.streaming import jobs


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _split(spark, df, folder, key, parts=3):
    """Write ``df`` as ``parts`` parquet files in ``folder`` (by ``key``)."""
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i}"
        df.where(F.abs(F.hash(key)) % parts == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, src_paths, target, upto):
    """Move the first ``upto`` prepared parts into the watched folder."""
    os.makedirs(_local(target), exist_ok=True)
    for i, p in enumerate(src_paths[:upto]):
        for f in os.listdir(_local(p)):
            if f.endswith(".parquet"):
                dst = os.path.join(_local(target), f"p{i}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(_local(p), f), dst)


def test_dedupe_restart_neither_loses_nor_repeats(spark, sf_small):
    x = spark.read.parquet(f"{sf_small}/http_exchanges.parquet")
    # Every row is shipped again in the last part, as a late copy.
    work = new_work_dir(spark, "test_stream_dedupe")
    parts = _split(spark, x, f"{work}/prepared", "exchange_id", 2)
    late = f"{work}/prepared/late"
    x.coalesce(1).write.parquet(late)
    parts.append(late)
    watched = f"{work}/watched"
    folders = jobs.StreamFolders(f"{work}/out", f"{work}/ckpt")
    schema = x.schema
    for upto in (1, 3, 3):
        _feed(spark, parts, watched, upto)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
        jobs.run_available(jobs.start_exchange_dedupe(stream, folders))
    out = spark.read.parquet(folders.output)
    assert out.count() == x.select("exchange_id").distinct().count()
    assert out.select(*x.columns).exceptAll(x.distinct()).count() == 0


def test_audit_counts_restart(spark, sf_small):
    a = spark.read.parquet(f"{sf_small}/load_audit.parquet")
    work = new_work_dir(spark, "test_stream_audit")
    parts = _split(spark, a, f"{work}/prepared", "date_maj")
    watched = f"{work}/watched"
    folders = jobs.StreamFolders(f"{work}/out", f"{work}/ckpt")
    for upto in (1, 3, 3):
        _feed(spark, parts, watched, upto)
        stream = spark.readStream.schema(a.schema).parquet(watched)
        jobs.run_available(jobs.start_upserts(jobs.run_status_counts(stream), folders))
    got = jobs.latest_versions(spark, folders.output, ["run_id"]).select("run_id", "n_ok", "n_ko", "n_total")
    want = jobs.run_status_counts(a)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_records_copy_restart(spark, sf_small):
    r = spark.read.parquet(f"{sf_small}/api_records.parquet")
    work = new_work_dir(spark, "test_stream_records")
    parts = _split(spark, r, f"{work}/prepared", "row_offset")
    watched = f"{work}/watched"
    folders = jobs.StreamFolders(f"{work}/out", f"{work}/ckpt")
    for upto in (2, 3, 3):
        _feed(spark, parts, watched, upto)
        stream = spark.readStream.schema(r.schema).parquet(watched)
        jobs.run_available(jobs.start_records_to_jsonl(stream, folders))
    got = jobs.jsonl_copy_summary(spark, folders.output)
    want = r.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("row_offset").alias("n_offsets")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_error_windows_match_batch(spark, sf_small):
    got = jobs.http_error_windows(spark, sf_small)
    x = spark.read.parquet(f"{sf_small}/http_exchanges.parquet").dropDuplicates(["exchange_id"])
    want = jobs.error_windows(x)
    assert rows_of_spark(got) == rows_of_spark(want)
