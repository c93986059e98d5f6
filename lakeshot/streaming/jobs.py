"""Structured Streaming variants of the load and monitoring jobs.

Every query reads its table as a file stream, keeps its progress in a
checkpoint folder, and writes through an exactly-once sink, so a stopped
query restarted on the same folders neither loses nor repeats output:

* file sinks (parquet, JSON) commit each batch in their metadata log;
* running aggregates use update mode and ``foreachBatch``: each batch writes
  only the groups it changed into a folder named after the batch id
  (overwritten when the batch is replayed), and the current result is the
  latest version of every group.

Late data is kept: the request-log deduplication holds every seen id in
state (no watermark, so a copy arriving late is still recognised), and the
windowed counts keep every window open.  Use the RocksDB state store
(``RECOMMENDED_CONF`` in ``lakeshot.session``) so that state lives on local
disk rather than on the JVM heap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshot.session import new_work_dir
from lakeshot.sources.tables import table_path

EXCHANGE_COLUMNS = (
    "exchange_id", "run_id", "source_table", "request_kind", "param_skip", "param_top", "attempt",
    "after_refresh", "status_code", "failure", "n_records", "body_bytes", "elapsed_ms", "requested_at", "body_head",
)


@dataclass
class StreamFolders:
    """Where one streaming query keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamFolders":
        root = new_work_dir(spark, f"streams/{name}")
        return cls(f"{root}/output", f"{root}/checkpoint")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a single file is named by a glob that
    matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A parquet folder (or file) as a stream, with the schema of what is there."""
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(stream_source_path(spark, path))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- request log without copies -------------------------------------------------


def start_exchange_dedupe(stream: DataFrame, folders: StreamFolders) -> StreamingQuery:
    """Keep each exchange id once; copies shipped later are dropped."""
    unique = stream.dropDuplicates(["exchange_id"])
    return (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start(folders.output)
    )


def exchange_dedupe_stream(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Stream the request log through the deduplicator; return what the sink holds."""
    f = folders or StreamFolders.fresh(spark, "exchange_dedupe")
    run_available(start_exchange_dedupe(file_stream(spark, table_path(base_dir, "http_exchanges")), f))
    return spark.read.parquet(f.output).select(*EXCHANGE_COLUMNS)


# --- upsert log for running aggregates --------------------------------------------


def start_upserts(aggregated: DataFrame, folders: StreamFolders) -> StreamingQuery:
    """Write the groups each batch changed to ``output/batch=<id>``."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folders.output}/batch={batch_id}")

    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_versions(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it."""
    versions = spark.read.parquet(output)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return versions.withColumn("_v", F.row_number().over(latest)).where("_v = 1").drop("_v", "batch")


# --- error counts per ten-minute window -----------------------------------------------


def error_windows(unique_exchanges: DataFrame) -> DataFrame:
    """Requests and errors per (ten-minute window, table); token requests form
    their own group with a null table."""
    return unique_exchanges.groupBy(
        F.window("requested_at", "10 minutes").alias("w"), F.col("source_table")
    ).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status_code").isNull() | (F.col("status_code") != 200)).alias("n_errors"),
    ).select(F.col("w.start").alias("window_start"), "source_table", "n_requests", "n_errors")


def http_error_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate the request log as a stream, then count errors per window
    in a second stream chained on the first one's output."""
    dedupe = StreamFolders.fresh(spark, "exchange_dedupe")
    run_available(start_exchange_dedupe(file_stream(spark, table_path(base_dir, "http_exchanges")), dedupe))
    counts = StreamFolders.fresh(spark, "http_error_windows")
    run_available(start_upserts(error_windows(file_stream(spark, dedupe.output)), counts))
    return latest_versions(spark, counts.output, ["window_start", "source_table"]).select(
        "window_start", "source_table", "n_requests", "n_errors"
    )


# --- audit status counts per run -----------------------------------------------------


def run_status_counts(audit: DataFrame) -> DataFrame:
    return audit.groupBy("run_id").agg(
        F.count_if(F.col("statut") == "OK").alias("n_ok"),
        F.count_if(F.col("statut") == "KO").alias("n_ko"),
        F.count(F.lit(1)).alias("n_total"),
    )


def audit_stream_summary(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Per-run status counts kept up to date as audit rows are appended."""
    f = folders or StreamFolders.fresh(spark, "audit_stream_summary")
    run_available(start_upserts(run_status_counts(file_stream(spark, table_path(base_dir, "load_audit"))), f))
    return latest_versions(spark, f.output, ["run_id"]).select("run_id", "n_ok", "n_ko", "n_total")


# --- served records to JSON Lines per table -------------------------------------------

RECORD_LINE_SCHEMA = "row_offset bigint, payload string, updated_at string, source_table string"


def start_records_to_jsonl(records: DataFrame, folders: StreamFolders) -> StreamingQuery:
    """Append every served record as a JSON line under a folder per table."""
    lines = records.select(
        "source_table", "row_offset", "payload",
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("updated_at"),
    )
    return (
        lines.writeStream.format("json")
        .option("ignoreNullFields", "false")
        .partitionBy("source_table")
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start(folders.output)
    )


def jsonl_copy_summary(spark: SparkSession, output: str) -> DataFrame:
    """Lines and distinct offsets per table in the committed JSON Lines copy."""
    copy = spark.read.schema(RECORD_LINE_SCHEMA).json(output)
    return copy.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("row_offset").alias("n_offsets")
    )


def stream_records_to_snapshots(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Copy served records as a stream into per-table JSON Lines folders."""
    f = folders or StreamFolders.fresh(spark, "records_to_jsonl")
    run_available(start_records_to_jsonl(file_stream(spark, table_path(base_dir, "api_records")), f))
    return jsonl_copy_summary(spark, f.output)
