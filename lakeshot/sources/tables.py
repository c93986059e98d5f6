"""Reading the job's parquet tables from a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "api_records",
    "http_exchanges",
    "load_audit",
    "job_runs",
    "landing_files",
    "landing_line_counts",
    "snapshot_lines",
    "manifest_entries",
    "page_caps",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame; scans stay lazy so filters and column
    pruning reach the parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))
