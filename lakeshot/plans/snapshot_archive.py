"""All snapshots of a remote table in one typed table.

Every load infers its schema afresh, so a field may be an integer one night, a fraction the
next and text after that, under another spelling. The archive gives each field the one type
that holds all its values, found for all tables in a single pass, and reads every snapshot
under it, so that past nights can be queried together.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.operators.snapshot_history import Number, field_types, parse_record, quoted
from lakeshot.plans.table_refresh import QUARANTINE, publish_table, table_name
from lakeshot.session import new_work_dir
from lakeshot.sources.tables import load

DATABASE = "snapshot_archive"
#: Digits that a decimal column holds; longer integers are kept as text.
DECIMAL_DIGITS = 38

ARCHIVED = "source_table string, field string, kind string, n_snapshots bigint, n_values bigint"


def json_text(value) -> str:
    """A parsed value as JSON, its numbers as they were written."""
    if isinstance(value, Number):
        return value if len(value.lstrip("-")) <= DECIMAL_DIGITS or not value.lstrip("-").isdigit() else f'"{value}"'
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(name)}:{json_text(member)}" for name, member in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value)


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [None if line is None else parse_record(line) for line in batch.column("line").to_pylist()]
        texts = pa.array([None if record is None else json_text(record) for record in records], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "record"])


def _free_name(wanted: str, taken: set[str]) -> str:
    while wanted in taken:
        wanted = "_" + wanted
    return wanted


def archive(spark: SparkSession, lines: DataFrame, folder: str, database: str = DATABASE, parallel_tables: int = 8) -> DataFrame:
    """Write one typed table per remote table, holding the lines of all its snapshots.

    ``lines`` has source_table, stamp and line; ``folder`` takes the files. A table has a row
    per line, repeats kept, with ``stamp`` (``_stamp`` if a record has such a field) and a
    column per top-level field in lower case. A field's type follows from its values in all
    snapshots; where they don't agree, it is text (fractions as Spark's reader writes them,
    1.5 for 1.50). Only null, and empty text in a column of
    another type, become null; fields that never hold more than null, empty text or an empty
    object get no column. Lines that are no JSON object, or hold two names that are equal
    ignoring case, go to the table ``quarantined_lines``.

    Returns a row per column, counted in the tables: source_table, field, kind, n_snapshots
    and n_values (rows with a value, empty text left out).
    """
    version = uuid.uuid4().hex
    staged = f"{folder}/staged/{version}"
    schema = "source_table string, stamp string, line string, record string"
    lines.select("source_table", "stamp", "line").mapInArrow(_record_batches, schema).write.partitionBy("source_table").parquet(staged)
    records = spark.read.schema("stamp string, line string, record string, source_table string").parquet(staged)

    # One row per field: as large as the tables' schemas.
    found = field_types(records.where("record IS NOT NULL").select("source_table", F.lit("").alias("stamp"), F.col("record").alias("line")), stored=True)
    columns: dict[str, dict[str, str]] = defaultdict(dict)
    for row in found.where("has_values").orderBy("field").collect():
        columns[row.source_table][row.field] = row.type
    tables = [row[0] for row in records.select("source_table").distinct().collect()]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def write(table: str) -> list[tuple]:
        types, name = columns[table], table_name(table, database)
        stamp = _free_name("stamp", set(types))
        rows = records.where((F.col("source_table") == table) & F.col("record").isNotNull())
        if types:
            ddl = ", ".join(f"{quoted(field)} {kind}" for field, kind in types.items())
            rows = rows.select(F.col("stamp").alias("s"), F.from_json("record", ddl).alias("r"))
            rows = rows.select(F.col("s").alias(stamp), *[F.col("r").getField(field).alias(field) for field in types])
        else:
            rows = rows.select("stamp")
        publish_table(spark, rows, f"{folder}/tables/{uuid.uuid4().hex}", name)
        if not types:
            return []
        held = [F.count_if(F.col(quoted(f)).isNotNull() & ((F.col(quoted(f)) != "") if kind == "string" else F.lit(True))).alias(str(k)) for k, (f, kind) in enumerate(types.items())]
        by_stamp = spark.table(name).groupBy(stamp).agg(*held)
        sums = by_stamp.agg(*[g(str(k)) for k in range(len(types)) for g in (lambda c: F.count_if(F.col(c) > 0), F.sum)]).first()
        return [(table, field, kind.partition("<")[0].partition("(")[0], sums[2 * k], sums[2 * k + 1]) for k, (field, kind) in enumerate(types.items())]

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        report = [row for rows in pool.map(write, tables) for row in rows]
    publish_table(spark, records.where("record IS NULL").drop("record"), f"{folder}/{QUARANTINE}/{version}", table_name(QUARANTINE, database))
    return spark.createDataFrame(report, ARCHIVED)


def archive_snapshots(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Merge all published snapshots of every remote table into one typed table each."""
    return archive(spark, load(spark, base_dir, "snapshot_lines"), new_work_dir(spark, "archive"), database)
