"""The paging loop of the REST reader, expressed over row counts.

The reader asks for ``$top = P`` rows at ``$skip = 0, P, 2P, ...`` and stops
after the first page holding fewer than ``P`` rows, so a table of exactly
``k * P`` rows costs one extra, empty request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.operators.manifest import DEFAULT_PAGE_SIZE
from lakeshot.sources.tables import load


def requests_for_counts(counts: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One row per request for tables given as ``(source_table, n)``.

    ``n div P + 1`` requests per table; the page numbers are generated next to
    their table's count, so a large table only widens its own row.
    """
    if page_size <= 0:
        raise ValueError("page size must be positive")
    p = F.lit(page_size).cast("bigint")
    pages = counts.select(
        "source_table",
        "n",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.floor(F.col("n") / p).cast("bigint") + 1)).alias("page_num"),
    )
    skip = (F.col("page_num") - 1) * p
    return pages.select(
        "source_table",
        F.col("page_num").cast("int").alias("page_num"),
        skip.alias("param_skip"),
        F.lit(page_size).cast("int").alias("param_top"),
        F.least(p, F.col("n") - skip).alias("n_rows"),
    )


def table_counts(records: DataFrame) -> DataFrame:
    """Rows served per remote table, repeats included (partial counts are
    combined map-side, so the hot table costs one row per task)."""
    return records.groupBy("source_table").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL of page_requests_plan at the default page size of 1000.
PAGE_REQUESTS_PLAN_SQL = """
WITH c AS (SELECT source_table, COUNT(*) AS n FROM api_records GROUP BY source_table),
     p AS (SELECT source_table, n, unnest(range(1, n // 1000 + 2)) AS g FROM c)
SELECT source_table,
       CAST(g AS INTEGER) AS page_num,
       CAST((g - 1) * 1000 AS BIGINT) AS param_skip,
       1000 AS param_top,
       CAST(LEAST(1000, n - (g - 1) * 1000) AS BIGINT) AS n_rows
FROM p
"""


def page_requests_plan(spark: SparkSession, base_dir: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The ``$skip``/``$top`` requests of every remote table at one page size."""
    return requests_for_counts(table_counts(load(spark, base_dir, "api_records")), page_size)
