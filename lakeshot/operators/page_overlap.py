"""Records served twice across a page edge.

A load reads a remote table page by page (``$skip`` = page number x page
size) in the server's order.  When the server's order is unstable between two
requests, the record at the end of one page comes back again at the start of
the next: the same payload sits at two consecutive positions, and those
positions straddle a page edge.  Counting such pairs per load entry shows which
loads were exposed to it at the page size they read with.

Positions are dense within each table in server order (``row_offset``), after
whole repeated rows collapse (a page served twice is one page).  They come from
the range-partitioned numbering of :mod:`lakeshot.operators.positions`, so a
large table is spread over many tasks.  Neighbouring rows meet in a shuffle
join on ``(table, position, payload)``; the manifest entries are few and do not
grow with the data, so they are broadcast onto the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.operators.manifest import mapping_entries, with_page_size
from lakeshot.operators.positions import with_positions
from lakeshot.sources.tables import load


def repeated_neighbours(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of consecutive positions holding the same payload, and rows per table.

    Returns ``(pairs, sizes)``: ``pairs`` has ``source_table`` and ``pos`` (the
    first of the two positions); ``sizes`` has ``source_table`` and ``n_rows``.
    Rows served twice keep both positions; payloads are compared by digest, and null
    payloads count as equal to each other."""
    rows = records.select("source_table", "row_offset", F.sha2("payload", 256).alias("payload"))
    numbered = with_positions(rows, "source_table", ["row_offset", "payload"], out="pos")
    sizes = numbered.groupBy("source_table").agg(F.count(F.lit(1)).alias("n_rows"))
    left = numbered.select("source_table", "pos", "payload")
    right = numbered.select(
        F.col("source_table").alias("_t"), (F.col("pos") - 1).alias("_prev"), F.col("payload").alias("_p")
    )
    pairs = left.join(
        right,
        (left["source_table"] == right["_t"]) & (left["pos"] == right["_prev"]) & left["payload"].eqNullSafe(right["_p"]),
    ).select("source_table", "pos")
    return pairs, sizes


def page_overlap_of(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Per load entry (with a resolved ``page_size``), the page edges of its
    table and how many of them hold the same payload on both sides."""
    pairs, sizes = repeated_neighbours(records)
    e = F.broadcast(
        entries.where(F.col("source_table").isNotNull() & (F.col("page_size") > 0)).select(
            "entry_id", "env", F.col("source_table").alias("_table"), "page_size"
        )
    )
    on_edge = (
        pairs.join(e, pairs["source_table"] == e["_table"])
        .where(((F.col("pos") + 1) % F.col("page_size")) == 0)
        .groupBy("entry_id")
        .agg(F.count(F.lit(1)).alias("n_overlaps"))
    )
    per_table = sizes.withColumnRenamed("source_table", "_st")
    base = e.join(per_table, e["_table"] == per_table["_st"], "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    pages = F.ceil(n_rows / F.col("page_size"))
    return (
        base.join(on_edge, "entry_id", "left")
        .select(
            "entry_id",
            "env",
            F.col("_table").alias("source_table"),
            "page_size",
            n_rows.cast("bigint").alias("n_rows"),
            F.greatest(pages - 1, F.lit(0)).cast("bigint").alias("n_page_edges"),
            F.coalesce(F.col("n_overlaps"), F.lit(0)).cast("bigint").alias("n_overlaps"),
        )
    )


def page_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records served on two pages, per load entry of the manifest."""
    entries = with_page_size(mapping_entries(load(spark, base_dir, "manifest_entries")), load(spark, base_dir, "page_caps"))
    return page_overlap_of(load(spark, base_dir, "api_records"), entries)
