"""Dense 0-based positions of rows within a group, in a given order.

A window ``row_number() OVER (PARTITION BY group ORDER BY key)`` would send a
whole group to one task, and one remote table may hold a large share of all
rows.  Instead the rows are range-partitioned on ``(group, key)`` (so a large
group spreads over many ordered ranges), sorted within each range, and
numbered locally with ``monotonically_increasing_id`` (whose upper bits are the
range index).  A small table of row counts per (range, group) gives each range
its starting position; it has at most one row per range and group boundary,
so adaptive execution broadcasts it from its measured size.  Everything stays
in the JVM.

The numbered rows are checkpointed to the cluster's checkpoint folder before
the counts are taken: the range boundaries come from sampling, and both uses
of the numbering must see the very same ranges, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshot.session import checkpoint_root

_LOCAL_BITS = 33


def with_positions(df: DataFrame, group: str, order: list[str], out: str = "row_pos", num_ranges: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 0-based position of the row within its ``group``
    when sorted by ``order``.  Rows equal in ``(group, order)`` get distinct
    positions in an arbitrary order among themselves."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, the shuffle starts from the session's initial
    # partition count and adaptive execution merges neighbouring ranges to the
    # advisory size from the shuffle's measured statistics, keeping their order
    # (and the numbering below).  Size the initial count for the data on a
    # cluster (spark.sql.adaptive.coalescePartitions.initialPartitionNum).
    ranged = df.repartitionByRange(*([num_ranges] if num_ranges else []), group, *order)
    ranged = ranged.sortWithinPartitions(group, *order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(
        "*",
        F.shiftright(mid, _LOCAL_BITS).alias("_range"),
        mid.bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_idx"),
    ).checkpoint(eager=True)
    spans = tagged.groupBy("_range", group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(
        "_range",
        F.col(group).alias("_g"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    # At most one row per range and group boundary; AQE broadcasts it from its
    # measured size, and falls back to a shuffle join if the grouping is fine.
    j = tagged.join(starts, (tagged["_range"] == starts["_range"]) & tagged[group].eqNullSafe(starts["_g"]))
    return j.select(*[tagged[c] for c in df.columns], (F.col("_idx") + F.col("_shift")).alias(out))
