"""Mix documents of several sources to target weights.

The mix is a schedule of equal slots of ``block_words`` words.  Slot ``i`` has
the point ``frac(i * golden ratio)``; mapped through the cumulative target
shares, the points pick each source at an even pace, so that every stretch of
the schedule holds nearly the wanted shares (a low-discrepancy sequence).  The
documents of a source are shuffled by a hash and laid end to end; the line is
cut into blocks of the same size, and the slot of rank ``r`` takes block ``r``,
starting over when the line ends, at most ``max_repeats`` times.

Everything runs on DataFrame operations.  A source may hold any share of the
rows: ranks and line positions are numbered inside hash buckets or slot ranges
and shifted by the totals before them, never over a whole source in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshot.session import checkpoint_root
from lakeshot.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)

# Points of the schedule on a grid of 2^31, stepped by the odd number nearest
# to 2^31 divided by the golden ratio (products stay below 2^62).
_GRID = 1 << 31
_STEP = 1327217885
_CELLS = 4096
_BUCKETS = 4096
_SLOT_RANGE = 1 << 16


def _sum_before(value: str, *by: str, order: Sequence[str]) -> Column:
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE, source: str = "source") -> DataFrame:
    """A row (source, weight) per source: the weights of ``cycle`` in turn, by
    the sources' code points, the null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(cycle) + 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select(F.col(source).alias("source")).distinct().withColumn("weight", F.element_at(weights, turn))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source gives to a mix as large as all sources together.

    ``sizes`` has (source, source_size).  A target is the source's weight times
    one common level, stopped at ``max_repeats`` times its size; the level is the
    one at which the targets add up to the total (what stopped sources leave is
    shared by the others by weight).  Sources without a weight get nothing.
    Returns sid (1, 2, ...), source, source_size, target.
    """
    rows = sizes.join(weights.withColumnRenamed("source", "_w"), F.col("source").eqNullSafe(F.col("_w")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), (F.col("source_size") * max_repeats).alias("most")
    )
    # One row per source: the order in which sources reach their limit as the level rises.
    limit = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf")))
    rows = rows.withColumn("_limit", limit)
    by_limit = Window.orderBy("_limit", F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("most"))).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = F.when(open_weight > 0, (total - stopped) / F.nullif(open_weight, F.lit(0.0)))
    rows = rows.withColumn("sid", F.row_number().over(by_limit)).withColumn("_level", level)
    common = F.max(F.when(F.col("_limit") >= F.col("_level"), F.col("_level"))).over(Window.partitionBy())
    share = F.least(F.col("most").cast("double"), F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("sid", "source", "source_size", F.when(F.col("weight") > 0, share).otherwise(F.lit(0.0)).alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix in order: one row (slot, sid, rank, epoch, block) per slot.

    ``block`` is a stretch of the source's shuffled line of documents, ``epoch``
    how often the line was used up before.
    """
    spark = targets.sparkSession
    words = targets.agg(F.sum("target")).first()[0] or 0
    shares = targets.where(F.col("target") > 0).select(
        "sid",
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        (_sum_before("target", order=["sid"]) / F.lit(words or 1.0) * _GRID).alias("lo"),
        (F.sum("target").over(Window.orderBy("sid")) / F.lit(words or 1.0) * _GRID).alias("hi"),
    )
    # The last share ends at the grid's end whatever the rounding of the sums.
    last = F.col("sid") == F.max("sid").over(Window.partitionBy())
    shares = shares.withColumn("hi", F.when(last, F.lit(float(_GRID))).otherwise(F.col("hi")))
    cell = _GRID // _CELLS
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lo") / cell), F.least(F.floor(F.col("hi") / cell), F.lit(_CELLS - 1)))))
    point = (F.col("id") % _GRID) * _STEP % _GRID
    slots = spark.range(-int(-words // block_words)).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point / cell).alias("cell"))
    picked = slots.join(shares, "cell").where((F.col("point") >= F.col("lo")) & (F.col("point") < F.col("hi")))
    picked = picked.select("slot", "sid", "blocks", F.floor(F.col("slot") / _SLOT_RANGE).alias("part"))
    before = picked.groupBy("sid", "part").count().select("sid", "part", _sum_before("count", "sid", order=["part"]).alias("before"))
    within = F.row_number().over(Window.partitionBy("sid", "part").orderBy("slot")) - 1
    ranked = picked.withColumn("within", within).join(before, ["sid", "part"]).withColumn("rank", F.col("before") + F.col("within"))
    ranked = ranked.select("slot", "sid", "rank", F.floor(F.col("rank") / F.col("blocks")).alias("epoch"), (F.col("rank") % F.col("blocks")).alias("block"))
    return ranked.where(F.col("epoch") < max_repeats)


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` has doc_id, text and source; other columns are ignored.  ``weights``
    has (source, weight), by default :func:`cyclic_weights`.  Returns a row per
    input row: doc_id, size (words of the text), source, source_size, target (of
    its source), taken (words, repeats counted).

    A null source is a source of its own.  Null, empty and blank texts have size 0
    and give nothing.  Repeated rows count as separate documents.  An empty table
    gives an empty result.  Reruns over the same rows agree.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cyclic_weights(sized) if weights is None else weights
    targets = source_targets(sizes, weights, max_repeats).checkpoint()

    known = targets.withColumnRenamed("source", "_s")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("bucket", F.pmod("place", F.lit(_BUCKETS)))
    before = rows.groupBy("sid", "bucket").agg(F.sum("size").alias("words")).select("sid", "bucket", _sum_before("words", "sid", order=["bucket"]).alias("before"))
    within = _sum_before("size", "sid", "bucket", order=["place", "doc_id", "size"])
    line = rows.withColumn("within", within).join(before, ["sid", "bucket"]).withColumn("start", F.col("before") + F.col("within"))

    takes = slot_schedule(targets, block_words, max_repeats).groupBy("sid", "block").agg(F.count(F.lit(1)).alias("takes"))
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    cut = line.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    overlap = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(F.col("start"), F.col("block") * block_words)
    # A document with words is known by the start of its stretch; those without words keep apart by row.
    key = F.when(F.col("size") == 0, F.monotonically_increasing_id())
    cut = cut.withColumn("blank", key)
    return (
        cut.join(takes, ["sid", "block"], "left")
        .groupBy("sid", "start", "blank", "doc_id", "size", "source", "source_size", "target")
        .agg(F.sum(F.coalesce("takes", F.lit(0)) * F.coalesce(overlap, F.lit(0))).alias("taken"))
        .select("doc_id", "size", "source", "source_size", "target", "taken")
    )


def mixed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each: sources weigh 5, 2 and 1 in turn."""
    return mix(load(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
