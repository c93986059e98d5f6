"""Mine hard negatives with an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codes is a cell. For an
anchor, a code's half-score bound is its inner product with the code's centre plus the
anchor's length times the code's radius, and no vector of a cell scores more than the sum
of its two bounds. A heap takes the cells in the order of that sum. The first cells give a
score that the results will not fall below; the anchor then visits every cell that may
still hold more, and none below it, so that the results are certain.

Vectors are stored in blocks of neighbouring cells, a large cell in several. Anchors are
sent to the blocks that they visit, and a block returns the best rows of each anchor only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshot.session import checkpoint_root

POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive's score.
LEAST, MOST = 30, 90
SCALE = 256
#: Rows that the codebooks are fitted on, at most about; all rows are indexed.
SAMPLE = 20_000
CELL_ROWS, BLOCK_ROWS = 256, 8192
MOST_CODES = 256
#: Searches that meet a block at once, about.
SLICE_SEARCHES = 16_384
#: Rows in the cells that a search visits first.
FIRST_ROWS = 2048

_SEARCH = "anchor_id long, positive_id long, label string, v array<double>, low double, high double"
_FOUND = "anchor_id long, positive_id long, id long, score double"


@dataclass
class Index:
    """Codebooks, the radius of each code and each cell's rows and blocks, all of bounded size, and the vectors by block."""

    centres: tuple[np.ndarray, np.ndarray]
    radii: np.ndarray
    sizes: np.ndarray
    first_block: np.ndarray
    parts: np.ndarray
    vectors: DataFrame


def _codebook(rows: np.ndarray, codes: int) -> np.ndarray:
    """Centres by a few rounds of k-means."""
    centres = rows[np.random.default_rng(1).permutation(len(rows))[:codes]]
    for _ in range(8):
        own = _nearest(rows, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def build_index(vectors: DataFrame, sample: int = SAMPLE) -> Index | None:
    """Index of all rows of ``vectors`` (id, label, v: whole numbers, all of one length); None if there are none."""
    n = vectors.count()
    if not n:
        return None
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(n)) < sample).select("v").toArrow()
    rows = np.array((chosen if len(chosen) else vectors.select("v").limit(1).toArrow()).column("v").to_pylist(), dtype=np.float64)
    dims, codes = rows.shape[1], min(MOST_CODES, max(1, round((n / CELL_ROWS) ** 0.5)))
    half = (dims + 1) // 2
    centres = _codebook(rows[:, :half], codes), _codebook(rows[:, half:], codes)
    codes = max(map(len, centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(2), dims)
            parts = (v[:, :half], v[:, half:])
            own = [_nearest(x, c) for x, c in zip(parts, centres)]
            far = [np.sqrt(((x - c[k]) ** 2).sum(axis=1)) for x, c, k in zip(parts, centres, own)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, own), *map(pa.array, far)], names=["id", "label", "v", "code_0", "code_1", "far_0", "far_1"])

    placed = vectors.select("id", "label", "v").mapInArrow(assign, "id long, label string, v array<double>, code_0 long, code_1 long, far_0 double, far_1 double").checkpoint()
    radii, sizes = np.zeros((2, codes)), np.zeros((codes, codes), dtype=np.int64)
    for a, b, count, far_0, far_1 in placed.groupBy("code_0", "code_1").agg(F.count(F.lit(1)), F.max("far_0"), F.max("far_1")).toLocalIterator():
        sizes[a, b], radii[0, a], radii[1, b] = count, max(radii[0, a], far_0), max(radii[1, b], far_1)
    parts = np.maximum(1, -(-sizes // BLOCK_ROWS))
    # Small neighbouring cells share a block; a cell of several blocks has them for itself.
    first_block, block, held = np.zeros_like(sizes), 0, 0
    for cell in np.ndindex(sizes.shape):
        if held and held + sizes[cell] > BLOCK_ROWS:
            block, held = block + 1, 0
        first_block[cell] = block
        held += sizes[cell]
        if parts[cell] > 1:
            block, held = block + parts[cell], 0

    @F.pandas_udf("long")
    def block_of(a, b, key):
        return _series(first_block[a, b] + key % parts[a, b])

    return Index(centres, radii, sizes, first_block, parts, placed.withColumn("block", block_of("code_0", "code_1", F.pmod(F.xxhash64("id"), F.lit(1 << 31)))).select("id", "label", "v", "block").checkpoint())


def _visits(index: Index, least: bool):
    """For each search, the blocks of the cells that the heap yields: the first ones, or (``least``) all whose bound reaches ``low``."""
    centres, radii, sizes, first_block, parts = index.centres, index.radii, index.sizes, index.first_block, index.parts
    everything = int(sizes.sum())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, low = _matrix(batch.column("v"), sum(c.shape[1] for c in centres)), batch.column("low").to_numpy()
            out = []
            for q, floor in zip(v, low):
                halves = q[: centres[0].shape[1]], q[centres[0].shape[1] :]
                bounds = [c @ x + np.sqrt(x @ x) * r[: len(c)] for c, x, r in zip(centres, halves, radii)]
                order = [np.argsort(-b, kind="stable").tolist() for b in bounds]
                first, second = (b[o].tolist() for b, o in zip(bounds, order))
                heap, rows, blocks = [(-first[0] - second[0], 0, 0)], 0, set()
                while heap and rows < (everything if least else FIRST_ROWS):
                    bound, i, j = heapq.heappop(heap)
                    if least and -bound < floor - 1e-6 * (1 + abs(floor)):
                        break
                    if j + 1 < len(second):
                        heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
                    if j == 0 and i + 1 < len(first):
                        heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
                    cell = order[0][i], order[1][j]
                    if sizes[cell]:
                        rows += int(sizes[cell])
                        blocks.update(range(first_block[cell], first_block[cell] + parts[cell]))
                out.append(sorted(blocks))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))], names=[*batch.schema.names, "blocks"])

    return visit


def _best(same: bool, most: int):
    """For each search that visits a block, its best rows there."""

    def search(searches: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(searches):
            rows = rows.sort_by("id")
            ids = rows.column("id").to_numpy()
            v = _matrix(rows.column("v").combine_chunks(), len(rows.column("v")[0]))
            q = _matrix(searches.column("v").combine_chunks(), v.shape[1])
            anchors, positives, low, high = (searches.column(c).to_numpy() for c in ("anchor_id", "positive_id", "low", "high"))
            labels = np.unique(np.concatenate([rows.column("label").to_numpy(), searches.column("label").to_numpy()]), return_inverse=True)[1]
            labels, own = labels[: len(ids)], labels[len(ids) :]
            for a in range(0, len(q), 256):
                part = slice(a, a + 256)
                score = q[part] @ v.T
                fits = ((own[part, None] == labels) == same) & (ids != anchors[part, None]) & (score >= low[part, None]) & (score <= high[part, None])
                score[~fits] = -np.inf
                # Ties at the last place stay in until ids decide.
                last = np.partition(score, -most, axis=1)[:, -most] if most < len(ids) else np.full(len(score), -np.inf)
                s, r = np.nonzero(fits & (score >= last[:, None]))
                order = np.lexsort((ids[r], -score[s, r], s))
                s, r = s[order], r[order]
                keep = np.arange(len(s)) - np.searchsorted(s, s) < most
                s, r = s[keep], r[keep]
                found.append((anchors[a + s], positives[a + s], ids[r], score[s, r]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.float64)]
        return pa.table(columns, names=["anchor_id", "positive_id", "id", "score"])

    return search


def _search(index: Index, searches: DataFrame, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows (anchor_id, positive_id, id, score, rank) of each search between its ``low`` and ``high``."""
    slices = max(1, round(searches.count() / SLICE_SEARCHES))
    rows = index.vectors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).groupBy("slice", "block")
    search = ["anchor_id", "positive_id"]
    ranked = Window.partitionBy(*search).orderBy(F.desc("score"), "id")

    def visited(least: bool, asked: DataFrame) -> DataFrame:
        sent = asked.mapInArrow(_visits(index, least), _SEARCH + ", blocks array<long>").select("*", F.explode("blocks").alias("block")).drop("blocks")
        sent = sent.withColumn("slice", F.pmod(F.xxhash64(*search), F.lit(slices)).cast("int")).groupBy("slice", "block")
        return sent.cogroup(rows).applyInArrow(_best(same, most), _FOUND).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)

    first = visited(False, searches).where(F.col("rank") == most).select(*search, F.col("score").alias("reached"))
    known = searches.join(first, search, "left").withColumn("low", F.greatest("low", "reached")).select(searches.columns)
    return visited(True, known)


def _series(values: np.ndarray):
    import pandas as pd

    return pd.Series(values)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that are neither too near nor too far.

    ``vectors`` has vec_id (long), embedding (array of numbers) and label; ``anchors`` has the
    vec_id of those to mine for; other columns are ignored. Components are rounded down to
    1/``scale``, so that scores (inner products of the whole numbers) are exact, and ties go to
    the smaller vec_id. An anchor's positives are the ``positives`` best other rows of its label;
    a negative has another label and ``least`` to ``most`` percent of the positive's score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null label or vector, with null or non-finite components, or of another length
    than most vectors take no part; nor do rows without vec_id. A repeated vec_id counts once,
    with its least label and vector. Fewer rows than asked for are all returned; an empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("v", number), F.lit(False)) & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = rows.where(F.size("v") == (usual["dims"] if usual else 0)).groupBy("id").agg(F.min(F.struct("label", "v")).alias("x")).select("id", "x.label", "x.v").withColumn("v", whole)
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = index.vectors.join(anchors.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id", "left_semi")
    endless = F.lit(float("inf"))
    searches = asked.select(F.col("id").alias("anchor_id"), F.col("id").alias("positive_id"), "label", "v", (-endless).alias("low"), endless.alias("high")).checkpoint()
    near = _search(index, searches, True, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100)
    windows = near.join(searches.select("anchor_id", "label", "v"), "anchor_id").select("anchor_id", "positive_id", "label", "v", low.cast("double").alias("low"), high.cast("double").alias("high"))
    found = _search(index, windows.where("low <= high").checkpoint(), False, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")
    )
