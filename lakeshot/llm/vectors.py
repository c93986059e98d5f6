"""Near-duplicate vectors by sorted projection passes.

Every vector gets signs of random projections. A pass puts a fresh selection of
these bits in a row and sorts all vectors by it; vectors at a small angle share
long prefixes and come to stand close together, so each is compared only with the
neighbours in a window. The number of passes follows from the table's size, so
that a pair at the threshold is found with the same probability at any scale.
Pairs found are confirmed by their cosine in double precision and joined to groups
over all passes.

A window shows a vector only some of its partners in a large group, so links are not
counted there: all vectors of a group are compared with each other, in pairs of blocks
that return a count per vector. For the same reason a first pass links each vector
with its nearest neighbours only, and later passes leave out pairs within a group that
is already known. Equal vectors are one class throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm.components import components
from lakeshot.operators.positions import with_positions
from lakeshot.session import checkpoint_root
from lakeshot.sources.tables import load

COSINE = 0.9
WINDOW = 512
MISS = 0.01
_BITS = 256
_KEY_BITS = 62
#: Neighbours that the first pass tries for each vector.
_NEAREST = 8
#: Numbers in a block of a group's vectors, at most about; a group has up to _SPREAD smaller blocks, to spread the work.
_BLOCK_NUMBERS = 1 << 20
_SPREAD = 16


def passes_needed(rows: int, cosine: float = COSINE, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair at the threshold stays unseen with probability ``miss``."""
    same_bit = 1 - math.acos(cosine) / math.pi
    together = same_bit ** max(0.0, math.log2(max(rows, 1) / window) + 1)
    return 1 if together >= 1 - miss else math.ceil(math.log(miss) / math.log(1 - together))


def _signs(batches, passes: int):
    """Sign bits (four longs) and a sort key per pass for each vector."""
    planes: dict[int, np.ndarray] = {}
    picks = np.stack([np.random.default_rng(1000 + k).permutation(_BITS)[:_KEY_BITS] for k in range(passes)])
    places = np.int64(1) << np.arange(_KEY_BITS - 1, -1, -1, dtype=np.int64)
    for batch in batches:
        size = batch.column(2).to_numpy()
        flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        for dims in np.unique(size):
            at = np.flatnonzero(size == dims)
            vectors = flat[(ends[at] - dims)[:, None] + np.arange(dims)]
            if dims not in planes:
                planes[dims] = np.random.default_rng(int(dims)).standard_normal((int(dims), _BITS))
            bits = vectors / np.abs(vectors).max(axis=1, keepdims=True) @ planes[dims] > 0
            packed = np.packbits(bits, axis=1).view(np.int64)
            keys = bits[:, picks].astype(np.int64) @ places
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)),
                    pa.array(size[at]),
                    pa.ListArray.from_arrays(np.arange(0, 4 * len(at) + 1, 4, dtype=np.int32), packed.reshape(-1)),
                    pa.ListArray.from_arrays(np.arange(0, passes * len(at) + 1, passes, dtype=np.int32), keys.reshape(-1)),
                ],
                names=["id", "dims", "signs", "keys"],
            )


def _neighbours(most_differing: int, nearest: int | None):
    def compare(table: pa.Table) -> pa.Table:
        """Pairs, not known to be of one group, of a block's own rows with each other and with the block before."""
        ids, dims, known, own = (table.column(c).to_numpy() for c in ("id", "dims", "known", "own"))
        signs = table.column("signs").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 4)
        mine = np.flatnonzero(own)
        differing = np.zeros((len(mine), len(ids)), dtype=np.uint16)
        for k in range(4):
            differing += np.bitwise_count(signs[mine, k][:, None] ^ signs[:, k])
        near = (differing <= most_differing) & (dims[mine][:, None] == dims) & (known[mine][:, None] != known)
        if nearest is None:
            near &= ~own | (ids[mine][:, None] < ids)
        elif nearest < len(ids):
            differing[~near] = _BITS + 1
            best = np.zeros_like(near)
            np.put_along_axis(best, np.argpartition(differing, nearest, axis=1)[:, :nearest], True, axis=1)
            near &= best
        a, b = np.nonzero(near)
        a, b = ids[mine[a]], ids[b]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return compare


def _links(classes: DataFrame, known: DataFrame | None, passes: int, cosine: float, window: int, nearest: int | None = None) -> DataFrame:
    """Confirmed links (a, b) that the passes find between vectors of different ``known`` groups (id, component_id)."""
    signed = classes.select("id", "v", F.size("v").alias("dims")).mapInArrow(lambda b: _signs(b, passes), "id long, dims int, signs array<long>, keys array<long>")
    signed = signed.withColumn("known", F.col("id")) if known is None else signed.join(known, "id", "left").withColumn("known", F.coalesce("component_id", "id"))
    ordered = with_positions(signed.select("id", "dims", "signs", "known", F.posexplode("keys").alias("pass", "key")), "pass", ["dims", "key", "id"], "place")
    block = F.floor(F.col("place") / window)
    blocks = ordered.select("pass", "id", "dims", "signs", "known", F.explode(F.array(F.struct(block.alias("block"), F.lit(True).alias("own")), F.struct((block + 1).alias("block"), F.lit(False).alias("own")))).alias("x"))
    # A pair at the threshold differs in this many signs on average, plus four standard deviations.
    share = math.acos(cosine) / math.pi
    most = math.ceil(_BITS * share + 4 * math.sqrt(_BITS * share * (1 - share)))
    pairs = blocks.select("pass", "id", "dims", "signs", "known", "x.*").groupBy("pass", "block").applyInArrow(_neighbours(most, nearest), "a long, b long").distinct()
    left, right = classes.select(F.col("v").alias("va"), F.col("id").alias("a"), F.col("norm").alias("norm_a")), classes.select(F.col("v").alias("vb"), F.col("id").alias("b"), F.col("norm").alias("norm_b"))
    dot = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return pairs.join(left, "a").join(right, "b").where(dot >= F.col("norm_a") * F.col("norm_b") * cosine).select("a", "b").checkpoint()


def _counted(cosine: float):
    def count(table: pa.Table) -> pa.Table:
        """For each vector of two blocks, or of one (side 0), the copies of vectors linked with it in the other, itself included."""
        side, norm, copies = (table.column(c).to_numpy() for c in ("side", "norm", "copies"))
        vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(side), -1)
        alone = side[0] == 0
        first, second = (np.flatnonzero(side == k) for k in ((0, 0) if alone else (1, 2)))
        others, found = vectors[second], np.zeros(len(side))
        for k in range(0, len(first), 256):
            rows = first[k : k + 256]
            dots, norms = vectors[rows] @ others.T, norm[rows][:, None] * norm[second]
            linked = dots >= norms * cosine
            # At the threshold the last digits decide: add up in the order in which links are confirmed.
            x, y = np.nonzero(np.abs(dots - norms * cosine) <= 1e-12 * norms)
            for m in range(0, len(x), 4096):
                i, j = x[m : m + 4096], y[m : m + 4096]
                linked[i, j] = np.cumsum(vectors[rows[i]] * others[j], axis=1)[:, -1] >= norms[i, j] * cosine
            if alone:
                linked[np.arange(len(rows)), np.arange(k, k + len(rows))] = True
            else:
                found[second] += copies[rows].astype(float) @ linked
            found[rows] += linked @ copies[second].astype(float)
        return pa.table({"id": table.column("id"), "n": found.astype(np.int64)})

    return count


def _link_counts(classes: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """Per vector of a group (id, component_id), the copies of all vectors of the group linked with it, itself included (id, n)."""
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("members"))
    members = classes.join(groups.join(sizes, "component_id"), "id")
    parts = F.greatest(F.ceil(F.col("members") * F.size("v") / _BLOCK_NUMBERS), F.least(F.lit(_SPREAD), F.ceil(F.col("members") / 64)))
    members = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = members.select("component_id", "id", "v", "norm", "copies", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    dealt = dealt.select("component_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), side.alias("side"), "id", "v", "norm", "copies")
    return dealt.groupBy("component_id", "low", "high").applyInArrow(_counted(cosine), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, window: int = WINDOW, miss: float = MISS) -> DataFrame:
    """Links between vectors of at least the given cosine, and their groups.

    ``vectors`` has vec_id (long) and embedding (array of numbers); other columns
    are ignored. Returns a row per vec_id: n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included), kept (vec_id is it).

    Vectors that are null, empty, all zero, or hold null or non-finite components
    link with nothing, nor do vectors of different lengths. A repeated vec_id counts
    once, with its least vector; rows without vec_id are left out. An empty table
    gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.groupBy("vec_id").agg(F.min("v").alias("v"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("v", number) & F.exists("v", lambda x: x != 0), F.lit(False))
    classes = rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    largest = F.aggregate("v", F.lit(0.0), lambda m, x: F.greatest(m, F.abs(x)))
    classes = classes.withColumn("v", F.transform("v", lambda x: x / largest))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    classes = classes.withColumn("norm", norm).checkpoint()

    first = _links(classes, None, 1, cosine, window, _NEAREST)
    links = first.union(_links(classes, components(first), passes_needed(classes.count(), cosine, window, miss), cosine, window))
    groups = components(links).checkpoint()
    found = classes.join(groups, "id", "left").join(_link_counts(classes, groups, cosine), "id", "left")
    found = found.select("id", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    # Members find their class by the vector as it was given.
    given = rows.where(usable)
    members = given.join(given.groupBy("v").agg(F.min("vec_id").alias("id")), "v").select("vec_id", "id")
    out = rows.select("vec_id").join(members.join(found, "id"), "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups over all embeddings."""
    return near_vectors(load(spark, base_dir, "embeddings"))
