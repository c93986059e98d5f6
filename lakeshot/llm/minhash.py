"""Near-duplicate documents by MinHash sketches, banding and exact checks.

Sketches use fast similarity sketching: in round ``i`` every shingle falls into
one of the sketch's bins, with a value that ranks after those of all earlier
rounds; each bin keeps its least value. Rounds go on until all bins are filled
(after as many rounds as bins, the rest is filled bin by bin from all shingles),
so even short documents fill every coordinate, and two sketches agree in a share
of their bins that is concentrated around the documents' Jaccard similarity.

Documents with equal shingle sets are one class from then on. Classes meet in
bands of their sketches, are first compared with a few pivots per band, and only
classes that stay apart in a band are compared further; every link is confirmed
on the full shingle sets. So a group of any size needs a few comparisons per
member, not one per pair, and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.llm.components import components
from lakeshot.session import checkpoint_root
from lakeshot.sources.tables import load

SHINGLE_WORDS = 5
PERCENT = 75
BINS = 256
BANDS, BAND_ROWS = 32, 4
#: Members of a band that all others are compared with before any other pairs are.
PIVOTS = 8
#: Sketches of a pair at the threshold agree in 208 of 256 two-bit values on average;
#: fewer than 180 has a probability below one in a hundred thousand.
LEAST_AGREEING = 180
#: Bits of the map of wanted documents, 2 MB: when two million are wanted, a ninth of the other texts pass, too.
MAP_BITS = 1 << 24

_VALUE_BITS = np.uint64(48)
_VALUE_MASK = np.uint64((1 << 48) - 1)
_SEEDS = texts.seeds(2 * BINS, 3)


def shingle_sets(chunk: texts.Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their bounds."""
    hashes, bounds = texts.text_windows(texts.words(chunk, texts.SPACED), size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for each set that isn't empty."""
    sizes = np.diff(bounds)
    sizes = sizes[sizes > 0]
    out = np.full((len(sizes), BINS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat, unfilled = out.reshape(-1), np.iinfo(np.uint64).max
    elements, owner = sets, np.repeat(np.arange(len(sizes)), sizes)
    open_rows = np.arange(len(sizes))
    for i in range(BINS):
        if not len(open_rows):
            return out
        h = texts.mix(elements ^ _SEEDS[i])
        np.minimum.at(flat, owner * BINS + (h >> np.uint64(56)).astype(np.int64), (h & _VALUE_MASK) | (np.uint64(i) << _VALUE_BITS))
        still = (out[open_rows] == unfilled).any(axis=1)
        if not still.all():
            open_rows = open_rows[still]
            keep = np.zeros(len(sizes), dtype=bool)
            keep[open_rows] = True
            keep = keep[owner]
            elements, owner = elements[keep], owner[keep]
    for i in range(BINS) if len(open_rows) else ():
        h = texts.mix(elements ^ _SEEDS[BINS + i]) & _VALUE_MASK
        least = np.full(len(sizes), unfilled, dtype=np.uint64)
        np.minimum.at(least, owner, h | (np.uint64(BINS + i) << _VALUE_BITS))
        out[:, i] = np.minimum(out[:, i], least)
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lists = lambda a: pa.ListArray.from_arrays(np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), a.reshape(-1).view(np.int64))
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            sets, bounds = shingle_sets(chunk)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            ids = batch.column(0).take(pa.array(full + chunk.first))
            rows = sketches(sets, bounds)
            keys = np.stack([texts.windows(rows[i, : BANDS * BAND_ROWS], 1).reshape(BANDS, BAND_ROWS).sum(axis=1) for i in range(len(rows))]) if len(rows) else np.zeros((0, BANDS), np.uint64)
            bits = texts.mix(rows)
            planes = np.concatenate([np.packbits((bits >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64) for k in (0, 1)], axis=1)
            starts = bounds[full]
            sums = [np.add.reduceat(texts.mix(sets + np.uint64(k)), starts) if len(full) else np.zeros(0, np.uint64) for k in (5, 11)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes[full]), *[pa.array(s.view(np.int64)) for s in sums], lists(texts.mix(keys + np.arange(BANDS, dtype=np.uint64))), lists(planes)],
                names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "bits"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            sets, bounds = shingle_sets(chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk)), pa.ListArray.from_arrays(bounds.astype(np.int32), sets.view(np.int64))], names=["id", "shingles"]
            )


def _alike(a: str, b: str) -> Column:
    """Whether two classes' sizes and sketches allow a link."""
    differing = sum((F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k]).bitwiseOR(F.col(f"{a}.bits")[k + 4].bitwiseXOR(F.col(f"{b}.bits")[k + 4]))) for k in range(4)), F.lit(0))
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * PERCENT
    return sizes & (differing <= BINS - LEAST_AGREEING)


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``.

    A bitmap of the hashed ids, of a fixed size, is sent to every task first, so that the
    join on the ids themselves shuffles few texts that it then drops.
    """
    ids = ids.checkpoint()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)) + 1
    part, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = ids.select(part.alias("_part"), bit.alias("bit")).repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.join(F.broadcast(marks), (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
    return marked.join(ids, "doc_id", "left_semi")


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets (id, shingles) of the documents whose doc_id is in ``ids``."""
    return _wanted(docs, ids).mapInArrow(_set_batches, "id long, shingles array<long>").checkpoint()


def _linked(a: str, b: str) -> Column:
    """Whether two full shingle sets are similar enough."""
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * PERCENT


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are links."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.where(_linked("set_a", "set_b")).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents that share most of their five-word shingles.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns a row
    per doc_id: n_shingles, component_id (the smallest doc_id reachable through
    links of similarity 0.75 or more, itself included), kept (doc_id is it).

    Null, empty and blank texts have no shingles and link with nothing. A text of
    fewer than five words is one shingle. Rows that repeat a doc_id are versions of one
    document, which links through any of them and reports the largest set; rows
    without doc_id are left out. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
    schema = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, bits array<long>"
    sketched = docs.mapInArrow(_sketch_batches, schema).checkpoint()
    classes = sketched.groupBy("set_1", "set_2", "n_shingles").agg(F.min("doc_id").alias("rep"))
    reps = sketched.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "bands", "bits").checkpoint()
    profile = reps.select("doc_id", "n_shingles", "bits")

    # Bands that several classes share, with their pivots: the smallest class, and the same few others
    # in all bands of a group. Most bands have one class, and drop out before pivots are sought.
    banded = reps.select(F.col("doc_id").alias("b"), F.explode("bands").alias("band"))
    several = banded.groupBy("band").agg(F.min("b").alias("first"), F.max("b").alias("last")).where("first < last")
    shared = banded.join(several.select("band"), "band").checkpoint()
    chosen = [F.min("b"), *[F.min_by("b", F.xxhash64("b", F.lit(k))) for k in range(PIVOTS - 1)]]
    pivots = shared.groupBy("band").agg(F.array_distinct(F.array(*chosen)).alias("pivots"))
    pairs = shared.join(pivots, "band").select("b", F.explode("pivots").alias("to")).where("b <> to").select(F.least("b", "to").alias("a"), F.greatest("b", "to").alias("b")).distinct()
    pairs = pairs.join(profile.alias("x"), F.col("a") == F.col("x.doc_id")).join(profile.alias("y"), F.col("b") == F.col("y.doc_id")).where(_alike("x", "y"))
    links = _confirmed(pairs.select("a", "b").checkpoint(), docs).checkpoint()
    groups = components(links)

    # What a band still holds apart: members outside the band's first group meet all others of other
    # groups. Only those with a possible partner take part, and their sets come along, so that nothing
    # but links is ever written, however many members just miss the threshold.
    own = shared.select("band", "b").join(groups.toDF("b", "own"), "b", "left").withColumn("own", F.coalesce("own", "b"))
    several = own.groupBy("band").agg(F.min("own").alias("pivot"), F.max("own").alias("last")).where("pivot < last").drop("last")
    sides = own.join(several, "band").checkpoint().join(profile.withColumnRenamed("doc_id", "b"), "b")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.own") != F.col("y.own")) & _alike("x", "y")
    outside = sides.where("own <> pivot").alias("x").join(sides.alias("y"), apart, "left_semi").checkpoint()
    if not outside.isEmpty():
        others = sides.alias("x").join(outside.alias("y"), apart, "left_semi").checkpoint()
        sets = _sets(docs, outside.select("b").union(others.select("b")).distinct().toDF("doc_id")).withColumnRenamed("id", "b")
        met = outside.join(sets, "b").alias("x").join(others.join(sets, "b").alias("y"), apart & _linked("x.shingles", "y.shingles"))
        last = met.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).checkpoint()
        if not last.isEmpty():
            groups = components(groups.union(last))

    members = sketched.select("doc_id", "n_shingles", "set_1", "set_2").join(classes, ["set_1", "set_2", "n_shingles"])
    members = members.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"))
    found = docs.select("doc_id").join(members, "doc_id", "left").groupBy("doc_id").agg(F.coalesce(F.max("n_shingles"), F.lit(0)).alias("n_shingles"), F.coalesce(F.min("component_id"), F.col("doc_id")).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(load(spark, base_dir, "documents"))
