"""Remove later copies of long byte strings across documents.

Every suffix of the corpus that agrees in its first 50 bytes with a suffix of an earlier
document starts a copy. Only those 50 bytes matter, so no longest previous factors are
computed: equal 50-byte strings are grouped by their hashes and compared with the
group's smallest doc_id. Doing so for every suffix would cost many times the corpus, so
it takes two steps:

1. Every 50-byte string has an anchor, the 20-byte string in it with the least hash
   (the last of equals). Neighbouring strings mostly share one, so each text falls into
   short stretches of strings with the same anchor. Only one row per stretch is sorted,
   by anchor, stretch and document. A stretch that an earlier document holds as well is
   a copy as a whole. One whose anchor occurs in other surroundings is left for step 2,
   and all others (most of a corpus) occur once.
2. The bytes of the stretches left over are dealt by anchor, and cut into single suffixes
   only there, since these are many times as large. Equal strings have the same anchor, so
   they meet; those whose group begins in an earlier document start a copy.

The sort is by ranges, so a passage that very many documents share spreads over tasks.
At the edge of a range or batch, stretches go to step 2, which decides exactly. What is
dealt anew in step 2 is one row per stretch and anchor with different surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.sources.tables import load

LENGTH = 50
ANCHOR = 20

_SPANS = "array<struct<digest:long,start:long,end:long,copied:long>>"


class Stretches(NamedTuple):
    """Stretches of strings with one anchor: the text's number, the first and last start,
    the hashes of the anchor and (56 bits) of all bytes that the strings cover."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    cover: np.ndarray


def stretches(chunk: texts.Chunk) -> Stretches:
    size = len(chunk.data)
    if size < LENGTH:
        return Stretches(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    spans = texts.Spans(chunk.data)
    grams = spans.rolling(ANCHOR)
    # Place of the least hash in every window, by doubling; equal hashes: the later place.
    least, place, width, need = grams, np.arange(len(grams), dtype=np.int32), 1, LENGTH - ANCHOR + 1
    while width < need:
        step = min(width, need - width)
        right = least[step:] <= least[:-step]
        least, place = np.where(right, least[step:], least[:-step]), np.where(right, place[step:], place[:-step])
        width += step
    lengths = np.diff(chunk.offsets)
    inside = np.zeros(size + 1, dtype=np.int32)
    whole = lengths >= LENGTH
    np.add.at(inside, chunk.offsets[:-1][whole], 1)
    np.add.at(inside, chunk.offsets[1:][whole] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[: len(place)]))
    places = place[starts]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(opens)
    first, last = starts[at], starts[np.append(at[1:], len(starts)) - 1] if len(at) else starts[:0]
    owner = np.searchsorted(chunk.offsets, first, side="right") - 1
    return Stretches(owner, first, last, grams[places[at]], spans.hashes(first, last + LENGTH) >> np.uint64(8))


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per stretch. Hashes don't compress, so ``key`` holds 40 bits of the anchor's and
    the first 24 of the cover's, ``rest`` the other 32."""
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            found = stretches(chunk)
            key = found.anchor >> np.uint64(24) << np.uint64(24) | found.cover >> np.uint64(32)
            ids = batch.column(0).take(pa.array(found.owner + chunk.first))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(found.cover.astype(np.uint32).view(np.int32)), ids], names=["key", "rest", "doc_id"])


def _sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in suffix order: those that are copies, and those left for single suffixes."""
    for batch in batches:
        key, rest, doc = (batch.column(k).to_numpy() for k in range(3))
        if not len(key):
            continue
        anchor, cover = key >> 24, (key & 0xFFFFFF) << 32 | rest.view(np.uint32).astype(np.int64)
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_cover = new_anchor | np.concatenate([[True], cover[1:] != cover[:-1]])
        run = np.flatnonzero(new_cover)[np.cumsum(new_cover) - 1]
        copied = doc > doc[run]
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, new_cover) > 1
        several[[0, -1]] = True
        left = new_cover & several[group]
        keep = copied | left
        yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(cover[keep]), pa.array(copied[keep])], names=["doc_id", "cover", "copied"])


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copied runs of stretches, without bytes, and the stretches left over, with theirs."""
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            found = stretches(chunk)
            ids = batch.column(0).slice(chunk.first, len(chunk)).to_numpy()
            whole = _listed(found, batch.column(2), chunk)
            left = np.flatnonzero(_listed(found, batch.column(3), chunk) & ~whole)
            same = whole[1:] & whole[:-1] & (found.owner[1:] == found.owner[:-1])
            opens, closes = whole.copy(), whole.copy()
            opens[1:] &= ~same
            closes[:-1] &= ~same
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
            owner = np.concatenate([found.owner[opens], found.owner[left]])
            first = np.concatenate([found.first[opens], found.first[left]])
            end = np.concatenate([found.last[closes], found.last[left]]) + LENGTH
            # Copied runs need no company; their documents' ids spread them.
            anchor = np.concatenate([ids[found.owner[opens]], found.anchor[left].view(np.int64)])
            sizes = np.where(np.arange(len(first)) < len(opens), 0, end - first)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            data = chunk.data[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], sizes)]
            pieces = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
            base = chunk.offsets[owner]
            columns = [ids[owner], _digests(chunk)[owner], first - base, end - base, anchor]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pieces], names=["doc_id", "digest", "start", "end", "anchor", "piece"])


def _digests(chunk: texts.Chunk) -> np.ndarray:
    return texts.Spans(chunk.data).hashes(chunk.offsets[:-1], chunk.offsets[1:]).view(np.int64)


def _listed(found: Stretches, column: pa.Array, chunk: texts.Chunk) -> np.ndarray:
    """Which stretches are in their text's list of covers."""
    lists = column.slice(chunk.first, len(chunk))
    sizes = np.array([0 if x is None else x for x in lists.value_lengths().to_pylist()], dtype=np.int64)
    covers = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    key = lambda owner, cover: texts.mix(cover + np.uint64(1)) ^ texts.mix(owner.astype(np.uint64) + np.uint64(7))
    return np.isin(key(found.owner, found.cover), key(np.repeat(np.arange(len(chunk)), sizes), covers))


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            lists = batch.column(2).slice(chunk.first, len(chunk))
            sizes = np.array([0 if x is None else x for x in lists.value_lengths().to_pylist()], dtype=np.int64)
            owner = np.repeat(np.arange(len(chunk)), sizes)
            digest, start, end, copied = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            # Rows that repeat a doc_id get each other's spans, too.
            own = digest == _digests(chunk)[owner]
            start, end, copied = start[own] + chunk.offsets[owner[own]], end[own] + chunk.offsets[owner[own]], copied[own]
            change = np.zeros(len(chunk.data) + 1, dtype=np.int32)
            np.add.at(change, start[copied == 0], 1)
            np.add.at(change, end[copied == 0], -1)
            for k in range(LENGTH - ANCHOR + 1):
                single = start[copied >> k & 1 == 1] + k
                np.add.at(change, single, 1)
                np.add.at(change, single + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans, kept = [], []
            for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].astype(np.int8), [0]]))).tolist()
                spans.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                kept.append(chunk.data[a:b][~gone[a:b]].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(chunk.offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])


def drop_copied_strings(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that an earlier one holds, too.

    ``docs`` has doc_id (long) and text; other columns are ignored. A byte goes when it
    lies in a 50-byte string that also occurs in a document with a smaller doc_id; texts
    are judged as given. Returns a row per input row: doc_id, n_bytes (of the text in
    UTF-8), removed (spans of bytes: start, end), kept (the other bytes).

    A null text is empty; texts under 50 bytes are never cut. Rows that repeat a doc_id
    are one document: they aren't copies of each other, and what is found for one is
    removed from all that hold it. Rows without doc_id are left out. An empty table gives
    an empty result.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
    rows = docs.mapInArrow(_stretch_batches, "key long, rest int, doc_id long")
    order = ["key", "rest", "doc_id"]
    judged = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_sorted_batches, "doc_id long, cover long, copied boolean")
    lists = judged.groupBy("doc_id").agg(F.collect_set(F.when(F.col("copied"), F.col("cover"))).alias("whole"), F.collect_set(F.when(~F.col("copied"), F.col("cover"))).alias("open"))
    pieces = docs.join(lists, "doc_id", "left").select("doc_id", "text", "whole", "open").mapInArrow(_piece_batches, "doc_id long, digest long, start long, end long, anchor long, piece binary")
    # Each string of a piece by its number; none for copied runs, whose pieces are empty.
    place = ["anchor", "doc_id", "digest", "start", "end"]
    number = F.explode_outer(F.when(F.length("piece") > 0, F.sequence(F.lit(0), F.length("piece") - LENGTH)))
    strings = pieces.repartition("anchor").select(*place, "piece", number.alias("k")).select(*place, "k", F.xxhash64(F.substring("piece", F.col("k") + 1, F.lit(LENGTH))).alias("string"))
    first = F.min("doc_id").over(Window.partitionBy("anchor", "string"))
    copies = strings.withColumn("first", first).where("k IS NULL OR doc_id > first")
    # The copied strings of a piece as bits; 0 stands for all of it.
    spans = copies.groupBy(*place).agg(F.coalesce(F.bit_or(F.expr("shiftleft(1L, k)")), F.lit(0).cast("long")).alias("copied"))
    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "start", "end", "copied")).cast(_SPANS).alias("spans"))
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_cut_batches, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def documents_without_copied_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What copied strings take from every document, and a digest of the rest."""
    cut = drop_copied_strings(load(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
