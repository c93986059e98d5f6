"""Find benchmark passages in training texts with a positional inverted index.

A benchmark item occurs in a document where 13 of its words stand in a row (a
shorter item: all of them). The index holds, for the terms that matter, every
document's positions. Which terms matter is decided by counts over all documents:
for every 13-word window the two rarest of its terms are looked up, their position
lists are shifted by the terms' offsets in the item and intersected, and only places
where the lists meet are compared word by word with the document.

Benchmarks are read in slices of a bounded number of words, so that what tasks hold
of them stays small whatever their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.session import checkpoint_root
from lakeshot.sources.tables import load

WINDOW_WORDS = 13
SLICE_WORDS = 500_000
#: A document is contaminated when one in so many of its words is hit.
HIT_SHARE = 20


@dataclass
class _Slice:
    """Some items: their ids and word hashes."""

    ids: list
    words: list[np.ndarray]

    def terms(self) -> np.ndarray:
        return np.unique(np.concatenate(self.words))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            found = texts.words(chunk, texts.ALPHANUMERIC)
            hashes = pa.ListArray.from_arrays(found.bounds.astype(np.int32), found.hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), hashes], names=["item_id", "terms"])


def _slices(benchmark: DataFrame, slice_words: int) -> Iterator[_Slice]:
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8")).mapInArrow(_item_words, "item_id string, terms array<long>")
    ids, words, size = [], [], 0
    for row in rows.where(F.size("terms") > 0).toLocalIterator():
        ids.append(row.item_id)
        words.append(np.array(row.terms, dtype=np.int64).view(np.uint64))
        size += len(words[-1])
        if size >= slice_words:
            yield _Slice(ids, words)
            ids, words, size = [], [], 0
    if ids:
        yield _Slice(ids, words)


def _known(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions in the sorted table, -1 where missing."""
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


def term_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of some terms occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for chunk in texts.chunks(batch.column(1)):
                at = _known(texts.words(chunk, texts.ALPHANUMERIC).hashes, terms)
                total += np.bincount(at[at >= 0], minlength=len(terms))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    out = np.zeros(len(terms), dtype=np.int64)
    for row in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.term] = row.n
    return out


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """The index: (term, doc_id, positions) for some terms, given as sorted hashes."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column(1)):
                found = texts.words(chunk, texts.ALPHANUMERIC)
                at = _known(found.hashes, terms)
                where = np.flatnonzero(at >= 0)
                owner = np.searchsorted(found.bounds, where, side="right") - 1
                order = np.lexsort((where, at[where], owner))
                where, owner, term = where[order], owner[order], at[where[order]]
                first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])])) if len(where) else np.zeros(0, np.int64)
                places = pa.ListArray.from_arrays(np.append(first, len(where)).astype(np.int32), (where - found.bounds[owner]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(term[first]), batch.column(0).take(pa.array(owner[first] + chunk.first)), places], names=["term", "doc_id", "positions"])

    return docs.mapInArrow(index, "term long, doc_id long, positions array<int>")


def _rarest(items: _Slice, counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Distinct (item, term, offset, other term, other offset): the two rarest terms of every window."""
    out = set()
    for k, words in enumerate(items.words):
        rank = np.array([counts[w] for w in words.tolist()])
        for start in range(max(1, len(words) - window + 1)):
            part = rank[start : start + window]
            a, *rest = (np.argsort(part, kind="stable")[:2] + start).tolist()
            b = rest[0] if rest else a
            out.add((k, int(words[a]), a, int(words[b]), b))
    return sorted(out)


def _occurrences(docs: DataFrame, items: _Slice, window: int) -> DataFrame:
    """Places to compare: (doc_id, places), each an item's number and where its first word would stand."""
    spark = docs.sparkSession
    terms = items.terms()
    rare = _rarest(items, dict(zip(terms.tolist(), term_counts(docs, terms).tolist())), window)
    anchors = np.unique(np.array([t for r in rare for t in (r[1], r[3])], dtype=np.uint64))
    number = {int(t): k for k, t in enumerate(anchors)}
    lookups = spark.createDataFrame([(k, number[a], i, number[b], j) for k, a, i, b, j in rare], "item int, term_1 long, offset_1 int, term_2 long, offset_2 int")
    index = postings(docs, anchors).checkpoint()
    one = index.toDF("term_1", "doc_id", "positions_1").join(lookups, "term_1")
    both = one.join(index.toDF("term_2", "doc_id", "positions_2"), ["term_2", "doc_id"])
    starts_1, starts_2 = F.transform("positions_1", lambda p: p - F.col("offset_1")), F.transform("positions_2", lambda p: p - F.col("offset_2"))
    met = both.select("doc_id", "item", F.explode(F.array_intersect(starts_1, starts_2)).alias("start"))
    return met.groupBy("doc_id").agg(F.collect_set(F.struct("item", "start")).alias("places"))


def _compare(items: _Slice, window: int):
    """Words of each document that lie inside an item's occurrence, and the items that occur."""

    def mark(own: np.ndarray, places: list[dict], hit: np.ndarray) -> set[int]:
        found = set()
        for place in places:
            item, start = items.words[place["item"]], place["start"]
            need, low, high = min(window, len(item)), max(0, -start), min(len(item), len(own) - start)
            if high - low < need:
                continue
            same = np.concatenate([[0], (own[start + low : start + high] == item[low:high]).astype(np.int8), [0]])
            edges = np.flatnonzero(np.diff(same))
            for a, b in zip(edges[::2], edges[1::2]):
                if b - a >= need:
                    hit[start + low + a : start + low + b] = True
                    found.add(place["item"])
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column(1)):
                found = texts.words(chunk, texts.ALPHANUMERIC)
                spans, names = [], []
                for k, places in enumerate(batch.column(2).slice(chunk.first, len(chunk)).to_pylist()):
                    own = found.hashes[found.bounds[k] : found.bounds[k + 1]]
                    hit = np.zeros(len(own), dtype=bool)
                    items_found = mark(own, places, hit) if places else ()
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                    spans.append([{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])])
                    names.append([items.ids[i] for i in items_found if items.ids[i] is not None])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, len(chunk)),
                        pa.array(np.diff(found.bounds)),
                        pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                        pa.array(names, pa.list_(pa.string())),
                    ],
                    names=["doc_id", "n_words", "hits", "items"],
                )

    return compare


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slice_words: int = SLICE_WORDS) -> DataFrame:
    """Benchmark passages in every document.

    ``docs`` has doc_id (long) and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns a row per doc_id: n_words, hits (spans of words, first and last,
    inside occurrences of a window), items (ids of the items that occur, as strings).

    Words are runs of ASCII letters and digits or anything beyond ASCII, after
    lower-casing A-Z. Null and blank texts have no words and no hits. Items without
    words occur nowhere; a null item_id is hit but not named. Rows that repeat a
    doc_id count as one document, with the hits of all and the largest number of words. An empty benchmark leaves all documents clean; an empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
    schema = "doc_id long, n_words long, hits array<struct<first:int,last:int>>, items array<string>"
    parts = []
    for items in _slices(benchmark, slice_words):
        places = _occurrences(docs, items, window)
        parts.append(docs.join(places, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(_compare(items, window), schema))
    if not parts:
        none = docs.withColumn("places", F.lit(None).cast("array<struct<item:int,start:int>>"))
        parts = [none.mapInArrow(_compare(_Slice([], []), window), schema)]
    rows = reduce(DataFrame.union, parts).groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list("hits").alias("hits"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    # Hits of several slices may overlap: then every word is a span of its own, once.
    words = F.array_distinct(F.flatten(F.transform(F.flatten("hits"), lambda h: F.sequence(h["first"], h["last"]))))
    spans = F.when(F.size("hits") == 1, F.col("hits")[0]).otherwise(F.transform(F.array_sort(words), lambda w: F.struct(w.alias("first"), w.alias("last"))))
    return rows.withColumn("hits", spans)


def contamination_report(found: DataFrame) -> DataFrame:
    """Counts per document of :func:`contamination`, and whether it is contaminated:
    at least one in twenty of its words lies inside a benchmark passage."""
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    names = F.array_sort(F.array_distinct("items"))
    rows = found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"))
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(contamination(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark")))
