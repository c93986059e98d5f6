"""Toxicity scores by weak supervision.

Voters are words and word beginnings that labelled toxic texts use more than clean
ones; each votes on a text by occurring in it. A generative label model learns how
often every voter fires on toxic and on clean texts, with the given labels as one
more, fallible voter, and shares the weight of voters that fire together beyond what
the label explains. A linear classifier is then trained on the model's posterior
labels and scores every text.

Labels are read from training rows alone; a fixed quarter of the documents is held
out for measuring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.session import checkpoint_root
from lakeshot.sources.tables import load

MAX_LABELLED = 20_000
MAX_CANDIDATES = 50_000
MAX_VOTERS = 512
THRESHOLD = 0.3
#: A voter occurs this many times as often in toxic texts as in clean ones.
LEAST_LIFT = 8
#: Word beginnings that vote, in bytes of UTF-8.
BEGINNINGS = (4, 5, 6, 7, 8)


def held_out() -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _patterns(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word and word beginning."""
    found = texts.words(chunk, texts.ALPHANUMERIC)
    owner = np.repeat(np.arange(len(chunk)), np.diff(found.bounds))
    hashes, owners = [found.hashes], [owner]
    for size in BEGINNINGS:
        long_enough = found.ends - found.starts > size
        starts = found.starts[long_enough]
        hashes.append(found.spans.hashes(starts, starts + size) ^ np.uint64(size))
        owners.append(owner[long_enough])
    return np.concatenate(hashes), np.concatenate(owners)


class _Lookup:
    """Positions of hashes in a small sorted table."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[table >> np.uint64(48)] = True

    def hits(self, chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, table position) pairs of a chunk."""
        hashes, owners = _patterns(chunk)
        near = self.maybe[hashes >> np.uint64(48)]
        hashes, owners = hashes[near], owners[near]
        at = np.minimum(np.searchsorted(self.table, hashes), max(len(self.table) - 1, 0))
        same = self.table[at] == hashes if len(self.table) else np.zeros(0, dtype=bool)
        pairs = np.unique(owners[same] * len(self.table) + at[same]) if same.any() else np.zeros(0, np.int64)
        return pairs // max(len(self.table), 1), pairs % max(len(self.table), 1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in texts.chunks(batch.column(0)):
            hashes, owners = _patterns(chunk)
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            fresh = np.ones(len(hashes), dtype=bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            patterns, counts = np.unique(hashes[fresh], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns.view(np.int64)), pa.array(counts)], names=["pattern", "n"])


def _votes(sample: DataFrame, table: np.ndarray) -> DataFrame:
    """Sample rows as (toxic, fired): positions of the patterns that occur."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(table)
        for batch in batches:
            for chunk in texts.chunks(batch.column(0)):
                owners, fired = lookup.hits(chunk)
                offsets = np.searchsorted(owners, np.arange(len(chunk) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(chunk.first, len(chunk)), pa.ListArray.from_arrays(offsets, fired.astype(np.int32))], names=["toxic", "fired"])

    return sample.mapInArrow(vote, "toxic int, fired array<int>")


def label_model(votes: np.ndarray, labels: np.ndarray, count: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of the toxic class for each row of 0/1 ``votes``, which stands for ``count`` texts."""
    posterior = np.where(labels > 0, 0.95, 0.05).astype(np.float32)
    for _ in range(rounds):
        toxic, clean = count * posterior, count * (1 - posterior)
        p, q = toxic.sum() + 1, clean.sum() + 1
        on_toxic, on_clean = (toxic @ votes + 0.1) / (p + 1), (clean @ votes + 0.1) / (q + 1)
        # Voters that fire together more than the class explains share one voice.
        rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        rest *= np.sqrt(count)[:, None]
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-6
        together = np.abs(rest.T @ rest) / np.outer(scale, scale)
        voice = 1 / np.maximum(1, np.where(together > 0.2, together, 0).sum(axis=1))
        fires, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        right = np.clip([(toxic @ labels) / p, (clean @ (1 - labels)) / q], 0.9, 0.99)
        given = np.where(labels > 0, np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1]))
        odds = np.log(p / q) + given + votes @ (voice * (fires - silent)) + (voice * silent).sum()
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, count: np.ndarray, rounds: int = 500, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=np.float32)]).astype(np.float32)
    weights, square = np.zeros(x.shape[1], dtype=np.float32), np.full(x.shape[1], 1e-8, dtype=np.float32)
    for _ in range(rounds):
        slope = x.T @ (count * (1 / (1 + np.exp(-(x @ weights))) - target)) / count.sum()
        slope[:-1] += penalty * weights[:-1]
        square += slope**2
        weights -= 0.5 * slope / np.sqrt(square)
    return weights


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_voters: int = MAX_VOTERS) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (sorted hashes) and weights of the classifier.

    Learns from at most ``max_labelled`` labelled training documents, taken by the
    hash of their ids. Voters are chosen among the patterns of at least one in 200 of the
    toxic ones, the ``MAX_CANDIDATES`` most frequent of them. Without both toxic and clean ones among them there are no
    patterns, and every text scores 0.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).join(known, "doc_id").select("text", "toxic").checkpoint()
    toxic, clean = (sample.where(F.col("toxic") == k).count() for k in (1, 0))
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.array([-np.inf])
    seen = sample.where("toxic = 1").select("text").mapInArrow(_document_counts, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    rows = seen.where(F.col("n") >= max(2, toxic // 200)).orderBy(F.desc("n"), "pattern").limit(MAX_CANDIDATES).collect()
    table = np.sort(np.array([r.pattern for r in rows], dtype=np.int64).view(np.uint64))
    if not len(table):
        return table, np.array([-np.inf])
    counts = np.zeros((2, len(table)))
    for r in _votes(sample, table).select("toxic", F.explode("fired").alias("at")).groupBy("toxic", "at").count().collect():
        counts[r.toxic, r["at"]] = r["count"]
    # Evidence that a pattern is toxic: its smoothed log-odds, by its use.
    odds = np.log((counts[1] + 0.1) / (toxic + 1)) - np.log((counts[0] + 0.5) / (clean + 1))
    worth = np.where(odds >= np.log(LEAST_LIFT), counts[1] * odds, 0)
    best = np.argsort(-worth, kind="stable")[:max_voters]
    table = np.sort(table[best[worth[best] > 0]])
    rows = _votes(sample, table).groupBy("toxic", "fired").count().collect()
    votes = np.zeros((len(rows), len(table)), dtype=np.float32)
    for k, r in enumerate(rows):
        votes[k, r.fired] = 1
    labels, count = (np.array([r[k] for r in rows], dtype=np.float32) for k in ("toxic", "count"))
    return table, fit_linear(votes, label_model(votes, labels, count), count)


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A column function from text to its score, learned by :func:`fit`."""
    checkpoint_root(docs.sparkSession)
    table, weights = fit(docs, labels)

    def score(text: pa.Array) -> pa.Array:
        lookup, out = _Lookup(table), np.full(len(text), weights[-1], dtype=np.float64)
        for chunk in texts.chunks(text) if len(table) else ():
            owners, fired = lookup.hits(chunk)
            out[chunk.first : chunk.first + len(chunk)] += np.bincount(owners, weights[fired], minlength=len(chunk))
        return pa.array(np.exp(-np.logaddexp(0, -out)))

    scored = F.arrow_udf(score, "double")
    return lambda text: scored(F.encode(text, "UTF-8"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document for toxicity.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); other columns
    are ignored, and a score depends on the text alone. Returns a row per input row:
    doc_id, held_out, score (0 to 1), predicted (1 from ``threshold`` on).

    Null and empty texts are scored as texts without any voter. Labels that are null
    or neither 0 nor 1 are ignored; repeated labels of a document count once. Without
    usable labels every score is 0. An empty table gives an empty result.
    """
    scored = docs.select(F.col("doc_id"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), scorer(docs, labels)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return toxicity_scores(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))
