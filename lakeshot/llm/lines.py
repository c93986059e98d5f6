"""Delete later copies of line runs that repeat within or across documents.

The lines of all documents are one sequence of line ids. Suffixes of the sequence are
ranked by prefix doubling: round ``k`` groups the places that agree in their next
``2^k`` lines, by joining two places of the round before. Such a group is an interval
of the suffix array whose common prefixes have at least that length, and its rank is
the group's first place in the corpus. Places that agree with no other drop out, so
rounds shrink quickly.

A run counts when it has at least ``min_words`` words. It is enough to look up, from
every line, the shortest run forwards and backwards that has so many: together they
cover every longer repeated run. A run of any length is two overlapping runs of a
power of two lines, whose ranks the rounds have given. Every line inside a run that
occurs earlier (in a smaller doc_id, or further up) is deleted; the first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshot.llm import texts
from lakeshot.session import written
from lakeshot.sources.tables import load

MIN_WORDS = 40
_BLANK = " \t\n\r\x0b\x0c"


def _line_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Lines that have words, numbered by text, with the lengths (in lines) of the shortest
    runs of enough words from each line on and up to each line; 0 where there is none."""
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            data = chunk.data
            cuts = np.unique(np.concatenate([chunk.offsets, np.flatnonzero(data == 10) + 1]))
            starts, ends = cuts[:-1], cuts[1:].copy()
            ends -= data[ends - 1] == 10
            inside = texts.SPACED[data]
            opens = inside.copy()
            opens[1:] &= ~inside[:-1]
            before = np.concatenate([[0], np.cumsum(opens)])
            # A word at the very start of a text that follows another without a gap opens there, too.
            edges = chunk.offsets[1:-1]
            edges = np.unique(edges[(edges > 0) & (edges < len(data))])
            joined = edges[inside[edges] & inside[edges - 1]]
            count = before[ends] - before[starts] + np.isin(starts, joined)
            keep = count > 0
            starts, ends, count = starts[keep], ends[keep], count[keep]
            owner = np.searchsorted(chunk.offsets, starts, side="right") - 1
            bounds = np.searchsorted(owner, np.arange(len(chunk) + 1))
            total, at = np.concatenate([[0], np.cumsum(count)]), np.arange(len(count))
            onward = np.searchsorted(total, total[:-1] + min_words) - at
            onward[at + onward > bounds[owner + 1]] = 0
            back = at + 1 - (np.searchsorted(total, total[1:] - min_words, side="right") - 1)
            back[(total[1:] < min_words) | (at + 1 - back < bounds[owner])] = 0
            columns = [at - bounds[owner], texts.Spans(data).hashes(starts, ends).view(np.int64), ends - starts, onward, back]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + chunk.first)), *map(pa.array, columns)], names=["doc_id", "line", "hash", "bytes", "onward", "back"])


def _ranked(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key occurs more than once, with the first place that has it as ``rank``.

    Never a broadcast join: those of many small rounds would pile up in the driver's memory."""
    first = rows.groupBy(*key).agg(F.min("place").alias("rank"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(first.hint("merge"), list(key)).drop(*key)


def copied_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that occur earlier: (doc_id, line, lines), counting lines that have
    words from 0. Overlapping runs stand for a longer one."""
    rows = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    lines = rows.mapInArrow(lambda b: _line_batches(b, min_words), "doc_id long, line long, hash long, bytes long, onward long, back long")
    ranks = written(_ranked(lines.withColumn("place", F.struct("doc_id", "line")), "hash", "bytes"), "lines")
    runs = ranks.select("doc_id", F.explode(F.array(F.struct("line", F.col("onward").alias("lines")), F.struct((F.col("line") - F.col("back") + 1).alias("line"), F.col("back").alias("lines")))).alias("run"))
    runs = written(runs.select("doc_id", "run.*").where("lines > 0").distinct(), "lines")
    longest = runs.agg(F.max("lines")).first()[0] or 0
    ranks, found, length = ranks.select("doc_id", "line", "rank"), [], 1
    while length <= longest:
        own = runs.where((F.col("lines") >= length) & (F.col("lines") < 2 * length)).withColumn("second", F.col("line") + F.col("lines") - length)
        own = own.join(ranks.withColumnRenamed("rank", "head").hint("merge"), ["doc_id", "line"]).join(ranks.toDF("doc_id", "second", "tail").hint("merge"), ["doc_id", "second"])
        own = written(own.select("lines", "head", "tail", F.struct("doc_id", "line").alias("place"), F.col("lines").alias("size")), "lines")
        found.append(written(_ranked(own, "head", "tail", "lines").where("place > rank").select("place.doc_id", "place.line", F.col("size").alias("lines")), "lines"))
        if 2 * length <= longest:
            after = ranks.select("doc_id", (F.col("line") - length).alias("line"), F.col("rank").alias("tail"))
            double = ranks.withColumnRenamed("rank", "head").join(after.hint("merge"), ["doc_id", "line"])
            ranks = written(_ranked(double.select("head", "tail", F.struct("doc_id", "line").alias("place")), "head", "tail").select("place.doc_id", "place.line", "rank"), "lines")
        length *= 2
    return reduce(DataFrame.union, found) if found else runs


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("removed", T.IntegerType()))
def _without(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for whole, spans in zip(text, runs):
        if whole is None or spans is None:
            out.append((None, 0))
            continue
        kept, number, removed = [], 0, 0
        gone = {at for span in spans for at in range(span["line"], span["line"] + span["lines"])}
        for line in whole.split("\n"):
            if line.strip(_BLANK):
                number += 1
                if number - 1 in gone:
                    removed += 1
                    continue
            kept.append(line)
        out.append(("\n".join(kept), removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def drop_copied_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated line runs.

    ``docs`` has doc_id (long) and text, and any other columns but n_removed_lines,
    which is replaced. Returns all columns, with what is left of the text, and
    n_removed_lines.

    Repeated runs of fewer than ``min_words`` words are kept on purpose, however often
    they occur: short lines such as headings and list items recur in unrelated texts.

    Lines end at newlines and are equal when their bytes are; lines without words are
    neither counted nor deleted. Null texts stay null. Of rows that repeat a doc_id the
    copies can't be told apart: runs found in any are deleted from all. Rows without
    doc_id stay as they are. An empty table gives an empty result.
    """
    docs = docs.drop("n_removed_lines")
    runs = copied_runs(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_words)
    runs = runs.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("line", "lines")).alias("_runs"))
    rows = docs.join(runs, F.col("doc_id") == F.col("_doc"), "left")
    copied = F.col("_runs").isNotNull()
    rows = rows.withColumn("_left", _without(F.when(copied, F.col("text")), "_runs"))
    text = F.when(copied, F.col("_left.text")).otherwise(F.col("text")).alias("text")
    return rows.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns], F.when(copied, F.col("_left.removed")).otherwise(0).alias("n_removed_lines"))


def documents_without_copied_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return drop_copied_lines(load(spark, base_dir, "documents").select("doc_id", "text"))
