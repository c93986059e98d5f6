"""From raw documents to a training mix, in five stages.

Every stage reads what the one before has written, and takes (spark, docs, base_dir):
``docs`` has the columns of the documents table, ``base_dir`` holds the other tables.

Null, empty and blank texts pass all stages but the last, which takes no words of them.
Rows without doc_id are never taken for copies, and count as one document in the mix. Rows that
repeat a doc_id stand or fall together. Empty tables give empty results. Further columns are
kept, but for those that a stage itself adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm.decontaminate import contamination, contamination_report
from lakeshot.llm.lines import drop_copied_lines
from lakeshot.llm.minhash import near_duplicates
from lakeshot.llm.mixing import WORD, mix
from lakeshot.llm.toxicity import THRESHOLD, scorer
from lakeshot.session import new_work_dir
from lakeshot.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    return docs.where(scorer(docs, load(spark, base_dir, "labels"))(F.col("text")) < THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those that were nothing but copies go."""
    cut = drop_copied_lines(docs)
    changed = F.col("n_removed_lines") > 0
    kept = cut.where(~changed | F.col("text").rlike(WORD))
    return kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no considerable part of a benchmark."""
    report = contamination_report(contamination(docs, load(spark, base_dir, "benchmark")))
    return docs.join(report.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the mix, with the words that it takes of each (``taken``, repeats counted)."""
    added = ("size", "source_size", "target", "taken")
    docs = docs.drop(*added)
    taken = mix(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_doc")).agg(*[F.max(c).alias(c) for c in added])
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc"))).select(*docs.columns, *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results between them are written to the shared work folder."""
    docs, folder = load(spark, base_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
