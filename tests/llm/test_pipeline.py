"""The stages of the corpus pipeline on made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, size int, taken string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and a benchmark, and documents of which 0 to 59 are toxic, 100 and 101 near copies, 102 a benchmark passage."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, copied = text(40), text(200)
    rows = [(k, text(20) + (" made-up-slur " if k < 60 else " ") + text(20)) for k in range(100)]
    rows += [(100, copied), (101, copied + " end"), (102, passage), (103, None), (104, ""), (105, " \n "), (None, text(9)), (None, text(9)), (106, "twice here"), (106, "twice here")]
    docs = spark.createDataFrame([(i, t, "en", "ab"[k % 2], len(t or ""), 1, "x") for k, (i, t) in enumerate(rows)], DOCS)
    spark.createDataFrame([(k, 1, int(k < 60)) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs.cache()


@pytest.mark.parametrize(
    "stage, gone",
    [
        (corpus_pipeline.drop_toxic, set(range(60))),
        (corpus_pipeline.drop_repeated_lines, set()),
        (corpus_pipeline.drop_near_duplicates, {101}),
        (corpus_pipeline.drop_contaminated, {102}),
        (corpus_pipeline.mix_sources, {103, 104, 105}),
    ],
)
def test_stages_drop_what_they_are_for_and_keep_the_rest(spark, tables, stage, gone):
    folder, docs = tables
    found, given = stage(spark, docs, folder), docs.collect()
    assert set(docs.columns) <= set(found.columns) and len(set(found.columns)) == len(found.columns)
    kept = [r.doc_id for r in found.collect()]
    if stage is corpus_pipeline.mix_sources:
        assert not gone & set(kept) and set(kept) <= {r.doc_id for r in given}
    elif stage is corpus_pipeline.drop_repeated_lines:
        assert len(kept) >= len(given) - 3  # null and blank texts have no line to lose
    else:
        assert sorted(kept, key=str) == sorted((r.doc_id for r in given if r.doc_id not in gone), key=str)
    assert stage(spark, docs.limit(0), folder).count() == 0
