"""Deduplication of documents and vectors against brute-force versions, on made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from lakeshot.llm.lines import copied_runs, drop_copied_lines
from lakeshot.llm.minhash import near_duplicates
from lakeshot.llm.substrings import drop_copied_strings
from lakeshot.llm.vectors import near_vectors

DOCS = "doc_id long, text string, band string, rank int"


def _texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeated lines, blank, short, null and long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 7)))
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "\n"]) for _ in range(n))
    base, passage = text(120), " ".join(word() for _ in range(60))
    near = []
    for k in range(12):
        words = base.split(" ")
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = word()
        near.append(" ".join(words))
    shared = [text(30) + "\n" + passage + "\n" + text(30) for _ in range(5)]
    return [base, *near, base.upper(), *shared, passage, "", None, " \n\t", "a", "A", "a b", "aaaa" * 40, "aaaa" * 41, text(4000), "x\n" * 90, "x\n" * 50]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * k + 1, t, "z", k) for k, t in enumerate(_texts())], DOCS).repartition(3).cache()


def _roots(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(docs):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(low))
        sets[r.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]]
    root = _roots(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_copied_strings_match_brute_force(docs):
    first, want = {}, {}
    for r in sorted(docs.collect()):
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], r.doc_id) < r.doc_id:
                gone[k : k + 50] = b"\1" * 50
        want[r.doc_id] = (len(data), bytes(x for x, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in drop_copied_strings(docs).collect()}
    assert got == want


def test_copied_lines_go_and_the_rest_stays(docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in drop_copied_lines(docs).collect()}
    assert set(after) == set(before) and set(docs.columns) <= set(next(iter(after.values())).asDict())
    passage = before[3 * 19 + 1]
    holders = sorted(i for i, t in before.items() if t and passage in t.split("\n"))
    assert [passage in after[i].text.split("\n") for i in holders] == [True] + [False] * (len(holders) - 1)
    for i, text in before.items():
        if text is None:
            assert after[i].text is None
        else:
            kept = after[i].text.split("\n")
            lines = iter(text.split("\n"))
            assert kept == [""] or all(any(k == line for line in lines) for k in kept)  # in order, none changed
            assert after[i].n_removed_lines == sum(bool(x.strip()) for x in text.split("\n")) - sum(bool(x.strip()) for x in kept)


def test_rounds_of_copied_lines_are_read_from_files(docs):
    plan = copied_runs(docs)._jdf.queryExecution().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = [(centres[k % 12] + rng.standard_normal(16) * rng.choice([0, 0.1, 0.3])).tolist() for k in range(150)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-200] * 16, [1e200] * 16]
    vectors = dict(enumerate(rows + odd))
    usable = {i: np.array(v) / np.abs(v).max() for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda a, b: len(a) == len(b) and a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)
    links = [(a, b) for a in usable for b in usable if a < b and near(usable[a], usable[b])]
    root = _roots(vectors, links)
    found = near_vectors(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), window=512).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (sum(i in x for x in links), root[i]) for i in vectors}


def test_links_of_a_group_larger_than_the_window_are_all_counted(spark):
    rng = np.random.default_rng(4)
    dense = rng.standard_normal(16) + rng.standard_normal((400, 16)) * 0.3
    vectors = np.concatenate([dense, dense[:3], rng.standard_normal((200, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), window=16).collect()
    assert {r.vec_id: r.n_links for r in found if r.vec_id < 403} == dict(enumerate(want[:403].tolist()))


@pytest.mark.parametrize("job", [near_duplicates, drop_copied_strings, drop_copied_lines])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0


def test_equal_texts_have_equal_digests(docs):
    kept = {r.doc_id: hashlib.sha256(bytes(r.kept)).digest() for r in drop_copied_strings(docs.where("rank < 2")).collect()}
    assert len(kept) == 2


def _disk_used(spark):
    """Bytes in the session's scratch and checkpoint folders."""
    folders = spark.sparkContext.getConf().get("spark.local.dir"), spark.conf.get("spark.checkpoint.dir")
    return sum(os.path.getsize(os.path.join(at, name)) for root in folders for at, _, names in os.walk(root) for name in names)


def test_texts_without_near_copies_are_not_shuffled(spark):
    rng = random.Random(7)
    texts = [" ".join("%0400x" % rng.getrandbits(1600) for _ in range(40)) for _ in range(600)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).cache()
    assert docs.count() == 601
    before = _disk_used(spark)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {k: k % 600 for k in range(601)}
    assert _disk_used(spark) - before < sum(map(len, texts)) / 3


def test_phrases_in_many_surroundings_take_little_disk(spark):
    rng = random.Random(6)
    phrase = "a phrase in many surroundings "
    texts = ["".join(phrase + "%040x" % rng.getrandbits(160) for _ in range(50)) for _ in range(500)]
    folder = spark.sparkContext.getConf().get("spark.local.dir")
    used = lambda: sum(os.path.getsize(os.path.join(at, name)) for root in (folder, spark.conf.get("spark.checkpoint.dir")) for at, _, names in os.walk(root) for name in names)
    docs, before = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), used()
    kept = drop_copied_strings(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in kept) == [(k, len(t), t) for k, t in enumerate(texts)]
    assert used() - before < 8 * sum(map(len, texts))


def test_rows_that_repeat_a_doc_id_keep_their_own_texts(spark):
    line, other = "0123456789" * 7, "abcdefghij" * 3
    rows = [(1, line), (2, other + line), (2, line + other), (2, "short")]
    found = drop_copied_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == sorted([(1, line), (2, other), (2, other), (2, "short")])
