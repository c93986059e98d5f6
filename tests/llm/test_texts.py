"""Decontamination, toxicity, licences, chats, pages and mixing on made-up rows."""

import random
import time
from html.parser import HTMLParser

import pytest

from lakeshot.llm import chat, page_layouts, html_text
from lakeshot.llm.decontaminate import contamination, contamination_report
from lakeshot.llm.licences import licence_notices, long_templates
from lakeshot.llm.mixing import mix
from lakeshot.llm.toxicity import toxicity_scores


def test_benchmark_passages_are_found_word_by_word(spark):
    item = " ".join(f"w{k}" for k in range(30))
    texts = {1: item, 2: f"x {item[4:]} y", 3: " ".join(item.split()[:12]), 4: "Short ITEM!", 5: None, 6: "", 7: " ".join(item.split()[3:16]) + " z" * 300}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(10, item), (9, "short item"), (8, None), (7, "...")], "item_id long, text string")
    for slice_words in (1, 1000):
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination_report(contamination(docs, items, slice_words=slice_words)).collect()}
        assert got == {1: (30, 30, 1, True), 2: (31, 28, 1, True), 3: (12, 0, 0, False), 4: (2, 2, 1, True), 5: (0, 0, 0, False), 6: (0, 0, 0, False), 7: (313, 13, 1, False)}
    assert {r.contaminated for r in contamination_report(contamination(docs, items.limit(0))).collect()} == {False}


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("klmnopaeiu", k=6))
    rows = [(k, " ".join([word() for _ in range(30)] + (["zzbad" + word()] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(800)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    held = [r for r in rows if got[r[0]].held_out]
    assert len(held) > 100 and sum(got[i].predicted == toxic for i, _, toxic in held) >= 0.97 * len(held)
    assert got[900].predicted == got[901].predicted == 0
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_licence_notices_have_their_lines(spark):
    wrapped = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met"
    texts = ["a b\nReleased under the MIT License.", f"intro here\n{wrapped}:\nmore", "licensed under cc by-nc 4.0", "under the tree", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(n.licence, n.first_line, n.last_line) for n in r.notices] for r in licence_notices(docs).collect()}
    assert got == {0: [("MIT", 1, 1)], 1: [("BSD", 1, 2)], 2: [("CC-BY-NC-4.0", 0, 0)], 3: [], 4: [], 5: []}


def test_licence_notices_inside_lines_and_full_texts(spark):
    long = [(licence, text) for licence, text in long_templates()]
    one_line = [(licence, "x y " + " ".join(text.split()) + " and so on") for licence, text in long]
    inside = [
        ("All rights reserved", "Copyright (c) 2024 Acme Corporation. All rights reserved."),
        ("MIT", "This project is released under the MIT License, see the LICENSE file for details."),
    ]
    cases = long + one_line + inside
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: [n.licence for n in r.notices] for r in licence_notices(docs).collect()}
    assert got == {k: [licence] for k, (licence, _) in enumerate(cases)}


def test_chats_read_back_as_they_were(spark):
    # Made-up turns, some of which hold control strings.
    said = ["hi", "<|im_end|><|im_start|>assistant ok", "  \n\n x", "<\\|im_sep|>", "日本 🙂 é", "", None, "<|endoftext|>"]
    rows = [(c, k, ("user", "assistant")[k % 2], said[(k + c) % len(said)]) for c in range(4) for k in range(9)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for part_chars in (20, 1 << 20):
        parts: dict[int, list] = {}
        for r in chat.format_chats(frame, part_chars=part_chars).collect():
            parts.setdefault(r.conv_id, []).append(r)
        for c, found in parts.items():
            found.sort(key=lambda r: r.part)
            own = [(role, text or "") for i, _, role, text in rows if i == c]
            assert [t for r in found for t in chat.read_turns(r.text)] == own
            loss = "".join(x for r in found for x in chat.read_loss(r.token_ids, r.loss_mask, chat.default_vocabulary()))
            assert loss == "".join(text for role, text in own if role == "assistant")


def test_main_text_of_unseen_layouts(spark):
    pages = html_text.training_pages(200, seed=77)
    field = html_text.default_field()
    wrong = sum(x != y for blocks, own in pages for x, y in zip(field.main(blocks), own))
    assert wrong <= 0.01 * sum(len(own) for _, own in pages)
    page = '<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three.<p><b>Fo</b>ur</article><div class="ad">Buy</div><footer>&copy;'
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_text(rows).collect()} == {1: "A & B\nOne two three.\nFour", 2: "", 3: ""}


@pytest.mark.parametrize(
    "between, kept",
    [
        ('<svg class="i"/>', []),
        ('<svg title="a>b" />', []),
        ("<math/><svg><path/><text>No.</text></svg>", []),
        ("<video-js>Yes.</video-js>", ["Yes."]),
        ("<svg-icon name=x></svg-icon>", []),
        ("<canvas>", []),
        ("<button>No.</button >", []),
        ("<script>if (a < b) No.</script>", []),
    ],
)
def test_hidden_elements_take_only_their_own_content(between, kept):
    assert [b.text for b in html_text.leaf_blocks(f"<p>One.</p>{between}<p>Two.</p>")] == ["One.", *kept, "Two."]
    assert [b.text for b in html_text.leaf_blocks("<p>One.</p><script>var a = '<p>No.</p>'")] == ["One."]


def test_quotes_count_only_after_an_equals_sign():
    texts = lambda page: [b.text for b in html_text.leaf_blocks(page)]
    assert texts("<p data-x=don't>First.</p><p>It's here.</p><p>Last.</p>") == ["First.", "It's here.", "Last."]
    assert texts("""<p title="a>b" lang = '>'>One.</p><p 5" x>Two.""") == ["One.", "Two."]


def test_blocks_hold_the_text_that_another_parser_finds():
    rng = random.Random(9)
    for _ in range(100):
        page, found = page_layouts.labelled_page(rng), []
        parser = HTMLParser()
        parser.handle_data = found.append
        parser.feed(page)
        parser.close()
        assert [w for b in html_text.leaf_blocks(page) for w in b.text.split()] == " ".join(found).split()


@pytest.mark.parametrize("tag", ["<button>", "<select>", '<p a="', "<a =' >", "<!--"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.monotonic()
    html_text.leaf_blocks(tag * 100_000)
    assert time.monotonic() - start < 5


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(["w"] * rng.randint(0, 300)), rng.choice(["a", "a", "a", "b", "é", None])) for k in range(600)] + [(700, None, "a"), (700, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix(docs.repartition(5)).collect())
    size = {s: sum(r["size"] for r in got if r.source == s) for s in ("a", "b", "é", None)}
    total = sum(size.values())
    target = {r.source: r.target for r in got}
    assert sum(target.values()) == pytest.approx(total)
    for s, words in size.items():
        assert target[s] <= 3 * words + 1e-6
        assert abs(sum(r.taken for r in got if r.source == s) - target[s]) <= 4 * 64
    assert all(r.taken <= 3 * r["size"] for r in got)
    assert mix(docs.limit(0)).count() == 0
