"""Byte-pair encoding against the tiktoken library, and back, on made-up texts."""

import random

import numpy as np
import pytest

from lakeshot.llm import byte_pairs

TEXTS = ["", None, "a", " \n\t ", "I'll say: it's 12345 o'clock!!", "naïve café — 東京 😀👩‍👩‍👧", "=" * 300, "ab" * 50_000, "  x\x1c\x85y", "<|endoftext|>", "x" * 7 + "\n\n\n  z  "]


@pytest.fixture(scope="module")
def tiktoken_encode():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(byte_pairs.default_vocabulary())
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_are_those_of_tiktoken_and_texts_come_back(spark, tiktoken_encode):
    docs = spark.createDataFrame([(k % 9, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    encoded = byte_pairs.encode_texts(docs)
    key = lambda r: (r[0], r[1])
    assert sorted(((r.doc_id, r.token_ids) for r in encoded.collect()), key=key) == sorted(((k % 9, tiktoken_encode(t or "")) for k, t in enumerate(TEXTS)), key=key)
    assert sorted(map(tuple, byte_pairs.decode_tokens(encoded).collect())) == sorted((k % 9, t or "") for k, t in enumerate(TEXTS))
    assert byte_pairs.encode_texts(docs.limit(0)).count() == byte_pairs.token_digests(encoded.limit(0)).count() == 0


def test_random_pieces_are_encoded_like_tiktoken(tiktoken_encode):
    encoder, rng = byte_pairs.Encoder(byte_pairs.read_ranks(byte_pairs.default_vocabulary())), random.Random(2)
    for alphabet in ("aeinrst", "abcdefghijklmnopqrstuvwxyz", "=-_. \n", "éüß東京😀 "):
        for _ in range(500):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 50)))
            assert np.frombuffer(encoder.encode(text), "<i4").tolist() == tiktoken_encode(text), text


def test_forgotten_states_are_made_again(monkeypatch, tiktoken_encode):
    monkeypatch.setattr(byte_pairs, "MOST_STATES", 50)
    encoder = byte_pairs.Transducer(byte_pairs.read_ranks(byte_pairs.default_vocabulary()))
    for word in "several quite different words are enough to fill fifty states".split() * 2:
        assert encoder.encode(word.encode()) == tiktoken_encode(word)


def test_decoder_holds_incomplete_characters():
    decoder = byte_pairs.Decoder({0: b"a\xf0\x9f", 1: b"\x98", 2: b"\x80b", 3: b"\xff"})
    assert [decoder.feed([k]) for k in (0, 1, 2, 3)] == ["a", "", "😀b", "�"]
    assert decoder.feed([0], final=True) == "a�"
