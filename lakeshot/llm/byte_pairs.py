"""Byte-level BPE encoding and decoding with a finite-state transducer.

A text is split by a pattern, and each piece becomes the tokens that merging its bytes
by rank would give. Merging works on a whole piece; the transducer reads it byte by byte
instead. It rests on two facts: the tokens of a prefix are the same wherever the text goes
on from a token's end, and a row of tokens is the encoding of its bytes if each two
neighbours are. So a state holds the token ends that a later token may still follow: the
last token before each, the bytes read since, and the tokens not written yet. What all of
them have in common is written at once, after a lookahead of about the longest token.

States and steps are made when a text first needs them, and forgotten together when there
are too many, so that memory stays bounded. Decoding takes any part of a token sequence
and returns the characters that are complete.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.sources.tables import load

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers and signs with the space before them, and other white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_STATES = 200_000
MOST_PIECES = 300_000

ENCODED = "doc_id long, token_ids array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 texts and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Tokens of one piece of text, read byte by byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:k] for token in ranks for k in range(len(token))}
        self._sides: dict[bytes, tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]] = {}
        self._forget()

    def _forget(self) -> None:
        #: A state: (last token, bytes since its end, tokens not written) for each token end still open.
        self._states = [((b"", b"", ()),)]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._neighbours: dict[tuple[bytes, bytes], bool] = {}

    def _edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The first and the last part of a token while it is merged from bytes, each with the rank that ends it."""
        if token not in self._sides:
            never = len(self.ranks)
            parts, first, last, time = [token[k : k + 1] for k in range(len(token))], [], [], 0
            while len(parts) > 1:
                rank, k = min((self.ranks.get(a + b, never), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                time = max(time, rank)
                if k == 0:
                    first.append((parts[0], time))
                if k == len(parts) - 2:
                    last.append((parts[-1], time))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self._sides[token] = [*first, (token, never)], [*last, (token, never)]
        return self._sides[token]

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether merging leaves two neighbouring tokens as they are: no part at the end of
        the one is ever merged with a part at the start of the other. Of equal ranks, the
        left pair is merged first."""
        if not last:
            return True
        key = (last, token)
        if key not in self._neighbours:
            before, after, i, j = self._edges(last)[1], self._edges(token)[0], 0, 0
            apart = True
            while apart and i < len(before) and j < len(after):
                (a, end_a), (b, end_b) = before[i], after[j]
                rank = self.ranks.get(a + b, len(self.ranks))
                apart = not (rank < end_a and rank <= end_b)
                i, j = (i + 1, j) if end_a <= end_b else (i, j + 1)
            self._neighbours[key] = apart
        return self._neighbours[key]

    def _step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are certain by then."""
        state, ended, more = [], None, bytes((byte,))
        for last, since, held in self._states[number]:
            since += more
            if ended is None and since in self.ranks and self._follows(last, since):
                ended = (since, b"", (*held, self.ranks[since]))
            if since in self.beginnings:
                state.append((last, since, held))
        written = ended[2]
        for _, _, other in state:
            while written != other[: len(written)]:
                written = written[:-1]
        state.append(ended)
        if written:
            state = [(last, since, held[len(written) :]) for last, since, held in state]
        state = tuple(state)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state], written

    def encode(self, piece: bytes) -> list[int]:
        if len(self._states) > MOST_STATES:
            self._forget()
        state, out, steps = 0, [], self._steps
        for byte in piece:
            key = state << 8 | byte
            if key not in steps:
                steps[key] = self._step(state, byte)
            state, written = steps[key]
            out += written
        out += self._states[state][-1][2]
        return out


class Encoder(dict):
    """Packed token ids (32 bits, little-endian) by piece; pieces come back, so they are kept up to a bound."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        import regex

        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.transducer.encode(piece.encode()), dtype="<i4").tobytes()
        if len(piece) <= 64:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > MOST_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))


class Decoder:
    """Text of token ids that come in parts.

    A character may be spread over tokens; its bytes are held until the last one is there.
    Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self._characters.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(read_ranks(vocabulary))


@lru_cache(maxsize=2)
def _tokens(vocabulary: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text.

    ``docs`` has doc_id (long) and text; other columns are ignored. ``vocabulary`` is a file
    of byte-level tokens and ranks that every executor can open. Returns a row per input row:
    doc_id, token_ids. A null or empty text has no tokens; bytes that are no UTF-8 count as
    U+FFFD; repeated rows and rows without doc_id are encoded each; an empty table gives an
    empty result.
    """
    vocabulary = vocabulary or default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for chunk in texts.chunks(batch.column(1)):
                data, ends = chunk.data.tobytes(), chunk.offsets.tolist()
                packed = [encoder.encode(data[a:b].decode()) for a, b in zip(ends, ends[1:])]
                bounds = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), ids], names=["doc_id", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.make_valid_utf8("text"), "UTF-8").alias("text"))
    return rows.mapInArrow(encode, ENCODED)


def decode_tokens(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The texts (doc_id, text) of the rows of :func:`encode_texts`; null token_ids are an empty text."""
    vocabulary = vocabulary or default_vocabulary()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in batches:
            found = [Decoder(tokens).feed(ids.as_py() or (), final=True) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of :func:`encode_texts`: n_tokens, and digests of the ids (32 bits each, little-endian) and of the text decoded from them."""
    vocabulary = vocabulary or default_vocabulary()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in batches:
            out = []
            for ids in batch.column(1):
                ids = ids.values.to_numpy()
                text = Decoder(tokens).feed(ids.tolist(), final=True)
                out.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            counts, of_ids, of_text = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.select("doc_id", "token_ids").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    return token_digests(encode_texts(load(spark, base_dir, "documents")))
