"""Format conversations for training, with a loss mask over the tokens.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three
control strings are single tokens, so a text never shares a token with the markup
around it. Inside roles and texts ``<|`` is written ``<\\|`` (and one backslash is
added to every ``<\\...|``), which keeps control strings out and can be undone.

A conversation is rendered and encoded once, with the characters that each token
covers; tokens that start inside an answer's span, found by binary search, carry
the loss. Long conversations come in parts that end between turns, so that memory
stays bounded; since parts end at control tokens, the token sequence is the same.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART_CHARS = 1 << 20
VOCABULARY = "byte_bpe_50k.json"

_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")

FORMATTED = "conv_id long, part int, text string, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def read_loss(token_ids: list[int], loss_mask: np.ndarray, vocabulary: str) -> list[str]:
    """The texts under the loss mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss_mask, [False]]).astype(np.int8)))
    tokenizer = _tokenizer(vocabulary)
    return [unescape(x) for x in tokenizer.decode_batch([token_ids[a:b] for a, b in zip(edges[::2], edges[1::2])], skip_special_tokens=False)]


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer
    from tokenizers.processors import ByteLevel

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.post_processor = ByteLevel(trim_offsets=False)  # offsets keep the space before a word
    tokenizer.add_special_tokens([START, SEP, END])
    return tokenizer


def _format(turns: list[tuple[str, str]], answers: str, vocabulary: str) -> tuple[str, list[int], np.ndarray]:
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEP}", escape(text)
        if role == answers:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += (head, body, END)
        at += len(head) + len(body) + len(END)
    text = "".join(pieces)
    encoded = _tokenizer(vocabulary).encode(text, add_special_tokens=False)
    starts = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
    spans = np.array(spans, dtype=np.int64).reshape(-1, 2)
    turn = np.searchsorted(spans[:, 0], starts, side="right") - 1
    mask = (turn >= 0) & (starts < spans[turn, 1]) if len(spans) else np.zeros(len(starts), dtype=bool)
    return text, encoded.ids, mask


def _format_batches(batches: Iterator[pa.RecordBatch], answers: str, vocabulary: str, part_chars: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and turn; a conversation may span batches."""
    turns: list[tuple[str, str]] = []
    conv, part, size, out, held = None, 0, 0, [], 0

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out))
        out.clear()
        types = (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "part", "text", "token_ids", "loss_mask"])

    for batch in batches:
        for of, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if turns and (of != conv or size >= part_chars):
                out.append((conv, part, *_format(turns, answers, vocabulary)))
                held += size
                part, size, turns = (part + 1 if of == conv else 0), 0, []
                if held >= part_chars:
                    yield flush()
                    held = 0
            conv = of
            turns.append((role or "", text or ""))
            size += len(turns[-1][1]) + 1
    if turns:
        out.append((conv, part, *_format(turns, answers, vocabulary)))
    if out:
        yield flush()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def format_chats(conversations: DataFrame, vocabulary: str | None = None, answers: str = "assistant", part_chars: int = PART_CHARS) -> DataFrame:
    """Formatted text, token ids and loss mask of every conversation.

    ``conversations`` has conv_id (long), turn, role and text; other columns are
    ignored. ``vocabulary`` is a byte-level tokenizer file that every executor can
    open. Returns conv_id, part, text, token_ids, loss_mask (true for the tokens of
    turns whose role is ``answers``); rows of a conversation stand together, in order.

    Turns are ordered by turn (null first), then role and text; repeated rows are
    turns of their own. A null role or text is empty. Rows with a null conv_id are one
    conversation. An empty table gives an empty result.
    """
    vocabulary = vocabulary or default_vocabulary()
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(lambda b: _format_batches(b, answers, vocabulary, part_chars), FORMATTED)


def chat_digests(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Digests of what can be read back from formatted conversations.

    Takes the rows of :func:`format_chats` as they come and returns per conversation:
    n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars and
    loss_sha256 (the texts under the mask), formatted_chars.
    """
    vocabulary = vocabulary or default_vocabulary()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, out = None, None, []
        close = lambda: out.append((conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
        for batch in batches:
            for row in range(batch.num_rows):
                of, part, text, ids, mask = (batch.column(i)[row] for i in range(5))
                if part.as_py() == 0:
                    if state:
                        close()
                    conv, state = of.as_py(), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = text.as_py()
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for said in read_loss(ids.values.to_pylist(), mask.values.to_numpy(zero_copy_only=False), vocabulary):
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
        if state:
            close()
        if out:
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
