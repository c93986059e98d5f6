"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as its sequence of leaf blocks (texts between block-level tags). Each
block has features of its ancestors (tags, words of their classes and ids) and of its
text (length, share of links, ending). The field scores every block by its features and
every step from block to block; its most likely labelling (Viterbi) tells the article
from menus, headers, footers, sidebars, notices, adverts, forms and comments.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm.page_layouts import MARK, labelled_page
from lakeshot.sources.tables import load

TRAINING_PAGES = 600

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end when one of the named kind begins, and where the search for them stops.
_ENDS = {"li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}), "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"})}
#: Elements that go with their content. Without a closing tag only scripts and styles run to the end of the page.
_HIDDEN = frozenset("script style noscript template iframe svg math textarea select button title object canvas audio video".split())
#: A quotation begins right after an equals sign only; any other > ends the tag.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")


@lru_cache(maxsize=None)
def _closing(tag: str) -> re.Pattern[str]:
    return re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link_chars: int


def leaf_blocks(page: str) -> list[Block]:
    """The texts of a page between block-level tags, white space made single, with the
    open elements around each (``tag`` or ``tag names``)."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    at = links = 0
    linked = False

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.append(Block(tuple(label for _, label in stack), text, links))
        pieces.clear()
        links = 0

    unclosed: set[str] = set()
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            pieces.append(page[at : token.start()])
            if linked:
                links += token.start() - at
        at = token.end()
        tag = token[2] and token[2].lower()
        if tag in _HIDDEN:
            if token[1] or tag in unclosed or (tag in ("svg", "math") and token[3].endswith("/")):
                continue
            if closing := _closing(tag).search(page, at):
                at = closing.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                unclosed.add(tag)
        elif tag == "br":
            pieces.append("\n")
        elif tag == "a":
            linked = not token[1]
        elif tag in _BLOCKS:
            close()
            if token[1]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
                continue
            ends, stop = _ENDS.get(tag, ({"p"}, set()))
            while stack and stack[-1][0] in ends and stack[-1][0] not in stop:
                stack.pop()
            if tag != "hr":
                names = " ".join(x for found in _NAMES.findall(token[3]) for x in found if x) if token[3] else ""
                stack.append((tag, f"{tag} {names.lower()}" if names else tag))
    pieces.append(page[at:])
    close()
    return out


@lru_cache(maxsize=100_000)
def _path_features(path: tuple[str, ...]) -> frozenset[str]:
    found = {f"own {path[-1].split()[0]}"} if path else {"own none"}
    for label in path:
        tag, *names = label.split()
        found.add(f"in {tag}")
        found.update(f"named {part}" for name in names for part in _PARTS.findall(name))
    return frozenset(found - {"in html", "in body"})


def _text_features(block: Block) -> tuple[str, str, str]:
    size, share = len(block.text), block.link_chars / len(block.text)
    return (
        "short" if size < 25 else "middling" if size < 120 else "long",
        "no link" if share == 0 else "some link" if share < 0.5 else "mostly link",
        "sign ©" if "©" in block.text else "ends a sentence" if block.text[-1] in ".!?" else "ends open",
    )


@dataclass
class Field:
    """Weights towards the article by feature, and scores of steps between labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def main(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        best, back = (0.0, 0.0), []
        (a, b), (c, d) = self.steps.tolist()
        for k, block in enumerate(blocks):
            score = self._path_score(block.path) + sum(self.weights.get(f, 0.0) for f in _text_features(block))
            if k:
                other, main = (best[0] + a, best[1] + c), (best[0] + b, best[1] + d)
                back.append((other[1] > other[0], main[1] > main[0]))
                best = (max(other), max(main))
            best = (best[0], best[1] + score)
        labels = [best[1] > best[0]] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def _path_score(self, path: tuple[str, ...]) -> float:
        return sum(self.weights.get(f, 0.0) for f in _path_features(path))


def fit_field(pages: list[tuple[list[Block], list[bool]]], rounds: int = 120, penalty: float = 1e-4) -> Field:
    """Maximum likelihood by gradient ascent; expectations come from the forward-backward sums."""
    names: dict[str, int] = {}
    longest = max(len(blocks) for blocks, _ in pages)
    rows, columns = [], []
    labels, there = np.zeros((longest, len(pages)), dtype=int), np.zeros((longest, len(pages)), dtype=bool)
    for p, (blocks, own) in enumerate(pages):
        for k, block in enumerate(blocks):
            for f in (*sorted(_path_features(block.path)), *_text_features(block)):
                rows.append(k * len(pages) + p)
                columns.append(names.setdefault(f, len(names)))
            labels[k, p], there[k, p] = own[k], True
    rows, columns = np.array(rows), np.array(columns)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    square, step_square = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    pairs = there[1:]
    seen = np.array([[((labels[:-1] == i) & (labels[1:] == j) & pairs).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(rounds):
        score = np.zeros((longest, len(pages), 2))
        score[..., 1] = np.bincount(rows, weights[columns], minlength=labels.size).reshape(labels.shape)
        forward, backward = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            come = np.logaddexp(forward[k - 1][:, :1] + steps[0], forward[k - 1][:, 1:] + steps[1]) + score[k]
            forward[k] = np.where(there[k][:, None], come, forward[k - 1])
        for k in range(longest - 2, -1, -1):
            after = score[k + 1] + backward[k + 1]
            go = np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:])
            backward[k] = np.where(there[k + 1][:, None], go, 0)
        total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
        share = np.where(there, np.exp(forward[..., 1] + backward[..., 1] - total), 0)
        slope = np.bincount(columns, (labels - share).reshape(-1)[rows], minlength=len(names)) / len(pages) - penalty * weights
        expected = np.array([[np.exp(forward[:-1, :, i] + steps[i, j] + score[1:, :, j] + backward[1:, :, j] - total)[pairs].sum() for j in (0, 1)] for i in (0, 1)])
        step_slope = (seen - expected) / len(pages) - penalty * steps
        square += slope**2
        step_square += step_slope**2
        weights += 0.5 * slope / np.sqrt(square)
        steps += 0.5 * step_slope / np.sqrt(step_square)
    return Field({f: float(weights[k]) for f, k in names.items()}, steps)


def training_pages(count: int, seed: int) -> list[tuple[list[Block], list[bool]]]:
    """Blocks and labels of composed pages."""
    rng, out = random.Random(seed), []
    for _ in range(count):
        blocks = leaf_blocks(labelled_page(rng))
        out.append((blocks, [b.text.startswith(MARK) for b in blocks]))
    return out


@lru_cache(maxsize=1)
def default_field() -> Field:
    return fit_field(training_pages(TRAINING_PAGES, seed=1))


def main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """The article text of every page.

    ``pages`` has page_id (long), url and html; other columns are ignored. Returns a row
    per input row: page_id, url, text (blocks in page order, joined by newlines; empty if
    there are none). Character references are decoded and white space inside a block,
    line breaks included, is one space. A null html is an empty page; repeated rows are
    extracted each; an empty table gives an empty result.
    """
    field = field or default_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.column(2):
                blocks = leaf_blocks(page.as_py() or "")
                found.append("\n".join(b.text for b, own in zip(blocks, field.main(blocks)) if own))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages, with its length."""
    return main_text(load(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
