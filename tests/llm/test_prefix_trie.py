"""The prefix trie against a version that lists every prefix, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lakeshot.llm import prefix_trie as module
from lakeshot.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def _nodes(turns, named=()):
    conversations = {c: [] for c in named}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [x[2:] for x in sorted(rows)] for c, rows in conversations.items()}
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for c, rows in conversations.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node, own: hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return Counter((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], ends(node, own)) for node, own in members.items())


def _made_up(seed: int, conversations: int, most_turns: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.randint(1, most_turns)):
            rows.append((conv * 7 % 101, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", None]), rng.choice(["hé", "hé", "hé", "", None, f"only {conv}"]), 0))
    return rows + [(None, 1, "user", "x", 0)] * 3


# With eight counters the sketch is full, and nearly all prefixes are grouped.
@pytest.mark.parametrize("counters", [module.COUNTERS, 8])
def test_nodes_match_all_prefixes(spark, counters):
    turns = _made_up(1, 90, 8)
    found = prefix_trie(spark.createDataFrame(turns, TURNS).repartition(3), counters=counters).collect()
    assert Counter(map(tuple, found)) == _nodes(turns)


def test_long_and_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(module, "STRETCH", 16)
    turns = [(c, t, "user", f"turn {t}", 0) for c in range(40) for t in range(50 if c % 3 else 45)]
    assert Counter(map(tuple, prefix_trie(spark.createDataFrame(turns, TURNS)).collect())) == _nodes(turns)


def test_conversations_without_turns_end_at_the_root(spark):
    turns, named = [(5, 0, "user", "hello", 0), (6, 0, "user", "hello", 0)], [3, 5, 12, 100]
    found = prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in [*named, 3]], "conv_id long")).collect()
    assert Counter(map(tuple, found)) == _nodes(turns, named)
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    assert Counter(map(tuple, prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).collect())) == _nodes([], [4])
