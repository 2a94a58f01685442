"""The trie of conversation beginnings, against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from riskweave.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth long, container string"


def conversations():
    """Chats made up for the tests: shared beginnings, copies, a long one, and nulls."""
    dice = random.Random(2)
    turns = [(role, text) for role in ("user", "assistant", None) for text in ("a", "bb", "", None, "ü" * 9)]
    chats = [[dice.choice(turns[:4]) for _ in range(dice.randint(0, 6))] for _ in range(150)]
    chats += [[("user", "hello"), ("assistant", "hi")]] * 80
    chats += [[("user", "hello")] * 120, [("user", "hello")] * 120 + [("user", "x")], [("userh", "ello")], None, []]
    chats += [[dice.choice(turns) for _ in range(3)] for _ in range(30)]
    return [(i * 7 % 997, chat, 5, "c") for i, chat in enumerate(chats)] + [(3, [("user", "a")], 5, "c")] * 2


def brute(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, *_ in sorted(rows, key=lambda r: r[0]):
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    told = lambda path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], told(p)) for p, m in list(members.items())]


@pytest.mark.parametrize("container", [prefix_trie.CONTAINER, 30, 1])
def test_equals_trie_in_memory(spark, monkeypatch, container):
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    rows = conversations() if container > 1 else conversations()[:12]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, got.collect())) == Counter(brute(rows))


def test_ids_in_pieces_hash_as_one_list(spark, monkeypatch):
    rows = [(i, [("user", "same")], 0, "") for i in range(20_000)]
    got = {r.depth: r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(20_000))).encode()).hexdigest()
    assert got[1].n_convs == 20_000 and got[0].saved_tokens == 4 * 19_999


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
