"""The trie against a dictionary of all openings; the turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerframe.llm import conversation_trie as trie


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    found, totals = set(), {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[p] for p in children[path]]
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(s for _, s in below)
        totals[path] = (sum(n for n, _ in below) or 1, saved)
        ids = ",".join(map(str, sorted(ends[path])))
        found.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), *totals[path], hashlib.sha256(ids.encode()).hexdigest()))
    return found, len(members)


def check(spark, rows):
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    wanted, n = expected({c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()})
    got = [tuple(r) for r in trie.conversation_trie(trie.gather_turns(made)).collect()]
    assert len(got) == n and set(got) == wanted


@pytest.mark.parametrize("container,levels", [(2, 1), (3, 2), (1_000, 4)])
def test_nodes_equal_a_dictionary_of_openings(spark, monkeypatch, container, levels):
    monkeypatch.setattr(trie, "CONTAINER", container)
    monkeypatch.setattr(trie, "LEVELS", levels)
    monkeypatch.setattr(trie, "CHUNK", 3)
    rng = random.Random(container)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["", "é", "bb", None])) for c in range(-3, 60) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "same") for c in range(100, 130) for t in range(9)]
    rows += [(200 + c, t, "user", f"{t}") for c in range(12) for t in range(c + 1)]
    rows += [(5, None, "user", "first"), (None, 1, "user", "nobody's"), (7, 2, "user", "x"), (7, 2, "user", "x")]
    check(spark, rows)


def test_long_and_short_conversations(spark):
    check(spark, [(1, t, "user", "x" * (t % 3)) for t in range(3_000)] + [(2, 0, "user", "y" * 1_000_000)])


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([(4, []), (3, [])], f"conv_id long, turns {trie.TURNS}")
    ids = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in trie.conversation_trie(empty).collect()] == [(3, 0, None, 2, 0, 1, 0, ids)]
    assert trie.conversation_trie(empty.limit(0)).count() == 0
