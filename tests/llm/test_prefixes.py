"""The prefix trie against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from impressionist.llm import prefixes


def plain_trie(conversations):
    members, text = defaultdict(list), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        gain = (len(ids) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += gain
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        yield (min(ids), len(node), above, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("per_range", [prefixes.TURNS_PER_RANGE, 20])
def test_trie_equals_plain_python(spark, per_range):
    rng = random.Random(3)
    # Made-up chats: few different turns, so that openings repeat; one chat has a third of all copies.
    conversations = {c: [(rng.choice(["user", ""]), "a b  c\td"[: rng.randint(0, 8)]) for _ in range(rng.randint(1, 5))] for c in range(200)}
    conversations |= {1000 + c: [("user", "hi there"), ("bot", "x"), ("user", "bye")] for c in range(100)}
    conversations[-7] = [("user", f"turn {k}") for k in range(300)]
    rows = [(c, None if k == 0 else k, r or None, t or None, "extra") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nowhere", "")], "conv_id long, turn long, role string, text string, turns string")
    found = prefixes.prefix_trie(prefixes.gather_turns(turns), per_range)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_trie(conversations), key=repr)


def test_conversations_without_turns_and_no_conversations(spark):
    kind = "conv_id long, turns array<struct<digest:binary,words:int>>"
    found = prefixes.prefix_trie(spark.createDataFrame([(5, []), (3, [])], kind)).collect()
    assert [tuple(r)[:7] for r in found] == [(3, 0, None, 2, 0, 1, 0)]
    assert found[0].ends_sha256 == hashlib.sha256(b"3,5").hexdigest()
    assert prefixes.prefix_trie(spark.createDataFrame([], kind)).count() == 0
