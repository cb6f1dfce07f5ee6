"""The trie of conversation openings against a plain walk over all prefixes. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from equilake.llm.prefix_trie import SpillingQueue, gathered, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    totals = {}
    for opening in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[opening]]
        words = len(opening[-1][1].encode().split()) if opening else 0
        totals[opening] = (sum(t[0] for t in below) or 1, sum(t[1] for t in below) + (len(members[opening]) - 1) * words)
    rows = []
    for opening, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(opening)))
        parent = min(members[opening[:-1]]) if opening else None
        rows.append((min(ids), len(opening), parent, len(ids), len(children[opening]), *totals[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _table(spark, conversations):
    rows = [(i, [{"role": r, "text": t} for r, t in turns], "x") for i, turns in conversations.items()]
    return spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, key string")


def test_trie_matches_a_plain_walk(spark):
    draw = random.Random(5)
    said = [("user", "hi"), ("user", "hi there, you"), ("assistant", "hi"), ("assistant", ""), ("", "a b c\td")]
    conversations = {i: [said[min(draw.randrange(5), draw.randrange(5))] for _ in range(draw.randrange(7))] for i in range(-50, 400)}
    conversations |= {i: [said[0]] for i in range(40_000, 40_300)}
    conversations[999] = [("user", "on and on")] * 300
    want = _plain(conversations)
    for subtree, queue_rows in ((1000, 200_000), (20, 3), (1, 1)):
        got = prefix_trie(_table(spark, conversations), subtree, queue_rows)
        assert got.columns == COLUMNS
        assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_no_conversations_and_one_without_turns(spark):
    assert prefix_trie(_table(spark, {})).collect() == []
    (only,) = prefix_trie(_table(spark, {3: []})).collect()
    assert tuple(only) == (3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (None, 0, "user", "lost"), (1, 2, "user", "c")]
    (found,) = gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(t) for t in found.turns] == [("user", "a"), ("", ""), ("user", "c"), ("user", "c")]


def test_spilled_runs_come_back_in_order():
    queue, items = SpillingQueue(4), [(n * 7 % 50 // 5, n) for n in range(50)]
    for item in items:
        queue.push(item)
    assert [i for key in range(10) for i in queue.pop_all((key,))] == sorted(items)
