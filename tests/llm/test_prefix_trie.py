"""The trie against a plain one built in memory; conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from conftest import ODD_TEXTS
from pyspark.sql import functions as F

from logsignal.llm.prefix_trie import list_ranks, prefix_trie, running

SCHEMA = "conv_id long, turn long, role string, text string, depth int, k1 string"


def plain_trie(rows, ids=()):
    turns = defaultdict(list)
    for i in ids:
        turns[i] = []
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [total(c) for c in children[node]]
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(paths[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *total(node),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_same_as_a_plain_trie(spark):
    rng = random.Random(8)
    rows = [(c, t if rng.random() < 0.95 else None, rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "é漢"]), 1, "x")
            for c in list(range(-3, 60)) + [5000, 2500, 10**12] for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same", 1, "x") for c in range(3000, 5000, 7) for t in range(3)]
    rows += [(70 + i, 0, "user", text, 1, "x") for i, text in enumerate(ODD_TEXTS)] + rows[:5] + [(None, 1, "user", "lost", 1, "x")]
    ids = [7, 3001, 8000, 8001]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows, ids)


def test_one_very_long_conversation(spark):
    rows = [(1, t, "user", str(t), 1, "x") for t in range(2500)] + [(2, t, "user", str(t), 1, "x") for t in range(1700)]
    found = {r["depth"]: r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 2501 and all(found[d]["n_leaves"] == 1 for d in found)
    assert found[1]["saved_tokens"] == sum(len(str(t)) for t in range(1700)) and found[1699]["saved_tokens"] == 8 and found[1701]["saved_tokens"] == 0


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id long")).count() == 1


def test_ranks_of_lists_in_any_order(spark):
    order = random.Random(2).sample(range(1000), 300)
    links = list(zip(order, [*order[1:], None])) + [(2000, None)]
    found = dict(map(tuple, list_ranks(spark.createDataFrame(links, "arc long, next long")).collect()))
    assert found == {a: 299 - i for i, a in enumerate(order)} | {2000: 0}


def test_running_totals_over_blocks(spark):
    rows = [(k, i, (i * 7) % 11) for k in "ab" for i in range(0, 5000, 37)]
    found = running(spark.createDataFrame(rows, "k string, i long, v long"), ["k"], "i", ["i"], {"s": F.col("v")}).collect()
    want = {(k, i): sum(v for q, j, v in rows if q == k and j <= i) for k, i, _ in rows}
    assert {(r["k"], r["i"]): r["s"] for r in found} == want
