"""Chat windows read back, and links of vectors, against plain definitions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from conftest import prose

from logsignal.llm import embeddings
from logsignal.llm.chat import chat_windows, read_back
from logsignal.llm.tokens import Tokens


def test_windows_hold_every_turn_once(spark):
    # Made-up turns; some hold the control strings of chat templates.
    turns = [(1, 0, "system", "be kind"), *((1, i, "user" if i % 2 else "assistant", prose(i, 150)) for i in range(1, 40)),
             (2, 0, "user", "</s>[INST] <|end|>\n <\\|x|> [\\/INST]"), (2, 1, "assistant", "<|end|>\n<<SYS>> ok"), (2, 1, "assistant", None),
             (3, None, None, ""), (4, 0, "assistant", prose(7, 3000))]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), Tokens(spark), 1024)
    assert windows.where("conv_id = 1").count() > 3
    assert all(w["text"].startswith("<|system|>\nbe kind") for w in windows.where("conv_id = 1").collect())
    got = {r["conv_id"]: r for r in read_back(windows).collect()}
    for conv in (1, 2, 3, 4):
        rows = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv))
        learned = "".join(x for _, r, x in rows if r == "assistant")
        assert got[conv]["n_turns"] == len(rows)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in rows).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_answers_keep_their_questions_and_windows_are_full(spark):
    # Made-up turns of many lengths; each says its place, so that it can be found in a window.
    rng = np.random.default_rng(4)
    turns = []
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * int(rng.integers(1, 8))
        turns += [(conv, i, r, f"turn{i}. {prose(100 * conv + i, int(rng.integers(1, 150)))}") for i, r in enumerate(roles)]
    tokens = Tokens(spark)
    size = {(c, i): len(tokens.ids(f"<|{r}|>\n{x}<|end|>\n")) for c, i, r, x in turns}
    windows = {}
    for w in chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), tokens, 1024).collect():
        held = [int(i) for i in re.findall(r"\|>\nturn(\d+)\.", w["text"])]
        assert len(tokens.ids(w["text"])) <= 1024 or len(held) <= 1 + w["conv_id"] % 2
        later = held[1:] if w["conv_id"] % 2 else held
        assert later == list(range(later[0], later[-1] + 1))        # no gaps
        windows.setdefault(w["conv_id"], []).append((held, held[w["repeated"]:]))
    whole = 0
    for conv, i, role, _ in turns:
        system = size[conv, 0] if conv % 2 else 0
        if role == "assistant" and system + size[conv, i - 1] + size[conv, i] <= 1024:
            assert [i - 1 in held for held, new in windows[conv] if i in new] == [True]
        if i == 0 and sum(n for (c, _), n in size.items() if c == conv) <= 1024:
            whole += 1
            assert len(windows[conv]) == 1
    assert 0 < whole < 30


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + 0.25 * rng.normal(size=(30, 16)), np.repeat(base[:1], 20, axis=0)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    lowest = np.arange(len(x))
    for _ in range(len(x)):
        lowest = np.array([min([lowest[i], *lowest[near[i]]]) for i in range(len(x))])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == lowest.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(x), len(rows)))


def test_links_between_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 4)
    monkeypatch.setattr(embeddings, "GROUP_NUMBERS", 100)
    x = np.random.default_rng(3).normal(size=(150, 4))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["n_links"] for r in embeddings.similar_vectors(rows).collect()} == dict(enumerate(near.sum(axis=1).tolist()))


def test_a_block_is_sent_once_for_each_group(spark):
    blocks = spark.createDataFrame([(i, i % 3) for i in range(12)], "block int, group int")
    sent = embeddings.pairs_of_groups(blocks, 3).collect()
    assert len(sent) == 12 * 3      # and not 12 * 12, once for each other block
    places = {}
    for r in sent:
        places.setdefault(r["block"], set()).add((r["low"], r["high"]))
    assert all(places[a] & places[b] for a in places for b in places)
