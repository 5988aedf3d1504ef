"""Removal of repeated strings against a plain search for them."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from conftest import ODD_TEXTS, prose

from logsignal.llm import repeats


def plain_removal(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + size] for b in data for i in range(len(b) - size + 1))
    rows = []
    for b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - size + 1):
            if seen[b[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(bool(g) and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return rows


def removal(spark, texts, size):
    docs = spark.createDataFrame([(i, t, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, repeats string, text_key int")
    found, name = repeats.without_repeats(docs.repartition(3), size)
    assert found.columns == [*docs.columns, name]
    return [tuple(r[name]) for r in sorted(found.collect(), key=lambda r: r["doc_id"])]


@pytest.mark.parametrize("size,letters", [(8, "ab"), (9, "abc"), (12, "abé"), (20, "a")])
def test_same_as_a_plain_search(spark, size, letters):
    rng = random.Random(size)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 70))) for _ in range(60)]
    texts += [texts[3], texts[3], None, "", "a" * 100, "ab" * 30]
    assert removal(spark, texts, size) == plain_removal(texts, size)


def test_passages_and_edited_copies(spark):
    shared = prose(1, 60)
    edited = prose(2, 300).split()
    texts = [f"{prose(3)} {shared} {prose(4)}", f"{prose(5)} {shared}{prose(6)} {shared}", prose(7), " ".join(edited)]
    edited[150] = "changed"
    texts += [" ".join(edited), *ODD_TEXTS[:-2], "word " * 300, "x" * 3000]
    assert removal(spark, texts, 200) == plain_removal(texts, 200)


def test_texts_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BITS", 9)
    hashes = repeats.Hashes(20)
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh") for _ in range(3000))
    data = (text + "short" + text[1000:1500]).encode()
    starts = np.array([0, 3000, 3005, 3505])
    covered = Counter()
    for seed, context, first, windows in repeats.seeded_runs(np.frombuffer(data, np.uint8), starts, 20, hashes):
        for f, n in zip(first.tolist(), windows.tolist()):
            covered.update(range(f, f + n))
    want = [*range(0, 2981), *range(3005, 3486)]
    assert covered == Counter(want)


def test_no_documents(spark):
    assert removal(spark, [], 200) == []
