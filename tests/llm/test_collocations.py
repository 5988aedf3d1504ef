"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from conftest import ODD_TEXTS

from logsignal.llm.collocations import collocations


def plain_collocations(rows, least, top, covered):
    counts, words_in = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            words_in[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i:i + k])] += 1
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    found = {}
    for (lang, words), a in candidates.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * words_in[lang] // (left * right), k, left, right))
        inside = any(100 * b >= covered * a for (other, longer), b in candidates.items() if other == lang and len(longer) > len(words)
                     and any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if not inside:
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, i + 1, phrase.decode(), -a, left, right, words_in[lang], -score)
                  for lang, all_ in found.items() for i, (score, a, phrase, left, right) in enumerate(sorted(all_)[:top]))


@pytest.mark.parametrize("covered", [100, 60])
def test_same_as_a_plain_count(spark, covered):
    rng = random.Random(3)
    vocabulary = ["the", "The", "old", "été", "ÉTÉ", "cat", "x y", "sat", "漢字", "a\x1cb"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice([" ", "\t", "  "]).join(
        rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\n", "?"]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "on the old mat. on the old mat")] * 20 + [("en", t) for t in ODD_TEXTS] + [("und", "one two three four five six seven")] * 9
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "n long, lang string, text string, phrase int").repartition(5)
    found = collocations(docs, least=8, top=40, covered_percent=covered)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 8, 40, covered)


def test_scores_beyond_64_bits_stay_exact(spark, monkeypatch):
    """Counts as a huge corpus has them, put in place of the counted phrases."""
    from logsignal.llm import collocations as module
    big = 3 * 10**14 + 1
    counts = spark.createDataFrame([("en", 0, "", 9 * 10**15 + 7), ("en", 1, "a", big), ("en", 1, "b", big + 2), ("en", 2, "a b", big - 1)],
                                   "lang string, size int, phrase string, f long")
    monkeypatch.setattr(module, "longest_windows", lambda *a: None)
    monkeypatch.setattr(module, "phrase_counts", lambda *a: counts)
    row = module.collocations(spark.createDataFrame([("en", "x")], "lang string, text string")).first()
    assert row["score"] == 1000 * (big - 1) * (9 * 10**15 + 7) // (big * (big + 2))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
