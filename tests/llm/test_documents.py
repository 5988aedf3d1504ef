"""Operations on documents, on small made-up rows and against plain definitions."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from conftest import ODD_TEXTS, prose
from tokenizers import Tokenizer

import corpus_pipeline
from logsignal.llm import decontamination, near_duplicates, packing, personal_data, quality, token_counts, toxicity
from logsignal.llm.tokens import Tokens
from logsignal.llm.words import shingles, split_words


def edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def test_near_duplicates_group_copies_and_edits_only(documents):
    base = prose(1)
    texts = [base, base, edited(base, 60), edited(base, 0, 119), prose(2), edited(base, *range(0, 120, 4)), *ODD_TEXTS]
    rows = near_duplicates.grouped_documents(documents(texts)).collect()
    groups = {r["doc_id"]: r["group_id"] for r in rows}
    assert len(rows) == len(texts)
    assert [groups[i] for i in range(6)] == [0, 0, 0, 0, 4, 5]
    assert groups[7] == groups[6] == 6                          # null and empty are the same text
    assert len({groups[i] for i in range(8, len(texts))}) == len(texts) - 8
    kept = near_duplicates.without_near_duplicates(documents(texts).union(documents(texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_a_family_of_edited_copies_keeps_every_link(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    rng = np.random.default_rng(3)
    texts = []
    for i in range(60):
        words = prose(1).split()
        for p in rng.choice(120, rng.integers(2, 8), replace=False):
            words[p] = f"edit{i}"
        texts.append(" ".join(words))
    runs = shingles(split_words(pa.array(texts)), 1)
    maps, sizes = near_duplicates.word_maps(runs), np.diff(runs.first)
    parts = np.split(runs.hash, runs.first[1:-1])
    group = list(range(60))
    for i in range(60):
        bounds = near_duplicates.most_common_words(maps[i], sizes[i], maps, sizes)
        for j in range(i):
            assert bounds[j] >= len(np.intersect1d(parts[i], parts[j]))
            if near_duplicates.banded_similarity(parts[i], parts[j], 0.9) >= 0.9:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 60
    assert {r["doc_id"]: r["group_id"] for r in near_duplicates.grouped_documents(documents(texts), similarity=0.9).collect()} == dict(enumerate(group))


def test_copies_with_a_twentieth_of_their_words_changed_are_found(documents):
    rng = np.random.default_rng(4)
    texts = [prose(1000 + i, 200) for i in range(100)]
    texts += [edited(t, *rng.choice(200, 10, replace=False)) for t in texts]
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.grouped_documents(documents(texts)).collect()}
    assert all(groups[i] == i for i in range(100))
    assert sum(groups[100 + i] == i for i in range(100)) >= 98


def test_banded_similarity_is_the_common_subsequence():
    rng = np.random.default_rng(5)
    for case in range(240):
        a = rng.integers(0, 30 if case % 6 else 3, rng.integers(1, 40 if case % 6 else 120))
        b = np.delete(np.insert(a, rng.integers(0, len(a), 2), 99), rng.integers(0, len(a), 1))
        row = np.zeros(len(b) + 1, int)
        for x in a:
            new = row.copy()
            for j, y in enumerate(b):
                new[j + 1] = row[j] + 1 if x == y else max(row[j + 1], new[j])
            row = new
        exact = row[-1] / (len(a) + len(b) - row[-1])
        got = near_duplicates.banded_similarity(a, b, 0.8)
        assert got == pytest.approx(exact) if exact >= 0.8 else got < 0.8


def test_benchmark_items_are_found_also_edited(spark, documents):
    items = [prose(100 + i, 30) for i in range(5)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None), (10, ""), (0, items[0])], "item_id long, text string")
    texts = [prose(1), f"{prose(2)} {items[3]} {prose(3)}", f"{prose(4)} {edited(items[1], 5, 14, 23)}", *ODD_TEXTS]
    found = decontamination.contaminated_documents(documents(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 3), (2, 1)}
    assert {r["doc_id"]: (r["first_word"], r["words"]) for r in found}[1] == (120, 30)
    clean = decontamination.without_benchmark(documents(texts), benchmark)
    assert clean.columns == documents(texts).columns and clean.count() == len(texts) - 2


def test_benchmark_items_are_found_with_many_words_changed(spark, documents):
    items = [prose(200 + i, 30) for i in range(4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    places = [(4, 10, 15, 20, 25), (3, 8, 13, 18, 23, 27), (3, 7, 11, 15, 19, 23, 27), (2, 5, 9, 12, 16, 19, 23, 26)]
    texts = [f"{prose(i)} {edited(item, *p)} {prose(50 + i)}" for i, (item, p) in enumerate(zip(items, places, strict=True))]
    expected = {(i, i): (60 - 3 * len(p)) / 60 for i, p in enumerate(places)}
    for docs in (texts, [*texts, *items, *items]):       # alone, and beside verbatim copies
        found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.contaminated_documents(documents(docs), benchmark).collect()}
        assert {k: s for k, s in found.items() if k[0] < 4} == pytest.approx(expected)
        assert len(found) == len(docs)


def test_personal_data_patterns_match_plain_regular_expressions():
    # All made up: addresses of reserved domains, and numbers that belong to nobody.
    text = ("mail a.b+c@x.example.org, @no, q@nodot, 10.0.0.255 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 or "
            "4111111111111112 call +1 (212) 555-0100 +12 34 a@b.c_d@e.f 00001.2.3.4 ")
    plain = [re.compile(p) for p in (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]
    digits = lambda s: re.sub("[^0-9]", "", s)
    holds = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
             lambda s: 16 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s)), lambda s: 8 <= len(digits(s)) <= 15]
    want = [(k, *m.span()) for k, p in enumerate(plain) for m in p.finditer(text) if holds[k](m[0])]
    assert personal_data.base_spans(text) == want and len({k for k, *_ in want}) == 4


def test_personal_data_in_other_notations_is_masked(spark, documents):
    texts = [f"{prose(i, 5)} u{i}@mail.example.com and +1 (212) 555-01{i:02} then 4111111111111111 at 10.1.2.{i} end" for i in range(40)]
    docs = documents([*texts, "see phone (212) 5550 123 now", *ODD_TEXTS])
    model = personal_data.fit_personal_data(docs)
    out = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs, model).collect()}
    assert out[3] == f"{prose(3, 5)} [EMAIL] and [PHONE] then [CARD] at [IP] end"
    assert [out[41 + i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert personal_data.fit_personal_data(documents([])).spans("a@b.example +1 212 555 0100")


def test_pieces_have_the_tokenizers_ids_and_fill_sequences(spark, documents):
    texts = [*(prose(i, 40 * i + 1) for i in range(30)), "a <|endoftext|> b", "ä日本  \r\n\t x", *ODD_TEXTS]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_sequences(documents(texts), Tokens(spark)).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        by_doc.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sum(r["length"] for r in by_doc[i]) == len(ids)
        for r in by_doc[i]:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= -(-sum(sequences.values()) // 2048) + 1


def test_local_search_empties_a_bin():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])          # best fit needs four bins of 10, three are enough
    bins = packing.empty_bins(lengths, np.array([0, 1, 1, 0, 2, 2, 3]), 10)
    assert len(set(bins.tolist())) == 3 and np.bincount(bins, lengths).max() <= 10


def test_edited_counts_equal_full_counts(spark):
    tokens = Tokens(spark)
    count = lambda t: len(tokens.ids(t))
    rng = np.random.default_rng(3)
    for seed in range(20):
        text = prose(seed, 300).replace(" a", "\n  a")
        tree = token_counts.CountTree(text, count, 40)
        for _ in range(15):
            start = int(rng.integers(0, len(text) + 1))
            end = min(len(text), start + int(rng.integers(0, 90)))
            new = str(rng.choice(["", " ", "x", " new words\n", "!\n\n"]))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.total == count(text) and "".join(tree.pieces) == text


def test_toxic_documents_are_learned_from_labels(spark, documents):
    # "grumbleflop" and "snarkwort" stand in for insults.
    texts = [f"{prose(i, 30)} {'grumbleflop snarkwort' if i % 4 == 0 else ''}" for i in range(200)]
    sample = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts)], "text string, label int")
    model = toxicity.fit_toxicity(sample)
    docs = documents([f"{prose(999, 30)} Grumbleflop, SNARKWORT!", prose(998, 30), *ODD_TEXTS])
    assert [r["doc_id"] for r in toxicity.without_toxic(docs, model).orderBy("doc_id").collect()] == list(range(1, 2 + len(ODD_TEXTS)))
    assert toxicity.without_toxic(docs, toxicity.fit_toxicity(sample.limit(0))).count() == docs.count()


def test_quality_rules_separate_shouting_from_prose(spark, documents):
    texts = [prose(i, 60).upper().replace(" ", "!! ") if i % 3 == 0 else prose(i, 60) for i in range(150)]
    sample = spark.createDataFrame([(t, int(i % 3 > 0)) for i, t in enumerate(texts)], "text string, label int")
    rows = quality.quality_scores(documents([prose(900, 50).upper().replace(" ", "!! "), prose(901, 50), *ODD_TEXTS]), quality.fit_quality(sample)).collect()
    assert [r["predicted"] for r in sorted(rows)[:2]] == [0, 1]
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 2 + len(ODD_TEXTS)


def test_pipeline_on_an_empty_table(spark, tmp_path, root):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
