"""Near-duplicate documents by order min-hash, confirmed by banded alignment.

Candidates come from a document's five-word runs, each labelled with how often
it occurred before.  A sketch takes the few labelled runs with the smallest
hashes and keeps them in text order, so two documents share it when they have
the same runs in the same order: it follows edit similarity, which plain
min-hash does not.  Documents that share a sketch are aligned word by word: they
match when the longest common subsequence of their words, within the band that
the threshold leaves, is at least ``similarity`` of their union.  One changed
word therefore counts once, although it breaks five runs.

Copies of one text are one node from the start, however many there are.  Within
a bucket of candidates, every node is first aligned with one hub, the node that
shares most sketches; only nodes that this leaves in different groups are then
aligned with each other.  A family of edited copies may hold very many texts
that are alike, but not enough for a match: a bitmap of each text's words tells
how many words the other one lacks at least, which rules nearly all of those
pairs out before they are made.  No link between groups is skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.components import connected_components
from logsignal.llm.frames import checkpointed, free_name, saved
from logsignal.llm.words import Shingles, chunks, mix, shingles, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With one word in 20 changed, two texts have 0.63 of their runs in common.  A sketch of 3 runs then agrees with probability
# 0.63 ** 3, and one of 32 does in 999 of 1,000 cases; with one word in 12 changed in 980, and right at similarity 0.8 in 850.
SKETCHES = 32
SKETCH_RUNS = 3
# Bits of the map of a text's words, in 64-bit numbers.  Texts of over 1,000 words fill it up, and it rules out less.
MAP_WORDS = 32
# Nodes of a bucket that one task compares with as many others; larger buckets are split into blocks.
BLOCK_NODES = 1000

_SEEDS = mix(np.arange(1, 257, dtype=np.uint64))


def labelled(runs: Shingles) -> np.ndarray:
    """Hashes of the runs of words together with the number of equal runs before them in their text."""
    key = runs.hash ^ mix(runs.text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    if fresh.all():
        return runs.hash
    place = np.arange(len(key))
    nth = np.empty(len(key), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(nth > 0, mix(runs.hash + nth * _SEEDS[0]), runs.hash)


def order_sketches(runs: Shingles, count: int = SKETCHES, take: int = SKETCH_RUNS) -> np.ndarray:
    """``count`` sketches for each text: its ``take`` smallest labelled runs under each hash, in text order."""
    texts = len(runs.first) - 1
    sizes = np.diff(runs.first)
    hashes = labelled(runs)
    # Nearly always, the smallest few are below this bound, and only those need sorting.
    share = np.minimum(1.0, (take + 16) / np.maximum(sizes, 1))
    bound = np.where(share >= 1, np.uint64(2**64 - 1), (share * 2.0**63).astype(np.uint64) * np.uint64(2))
    out = np.zeros((texts, count), np.uint64)
    for t in range(count):
        ranks = (hashes ^ _SEEDS[2 * t]) * (_SEEDS[2 * t + 1] | np.uint64(1))
        below = bound.copy()
        while True:
            at = np.flatnonzero(ranks <= below[runs.text])
            found = np.bincount(runs.text[at], minlength=texts)
            lacking = found < np.minimum(take, sizes)
            if not lacking.any():
                break
            below[lacking] = np.uint64(2**64 - 1)
        text = runs.text[at]
        order = np.lexsort((ranks[at], text))
        at, text = at[order], text[order]
        place = np.arange(len(at)) - np.searchsorted(text, text)
        few = place < take
        chosen = np.full((texts, take), len(hashes), np.int64)
        chosen[text[few], place[few]] = at[few]
        chosen.sort(axis=1)
        values = np.append(hashes, np.uint64(0))[chosen]
        total = np.full(texts, _SEEDS[t], np.uint64)
        for k in range(take):
            total = mix(total + values[:, k])
        out[:, t] = total
    return out


def word_maps(runs: Shingles) -> np.ndarray:
    """For each text, ``MAP_WORDS`` numbers with one bit set for every labelled word; several words may share a bit."""
    texts = len(runs.first) - 1
    bits = np.zeros((texts, MAP_WORDS * 64), np.uint8)
    bits[runs.text, (labelled(runs) % np.uint64(MAP_WORDS * 64)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1, bitorder="little").view("<i8")


_PROFILE = pa.struct([("words", pa.int32()), ("sketches", pa.list_(pa.int64())), ("map", pa.list_(pa.int64()))])


@F.arrow_udf(T.StructType().add("words", T.IntegerType()).add("sketches", T.ArrayType(T.LongType())).add("map", T.ArrayType(T.LongType())))
def _profile(texts: pa.Array) -> pa.Array:
    """The number of words of each text, its sketches (none for a text without words), and the map of its words."""
    parts = []
    for part in chunks(texts):
        words = split_words(part)
        sizes = np.diff(words.first)
        sketches = order_sketches(shingles(words, SHINGLE_WORDS))[sizes > 0].astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, SKETCHES, 0))]).astype(np.int32)
        each = np.arange(len(sizes) + 1, dtype=np.int32) * MAP_WORDS
        parts.append(pa.StructArray.from_arrays(
            [pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketches.ravel())),
             pa.ListArray.from_arrays(pa.array(each), pa.array(word_maps(shingles(words, 1)).ravel()))], fields=list(_PROFILE)))
    return pa.concat_arrays(parts)


@F.arrow_udf(T.BinaryType())
def word_sequence(texts: pa.Array, size: pa.Array) -> pa.Array:
    """The runs of ``size`` words of each text in order, four bytes each."""
    parts = []
    for part in chunks(texts):
        runs = shingles(split_words(part), size[0].as_py() if len(size) else 1)
        data = (runs.hash >> np.uint64(32)).astype("<u4")
        offsets = (runs.first * 4).astype(np.int32)
        parts.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return pa.concat_arrays(parts)


def banded_similarity(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Common subsequence over union of two sequences, exact if it reaches ``similarity``; else at most that exact value.

    The common ends are taken off first.  The rest is aligned row by row, one
    bit for each place of ``b`` within the band; places further apart than the
    differences that the threshold allows can't belong to a match.
    """
    n, m = len(a), len(b)
    if not n or not m:
        return 0.0
    allowed = int((n + m) * (1 - similarity) / (1 + similarity) + 1e-9)
    if abs(n - m) > allowed:
        return 0.0
    short = min(n, m)
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[n - short + head:][::-1] != b[m - short + head:][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head:n - tail], b[head:m - tail]
    common = head + tail
    if len(a) and len(b):
        # Words with very many places get these as one number; there are few such words.
        values, counts = np.unique(b, return_counts=True)
        masks = {x: int.from_bytes(np.packbits(b == x, bitorder="little").tobytes(), "little")
                 for x in values[counts > max(16, math.isqrt(len(b)))].tolist()}
        places: dict[int, list[int]] = {}
        for j, x in enumerate(b.tolist()):
            if x not in masks:
                places.setdefault(x, []).append(j)
        width = 2 * allowed + 1
        full = (1 << width) - 1
        row, low = full, -allowed          # bit k stands for place low + k of b; a cleared bit is a step of the match
        for x in a.tolist():
            mask = masks.get(x, 0)
            hits = (mask >> low if low >= 0 else mask << -low) & full
            for j in places.get(x, ()):
                if low <= j < low + width:
                    hits |= 1 << (j - low)
            if hits:
                row = ((row + (row & hits)) | (row & ~hits)) & full
            common += not row & 1
            row = row >> 1 | 1 << (width - 1)
            low += 1
        common += width - row.bit_count()
    return common / (n + m - common)


@F.arrow_udf(T.DoubleType())
def _alignment(a: pa.Array, b: pa.Array, similarity: pa.Array) -> pa.Array:
    pairs = zip(a, b, similarity.to_pylist(), strict=True)
    return pa.array([banded_similarity(np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4"), s)
                     for x, y, s in pairs], pa.float64())


def text_node(text: Column | str) -> Column:
    """A 64-bit name for a text; null counts as empty.  Two of a billion texts collide with odds of 1 in 37."""
    return F.xxhash64(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """One row for each distinct text: ``node, id, copies, group, group_id``.

    ``id`` is the smallest id with that text, ``copies`` the number of rows
    with it, ``group_id`` the smallest id of its group of near-duplicates and
    ``group`` the text node that has this id.  Groups are the connected
    components of all pairs that match.  Texts without words (null, empty,
    punctuation) only group with exact copies.  Rows whose id is null are
    compared too; a group has a null ``group_id`` if none of its rows has an id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiled = rows.select("id", text_node("text").alias("node"), _profile("text").alias("p"))
    nodes = saved(profiled.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("p").alias("p"))
                  .select("node", "id", "copies", "p.*"), "near-duplicate-nodes")
    members = nodes.where("words > 0").select("node", "words", F.explode("sketches").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(members.join(shared, "bucket"))
    first = checkpointed(_hub_pairs(members, similarity))
    links = checkpointed(_matching(first, rows, nodes, similarity))
    rest = checkpointed(_pairs_between_groups(members, nodes, connected_components(links), similarity).join(first, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        links = links.union(_matching(rest, rows, nodes, similarity))
    parts = connected_components(links)
    grouped = nodes.select("node", "id", "copies").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    best = grouped.groupBy("component").agg(F.min("id").alias("group_id"),
                                            F.coalesce(F.min_by("node", "id"), F.min("node")).alias("group"))
    return grouped.join(best, "component").select("node", "id", "copies", "group", "group_id")


def _alike_in_size(similarity: float) -> Column:
    """Texts whose numbers of words differ more than this can't match."""
    return F.least("words", "other_words") >= similarity * F.greatest("words", "other_words")


def _hub_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Every node with the hub of each of its buckets: the node with the largest buckets overall."""
    weights = members.groupBy("node").agg(F.sum(F.log2("size")).alias("weight"))
    hubs = (members.join(weights, "node").groupBy("bucket")
            .agg(F.max(F.struct("weight", "node", "words")).alias("hub"))
            .select("bucket", F.col("hub.node").alias("other"), F.col("hub.words").alias("other_words")))
    return (members.join(hubs, "bucket").where(F.col("node") != F.col("other")).where(_alike_in_size(similarity))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _pairs_between_groups(members: DataFrame, nodes: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes that share a bucket but no group yet, unless their maps show that they can't match."""
    placed = members.where("size > 2").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    split = (placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"))
             .where("low < high").select("bucket", F.ceil(F.col("n") / BLOCK_NODES).alias("blocks")))
    placed = (placed.join(split, "bucket").join(nodes.select("node", "map"), "node")
              .select("bucket", "node", "words", "part", "map", F.expr("pmod(node, blocks)").alias("block"), "blocks"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def close(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        node, words, part, block = (table[c].to_numpy() for c in ("node", "words", "part", "block"))
        maps = table["map"].combine_chunks().flatten().to_numpy().reshape(-1, MAP_WORDS)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = [right[:0]]
        first = [right[:0]]
        for x in left:
            near = right[(part[right] != part[x]) & ((right > x) | (low != high))]
            near = near[most_common_words(maps[x], words[x], maps[near], words[near]) * (1 + similarity) + 1e-6 >= similarity * (words[x] + words[near])]
            found.append(near)
            first.append(np.full(len(near), x))
        a, b = node[np.concatenate(first)], node[np.concatenate(found)]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return (paired.groupBy("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInArrow(close, "a long, b long").distinct())


def most_common_words(one: np.ndarray, words: int, others: np.ndarray, other_words: np.ndarray) -> np.ndarray:
    """Bounds on the words that a text has in common with others: a bit that only one map has is a word that the other text lacks."""
    lacking = np.bitwise_count((one & ~others).view(np.uint64)).sum(axis=1, dtype=np.int64)
    lacked = np.bitwise_count((others & ~one).view(np.uint64)).sum(axis=1, dtype=np.int64)
    return np.minimum(words - lacking, other_words - lacked)


def text_sequences(wanted: DataFrame, rows: DataFrame, nodes: DataFrame, run_words: int = 1) -> DataFrame:
    """``node, runs`` for the text nodes of ``wanted``: their runs of words, read from the row with the text's smallest id."""
    # One key for text and id: repeated rows then meet in the partitions that the join has made.
    key = F.xxhash64("node", "id").alias("key")
    wanted = wanted.select("node").distinct().join(nodes.select("node", "id"), "node").select(key, "node")
    rows = rows.withColumn("node", text_node("text")).select(key, "text")
    # Grouped before the Python step, which would hide the join's partitioning and cost another shuffle.
    texts = rows.join(wanted, "key").groupBy("key").agg(F.first("node").alias("node"), F.first("text").alias("text"))
    return saved(texts.select("node", word_sequence("text", F.lit(run_words)).alias("runs")), "text-sequences")


def _matching(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose alignment reaches ``similarity``."""
    texts = text_sequences(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), rows, nodes)
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("runs").alias("left")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("runs").alias("right")), "b")
            .where(_alignment("left", "right", F.lit(similarity)) >= similarity).select("a", "b"))


def grouped_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id, kept`` for every row: its group's smallest id, and whether the row has that id."""
    groups = near_duplicate_groups(docs, id_col, text_col, similarity).select("node", "group_id")
    return (docs.select(F.col(id_col).alias("doc_id"), text_node(text_col).alias("node")).join(groups, "node")
            .select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            similarity: float = SIMILARITY) -> DataFrame:
    """One row of each group of near-duplicates, unchanged: one with the group's smallest id.

    Texts without words are kept once for each different text.  Rows that
    repeat the id and text of a kept row are left out as well.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, similarity).where(F.col("node") == F.col("group"))
    node, wanted = free_name(docs, "text_node"), free_name(docs, "kept_id")
    rows = docs.withColumn(node, text_node(text_col))
    twice = checkpointed(rows.groupBy(F.col(id_col).alias(wanted), F.col(node).alias("node")).count().where("count > 1"))
    kept = groups.select("node", F.col("group_id").alias(wanted))
    once = kept.join(twice, (kept["node"] == twice["node"]) & kept[wanted].eqNullSafe(twice[wanted]), "left_anti")
    same = lambda ids: (F.col(node) == ids["node"]) & F.col(id_col).eqNullSafe(ids[wanted])
    unique = rows.join(once, same(once), "left_semi")
    if twice.isEmpty():
        return unique.drop(node)
    repeated = kept.join(twice, (kept["node"] == twice["node"]) & kept[wanted].eqNullSafe(twice[wanted]), "left_semi")
    return unique.union(rows.join(repeated, same(repeated), "left_semi").dropDuplicates([node])).drop(node)
