"""Phrases whose words stand together more often than their parts' own counts suggest.

Texts are lower-cased (A to Z), split into pieces at punctuation and line ends,
and pieces into words.  Every word starts one window: itself and the next four
words of its piece, padded with empty words at the end.  Only these longest
windows are counted.  A ROLLUP over their word columns then adds up the counts
of all shorter phrases, because a phrase starts exactly those windows that
begin with it; its top level is the number of words.

Most windows of a large corpus occur once.  A phrase can only be frequent when
all pairs and triples of neighbouring words in it are, so these are counted first,
in tables of fixed size that add up those with the same hash, and windows end
before a rare one.  Words that share a slot can only make a window longer than needed,
never shorter: the counts that are reported stay exact at every size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.llm.frames import saved

LONGEST = 5
SLOTS = 1 << 26                 # 8 MB as a bitmap, whatever the corpus
# Text handled at once within a task.
BLOCK_BYTES = 3 << 20
# A to Z become small letters, characters that end a piece a line feed, and tabs spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\x09",
                         b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of string ``texts`` in order: number of each word, its piece, and the words by number."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    pieces = pa.array([t.as_py().translate(_PLAIN) for t in texts], pa.large_binary()).cast(pa.large_string())
    words = pc.split_pattern(pc.list_flatten(pc.split_pattern(pieces, "\n")), " ")
    piece, words = pc.list_parent_indices(words), pc.list_flatten(words)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), piece.filter(real).to_numpy(), coded.dictionary


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, pa.Array]]:
    """Language and words of consecutive documents, at most about ``BLOCK_BYTES`` of text or one document at once."""
    for batch in batches:
        block = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for start, end in zip(edges, edges[1:]):
            rows = batch.slice(start, end - start)
            for lang in rows["lang"].unique().to_pylist():
                yield lang, *words_of(rows["text"].filter(pc.equal(rows["lang"], lang)))


def _reaches(lang: str, codes: np.ndarray, piece: np.ndarray, words: pa.Array, frequent: np.ndarray | None,
             known: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For windows of 1, 2, ... words: where one starts, and the slots of all of them.

    A window lies in one piece, and all of 2 to ``known`` words within it are
    ``frequent`` by that bitmap.
    """
    hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    mixed = np.full(len(codes), pd.util.hash_array(np.array([lang], object))[0])
    reached = np.ones(len(codes), bool)
    for k in range(LONGEST):
        if k:
            reached = reached & _shifted(reached, 1) & (_shifted(piece + 1, k) == piece + 1)
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + _shifted(hashed, k)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        slots = (mixed >> np.uint64(38)).astype(np.int64) % SLOTS
        if 0 < k < known:
            reached &= (frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
        yield reached, slots


def _shifted(values: np.ndarray, k: int) -> np.ndarray:
    """``values`` from ``k`` places on, filled up with zeros."""
    return np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))


def frequent_slots(texts: DataFrame, least: int, lengths: range, frequent: np.ndarray | None = None) -> np.ndarray:
    """Bitmap of the slots that at least ``least`` windows of ``lengths`` words fall into, and of ``frequent`` shorter ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = islice(_reaches(*block, frequent, lengths.start - 1), lengths.start - 1, lengths.stop - 1)
            slots, n = np.unique(np.concatenate([slots[reached] for reached, slots in found]), return_counts=True)
            yield pa.record_batch({"slot": slots + 1, "n": n})

    slots = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    parts = (slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
    size = 4096                  # bytes in one of Spark's bitmaps, which count from 1
    bitmap = np.zeros(SLOTS // 8, np.uint8) if frequent is None else frequent.copy()
    for part, bits in parts:
        bitmap[(part - 1) * size:part * size] |= np.frombuffer(bits, np.uint8)
    return bitmap


def longest_windows(texts: DataFrame, least: int) -> DataFrame:
    """``lang, w1..w5, n``: how often each padded window starts; it ends before words that surely make it rare."""
    frequent = frequent_slots(texts, least, range(2, 3))
    frequent = frequent_slots(texts, least, range(3, 4), frequent)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, piece, words in _blocks(batches):
            columns = [np.where(reached, _shifted(codes, k), len(words)).astype(np.int32)
                       for k, (reached, _) in enumerate(_reaches(lang, codes, piece, words, frequent, 3))]
            counted = pa.table(dict(zip(_WORDS, columns))).group_by(_WORDS, use_threads=False).aggregate([([], "count_all")])
            named = pa.concat_arrays([words.cast(pa.large_string()), pa.array([""], pa.large_string())])
            out = {w: named.take(counted[w].combine_chunks()).cast(pa.string()) for w in _WORDS}
            yield pa.record_batch({"lang": pa.array([lang] * len(counted), pa.string()), **out, "n": counted["count_all"].combine_chunks()})

    schema = ", ".join(f"{w} string" for w in _WORDS)
    return texts.mapInArrow(windows, f"lang string, {schema}, n long").groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """``lang, size, phrase, f`` of all phrases with ``least`` occurrences; size 0 holds each language's number of words."""
    levels = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("g"))
    size = F.lit(LONGEST) - F.length(F.regexp_replace(F.bin("g"), "0", ""))
    ends_in_word = reduce(lambda rest, k: F.when(F.col("size") == k, F.col(f"w{k}") != "").otherwise(rest),
                          range(1, LONGEST + 1), F.lit(True))
    return (levels.withColumn("size", size).where("size >= 0").where(ends_in_word)
            .where((F.col("size") == 0) | (F.col("f") >= least))
            .select("lang", "size", F.concat_ws(" ", *_WORDS).alias("phrase"), "f"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, covered_percent: int = 100, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts a phrase of two to five words with at least ``least``
    occurrences, ``l`` and ``r`` its parts on both sides of its weakest cut, and
    ``n`` all words of the language; the score is ``floor(1000 a n / (l r))``.  Of
    cuts with equal scores the first counts.  A phrase goes when a longer one
    that holds it occurs at least ``covered_percent`` percent as often.  Equal
    scores are ordered by count and then by the phrase's bytes.

    Null texts are empty and null languages ``und``; repeated rows count as often
    as they stand.  Without a frequent phrase there are no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = saved(phrase_counts(longest_windows(texts, least), least), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("size >= 2").select("lang", "size", "phrase", F.col("f").alias("a"), words.alias("words"))
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    side = lambda name, f: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cut.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("above", (wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(38,0)"))
              .withColumn("below", (wide("l") * wide("r")).cast("decimal(38,0)"))
              .withColumn("score", F.expr("above div below")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("w"))

    inner = (phrases.where("size > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("n")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (weakest.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * covered_percent)))
    order = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "w.l", "w.r", "w.n", "w.score"))
