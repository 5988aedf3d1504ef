"""Remove every byte of a corpus that a repeated string of a given length covers.

A string is a window of ``size`` bytes, and a window starts at every byte.  They
are sorted into groups of equal ones as a radix sort does, by the most
significant digit first, only as deep as a window is long; a window that is
alone in its group after a digit drops out.  Digits are chosen so that
neighbouring windows share them, because a row for every byte would be many
times the corpus:

1. The seed: among the strings of half the length in a window, the one with the
   smallest hash.  Up to ``size / 2`` windows in a row have the same seed in the
   same place; such a run is one row.
2. The text under a whole run.  Runs with equal text consist of equal windows.
3. The text of single windows, only for runs that share a seed but not their text.

Seeds and texts are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.llm.frames import free_name, saved

SIZE = 200
# Bytes hashed at once; the low bits of a packed hash hold a place in such a block.
BLOCK_BITS = 20
_BASE = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of any stretch of a block of bytes, from running sums modulo 2**64."""

    def __init__(self, size: int):
        length = (1 << BLOCK_BITS) + size
        powers = lambda base: np.multiply.accumulate(np.array([1] + [base] * length, np.uint64))
        self.powers, self.inverse = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([[np.uint64(0)], np.cumsum(self.values[data] * self.powers[:len(data)])])

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (sums[end] - sums[start]) * self.inverse[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _least_places(h: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value among ``width`` neighbours from each place on, the first of equal ones."""
    low = np.uint64((1 << BLOCK_BITS + 1) - 1)
    packed = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    rows = np.append(packed, np.full(-len(h) % width, ~np.uint64(0))).reshape(-1, width)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(h) - width + 1
    return (np.minimum(after[:n], before[width - 1:width - 1 + n]) & low).astype(np.int64)


def seeded_runs(data: np.ndarray, starts: np.ndarray, size: int, hashes: Hashes) -> Iterator[tuple[np.ndarray, ...]]:
    """``seed, context, first, windows`` of all runs in texts that lie end to end in ``data``.

    ``starts`` holds where each text starts and, last, where all end.
    """
    step, seed_length = 1 << BLOCK_BITS, size // 2
    for at in range(int(starts[0]), int(starts[-1]) - size + 1, step):
        block = data[at:min(at + step + size - 1, int(starts[-1]))]
        sums = hashes.sums(block)
        places = np.arange(len(block) - seed_length + 1)
        seeds = hashes.between(sums, places, places + seed_length)
        least = _least_places(seeds, size - seed_length + 1)
        texts = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + len(least))] - at
        first = np.union1d(np.append(0, np.flatnonzero(np.diff(least)) + 1), texts)
        text = np.searchsorted(starts, first + at, "right") - 1
        end = np.minimum(np.append(first[1:], len(least)), starts[text + 1] - at - size + 1)
        whole = end > first
        first, end = first[whole], end[whole]
        yield seeds[least[first]], hashes.between(sums, first, end + size - 1), first + at, end - first


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array without nulls, and where each value starts; the last entry is the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def _runs(texts: DataFrame, size: int) -> DataFrame:
    """``seed, context, text_key, first, windows`` of every run; ``first`` counts from the start of its text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(size)
        for batch in batches:
            data, starts = _bytes_of(batch["data"])
            keys = batch["text_key"].to_numpy()
            for seed, context, first, windows in seeded_runs(data, starts, size, hashes):
                text = np.searchsorted(starts, first, "right") - 1
                yield pa.record_batch({"seed": seed.view(np.int64), "context": context.view(np.int64), "text_key": keys[text],
                                       "first": (first - starts[text]).astype(np.int32), "windows": windows.astype(np.int32)})

    return texts.mapInArrow(find, "seed long, context long, text_key long, first int, windows int")


def _single_windows(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """``window, text_key, first, alone`` of every window in ``runs (text_key, first, windows, alone)``."""
    listed = runs.groupBy("text_key").agg(F.collect_list(F.struct("first", "windows", "alone")).alias("runs"))
    held = texts.dropDuplicates(["text_key"]).join(listed, "text_key")

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(size)
        for batch in batches:
            data, starts = _bytes_of(batch["data"])
            for key, at, end, listed in zip(batch["text_key"].to_pylist(), starts.tolist(), starts[1:].tolist(), batch["runs"]):
                first, count, alone = (f.to_numpy(zero_copy_only=False) for f in listed.values.flatten())
                places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                alone = np.repeat(alone, count)
                for block in np.unique(places >> BLOCK_BITS).tolist():
                    here = places >> BLOCK_BITS == block
                    start = block << BLOCK_BITS
                    sums = hashes.sums(data[at + start:min(end, at + start + (1 << BLOCK_BITS) + size - 1)])
                    inside = places[here] - start
                    found = hashes.between(sums, inside, inside + size)
                    yield pa.record_batch({"window": found.view(np.int64), "text_key": np.full(len(found), key),
                                           "first": places[here].astype(np.int32), "alone": pa.array(alone[here])})

    return held.select("text_key", "data", "runs").mapInArrow(hash_windows, "window long, text_key long, first int, alone boolean")


def repeated_windows(texts: DataFrame, size: int = SIZE) -> DataFrame:
    """``text_key, first, windows``: where windows that also start elsewhere begin, for ``texts (text_key, data)``.

    Equal texts have equal keys, and each of them counts.  Neighbouring rows may touch or overlap.
    """
    runs = saved(_runs(texts, size), "runs")
    seeds = saved(runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "seeds")
    shared = saved(runs.join(seeds, "seed"), "shared-runs")
    contexts = shared.groupBy("seed", "context", "windows").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first")).alias("one"))
    contexts = saved(contexts, "run-texts")
    whole = shared.join(contexts.where("n > 1").select("seed", "context", "windows"), ["seed", "context", "windows"], "left_semi")

    mixed = contexts.groupBy("seed").agg(F.count("*").alias("texts"), F.min("n").alias("least")).where("texts > 1 and least = 1").select("seed")
    open_runs = contexts.join(mixed, "seed").select("one.*", "windows", (F.col("n") == 1).alias("alone"))
    # A run holds at most one of several equal windows, so no window has more than a small part of all rows.
    same = F.count("*").over(Window.partitionBy("window"))
    single = (_single_windows(texts, open_runs, size).withColumn("n", same).where("alone and n > 1")
              .select("text_key", "first", F.lit(1).alias("windows")))
    return whole.select("text_key", "first", "windows").distinct().unionByName(single)


_RESULT = "n_removed long, n_spans long, kept_sha256 string, kept binary"


def without_repeats(docs: DataFrame, size: int = SIZE, text_col: str = "text", keep_text: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with a new struct column ``n_bytes, n_removed, n_spans, kept_sha256, kept``, and that column's name.

    Texts are UTF-8 bytes; a null one is empty.  Every byte under a string of
    ``size`` bytes that also starts at another place, in the same text or another
    one, is removed; places may overlap.  ``n_spans`` counts the stretches that go,
    ``kept`` holds the other bytes in order (null unless ``keep_text``).  Strings are
    judged on the whole input: copies all lose what they share, none stays.
    Repeated rows are copies of each other.
    """
    name, key = free_name(docs, "repeats"), free_name(docs, "text_key")
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64(data).alias("text_key"), data.alias("data")).where(F.octet_length("data") >= size)
    listed = saved(repeated_windows(texts, size).groupBy("text_key")
                   .agg(F.collect_list("first").alias("first"), F.collect_list("windows").alias("windows")), "repeats")

    @F.arrow_udf(_RESULT)
    def cut(texts: pa.Array, first: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, starts, counts in zip(texts, first, windows):
            text = text.as_py()
            removed = spans = 0
            if starts.is_valid:
                starts, counts = starts.values.to_numpy(), counts.values.to_numpy()
                edges = np.bincount(starts, minlength=len(text) + 1) - np.bincount(starts + counts + size - 1, minlength=len(text) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                removed, spans = int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((removed, spans, hashlib.sha256(text).hexdigest(), text if keep_text else None))
        kinds = {"n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary()}
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds.values())], list(kinds))

    found = docs.withColumn(key, F.xxhash64(data)).join(
        listed.select(F.col("text_key").alias(key), F.struct("first", "windows").alias(name)), key, "left")
    result = found.withColumn(name, cut(data, f"{name}.first", f"{name}.windows"))
    return result.select(*docs.columns, F.struct(F.octet_length(data).cast("long").alias("n_bytes"), f"{name}.*").alias(name)), name
