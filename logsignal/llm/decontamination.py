"""Find benchmark items inside training documents, also when edited or paraphrased.

Runs of three words seed the search.  Where a document has any such run of a
benchmark item, the words around it are aligned with the whole item by
Smith-Waterman local alignment.  The score is the alignment's share of a
perfect one, so a verbatim passage scores 1 and a passage with words changed,
added or left out less.

Common phrases seed too, as edits may leave an item nothing else.  Most of them
stand among other words: where the surroundings have too few of the item's
words to reach the score, nothing is aligned.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.frames import free_name
from logsignal.llm.words import chunks, shingles, split_words

SEED_WORDS = 3
MIN_SCORE = 0.5
# Alignment scores of an equal word, a changed word, and a word that one side lacks.
EQUAL, CHANGED, MISSING = 2, -1, -1
# Benchmark words that are sent to the executors at once, about 50 MB; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000

MATCHES = T.ArrayType(T.StructType([
    T.StructField("item", T.IntegerType()), T.StructField("score", T.DoubleType()),
    T.StructField("first_word", T.IntegerType()), T.StructField("words", T.IntegerType())]))
_MATCHES = pa.list_(pa.struct([("item", pa.int32()), ("score", pa.float64()), ("first_word", pa.int32()), ("words", pa.int32())]))


@dataclass
class Items:
    """A block of benchmark items: their ids, word hashes, and seeds sorted by hash."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    seed: np.ndarray
    seed_item: np.ndarray
    seed_word: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        words = split_words(pa.array(texts, pa.string()))
        runs = shingles(words, SEED_WORDS)
        order = np.argsort(runs.hash, kind="stable")
        seed = runs.hash[order]
        # A table of the seeds' first 22 bits rules out most runs of a corpus at once.
        table = np.zeros(1 << 22, bool)
        table[(seed >> np.uint64(42)).astype(np.int64)] = True
        return cls(ids, words.hash, words.first, seed, runs.text[order], (runs.word - words.first[runs.text])[order], table)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` that equal a seed."""
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(42)).astype(np.int64)])
        if not len(self.seed):
            return at[:0]
        near = np.minimum(np.searchsorted(self.seed, hashes[at]), len(self.seed) - 1)
        return at[self.seed[near] == hashes[at]]


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman: the best score as a share of a verbatim copy's, and the passage's words that it spans."""
    n, m = len(item), len(passage)
    steps = np.arange(1, m + 1) * -MISSING
    above, begun = np.zeros(m + 1, np.int64), np.arange(m + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = above[:-1] + np.where(passage == word, EQUAL, CHANGED)
        skip = above[1:] + MISSING
        row = np.maximum(np.maximum(diagonal, skip), 0)
        start = np.where(row == 0, np.arange(1, m + 1), np.where(diagonal >= skip, begun[:-1], begun[1:]))
        # A word that the item lacks: the best earlier cell of the row, less one step for each word in between.
        lifted = row + steps
        peak = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == peak, np.arange(m), 0))
        above, begun = np.concatenate([[0], peak - steps]), np.concatenate([[0], start[source]])
        at = int(np.argmax(above))
        if above[at] > best[0]:
            best = (int(above[at]), int(begun[at]), at)
    return best[0] / (EQUAL * n), best[1], best[2] - best[1]


def _matches(texts: pa.Array, items: Items, min_score: float) -> pa.Array:
    rows = []
    for part in chunks(texts):
        words = split_words(part)
        runs = shingles(words, SEED_WORDS)
        hits = items.hits(runs.hash)
        low = np.searchsorted(items.seed, runs.hash[hits])
        size = np.searchsorted(items.seed, runs.hash[hits], "right") - low
        # One row for each text's run and each item that has it.
        hit = np.repeat(hits, size)
        seed = np.repeat(low, size) + np.arange(len(hit)) - np.repeat(np.cumsum(size) - size, size)
        text, item = runs.text[hit], items.seed_item[seed]
        begin = runs.word[hit] - items.seed_word[seed]      # where the item would start
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        length = np.diff(items.first)[item]
        fresh = np.ones(len(text), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > length[1:])
        groups = np.flatnonzero(fresh)
        found: dict[int, dict[int, tuple]] = {}
        for g, over in zip(groups, np.append(groups[1:], len(text))[:len(groups)], strict=True):
            t, i, n = int(text[g]), int(item[g]), int(length[g])
            a = max(int(words.first[t]), int(begin[g]) - n // 2)
            b = min(int(words.first[t + 1]), int(begin[over - 1]) + n + n // 2)
            whole, passage = items.words[items.first[i]:items.first[i + 1]], words.hash[a:b]
            # The share of the item's words that the passage has is the most that an alignment can score.
            if np.count_nonzero(np.isin(whole, passage)) / n < min_score:
                continue
            score, start, span = local_alignment(whole, passage)
            if score >= min_score and score > found.setdefault(t, {}).get(i, (0,))[0]:
                found[t][i] = (score, a + start - int(words.first[t]), span)
        rows += [[{"item": i, "score": s, "first_word": w, "words": n} for i, (s, w, n) in sorted(found.get(t, {}).items())]
                 for t in range(len(part))]
    return pa.array(rows, _MATCHES)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str):
    """Yield the benchmark's items in blocks of about ``BLOCK_WORDS`` words; items without words are left out."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0).distinct()
    for row in rows.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"]) // 5 + 1
        if size >= BLOCK_WORDS:
            yield Items.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", min_score: float = MIN_SCORE) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and that column's name: the benchmark items found in each text.

    The column is an array of ``item_id, score, first_word, words``, one entry
    for each item that scores ``min_score`` or more, with its best place in the
    text; it is empty for clean, null and empty texts.  Equal rows of the
    benchmark count once; items of the same id with other texts are all sought.
    """
    spark = docs.sparkSession
    name = free_name(docs, "benchmark_matches")
    kind = benchmark.schema[item_id].dataType.simpleString()
    out: Column = F.array().cast(f"array<struct<item_id:{kind},score:double,first_word:int,words:int>>")
    for items in _blocks(benchmark, item_id, item_text):
        found = _finder(spark.sparkContext.broadcast(items), min_score)(F.col(text_col))
        ids = F.from_json(F.lit(json.dumps(items.ids, default=str)), f"array<{kind}>")
        out = F.concat(out, _with_ids(found, ids))
    return docs.withColumn(name, out), name


def _with_ids(found: Column, ids: Column) -> Column:
    """Matches with their items' ids in place of their numbers."""
    return F.transform(found, lambda m: F.struct(F.get(ids, m["item"]).alias("item_id"), m["score"].alias("score"),
                                                 m["first_word"].alias("first_word"), m["words"].alias("words")))


def _finder(sent, min_score: float):
    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        return _matches(texts, sent.value, min_score)
    return find.asNondeterministic()  # so that a filter on the result doesn't search twice


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``doc_id, item_id, score, first_word, words`` for every benchmark item found in a document."""
    marked, name = benchmark_matches(docs, benchmark, **options)
    return marked.select(F.col(id_col).alias("doc_id"), F.inline(name))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    marked, name = benchmark_matches(docs, benchmark, **options)
    return marked.where(F.size(name) == 0).drop(name)
