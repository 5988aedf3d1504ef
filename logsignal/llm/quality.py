"""Text quality by a sparse ensemble of rules.

Trees grown over statistics of labelled texts are cut into rules: each path
from a root is a conjunction of comparisons.  A lasso logistic regression
weighs the rules and drops most of them.  What remains is compiled to one Spark
expression over the statistics, so scoring needs no model at run time and each
score can be read as the rules that made it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.frames import checkpointed
from logsignal.llm.words import chunks, mix, shingles, split_words, utf8

TREES, DEPTH, LASSO = 20, 3, 0.001
KEEP_SCORE = 0.3

_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "spaces": b" \t",
            "lines": b"\n", "marks": b"!?", "symbols": b"#$%&*+/<=>@\\^_`{|}~[]"}
STATISTICS = ["words", "word_bytes", *(f"{k}_share" for k in _CLASSES), "distinct_words", "same_neighbours", "repeated_runs"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are of the text's bytes, words or word runs, 0 for an empty text."""
    data, offsets = utf8(texts)
    words = split_words(texts)
    n, size = np.diff(words.first), np.diff(offsets)
    text = words.text
    share = lambda x, total: x / np.maximum(total, 1)

    columns = [n.astype(float), share(np.bincount(text, words.end - words.start, len(n)), n)]
    for chars in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(chars)] = True
        sums = np.concatenate([[0], np.cumsum(table[data])])
        columns.append(share(sums[offsets[1:]] - sums[offsets[:-1]], size))
    columns.append(share(_distinct(words.hash, text, len(n)), n))
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1]))
    columns.append(share(np.bincount(text[same], minlength=len(n)), n))
    runs = shingles(words, 5)
    count = np.diff(runs.first)
    columns.append(np.where(count > 0, 1 - share(_distinct(runs.hash, runs.text, len(n)), count), 0))
    return np.column_stack(columns)


def _distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The number of different hashes in each text."""
    order = np.argsort(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[fresh], minlength=texts)


@F.arrow_udf(T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    """``STATISTICS`` of each text; a null text counts as empty."""
    table = np.concatenate([text_statistics(part) for part in chunks(texts)])
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T.copy()], STATISTICS)


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, is it at most, threshold)``."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self, stats: Column) -> Column:
        return reduce(Column.__and__, [stats[s] <= t if low else stats[s] > t for s, low, t in self.tests])


@dataclass
class RuleModel:
    """Weighted rules and an intercept."""

    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self, stats: Column) -> Column:
        """The probability of label 1 as a Spark expression over a column of statistics."""
        terms = [F.when(rule.column(stats), w).otherwise(0.0) for rule, w in zip(self.rules, self.weights, strict=True)]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def _paths(node, names: list[str], tests: tuple = ()) -> list[Rule]:
    """The rules of all nodes below ``node``; of several tests of one statistic the tightest stays."""
    rules = [Rule(tests)] if tests else []
    if node.subtreeDepth() == 0:
        return rules
    name, cut = names[node.split().featureIndex()], float(node.split().threshold())
    for child, low in ((node.leftChild(), True), (node.rightChild(), False)):
        kept = tuple(t for t in tests if t[:2] != (name, low))
        rules += _paths(child, names, tuple(sorted((*kept, (name, low, cut)))))
    return rules


def fit_quality(sample: DataFrame, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO) -> RuleModel:
    """Fit on ``text, label`` rows of a bounded sample, label 1 for good texts.

    A sample with a single label gives a model without rules that always
    returns that label, and an empty one a model that returns 1.
    """
    stats = checkpointed(sample.select(statistics("text").alias("s"), F.col("label").cast("double").alias("label")))
    spread = stats.agg(F.min("label"), F.max("label")).first()
    if spread[0] == spread[1]:
        return RuleModel([], [], -20.0 if spread[0] == 0 else 20.0)
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(stats.select("label", "s.*")).select("label", "x")
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=11).fit(rows)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._call_java("rootNode"), STATISTICS)))
    fired = stats.select("label", *[r.column(F.col("s")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="x").transform(fired).select("label", "x")
    fit = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=lasso, maxIter=100).fit(fired)
    used = [(r, float(w)) for r, w in zip(rules, fit.coefficients.toArray(), strict=True) if w]
    return RuleModel([r for r, _ in used], [w for _, w in used], float(fit.intercept))


def quality_scores(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text",
                   keep_score: float = KEEP_SCORE) -> DataFrame:
    """``doc_id, score, predicted`` for every row; ``predicted`` is 1 from ``keep_score`` up."""
    scored = (docs.select(F.col(id_col).alias("doc_id"), statistics.asNondeterministic()(F.col(text_col)).alias("s"))
              .select("doc_id", model.score(F.col("s")).alias("score")))
    return scored.withColumn("predicted", F.when(F.col("score") >= keep_score, 1).otherwise(0))
