"""Severity of toxic language by cumulative-link ordinal regression.

A text is a sparse set of features: its words, and the beginnings of its words,
which also catch inflected forms.  One weight per feature is shared by all
grades; ordered thresholds cut the sum of a text's weights into grades, and the
expected grade is its severity.  The features are chosen and the weights fitted
on a bounded sample; every text is then scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.frames import checkpointed, free_name
from logsignal.llm.words import chunks, mix, prefixes, split_words

FEATURE_BITS = 20
PREFIX_BYTES = (4, 6, 8)
# The features that tell toxic texts from others best, by a likelihood ratio test, of those in at least so many texts.
MAX_FEATURES, MIN_TEXTS = 1500, 3
RIDGE = 0.3


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word and word beginning; repeats are kept."""
    words = split_words(texts)
    kinds = [words.hash] + [mix(prefixes(words, n) + np.uint64(n)) for n in PREFIX_BYTES]
    features = np.concatenate(kinds) >> np.uint64(64 - FEATURE_BITS)
    return np.tile(words.text, len(kinds)), features.astype(np.int64)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(text << FEATURE_BITS | feature)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _feature_set(texts: pa.Array) -> pa.Array:
    parts = []
    for part in chunks(texts):
        text, feature = _distinct(*text_features(part))
        offsets = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32))))
    return pa.concat_arrays(parts)


@dataclass
class OrdinalModel:
    """Features in ascending order with their weights, and one threshold below each grade from 1 up."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """For each text, the probabilities that its grade is at least 1, 2, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -500, 500)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """``above`` for each text of an Arrow column."""
        table = np.zeros(1 << FEATURE_BITS, np.float64)
        table[self.features] = self.weights
        out = []
        for part in chunks(texts):
            text, feature = text_features(part)
            used = np.flatnonzero(table[feature])
            text, feature = _distinct(text[used], feature[used])
            out.append(self.above(np.bincount(text, table[feature], minlength=len(part))))
        return np.concatenate(out)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, features: np.ndarray, ridge: float = RIDGE,
                steps: int = 400) -> OrdinalModel:
    """Fit shared weights and ordered thresholds by gradient steps on the penalised likelihood.

    ``rows`` holds each text's places in ``features``; ``grades`` count from 0.
    The first threshold is free and the gaps between them are exponentials, so
    they stay in order.
    """
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    place = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    top = int(grades.max(initial=1))
    values = np.zeros(len(features) + top)
    first, second = np.zeros_like(values), np.zeros_like(values)
    n = max(1, len(rows))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, steps + 1):
        weights, cuts = values[:len(features)], values[len(features):]
        gaps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(gaps)])
        sums = np.bincount(text, weights[place], minlength=len(rows))
        reach = np.ones((len(rows), top + 2))
        reach[:, 1:-1] = sigmoid(sums[:, None] - thresholds)
        reach[:, -1] = 0
        at = np.arange(len(rows))
        lower, upper = reach[at, grades], reach[at, grades + 1]
        chance = np.maximum(lower - upper, 1e-12)
        d_lower, d_upper = lower * (1 - lower) / chance, upper * (1 - upper) / chance
        by_sum = (d_upper - d_lower) / n
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, d_lower / n)
        np.add.at(by_cut, grades + 1, -d_upper / n)
        by_cut = by_cut[1:-1]
        slope = np.concatenate([np.bincount(place, by_sum[text], minlength=len(features)) + ridge * weights / n,
                                [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    cuts = values[len(features):]
    return OrdinalModel(features, values[:len(features)], cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))]))


def fit_toxicity(sample: DataFrame, max_features: int = MAX_FEATURES) -> OrdinalModel:
    """Fit severity on ``text, label`` rows of a bounded sample; labels are grades from 0, or just 0 and 1.

    Where labels only say whether a text is toxic, toxic texts with more than
    the usual number of toxic features take grade 2 and the others grade 1.
    A sample without toxic texts gives a model that calls nothing toxic.
    """
    sets = checkpointed(sample.select(_feature_set("text").alias("f"), "label"))
    toxic = F.when(F.col("label") > 0, 1).otherwise(0)
    totals = sets.agg(F.count("*").alias("n"), F.sum(toxic).alias("bad"), F.max("label").alias("top")).first()
    bad, good = totals["bad"] or 0, totals["n"] - (totals["bad"] or 0)
    if not bad or not good:
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf if not bad else -np.inf]))
    counts = (sets.select(F.explode("f").alias("feature"), toxic.alias("bad")).groupBy("feature")
              .agg(F.sum("bad").alias("a"), F.sum(1 - F.col("bad")).alias("b")).where(F.col("a") + F.col("b") >= MIN_TEXTS))
    a, b, rows = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    surplus = lambda n, share: F.when(n > 0, n * F.log(n / (rows * share))).otherwise(0.0)
    odds = F.log((a + 0.5) / (bad - a + 0.5)) - F.log((b + 0.5) / (good - b + 0.5))
    chosen = (counts.select("feature", odds.alias("odds"), (surplus(a, bad / (bad + good)) + surplus(b, good / (bad + good))).alias("g"))
              .orderBy(F.desc("g"), "feature").limit(max_features).collect())
    odds_of = {r["feature"]: r["odds"] for r in chosen}
    features = np.array(sorted(odds_of), np.int64)
    wanted = F.array(*[F.lit(int(x)) for x in features]).cast("array<int>")
    rows = sets.select("label", F.array_intersect("f", wanted).alias("f")).collect()
    places = [np.searchsorted(features, np.array(r["f"], np.int64)) for r in rows]
    grades = np.array([r["label"] for r in rows], np.int64)
    if totals["top"] == 1:
        marks = np.array([odds_of[x] > 0 for x in features.tolist()] + [False])
        found = np.array([marks[p].sum() for p in places])
        grades = np.where(grades > 0, 1 + (found > np.median(found[grades > 0])), 0)
    return fit_ordinal(places, grades, features)


def with_severity(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a column ``severity, toxic``, and its name.

    ``severity`` is the expected grade, 0 to the highest; ``toxic`` says that
    grade 1 or more is likelier than not.  Null texts are scored as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType().add("severity", T.DoubleType()).add("toxic", T.BooleanType()))
    def score(texts: pa.Array) -> pa.Array:
        above = sent.value.score(texts)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)], ["severity", "toxic"])

    name = free_name(docs, "toxicity")
    return docs.withColumn(name, score.asNondeterministic()(F.col(text_col))), name


def without_toxic(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """The documents that aren't toxic, unchanged."""
    scored, name = with_severity(docs, model, text_col)
    return scored.where(~F.col(name)["toxic"]).drop(name)
