"""City feature files and models, checked against brute-force computations in numpy."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from logsignal.functions.text import java_string_hash
from logsignal.plans import cities

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def lines_of(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).column("value").to_pylist()


def parse(line, width=5):
    if line.startswith("#"):
        return None
    text = line[:-1] if line.endswith("\r") else line
    tokens = text.split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()
    if len(tokens) != width + 1 or not all(NUMBER.match(t) for t in tokens[1:]):
        return None
    nums = [float(t) for t in tokens[1:]]
    if not all(math.isfinite(x) for x in nums):
        return None
    return tokens[0], nums


def java_hash(text):
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.fixture(scope="module")
def points(root):
    rows = [(v, *p) for v in lines_of(root, "city_lines") if (p := parse(v))]
    return rows


def test_parsed_city_features(spark, root, points):
    got = sorted((r["value"], r["name"], tuple(r["features"])) for r in cities.parsed_city_features(spark, root).collect())
    assert got == sorted((v, n, tuple(f)) for v, n, f in points)


def test_parsed_labeled_cities(spark, root):
    want = []
    for v in lines_of(root, "labeled_city_lines"):
        p = parse(v)
        if p and p[1][0] in (0.0, 1.0, 2.0, 3.0):
            want.append((v, p[0], p[1][0], tuple(p[1][1:])))
    got = [(r["value"], r["name"], r["label"], tuple(r["features"]))
           for r in cities.parsed_labeled_cities(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_indexed_lines_follow_file_order(spark, root):
    got = [r["value"] for r in cities.indexed_city_lines(spark, root).orderBy("row_id").collect()]
    ids = [r["row_id"] for r in cities.indexed_city_lines(spark, root).orderBy("row_id").collect()]
    assert got == lines_of(root, "city_lines")
    assert ids == list(range(len(got)))


def test_java_hash_vectors(spark):
    # Known values of the Java string hash, including a surrogate pair.
    texts = ["", "a", "Aa", "BB", "订票", "\U0001F600", '{"id":1,"name":"a"}', '{"id":2}']
    want = [0, 97, 2112, 2112, 1139206, 1772899, 1992102058, -1467823547]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(java_string_hash("t")).collect()]
    assert got == want == [java_hash(t) for t in texts]


def test_city_split(spark, root):
    got = cities.city_split(spark, root).collect()
    for r in got:
        assert r["side"] == ("test" if java_hash(r["value"]) % 10 >= 7 else "train")
    assert len(got) == cities.parsed_labeled_cities(spark, root).count()


def test_char_frequency(spark, root):
    want = Counter()
    for v in lines_of(root, "city_lines"):
        want.update(v)
    got = {r["ch"]: r["n"] for r in cities.char_frequency(spark, root).collect()}
    assert got == dict(want)
    ranked = [(r["position"], r["ch"], r["n"]) for r in cities.frequent_chars(spark, root).collect()]
    expect = sorted(((c, n) for c, n in want.items() if c != " " and n > 100), key=lambda x: (-x[1], x[0]))
    assert ranked == [(i + 1, c, n) for i, (c, n) in enumerate(expect)]


def lloyd(x, k, seed, iters=100):
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(iters):
        d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
        a = d.argmin(1)
        new = np.array([x[a == j].mean(0) if (a == j).any() else centres[j] for j in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1).sum()


def test_kmeans_is_a_good_fixed_point(spark, root, points):
    x = np.array([f for _, _, f in points])
    out = cities.city_kmeans(spark, root).collect()
    by_value = {}
    for r in out:
        assert r["line_out"] == f"{r['value']}---------cluster:{r['cluster']}"
        by_value.setdefault(r["value"], r["cluster"])
    assign = np.array([by_value[v] for v, _, _ in points])
    assert set(assign) == {0, 1, 2}
    centres = np.array([x[assign == j].mean(0) for j in range(3)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), assign] <= d.min(1) * (1 + 1e-9) + 1e-9).all()
    cost = d[np.arange(len(x)), assign].sum()
    best = min(lloyd(x, 3, s) for s in range(10))
    assert cost <= best * 1.01
    reported = cities.city_kmeans_cost(spark, root).first()
    assert reported["rows"] == len(x) and reported["k"] == 3
    assert math.isclose(reported["cost"], cost, rel_tol=1e-6)
    bis = {r["value"]: r["cluster"] for r in cities.city_bisecting_kmeans(spark, root).collect()}
    b = np.array([bis[v] for v, _, _ in points])
    assert set(b) == {0, 1, 2}
    bcost = sum(((x[b == j] - x[b == j].mean(0)) ** 2).sum() for j in range(3))
    assert bcost <= 1.05 * cost


def test_naive_bayes_closed_form(spark, root):
    rows = [(r["value"], r["label"], list(r["features"]), r["side"]) for r in cities.city_split(spark, root).collect()]
    rows = [r for r in rows if min(r[2]) >= 0]
    train = [r for r in rows if r[3] == "train"]
    test = [r for r in rows if r[3] == "test"]
    labels = sorted({r[1] for r in train})
    n = len(train)
    logp = {}
    for c in labels:
        xs = np.array([r[2] for r in train if r[1] == c])
        t = xs.sum(0)
        logp[c] = (math.log((len(xs) + 1) / (n + len(labels))), np.log((t + 1) / (t.sum() + 4)))
    correct = 0
    want_pred = []
    for v, lab, f, _ in test:
        scores = [logp[c][0] + float(np.dot(f, logp[c][1])) for c in labels]
        best = int(np.argmax(scores))
        m = max(scores)
        post = math.exp(scores[best] - m) / sum(math.exp(s - m) for s in scores)
        want_pred.append((v, lab, labels[best], post))
        correct += labels[best] == lab
    got = cities.city_naive_bayes(spark, root).first()
    assert (got["n_train"], got["n_test"], got["correct"]) == (n, len(test), correct)
    assert math.isclose(got["accuracy"], correct / len(test))
    preds = sorted((r["value"], r["label"], r["prediction"], round(r["probability"], 6))
                   for r in cities.city_naive_bayes_predictions(spark, root).collect())
    assert preds == sorted((v, lab, p, round(q, 6)) for v, lab, p, q in want_pred)


def test_decision_tree_beats_majority(spark, root):
    split = cities.city_split(spark, root).collect()
    train = Counter(r["label"] for r in split if r["side"] == "train")
    test = [r for r in split if r["side"] == "test"]
    majority = train.most_common(1)[0][0]
    baseline = sum(r["label"] != majority for r in test) / len(test)
    got = cities.city_decision_tree(spark, root).first()
    assert got["n_test"] == len(test)
    assert math.isclose(got["error_rate"], got["errors"] / got["n_test"])
    assert got["error_rate"] <= baseline


def test_gaussian_mixture_and_probes(spark, root, points):
    out = cities.city_gaussian_mixture(spark, root).collect()
    assert len(out) == len(points)
    assert {r["component"] for r in out} <= {0, 1, 2}
    assert all(0.0 < r["probability"] <= 1.0 for r in out)
    probes = {(r["model"], r["probe"]): r["cluster"] for r in cities.city_probe_clusters(spark, root).collect()}
    assert set(probes) == {(m, p) for m in ("kmeans", "gmm") for p in ("p1", "p2", "p3")}


def test_lda_term_totals(spark, root, points):
    x = np.array([f for _, _, f in points])
    weights = cities.city_lda_topics(spark, root).collect()
    assert len(weights) == 15 and all(r["weight"] >= 0 for r in weights)
    per_term = Counter()
    for r in weights:
        per_term[r["term"]] += r["weight"]
    for term in range(5):
        assert math.isclose(per_term[term], x[:, term].sum(), rel_tol=1e-6)


@pytest.mark.parametrize("name", ["parsed_city_features", "parsed_labeled_cities", "indexed_city_lines"])
def test_matches_expected_sql(spark, root, name):
    from compare import assert_same_rows

    from logsignal.plans import cities_sql
    assert_same_rows(getattr(cities, name)(spark, root), root, getattr(cities_sql, name.upper() + "_SQL"))
