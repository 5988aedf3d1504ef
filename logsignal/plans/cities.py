"""Named queries over the city feature files (``city_lines``, ``labeled_city_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import features, models, textfreq
from logsignal.sources.tables import read_table

K = 3
CLUSTER_SUFFIX = "---------cluster:"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_lines")


def _labeled_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labeled_city_lines")


def _points(spark: SparkSession, root: str) -> DataFrame:
    return features.city_features(_lines(spark, root))


def parsed_city_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid clustering lines: name and five features."""
    return _points(spark, root)


def parsed_labeled_cities(spark: SparkSession, root: str) -> DataFrame:
    """Valid classification lines: name, label and four features."""
    return features.labeled_cities(_labeled_lines(spark, root))


def indexed_city_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the clustering file numbered from zero in stored order."""
    return features.indexed_lines(_lines(spark, root))


def city_split(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 70/30 train/test split of the labelled rows, keyed by line text."""
    return features.keyed_split(parsed_labeled_cities(spark, root)).select("value", "label", "features", "side")


def char_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count of every character over all lines of the clustering file."""
    return textfreq.char_frequency(_lines(spark, root))


def frequent_chars(spark: SparkSession, root: str) -> DataFrame:
    """Characters other than space seen more than a hundred times, ranked."""
    return textfreq.frequent_chars(textfreq.char_frequency(_lines(spark, root)), 100, " ")


def city_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line annotated with its k-means cluster."""
    points = _points(spark, root)
    _, centres, _ = models.fit_kmeans(points, K, 20)
    out = models.assign_clusters(points, centres)
    return out.select("value", "cluster",
                      F.concat(F.col("value"), F.lit(CLUSTER_SUFFIX), F.col("cluster").cast("string")).alias("line_out"))


def city_kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squared distances of the k-means fit."""
    points = _points(spark, root)
    _, centres, cost = models.fit_kmeans(points, K, 20)
    n = points.count()
    return spark.createDataFrame([(K, n, cost)], "k int, rows bigint, cost double")


def city_probe_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The probe cities' clusters under the k-means and Gaussian-mixture fits."""
    points = _points(spark, root)
    _, centres, _ = models.fit_kmeans(points, K, 20)
    gmm = models.fit_gaussian_mixture(points, K, 100)
    probes = spark.createDataFrame([(name, list(vec)) for name, vec in models.PROBES],
                                   "probe string, features array<double>")
    by_kmeans = models.assign_clusters(probes, centres).select(F.lit("kmeans").alias("model"), "probe", "cluster")
    by_gmm = models.mixture_assignments(gmm, probes).select(
        F.lit("gmm").alias("model"), "probe", F.col("component").alias("cluster"))
    return by_kmeans.unionByName(by_gmm)


def city_gaussian_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line with its likeliest mixture component and that posterior."""
    points = _points(spark, root)
    gmm = models.fit_gaussian_mixture(points, K, 100)
    return models.mixture_assignments(gmm, points).select("value", "component", "probability")


def city_lda_topics(spark: SparkSession, root: str) -> DataFrame:
    """Expected term counts of each of three LDA topics over the city feature vectors."""
    return models.lda_topic_weights(spark, _points(spark, root), K)


def city_bisecting_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Divisive clustering of the valid lines into three clusters."""
    points = _points(spark, root)
    _, centres, _ = models.fit_bisecting(points, K)
    return models.assign_clusters(points, centres).select("value", "cluster")


def _nb_sides(spark: SparkSession, root: str):
    split = city_split(spark, root).where(F.forall("features", lambda x: x >= 0))
    return split.where(F.col("side") == "train"), split.where(F.col("side") == "test")


def city_naive_bayes_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per test row, the naive Bayes prediction and its posterior, with the true label."""
    train, test = _nb_sides(spark, root)
    scored = models.naive_bayes(train, test.select("value", "label", "features"))
    return scored.select("value", "label", "prediction", "probability")


def city_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Train and test sizes, correct predictions and hold-out accuracy of naive Bayes."""
    train, test = _nb_sides(spark, root)
    scored = models.naive_bayes(train, test.select("value", "label", "features"))
    n_train = train.count()
    return (models.hold_out_accuracy(scored)
            .select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "correct", "accuracy"))


def city_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error of a shallow Gini tree on the labelled rows."""
    split = city_split(spark, root)
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    scored = models.decision_tree(train, test.select("value", "label", "features"))
    return models.hold_out_error(scored)


def city_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines of both feature files with the file and the reason."""
    plain = features.feature_line_rejects(_lines(spark, root), 5).withColumn("file", F.lit("city_lines"))
    labeled = (features.feature_line_rejects(_labeled_lines(spark, root), 5, labeled=True)
               .withColumn("file", F.lit("labeled_city_lines")))
    return plain.unionByName(labeled).select("file", "value", "reason")
