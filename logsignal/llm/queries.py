"""The operations on text applied to a folder of tables: one function of ``(spark, root)`` each.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``conversations`` and
``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm import (
    collocations, decontamination, embeddings, near_duplicates, packing, personal_data, quality, repeats, token_counts, toxicity,
)
from logsignal.llm.labelled import held_out, labelled_sample
from logsignal.llm.tokens import Tokens
from logsignal.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, also in edited form: ``doc_id, item_id, score, first_word, words``."""
    return decontamination.contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``; held-out ids were not learned from."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(labelled_sample(docs, read_table(spark, root, "labels"), "quality"))
    return quality.quality_scores(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def edited_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document before and after its repeated lines are cut, without encoding the whole text again."""
    return token_counts.edited_token_counts(read_table(spark, root, "documents"), Tokens(spark))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of links at cosine 0.9 or more, and the group that links reach."""
    return embeddings.similar_vectors(read_table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row for each piece with its place."""
    return packing.packed_sequences(read_table(spark, root, "documents"), Tokens(spark))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of toxic language in every document: ``doc_id, severity, toxic``."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(labelled_sample(docs, read_table(spark, root, "labels"), "toxic"))
    scored, name = toxicity.with_severity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", f"{name}.*")


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document: ``doc_id, group_id, kept``; a group is named by the smallest id in it, which is kept."""
    return near_duplicates.grouped_documents(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans that fixed patterns find, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked, name = personal_data.personal_data(docs, personal_data.fit_personal_data(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(name, lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return marked.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                         listed(F.col(name)).alias("spans"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most tellingly: ``lang, rank, phrase, a, l, r, n, score``."""
    return collocations.collocations(read_table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus repeats: sizes and a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut, name = repeats.without_repeats(docs, keep_text=False)
    return cut.select("doc_id", *[f"{name}.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])
