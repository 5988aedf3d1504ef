"""Prepare the documents of a table folder for training: five stages, each written before the next one reads it.

Toxic documents go, one document of each group of near-duplicates stays,
documents with benchmark items go, personal data is masked, and what remains is
packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from logsignal.llm.frames import saved
from logsignal.llm.labelled import labelled_sample
from logsignal.llm.tokens import Tokens
from logsignal.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the severity model, fitted on the folder's labels, doesn't call toxic."""
    model = toxicity.fit_toxicity(labelled_sample(docs, read_table(spark, root, "labels"), "toxic"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the number of characters brought up to date."""
    masked = personal_data.without_personal_data(docs, personal_data.fit_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.packed_sequences(docs, Tokens(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal-data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``root``; each result is written to the shared folder and read back."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
