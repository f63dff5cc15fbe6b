"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept.  ``run`` writes the
result of every stage to shared storage and reads it back, so a lost executor
never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.llm import encoding, mixing, near_duplicates, passages, toxicity
from kitchenload.llm.storage import read_table, stage
from kitchenload.llm.token_counts import read_model


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labels table calls toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, model).where("predicted = 0").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of fifty words that an earlier document already has."""
    cut = passages.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order documents so that their sources follow each other by target weight."""
    return mixing.mix_sources(docs).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into token ids, each with the document's slot in the mixture.

    Reading a table back does not keep its order, so ``slot`` carries it.  Slots
    follow from the ids and sources of the documents alone and are found again here.
    """
    slots = mixing.mix_sources(docs.select("doc_id", "source")).groupBy("doc_id").agg(F.min("slot").alias("slot"))
    return encoding.encode_texts(docs, read_model()).join(slots, "doc_id", "left")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
