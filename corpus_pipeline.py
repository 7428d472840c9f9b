"""Prepare a document corpus for training: drop toxic text and near-duplicates, mask personal data, mix sources, encode.

Every stage takes (spark, docs, sf_dir) and works on what the one before it kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from harvestry.llm.common import read
from harvestry.llm.mixing import mixed_documents
from harvestry.llm.personal import without_personal_data
from harvestry.llm.pieces import encoded, model_path
from harvestry.llm.simhash import one_of_each_class
from harvestry.llm.toxicity import without_toxic
from harvestry.session import shared_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic."""
    return without_toxic(docs, read(spark, sf_dir, "labels", "doc_id", "toxic"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return one_of_each_class(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return without_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words, repeating small sources."""
    return mixed_documents(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled SentencePiece segmentation of every text, and whether it decodes to the very text."""
    return encoded(docs, model_path(), verify=True)


STAGES = [
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written as Parquet in the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    home = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{home}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
