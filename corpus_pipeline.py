"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes the documents that the one before it kept and returns those
that remain, as changed; the last one returns their token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.byte_bpe import encode_documents, read_ranks
from salesmart.llm.decontamination import remove_items
from salesmart.llm.documents import read_table
from salesmart.llm.personal_data import redact_documents
from salesmart.llm.quality_rules import drop_low_quality
from salesmart.llm.simhash_dedup import drop_near_duplicates
from salesmart.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that a whole site repeats; drops repetitive, short and depleted documents."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of test items, and documents that mostly consist of them."""
    return remove_items(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return redact_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts: ``doc_id, lang, source, n_chars, token_ids``."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored before the next reads it."""
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
