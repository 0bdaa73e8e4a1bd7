"""From landed documents to packed training sequences.

The stages run one after the other: documents of poor quality go, then all but
one of each group of near-duplicates, then passages that stand in several
places; credentials are masked, and what is left is tokenized and packed.
Each stage works on what its predecessor wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.batches import saved
from keyflow.llm.near_duplicates import drop_near_duplicates
from keyflow.llm.packing import pack_documents
from keyflow.llm.quality_rules import drop_low_quality, fit_rules
from keyflow.llm.repeated_passages import without_repeats
from keyflow.llm.secrets import mask_secrets


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents whose text has changed, with ``n_chars`` to match."""
    return docs.withColumn("n_chars", F.length("text")).select(*columns) if "n_chars" in columns else docs.select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or those learnt from the labelled ones.

    Null, empty and very short texts fail; repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return drop_low_quality(docs, fit_rules(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Texts without words belong to no group and stay, as do rows without an id.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that also stand elsewhere.

    Every row stays, if only with what is left of its text; null stays null.
    """
    return _measured(without_repeats(docs), docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind; all rows stay, and null stays null."""
    return _measured(mask_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens.

    A null or empty text is the end token alone; repeated rows are packed each.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
