"""From raw documents to packed training sequences, stage by stage.

Every stage works on all that the one before it kept, and its result is written before
the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.llm.common import read_corpus, stored
from adshelf.llm.leaks import drop_leaked
from adshelf.llm.lines import drop_site_lines
from adshelf.llm.near_duplicates import keep_one_of_each
from adshelf.llm.packing import pack_documents
from adshelf.llm.quality import quality_rules


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules of their language and source."""
    judged = quality_rules(docs.withColumn("document", F.struct(*docs.columns)), carry=["document"])
    return judged.filter("kept").select("document.*")


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that their source repeats."""
    return drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    return drop_leaked(docs, read_corpus(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("site lines", without_site_lines),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
