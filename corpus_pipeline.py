"""Prepare a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before kept and is written before
the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firescope.llm import mixing, piece_tokens, quality, simhash, toxicity
from firescope.llm.common import store, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.keep_clean(docs, toxicity.fit_on_folder(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.first_of_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return piece_tokens.encoded(docs, piece_tokens.model_path()).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus, from the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
