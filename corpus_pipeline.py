"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that the stage before it kept. Each stage's result is written as
Parquet in the shared folder and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagnotes.llm import jaccard, mixing, packing, repeats, toxicity
from tagnotes.llm.tables import documents, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from the labelled documents in ``folder``."""
    return toxicity.drop_toxic(docs, toxicity.learn_from_tables(spark, folder))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard.drop_near_copies(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document, or the same one, already has."""
    return repeats.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or shorten documents so that every source has its share of the words."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in training sequences of 2048 tokens."""
    return packing.pack(packing.cut_documents(docs, packing.default_vocabulary()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("repeats", remove_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return where every piece is packed."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
