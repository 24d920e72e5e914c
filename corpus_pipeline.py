"""Corpus preparation in five stages, from raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) over all documents that the one before it kept, and its result is
written as Parquet and read again before the next begins. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.mixing import mixed_documents
from salesmart.llm.near_duplicates import near_duplicate_groups
from salesmart.llm.packing import pack_documents
from salesmart.llm.quality import judge_quality
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.session import ensure_checkpoint_dir


def _with_text(judged: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of `docs`, with `text` for the text and its length in `n_chars`, if there is such a column."""
    changed = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return judged.select(*(changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that recur all over their host."""
    return _with_text(judge_quality(docs).where("kept"), docs, "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 80 percent or more: that with the smallest id."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that occurred earlier; those with nothing left go."""
    return _with_text(remove_repeated_passages(docs).where("n_removed < n_words"), docs, "kept_text")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by target weight begins them."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a data folder; results go to the cluster's shared folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
