"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and all but the last return the
columns of ``documents``.  Stages are written out one by one, so a failed run
loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jobs, passages, personal, quality, simhash
from shoplens.sources.sinks import saved


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and ``n_chars`` counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_running_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk: texts that are short, repeat themselves or consist mostly of boilerplate lines."""
    model = quality.fit_line_model(docs, jobs.table(spark, sf_dir, "labels"))
    return quality.judged(docs, model).where("kept").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document already has."""
    return with_text(docs, passages.without_repeated_passages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, jobs.SIMHASH_WORDS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return with_text(docs, docs.withColumn("text", personal.masked("text", personal.fit_tagger(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in the training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_running_text),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
