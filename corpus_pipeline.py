"""Training corpus from raw documents, in stages that each read what the one before wrote.

Documents in no known language go, one document of each near-duplicate group
stays, documents with leaked benchmark items go, sources are mixed to target
weights, and the result is dealt to shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decontamination import LeakFinder
from shelfscope.llm.language import keep_known_languages
from shelfscope.llm.mixing import mix_sources
from shelfscope.llm.near_duplicates import drop_near_duplicates
from shelfscope.llm.queries import SHARDS, table
from shelfscope.llm.slots import with_shard
from shelfscope.sources.shared import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labels name, judged by how well its statistics fit."""
    return keep_known_languages(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest doc_id of each group of near-duplicate documents."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the table benchmark."""
    finder = LeakFinder(table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(finder.find(F.col("text"))) == 0)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once at least, and documents of small sources up to twice."""
    return mix_sources(docs).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return with_shard(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark_leaks", without_leaks),
    ("source_mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents.

    Each stage's result is written as Parquet to a new folder under the session's
    shared folder (``spark.checkpoint.dir``) and read again by the next one.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        written = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
