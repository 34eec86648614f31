"""The operators of this package over a data folder's tables, with production settings."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.centroids import cluster_vectors
from shelfscope.llm.decontamination import LeakFinder
from shelfscope.llm.exact_duplicates import exact_duplicate_groups
from shelfscope.llm.labelled import labelled_sample
from shelfscope.llm.language import fit_language_identifier
from shelfscope.llm.licenses import find_licenses
from shelfscope.llm.mixing import mix_sources
from shelfscope.llm.near_duplicates import near_duplicate_groups
from shelfscope.llm.quality import fit_quality_scorer
from shelfscope.llm.slots import shard_positions
from shelfscope.llm.token_store import write_token_store
from shelfscope.llm.toxicity import fit_toxicity_scorer
from shelfscope.sources.shared import shared_folder

SHARDS = 24
#: Labelled rows of each class that the quality and toxicity models learn from.
LABELLED_ROWS = 4000
#: Scores from here on count as label 1.
LEAST_SCORE = 0.3
#: Token id that closes each document.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document by its id, for held-out rows."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document and its place in the shard, for near equal bytes in each of 24 shards."""
    return shard_positions(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; ``score`` may hold more in a struct."""
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold(5) == 0
    scorer = fit_quality_scorer(labelled_sample(documents, labels.where(~held_out), "quality", LABELLED_ROWS))
    return _scored(documents, held_out, scorer.score(F.col("text")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold(4) == 2
    scorer = fit_toxicity_scorer(labelled_sample(documents, labels.where(~held_out), "toxic", LABELLED_ROWS))
    return _scored(documents, held_out, scorer.assess(F.col("text"))["score"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    finder = LeakFinder(table(spark, data_dir, "benchmark"))
    return table(spark, data_dir, "documents").select("doc_id", F.inline(finder.find(F.col("text"))))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents."""
    documents = table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    found = fit_language_identifier(documents.where(~held_out)).predict(F.col("text"))
    return documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in documents, one row for each occurrence."""
    documents = table(spark, data_dir, "documents")
    return documents.select("doc_id", F.inline(find_licenses(spark, F.col("text"))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as the temperature mix of its source reads it, at most twice."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "source", "mix.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    return exact_duplicate_groups(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written to raw files and read back by way of their index."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    store = write_token_store(table(spark, data_dir, "documents"), folder, definition, END_OF_DOCUMENT, blanks_divide=True)
    return store.read(store.keys).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every whole vector of 64 components among 40, with how well its cluster and all of them fit."""
    assigned, centroids = cluster_vectors(table(spark, data_dir, "embeddings"), clusters=40, rounds=5, dimensions=64)
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
