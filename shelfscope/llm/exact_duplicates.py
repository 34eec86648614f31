"""Exact duplicates by recipes of content-defined chunks.

A text is cut at sentence and line ends, so that equal stretches give equal
chunks wherever they stand. Each chunk gets a 64-bit identifier, verified against
a 256-bit digest of its bytes over the whole corpus. The ordered list of a text's
identifiers is its recipe, and texts are equal when their recipes are. Recipes
are a few hundredths of the text, and the texts themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.shared import shared_folder

#: From 2,048 characters on, a chunk ends at the next line or sentence end, or after 16,384 characters.
CHUNK = r"(?s).{2047,16382}?(?:\n|[.!?] )|.{1,16384}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; together they are the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_identifiers(text: Column) -> Column:
    """Array of (id, digest) of the text's chunks in order."""
    return F.transform(chunks(text), lambda chunk: F.struct(F.xxhash64(chunk).alias("id"), F.unhex(F.sha2(chunk, 256)).alias("digest")))


def ambiguous_identifiers(identified: DataFrame) -> list[int]:
    """Identifiers in the column chunks that stand for chunks with different digests.

    Among n different chunks about n * n / 2**65 are expected: none in a corpus
    of terabytes and a few hundred at a hundred billion chunks.
    """
    distinct = identified.select(F.explode("chunks").alias("chunk")).select("chunk.id", "chunk.digest").distinct()
    return [row["id"] for row in distinct.groupBy("id").count().where("count > 1").select("id").collect()]


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays.

    Reads doc_id and text; null counts as empty. Returns one row for each row of
    ``documents``: doc_id, keep_id (the largest doc_id among equal texts),
    group_size, kept and text_sha256. Rows repeated with the same doc_id are all
    kept or all dropped. Rows without doc_id are kept only if no row with the same
    text has one.
    """
    shared_folder(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    identified = documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"), chunk_identifiers(text).alias("chunks")).checkpoint()
    ambiguous = ambiguous_identifiers(identified)

    def verified(chunk: Column) -> Column:
        if not ambiguous:
            return chunk["id"]
        return F.when(chunk["id"].isin(ambiguous), F.xxhash64(F.lit(1), chunk["digest"])).otherwise(chunk["id"])

    recipes = identified.select("doc_id", "text_sha256", F.transform("chunks", verified).alias("recipe")).withColumn("parts", F.size("recipe"))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Joined by one column more than grouped by, the groups are dealt out anew, and Spark can split a large one among tasks.
    groups = groups.withColumn("parts", F.size("recipe"))
    return recipes.join(groups, ["recipe", "parts"]).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
