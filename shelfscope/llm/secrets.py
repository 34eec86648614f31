"""Secrets in documents: candidates by shape, false positives removed by a random forest.

Every long unbroken string of key characters is a candidate. The forest judges it
by its length, how often its characters change kind, how much of it is made of
dictionary words, whether it stands in a path, and the words before it. It learns
from findings that were reviewed and labelled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.shared import shared_folder

#: Equals signs belong to a candidate only as padding at its end, not between a name and its value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
#: Shorter values, and values with other signs, are candidates where a credential's name stands right before them.
PASSWORD = (
    r"(?<=[=:\"'] ?)(?<=(?i:passw(?:or)?d|passwd|pwd|secret|token|key)[\"']? ?[=:] ?[\"']?)"
    r"[^\s\"'&;,<>]{8,}"
)
CONTEXT = 40
#: Words that often name a credential.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
FEATURES = [
    "length", "digit_share", "upper_share", "change_share", "different_share",
    "dictionary_share", "in_path", "credential_word", "assigned", "quoted",
]


def secret_candidates(documents: DataFrame) -> DataFrame:
    """Every candidate of every whole text: doc_id, candidate and before, up to 40 characters in front of it.

    ``before`` begins no earlier than the candidate before this one. A string that occurs more
    than once in a text is judged in each place; places with the same characters
    before them are one row. Null and empty texts have none.
    """
    # Each match begins where the last one ended, so a text is read once, however long it is.
    pattern = F.lit(rf"(?s)\G(.*?)({CANDIDATE}|{PASSWORD})")
    matches = documents.select("doc_id", *(F.regexp_extract_all("text", pattern, F.lit(group)).alias(name) for group, name in ((1, "gaps"), (2, "strings"))))
    last = lambda text: F.right(text, F.lit(CONTEXT))
    ahead = lambda at: last(F.concat(F.coalesce(last(F.get("strings", at - 1)), F.lit("")), last(F.get("gaps", at))))
    place = lambda string, at: F.struct(string.alias("candidate"), ahead(at).alias("before"))
    return matches.select("doc_id", F.inline(F.transform("strings", place))).distinct()


def common_words(documents: DataFrame, least_documents: int = 20) -> DataFrame:
    """The dictionary: words of at least four letters that this many documents have. Returns word."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    counted = documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_documents).select("word")


def candidate_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``candidates`` with the columns FEATURES. ``dictionary``: column word."""
    letters = F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    covered = (
        candidates.select("candidate")
        .distinct()
        .select("candidate", letters.alias("word"))
        .join(dictionary.select("word").distinct(), "word")
        .groupBy("candidate")
        .agg(F.sum(F.length("word")).alias("covered"))
    )
    candidate, before = F.col("candidate"), F.col("before")
    length = F.length(candidate).cast("double")
    count = lambda pattern: F.regexp_count(candidate, F.lit(pattern))
    flag = lambda condition: condition.cast("double")
    changes = count("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]")
    return candidates.join(covered, "candidate", "left").select(
        *candidates.columns,
        length.alias("length"),
        (count("[0-9]") / length).alias("digit_share"),
        (count("[A-Z]") / length).alias("upper_share"),
        (changes / length).alias("change_share"),
        (F.size(F.array_distinct(F.split(candidate, ""))) / length).alias("different_share"),
        (F.coalesce("covered", F.lit(0)) / length).alias("dictionary_share"),
        flag(candidate.contains("/") | before.rlike(r"[/\\.]$")).alias("in_path"),
        flag(before.rlike(CREDENTIAL_WORDS)).alias("credential_word"),
        flag(before.rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(before.rlike(r"[\"']$")).alias("quoted"),
    )


def fit_secret_filter(findings: DataFrame, examples: DataFrame | None = None, most_findings: int = 20_000, trees: int = 20) -> PipelineModel:
    """Random forest from ``findings``: FEATURES and is_secret, 1 or 0.

    Learns from about ``most_findings`` of them at most, chosen by a hash of the
    candidate. ``examples`` has the same columns and is learned from as a whole, for
    kinds of secrets that are rare among the findings. Rows without a label are not used.
    """
    shared_folder(findings.sparkSession)
    is_secret = F.col("is_secret").cast("double").alias("is_secret")
    labelled = findings.where("is_secret is not null").select(*FEATURES, is_secret, "candidate", "doc_id")
    share = min(1.0, most_findings / max(labelled.count(), 1))
    place = F.pmod(F.xxhash64("candidate", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(place < share).select(*FEATURES, "is_secret")
    if examples is not None:
        chosen = chosen.union(examples.where("is_secret is not null").select(*FEATURES, is_secret))
    chosen = chosen.checkpoint()
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=trees, maxDepth=6, seed=7)
    return PipelineModel([rows, forest.fit(rows.transform(chosen))])


def judge_candidates(candidates: DataFrame, model: PipelineModel, least_score: float = 0.5) -> DataFrame:
    """``candidates`` (with FEATURES) as findings: doc_id, fingerprint, length, before, score and is_secret.

    The fingerprint is the SHA-256 of the candidate, so that findings can be
    passed on without the secret itself.
    """
    score: Column = vector_to_array(F.col("probability"))[1]
    judged = model.transform(candidates).withColumn("score", score)
    return judged.select(
        "doc_id", F.sha2("candidate", 256).alias("fingerprint"), F.col("length").cast("int").alias("length"), "before",
        "score", (F.col("score") >= least_score).alias("is_secret"),
    )
