"""Temperature mixing of sources to target weights, within a budget of words.

Each source's share of the words is raised to an exponent between one (the
natural mix) and zero (equal weights). Bisection finds the flattest mix that
repeats no source more often than allowed, or the most natural one whose entropy
reaches a target. A source's weight then buys whole passes over its documents
and one partial pass. Passes are permutations of the source's blocks: a hash of
the source, the pass and the block gives the order, and the partial pass ends
where its budget does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.sources.shared import shared_folder

BLOCKS = 1024


@dataclass(frozen=True)
class Share:
    """What a source gets: its weight in the mix and how often its words are read."""

    weight: float
    passes: float


def word_count(text: Column) -> Column:
    """Words of a text, as runs without blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature_weights(words: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    total = sum(words.values())
    raised = {source: (n / total) ** exponent for source, n in words.items() if n}
    return {source: x / sum(raised.values()) for source, x in raised.items()}


def plan_mix(
    words: dict[str | None, int],
    most_passes: float = 2.0,
    least_entropy: float | None = None,
    budget: int | None = None,
) -> dict[str | None, Share]:
    """Weight and passes of each source with words.

    Without ``least_entropy``, the smallest exponent that reads no source more
    than ``most_passes`` times. With it, the largest exponent whose weights have
    that share (0 to 1) of the entropy of equal weights. ``budget`` is in words;
    without one it is the least that reads every source once.
    """
    words = {source: n for source, n in words.items() if n}
    if not words:
        return {}

    def shares(exponent: float) -> dict[str | None, Share]:
        weights = temperature_weights(words, exponent)
        total = budget or max(n / weights[source] for source, n in words.items())
        return {source: Share(w, total * w / words[source]) for source, w in weights.items()}

    def entropy(exponent: float) -> float:
        weights = temperature_weights(words, exponent).values()
        return -sum(w * math.log(w) for w in weights) / math.log(max(len(weights), 2))

    low, high = 0.0, 1.0  # the natural mix is at the high end
    if least_entropy is None:
        fits = lambda x: max(s.passes for s in shares(x).values()) <= most_passes * (1 + 1e-9)
        if fits(low):
            return shares(low)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        return shares(high)
    if entropy(high) >= least_entropy:
        return shares(high)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if entropy(middle) >= least_entropy else (low, middle)
    return shares(low)


def _record() -> Column:
    """A hash of a document within its source."""
    return F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text")))


def _block_order(source: Column, record: Column, nth: Column) -> Column:
    """Place of a document's block in the source's ``nth`` pass."""
    return F.xxhash64(source, nth, F.pmod(record, F.lit(BLOCKS)))


def source_passes(documents: DataFrame, **limits) -> DataFrame:
    """The realised plan, one row per source: weight, passes, whole passes and where the partial pass ends.

    ``limits`` are those of ``plan_mix``. The partial pass takes the blocks ordered
    before cut_block, and of that block the documents whose hash is cut_record at
    most; it overshoots its budget by less than one document. A source without any
    words keeps its documents for one pass.
    """
    spark = documents.sparkSession
    shared_folder(spark)
    record = _record()
    sized = documents.select("source", record.alias("record"), F.pmod(record, F.lit(BLOCKS)).alias("block"), word_count(F.col("text")).alias("words"))
    blocks = sized.groupBy("source", "block").agg(F.sum("words").alias("words")).checkpoint()
    words = {row["source"]: row["words"] for row in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    shares = plan_mix(words, **limits)
    rows = []
    for source, n in words.items():
        share = shares.get(source, Share(0.0, 1.0))
        whole = math.floor(share.passes + 1e-9)
        rows.append({"source": source, "weight": share.weight, "passes": share.passes, "whole": whole, "part": max(0.0, share.passes - whole) * n})
    kinds = [("source", pa.string()), ("weight", pa.float64()), ("passes", pa.float64()), ("whole", pa.int64()), ("part", pa.float64())]
    plan = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(kinds)))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    order = F.xxhash64(blocks["source"], plan["whole"], blocks["block"])
    ordered = Window.partitionBy("source").orderBy("cut_block", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        blocks.join(plan.where("part > 0"), same(blocks, plan))
        .select(blocks["source"], "block", "words", "part", order.alias("cut_block"))
        .withColumn("until", F.sum("words").over(ordered))
        .where((F.col("until") >= F.col("part")) & (F.col("until") - F.col("words") < F.col("part")))
        .select("source", "block", "cut_block", (F.col("part") - F.col("until") + F.col("words")).alias("rest"))
    )
    within = Window.partitionBy("source").orderBy("record").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        sized.join(ends, same(sized, ends) & (sized["block"] == ends["block"]))
        .select(sized["source"], "record", "words", "cut_block", "rest")
        .withColumn("until", F.sum("words").over(within))
        .where("until >= rest")
        .groupBy("source", "cut_block")
        .agg(F.min("record").alias("cut_record"))
    )
    found = {row["source"]: row for row in cuts.collect()}
    for row in rows:
        cut = found.get(row["source"])
        row |= {"cut_block": cut and cut["cut_block"], "cut_record": cut and cut["cut_record"]}
    kinds += [("cut_block", pa.int64()), ("cut_record", pa.int64())]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(kinds)))


def mix_sources(documents: DataFrame, **limits) -> DataFrame:
    """``documents`` as often as the mix reads them, in the columns of ``documents`` and mix, a struct.

    ``limits`` are those of ``plan_mix``. mix has the source's weight and passes,
    the pass of this row (from 0), the document's words and order: rows sorted by
    pass and order are blocks of all sources in random turn. Documents without a
    source are a source of their own. Repeated rows are read equally often.
    """
    plan = source_passes(documents, **limits)
    record = F.xxhash64(F.coalesce(documents["doc_id"], F.xxhash64(documents["text"])))
    end = _block_order(documents["source"], record, plan["whole"])
    partial = (end < plan["cut_block"]) | ((end == plan["cut_block"]) & (record <= plan["cut_record"]))
    times = plan["whole"] + F.when(partial, 1).otherwise(0)
    read = F.posexplode(F.array_repeat(F.lit(True), times.cast("int"))).alias("_pass", "_read")
    columns = [f"`{x}`" for x in documents.columns if x.lower() != "mix"]
    nth = F.col("_pass").cast("long")
    mix = F.struct(
        F.col("_weight").alias("weight"),
        F.col("_passes").alias("passes"),
        nth.alias("pass"),
        word_count(F.col("text")).alias("words"),
        _block_order(F.col("source"), _record(), nth).alias("order"),
    )
    return (
        documents.join(plan, documents["source"].eqNullSafe(plan["source"]))
        .select(*(documents[x] for x in columns), plan["weight"].alias("_weight"), plan["passes"].alias("_passes"), read)
        .select(*columns, mix.alias("mix"))
    )
