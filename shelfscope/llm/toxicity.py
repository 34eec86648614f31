"""Toxic passages as maximum-scoring segments of a text.

Words score by their log-odds between toxic and clean examples, smoothed by a
Dirichlet prior in proportion to how common each word is overall. Inflected and
compound forms share a beginning, so a word that is not known itself scores as
its longest known beginning. Words without significant log-odds score a little
below zero. One linear scan of a text finds
every segment whose score no longer or shorter segment around it can beat. Such
scores follow an extreme-value law in clean text, which gives each passage the
probability that a clean text of this length has one as high; the strongest
evidence of a text becomes a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.labelled import Logistic
from shelfscope.llm.words import Lookup, Words, blocks, hash_words, split_words

EULER = 0.5772156649
BEGINNINGS = (5, 6, 7, 8)
TOXICITY = "struct<score:double,passages:array<struct<first_word:int,last_word:int,score:double,p_value:double,text:string>>>"


def word_log_odds(sample: DataFrame, prior_weight: float = 0.2, score_prior_weight: float = 0.02) -> DataFrame:
    """Log-odds of words and word beginnings between texts with label 1 and with label 0.

    ``prior_weight`` is the weight of the Dirichlet prior as a share of all that
    is counted, for choosing units, and ``score_prior_weight`` for scoring them;
    choosing needs the stronger one. Returns unit (a whole word, or its first 5 to 8 letters), toxic and
    clean (texts with it), log_odds of the different words with it in a text, and z, the
    log-odds of the texts with it in standard deviations. Copies of a text count once.
    """
    word = F.col("word")
    beginnings = [F.substring(word, 1, n) for n in BEGINNINGS]
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counts = (
        sample.select("text", "label")
        .distinct()
        .select("label", F.xxhash64("text").alias("text_id"), F.explode(found).alias("word"))
        .select("label", "text_id", F.explode(F.array_distinct(F.array(word, *beginnings))).alias("unit"))
        .groupBy("label", "text_id", "unit")
        .agg(F.count("*").alias("n"))
        .groupBy("unit")
        .agg(
            *(F.sum(F.when(F.col("label") == kind, 1).otherwise(0)).alias(name) for kind, name in ((1, "toxic"), (0, "clean"))),
            *(F.sum(F.when(F.col("label") == kind, F.col("n")).otherwise(0)).alias(name) for kind, name in ((1, "n_toxic"), (0, "n_clean"))),
        )
    )
    names = ["toxic", "clean", "n_toxic", "n_clean"]
    totals = counts.agg(*(F.sum(x).alias(f"all_{x}") for x in names))

    def log_odds(toxic: str, clean: str, weight: float) -> tuple[Column, Column]:
        prior = weight * (F.col(toxic) + F.col(clean))
        all_prior = weight * (F.col(f"all_{toxic}") + F.col(f"all_{clean}"))
        odds = [(F.col(x) + prior) / (F.col(f"all_{x}") + all_prior - F.col(x) - prior) for x in (toxic, clean)]
        return F.log(odds[0] / odds[1]), F.sqrt(1 / (F.col(toxic) + prior) + 1 / (F.col(clean) + prior))

    texts, spread = log_odds("toxic", "clean", prior_weight)
    return counts.crossJoin(F.broadcast(totals)).select(
        "unit", "toxic", "clean", log_odds("n_toxic", "n_clean", score_prior_weight)[0].alias("log_odds"), (texts / spread).alias("z")
    )


def maximal_segments(places: list[int], scores: list[float], background: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, in one pass.

    The item at ``places[i]`` scores ``scores[i]``, every other item
    ``background``, which is negative. Returns (first place, last place, score)
    in order; no segment can be made longer, shorter or merged for a higher score.
    """
    # Each candidate: sum before it, sum at its end, first and last place.
    found: list[tuple[float, float, int, int]] = []
    total, after = 0.0, 0
    for place, score in zip(places, scores):
        total += background * (place - after)
        after = place + 1
        before, total = total, total + score
        if score <= 0:
            continue
        candidate = (before, total, place, place)
        while True:
            j = len(found) - 1
            skipped = []
            while j >= 0 and found[j][0] >= candidate[0]:
                skipped.append(j)
                j -= 1
            if j < 0 or found[j][1] >= candidate[1]:
                found.append(candidate)
                break
            candidate = (found[j][0], candidate[1], found[j][2], candidate[3])
            del found[j:]
    return [(first, last, end - start) for start, end, first, last in found]


def extreme_value_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) is one.

    ``shares``: how often each score occurs in clean text. The mean score must be
    negative and some score positive.
    """
    low, high = 0.0, 1.0
    value = lambda rate: float(shares @ np.exp(np.minimum(rate * scores, 700))) - 1
    while value(high) < 0:
        low, high = high, high * 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    return high


@dataclass
class ToxicPassages:
    """Frozen word scores and the law that high segments follow in clean text."""

    words: list[str]
    scores: np.ndarray
    background: float
    rate: float = 1.0
    offset: float = 0.1
    significance: float = 0.05
    curve: Logistic | None = None
    lookup: Lookup = field(init=False)
    sizes: list[int] = field(init=False)

    def __post_init__(self):
        hashes, first = np.unique(hash_words(self.words), return_index=True)
        self.scores = self.scores[first]
        self.lookup = Lookup(hashes)
        self.sizes = sorted({len(x.encode()) for x in self.words if len(x) in BEGINNINGS})

    def known(self, words: Words) -> np.ndarray:
        """Index of the score of each word: its own or that of its longest known beginning, or -1."""
        found = np.full(len(words.hashes), -1, np.int64)
        for hashes in [*(words.beginnings(size) for size in self.sizes), words.hashes]:
            at = self.lookup(hashes)
            found = np.where(at >= 0, at, found)
        return found

    def segments(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Maximal segments of each text; places count from the text's first word."""
        known = self.known(words)
        places = np.flatnonzero(known >= 0)
        scores = self.scores[known[places]].tolist()
        limits = np.searchsorted(places, words.first).tolist()
        places, first = places.tolist(), words.first.tolist()
        return [
            maximal_segments([p - first[i] for p in places[a:b]], scores[a:b], self.background) if b > a else []
            for i, (a, b) in enumerate(zip(limits[:-1], limits[1:]))
        ]

    def surplus(self, score: float, n: int) -> float:
        """How far a segment's score stands above what a clean text of ``n`` words reaches by chance."""
        return self.rate * score - np.log(self.offset * max(n, 1))

    def evidence(self, segments: list[tuple[int, int, float]], n: int) -> tuple[float, float]:
        """Surplus of the best segment and of all significant ones together, each zero at least."""
        each = [max(0.0, self.surplus(score, n)) for _, _, score in segments]
        return max(each, default=0.0), float(np.log1p(sum(each)))

    def assess(self, texts: pa.Array) -> list[dict]:
        """Score and significant passages of each text."""
        words = split_words(texts)
        found = self.segments(words)
        sizes = np.diff(words.first).tolist()
        scores = self.curve(np.array([self.evidence(x, n) for x, n in zip(found, sizes)]).reshape(-1, 2))
        out = []
        for i, (segments, n) in enumerate(zip(found, sizes)):
            passages = []
            for first, last, score in segments:
                p = -np.expm1(-np.exp(-self.surplus(score, n)))
                if p <= self.significance:
                    at = words.first[i]
                    text = words.data[words.start[at + first] : words.end[at + last]].tobytes().decode(errors="replace")
                    passages.append({"first_word": first, "last_word": last, "score": score, "p_value": float(p), "text": text})
            out.append({"score": float(scores[i]), "passages": passages})
        return out


class ToxicityScorer:
    """Scores texts for toxicity; fit it with ``fit_toxicity_scorer``."""

    def __init__(self, spark, model: ToxicPassages):
        self._model = spark.sparkContext.broadcast(model)

    def assess(self, text: Column) -> Column:
        """Struct of score (0 to 1) and the significant toxic passages of a whole text, in order.

        Null counts as empty; an empty text has the score of a text without toxic words.
        """
        model = self._model

        @F.arrow_udf(TOXICITY)
        def assessed(texts: pa.Array) -> pa.Array:
            kind = pa.struct(
                [
                    ("score", pa.float64()),
                    ("passages", pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()), ("p_value", pa.float64()), ("text", pa.string())]))),
                ]
            )
            return pa.array([x for part in blocks(texts) for x in model.value.assess(part)], kind)

        return assessed(text)


def fit_toxicity_scorer(sample: DataFrame, least_z: float = 4.0, background: float = -0.05) -> ToxicityScorer:
    """Learn from a bounded ``sample`` of texts with label 1 (toxic) or 0 (clean).

    Words and word beginnings whose log-odds lie ``least_z`` standard deviations from zero keep them
    as their score, all others score ``background``. Without such words every
    text gets the share of toxic examples.
    """
    significant = word_log_odds(sample).where(F.abs("z") >= least_z).orderBy("unit").toArrow()
    texts = sample.select("text", "label").toArrow()
    labels = texts["label"].to_numpy()
    model = ToxicPassages(significant["unit"].to_pylist(), significant["log_odds"].to_numpy(), background)
    found, sizes, n_clean, known = [], [], 0, np.zeros(len(model.scores))
    kinds = []
    for kind in (0, 1):
        for part in blocks(texts["text"].filter(pa.array(labels == kind)).combine_chunks()):
            words = split_words(part)
            found += model.segments(words)
            sizes += np.diff(words.first).tolist()
            kinds += [kind] * len(part)
            if not kind:
                at = model.known(words)
                n_clean += len(at)
                known += np.bincount(at[at >= 0], minlength=len(known))
    if (model.scores > 0).any():
        shares = (known + 0.5) / (n_clean + 1)
        shares = np.append(shares, max(1 - shares.sum(), 0.5))
        model.rate = extreme_value_rate(np.append(model.scores, background), shares / shares.sum())
        chance = [model.rate * max(x[2] for x in s) - np.log(max(n, 1)) for s, n, k in zip(found, sizes, kinds) if s and not k]
        if chance:
            model.offset = float(np.exp(np.mean(chance) - EULER))
    model.curve = Logistic(np.array([model.evidence(s, n) for s, n in zip(found, sizes)]).reshape(-1, 2), np.array(kinds, int))
    return ToxicityScorer(sample.sparkSession, model)
