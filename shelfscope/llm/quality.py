"""Text quality by compression: does a text look like the good examples or the bad ones?

One zstandard dictionary is built from good texts and one from bad texts. A text
is cut into blocks and each block is compressed with either dictionary; the text
is closer to the kind whose dictionary saves more. The difference of the two
compressed sizes, as a share of their sum, becomes a probability by a logistic
curve fitted on labelled texts that the dictionaries have not seen. The curve
also knows how small the text became for its length, since text that repeats
itself shrinks with either dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.labelled import Logistic
from shelfscope.llm.words import blocks, byte_view

BLOCK = 2048
LEVEL = 3


def _pieces(text: bytes) -> list[bytes]:
    return [text[at : at + BLOCK] for at in range(0, len(text), BLOCK)]


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """Zstandard dictionary of ``size`` bytes at most for texts like these."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        # Too little text to choose from: the texts themselves serve as the dictionary.
        return b"".join(pieces)[-size:]


class CompressionClassifier:
    """The two dictionaries and the curve that turns size differences into scores."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries = (good, bad)
        self.curve: Logistic | None = None
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text, (size with the bad dictionary - size with the good one) / their sum, and the logarithm of the smaller size for each byte."""
        if self._compressors is None:
            self._compressors = [
                zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
                for d in self.dictionaries
            ]
        good, bad = (c.compress for c in self._compressors)
        data, limits = byte_view(texts.fill_null(""))
        view = memoryview(np.ascontiguousarray(data))
        out = np.zeros((len(texts), 2))
        for i, (start, end) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist())):
            with_good = with_bad = 0
            for at in range(start, end, BLOCK):
                piece = view[at : min(end, at + BLOCK)]
                with_good += len(good(piece))
                with_bad += len(bad(piece))
            if end > start:
                out[i] = (with_bad - with_good) / (with_bad + with_good), np.log(min(with_good, with_bad) / (end - start))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.curve(self.evidence(texts))


class QualityScorer:
    """Scores texts for quality; fit it with ``fit_quality_scorer``."""

    def __init__(self, spark, classifier: CompressionClassifier):
        self._classifier = spark.sparkContext.broadcast(classifier)

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a whole text is of good quality; null counts as empty."""
        classifier = self._classifier

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            parts = [classifier.value.score(part) for part in blocks(texts)]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return scored(text)


def fit_quality_scorer(sample: DataFrame, dictionary_bytes: int = 112_640) -> QualityScorer:
    """Learn from a bounded ``sample`` of texts with label 1 (good) or 0 (bad).

    Half of the texts of each label build the dictionaries, the other half fit
    the curve. Without examples every text gets the share of good examples, one
    half if there are none.
    """
    rows = sample.select("text", "label").orderBy(F.xxhash64("text"), "text").toArrow()
    texts, labels = rows["text"].combine_chunks(), rows["label"].to_numpy()
    for_dictionary = np.zeros(len(labels), dtype=bool)
    for label in (0, 1):
        for_dictionary[np.flatnonzero(labels == label)[::2]] = True
    encoded = [x.encode() for x in texts.to_pylist()]
    good, bad = (
        build_dictionary([x for x, kind, used in zip(encoded, labels, for_dictionary) if used and kind == label], dictionary_bytes)
        for label in (1, 0)
    )
    classifier = CompressionClassifier(good, bad)
    others = texts.filter(pa.array(~for_dictionary))
    classifier.curve = Logistic(classifier.evidence(others), labels[~for_dictionary])
    return QualityScorer(sample.sparkSession, classifier)
