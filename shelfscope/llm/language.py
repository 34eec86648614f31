"""Language identification by prediction with partial matching over bytes.

For each language, a tree of byte contexts of up to ``order`` bytes holds how
often each byte followed. The code length of a text is what an arithmetic coder
with these frozen statistics would spend on it: a byte costs log2((n + d) / c)
bits in the longest known context (n bytes seen there, d different ones, c of
this byte), and a byte new to a context costs the escape log2((n + d) / d) and
is coded in the context one byte shorter, down to eight bits flat. The language
with the shortest code wins.

The trees of all languages share one automaton over the known contexts, so a
byte costs one step and one row of costs, for many places of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.words import blocks, byte_view

UNDETERMINED = "und"
PREDICTION = "struct<lang:string,score:double,bits_per_byte:double>"

BOUNDARY, UNSEEN = 0, 1
LANE = 512
#: Texts of two to this power bytes or more are one size class.
LONG = 10
FLAT_BITS = 8.0
#: Characters of the pieces in which long texts are learned from.
PIECE = 10_000


def _terminated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts with a zero byte after each, and their limits."""
    return byte_view(pc.binary_join_element_wise(texts, "", "\0"))


def context_counts(texts: DataFrame, order: int) -> DataFrame:
    """How often each run of ``order`` + 1 bytes occurs, per language.

    ``texts`` has columns lang and text. Returns lang, gram (the bytes as one
    number, zero where the text had not begun) and n.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for part in blocks(batch.column("text").filter(pc.equal(langs, lang))):
                    data, _ = _terminated(part)
                    padded = np.concatenate([np.zeros(order, np.uint8), data]).astype(np.uint64)
                    grams = np.zeros(len(data), np.uint64)
                    broken = np.zeros(len(data), dtype=bool)
                    # From the last byte back: what lies before a text's start is zero.
                    for back in range(order + 1):
                        byte = padded[order - back : len(padded) - back]
                        broken |= byte == 0
                        grams |= np.where(broken, 0, byte) << np.uint64(8 * back)
                    found, n = np.unique(grams[data != 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))],
                        ["lang", "gram", "n"],
                    )

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen context trees of several languages as one automaton with costs.

    ``step[state * symbols + symbol]`` is the next state, and the same row of
    ``cost`` holds the bits that each language spends on the symbol there.
    """

    def __init__(self, langs: list[str], lang: np.ndarray, grams: np.ndarray, n: np.ndarray, order: int, max_contexts: int):
        """``lang``, ``grams``, ``n``: columns of ``context_counts``, lang as an index into ``langs``.

        Contexts seen too seldom are left out until ``max_contexts`` remain.
        """
        self.langs, self.order = langs, order
        if not langs:
            return
        seen = np.unique(grams & np.uint64(255)).astype(np.int64)
        self.symbol = np.full(256, UNSEEN, np.uint8)
        self.symbol[seen] = np.arange(2, 2 + len(seen))
        self.symbol[0] = BOUNDARY
        width, many = 2 + len(seen), len(langs)

        levels = []
        for depth in range(order + 1):
            # A context of this depth exists only where the text had that many bytes before.
            whole = (grams >> np.uint64(8 * depth)) & np.uint64(255) != 0
            keys = grams[whole] & np.uint64((1 << 8 * (depth + 1)) - 1)
            key, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse * many + lang[whole], n[whole], len(key) * many).reshape(-1, many)
            context, at = np.unique(key >> np.uint64(8), return_inverse=True)
            totals = np.zeros((len(context), many))
            np.add.at(totals, at, counts)
            levels.append([key, counts, context, at, totals])
        least = 2
        while sum(int((x[4].sum(1) >= least).sum()) for x in levels[1:]) + 1 > max_contexts:
            least *= 2

        known = [x[2][(x[4].sum(1) >= least) | (depth == 0)] for depth, x in enumerate(levels)]
        if not len(known[0]):
            known[0] = np.zeros(1, np.uint64)
        offset = np.concatenate([[0], np.cumsum([len(x) for x in known])])
        step = np.zeros((offset[-1], width), np.int32)
        cost = np.full((offset[-1], width, many), 8.0, np.float32)
        for depth, (key, counts, context, at, totals) in enumerate(levels):
            own = slice(offset[depth], offset[depth + 1])
            if depth:
                shorter = offset[depth - 1] + np.searchsorted(known[depth - 1], known[depth] & np.uint64((1 << 8 * (depth - 1)) - 1))
                step[own], cost[own] = step[shorter], cost[shorter]
            if depth < order and len(known[depth + 1]):
                child = known[depth + 1]
                parent = offset[depth] + np.searchsorted(known[depth], child >> np.uint64(8))
                step[parent, self.symbol[(child & np.uint64(255)).astype(np.int64)]] = offset[depth + 1] + np.arange(len(child))
            if not len(context):
                continue
            kept = np.isin(context, known[depth])
            place = offset[depth] + np.searchsorted(known[depth], context)
            different = np.zeros_like(totals)
            np.add.at(different, at, counts > 0)
            used = totals > 0
            escape = np.where(used, np.log2((totals + different) / np.maximum(different, 1), where=used, out=np.zeros_like(totals)), 0)
            cost[place[kept]] += escape[kept][:, None, :]
            row, which = np.nonzero((counts > 0) & kept[at][:, None])
            bits = np.log2((totals + different)[at[row], which] / counts[row, which])
            cost[place[at[row]], self.symbol[(key[row] & np.uint64(255)).astype(np.int64)], which] = bits
        step[:, BOUNDARY] = 0
        cost[:, BOUNDARY] = 0
        self.width, self.step, self.cost = width, step.reshape(-1), cost.reshape(-1, many)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language spends on each text: one row per text."""
        data, limits = _terminated(texts)
        total = len(data)
        if not total:
            return np.zeros((len(texts), len(self.langs)))
        lanes = -(-total // LANE)
        symbols = np.zeros(self.order + lanes * LANE, np.uint8)
        symbols[self.order : self.order + total] = self.symbol[data]
        # Each lane first reads the bytes before it: they alone decide its state.
        view = np.lib.stride_tricks.as_strided(symbols, (self.order + LANE, lanes), (1, LANE))
        bits = np.empty((LANE, lanes, len(self.langs)), np.float32)
        state = np.zeros(lanes, np.int64)
        for t in range(self.order + LANE):
            at = state * self.width + view[t]
            if t >= self.order:
                np.take(self.cost, at, axis=0, out=bits[t - self.order])
            state = self.step[at].astype(np.int64)
        in_order = bits.transpose(1, 0, 2).reshape(-1, len(self.langs))[:total]
        return np.add.reduceat(in_order, limits[:-1], axis=0, dtype=np.float64)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language, its share of the posterior and its bits per byte, for each text."""
        lang, score, rate = [], [], []
        for part in blocks(texts, 1 << 20):
            if not self.langs:
                lang += [UNDETERMINED] * len(part)
                score.append(np.zeros(len(part)))
                rate.append(np.full(len(part), 8.0))
                continue
            bits = self.code_lengths(part)
            best = bits.argmin(1)
            least = bits.min(1)
            lang += [self.langs[i] for i in best]
            score.append(1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1))
            sizes = pc.binary_length(part).to_numpy(zero_copy_only=False)
            rate.append(least / np.maximum(sizes, 1))
        columns = [pa.array(lang, pa.string()), *(pa.array(np.concatenate(x) if x else [], pa.float64()) for x in (score, rate))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits_per_byte"])


class LanguageIdentifier:
    """Predicts the language of texts; fit it with ``fit_language_identifier``."""

    def __init__(self, spark, trees: ContextTrees):
        self.langs = trees.langs
        self._trees = spark.sparkContext.broadcast(trees)

    def predict(self, text: Column) -> Column:
        """Struct of lang, score (0 to 1) and bits_per_byte of each whole text.

        lang is ``und``, with score 0, for null texts and texts without letters.
        """
        trees = self._trees

        @F.arrow_udf(PREDICTION)
        def predicted(texts: pa.Array) -> pa.Array:
            return trees.value.predict(texts)

        found = predicted(text)
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.struct(
            F.when(has_letter, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
            F.when(has_letter, found["score"]).otherwise(0.0).alias("score"),
            found["bits_per_byte"].alias("bits_per_byte"),
        )


def fit_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    bytes_per_language: int = 1_000_000,
    max_contexts: int = 12_000,
) -> LanguageIdentifier:
    """Learn context trees from the columns doc_id, text and lang of ``labelled``.

    At most about ``bytes_per_language`` bytes are learned from for each language,
    in pieces of up to PIECE characters that a hash of row and piece chooses, so
    that a language with few long texts is learned too; ``max_contexts`` bounds the
    size of the automaton. Rows without text or language are not used. With no
    usable row, every text is ``und``.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    sizes = usable.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], min(1.0, bytes_per_language / row["size"])).otherwise(share)
    row = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    place = lambda piece: F.pmod(F.xxhash64("row", piece), F.lit(1 << 30)) / float(1 << 30)
    pieces = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE).cast("int"))
    chosen = usable.select("lang", "text", row.alias("row"), share.alias("share"), pieces.alias("pieces")).select(
        "lang", "text", F.filter("pieces", lambda piece: place(piece) < F.col("share")).alias("pieces")
    )
    cut = F.transform("pieces", lambda piece: F.substring(F.col("text"), piece * PIECE + 1, F.lit(PIECE)))
    counts = context_counts(chosen.where(F.size("pieces") > 0).select("lang", F.explode(cut).alias("text")), order).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    index = {lang: i for i, lang in enumerate(langs)}
    lang = np.array([index[x] for x in counts["lang"].to_pylist()], np.int64)
    trees = ContextTrees(langs, lang, counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy(), order, max_contexts)
    return LanguageIdentifier(labelled.sparkSession, trees)


def _size_class(text: Column) -> Column:
    return F.least(F.floor(F.log2(F.greatest(F.octet_length(text), F.lit(1)))), F.lit(LONG)).cast("int")


def code_length_limits(labelled: DataFrame, quantile: float = 0.999, slack: float = 1.1) -> dict[str, list[float]]:
    """Bits per byte that texts in each language of ``labelled`` stay below, by size class.

    Half of the texts are judged by what the other half taught. The limit is
    ``slack`` times the ``quantile`` of their code lengths, over all languages or
    over the text's own, whichever is higher, so that languages with few texts to
    learn from stay. A shorter text's limit is never below a longer one's. Texts
    shorter than all that were judged have no limit in effect.
    """
    usable = labelled.select("doc_id", F.lower("text").alias("text"), "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    learned = F.pmod(F.xxhash64(F.lit("limit"), "doc_id", "text"), F.lit(2)) == 0
    found = fit_language_identifier(usable.where(learned)).predict(F.col("text"))
    judged = usable.where(~learned).select("lang", _size_class(F.col("text")).alias("size"), found["bits_per_byte"].alias("bits"))
    high = F.percentile_approx("bits", quantile, 10_000).alias("high")
    rows = judged.rollup("size", "lang").agg(high).where("size is not null").collect()
    of_class = {(row["lang"], row["size"]): row["high"] * slack for row in rows}

    def limits(lang: str | None) -> list[float]:
        out, highest = [], 0.0
        for size in range(LONG, -1, -1):
            highest = max(highest, of_class.get((lang, size), 0.0))
            out.append(highest)
        # A class longer than any text judged takes the limit of the longest there is.
        known = next((x for x in out if x), FLAT_BITS)
        return [x or known for x in out][::-1]

    shortest = min((size for _, size in of_class), default=0)
    everywhere = [FLAT_BITS * 2 if size < shortest else x for size, x in enumerate(limits(None))]
    langs = [row["lang"] for row in usable.select("lang").distinct().collect()]
    return {lang: [max(pair) for pair in zip(everywhere, limits(lang))] for lang in langs}


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """``documents`` in the languages that its column lang names, whether they have a label themselves or not.

    A text stays if its code is as short as that of labelled texts of its length.
    Case does not matter. Texts without letters go. If no text has a label, no
    language can be told from an unknown one, and all texts with letters stay.
    """
    limits = code_length_limits(documents)
    if not limits:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    lowered = documents.select("doc_id", F.lower("text").alias("text"), "lang")
    found = fit_language_identifier(lowered).predict(F.lower("text"))
    by_lang = F.create_map(*(part for lang, by_size in limits.items() for part in (F.lit(lang), F.array(*map(F.lit, by_size)))))
    size = _size_class(F.col("text")) + 1
    # Written as a function of one value, so that the prediction is computed once.
    fits = lambda x: (x["lang"] != UNDETERMINED) & (x["bits_per_byte"] <= F.element_at(F.element_at(by_lang, x["lang"]), size))
    return documents.where(F.exists(F.array(found), fits))
