"""Benchmark items leaked into training text, found with a BM25 index of the items.

Every passage of every text is a query against an inverted index of the test
items. An item's BM25 weights are scaled to sum to one, so that a passage scores
the share of the item that it covers, and one threshold fits all items. Items
above it are retrieved by block-max WAND: lists and blocks of lists carry the
highest weight in them, and items that cannot reach the threshold are skipped
unseen. An item counts as leaked once both its question and its answer recur in
the passage word for word, for the greater part; an item without an answer, once
its whole text does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.words import Lookup, Words, blocks, mix, split_words

MATCH = pa.struct(
    [
        ("item_id", pa.int64()),
        ("score", pa.float64()),
        ("question_overlap", pa.float64()),
        ("answer_overlap", pa.float64()),
        ("first_word", pa.int32()),
        ("last_word", pa.int32()),
    ]
)
MATCHES = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:int,last_word:int>>"
K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 64
RUN = 3


class Cursor:
    """A place in one term's posting list."""

    def __init__(self, items: list[int], weights: list[float], block_max: list[float], highest: float):
        self.items, self.weights, self.block_max, self.highest = items, weights, block_max, highest
        self.at = 0
        self.item = items[0]

    def seek(self, item: int) -> None:
        """Move to the first posting of ``item`` or a later item; ``self.item`` is None past the end."""
        while self.at < len(self.items) and self.items[self.at] < item:
            block_end = (self.at // POSTINGS_PER_BLOCK + 1) * POSTINGS_PER_BLOCK
            if block_end < len(self.items) and self.items[block_end - 1] < item:
                self.at = block_end
            else:
                self.at += 1
        self.item = self.items[self.at] if self.at < len(self.items) else None

    def block(self, item: int) -> tuple[float, int]:
        """Highest weight of the block that would hold ``item``, and the last item for which that holds."""
        block = self.at // POSTINGS_PER_BLOCK
        while block < len(self.block_max):
            last = self.items[min((block + 1) * POSTINGS_PER_BLOCK, len(self.items)) - 1]
            if last >= item:
                return self.block_max[block], last
            block += 1
        return 0.0, item


class ItemIndex:
    """Inverted index of test items with BM25 weights that sum to one for each item."""

    def __init__(self, ids: list[int | None], questions: list[str], answers: list[str], threshold: float):
        """Items without words are never found."""
        self.ids, self.threshold = ids, threshold
        parts = [split_words(pa.array([text or "" for text in x], pa.string())) for x in (questions, answers)]
        self.parts = [[p.hashes[a:b] for a, b in zip(p.first[:-1], p.first[1:])] for p in parts]
        words = [np.concatenate(x) for x in zip(*self.parts)]
        sizes = np.array([len(x) for x in words], np.int64)
        self.passage_words = max(64, int(sizes.max(initial=0)))
        terms, owner = np.concatenate([*words, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(words)), sizes)
        vocabulary, term = np.unique(terms, return_inverse=True)
        self.lookup = Lookup(vocabulary)
        posting, frequency = np.unique(term * len(words) + owner, return_counts=True)
        self.term, self.item = np.divmod(posting, max(len(words), 1))
        spread = np.bincount(self.term, minlength=len(vocabulary))
        rarity = np.log1p((len(words) - spread + 0.5) / (spread + 0.5))[self.term]
        length = sizes[self.item] / max(sizes.mean() if len(sizes) else 1, 1)
        weight = rarity * frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * length))
        self.weight = weight / np.bincount(self.item, weight, len(words))[self.item]
        self.first = np.searchsorted(self.term, np.arange(len(vocabulary) + 1))
        self._split_lists(spread)
        self._cursors: dict[int, tuple] = {}

    def _split_lists(self, spread: np.ndarray) -> None:
        """Set apart each item's most common terms: all of them together are worth half the threshold at most.

        A passage can only reach the threshold with an item if the remaining,
        rarer terms bring what these cannot.
        """
        order = np.lexsort((self.weight, -spread[self.term], self.item))
        sums = np.cumsum(self.weight[order])
        starts = np.searchsorted(self.item[order], np.arange(len(self.ids)))
        before = np.concatenate([[0], sums])[starts][self.item[order]] if len(order) else sums
        light = np.zeros(len(order), dtype=bool)
        light[order] = sums - before <= self.threshold / 2
        self.common = np.bincount(self.item[light], self.weight[light], len(self.ids))
        self.rare_item, self.rare_weight = self.item[~light], self.weight[~light]
        self.rare_first = np.searchsorted(self.term[~light], np.arange(len(spread) + 1))

    def promising(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Passages in which some item could reach the threshold, of distinct pairs of passage and term."""
        n = self.rare_first[term + 1] - self.rare_first[term]
        postings = np.repeat(self.rare_first[term], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = self.rare_item[postings]
        pair, at = np.unique(np.repeat(passage, n) * len(self.ids) + item, return_inverse=True)
        score = np.bincount(at, self.rare_weight[postings], len(pair))
        return np.unique(pair[score + self.common[pair % max(len(self.ids), 1)] >= self.threshold - 1e-9] // max(len(self.ids), 1))

    def _cursor(self, term: int) -> Cursor:
        if term not in self._cursors:
            own = slice(self.first[term], self.first[term + 1])
            weights = self.weight[own]
            highest = np.maximum.reduceat(weights, np.arange(0, len(weights), POSTINGS_PER_BLOCK))
            self._cursors[term] = self.item[own].tolist(), weights.tolist(), highest.tolist(), float(weights.max())
        return Cursor(*self._cursors[term])

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score the threshold or more for a passage with these distinct terms, by block-max WAND."""
        threshold = self.threshold - 1e-9
        cursors, found = [self._cursor(t) for t in terms], []
        while True:
            cursors = sorted((c for c in cursors if c.item is not None), key=lambda c: c.item)
            bound, pivot = 0.0, None
            for i, cursor in enumerate(cursors):
                bound += cursor.highest
                if bound >= threshold:
                    pivot = i
                    break
            if pivot is None:
                return found
            item = cursors[pivot].item
            while pivot + 1 < len(cursors) and cursors[pivot + 1].item == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            limits = [c.block(item) for c in ahead]
            if sum(x[0] for x in limits) < threshold:
                # No item up to the nearest block end can make it, unless a further list begins before.
                beyond = min(last for _, last in limits) + 1
                if pivot + 1 < len(cursors):
                    beyond = min(beyond, cursors[pivot + 1].item)
                for cursor in ahead:
                    cursor.seek(max(beyond, item + 1))
            elif cursors[0].item == item:
                score = sum(c.weights[c.at] for c in ahead)
                if score >= threshold:
                    found.append((item, score))
                for cursor in ahead:
                    cursor.seek(item + 1)
            else:
                for cursor in ahead:
                    cursor.seek(item)

    def overlaps(self, item: int, passage: np.ndarray) -> list[float]:
        """Share of the word runs of the item's question, and of its answer, that the passage has; 1 for a missing part."""
        out = []
        for part in self.parts:
            words = part[item]
            n = min(RUN, len(words))
            out.append(float(np.isin(_runs(words, n), _runs(passage, n)).mean()) if n else 1.0)
        return out


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = mix(out + words[i : i + len(out)])
    return out


def leaked_items(index: ItemIndex, texts: pa.Array, least_overlap: float) -> list[list[dict]]:
    """Items leaked into each text of a slice, with the passage that has most of each.

    Passages are twice as long as the longest item and overlap by half, so every
    item lies within one of them.
    """
    words: Words = split_words(texts)
    out: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    step = index.passage_words
    sizes = np.diff(words.first)
    passages = np.maximum(1, -(-sizes // step))
    first_passage = np.cumsum(passages) - passages
    term = index.lookup(words.hashes)
    at = np.flatnonzero(term >= 0)
    text = words.text_of_word()[at]
    half = (at - words.first[text]) // step
    later, earlier = first_passage[text] + half, half > 0
    passage = np.concatenate([later, later[earlier] - 1])
    pairs = np.unique(passage * max(len(index.first), 1) + np.concatenate([term[at], term[at][earlier]]))
    passage, term = np.divmod(pairs, max(len(index.first), 1))
    for p in index.promising(passage, term).tolist():
        own = term[np.searchsorted(passage, p) : np.searchsorted(passage, p, side="right")].tolist()
        i = int(np.searchsorted(first_passage, p, side="right")) - 1
        start = words.first[i] + (p - first_passage[i]) * step
        end = min(start + 2 * step, words.first[i + 1])
        for item, score in index.retrieve(own):
            question, answer = index.overlaps(item, words.hashes[start:end])
            known = out[i].get(item)
            if min(question, answer) >= least_overlap and (known is None or score > known["score"]):
                out[i][item] = {
                    "item_id": index.ids[item],
                    "score": float(score),
                    "question_overlap": question,
                    "answer_overlap": answer,
                    "first_word": int(start - words.first[i]),
                    "last_word": int(end - words.first[i]) - 1,
                }
    return [list(x.values()) for x in out]


class LeakFinder:
    """Finds benchmark items in texts.

    The index of at most ``items_per_index`` items at a time is sent to the tasks;
    larger benchmarks get several indexes, used one after the other.
    """

    def __init__(self, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.6, items_per_index: int = 20_000):
        """``items``: item_id, text and, if there is one, answer. Without it, the overlap of the whole text decides."""
        self.least_overlap = least_overlap
        answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
        items = items.select("item_id", "text", answer.alias("answer")).where("text is not null").distinct()
        indexes = max(1, -(-items.count() // items_per_index))
        self.indexes = []
        for i in range(indexes):
            part = items.where(F.pmod(F.xxhash64("text"), F.lit(indexes)) == i).orderBy("item_id", "text").collect()
            questions, answers = [row["text"] for row in part], [row["answer"] or "" for row in part]
            index = ItemIndex([row["item_id"] for row in part], questions, answers, threshold)
            self.indexes.append(items.sparkSession.sparkContext.broadcast(index))

    def find(self, text: Column) -> Column:
        """Array of the items leaked into a whole text: item_id, score, overlaps and the passage's place in words.

        Null and empty texts have none. Items that differ only in item_id are all returned.
        """
        least_overlap, found = self.least_overlap, []
        for index in self.indexes:

            def search(texts: pa.Array, index=index) -> pa.Array:
                return pa.array([x for part in blocks(texts) for x in leaked_items(index.value, part, least_overlap)], pa.list_(MATCH))

            found.append(F.arrow_udf(_typed(search), MATCHES)(text))
        return F.concat(*found) if len(found) > 1 else found[0]


def _typed(search):
    """``search`` as a function of one array, which is how Spark tells the kind of a function."""

    def found(texts: pa.Array) -> pa.Array:
        return search(texts)

    return found
