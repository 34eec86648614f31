"""Licence texts and notices in documents, by patience alignment with templates.

Words that occur once in a stretch of text and once in a template are anchors.
The longest run of anchors in the same order in both is kept, and the gaps
between them are aligned in the same way. The share of the template's words that
end up aligned is its coverage. Rewrapped, renumbered and lightly edited licences
keep a high coverage, while prose that shares only common words does not. Variants
of a licence differ in few words, so a template can mark words that must be there.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.license_texts import TEMPLATES
from shelfscope.llm.words import Lookup, blocks, split_words

FINDINGS = "array<struct<license:string,coverage:double,first_word:int,last_word:int,text:string>>"
FINDING = pa.struct(
    [("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("text", pa.string())]
)


def longest_increasing(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    tops: list[int] = []  # smallest last value of an increasing run of each length
    ends: list[int] = []
    previous = []
    for i, value in enumerate(values):
        n = bisect_left(tops, value)
        previous.append(ends[n - 1] if n else -1)
        if n == len(tops):
            tops.append(value)
            ends.append(i)
        else:
            tops[n], ends[n] = value, i
    out = []
    at = ends[-1] if ends else -1
    while at >= 0:
        out.append(at)
        at = previous[at]
    return out[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words in ``a`` and ``b``, increasing in both."""
    pairs = []
    work = [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        places: dict[int, list[int]] = {}
        for side, words, start, end in ((0, a, a0, a1), (1, b, b0, b1)):
            for i in range(start, end):
                seen = places.setdefault(words[i], [0, 0, 0, 0])
                seen[side] += 1
                seen[2 + side] = i
        anchors = sorted((x[2], x[3]) for x in places.values() if x[0] == x[1] == 1)
        last = (a0, b0)
        for i in longest_increasing([x[1] for x in anchors]):
            at = anchors[i]
            pairs.append(at)
            work.append((last[0], at[0], last[1], at[1]))
            last = (at[0] + 1, at[1] + 1)
        if anchors:
            work.append((last[0], a1, last[1], b1))
    return sorted(pairs)


class LicenseTemplates:
    """Templates as lists of word numbers, and what a text must have to cover one."""

    def __init__(self, templates: list[tuple[str, str]], least_coverage: float):
        self.names = [name for name, _ in templates]
        self.least_coverage = least_coverage
        words = split_words(pa.array([text for _, text in templates], pa.string()))
        vocabulary, number = np.unique(words.hashes, return_inverse=True)
        self.lookup = Lookup(vocabulary)
        self.words = [number[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        self.required = [self._marked(text, own) for (_, text), own in zip(templates, self.words)]
        self.members = np.zeros((len(vocabulary), len(templates)), np.float32)
        for i, own in enumerate(self.words):
            self.members[own, i] = 1
        # A text may lack as many of the template's different words as it may lack words.
        self.needed = np.array([ceil(least_coverage * len(x) - 1e-9) for x in self.words])
        self.different = self.members.sum(0) - (np.array([len(x) for x in self.words]) - self.needed)

    @staticmethod
    def _marked(text: str, numbers: list[int]) -> list[list[int]]:
        """Word numbers of each run of words that stands in double square brackets."""
        parts = re.split(r"\[\[|\]\]", text)
        first = np.concatenate([[0], np.cumsum(np.diff(split_words(pa.array(parts, pa.string())).first))])
        return [numbers[first[i] : first[i + 1]] for i in range(1, len(parts), 2)]

    def has_required(self, words: list[tuple[int, int]], template: int) -> bool:
        """Whether ``words`` (place, number) have each marked run of the template, without other words between."""
        return all(
            any(
                [n for _, n in words[i : i + len(run)]] == run and words[i + len(run) - 1][0] - words[i][0] == len(run) - 1
                for i in range(len(words) - len(run) + 1)
            )
            for run in self.required[template]
        )

    def occurrences(self, places: list[int], numbers: list[int], template: int) -> list[tuple[int, int, int]]:
        """(first word, last word, aligned words) of each stretch that covers the template enough.

        ``places`` and ``numbers``: where the text has words of any template, and which.
        """
        own = self.members[:, template]
        words = [(p, n) for p, n in zip(places, numbers) if own[n]]
        at = [p for p, _ in words]
        needed, width = int(self.needed[template]), len(self.words[template]) * 3 // 2 + 2
        out, i = [], 0
        while i + needed <= len(at):
            end = bisect_right(at, at[i] + width - 1)
            if end - i >= needed:
                pairs = align([n for _, n in words[i:end]], self.words[template])
                # A stretch that starts before the licence does is tried again from its first aligned word.
                last = i + pairs[-1][0] if pairs else i
                if len(pairs) >= needed and pairs[0][0] == 0 and self.has_required(words[i : last + 1], template):
                    out.append((at[i], at[last], len(pairs)))
                    i = last
            i += 1
        return out

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Licences of each text of a slice, in order; of overlapping ones the one with most aligned words."""
        words = split_words(texts)
        number = self.lookup(words.hashes)
        at = np.flatnonzero(number >= 0)
        owner = words.text_of_word()[at]
        present = np.zeros((len(texts), len(self.members)), np.float32)
        present[owner, number[at]] = 1
        hopeful = present @ self.members >= self.different
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for text in np.flatnonzero(hopeful.any(1)).tolist():
            own = at[np.searchsorted(owner, text) : np.searchsorted(owner, text, side="right")]
            places, numbers = (own - words.first[text]).tolist(), number[own].tolist()
            found = [
                (aligned, aligned / len(self.words[t]), first, last, self.names[t])
                for t in np.flatnonzero(hopeful[text]).tolist()
                for first, last, aligned in self.occurrences(places, numbers, t)
            ]
            taken: list[tuple[int, int]] = []
            for _, coverage, first, last, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[4])):
                near = bisect_left(taken, (first, last))
                if any(first <= b and a <= last for a, b in taken[max(0, near - 1) : near + 1]):
                    continue
                taken.insert(near, (first, last))
                start = words.first[text]
                wording = words.data[words.start[start + first] : words.end[start + last]].tobytes().decode(errors="replace")
                out[text].append({"license": name, "coverage": coverage, "first_word": first, "last_word": last, "text": wording})
            out[text].sort(key=lambda x: x["first_word"])
        return out


def find_licenses(spark: SparkSession, text: Column, templates: list[tuple[str, str]] | None = None, least_coverage: float = 0.8) -> Column:
    """Array of the licences in a whole text: license, coverage, its place in words and its wording in lower case.

    Null and empty texts have none. A licence given more than once is found each time.
    """
    known = spark.sparkContext.broadcast(LicenseTemplates(templates or TEMPLATES, least_coverage))

    @F.arrow_udf(FINDINGS)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in blocks(texts) for x in known.value.find(part)], pa.list_(FINDING))

    return found(text)
