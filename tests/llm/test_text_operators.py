"""Text preparation operators against brute force and on odd rows, all on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import decontamination, exact_duplicates, language, licenses, mixing, near_duplicates, quality, slots, toxicity, words
from shelfscope.llm import secrets as secret_scan
from shelfscope.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, shard string, mix int"
rng = random.Random(5)
SYLLABLES = {"aa": "ka lo mi ren tu sha vor ".split(), "bb": "zep qui nox dra fle gom ".split()}


def prose(n, lang="aa"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


LONG = prose(30_000)
TEXTS = [prose(60) for _ in range(30)] + [prose(60, "bb") for _ in range(30)]


@pytest.fixture(autouse=True)
def own_seed(request):
    """Every test draws the same texts, whichever tests run before it."""
    rng.seed(request.node.name)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and very long texts, copies, and columns with clashing names."""
    rows = [(i, text, "aa" if i < 30 else "bb", f"s{i % 3}", "x", 1) for i, text in enumerate(TEXTS)]
    rows += [(100, None, None, None, None, None), (101, "", "aa", "s0", None, None), (102, " \n ", None, "s1", None, None)]
    rows += [(103, LONG, "aa", "s0", None, None), (104, LONG, "aa", None, None, None), (None, TEXTS[0], "aa", "s0", None, None)]
    rows += [(105, TEXTS[1], "aa", "s0", None, None)] * 2 + [(106, "!!! 123", None, "s2", None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_words_match_a_plain_split():
    texts = ["One two,THREE", "", "ÀB c3-x", "“quoted”—dash ¿qué?", "漢字 ab", "a" * 70_000, "end"]
    got = words.split_words(pa.array(texts))
    plain = ["one two three", "", "àb c3 x", "quoted dash qué", "漢 字 ab", "a" * 70_000, "end"]
    for i, expected in enumerate(plain):
        own = slice(got.first[i], got.first[i + 1])
        assert [got.data[a:b].tobytes().decode() for a, b in zip(got.start[own], got.end[own])] == expected.split()
    assert np.array_equal(words.hash_words(["two", "three"]), got.hashes[1:3])


def test_code_lengths_match_a_plain_model(spark):
    """Costs of every byte recomputed from counts in dictionaries."""
    rows = [("aa", t) for t in TEXTS[:10]] + [("bb", t) for t in TEXTS[30:40]]
    order = 3
    counts = language.context_counts(spark.createDataFrame(rows, "lang string, text string"), order).toArrow()
    lang = np.array([["aa", "bb"].index(x) for x in counts["lang"].to_pylist()])
    trees = language.ContextTrees(["aa", "bb"], lang, counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy(), order, 10**6)
    seen = defaultdict(Counter)
    both = Counter()
    for name, text in rows:
        data = text.encode()
        for i in range(len(data)):
            for k in range(min(i, order) + 1):
                seen[name, data[i - k : i]][data[i]] += 1
                both[data[i - k : i]] += 1
    text = TEXTS[50] + " " + TEXTS[20] + " über 9"
    want = []
    for name in ("aa", "bb"):
        bits, data = 0.0, text.encode()
        for i, byte in enumerate(data):
            for k in range(min(i, order), -1, -1):
                context = data[i - k : i]
                found = seen.get((name, context))
                if not found or (k and both[context] < 2):
                    continue
                n, d = sum(found.values()), len(found)
                if byte in found:
                    bits += np.log2((n + d) / found[byte])
                    break
                bits += np.log2((n + d) / d)
            else:
                bits += 8
        want.append(bits)
    assert np.allclose(trees.code_lengths(pa.array([text]))[0], want, rtol=1e-4)


def test_language_of_odd_rows(odd, empty):
    found = {}
    for row in odd.select("doc_id", language.fit_language_identifier(odd).predict(F.col("text")).alias("p")).collect():
        found[row.doc_id] = row.p.lang
        assert 0 <= row.p.score <= 1
    assert all(found[i] == ("aa" if i < 30 else "bb") for i in range(60))
    assert {found[i] for i in (100, 101, 102, 106)} == {"und"}
    untrained = language.fit_language_identifier(empty)
    assert {r.p.lang for r in odd.select(untrained.predict(F.col("text")).alias("p")).collect()} == {"und"}


def test_languages_with_few_long_texts_are_learned(spark):
    rows = [(i, prose(50), "aa") for i in range(50)] + [(100 + i, prose(60_000, "bb"), "bb") for i in range(2)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    identifier = language.fit_language_identifier(texts, bytes_per_language=50_000)
    assert identifier.langs == ["aa", "bb"]
    assert texts.where(identifier.predict(F.col("text"))["lang"] != F.col("lang")).count() == 0


def test_without_language_labels_documents_stay(odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_known_languages(unlabelled)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in odd.where("text rlike '[a-z]'").collect())


def test_texts_in_languages_without_labels_go(spark):
    SYLLABLES["cc"] = "wyk hjo pazz umb yrg cwi tsk".split()
    rows = [(i, prose(rng.randint(5, 300), lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(1000 + i, prose(rng.randint(100, 300), "cc"), None) for i in range(30)]
    rows += [(2000, "Kalo miren", None), (2001, prose(200).upper(), None), (2002, prose(200, "bb"), None), (2003, "123", "aa"), (2004, None, "aa")]
    kept = language.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {*range(300), 2000, 2001, 2002}


def test_quality_and_toxicity_learn_and_take_odd_rows(spark, odd, empty):
    good, bad = [prose(50) for _ in range(60)], [" | ".join(prose(50).split()) for _ in range(60)]
    toxic = [prose(20) + " blarghead " + prose(20) + " blargheaded " + prose(5) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(good + bad + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not 60 <= i < 120), int(i >= 120)) for i in range(180)] + [(7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    learn = F.pmod("doc_id", F.lit(3)) != 0
    scorer = quality.fit_quality_scorer(labelled_sample(documents, labels.where(learn), "quality", 100))
    scored = documents.where(~learn).select("doc_id", scorer.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.3) == (not 60 <= r.doc_id < 120) for r in scored)
    judge = toxicity.fit_toxicity_scorer(labelled_sample(documents, labels.where(learn), "toxic", 100))
    judged = documents.where(~learn).select("doc_id", judge.assess(F.col("text")).alias("s")).collect()
    assert all((r.s.score >= 0.3) == (r.doc_id >= 120) for r in judged)
    assert all("blarghead" in r.s.passages[0].text for r in judged if r.doc_id >= 120)
    for column in (scorer.score(F.col("text")), judge.assess(F.col("text"))["score"]):
        assert all(0 <= r.s <= 1 for r in odd.select(column.alias("s")).collect())
        assert empty.select(column.alias("s")).collect() == []
    nothing = labelled_sample(documents, labels.where("false"), "toxic", 100)
    assert documents.select(toxicity.fit_toxicity_scorer(nothing).assess(F.col("text"))["score"].alias("s")).first().s == 0.5
    assert documents.select(quality.fit_quality_scorer(nothing).score(F.col("text")).alias("s")).first().s == 0.5


def test_maximal_segments_match_their_definition():
    """Against the recursive definition: the best segment, then the same on either side of it."""

    def best(values, at):
        sums = np.concatenate([[0], np.cumsum(values)])
        options = [(sums[j] - sums[i], -(j - i), -i, i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
        score, _, _, i, j = max(options, default=(0, 0, 0, 0, 0))
        if score <= 0:
            return []
        return best(values[:i], at) + [(at + i, at + j - 1, score)] + best(values[j:], at + j)

    for seed in range(200):
        values = np.where(np.random.default_rng(seed).random(25) < 0.3, np.random.default_rng(seed + 999).normal(2, 2, 25), -0.37)
        places = np.flatnonzero(values != -0.37).tolist()
        got = toxicity.maximal_segments(places, values[places].tolist(), -0.37)
        want = best(values, 0)
        assert [x[:2] for x in got] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in got], [x[2] for x in want])


def test_retrieval_matches_scores_of_all_items():
    items = [prose(rng.randint(8, 40)) for _ in range(300)]
    index = decontamination.ItemIndex(list(range(300)), items, [""] * 300, 0.4)
    for seed in range(60):
        passage = " ".join(rng.choice(items).split()[: rng.randint(3, 40)] + prose(40).split())
        terms = np.unique(index.lookup(words.split_words(pa.array([passage])).hashes))
        terms = terms[terms >= 0]
        chosen = np.isin(index.term, terms)
        scores = np.bincount(index.item[chosen], index.weight[chosen], 300)
        want = {i: s for i, s in enumerate(scores) if s >= 0.4 - 1e-9}
        assert dict(index.retrieve(terms.tolist())) == pytest.approx(want)
        assert bool(want) <= bool(len(index.promising(np.zeros(len(terms), np.int64), terms)))


def test_leaks_in_odd_rows(spark, odd, empty):
    items = [(1, TEXTS[3]), (2, " ".join(LONG.split()[5000:5040])), (3, prose(30)), (4, ""), (None, None), (5, TEXTS[3])]
    items = spark.createDataFrame(items, "item_id long, text string")
    for size in (20_000, 2):
        find = decontamination.LeakFinder(items, items_per_index=size).find(F.col("text"))
        got = {(r.doc_id, r.item_id) for r in odd.select("doc_id", F.inline(find)).collect()}
        assert got == {(3, 1), (3, 5), (103, 2), (104, 2)}
        assert empty.select(find).collect() == []
    nothing = decontamination.LeakFinder(items.where("false")).find(F.col("text"))
    assert odd.select(F.inline(nothing)).collect() == []


def test_leaks_of_items_that_are_not_whole(spark):
    """Without an answer an item is found by most of its words, wherever some are missing; a given answer must recur."""
    item = prose(40).split()
    copies = [item[:36], item[4:], item[:38], item[:39] + ["other"], item[:20] + ["other"] + item[21:], item[:12]]
    documents = spark.createDataFrame([(i, " ".join([prose(50), *x, prose(50)])) for i, x in enumerate(copies)], "doc_id long, text string")
    whole = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    parted = spark.createDataFrame([(1, " ".join(item[:36]), " ".join(item[36:]))], "item_id long, text string, answer string")
    for items, want in ((whole, {0, 1, 2, 3, 4}), (parted, {1, 4})):
        find = decontamination.LeakFinder(items).find(F.col("text"))
        assert {r.doc_id for r in documents.select("doc_id", F.inline(find)).collect()} == want


def _similarity(a, b):
    shingles = []
    for text in (a, b):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        shingles.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())
    union = sum((shingles[0] | shingles[1]).values())
    return sum((shingles[0] & shingles[1]).values()) / union if union else 1.0


def test_signatures_estimate_weighted_similarity():
    base = prose(400).split()
    other = base[:300] + prose(100).split() + base[:50] * 2
    a, b = " ".join(base), " ".join(other)
    signatures = near_duplicates.dart_signatures(pa.array([a, b, "two words", "", "two words"]), 4000)
    assert abs((signatures[0] == signatures[1]).mean() - _similarity(a, b)) < 0.03
    assert (signatures[2] == signatures[4]).all() and signatures[2].all() and not signatures[3].any()


def test_near_duplicate_groups_match_all_pairs(spark, odd, empty):
    texts = dict(enumerate(TEXTS[:8]))
    for i in range(40):  # edits of the same few texts, some alike only through others
        w = texts[i % 8].split()
        w[rng.randrange(len(w))] = "edit"
        texts[100 + i] = " ".join(w)
    texts |= {300: None, 301: "", 302: "Two words", 303: "two, words!", 304: TEXTS[0].upper()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and _similarity(texts[i], texts[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {i: r.group_id for i, r in got.items()} == group
    assert all(r.group_size == list(group.values()).count(r.group_id) for r in got.values())
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {*range(60), 100, 103, 106, None}
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_texts_alike_only_away_from_the_centres(spark):
    """Chains of edits: each text is similar to its neighbours only, most of which are no centre of a band."""
    texts = {}
    for chain in range(6):
        w = prose(300).split()
        for i in range(40):
            texts[chain * 100 + i] = " ".join(w)
            for at in rng.sample(range(300), 5):
                w[at] = f"edit{i}"
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i + 1, i // 100 * 100 + 40):
            if group[i] != group[j] and _similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents).collect()} == group


def test_few_pairs_of_a_large_group_are_verified(spark, monkeypatch):
    """Copies edited so much that no two are similar enough still share bands, but their sketches tell them apart."""
    original = prose(400).split()
    texts = {}
    for i in range(150):
        w = list(original)
        for at in rng.sample(range(400), 18):
            w[at] = f"edit{i}"
        texts[i] = " ".join(w)
    verified, real = [], near_duplicates._alike
    monkeypatch.setattr(near_duplicates, "_alike", lambda pairs, *rest: verified.append(pairs.count()) or real(pairs, *rest))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert all(r.group_id == r.doc_id for r in groups)
    assert verified[1] < len(texts)


def test_texts_just_unlike_a_large_group_make_no_pair_with_each_of_it(spark, monkeypatch):
    """Copies with one edit form a group; those with seven edits are a little too far from all of it."""
    original = prose(300).split()
    texts = {}
    for i in range(100):
        w = list(original)
        for at in rng.sample(range(10, 290, 10), 1 if i < 60 else 7):
            w[at] = f"edit{i}"
        texts[i] = " ".join(w)
    verified, real = [], near_duplicates._alike
    monkeypatch.setattr(near_duplicates, "_alike", lambda pairs, *rest: verified.append(pairs.count()) or real(pairs, *rest))
    near, real_near = [], near_duplicates._texts_near_groups
    monkeypatch.setattr(near_duplicates, "_texts_near_groups", lambda *args: near.append(real_near(*args)) or near[0])
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: 0 if i < 60 else i for i in texts}
    assert near[0].where("size > 1").count() == 40
    assert verified[1] < 40 * 40


def test_similar_texts_of_two_blocks():
    first, second = ([" ".join(TEXTS[i].split()[at:]) for i in range(4) for at in range(start, 12, 3)] + [None, "one"] for start in (0, 1))
    table = lambda texts, start: pa.table({"node": pa.array(range(start, start + len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})
    got = near_duplicates.similar_texts(table(first, 100), table(second, 0), 0.8).to_pydict()
    alike = {(j, 100 + i) for i, a in enumerate(first) for j, b in enumerate(second) if a and b and _similarity(a, b) >= 0.8}
    assert alike and set(zip(got["src"], got["dst"])) == alike and len(got["src"]) == len(alike)


def test_similarity_of_many_pairs_at_once(spark):
    pairs = [(TEXTS[0], " ".join(TEXTS[0].split()[: 10 + i])) for i in range(40)] + [(None, ""), ("", "one"), (LONG, LONG + " more")]
    rows = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    got = [r[0] for r in rows.select(near_duplicates.weighted_jaccard(F.col("a"), F.col("b"))).collect()]
    assert got == pytest.approx([_similarity(a, b) for a, b in pairs])


def test_patience_alignment_and_licences(spark, odd, empty):
    assert licenses.align([1, 2, 3, 9, 4, 2], [1, 3, 2, 4, 2]) == sorted(licenses.align([1, 2, 3, 9, 4, 2], [1, 3, 2, 4, 2]))
    mit = licenses.TEMPLATES[0][1]
    reworded = mit.replace("free of charge", "at no charge").replace(" ", "\n")
    notice = "Licensed under CC BY-NC 4.0."
    rows = [(1, f"{TEXTS[0]} {reworded} {TEXTS[1]} {notice} {notice}"), (2, mit[: len(mit) // 3]), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = documents.select("doc_id", F.inline(licenses.find_licenses(spark, F.col("text")))).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (1, "CC-BY-NC-4.0"), (1, "CC-BY-NC-4.0")]
    assert 0.9 < found[0].coverage < 1 and found[1].coverage == 1
    assert found[0].text.split()[:2] == ["permission", "is"] and found[0].text.endswith("software")
    find = licenses.find_licenses(spark, F.col("text"))
    assert odd.select(F.inline(find)).collect() == [] and empty.select(find).collect() == []


def test_licence_variants_are_told_apart():
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(text for name, text in licenses.TEMPLATES if name == "BSD-2-Clause")
    third = "3. Neither the name of the Example Project nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    want = [
        (gnu.format("", "2"), "GPL-2.0-or-later"), (gnu.format("", "3"), "GPL-3.0-or-later"), (gnu.format("Lesser ", "2.1"), "LGPL-2.1-or-later"),
        (gnu.format("Lesser ", "3"), "LGPL-3.0-or-later"), (gnu.format("Affero ", "3"), "AGPL-3.0-or-later"), (gnu.format("", "7"), None),
        (bsd, "BSD-2-Clause"), (f"{bsd} {third}", "BSD-3-Clause"), ("Licensed under the Apache License, Version 1.0.", None),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"), ("Released under the MIT License.", "MIT"),
        ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", "BSL-1.0"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Released under the Example License.", None), ("SPDX-License-Identifier: EPL-2.0", "EPL-2.0"),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
    ]
    found = licenses.LicenseTemplates(licenses.TEMPLATES, 0.8).find(pa.array([f"{TEXTS[0]} {text} {TEXTS[1]}" for text, _ in want]))
    assert [[x["license"] for x in own] for own in found] == [[name] if name else [] for _, name in want]


def test_exact_duplicates(odd, empty):
    rows = odd.select("doc_id", "text").collect()
    got = exact_duplicates.exact_duplicate_groups(odd).collect()
    members = defaultdict(list)
    for r in rows:
        members[r.text or ""].append(r.doc_id)
    want = []
    for r in rows:
        ids = members[r.text or ""]
        keep = max(i for i in ids if i is not None)
        want.append((r.doc_id, keep, len(ids), r.doc_id == keep, hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert Counter(tuple(r) for r in got) == Counter(want)
    assert exact_duplicates.exact_duplicate_groups(empty).collect() == []
    joined = odd.select("text", F.array_join(exact_duplicates.chunks(F.col("text")), "").alias("again")).where("text is not null")
    assert joined.where("text <> again").count() == 0


def test_shards(spark, odd, empty, scratch_dir):
    got = slots.shard_positions(odd, 4).collect()
    assert len(got) == odd.count()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r.position)
    assert all(sorted(x) == list(range(len(x))) for x in by_shard.values())
    assert slots.shard_positions(empty, 4).collect() == []
    sharded = slots.with_shard(odd, 4)
    assert Counter(sharded.columns) == Counter(odd.columns) and sharded.count() == odd.count()

    for seed in range(200):
        own = random.Random(seed)
        loads = [(i, own.randint(50, 150), 1) for i in range(1000)]
        before = slots.build_slot_map(loads, 8)
        after = slots.rebalance(before, loads, 9)
        totals = Counter()
        for slot, size, _ in loads:
            totals[after[slot]] += size
        assert max(totals.values()) < 1.03 * min(totals.values())
        assert all(after[i] in (before[i], 8) for i in after)  # the new shard takes slots, the others get none
    folder = f"{scratch_dir}/maps"
    for version, assigned in enumerate((before, after)):
        slots.write_slot_map(slots.slot_table(spark, assigned, loads), folder, version)
    assert {r.slot: r.shard for r in slots.read_slot_map(spark, folder, 0).collect()} == before


def test_mixing_meets_its_weights(spark, odd, empty):
    plan = mixing.plan_mix({"a": 8000, "b": 1000, "c": 1000, None: 500, "none": 0}, most_passes=2.0)
    assert max(s.passes for s in plan.values()) == pytest.approx(2.0) and min(s.passes for s in plan.values()) == pytest.approx(1.0)
    assert sum(s.weight for s in plan.values()) == pytest.approx(1)
    even = mixing.plan_mix({"a": 8000, "b": 1000}, least_entropy=0.9, budget=2000)
    shares = [s.weight for s in even.values()]
    assert -sum(w * np.log2(w) for w in shares) == pytest.approx(0.9, abs=1e-6)
    rows = [(i, "word " * 10, "big" if i % 8 else None) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_passes=2.5)
    read = {r.source: r for r in mixed.groupBy("source").agg(F.sum("mix.words").alias("n"), F.max("mix.weight").alias("w")).collect()}
    total = sum(r.n for r in read.values())
    assert all(abs(r.n - r.w * total) <= 20 for r in read.values())
    assert mixed.select("doc_id").distinct().count() == 4000
    assert mixed.groupBy("doc_id", "mix.pass").count().where("count > 1").count() == 0
    assert Counter(mixing.mix_sources(odd).columns) == Counter(odd.columns)
    assert {r.doc_id for r in mixing.mix_sources(odd).collect()} == {r.doc_id for r in odd.collect()}
    assert mixing.mix_sources(empty).collect() == []


def test_secret_candidates_after_equals_signs(spark):
    # Made-up credentials.
    key, padded = "q7Zr/T2mXv9+LkB4nWc8YsHd", "Zm9vYmFyYmF6cXV4MTIzNA=="
    texts = [f"AWS_SECRET_ACCESS_KEY={key}", f"https://host.example/v1?api_key={key}&page=2", f'key="{key}"', f"key='{key}' x", f"token={padded}\n", f'token="{padded}"', f"a = {key}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.candidate): r.before for r in secret_scan.secret_candidates(documents).collect()}
    assert {i for i, candidate in found if candidate in (key, padded)} == set(range(len(texts)))
    assert found[0, key] == "AWS_SECRET_ACCESS_KEY=" and (0, "AWS_SECRET_ACCESS_KEY") in found


def test_every_place_of_a_secret_and_short_passwords(spark):
    # Made-up credentials.
    key = "q7ZrT2mXv9LkB4nWc8YsHd"
    texts = {
        0: f"see {key} here, then token={key}",
        1: "password=hunter2!x and pwd: 'abc$4567' and color=darkblue and password is short1234",
        2: " ".join(f"k{i} = {key}{i:08d}" for i in range(200_000)),
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = secret_scan.secret_candidates(documents).cache()
    assert {r.before for r in found.where("doc_id = 0").collect()} == {"see ", f"{key} here, then token="}
    assert {r.candidate for r in found.where("doc_id = 1").collect()} == {"hunter2!x", "abc$4567"}
    assert found.where("doc_id = 2").count() == 200_000  # seven megabytes


def test_secret_filter(spark, odd, empty):
    # Made-up credentials: random hex strings. Long words and numbers are the false positives.
    rows = []
    for i in range(200):
        key = f"{rng.getrandbits(160):040x}"
        rows.append((i, f'{prose(9)} token = "{key}" {prose(5)} {"kalomirentusha" * 2} {rng.randrange(10**17, 10**18)}'))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.candidate_features(secret_scan.secret_candidates(documents), secret_scan.common_words(documents))
    reviewed = found.where("doc_id < 100").withColumn("is_secret", F.col("before").contains("token").cast("int") * (F.col("length") == 40).cast("int"))
    model = secret_scan.fit_secret_filter(reviewed)
    judged = secret_scan.judge_candidates(found.where("doc_id >= 100"), model).collect()
    assert len(judged) == 300 and all(r.is_secret == (r.length == 40) for r in judged)
    for documents in (odd, empty):
        candidates = secret_scan.candidate_features(secret_scan.secret_candidates(documents), secret_scan.common_words(documents))
        assert secret_scan.judge_candidates(candidates, model).where("is_secret").count() == 0
