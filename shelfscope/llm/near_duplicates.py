"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a weighted set: its runs of five words, each weighing as often as it
occurs. Every unit of weight is a region at which hashed darts arrive in random
order, the same darts in every text that has the region. Only darts early enough
to matter are thrown: about k log k for a text, however long it is. Each dart
belongs to one of k coordinates, and the earliest dart of each coordinate is the
signature; two signatures agree in a coordinate with the probability of the
texts' weighted Jaccard similarity.

Bands of coordinates bring similar texts together. Within a band, texts are first
compared with two centres and not with each other, so a group of any size gives a
number of pairs in proportion to its members. Every pair is then verified on the
whole texts, and verified pairs are joined to groups. What is left are texts that
share a band but no group. The sketch of such a text, a few bits of every coordinate,
is compared with what the sketches of a whole group have in common. If it may be
similar enough to a text of the group, it is verified with all of them at once.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.words import blocks, mix, split_words
from shelfscope.operators.graph import connected_components
from shelfscope.sources.shared import shared_folder

SHINGLE_WORDS = 5
LOW = np.uint64((1 << 52) - 1)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Groups of one band that a task compares with texts at a time.
PART_GROUPS = 4096
#: Bytes of a group's texts, and of the texts compared with them, that a task holds at a time.
BLOCK_BYTES = 4 << 20
#: A signature has so many times the coordinates of the bands: sketches are the more exact the longer they are.
SKETCH_TIMES = 2
#: Bits of each coordinate in a sketch: other coordinates look alike once in 2 ** SKETCH_BITS times.
SKETCH_BITS = 4


def weighted_shingles(texts: pa.Array) -> np.ndarray:
    """Shingles of a slice of at most 4,096 texts, sorted: the text's index in the top 12 bits, a hash below.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = split_words(texts)
    n = len(words.hashes)
    sizes = np.diff(words.first)
    hashes = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    left = words.first[1:].repeat(sizes) - np.arange(n)  # words from here to the text's end
    combined = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        combined = np.where(left > i, mix(combined * GOLDEN + hashes[i : i + n] + np.uint64(i + 1)), combined)
    text = words.text_of_word()
    whole = (left >= SHINGLE_WORDS) | ((sizes < SHINGLE_WORDS)[text] & (np.arange(n) == words.first[text]))
    out = (text[whole].astype(np.uint64) << np.uint64(52)) | (combined[whole] & LOW)
    out.sort()
    return out


def _regions(shingles: np.ndarray) -> np.ndarray:
    """A hash for every unit of weight: the shingle and which of its occurrences this is."""
    place = np.arange(len(shingles))
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    occurrence = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix((shingles & LOW) * GOLDEN + occurrence.astype(np.uint64))


def dart_signatures(texts: pa.Array, k: int) -> np.ndarray:
    """Signature of each text of a slice: k dart identifiers, all zero for texts without words."""
    shingles = weighted_shingles(texts)
    signatures = np.zeros((len(texts), k), np.uint64)
    if not len(shingles):
        return signatures
    regions, owner = _regions(shingles), (shingles >> np.uint64(52)).astype(np.int64)
    # So many darts are thrown at a text that seldom a coordinate has none.
    weight = np.bincount(owner, minlength=len(texts))
    limit = k * (np.log(k) + 3) / np.maximum(weight, 1)
    while len(regions):
        darts, coordinates, arrivals = [], [], []
        at, time, nth = np.arange(len(regions)), np.zeros(len(regions)), 0
        while len(at):
            nth += 1
            dart = mix(regions[at] + np.uint64(nth * int(GOLDEN) % (1 << 64)))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            early = time < limit[owner[at]]
            at, time, dart = at[early], time[early], dart[early]
            darts.append(dart)
            arrivals.append(time)
            coordinates.append(owner[at] * k + (mix(dart) % np.uint64(k)).astype(np.int64))
        dart, coordinate = np.concatenate(darts), np.concatenate(coordinates)
        latest_first = np.argsort(-np.concatenate(arrivals), kind="stable")
        flat = signatures.reshape(-1)
        flat[coordinate[latest_first]] = dart[latest_first]
        # The few texts with an empty coordinate get twice the time.
        short = (signatures == 0).any(1) & (weight > 0)
        again = short[owner]
        regions, owner = regions[again], owner[again]
        limit = limit * 2
    return signatures


def sketches(signatures: np.ndarray) -> np.ndarray:
    """The last bits of every coordinate, 64 coordinates to a number: first the last bit of all, then the one before."""
    words = sketch_words(signatures.shape[1])
    out = np.zeros((len(signatures), SKETCH_BITS * words), np.uint64)
    for i, coordinate in enumerate(signatures.T):
        for bit in range(SKETCH_BITS):
            out[:, bit * words + i // 64] |= (coordinate >> np.uint64(bit) & np.uint64(1)) << np.uint64(i % 64)
    return out


def sketch_words(coordinates: int) -> int:
    """Numbers that hold one bit of every coordinate."""
    return -(-coordinates // 64)


def differing_coordinates(sketch: list[Column], every: list[Column], some: list[Column]) -> Column:
    """In how many coordinates at least a sketch differs from each of a group.

    ``every``: bits set in all sketches of the group; ``some``: bits set in any.
    """
    words = len(sketch) // SKETCH_BITS
    differ = [a.bitwiseAND(F.bitwise_not(b)).bitwiseOR(F.bitwise_not(a).bitwiseAND(c)) for a, b, c in zip(sketch, some, every)]
    return reduce(Column.__add__, (F.bit_count(reduce(Column.bitwiseOR, differ[word::words])) for word in range(words)))


def band_keys(text: Column, bands: int, rows: int) -> Column:
    """Keys under which similar texts meet, then the text's sketch, and last a key of all bands.

    There is one key for each band of ``rows`` coordinates, an even number, and one
    for each two neighbouring bands, an odd one. A text without words has only the
    last key.
    """

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        out = []
        for part in blocks(texts):
            signature = dart_signatures(part, SKETCH_TIMES * bands * rows)
            known = (signature != 0).any(1)
            band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN, (len(part), bands)).copy()
            for row in range(rows):
                band = mix(band * GOLDEN + signature[:, row : bands * rows : rows])
            pairs = mix(band * GOLDEN + np.roll(band, -1, axis=1)) | np.uint64(1)
            band &= ~np.uint64(1)
            whole = np.zeros(len(part), np.uint64)
            for column in band.T:
                whole = mix(whole * GOLDEN + column)
            whole[~known] = 0
            values = np.column_stack([band, pairs, sketches(signature), whole])
            sizes = np.where(known, values.shape[1], 1)
            values[~known, 0] = 0
            chosen = values[np.arange(values.shape[1])[None, :] < sizes[:, None]]
            limits = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(limits), pa.array(chosen.view(np.int64))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return keys(text)


def weighted_jaccard(first: Column, second: Column) -> Column:
    """Exact weighted Jaccard similarity of the five-word runs of two texts; 1 for two texts without words."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        out, at = [], 0
        for left in blocks(a, most=1024):
            for right in blocks(b.slice(at, len(left))):
                n, start = len(right), sum(map(len, out)) - at
                x, y = (np.unique(weighted_shingles(part), return_counts=True) for part in (left.slice(start, n), right))
                _, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
                weight = lambda shingles, counts: np.bincount((shingles >> np.uint64(52)).astype(np.int64), counts, n)
                common = weight(x[0][i], np.minimum(x[1][i], y[1][j]))
                union = weight(*x) + weight(*y) - common
                out.append(np.where(union > 0, common / np.maximum(union, 1), 1.0))
            at += len(left)
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return similarity(first, second)


def _shared_keys(met: DataFrame) -> DataFrame:
    """Rows of ``met`` (node, key) whose key has more than one text."""
    sizes = met.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    # Joined by one column more than grouped by, the keys are dealt out anew, and Spark can split a large one among tasks.
    side = (F.col("key") % 2).alias("side")
    return met.select("*", side).join(sizes.select("*", side), ["key", "side"])


def _pairs_with_centres(shared: DataFrame) -> DataFrame:
    """Pairs (src, dst) of texts that share a key, in proportion to the rows of ``shared``.

    The first centre of a key is its text that meets most others over all keys:
    among edited copies that is their original, which is closer to each copy than
    the copies are to one another. The second is the first text in one of four
    random orders.
    """
    met_by = shared.groupBy("node").agg(F.sum("size").alias("met_by"))
    turn = F.xxhash64("node", F.pmod(F.shiftright("key", 1), F.lit(4)))
    centres = (
        shared.join(met_by, "node")
        .groupBy("key")
        .agg(F.max(F.struct("met_by", "node"))["node"].alias("first"), F.max(F.struct(turn, "node"))["node"].alias("second"))
        .select("key", F.explode(F.array_distinct(F.array("first", "second"))).alias("centre"), (F.col("key") % 2).alias("side"))
    )
    return (
        shared.join(centres, ["key", "side"])
        .where("node <> centre")
        .select(F.least("node", "centre").alias("src"), F.greatest("node", "centre").alias("dst"))
        .distinct()
    )


def _texts_near_groups(shared: DataFrame, member: DataFrame, least_similarity: float, coordinates: int) -> DataFrame:
    """Texts and groups of others that share a band and may be similar enough: other, component and size of the group.

    ``member``: node, component, size of the component and the columns of the sketch.
    A text is left out if its sketch differs from all in the group by four standard
    deviations more than those of texts just similar enough. Of two groups, the texts
    of the smaller one are compared with the larger one, so there is no row for each
    pair of texts. A band with many groups is dealt out in parts.
    """
    bits = [x for x in member.columns if x.startswith("bits")]
    share = (1 - least_similarity) * (1 - 0.5**SKETCH_BITS)
    most = math.floor(coordinates * share + 4 * math.sqrt(coordinates * share * (1 - share)))
    held = shared.where("key % 2 = 0").select("node", "key").join(member.select("node", "component"), "node")
    mixed = (
        held.select("key", "component")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("groups"))
        .where("groups > 1")
        .select("key", F.ceil(F.col("groups") / PART_GROUPS).cast("int").alias("parts"))
    )
    held = held.select("node", "key").join(mixed, "key").join(member.select("node", "component", "size", *bits), "node").checkpoint()
    common = [f(x).alias(f"{name}_{x}") for name, f in (("every", F.bit_and), ("some", F.bit_or)) for x in bits]
    groups = held.groupBy("key", "parts", "component", "size").agg(*common).withColumn("part", F.pmod(F.hash("component"), F.col("parts")))
    others = held.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("node").alias("other"), F.col("component").alias("other_component"), F.col("size").alias("other_size"), *bits,
    )
    differing = differing_coordinates(*([F.col(f"{name}{x}") for x in bits] for name in ("", "every_", "some_")))
    return (
        groups.join(others, ["key", "part"])
        .where((F.struct("size", "component") > F.struct("other_size", "other_component")) & (differing <= most))
        .select("other", "component", "size")
        .distinct()
        .checkpoint()
    )


def similar_texts(first: pa.Table, second: pa.Table, least_similarity: float) -> pa.Table:
    """Pairs (src, dst) of a text of ``first`` and one of ``second`` (node, text) with that weighted Jaccard similarity at least."""

    def weights(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Every unit of weight, and the row of its text."""
        regions, owners, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for part in blocks(texts["text"].combine_chunks()):
            shingles = weighted_shingles(part)
            regions.append(_regions(shingles))
            owners.append((shingles >> np.uint64(52)).astype(np.int64) + at)
            at += len(part)
        return np.concatenate(regions), np.concatenate(owners)

    (held, owner), (sought, seeker) = weights(first), weights(second)
    order = np.argsort(held, kind="stable")
    held, owner = held[order], owner[order]
    size, limits = np.bincount(owner, minlength=len(first)), np.searchsorted(seeker, np.arange(len(second) + 1))
    begin, end = np.searchsorted(held, sought, "left"), np.searchsorted(held, sought, "right")
    rows, matches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, (low, high) in enumerate(zip(limits[:-1], limits[1:])):
        n = end[low:high] - begin[low:high]
        places = np.arange(n.sum()) + (begin[low:high] - np.cumsum(n) + n).repeat(n)
        common = np.bincount(owner[places], minlength=len(first))
        alike = np.flatnonzero((common > 0) & (common / np.maximum(size + (high - low) - common, 1) >= least_similarity))
        rows.append(alike)
        matches.append(np.full(len(alike), i))
    a, b = first["node"].to_numpy()[np.concatenate(rows)], second["node"].to_numpy()[np.concatenate(matches)]
    return pa.table({"src": np.minimum(a, b), "dst": np.maximum(a, b)})


def _alike_in_groups(near: DataFrame, documents: DataFrame, member: DataFrame, least_similarity: float) -> DataFrame:
    """Pairs (src, dst) of the texts ``other`` with texts of their ``component`` in ``near`` that are similar enough.

    ``member``: node, component, first_id and bytes of the text. Both sides are dealt
    out in blocks, so a task holds a few megabytes however large a group is.
    """
    near = near.select("component", F.col("other").alias("node"))
    others = near.join(member.select("node", "first_id", "bytes"), "node")
    members = member.select("node", "component", "first_id", "bytes").join(near.select("component").distinct(), "component")
    blocks_of = lambda rows, name: rows.groupBy("component").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias(name))
    dealt = blocks_of(members, "blocks").join(blocks_of(others, "other_blocks"), "component")

    def in_blocks(rows: DataFrame, own: str, opposite: str) -> DataFrame:
        """Each row in one of its own blocks, once for every block of the other side."""
        texts = documents.select(F.col("doc_id").alias("first_id"), "text").join(rows.join(dealt, "component"), "first_id")
        every = F.explode(F.sequence(F.lit(0), F.col(opposite) - 1)).alias(opposite[:-1])
        block = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own[:-1])
        return texts.select(*(F.col(x).alias(x) for x in ("component", "node", "text")), block, every)

    keys = ["component", "block", "other_block"]
    compared = in_blocks(members, "blocks", "other_blocks").groupBy(*keys).cogroup(in_blocks(others, "other_blocks", "blocks").groupBy(*keys))
    pairs = compared.applyInArrow(lambda a, b: similar_texts(a, b, least_similarity), "src long, dst long")
    return pairs.distinct().checkpoint()


def _alike(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, least_similarity: float) -> DataFrame:
    """The ``pairs`` (src, dst) whose whole texts are similar enough."""
    pairs = pairs.checkpoint()
    involved = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct().join(nodes, "node").select("node", "first_id")
    texts = documents.select(F.col("doc_id").alias("first_id"), "text").join(involved, "first_id")
    return (
        pairs.join(texts.select(F.col("node").alias("src"), F.col("text").alias("src_text")), "src")
        .join(texts.select(F.col("node").alias("dst"), F.col("text").alias("dst_text")), "dst")
        .where(weighted_jaccard(F.col("src_text"), F.col("dst_text")) >= least_similarity)
        .select("src", "dst")
        .distinct()
        .checkpoint()
    )


def near_duplicate_groups(documents: DataFrame, least_similarity: float = 0.8, bands: int = 25, rows: int = 5) -> DataFrame:
    """Group of every document: texts joined by pairs at least ``least_similarity`` alike.

    Reads doc_id and text. Returns one row for each row of ``documents``: doc_id,
    group_id (the smallest doc_id of the group), group_size and links, the number
    of verified pairs that the document's text has with different texts; pairs within
    a group are verified only as far as it takes to find the group. With 25 bands of
    5, a pair of exactly 0.8 is missed by all bands once in 20,000 times.

    Texts with the same words in the same order are one text here. All texts
    without words (null and empty ones too) form one group. A row without doc_id
    joins the group of its text; a text that only such rows have is not compared
    with others.
    """
    shared_folder(documents.sparkSession)
    keys = band_keys(F.col("text"), bands, rows)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    sketched = documents.select("doc_id", size, keys.alias("keys")).select("doc_id", "bytes", F.element_at("keys", -1).alias("node"), "keys").checkpoint()
    coordinates = SKETCH_TIMES * bands * rows
    bits = [F.max(F.get("keys", F.lit(2 * bands + i))).alias(f"bits{i}") for i in range(SKETCH_BITS * sketch_words(coordinates))]
    nodes = sketched.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("bytes").alias("bytes"), *bits)

    met = sketched.where(F.size("keys") > 1).select("node", F.explode(F.slice("keys", 1, 2 * bands)).alias("key")).distinct()
    shared = _shared_keys(met).checkpoint()
    pairs = _alike(_pairs_with_centres(shared), documents, nodes, least_similarity)
    components = connected_components(pairs).select(F.col("vertex").alias("node"), "component")
    member = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()

    sized = member.join(member.groupBy("component").agg(F.count("*").alias("size")), "component").drop("first_id", "copies", "bytes")
    near = _texts_near_groups(shared, sized, least_similarity, coordinates)
    single = near.where("size = 1").select(F.least("other", "component").alias("src"), F.greatest("other", "component").alias("dst"))
    bridges = _alike(single, documents, nodes, least_similarity).union(_alike_in_groups(near.where("size > 1"), documents, member, least_similarity))
    component_of = lambda end: member.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    joined = bridges.join(component_of("src"), "src").join(component_of("dst"), "dst")
    merged = connected_components(joined.select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")))
    merged = merged.select(F.col("vertex").alias("component"), F.col("component").alias("merged"))

    links = pairs.union(bridges).select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    classed = member.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")).join(links, "node", "left")
    groups = classed.groupBy("component").agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size"))
    of_node = classed.join(groups, "component").select("node", "group_id", "group_size", F.coalesce("links", F.lit(0)).alias("links"))
    return sketched.select("doc_id", "node").join(of_node, "node").select("doc_id", "group_id", "group_size", "links")


def drop_near_duplicates(documents: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the smallest doc_id.

    Rows without doc_id stay, since no other row can stand for them.
    """
    groups = near_duplicate_groups(documents, least_similarity)
    dropped = groups.where("doc_id <> group_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
