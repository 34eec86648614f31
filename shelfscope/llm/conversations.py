"""Conversations repaired to the form that chat training needs, at the least cost.

A repaired conversation may begin with a system turn, and then user and assistant
take turns, the assistant last. Turns can be kept, given the role that fits,
deleted, or inserted without text. Blank and repeated turns must go, and a turn that
breaks off is worth less.

Which edits are cheapest depends on each turn's role and fault only, so every turn
becomes one symbol. What a symbol costs from each state of the form to each other is
a min-plus matrix. Runs of equal symbols are crossed with its binary powers, which
are computed once for all conversations. The edits are then read off from the start,
again run by run.

Conversations of any length are handled in pieces of a few hundred turns; only their
symbols, one character a turn, ever come together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.shared import shared_folder

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, BROKEN_OFF, BLANK, REPEATED = range(4)
#: Each piece has the turns whose places agree but for the last nine bits.
PIECE_BITS = 9

# States of a repaired conversation: nothing yet, or the role of its last turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: State after the one turn of user or assistant that may follow.
ALTERNATED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: Cost of the turns still missing at the end.
ENDINGS = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40

Vector = tuple[int, int, int, int]


def symbol_of(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * role + fault)


#: Blank and repeated turns are the same to the search.
MERGED = {ord(symbol_of(role, REPEATED)): symbol_of(role, BLANK) for role in range(4)}


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in this state, in the order of their letters: letter, cost and next state."""
    role, fault = divmod(ord(symbol) - ord("A"), 4)
    edits = [("D", DELETE, state)]
    if fault in (FINE, BROKEN_OFF):
        extra = TRUNCATED if fault == BROKEN_OFF else 0
        if role == SYSTEM and state == START:
            edits.append(("K", extra, AFTER_SYSTEM))
        elif role in (USER, ASSISTANT) and ALTERNATED[state] == (AFTER_USER if role == USER else AFTER_ASSISTANT):
            edits.append(("K", extra, ALTERNATED[state]))
        edits.append(("R", REROLE + extra, ALTERNATED[state]))
    return edits


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Vector, ...]:
    """Least cost from each state to each other over 2**k turns with this symbol, insertions before them included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in range(4)) for j in range(4)) for i in range(4))
    costs = [[NEVER] * 4 for _ in range(4)]
    for begin in range(4):
        state = begin
        for inserted in range(4):
            for _, cost, to in _edits(symbol, state):
                costs[begin][to] = min(costs[begin][to], inserted * INSERT + cost)
            state = ALTERNATED[state]
    return tuple(map(tuple, costs))


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, n: int, after: Vector) -> tuple[Vector, int]:
    """Least costs to the end from before a run, given those from after it: relative to their least, and this least."""
    k = 0
    while n >> k:
        if n >> k & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after)) for row in _power(symbol, k))
        k += 1
    least = min(after)
    return tuple(cost - least for cost in after), least


@lru_cache(maxsize=1 << 14)
def _unrolled(symbol: str, n: int, state: int, after: Vector) -> tuple[str, int]:
    """Letters of the cheapest edits of a run, the first in alphabetical order among equals, and the state they lead to."""
    if n > 1:
        first, state = _unrolled(symbol, n // 2, state, _before(symbol, n - n // 2, after)[0])
        second, state = _unrolled(symbol, n - n // 2, state, after)
        return first + second, state
    costs, least = _before(symbol, 1, after)
    letters = ""
    while True:
        left = costs[state] + least
        (delete, cost, to), *others = _edits(symbol, state)
        if cost + after[to] == left:
            return letters + delete, to
        if INSERT + costs[ALTERNATED[state]] + least == left:
            letters, state = letters + "I", ALTERNATED[state]
            continue
        return next((letters + letter, to) for letter, cost, to in others if cost + after[to] == left)


def cheapest_edits(symbols: str) -> tuple[str, int]:
    """Letters of all edits in order (D, I, K and R for delete, insert, keep and rerole), and their cost."""
    runs = [(run[1], run.end() - run.start()) for run in re.finditer(r"(.)\1*", symbols.translate(MERGED))]
    after, total, rest = [], 0, ENDINGS
    for symbol, n in reversed(runs):
        after.append(rest)
        rest, least = _before(symbol, n, rest)
        total += least
    total += rest[START]
    letters, state = [], START
    for symbol, n in runs:
        done, state = _unrolled(symbol, n, state, after.pop())
        letters.append(done)
    letters.append("I" * (ENDINGS[state] // INSERT))
    return "".join(letters), total


def _outcome(audit: str, roles: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The repaired turns as numbers, and how many there are in each piece.

    3 * i is turn i of the piece as it is, one more makes it the user's and two more
    the assistant's. -1 and -2 are inserted turns of user and assistant.
    """
    letters = np.frombuffer(audit.encode(), np.uint8)
    inserted = letters == ord("I")
    turn = np.minimum(np.cumsum(~inserted) - ~inserted, len(roles) - 1)
    stays = letters != ord("D")
    letters, inserted, turn = letters[stays], inserted[stays], turn[stays]
    system = len(turn) and letters[0] == ord("K") and roles[turn[0]] == SYSTEM
    speaker = (np.arange(len(turn)) + bool(system)) % 2
    begin = np.cumsum(sizes) - sizes
    piece = np.searchsorted(begin, turn, side="right") - 1
    kept = 3 * (turn - begin[piece]) + np.where(letters == ord("R"), 1 + speaker, 0)
    return np.where(inserted, -1 - speaker, kept), np.bincount(piece, minlength=len(sizes))


def repair_plan(pieces: Column) -> Column:
    """Faults, cheapest edits and repaired turns (see ``_outcome``) of conversations given as pieces of symbols."""
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    @F.arrow_udf("audit string, " + ", ".join(f"{x} long" for x in counts) + ", outcome array<array<int>>")
    def plan(column: pa.Array) -> pa.Array:
        audits, numbers, outcomes, lengths = [], [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for parts in column.to_pylist():
            symbols = "".join(parts)
            audit, cost = cheapest_edits(symbols)
            roles, faults = np.divmod(np.frombuffer(symbols.encode(), np.uint8) - ord("A"), 4)
            pairs = roles[:-1] * 4 + roles[1:]
            legal = np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
            audits.append(audit)
            numbers.append([*((faults == x).sum() for x in (BLANK, REPEATED, BROKEN_OFF)), (~legal).sum(), cost])
            outcome, length = _outcome(audit, roles, [len(x) for x in parts])
            outcomes.append(outcome)
            lengths.append(length)
        limits = pa.array(np.cumsum(np.concatenate(lengths)), pa.int32())
        inner = pa.ListArray.from_arrays(limits, pa.array(np.concatenate(outcomes), pa.int32()))
        outer = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x) for x in lengths[1:])]), pa.int32()), inner)
        columns = [pa.array(x, pa.int64()) for x in np.array(numbers, np.int64).reshape(-1, len(counts)).T]
        return pa.StructArray.from_arrays([pa.array(audits, pa.string()), *columns, outer], ["audit", *counts, "outcome"])

    return plan(pieces)


def _symbols(placed: DataFrame) -> DataFrame:
    """conv_id, place, piece and symbol of every turn."""
    text = F.col("text")
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    said = placed.select("conv_id", "place", "piece", "role", F.md5(text).alias("digest"), blank.alias("blank"), text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    new = said.where(~F.col("blank")).groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), REPEATED).when(~F.col("ended"), BROKEN_OFF).otherwise(FINE)
    return said.join(new, "place", "left").select("conv_id", "place", "piece", F.char(ord("A") + 4 * role + fault).alias("symbol"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation.

    Reads conv_id, turn, role and text; a null role or text counts as empty. Turns
    are taken in order of turn, nulls first, then of role and text. Only the first
    letter of a role matters (s, u or a; others cannot be kept). Rows without conv_id
    form one conversation.

    Returns two tables. The first has a row for each conversation: conv_id, gaps
    (numbers missing between the least and the largest turn), the turns that are
    blank, duplicate (said before by the same role) or truncated (without a final
    mark), each counted under its first fault, illegal (neighbours that may not
    follow each other), cost and audit. The audit lists the edits by letter: delete,
    insert, keep and rerole. The second table has the repaired turns, an array of
    role and text, for each conv_id and piece. The pieces of a conversation follow
    each other in order of ``piece``.
    """
    shared_folder(turns.sparkSession)
    given = turns.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    in_order = given.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    placed = in_order.withColumn("place", F.monotonically_increasing_id())
    placed = placed.withColumn("piece", F.shiftright("place", PIECE_BITS)).checkpoint()

    in_place = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    pieces = _symbols(placed).groupBy("conv_id", "piece").agg(F.array_join(in_place("place", "symbol")["symbol"], "").alias("symbols"))
    # The search takes longer than its small input suggests, so it is dealt out to a fixed number of tasks.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = pieces.repartition(tasks, "conv_id").groupBy("conv_id").agg(in_place("piece", "symbols").alias("pieces"))
    plans = whole.select("conv_id", F.col("pieces.piece").alias("pieces"), repair_plan(F.col("pieces.symbols")).alias("plan"))
    plans = plans.select("conv_id", "pieces", "plan.*").checkpoint()

    spans = placed.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    faults = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    audits = plans.join(spans, same(plans, spans)).select(plans["conv_id"], F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *faults)

    outcomes = plans.select("conv_id", F.explode(F.arrays_zip("pieces", "outcome")).alias("x")).select("conv_id", "x.pieces", "x.outcome")
    texts = placed.groupBy("conv_id", "piece").agg(in_place("place", "role", "text").alias("given"))

    def repaired(code: Column) -> Column:
        turn = F.get("given", F.floor(code / 3).cast("int"))
        role = F.when((code == -1) | ((code >= 0) & (code % 3 == 1)), "user").when((code == -2) | (code % 3 == 2), "assistant")
        return F.struct(F.coalesce(role, turn["role"]).alias("role"), F.when(code < 0, "").otherwise(turn["text"]).alias("text"))

    joined = texts.join(outcomes, same(texts, outcomes) & (texts["piece"] == outcomes["pieces"]))
    return audits, joined.select(texts["conv_id"], "piece", F.transform("outcome", repaired).alias("turns"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, as lines of ``role:text``: conv_id and repaired_sha256.

    Such a digest can only be taken in order, so the pieces of a conversation stream
    through one task. It holds one piece at a time.
    """
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    pieces = repaired.select("conv_id", "piece", F.when(F.size("turns") > 0, lines).alias("lines"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "repaired_sha256"]
        current, hashed, begun = None, None, False
        for batch in batches:
            done = []
            for key, lines in zip(batch["conv_id"].to_pylist(), batch["lines"]):
                if hashed is None or key != current:
                    if hashed:
                        done.append((current, hashed.hexdigest()))
                    current, hashed, begun = key, hashlib.sha256(), False
                if lines.is_valid:
                    hashed.update(b"\n" * begun)
                    hashed.update(lines.as_buffer())
                    begun = True
            kind = batch["conv_id"].type
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())], names)
        if hashed:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([hashed.hexdigest()])], names)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    in_order = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return in_order.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation (see ``repair_conversations``) with the digest of its repaired turns."""
    audits, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "_conv_id")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
