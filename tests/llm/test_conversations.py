"""Repairs against a search through all sequences of edits, and on made-up conversations."""

import hashlib
import itertools
import random
import re
from heapq import heappop, heappush

import pytest

from shelfscope.llm import conversations
from shelfscope.llm.conversations import BLANK, BROKEN_OFF, FINE, REPEATED, cheapest_edits, repair_report, symbol_of

SCHEMA = "conv_id long, turn int, role string, text string, piece string"
FORM = re.compile(r"(s?(ua)+)?")


def searched(symbols):
    """The cheapest audit, least among equals, by best-first search over whole sequences of edits."""
    queue = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, audit, at, roles = heappop(queue)
        if at == len(symbols) and FORM.fullmatch(roles):
            return audit, cost
        if (at, roles[-1:], bool(roles)) in seen:
            continue
        seen.add((at, roles[-1:], bool(roles)))
        follow = lambda role: re.fullmatch(r"s?(ua)*u?", roles + role)
        for role in "ua":
            if follow(role):
                heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(symbols):
            role, fault = symbols[at]
            heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault not in (BLANK, REPEATED):
                extra = 3 * (fault == BROKEN_OFF)
                if follow("suax"[role]):
                    heappush(queue, (cost + extra, audit + "K", at + 1, roles + "suax"[role]))
                for new in "ua":
                    if follow(new):
                        heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + new))


def test_edits_match_a_search():
    single = list(itertools.product(range(4), (FINE, BROKEN_OFF, BLANK, REPEATED)))
    cases = [list(x) for n in range(3) for x in itertools.product(single, repeat=n)]
    rng = random.Random(4)
    for _ in range(1500):
        case = []
        while len(case) < rng.randint(3, 14):
            case += [rng.choice(single)] * rng.choice([1, 1, 2, 5])
        cases.append(case)
    for case in cases:
        assert cheapest_edits("".join(symbol_of(*x) for x in case)) == searched(case), case


def test_long_runs():
    user = symbol_of(conversations.USER, FINE)
    audit, cost = cheapest_edits(user * 1_000_001)
    assert len(audit.replace("I", "")) == 1_000_001 and cost == 3 * (audit.count("I") + audit.count("R")) + 4 * audit.count("D")
    small = cheapest_edits(user * 9)
    assert small == searched([(conversations.USER, FINE)] * 9)


def plain_report(rows):
    """Everything that ``repair_report`` returns for one conversation, turn by turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, *r))
    symbols, said, counts = [], set(), [0, 0, 0, 0]
    for _, role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault = BLANK
        elif (role, text) in said:
            fault = REPEATED
        else:
            fault = FINE if re.sub(r"[\x20\x09-\x0D]", "", text)[-1] in ".!?" else BROKEN_OFF
        said.add((role, text))
        counts[fault] += 1
        symbols.append(("sua".find(role[:1]) if role[:1] in "sua" and role else 3, fault))
    audit, cost = searched(symbols)
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    out, given = [], iter(rows)
    for letter in audit:
        row = next(given) if letter != "I" else (0, "", "")
        after_user = bool(out) and out[-1].startswith("u")
        fitting = "assistant" if after_user else "user"
        if letter != "D":
            out.append(f"{row[1] if letter == 'K' else fitting}:{row[2]}")
    return gaps, counts[BLANK], counts[REPEATED], counts[BROKEN_OFF], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("bits", [2, 9])
def test_reports_match_a_plain_version(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    rng = random.Random(6)
    # Made-up conversations with damaged turns.
    texts = ["Yes.", "No!", "Why? \n", "and then", " \t\n", "", None, "Ça va.", "x" * 5000 + ".", "a. ", " "]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randint(1, 9) if conv else 40):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, "usher", ""])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), role, rng.choice(texts), "x"))
    rows += [(99, None, "user", "Hi.", None)] * 3
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(report) == 62
    for row in report:
        own = [r[1:4] for r in rows if r[0] == row.conv_id]
        names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
        assert tuple(row[x] for x in names) == plain_report(own), (row, own)
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
