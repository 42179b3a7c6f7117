"""Repair of made-up conversations against a search over all lists of edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from marquee.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
BLANKS = " \t\n\x0b\x0c\r"


def plain(turns):
    """Faults, and the cheapest repair by best-first search over whole lists of edits."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    counts = [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
              sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))]
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        state = (at, roles[-1:])
        if state in done and at < len(turns):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return (*counts, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        done.add(state)
        steps = [(2, "I", at, r, r + ":") for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                steps.append((extra, "K", at + 1, role, f"{role}:{text}"))
                steps += [(2 + extra, "R", at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for more, edit, after, role, line in steps:
            new = roles if role is None else roles + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(queue, (cost + more, audit + edit, after, new, lines if role is None else (*lines, line)))


@pytest.mark.parametrize("bits", [16, 2])
def test_equals_search_over_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(cr, "SEGMENT_BITS", bits)
    draw, rows = random.Random(5), []
    for conv in range(250):
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "well", " ", "", None, f"Number {turn}?", f"and {turn} \n", "é…"])
            rows.append((conv if conv else None, draw.choice([turn, turn, turn + 1, None]), role, text, "x"))
    audits, repaired = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    found = {r["conv_id"]: r["sha256"] for r in cr.digests(repaired).collect()}
    got = {r["conv_id"]: (*(r[c] for c in columns), found.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in audits.collect()}
    wanted = {conv: plain([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert got == wanted


def test_sound_and_empty_conversations(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "assistant", "Hello.", "")]
    audits, repaired = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [(r["cost"], r["audit"]) for r in audits.collect()] == [(0, "KKK")]
    assert [(r["role"], r["text"]) for r in repaired.orderBy("place", "part").collect()] == [(r[2], r[3]) for r in rows]
    audits, repaired = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.isEmpty() and repaired.isEmpty()
