"""Repair of conversations whose turns were lost, emptied, repeated or mislabelled.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  The repair is the cheapest list of edits, found by
divide and conquer: cost vectors over the four states of that pattern run forward
from the start and backward from the end, meet in the middle, and the best crossing
splits the conversation into two shorter ones.  Only two vectors are held at a time.

Long conversations are cut into segments that Spark spreads over tasks.  Each
segment is summed up by its costs between states; the same search over these
summaries tells in which states a conversation enters and leaves each segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, groupby, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from marquee.session import checkpoint_dir, shuffle_partitions

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1  # for a truncated turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # who may be inserted next
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # inserts after the last turn
SEGMENT_BITS = 16
BLANKS = " \t\n\x0b\x0c\r"


@cache
def _ways(turn: str) -> dict[int, dict[int, tuple[int, str]]]:
    """Cheapest edits of one turn from each state to each other: inserts before it, then its own.

    ``turn`` is the initial of its role and its fault: ``b`` blank, ``d`` duplicate,
    ``t`` truncated or ``-``.
    """
    role, fault = turn
    ways = {}
    for start in NEXT:
        options, state = {}, start
        for inserts in range(3):
            after = [(DELETE, state)]
            if fault not in "bd":
                after += [(KEEP, NEXT[state][role])] if role in NEXT[state] else []
                after.append((REROLE, NEXT[state][DUE[state]]))
            for edit, end in after:
                cost = inserts * COST[INSERT] + COST[edit] + (UNFINISHED if fault == "t" and edit != DELETE else 0)
                options.setdefault(end, []).append((cost, INSERT * inserts + edit))
            state = NEXT[state][DUE[state]]
        ways[start] = {end: min(found) for end, found in options.items()}
    return ways


def _forward(parts: list, start: int) -> dict[int, tuple[int, int]]:
    """Least cost to reach each state from ``start``, and the place of its audit among
    theirs.  Both are compared without the audits: none of them begins another."""
    reach = {start: (0, 0)}
    for ways in parts:
        found = {}
        for state, (cost, place) in reach.items():
            for end, (more, audit) in ways[state].items():
                way = (cost + more, place, audit)
                if end not in found or way < found[end]:
                    found[end] = way
        order = sorted(found, key=lambda end: found[end][1:])
        reach = {end: (found[end][0], place) for place, end in enumerate(order)}
    return reach


def _backward(parts: list, goal: int) -> dict[int, float]:
    """Least cost from each state to ``goal``."""
    rest = {state: 0 if state == goal else float("inf") for state in NEXT}
    for ways in reversed(parts):
        rest = {state: min(cost + rest[end] for end, (cost, _) in ways[state].items()) for state in NEXT}
    return rest


def _states(parts: list, start: int, goal: int) -> list[int]:
    """The state after each part on the cheapest way, of equal ones that of the least audit."""
    if len(parts) < 2:
        return [goal] * len(parts)
    middle = len(parts) // 2
    reach, rest = _forward(parts[:middle], start), _backward(parts[middle:], goal)
    crossing = min(reach, key=lambda state: (reach[state][0] + rest[state], reach[state][1]))
    return _states(parts[:middle], start, crossing) + _states(parts[middle:], crossing, goal)


def _turns(symbols: str) -> list[str]:
    return [symbols[i:i + 2] for i in range(0, len(symbols), 2)]


def _summary(symbols: str) -> list[int]:
    """Costs of a segment from each state to each other and the places of their audits, -1 if there is no way."""
    parts, out = [_ways(turn) for turn in _turns(symbols)], []
    for start in NEXT:
        reach = _forward(parts, start)
        out += [x for end in NEXT for x in reach.get(end, (-1, -1))]
    return out


def _route(summaries: list) -> tuple[int, list[int]]:
    """Total cost of a conversation, and the state in which it leaves each segment."""
    parts = [{start: {end: tuple(s[8 * start + 2 * end:][:2]) for end in NEXT if s[8 * start + 2 * end] >= 0}
              for start in NEXT} for s in summaries]
    reach = _forward(parts, START)
    total = {end: cost + COST[INSERT] * len(CLOSING[end]) for end, (cost, _) in reach.items()}
    goal = min(reach, key=lambda end: (total[end], reach[end][1]))
    return total[goal], _states(parts, START, goal)


def _edits(symbols: str, start: int, goal: int, last: bool) -> list[str]:
    """The edits of each turn of a segment; each is its initial and the role's that results."""
    turns, out, state = _turns(symbols), [], start
    parts = [_ways(turn) for turn in turns]
    for i, end in enumerate(_states(parts, start, goal)):
        audit, edits = parts[i][state][end][1] + (CLOSING[end] if last and i == len(turns) - 1 else ""), ""
        for edit in audit:
            role = {DELETE: "-", KEEP: turns[i][0]}.get(edit, DUE[state])
            state = NEXT[state].get(role, state)
            edits += edit + role
        out.append(edits)
        state = end
    return out


def _once(function, *columns) -> list:
    """Results of a function row by row; equal rows, which are most, are worked out once."""
    rows = list(zip(*columns))
    known = {row: function(*row) for row in set(rows)}
    return [known[row] for row in rows]


@F.pandas_udf(ArrayType(IntegerType()))
def summaries(symbols: pd.Series) -> pd.Series:
    return pd.Series(_once(_summary, symbols))


@F.pandas_udf(StructType([StructField("cost", LongType()), StructField("states", ArrayType(IntegerType()))]))
def routes(parts: pd.Series) -> pd.DataFrame:
    found = _once(_route, [tuple(tuple(s) for s in p) for p in parts])
    return pd.DataFrame({"cost": [cost for cost, _ in found], "states": [states for _, states in found]})


@F.pandas_udf(ArrayType(StringType()))
def edits(symbols: pd.Series, start: pd.Series, goal: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series(_once(_edits, symbols, start, goal, last))


@F.pandas_udf(LongType())
def illegal_pairs(roles: pd.Series) -> pd.Series:
    """Neighbours in a string of role initials that may not follow each other."""
    return pd.Series(_once(lambda r: sum(a + b not in ("su", "ua", "au") for a, b in pairwise(r)), roles), dtype="int64")


def _in_order(turns: DataFrame, conv_id: str) -> tuple[DataFrame, DataFrame]:
    """Turns with a rising ``place``, and the initial of the role and the fault of each as ``symbol``."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    rows = (rows.repartitionByRange(shuffle_partitions(turns.sparkSession), *order, F.substring("text", 1, 64))
            .sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id()).checkpoint())
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    known = rows.select("conv_id", "turn", "place", "role", F.substring("role", 1, 1).alias("initial"), F.md5("text").alias("said"),
                        F.when(end == "", "b").when(F.substring(end, -1, 1).isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    first = known.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    fault = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    return rows, known.join(first, "place", "left").select("conv_id", "turn", "place", F.concat(initial, fault).alias("symbol"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Audit each conversation and mend it by the cheapest edits.

    Takes ``turn``, ``role`` and ``text`` of each conversation and returns two tables.
    Audits have a row per conversation: ``gaps`` (numbers missing between its first and
    last turn), ``blank``, ``duplicate`` and ``truncated`` turns by their first fault,
    ``illegal`` neighbours, and ``cost`` and ``audit``, the initials of the edits in
    order (Keep, Rerole, Delete, Insert; of equally cheap lists the least).  The repaired
    turns follow: conv_id, place and part (their order), edit, role and text.

    Turns stand by number, null first, then role and text.  A null role or text counts
    as one space, which makes a text blank.  Turns with a null id form a conversation.
    Repeated rows are duplicates of the first.  A conversation with no turn to keep
    has no repaired turns.  Rows of one conversation that agree in number, role and
    the first 64 characters are sorted in one task.  Other columns are ignored.
    """
    checkpoint_dir(turns.sparkSession)
    rows, symbols = _in_order(turns, conv_id)
    parts = (symbols.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "symbol"))).alias("rows"),
                  F.collect_set("turn").alias("numbers"))
             .select("conv_id", F.col("rows")[0]["place"].alias("place"), F.size("numbers").alias("distinct"),
                     F.array_min("numbers").alias("low"), F.array_max("numbers").alias("high"),
                     F.array_join("rows.symbol", "").alias("symbols"))
             .withColumn("summary", summaries("symbols")).checkpoint())

    # conversations as lists of their segments, each thousands of times shorter than its turns
    def count(fault: str):
        return F.regexp_count("symbols", F.lit(f".{fault}")).cast("long")

    roles = F.regexp_replace("symbols", "(.).", "$1")
    measured = parts.withColumns({"blank": count("b"), "duplicate": count("d"), "truncated": count("t"),
                                  "illegal": illegal_pairs(roles), "ends": F.concat(F.substring(roles, 1, 1), F.substring(roles, -1, 1))})
    whole = measured.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "summary", "ends", "low", "high"))).alias("parts"),
        F.sum("distinct").alias("distinct"), F.min("low").alias("low"), F.max("high").alias("high"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
    inner = F.substring(F.array_join("parts.ends", ""), 2, 1 << 30)  # last and first initials where segments meet
    met = F.size(F.filter(F.split(F.regexp_replace(inner, "(..)", "$1 "), " "), lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    both = F.size(F.filter(F.transform("parts", lambda p, i: F.get("parts.high", i - 1) == p["low"]), lambda same: same))
    whole = whole.withColumn("route", routes("parts.summary")).select(
        "conv_id", (F.coalesce(F.col("high") - F.col("low") + 1 - F.col("distinct") + both, F.lit(0))).alias("gaps"),
        "blank", "duplicate", "truncated", (F.col("illegal") + met).alias("illegal"), F.col("route.cost").alias("cost"),
        F.arrays_zip(F.col("parts.place").alias("place"), F.col("route.states").alias("goal")).alias("steps")).checkpoint()
    size = F.size("steps")
    steps = whole.select(size.alias("size"), F.posexplode(F.transform("steps", lambda s, i: F.struct(
        s["place"].alias("place"), F.coalesce(F.get("steps.goal", i - 1), F.lit(START)).alias("start"), s["goal"].alias("goal"))))) \
        .select("col.*", (F.col("pos") == F.col("size") - 1).alias("last"))
    edited = parts.select("conv_id", "place", "symbols").join(steps, "place").select(
        "conv_id", "place", edits("symbols", "start", "goal", "last").alias("edits")).checkpoint()
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "edits"))), lambda s: F.array_join(s["edits"], "")), "")
    audits = edited.groupBy(F.col("conv_id").alias("_id")).agg(F.regexp_replace(audit, "(.).", "$1").alias("audit"))
    audits = whole.drop("steps").join(audits, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")

    kept = edited.select(F.col("place").alias("first"), F.posexplode("edits")).select(
        (F.col("first") + F.col("pos")).alias("place"), F.posexplode(F.split(F.regexp_replace("col", "(..)(?=.)", "$1 "), " ")).alias("part", "edit"))
    edit, role = F.substring("edit", 1, 1), F.when(F.substring("edit", 2, 1) == "u", "user").otherwise("assistant")
    repaired = kept.filter(edit != DELETE).join(rows, "place").select(
        "conv_id", "place", "part", edit.alias("edit"), F.when(edit == KEEP, F.col("role")).otherwise(role).alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"))
    return audits, repaired


def _digest(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, read as they come."""
    def one(said: Iterator[tuple]) -> str:
        digest, mark = hashlib.sha256(), b""
        for _, role, text in said:
            digest.update(mark + f"{role}:{text}".encode())
            mark = b"\n"
        return digest.hexdigest()

    lines = (line for b in batches for line in zip(b["conv_id"].to_pylist(), b["role"].to_pylist(), b["text"].to_pylist()))
    found = ((conv_id, one(said)) for conv_id, said in groupby(lines, key=lambda line: line[0]))
    for some in batched(found, 1000):
        ids, texts = zip(*some)
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(texts)], ["conv_id", "sha256"])


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``.

    A digest needs its text in order, so a conversation is read by one task, as a stream.
    """
    kind = repaired.schema["conv_id"].dataType
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
            .mapInArrow(partial(_digest, kind=to_arrow_type(kind)), f"conv_id {kind.simpleString()}, sha256 string"))
