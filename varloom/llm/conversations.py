"""Repair of conversations so that their roles alternate: the cheapest edits, found by dynamic programming.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Costs run backwards over the turns, one cost
for each state of that pattern. Only the costs at every sqrt(n)-th turn are
kept; walking forwards, each block's costs are computed again and the edits are
read off. A long conversation is cut into parts that Spark sorts by range: each
part is reduced to its costs from state to state, and what enters and leaves it
follows from those few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.llm.storage import stored

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The user or assistant turn that may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
FAULTS = ("", "truncated", "blank", "duplicate")
INITIALS = "sua"
#: Edits in the order in which ties are settled.
LETTERS = "DIKR"

Costs = tuple[float, ...]


def _with_inserts(costs: Costs) -> Costs:
    for _ in NEXT:
        costs = tuple(min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs))
    return costs


#: Costs after the last turn: empty and complete conversations need nothing more.
END = _with_inserts((0, inf, inf, 0))


def _edits(code: int, state: int) -> dict[str, tuple[float, int]]:
    """Cost and next state of each edit that uses up a turn; ``code`` holds its role's initial and its fault."""
    initial, fault = divmod(code, len(FAULTS))
    edits = {"D": (DELETE, state)}
    if FAULTS[fault] in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        role = initial + 1
        if role == NEXT[state] or (role, state) == (SYSTEM, START):
            edits["K"] = (extra, role)
        edits["R"] = (extra + REROLE, NEXT[state])
    return edits


@lru_cache(maxsize=None)
def _before(code: int, after: Costs) -> tuple[Costs, float]:
    """Costs before a turn from those after it, less their minimum, and that minimum."""
    costs = _with_inserts(tuple(min(cost + after[to] for cost, to in _edits(code, state).values()) for state in range(4)))
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=None)
def _choice(code: int, after: Costs, state: int) -> tuple[str, str, int]:
    """The first tight edits in letter order up to the one that uses up the turn, the states they lead to, and the last state."""
    before, least = _before(code, after)
    letters, states = "", ""
    while True:
        edits = {letter: (cost - least + after[to], to) for letter, (cost, to) in _edits(code, state).items()}
        edits["I"] = (INSERT + before[NEXT[state]], NEXT[state])
        letter = next(x for x in LETTERS if x in edits and edits[x][0] == before[state])
        letters, state = letters + letter, edits[letter][1]
        states += str(state)
        if letter != "I":
            return letters, states, state


def walk(codes: bytes, after: Costs, state: int) -> tuple[list[tuple[str, str]], int]:
    """Edits of each turn, with the states they lead to, and the last state."""
    size = isqrt(len(codes)) or 1
    costs, kept = after, {len(codes): after}
    for i in range(len(codes) - 1, 0, -1):
        costs = _before(codes[i], costs)[0]
        if i % size == 0:
            kept[i] = costs
    out = []
    for start in range(0, len(codes), size):
        stop = min(start + size, len(codes))
        block = [kept[stop]]
        for i in range(stop - 1, start, -1):
            block.append(_before(codes[i], block[-1])[0])
        for i in range(start, stop):
            letters, states, state = _choice(codes[i], block.pop(), state)
            out.append((letters, states))
    return out, state


def _transfer(codes: bytes) -> list[float]:
    """Least cost from each state before the turns to each state after them, by target."""
    out = []
    for target in range(4):
        costs, total = tuple(0 if state == target else inf for state in range(4)), 0
        for code in reversed(codes):
            costs, least = _before(code, costs)
            total += least
        out += [cost + total for cost in costs]
    return out


def _ends(parts: pd.DataFrame) -> pd.DataFrame:
    """Costs at the end of each part of one conversation."""
    parts, after, ends = parts.sort_values("part", ascending=False), END, []
    for moves in parts["moves"]:
        ends.append(list(after))
        after = tuple(min(moves[4 * to + state] + after[to] for to in range(4)) for state in range(4))
        after = tuple(cost - min(after) for cost in after)
    return pd.DataFrame({"conv_id": parts["conv_id"], "part": parts["part"], "after": ends})


def _entries(parts: pd.DataFrame) -> pd.DataFrame:
    """State and last role with which each part of one conversation is entered."""
    parts, state, role, entries = parts.sort_values("part"), START, -1, []
    for leaves, last in zip(parts["leaves"], parts["last"], strict=True):
        entries.append((state, role))
        state, role = leaves[state], last
    final = [False] * (len(parts) - 1) + [True]
    return pd.DataFrame({"conv_id": parts["conv_id"], "part": parts["part"], "after": parts["after"], "state": [s for s, _ in entries], "role": [r for _, r in entries], "final": final})


def _codes(row: dict) -> bytes:
    return bytes(turn["code"] for turn in row["turns"])


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """One output row, or several, for each row given as a dict, in Arrow batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for row in batch.to_pylist() for out in function(row)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, schema)


def _borders(pieces: DataFrame, key: str) -> DataFrame:
    """(conv_id, part, after, state, role, final) for conversations cut into several parts."""
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    cut = pieces.join(several, "conv_id")
    moves = _map_rows(cut, lambda row: [{"conv_id": row["conv_id"], "part": row["part"], "moves": _transfer(_codes(row))}], f"{key}, part long, moves array<double>")
    ends = moves.groupBy("conv_id").applyInPandas(_ends, f"{key}, part long, after array<double>")

    def leaves(row: dict) -> list[dict]:
        codes, after = _codes(row), tuple(row["after"])
        return [{"conv_id": row["conv_id"], "part": row["part"], "after": row["after"], "leaves": [walk(codes, after, state)[1] for state in range(4)], "last": codes[-1] // len(FAULTS)}]

    left = _map_rows(cut.join(ends, ["conv_id", "part"]), leaves, f"{key}, part long, after array<double>, leaves array<int>, last int")
    return left.groupBy("conv_id").applyInPandas(_entries, f"{key}, part long, after array<double>, state int, role int, final boolean")


def _follows(before: int, role: int) -> bool:
    """Whether these roles may stand side by side: system and user, user and assistant, assistant and user."""
    return (before, role) in ((0, 1), (1, 2), (2, 1))


def _edited(row: dict) -> list[dict]:
    codes = _codes(row)
    edits, state = walk(codes, tuple(row["after"] or END), row["state"] or START)
    if row["final"] is not False:
        while state not in (START, ASSISTANT):
            state = NEXT[state]
            edits[-1] = (edits[-1][0] + "I", edits[-1][1] + str(state))
    before, out = -1 if row["role"] is None else row["role"], []
    for turn, code, (letters, states) in zip(row["turns"], codes, edits, strict=True):
        role = code // len(FAULTS)
        out.append({"place": turn["place"], "fault": FAULTS[code % len(FAULTS)] or None, "illegal": before >= 0 and not _follows(before, role), "letters": letters, "states": states})
        before = role
    return out


def _fault_code(first: Column) -> Column:
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", 2).when(~first, 3).when(~last.isin(".", "!", "?"), 1).otherwise(0)


def repair(turns: DataFrame) -> DataFrame:
    """One row for each edit that repairs the conversations (conv_id, turn, role, text), other columns being left out.

    Returns conv_id, part, place, step, turn, edit, fault, illegal, role, text.
    Sorted by part, place and step, the rows of a conversation are its audit:
    edit K keeps a turn, R changes its role to user or assistant, D deletes it
    and I inserts an empty turn. ``role`` and ``text`` are those of the repaired
    conversation, null where a turn is deleted. ``fault`` is blank, duplicate,
    truncated or null, ``illegal`` says that a role can't follow the one before.
    Blank and duplicate turns are always deleted. Among equally cheap repairs the
    one whose letters come first is taken.

    Turns are ordered by turn, nulls first, then role and text. A null role fits
    nowhere, a null text is blank, repeated rows are duplicates, and rows without
    conv_id are left out.
    """
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("salt")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text"), F.col("text")]
    # The salt spreads a row that is repeated very often over several ranges.
    ordered = rows.repartitionByRange(*order[:4], "salt").sortWithinPartitions(*order).drop("salt")
    ordered = stored(ordered.withColumn("part", F.spark_partition_id().cast("long")).withColumn("place", F.monotonically_increasing_id()))

    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    firsts = ordered.groupBy("conv_id", digest.alias("digest")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.coalesce(F.array_position(F.lit(list(INITIALS)), F.substring("role", 1, 1)), F.lit(0))
    initial = F.when(initial == 0, len(INITIALS)).otherwise(initial - 1)
    marked = ordered.join(firsts, "place", "left")
    code = (initial * len(FAULTS) + _fault_code(F.col("first").isNotNull())).cast("int")
    # A part of a conversation is no larger than the range it lies in.
    pieces = stored(marked.select("conv_id", "part", F.struct("place", code.alias("code")).alias("turn")).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    edits = _map_rows(pieces.join(_borders(pieces, key), ["conv_id", "part"], "left"), _edited, "place long, fault string, illegal boolean, letters string, states string")

    edits = edits.select("*", F.posexplode(F.split("letters", "")).alias("step", "edit"))
    state = F.expr("substring(states, step + 1, 1)")
    named = F.when(state == str(USER), "user").otherwise("assistant")
    own = ~F.col("edit").isin("I")
    return ordered.join(edits, "place").select(
        "conv_id", "part", "place", "step", F.when(own, F.col("turn")).alias("turn"), "edit", F.when(own, F.col("fault")).alias("fault"), (own & F.col("illegal")).alias("illegal"),
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", named).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text")).alias("text"),
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each conversation, given one after another; no more than one part's text is held."""
    now, out = None, []

    def row() -> dict:
        return {**{name: value for name, value in now.items() if name not in ("digest", "audits", "lines")}, "audit": "".join(now["audits"]), "repaired_sha256": now["digest"].hexdigest()}

    for batch in batches:
        for part in batch.to_pylist():
            if now is None or now["conv_id"] != part["conv_id"]:
                if now:
                    out.append(row())
                now = {"conv_id": part["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "digest": hashlib.sha256(), "audits": [], "lines": False}
            for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
                now[name] += part[name]
            now["audits"].append(part["audit"])
            if part["content"] is not None:
                now["digest"].update((b"\n" if now["lines"] else b"") + part["content"].encode())
                now["lines"] = True
        if out:
            yield pa.RecordBatch.from_pylist(out)
            out = []
    if now:
        yield pa.RecordBatch.from_pylist([row()])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, the cost and letters of its repair, and a digest of the result.

    The columns are conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit and repaired_sha256, the digest of all ``role:text`` lines.
    """
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    edit = F.col("edit")
    cost = F.when(edit == "D", DELETE).when(edit == "I", INSERT).otherwise(F.when(edit == "R", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))
    line = F.struct("place", "step", "edit", F.concat("role", F.lit(":"), "text").alias("line"))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    parts = repair(turns).groupBy("conv_id", "part").agg(*faults, F.count_if("illegal").alias("illegal"), F.sum(cost).alias("cost"), F.array_sort(F.collect_list(line)).alias("lines"))
    lines = F.filter(F.col("lines.line"), lambda x: x.isNotNull())
    parts = parts.withColumn("audit", F.concat_ws("", "lines.edit")).withColumn("content", F.when(F.size(lines) > 0, F.array_join(lines, "\n"))).drop("lines")
    joined = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _finish, f"{key}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )
    numbers = turns.where("conv_id is not null").groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return numbers.join(joined, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
