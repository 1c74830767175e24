"""Conversation repair against a search over all edits; the turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from varloom.llm import conversations


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else None
        seen.add((role, text))
        out.append(fault)
    return out


def _search(turns):
    """Cheapest edits with the least letters, by trying edits in order of cost and letters."""
    faults, pattern = _faults(turns), re.compile("(s?(ua)+)?")
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, roles, lines = heapq.heappop(queue)
        if i == len(turns) and pattern.fullmatch(roles):
            return cost, letters, lines
        # The last role and whether there is any decide what may follow.
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        steps = [(5, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            steps.append((2, "D", i + 1, "", None))
            if faults[i] in (None, "truncated"):
                extra = 5 if faults[i] else 0
                steps.append((extra, "K", i + 1, role, text))
                steps += [(1 + extra, "R", i + 1, name, text) for name in ("user", "assistant")]
        for more, letter, at, role, text in steps:
            heapq.heappush(queue, (cost + more, letters + letter, at, roles + role[:1], lines if text is None else (*lines, f"{role}:{text}")))


def _expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    cost, letters, lines = _search(turns)
    faults, numbers = _faults(turns), [t for t, _, _ in turns if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


def _rows(seed, n, longest):
    pick = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", " "], ["Yes.", "No!", "And then", "", " \n", "Why? ", "é", "So.\n", "A.", "B.", "C."]
    return {i: [(None if pick.random() < 0.02 else j * 2, pick.choice(roles[: 2 + i % 4]), pick.choice(texts)) for j in range(pick.randint(1, longest))] for i in range(n)}


def _report(spark, groups):
    rows = [(i, *turn) for i, turns in groups.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("clash")).withColumn("edit", F.lit(1))
    return {r[0]: tuple(r[1:]) for r in conversations.repair_report(table).collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    groups = {i: t for i, t in _rows(5, 150, 9).items() if sum(turn is None for turn, _, _ in t) < 2}
    assert _report(spark, groups) == {i: _expected(t) for i, t in groups.items()}


def test_a_long_conversation_is_repaired_in_parts(spark):
    pick = random.Random(6)
    long = [(j, pick.choice(["user", "assistant", "system"]), pick.choice(["Yes.", "Hm", "", f"Number {j}."])) for j in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        groups = {1: long[:3], 2: long, 3: long[5:8]}
        assert _report(spark, groups) == {i: _expected(t) for i, t in groups.items()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_turns_have_defined_results(spark):
    rows = [(1, 0, None, "Hi."), (1, 1, "assistant", None), (None, 0, "user", "Lost."), (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 1, "assistant", "x" * 300_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.blank, r.duplicate, r.audit) for r in conversations.repair_report(table).collect()}
    assert found == {1: (1, 0, "DD"), 2: (0, 1, "KDK")}
    assert conversations.repair_report(table.limit(0)).count() == 0
