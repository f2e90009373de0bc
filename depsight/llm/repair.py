"""Repair of conversation structure: the cheapest edits that leave alternating user and assistant turns.

Turns become symbols (role and fault). Equal neighbours form a run, and a run
of any length is crossed with a few min-plus products: binary powers of its
symbol's transition table, computed once and kept. The edits are then read off
by halving each run along the same powers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
FAR = 1 << 60
#: What a conversation may hold next after nothing, a system, a user and an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = (USER, USER, ASSISTANT, USER)
ENDS = (NOTHING, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
STARTS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, GONE, CUT = range(3)

Table = tuple[tuple[int, ...], ...]


def _product(a: Table, b: Table) -> Table:
    """Min-plus product: the cheapest way through ``a``, then ``b``."""
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _ahead(table: Table, cost: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to go before ``table``, from the cost to go behind it."""
    return tuple(min(x + y for x, y in zip(row, cost)) for row in table)


def _insertions() -> Table:
    """Cheapest way from state to state by inserted turns alone."""
    one = tuple(tuple(0 if i == j else INSERT if EXPECTED[i] == j else FAR for j in range(4)) for i in range(4))
    return _product(_product(one, one), one)


INSERTIONS = _insertions()
#: Cost to go after the last turn.
LAST = tuple(min(row[j] for j in ENDS) for row in INSERTIONS)


def _moves(role: int | None, fault: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of every way to take in one turn, by the edit's letter."""
    moves = [("D", DELETE, state)]
    if fault != GONE:
        extra = TRUNCATED if fault == CUT else 0
        if role == EXPECTED[state] or role == SYSTEM and state == NOTHING:
            moves.append(("K", extra, role))
        moves.append(("R", REROLE + extra, EXPECTED[state]))
    return moves


@lru_cache(maxsize=None)
def power(role: int | None, fault: int, exponent: int) -> Table:
    """Transition table of 2^exponent equal turns, insertions before each included."""
    if exponent:
        half = power(role, fault, exponent - 1)
        return _product(half, half)
    table = [[FAR] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _moves(role, fault, state):
            table[state][after] = min(table[state][after], cost)
    return _product(INSERTIONS, tuple(map(tuple, table)))


def _before(run: tuple[int | None, int, int], cost: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to go before a run of equal turns."""
    role, fault, length = run
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            cost = _ahead(power(role, fault, exponent), cost)
    return cost


def _unroll(run: tuple[int | None, int, int], state: int, cost: tuple[int, ...], edits: list[tuple[str, int]]) -> int:
    """Append the cheapest edits of a run and give the state behind it; ties take the least letters."""
    role, fault, length = run
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        state = _unroll((role, fault, length - half), state, _before((role, fault, half), cost), edits)
        return _unroll((role, fault, half), state, cost, edits)
    here = _ahead(power(role, fault, 0), cost)
    while True:
        ways = [*_moves(role, fault, state), ("I", INSERT, EXPECTED[state])]
        for letter, price, after in sorted(ways):
            if price + (here if letter == "I" else cost)[after] == here[state]:
                edits.append((letter, after))
                state = after
                break
        if letter != "I":
            return state


def plan(runs: list[tuple[str, int, int]]) -> tuple[int, list[tuple[str, int]]]:
    """(cost, [(edit, role behind it)]) of the cheapest repair of runs (role initial, fault, length)."""
    known = [(STARTS.get(initial), fault, length) for initial, fault, length in runs]
    costs = [LAST]
    for run in reversed(known):
        costs.append(_before(run, costs[-1]))
    edits: list[tuple[str, int]] = []
    state, total = NOTHING, costs.pop()[NOTHING]
    for run in known:
        state = _unroll(run, state, costs.pop(), edits)
    while LAST[state]:
        state = EXPECTED[state]
        edits.append(("I", state))
    return total, edits


def _illegal(initials: list[tuple[str, int]]) -> int:
    """Neighbouring turns that may not follow each other, from (role initial, length) of runs."""
    inside = sum(length - 1 for _, length in initials)
    return inside + sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(initials, initials[1:]))


def _planned(runs: Column) -> Column:
    """The plan of each conversation's runs, with the place of the turn that every edit is about."""
    @F.pandas_udf("struct<illegal: long, cost: long, audit: string, steps: array<struct<edit: string, place: long, role: string>>>")
    def planned(conversations: pd.Series) -> pd.DataFrame:
        out = []
        for found in conversations:
            line = [(r["initial"], r["fault"], r["length"]) for r in found]
            total, edits = plan(line)
            place, steps = 0, []
            for letter, after in edits:
                place += letter != "I"
                steps.append((letter, None if letter == "I" else place, NAMES[after] if letter in "IR" else None))
            out.append((_illegal([(i, n) for i, _, n in line]), total, "".join(e for e, _ in edits), steps))
        return pd.DataFrame(out, columns=["illegal", "cost", "audit", "steps"])
    return planned(runs)


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place): turns without nulls in role and text, numbered within a conversation."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.withColumn("place", F.row_number().over(order).cast("long"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, steps) of every conversation.

    Turns are taken by ``turn`` (nulls first), then role and text. A turn's
    first fault counts: blank, duplicate (role and text as earlier in the
    conversation) or truncated (no ``.``, ``!`` or ``?`` at its end). The
    cheapest edits leave nothing, or an optional system turn and then user and
    assistant turns in alternation: keep costs 0, a new role 1, deletion 2, an
    empty turn put in 5, and a truncated turn that stays 5 more. Blank and
    duplicate turns always go. ``audit`` has the edits' initials, the least in
    ASCII order among equally cheap ones; ``steps`` adds the place of the turn
    that an edit is about and the new role. ``gaps`` counts turn numbers missing
    between the first and the last. Null roles and texts count as one space.

    Only the runs of equal role and fault of a conversation, which are at most
    as long as its audit, meet in one row.
    """
    rows = numbered(turns).withColumns({"digest": F.sha2("text", 256), "end": F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))})
    slim = rows.select("conv_id", "turn", "place", "role", "digest", "end")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    marked = slim.withColumn("fault", F.when(F.col("end") == "", "blank").when(again, "duplicate").when(
        ~F.col("end").isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    fault = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", CUT).otherwise(SOUND)
    along = Window.partitionBy("conv_id").orderBy("place")
    seen = marked.select("conv_id", "turn", "place", "fault", initial.alias("initial"), fault.alias("code"),
                         (~F.col("turn").eqNullSafe(F.lag("turn").over(along)) & F.col("turn").isNotNull()).alias("new_turn"))
    island = F.col("place") - F.row_number().over(Window.partitionBy("conv_id", "initial", "code").orderBy("place"))
    runs = seen.withColumn("island", island).groupBy("conv_id", "initial", "code", "island").agg(
        F.min("place").alias("start"), F.count(F.lit(1)).alias("length"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_if("new_turn").alias("turns"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    whole = runs.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.array_sort(F.collect_list(F.struct("start", "initial", F.col("code").alias("fault"), "length"))).alias("runs"))
    return whole.withColumn("p", _planned(F.col("runs"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "p.illegal", "p.cost", "p.audit", "p.steps")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, step, edit, role, text): the turns that ``plans`` leaves, in order of ``step``."""
    steps = plans.select(F.col("conv_id").alias("_conv"), F.posexplode("steps").alias("step", "s")).filter("s.edit <> 'D'")
    rows = numbered(turns).select("conv_id", "place", F.col("role").alias("_role"), "text")
    joined = steps.join(rows, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("s.place") == F.col("place")), "left")
    return joined.select(F.col("_conv").alias("conv_id"), "step", F.col("s.edit").alias("edit"),
                         F.coalesce("s.role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over ``role:text`` of all turns in order of ``step``, joined by line feeds.

    Turns stream through the digest, so a long conversation takes little memory.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for conv, said in groupby(rows, itemgetter(0)):
            total, between = hashlib.sha256(), ""
            for _, role, text in said:
                total.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            out.append((conv, total.hexdigest()))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["conv_id", "sha256"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "sha256"])

    lines = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "step", "role", "text")
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").drop("step")
    found = ordered.mapInPandas(digest, "conv_id string, sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
