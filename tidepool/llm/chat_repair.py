"""Repair damaged conversations by the cheapest edits that give a proper order of turns.

A proper conversation is empty or has an optional system turn, then turns of user and assistant
by turns, the assistant last. Repairs are deductions: from "the first i turns are repaired so far
and now stand in this state" follow new such items by one edit each, at its cost. An agenda hands
out the items from the cheapest on (Knuth's generalisation of shortest paths), so an item is
final when it comes out. Long conversations are solved in stretches, whose results are joined by
the same rule.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.blocks import number_rows
from tidepool.session import saved

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What a turn of each role leads to. The states are named for the last turn; an empty name is
#: the start.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = ("", "s", "u", "a")
COMPLETE = ("", "a")
#: Turns that are solved at a time.
STRETCH = 256
#: One letter stands for a turn: its role (x: any other), and in each line its fault.
CODES = {None: "suax", "truncated": "SUAX", "blank": "0123", "duplicate": "4567"}
ROLE = {code: role for codes in CODES.values() for code, role in zip(codes, "suax")}
EDIT_NAMES = {"K": "keep", "R": "relabel", "D": "delete", "I": "insert"}


def _edits(code: str, state: str) -> list[tuple[int, str, str]]:
    """Cost, letter and next state of every edit of one turn."""
    found = [(DELETE, "D", state)]
    if code.isdigit():
        return found
    extra = TRUNCATED * code.isupper()
    if (state, ROLE[code]) in NEXT:
        found.append((extra, "K", NEXT[state, ROLE[code]]))
    found += [(extra + RELABEL, "R", NEXT[state, role]) for role in "ua" if (state, role) in NEXT]
    return found


def lightest(codes: str, start: str) -> dict[str, tuple[int, str]]:
    """Cost and edits of the lightest way from `start` over the turns `codes` to every state.

    Items are ordered by cost, then turns done, then edits. Every edit adds to the first or the
    second, so no later item can improve one that has come out.
    """
    agenda = [(0, 0, "", start)]
    final: dict[tuple[int, str], tuple[int, str]] = {}
    goals = {}
    while agenda and len(goals) < len(STATES):
        cost, done, edits, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, edits
        if done == len(codes):
            goals[state] = cost, edits
        else:
            for more, letter, after in _edits(codes[done], state):
                heapq.heappush(agenda, (cost + more, done + 1, edits + letter, after))
        for role in "ua":
            if (state, role) in NEXT:
                heapq.heappush(agenda, (cost + INSERT, done, edits + "I", NEXT[state, role]))
    return goals


def cheapest_repair(codes: str, solve: Callable[[str, str], dict] = lightest) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits, the first by letters if tied.

    Ways of equal cost over the same turns never begin one another, so joining the lightest
    ways of the stretches gives the lightest way of the whole.
    """
    found = {"": (0, "")}
    for at in range(0, max(len(codes), 1), STRETCH):
        joined: dict[str, tuple[int, str]] = {}
        for start, (cost, edits) in found.items():
            for state, (more, rest) in solve(codes[at:at + STRETCH], start).items():
                way = cost + more, edits + rest
                joined[state] = min(joined.get(state, way), way)
        found = joined
    return min(found[state] for state in COMPLETE if state in found)


def edited_roles(codes: str, edits: str) -> list[tuple[int | None, str, str | None]]:
    """Place of the turn (None if inserted), edit and new role (None if unchanged) of each edit."""
    at, state, found = 0, "", []
    for edit in edits:
        place, role = None, None
        if edit != "I":
            place, at = at, at + 1
        if edit == "K":
            state = NEXT[state, ROLE[codes[place]]]
        elif edit != "D":
            state = "a" if state == "u" else "u"
            role = {"u": "user", "a": "assistant"}[state]
        found.append((place, EDIT_NAMES[edit], role))
    return found


def _repairs(codes: pd.Series) -> pd.DataFrame:
    # Many conversations look alike in their letters.
    solve = functools.lru_cache(1 << 14)(lightest)
    return pd.DataFrame([cheapest_repair(c, solve) for c in codes], columns=["cost", "audit"])


def _edit_lists(codes: pd.Series, audits: pd.Series) -> pd.Series:
    names = ("place", "edit", "new_role")
    return pd.Series([[dict(zip(names, e)) for e in edited_roles(c, a)] for c, a in zip(codes, audits)])


def _turn_codes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 0 and give each its letter."""
    digest = F.sha2(F.concat_ws("\u0001", F.length("role"), "role", "text"), 256)
    numbered = saved(number_rows(turns, ["id"], ["turn", "role", "text"], "_row").select(
        "id", "turn", "role", "text", (F.col("_row") - 1).alias("place"), digest.alias("_digest")
    ))
    # Only the first of equal turns is looked up by its place, so none of them share a task.
    first = numbered.groupBy("id", "_digest").agg(F.min("place").alias("place")).select(
        "id", "place", F.lit(True).alias("_first")
    )
    rows = numbered.drop("_digest").join(
        first.withColumnRenamed("id", "_id").withColumnRenamed("place", "_place"),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("place") == F.col("_place")), "left",
    )
    filled = F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    role = F.substring("role", 1, 1)
    kind = F.when(role.isin("s", "u", "a"), role).otherwise("x")

    def coded(fault: str | None) -> Column:
        return F.translate(kind, CODES[None], CODES[fault])

    code = (
        F.when(filled == "", coded("blank")).when(F.col("_first").isNull(), coded("duplicate"))
        .when(~F.substring(filled, -1, 1).isin(".", "!", "?"), coded("truncated")).otherwise(kind)
    )
    return rows.select("id", "turn", "role", "text", "place", code.alias("code"))


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda p: p["text"]), "")


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them by the cheapest edits.

    Returns a report with one row for each conversation, and the edits, one row each. The turns
    of a conversation are ordered by number (nulls first), then role and text.

    Report: the id; gaps (turn numbers missing between the first and the last); blank, duplicate
    and truncated turns, each turn counted once, by the first of these faults it has; illegal
    (neighbours that may not follow one another); cost; audit, the initials of the edits in order.
    A turn is blank without a visible character, duplicate if an earlier one has its role and
    text, truncated if it doesn't end with `.`, `!` or `?`.

    Edits: the id, step (from 0), edit (keep, relabel, delete or insert), role and text
    afterwards. Keeping is free, a new role costs 1, a deletion 2, an inserted empty turn 5, and a
    truncated turn that stays 5 more. Blank and duplicate turns have to go. Of equally cheap
    repairs the one with the alphabetically first audit is taken.

    A null role or text counts as a single blank, which is no role that may stay; null ids are
    one conversation; rows that repeat a turn are duplicates; an empty table gives empty tables.
    """
    repair = F.pandas_udf(_repairs, "cost bigint, audit string")
    edit_list = F.pandas_udf(_edit_lists, "array<struct<place:bigint,edit:string,new_role:string>>")
    rows = _turn_codes(turns.select(
        turns[id_column].alias("id"), turns[turn_column].cast("long").alias("turn"),
        F.coalesce(turns[role_column], F.lit(" ")).alias("role"),
        F.coalesce(turns[text_column], F.lit(" ")).alias("text"),
    ))
    # A letter for each turn, so that even the longest conversation is a short text.
    stretch = F.floor(F.col("place") / (1 << 16))
    codes = saved(
        rows.groupBy("id", stretch.alias("_part")).agg(
            _joined(F.struct("place", F.col("code").alias("text"))).alias("text"),
            F.min("turn").alias("low"), F.max("turn").alias("high"), F.min("place").alias("place"),
        ).groupBy("id").agg(
            _joined(F.struct("place", "text")).alias("codes"), F.min("low").alias("low"), F.max("high").alias("high"),
        ).withColumn("_repair", repair("codes"))
    )
    numbers = rows.groupBy("id", "turn").agg(F.lit(1).alias("_one")).groupBy("id").agg(F.count("turn").alias("turns"))
    roles = F.translate("codes", "".join(CODES[f] for f in CODES if f), "suax" * 3)
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    faults = [
        F.regexp_count("codes", F.lit(f"[{CODES[fault]}]")).cast("long").alias(fault)
        for fault in ("blank", "duplicate", "truncated")
    ]
    report = codes.join(
        numbers.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))
    ).select(
        F.col("id").alias(id_column),
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps"), *faults,
        (F.length("codes") - 1 - legal).cast("long").alias("illegal"), "_repair.cost", "_repair.audit",
    )
    steps = codes.select(
        F.col("id").alias("_id"), F.posexplode(edit_list("codes", "_repair.audit")).alias("step", "_e")
    ).select("_id", "step", F.col("_e.place").alias("_place"), "_e.edit", "_e.new_role")
    edits = steps.join(
        rows, F.col("id").eqNullSafe(F.col("_id")) & (F.col("place") == F.col("_place")), "left"
    ).select(
        F.col("_id").alias(id_column), "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return report, edits
