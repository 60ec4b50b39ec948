"""Repair of conversations whose turns are missing, repeated, empty, cut off or given the wrong role.

A sound conversation is an optional system turn and then user and assistant in turn, ending with the assistant.  The
cheapest edits that make it so follow from each turn's role and fault alone, written as one letter.  Equal letters in a row
form a run; a run is passed in one go by binary powers of the letter's least-cost transition between the four states that a
repaired conversation can be in.  With the costs still to come known at every turn, the edits are then read off in order.
"""

from __future__ import annotations

import functools
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.texts import Memo

VISIBLE = r"[^\x20\x09-\x0D]"
WHOLE = r"[.!?][\x20\x09-\x0D]*\z"
LEGAL_PAIRS = ("su", "ua", "au")
# States: nothing yet, after system, after user, after assistant.  FOLLOWS is the turn that can be added in each.
FOLLOWS = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
FINISHED = (0, 3)
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 40
GONE = "x"  # a turn that has to be deleted; others are the role's first letter, a capital if the turn is cut off


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-cost product: the costs of ``a`` followed by ``b``."""
    return np.minimum((a[..., :, :, None] + b[None, :, :]).min(-2), NEVER)


def edits_of(letter: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's letter, its cost and the next state."""
    out = [("D", DELETE, state)]
    if letter != GONE:
        extra = TRUNCATED if letter.isupper() else 0
        if (state, letter.lower()) in KEPT:
            out.append(("K", extra, KEPT[state, letter.lower()]))
        out.append(("R", REROLE + extra, FOLLOWS[state][1]))
    return out


def _inserts() -> np.ndarray:
    """Costs of getting from state to state by new turns alone."""
    one = np.full((4, 4), NEVER)
    np.fill_diagonal(one, 0)
    for state, (_, after) in enumerate(FOLLOWS):
        one[state, after] = min(one[state, after], INSERT)
    return _then(_then(one, one), one)


@functools.lru_cache(maxsize=None)
def power(letter: str, doublings: int) -> np.ndarray:
    """Costs of passing ``2 ** doublings`` turns of one letter, from state to state."""
    if doublings:
        half = power(letter, doublings - 1)
        return _then(half, half)
    one = np.full((4, 4), NEVER)
    for state in range(4):
        for _, cost, after in edits_of(letter, state):
            one[state, after] = min(one[state, after], cost)
    return _then(_inserts(), one)


def _to_come(letter: str, length: int, after: np.ndarray) -> np.ndarray:
    """Costs still to come by state: behind the run, before its last turn, and so on to before its first."""
    out = after[None, :]
    for doublings in range(length.bit_length()):
        out = np.concatenate([out, (out[:, None, :] + power(letter, doublings)[None]).min(-1)])
    return out[:length + 1]


def cheapest_edits(letters: str) -> tuple[int, list[str], list[str]]:
    """The least cost, and for each turn its edits and the roles (first letters) that come of them.

    Edits are D(elete), I(nsert), K(eep) and R(erole).  Of equally cheap ones the first by alphabet are taken.  Turns
    inserted before a turn belong to it, those at the end to the last one.
    """
    runs = [(letter, len(list(own))) for letter, own in groupby(letters)]
    final = np.array([0 if state in FINISHED else NEVER for state in range(4)])
    end = (_inserts() + final).min(1)
    costs = []
    for letter, length in reversed(runs):
        costs.append(_to_come(letter, length, costs[-1][-1] if costs else end))
    state, edits, roles = 0, [], []
    for (letter, length), own in zip(runs, reversed(costs)):
        own = own.tolist()
        for left in range(length, 0, -1):
            edit, role = "", ""
            while not edit or edit[-1] == "I":
                insert = ("I", INSERT + own[left][FOLLOWS[state][1]], FOLLOWS[state][1])
                options = [(x, cost + own[left - 1][after], after) for x, cost, after in edits_of(letter, state)]
                x, _, after = min(o for o in [*options, insert] if o[1] == own[left][state])
                edit += x
                role += "" if x == "D" else "sua"[after - 1]
                state = after
            edits.append(edit)
            roles.append(role)
    while edits and state not in FINISHED:
        role, state = FOLLOWS[state]
        edits[-1] += "I"
        roles[-1] += role
    return int(costs[-1][-1][0]) if costs else 0, edits, roles


_known = Memo(cheapest_edits)


def _repairs(letters: Column) -> Column:
    @F.pandas_udf("cost long, edits array<string>, roles array<string>")
    def repairs(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_known[x] for x in conversations], columns=["cost", "edits", "roles"])
    return repairs.asNondeterministic()(letters)  # else Spark repeats it for each of its fields


def _described(turns: DataFrame) -> DataFrame:
    """Turns in order with their place, fault and letter.  All of it needs one shuffle by conversation."""
    text, role = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = turns.select(F.struct("conv_id").alias("conv"), "turn", role, text)
    in_order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    repeats = Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))
    first = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.row_number().over(repeats) > 1, "duplicate")
             .when(~F.col("text").rlike(WHOLE), "truncated"))
    known = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    rows = rows.select("*", fault.alias("fault"), F.row_number().over(in_order).alias("place"),
                       F.lag("turn").over(in_order).alias("last_turn"),
                       F.concat(F.lag(first).over(in_order), first).alias("pair"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))
    return rows.withColumn("letter", letter)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, edits and roles.

    ``turns`` holds conv_id, turn, role and text.  They are taken by turn, missing numbers first, then by role and text.  A
    turn has one fault: it is blank, or repeats role and text of an earlier one, or doesn't end with one of ``.!?``.
    ``gaps`` counts the numbers missing between the first and last turn, ``illegal`` the neighbours whose roles cannot
    follow each other.  ``audit`` lists the cheapest edits in order, ``edits`` and ``roles`` those of each turn.

    A null role or text counts as one space; null conversation ids form one conversation.  An empty table gives no row.
    """
    rows = _described(turns)

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long")
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "")
    report = rows.groupBy("conv").agg(
        gaps.alias("gaps"), faults("blank"), faults("duplicate"), faults("truncated"),
        F.count_if(~F.col("pair").isin(*LEGAL_PAIRS)).alias("illegal"), letters.alias("letters"))
    return report.withColumn("repair", _repairs(F.col("letters"))).select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost",
        F.array_join("repair.edits", "").alias("audit"), "repair.edits", "repair.roles")


def repaired(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 1, by turn of the original), part, role and text.

    ``report`` is that of :func:`repair_report` for the same turns.  New turns have an empty text; ``part`` orders those
    that share a place.
    """
    report = report.select(F.struct("conv_id").alias("conv"), "edits", "roles")
    own = _described(turns).join(report, "conv").select(
        "conv.conv_id", "place", "role", "text", F.try_element_at("edits", F.col("place")).alias("edit"),
        F.try_element_at("roles", F.col("place")).alias("became"))
    # A deleted turn has no letter among the roles, so its edit is taken out before both are read side by side.
    letters, became = (F.split(c, "") for c in (F.translate("edit", "D", ""), F.col("became")))
    turn = F.posexplode(F.arrays_zip(letters.alias("edit"), became.alias("role"))).alias("part", "new")
    full = F.when(F.col("new.role") == "u", "user").otherwise("assistant")
    return (own.filter("became != ''").select("conv_id", "place", "role", "text", turn)
            .select("conv_id", "place", "part", F.when(F.col("new.edit") == "K", F.col("role")).otherwise(full).alias("role"),
                    F.when(F.col("new.edit") == "I", "").otherwise(F.col("text")).alias("text")))
