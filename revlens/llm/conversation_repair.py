"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns by turns, the
assistant's last. The cheapest edits that lead there are found by iterative-deepening A*: depth-first
search under a rising bound on the cost, which tries edits in alphabetical order, remembers with
how much cost left a state has failed, and takes the first path that is accepted.

Long conversations are cut: their texts into stretches of turn numbers, each handled on its own,
and their edits into pieces that are searched for every way to enter and leave them.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

WHITE_SPACE = " \t\n\v\f\r"
STRETCH = 256  # turn numbers in a stretch
PIECE = 64  # turns that one search covers

# What the turns so far end in. A conversation may end at the start (no turns) or after an answer.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
SOUND = (START, AFTER_ASSISTANT)
_NEXT = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
_AFTER = {"user": AFTER_USER, "assistant": AFTER_ASSISTANT}
DELETE, INSERT, CHANGE_ROLE, LEAVE_CUT = 3, 2, 2, 1  # costs; keeping a whole turn is free


def _edits(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits in alphabetical order: letter, cost, turns used up, state afterwards.

    ``turn`` is the initial of its role (o for others), a capital if its text is cut off; x for
    a turn that must go, and empty after the last one.
    """
    role, cut = _NEXT[state], LEAVE_CUT * turn.isupper()
    after = AFTER_SYSTEM if turn in ("s", "S") and state == START else _AFTER[role]
    found = [("D", DELETE, 1, state)] if turn else []
    found.append(("I", INSERT, 0, _AFTER[role]))
    if turn and turn.lower() == role[0] or after == AFTER_SYSTEM:
        found.append(("K", cut, 1, after))
    if turn and turn != "x":
        found.append(("R", CHANGE_ROLE + cut, 1, _AFTER[role]))
    return found


_EDITS = {(turn, state): _edits(turn, state) for turn in ["", *"xsuaoSUAO"] for state in range(4)}
_LEAST = {"x": DELETE, "o": CHANGE_ROLE, "O": CHANGE_ROLE + LEAVE_CUT, "S": LEAVE_CUT, "U": LEAVE_CUT, "A": LEAVE_CUT}


@lru_cache(maxsize=200_000)
def _search(turns: str, start: int, goals: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from ``start`` to one of ``goals``; None if there are none.

    Turns are only inserted after the last one where no others follow (``last``).
    """
    least = [0]  # cost that the turns from each place on have at least
    for turn in reversed(turns):
        least.append(least[-1] + _LEAST.get(turn, 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def reaches(at: int, state: int, left: int) -> bool:
        if at == len(turns):
            if state in goals:
                return True
            if not last:
                return False
        if failed.get((at, state), -1) >= left:
            return False
        for letter, cost, used, after in _EDITS[turns[at : at + 1], state]:
            if cost + least[at + used] <= left:
                path.append(letter)
                if reaches(at + used, after, left - cost):
                    return True
                path.pop()
        failed[at, state] = left
        return False

    # Deleting every turn and inserting two reaches whatever can be reached without a system turn.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        if reaches(0, start, bound):
            return bound, "".join(path)
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound, the first in ASCII order.

    One letter a turn (see ``_edits``). D deletes, I inserts, K keeps and R changes the role.
    """
    ends = {START: (0, 0, None)}  # by state: cost, place in ASCII order among the paths, path
    for at in range(0, max(len(turns), 1), PIECE):
        last = at + PIECE >= len(turns)
        paths = []
        for state, (cost, order, path) in ends.items():
            for goals in [SOUND] if last else [(goal,) for goal in range(4)]:
                if found := _search(turns[at : at + PIECE], state, goals, last):
                    paths.append((cost + found[0], (order, found[1]), goals[0], path))
        # No path is the beginning of another, so their order so far decides.
        orders = {key: place for place, key in enumerate(sorted({key for _, key, _, _ in paths}))}
        ends = {}
        for cost, key, goal, path in sorted(paths, key=lambda p: p[:2]):
            ends.setdefault(goal, (cost, orders[key], (key[1], path)))
    cost, _, path = ends[START]
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return cost, "".join(reversed(letters))


def _scripts(edits: str, stretches: list[str]) -> list[str]:
    """The edits of each stretch with their roles; inserted turns go with the turn after them.

    D deletes a turn, K keeps it, U and A make it the user's or the assistant's; u and a insert one.
    """
    scripts, script, state, at, taken = [], [], START, 0, 0
    for place, letter in enumerate(edits):
        role = _NEXT[state]
        if letter != "I":
            turn, taken = stretches[at][taken].lower(), taken + 1
        if letter == "K" and turn == "s":
            state = AFTER_SYSTEM
        elif letter != "D":
            state = _AFTER[role]
        script.append({"I": role[0], "R": role[0].upper()}.get(letter, letter))
        if taken == len(stretches[at]) and at < len(stretches) - 1:
            scripts.append("".join(script))
            script, at, taken = [], at + 1, 0
    return [*scripts, "".join(script)]


def _turns(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(
        "conv_id",
        # Null turns come first.
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).alias("stretch"),
        F.struct("turn", role.alias("role"), text.alias("text")).alias("said"),
        F.sha2(F.concat_ws("\0", F.length(role).cast("string"), role, text), 256).alias("digest"),
    )
    end = F.rtrim(F.col("said.text"), F.lit(WHITE_SPACE))
    return rows.withColumns({"blank": end == "", "cut": ~F.right(end, F.lit(1)).isin(".", "!", "?")})


def _stretches(turns: DataFrame) -> DataFrame:
    """One row per stretch of a conversation: its turns in order and a letter for each."""
    rows = _turns(turns)
    earlier = Window.partitionBy("conv_id", "digest")
    repeats = (
        rows.select("conv_id", "stretch", "digest")
        .distinct()
        .withColumn("first", F.min("stretch").over(earlier))
        .where("stretch > first")
        .groupBy("conv_id", "stretch")
        .agg(F.collect_list("digest").alias("old"))
    )
    same = Window.partitionBy("conv_id", "stretch", "digest").orderBy("said")
    copied = rows.repartition("conv_id", "stretch").withColumn("again", F.row_number().over(same) > 1)
    lines = F.sort_array(F.collect_list(F.struct("said", "again", "blank", "cut", "digest")))
    grouped = copied.groupBy("conv_id", "stretch").agg(lines.alias("lines")).join(repeats, ["conv_id", "stretch"], "left")

    def again(line: Column) -> Column:
        return line.again | F.coalesce(F.array_contains("old", line.digest), F.lit(False))

    def fault(line: Column) -> Column:
        return F.when(line.blank, "b").when(again(line), "d").when(line.cut, "t").otherwise("-")

    def initial(line: Column) -> Column:
        first = F.left(line.said.role, F.lit(1))
        return F.when(first.isin("s", "u", "a"), first).otherwise("o")

    return grouped.select(
        "conv_id",
        "stretch",
        F.transform("lines", lambda line: line.said).alias("turns"),
        F.array_join(F.transform("lines", fault), "").alias("faults"),
        F.array_join(F.transform("lines", initial), "").alias("initials"),
    )


def _repair(initials: list[str], faults: list[str]) -> tuple[int, str, list[str]]:
    """Cost, edits and scripts of one conversation, given its stretches' initials and faults."""
    stretches = [
        "".join("x" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(*pair))
        for pair in zip(initials, faults)
    ]
    cost, edits = cheapest_edits("".join(stretches))
    return cost, edits, _scripts(edits, stretches)


def _plan(initials: Column, faults: Column) -> Column:
    @F.pandas_udf("cost long, audit string, scripts array<string>")
    def plan(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_repair, initials, faults), columns=["cost", "audit", "scripts"])

    return plan(initials, faults)


def _plans(stretches: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the edits that repair it."""
    facts = stretches.select(
        "conv_id",
        F.struct("stretch", "initials", "faults").alias("part"),
        F.array_min("turns.turn").alias("first"),
        F.array_max("turns.turn").alias("last"),
        F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("numbers"),
    )
    # The rows are small but each is searched: a fixed number of partitions keeps them spread out.
    spread = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = facts.repartition(spread, "conv_id").groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    initials, faults = F.array_join("parts.initials", ""), F.array_join("parts.faults", "")
    followed = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return whole.select(
        "conv_id",
        "gaps",
        *[
            F.regexp_count(faults, F.lit(letter)).cast("long").alias(name)
            for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))
        ],
        (F.length(initials) - 1 - followed).cast("long").alias("illegal"),
        "parts.stretch",
        _plan("parts.initials", "parts.faults").alias("plan"),
    ).select("*", "plan.*").drop("plan")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the cheapest edits that mend it, and the result.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number (null first), equal numbers by role and text. A null role or text counts as one
    space. Roles count by their initial. An empty table gives two empty ones.

    The first table has a row per conversation: gaps (numbers missing between its first and
    last), how many of its turns are blank, duplicate (role and text seen before) or else truncated
    (no full stop, exclamation or question mark at the end), illegal (neighbours that may not
    follow each other), cost, and audit, a letter per edit: D deletes a turn (blank and duplicate
    ones always), I inserts an empty one, K keeps one, R makes it the user's or the assistant's.

    The second has the turns that result, by stretch: conv_id, stretch and turns, an array of
    role and text. Stretches follow each other by number; one that lost all its turns is empty.
    """
    stretches = cut_lineage(_stretches(turns))
    plans = cut_lineage(_plans(stretches))
    scripts = plans.select("conv_id", F.explode(F.arrays_zip("stretch", "scripts")).alias("part"))
    scripts = scripts.select("conv_id", "part.stretch", F.col("part.scripts").alias("script"))

    def edit(letter: Column, place: Column) -> Column:
        # Capitals up to here are the stretch's own turns.
        own = F.length(F.translate(F.substring("script", F.lit(1), place + 1), "ua", "")) - 1
        turn = F.get("turns", own)
        return F.struct(
            letter.alias("edit"),
            F.when(letter == "K", turn.role).when(F.lower(letter) == "u", "user").otherwise("assistant").alias("role"),
            F.when(letter.isin("u", "a"), "").otherwise(turn.text).alias("text"),
        )

    edited = F.transform(F.regexp_extract_all("script", F.lit("."), F.lit(0)), edit)
    kept = F.transform(F.filter(edited, lambda e: e.edit != "D"), lambda e: F.struct(e.role.alias("role"), e.text.alias("text")))
    repaired = stretches.join(scripts, ["conv_id", "stretch"]).select("conv_id", "stretch", kept.alias("turns"))
    return plans.drop("stretch", "scripts"), repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written as ``role:text`` on lines of their own."""
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)), "\n")
    parts = repaired.where(F.size("turns") > 0).select("conv_id", F.struct("stretch", lines.alias("lines")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", F.sha2(F.array_join("parts.lines", "\n"), 256).alias("repaired_sha256"))
