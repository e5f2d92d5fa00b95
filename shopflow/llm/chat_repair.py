"""Chats in a legal order of roles, repaired at the least cost, and rendered.

A legal chat may open with a system turn and then alternates between user and
assistant, whose turn comes last. Each given turn either keeps its role, is
relabelled, or merges into the turn before it, and empty turns can be put in
between. The states of the automaton are the role of the last turn, so what a
stretch of turns can cost is a small matrix from states to states. Matrices of
stretches multiply by sums and minima: long chats are cut into stretches that are
solved apart, once the best states at their borders are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.groups import numbered, unit_tables

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, GUESS, INSERT = 1.0, 2.0, 0.5, 3.0
#: Most turns that are solved at once.
STRETCH = 4096

Step = tuple[float, str, tuple[int, ...]]


@lru_cache(maxsize=None)
def steps(role: str) -> list[list[Step]]:
    """For a turn of ``role``, from each state to each: cost, action and the empty turns before it.

    A role that is none of the three can become any of them for ``GUESS``.
    """
    never: Step = (np.inf, "", ())
    table = [[never] * 4 for _ in range(4)]
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            change = 0.0 if ROLES[after] == role else RELABEL if role in ROLES[1:] else GUESS
            label = "relabel" if change else "keep"
            ways = [(change, label, ())] if after in NEXT[before] else []
            if before == after:
                ways.append((MERGE + change, "merge", ()))
            ways += [(INSERT + change, label, (empty,)) for empty in NEXT[before] if after in NEXT[empty]]
            table[before][after] = min(ways, default=never, key=lambda way: way[0])
    return table


@lru_cache(maxsize=None)
def _costs(role: str) -> np.ndarray:
    return np.array([[step[0] for step in row] for row in steps(role)])


def closing(state: int) -> float:
    """The cost of ending in ``state``: only an assistant's turn, or no turn at all, may be last."""
    return {START: 0.0, ASSISTANT: 0.0, USER: INSERT, SYSTEM: 2 * INSERT}[state]


def path(roles: list[str], entry: int, ends: np.ndarray) -> tuple[list[int], float]:
    """The cheapest states after each turn from ``entry``, where ``ends`` adds the cost of the last state."""
    cost, back = np.full(4, np.inf), []
    cost[entry] = 0
    for role in roles:
        every = cost[:, None] + _costs(role)
        back.append(every.argmin(axis=0))
        cost = every.min(axis=0)
    state = int((cost + ends).argmin())
    total, states = float((cost + ends)[state]), [state]
    for came in reversed(back[1:]):
        states.append(int(came[states[-1]]))
    return states[::-1], total


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each stretch costs from every state to every state."""
    for turns in unit_tables(batches):
        total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
        for role in turns.column("role").to_pylist():
            total = (total[:, :, None] + _costs(role)[None]).min(axis=1)
        yield pa.RecordBatch.from_arrays(
            [turns.column("chat")[:1].combine_chunks(), turns.column("stretch")[:1].combine_chunks(),
             pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["chat", "stretch", "costs"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which each stretch of a chat begins and ends."""
    for chat in unit_tables(batches):
        matrices = np.array(chat.column("costs").to_pylist()).reshape(-1, 4, 4)
        cost, back = np.array([0, np.inf, np.inf, np.inf]), []
        for matrix in matrices:
            back.append((cost[:, None] + matrix).argmin(axis=0))
            cost = (cost[:, None] + matrix).min(axis=0)
        states = [int((cost + [closing(s) for s in range(4)]).argmin())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        states, last = states[::-1], [False] * (len(matrices) - 1) + [True]
        yield pa.RecordBatch.from_arrays(
            [chat.column("chat").combine_chunks(), chat.column("stretch").combine_chunks(),
             pa.array(states[:-1], pa.int32()), pa.array(states[1:], pa.int32()), pa.array(last)],
            ["chat", "stretch", "entry", "exit", "last"])


def _turn(role: int, text: str = "") -> str:
    return f"<|{ROLES[role]}|>\n{text}"


_OVER = "<|end|>\n"


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in unit_tables(batches):
        state, last = turns.column("entry")[0].as_py(), turns.column("last")[0].as_py()
        roles, texts = turns.column("role").to_pylist(), turns.column("text").to_pylist()
        ends = np.full(4, np.inf)
        ends[turns.column("exit")[0].as_py()] = 0
        states, actions, costs, parts = path(roles, state, ends)[0], [], [], []
        for role, text, after in zip(roles, texts, states):
            cost, action, empty = steps(role)[state][after]
            text = (text or "").replace("<|", "< |")
            opening = _OVER * (state != START) + "".join(_turn(e) + _OVER for e in empty)
            parts.append("\n" + text if action == "merge" else opening + _turn(after, text))
            actions.append("insert" if empty else action)
            costs.append(cost)
            state = after
        if last:
            missing = {USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}.get(state, ())
            parts[-1] += _OVER + "".join(_turn(m) + _OVER for m in missing)
            costs[-1] += closing(state)
        yield pa.RecordBatch.from_arrays(
            [turns.column(c).combine_chunks() for c in ("conv_id", "turn", "stretch")]
            + [pa.array(range(len(roles)), pa.int64()), pa.array([ROLES[s] for s in states]), pa.array(actions),
               pa.array(costs, pa.float64()), pa.array(parts)],
            ["conv_id", "turn", "stretch", "place", "role", "action", "cost", "rendered"])


def repaired_chats(turns: DataFrame) -> DataFrame:
    """Every turn with its repaired role and its part of the rendered chat.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. Turns
    follow each other by ``turn`` (nulls last), then role and a hash of the text; ``stretch`` and
    ``place`` number them in that order. ``action`` is keep, relabel, merge, or insert
    if empty turns come before; ``cost`` sums to the least cost of the chat. The
    ``rendered`` parts of a chat, joined in order, are its whole text; the opening of a
    marker inside a text is broken by a space. A null text counts as empty, a null
    or unknown role takes whatever role is cheapest, and repeated rows are turns each.
    Rows without ``conv_id`` are one chat.
    """
    role = F.lower(F.trim(F.coalesce(F.col("role").cast("string"), F.lit("?"))))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.col("text").cast("string"),
                         F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("chat"))
    turns = numbered(turns, "chat", [F.asc_nulls_last("turn"), F.col("role"), F.xxhash64("text")], "number")
    turns = turns.withColumn("stretch", F.expr(f"number div {STRETCH}"))
    unit = F.concat_ws("/", "chat", "stretch").alias("unit")

    roles = turns.select(unit, "chat", "stretch", "number", "role")
    summaries = (roles.repartition("unit").sortWithinPartitions("unit", "number")
                 .mapInArrow(_summaries, "chat string, stretch long, costs array<double>"))
    borders = (summaries.repartition("chat").sortWithinPartitions("chat", "stretch")
               .mapInArrow(_borders, "chat string, stretch long, entry int, exit int, last boolean"))
    whole = turns.join(borders, ["chat", "stretch"]).select(unit, *turns.columns, "entry", "exit", "last")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.repartition("unit").sortWithinPartitions("unit", "number").mapInArrow(
        _rendered, f"conv_id {kind}, turn long, stretch long, place long, role string, action string, cost double, rendered string")
