"""Repair of chat turns to a legal order of roles, at least cost, and their rendering.

A legal conversation starts with one system turn or with the user; then user and assistant
alternate. Turns out of order are repaired by dynamic programming over the automaton of
legal turns. Each turn may keep its role, take another (``RELABEL``), join the turn before
it (``MERGE``), or follow an empty turn that is put in before it (``INSERT``). The cheapest
sequence wins.

Turns are ordered by ``turn``; the whole table is range-partitioned in that order, so even
a conversation with a third of all turns is spread over many tasks. How a run of turns
changes the cost from each state to each other is a small matrix, and matrices of
consecutive runs combine by addition and minimum. So every task first sums up its part of
the conversations it shares with its neighbours, their states at the borders are settled
from one matrix per task, and each task then repairs its own turns.

Defined results: a NULL or unknown role has no cost for any new role. NULL turn numbers come
first, NULL texts are rendered as empty, equal rows keep any order among themselves. Rows
with a NULL ``conv_id`` form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import run_folder

RELABEL, MERGE, INSERT = 2.0, 1.0, 3.0

ROLES = ("system", "user", "assistant")
#: The role of the last turn so far; before the first turn there is none.
START = len(ROLES)
LEGAL = {(START, 0), (START, 1), (0, 1), (1, 2), (2, 1)}
UNKNOWN = len(ROLES)

REPAIRED_SCHEMA = (
    "conv_id long, turn long, role string, text string, new_role string, inserted string, merged boolean, cost double"
)


def _step_costs() -> tuple[np.ndarray, np.ndarray]:
    """Cost of each turn role from each state to each new role, and the empty turn this takes."""
    costs = np.full((len(ROLES) + 1, START + 1, START + 1), np.inf)
    inserted = np.full((START + 1, START + 1), -1)
    for state in range(START + 1):
        for new in range(len(ROLES)):
            ways = [(0.0, -1)] if (state, new) in LEGAL else []
            ways += [(MERGE, -1)] if state == new else []
            ways += [(INSERT, x) for x in range(len(ROLES)) if {(state, x), (x, new)} <= LEGAL]
            if ways:
                move, inserted[state, new] = min(ways)
                for role in range(len(ROLES) + 1):
                    costs[role, state, new] = move + (0.0 if role in (new, UNKNOWN) else RELABEL)
    return costs, inserted


COSTS, INSERTED = _step_costs()


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least cost from state to state over two consecutive runs of turns."""
    return (a[:, :, None] + b[None]).min(1)


def run_matrix(roles: Sequence[int]) -> np.ndarray:
    """Least cost from state to state over a run of turns."""
    steps = COSTS[np.asarray(roles)]
    while len(steps) > 1:
        odd = steps[len(steps) // 2 * 2 :]
        pairs = (steps[0 : len(steps) // 2 * 2 : 2, :, :, None] + steps[1::2, None]).min(2)
        steps = np.concatenate([pairs, odd])
    return steps[0]


def states_between(matrices: Sequence[np.ndarray], first: int = START, last: int | None = None) -> list[int]:
    """Cheapest states after each of consecutive runs, from ``first`` to any or a given last one."""
    cost, back = np.where(np.arange(START + 1) == first, 0.0, np.inf), []
    for matrix in matrices:
        reach = cost[:, None] + matrix
        back.append(reach.argmin(0))
        cost = reach.min(0)
    states = [int(cost.argmin()) if last is None else last]
    for step in reversed(back[1:]):
        states.append(int(step[states[-1]]))
    return states[::-1]


def _role_numbers(roles: pd.Series) -> np.ndarray:
    return roles.map({r: i for i, r in enumerate(ROLES)}).fillna(UNKNOWN).to_numpy(int)


def _borders(rows: pd.DataFrame) -> pd.DataFrame:
    """Matrices of the first and the last conversation of a block, which others may share."""
    key = rows.conv_id.fillna(-1 << 63)
    found = []
    for conv in dict.fromkeys([key.iat[0], key.iat[-1]]):
        matrix = run_matrix(_role_numbers(rows.role[key == conv]))
        found.append((int(rows.block.iat[0]), int(conv), matrix.ravel().tolist()))
    return pd.DataFrame(found, columns=["block", "conv", "matrix"])


def _settled(borders: Iterable[tuple[int, int, Sequence[float]]]) -> dict[tuple[int, int], tuple[int, int]]:
    """States before and after each block's part of a conversation that spans several blocks."""
    parts: dict[int, list[tuple[int, np.ndarray]]] = {}
    for block, conv, matrix in sorted(borders):
        parts.setdefault(conv, []).append((block, np.reshape(matrix, (START + 1, START + 1))))
    out = {}
    for conv, runs in parts.items():
        if len(runs) > 1:
            after = states_between([m for _, m in runs])
            for (block, _), before, end in zip(runs, [START, *after], after, strict=False):
                out[block, conv] = before, end
    return out


def _repair(rows: pd.DataFrame, settled: dict[tuple[int, int], tuple[int, int]]) -> pd.DataFrame:
    block = int(rows.block.iat[0])
    roles = _role_numbers(rows.role)
    states, before = np.empty(len(rows), int), np.empty(len(rows), int)
    keys = rows.conv_id.fillna(-1 << 63).to_numpy(np.int64)
    edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    for a, b in zip(edges, edges[1:], strict=False):
        first, last = settled.get((block, int(keys[a])), (START, None))
        states[a:b] = states_between(COSTS[roles[a:b]], first, last)
        before[a], before[a + 1 : b] = first, states[a : b - 1]
    names = np.array([*ROLES, None], object)
    return rows.assign(
        new_role=names[states],
        inserted=names[INSERTED[before, states]],
        merged=(before == states),
        cost=COSTS[roles, before, states],
    ).drop(columns=["block"])


def repair_roles(turns: DataFrame) -> DataFrame:
    """Add ``new_role``, ``inserted``, ``merged`` and ``cost`` to turns (conv_id, turn, role, text).

    ``inserted`` is the role of an empty turn that comes before this one; ``merged`` says
    that the turn continues the one before it.
    """
    spark, order = turns.sparkSession, ["conv_id", "turn", "role", "text"]
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"]
    folder = run_folder(spark, "chat_repair")
    ordered = turns.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumns({"block": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    def in_order(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values("place", ignore_index=True).drop(columns=["place"])

    narrow = blocks.select("conv_id", "role", "block", "place").groupBy("block")
    borders = narrow.applyInPandas(lambda rows: _borders(in_order(rows)), "block int, conv long, matrix array<double>")
    # At most two rows per block, and as many blocks as the range partitioning made.
    settled = _settled([tuple(r) for r in borders.collect()])
    return blocks.groupBy("block").applyInPandas(lambda rows: _repair(in_order(rows), settled), REPAIRED_SCHEMA)


def render(repaired: DataFrame) -> DataFrame:
    """Add ``rendered``: the turn's part of the conversation as training text.

    The parts of a conversation in order give its whole text.
    """
    def opened(role):
        return F.concat(F.lit("<|"), role, F.lit("|>\n"))

    empty = F.coalesce(F.concat(opened(F.col("inserted")), F.lit("\n")), F.lit(""))
    start = F.when(F.col("merged"), "").otherwise(F.concat(empty, opened(F.col("new_role"))))
    return repaired.withColumn("rendered", F.concat(start, F.coalesce("text", F.lit("")), F.lit("\n")))
