"""What the loss of one state would cost a process whose next step depends only on the current one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def removal_effects(moves: DataFrame, state: str) -> DataFrame:
    """The share of successes that would be lost if every move to a state failed.

    `moves` counts the steps of all paths: ``starts`` (whether it is a path's first one),
    ``origin`` (the state it leaves, else null), `state` (the one it enters), ``moves``, and
    ``reached``, how many of these paths end there in success.  Null is a state of its own.
    Returns `state`, ``removal_effect`` and ``reached``, the successes overall; no rows where
    there are none.  One task holds a matrix of all states, so they should be at most a few thousand.

    Of the successes, those lost are the ones that ever visit the state: the chance to get
    there at all times the chance of success from there.
    """
    columns = ["starts", "origin", state, "moves", "reached"]
    kind = moves.schema[state].dataType
    schema = T.StructType([T.StructField(state, kind), T.StructField("removal_effect", T.DoubleType()),
                           T.StructField("reached", T.LongType())])

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=columns), *parts])
        reached = int(rows["reached"].sum())
        if not reached:
            return
        names = list(dict.fromkeys(None if pd.isna(v) else v for v in rows[state]))
        at = {name: i for i, name in enumerate(names)}
        starts, success, steps = np.zeros(len(names)), np.zeros(len(names)), np.zeros((len(names), len(names)))
        for first, origin, to, n, won in rows[columns].itertuples(index=False):
            to = at[None if pd.isna(to) else to]
            success[to] += won
            if first:
                starts[to] += n
            else:
                steps[at[None if pd.isna(origin) else origin], to] += n
        visits = starts + steps.sum(axis=0)
        expected = np.linalg.inv(np.eye(len(names)) - steps / visits[:, None])  # visits to a state, from each state
        wins = expected @ (success / visits)
        begin = starts / starts.sum()
        met = (begin @ expected) / np.diag(expected)
        yield pd.DataFrame({state: pd.Series(names, dtype=object), "removal_effect": met * wins / (begin @ wins),
                            "reached": reached})

    return moves.select(*columns).repartition(1).mapInPandas(solve, schema)
