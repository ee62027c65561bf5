"""Markov chain projection of a population over a small, fixed set of states."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def project_states(
    transitions: DataFrame, states: Sequence[str], steps: int
) -> DataFrame:
    """Return the ``expected`` population of each ``state`` at every ``step`` from 0 through ``steps``.

    ``transitions`` has one ``count`` per ``state`` and ``next_state``; rows with a null ``next_state`` give
    the initial population. Its size depends only on the number of states, so it is safe to collect.
    A state with no outgoing transitions is treated as absorbing.
    """
    counts = {
        (row.state, row.next_state): row["count"] for row in transitions.collect()
    }
    population = np.array(
        [counts.get((state, None), 0) for state in states], dtype=float
    )
    count_matrix = np.array(
        [
            [counts.get((state, next_state), 0) for next_state in states]
            for state in states
        ],
        dtype=float,
    )
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)

    projection = []
    for step in range(steps + 1):
        projection += [
            {"step": step, "state": state, "expected": size}
            for state, size in zip(states, population)
        ]
        population = population @ transition_matrix
    schema = "step int, state string, expected double"
    return transitions.sparkSession.createDataFrame(
        pa.Table.from_pylist(projection), schema
    )
