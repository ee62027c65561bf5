"""Colley ratings: wins and losses adjusted for strength of schedule.

Within a competition, the ratings satisfy the following equation for every team::

    (2 + wins + losses) * rating - sum of the opponent's rating in each match = 1 + (wins - losses) / 2

The system is sparse, symmetric and diagonally dominant, so it can be solved by the conjugate gradient
method, and each rating's error is at most half of the largest residual. All competitions are solved together
using the Chronopoulos and Gear (1989) variant, which needs one pass over the head-to-head records and one
global aggregation per iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import release_staged, stage

# The residual does not decrease monotonically. Fail after this many consecutive iterations without a new minimum.
_PATIENCE = 25
_STATE_COLUMNS = ("wins", "losses", "rating", "residual", "direction", "image")


class ConvergenceError(ArithmeticError):
    """Raised when the residual stops decreasing before it reaches the tolerance."""


def _aggregate_head_to_head(matches: DataFrame, competition_col: str) -> DataFrame:
    """Count the ``wins`` and ``losses`` of each ``team`` against each ``opponent``."""
    team_results = F.array(
        F.struct(
            F.col("winner").alias("team"),
            F.col("loser").alias("opponent"),
            F.lit(True).alias("won"),
        ),
        F.struct(
            F.col("loser").alias("team"),
            F.col("winner").alias("opponent"),
            F.lit(False).alias("won"),
        ),
    )
    return (
        matches.select(competition_col, F.inline(team_results))
        .groupBy(competition_col, "team", "opponent")
        .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"))
    )


def _with_pull(
    teams: DataFrame, head_to_head: DataFrame, competition_col: str
) -> DataFrame:
    """Add ``pull``, the off-diagonal term of the matrix-vector product.

    For each team, this is the sum over its matches of the opponent's Jacobi-preconditioned residual
    (the residual divided by the diagonal entry).
    """
    num_matches = F.col("wins") + F.col("losses")
    scaled_residual = F.col("residual") / (2 + num_matches)
    opponents = teams.select(
        competition_col,
        F.col("team").alias("opponent"),
        scaled_residual.alias("scaled"),
    )
    contributions = lookup_join(head_to_head, opponents, [competition_col, "opponent"])
    return (
        contributions.select(
            competition_col, "team", (num_matches * F.col("scaled")).alias("pull")
        )
        .unionByName(
            teams.select(competition_col, "team", *_STATE_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy(competition_col, "team")
        .agg(*(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "pull")))
    )


def colley_ratings(
    matches: DataFrame, competition_col: str, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``team``'s ``wins``, ``losses`` and ``rating`` per competition from ``winner``/``loser`` rows.

    Raises ``ConvergenceError`` unless every rating converges to within ``tolerance`` of the exact solution.
    """
    wins, losses, rating, residual, direction, direction_product = map(
        F.col, _STATE_COLUMNS
    )
    scaled_residual = residual / (2 + wins + losses)
    residual_product = residual - F.col("pull")
    metric_exprs = [
        F.max(F.abs(residual)).alias("worst"),
        F.sum(residual * scaled_residual).alias("error"),
        F.sum(residual_product * scaled_residual).alias("curvature"),
    ]
    head_to_head = stage(_aggregate_head_to_head(matches, competition_col))
    team_totals = head_to_head.groupBy(competition_col, "team").agg(
        F.sum(wins).alias("wins"), F.sum(losses).alias("losses")
    )
    initial_state = {
        "rating": F.lit(0.5),
        "residual": (wins - losses) / 2,
        "direction": F.lit(0.0),
        "image": F.lit(0.0),
    }
    staged = teams = team_totals.withColumns(initial_state)
    if head_to_head.isEmpty():
        return teams.select(competition_col, "team", wins, losses, rating)
    error = math.inf
    min_error = math.inf
    step_size = 1.0
    stalled_iterations = 0
    while stalled_iterations < _PATIENCE:
        observation = Observation()
        previous_staged = staged
        staged = stage(
            _with_pull(teams, head_to_head, competition_col).observe(
                observation, *metric_exprs
            )
        )
        release_staged(previous_staged)
        metrics = observation.get
        if metrics["worst"] <= 2 * tolerance:
            release_staged(head_to_head)
            return staged.select(competition_col, "team", wins, losses, rating)
        beta = metrics["error"] / error
        error = metrics["error"]
        min_error, stalled_iterations = (
            (error, 0) if error < min_error else (min_error, stalled_iterations + 1)
        )
        step_size = error / (metrics["curvature"] - beta * error / step_size)
        direction_update = {
            "direction": scaled_residual + beta * direction,
            "image": residual_product + beta * direction_product,
        }
        solution_update = {
            "rating": rating + step_size * direction,
            "residual": residual - step_size * direction_product,
        }
        teams = staged.withColumns(direction_update).withColumns(solution_update)
    raise ConvergenceError(
        f"The ratings came no closer than a squared residual of {min_error:.3g}."
    )
