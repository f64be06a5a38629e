"""Win probability for each CRM stage, modelled as an absorbing Markov chain."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.events import is_clean_after_change
from leadflow.functions.leads import is_active
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import explode_rows
from leadflow.operators.history import lead_timelines
from leadflow.scale.ordered import Previous, RunningSum
from leadflow.scale.skew import skew_join
from leadflow.storage.scratch import checkpoint

# Chain states. The prefix stops a stage named "won" from colliding with the terminal state.
WON = "won"
CLOSED = "closed"
_STAGE_PREFIX = "stage:"

# A chain with up to this many states is solved as one linear system, of at most 8 MB.
_MAX_DIRECT_STATES = 1000


def stage_win_probability(
    changes: DataFrame, rules: QaRules = DEFAULT_RULES
) -> DataFrame:
    """Return each `stage` with its outgoing transition count (`moves`) and `win_probability`.

    This is the probability of eventually winning under the observed transition frequencies,
    including backward transitions. Changes after a lead's first terminal state are ignored.
    """
    transitions = checkpoint(_count_transitions(changes, rules))
    is_state_change = F.col("origin") != F.col("target")
    endpoints = explode_rows(
        [
            {"state": F.col("target"), "moves": F.lit(0).cast("long")},
            {
                "state": F.when(is_state_change, F.col("origin")),
                "moves": F.col("weight"),
            },
        ]
    )
    stages = (
        transitions.select(endpoints)
        .where(F.col("state").startswith(_STAGE_PREFIX))
        .groupBy("state")
    )
    return (
        stages.agg(F.sum("moves").alias("moves"))
        .join(
            compute_win_probabilities(transitions.where(is_state_change)),
            "state",
            "left",
        )
        .select(
            F.substr("state", F.lit(len(_STAGE_PREFIX) + 1)).alias("stage"),
            "moves",
            zero_if_null("chance").alias("win_probability"),
        )
    )


def compute_win_probabilities(
    moves: DataFrame, max_direct_states: int = _MAX_DIRECT_STATES
) -> DataFrame:
    """Compute the exact probability (`chance`) of reaching `WON` from each `state`; 0 if omitted.

    `moves` has one `weight` per (`origin`, `target`) pair and no self-loops. Stages are free text,
    so the chain may not fit on the driver. Low-degree states are eliminated with joins until it
    does, then back-substituted: each gets the weighted mean probability of its successors.
    """
    eliminated_exits: list[DataFrame] = []
    while _transition_endpoints(moves).distinct().count() > max_direct_states:
        states = checkpoint(_select_min_degree_states(moves))
        eliminated_exits.append(checkpoint(_exit_probabilities(moves, states)))
        moves = checkpoint(_bypass(moves, states, eliminated_exits[-1]))

    probabilities = moves.sparkSession.createDataFrame(
        _solve_absorbing_chain(moves.toArrow())
    )
    for exits in reversed(eliminated_exits):
        solved = probabilities.withColumnRenamed("state", "exit")
        successors = skew_join(exits, solved, ["exit"], spread_by=["state"])
        weighted_mean = F.sum(F.col("share") * F.col("chance")).alias("chance")
        probabilities = checkpoint(
            probabilities.unionByName(successors.groupBy("state").agg(weighted_mean))
        )
    return probabilities


def _count_transitions(changes: DataFrame, rules: QaRules) -> DataFrame:
    """Count transitions from `origin` to `target`; `origin` is null for a lead's initial state."""
    state = (
        F.when(F.col("odoo_won"), WON)
        .when(~is_active(), CLOSED)
        .otherwise(F.concat(F.lit(_STAGE_PREFIX), "odoo_stage"))
    )
    terminal_flag = _is_terminal_state("target").cast("int")
    is_valid = state.isNotNull() & is_clean_after_change(rules)
    timelines = lead_timelines(changes, state.alias("target"), keep=is_valid).scan(
        origin=Previous(F.col("target")), endings=RunningSum(terminal_flag)
    )
    through_first_terminal = timelines.rows.where(F.col("endings") == terminal_flag)
    return through_first_terminal.groupBy("origin", "target").agg(
        F.count("*").alias("weight")
    )


def _is_terminal_state(state: str) -> Column:
    return F.col(state).isin(WON, CLOSED)


def _transition_endpoints(moves: DataFrame) -> DataFrame:
    return moves.select(F.explode(F.array("origin", "target")).alias("state"))


def _select_min_degree_states(moves: DataFrame) -> DataFrame:
    """Select non-terminal states of locally minimal degree.

    They form an independent set, so all can be eliminated at once.
    """
    degrees = (
        _transition_endpoints(moves)
        .where(~_is_terminal_state("state"))
        .groupBy("state")
        .agg(F.struct(F.count("*"), F.xxhash64("state"), "state").alias("rank"))
    )
    ranked = moves
    for join_key, salt_column in (("origin", "target"), ("target", "origin")):
        ranked = skew_join(
            ranked,
            degrees.toDF(join_key, f"{join_key}_rank"),
            [join_key],
            spread_by=[salt_column],
        )
    non_minimal = ranked.select(
        F.greatest("origin_rank", "target_rank")["state"].alias("state")
    )
    return degrees.join(non_minimal.distinct(), "state", "left_anti").select("state")


def _exit_probabilities(moves: DataFrame, states: DataFrame) -> DataFrame:
    """Return each successor (`exit`) of `states` with its transition probability (`share`).

    States with no outgoing transitions lead to `CLOSED`.
    """
    renamed = moves.withColumnsRenamed({"origin": "state", "target": "exit"})
    outgoing = skew_join(renamed, states, ["state"], spread_by=["exit"])
    outflow = outgoing.groupBy("state").agg(F.sum("weight").alias("outflow"))
    probabilities = skew_join(outgoing, outflow, ["state"], spread_by=["exit"]).select(
        "state", "exit", (F.col("weight") / F.col("outflow")).alias("share")
    )
    sink_states = states.join(outflow, "state", "left_anti")
    return probabilities.union(sink_states.select("state", F.lit(CLOSED), F.lit(1.0)))


def _bypass(moves: DataFrame, states: DataFrame, exits: DataFrame) -> DataFrame:
    """Eliminate `states` by redirecting their incoming transitions to their successors.

    Self-loops do not affect absorption probabilities and are dropped.
    """
    remaining = skew_join(
        moves, states.toDF("origin"), ["origin"], "left_anti", spread_by=["target"]
    )
    successors = exits.withColumnRenamed("state", "target")
    return (
        skew_join(remaining, successors, ["target"], "left", spread_by=["origin"])
        .groupBy("origin", F.coalesce("exit", "target").alias("target"))
        .agg(F.sum(F.col("weight") * F.coalesce("share", F.lit(1.0))).alias("weight"))
        .where((F.col("origin") != F.col("target")) & (F.col("weight") > 0))
    )


def _solve_absorbing_chain(moves: pa.Table) -> pa.Table:
    """Solve a small chain for the win probabilities of the states that can reach `WON`."""
    origins = moves["origin"].to_pylist()
    targets = moves["target"].to_pylist()
    states = list(dict.fromkeys([WON, *origins, *targets]))
    index = {state: i for i, state in enumerate(states)}
    weights = np.zeros((len(states), len(states)))
    for origin, target, weight in zip(
        origins, targets, moves["weight"].to_pylist(), strict=True
    ):
        weights[index[origin], index[target]] = weight

    # States that cannot reach a win would make the system singular, so search backwards from
    # `WON`. The list doubles as the BFS queue and grows during iteration.
    winnable = [index[WON]]
    for state in winnable:
        winnable.extend(set(np.flatnonzero(weights[:, state])).difference(winnable))
    transient = winnable[1:]
    coefficients = (
        np.diag(weights[transient].sum(axis=1)) - weights[np.ix_(transient, transient)]
    )
    probabilities = np.linalg.solve(coefficients, weights[transient, index[WON]]).clip(
        0, 1
    )
    return pa.table(
        {"state": [states[i] for i in winnable], "chance": [1.0, *probabilities]}
    )
