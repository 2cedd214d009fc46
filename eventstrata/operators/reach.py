"""Compute the probability that a session reaches a purchase from each event type.

Each country is modelled as an absorbing Markov chain, with event types as states and transition
probabilities estimated from the events.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    try_divide,
    when,
)

from eventstrata.functions.dates import is_within_seconds
from eventstrata.functions.values import country_or_unknown, sum_or_zero
from eventstrata.operators.engagement import filter_user_events
from eventstrata.operators.sessions import SESSION_GAP_SECONDS
from eventstrata.operators.skew import (
    filter_by,
    join_dimension,
    prepare_for_dimension_join,
)
from eventstrata.operators.timelines import with_successor
from eventstrata.runtime import materialise, sent_by_value
from eventstrata.schemas import PURCHASE

# A country with at most this many event types is solved directly, as one dense linear system.
MAX_DIRECT_TYPES = 1_000

_STATE = ["country", "event_type"]
_TARGET = ["country", "next_type"]
_RESULT = "country string, event_type string, row_count bigint, probability double"


def count_type_transitions(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Count event type transitions per country. A null `next_type` marks the end of a session."""
    order_cols = ["event_ts", "event_id", "event_type"]
    events = (
        filter_user_events(bronze)
        .where(col("event_type").isNotNull())
        .select("user_id", *order_cols)
    )
    is_same_session = is_within_seconds(
        SESSION_GAP_SECONDS, "event_ts", "successor.event_ts"
    )
    user_transitions = (
        with_successor(events, "user_id", order_cols)
        .withColumn("next_type", when(is_same_session, col("successor.event_type")))
        .groupBy("user_id", "event_type", "next_type")
        .count()
    )
    countries = users.select("user_id", "country")
    return (
        join_dimension(
            prepare_for_dimension_join(user_transitions, countries),
            countries,
            "user_id",
        )
        .groupBy(country_or_unknown().alias("country"), "event_type", "next_type")
        .agg(F.sum("count").alias("steps"))
    )


def compute_purchase_probability(
    transitions: DataFrame, max_direct_types: int = MAX_DIRECT_TYPES
) -> DataFrame:
    """Compute the probability of reaching a purchase per country and event type.

    Event types are free text, so a country may have too many for one task. In that case, state
    elimination removes rare types first by redirecting their incoming transitions to their
    successors. The result is exact, and the number of iterations depends on the graph structure,
    not on the transition probabilities. Once the reduced chain is solved, the eliminated states
    are back-substituted in reverse order.
    """
    transitions = moves = materialise(transitions, "transitions")
    eliminated = []
    while not (
        large_countries := _find_large_countries(moves, max(max_direct_types, 1))
    ).isEmpty():
        moves = _normalize_transitions(moves)
        eliminated.append(
            _select_transitions_to_eliminate(
                moves.join(large_countries, "country", "semi")
            )
        )
        moves = _bypassing(moves, eliminated[-1])
    solved = moves.groupBy("country").applyInPandas(_solve_directly, _RESULT)
    if not eliminated:
        return solved

    probabilities = materialise(solved.drop("row_count"), "reach")
    for outgoing in reversed(eliminated):
        successors = join_dimension(
            outgoing,
            probabilities.withColumnRenamed("event_type", "next_type"),
            *_TARGET,
        )
        probability = sum_or_zero(col("steps") * col("probability")).alias(
            "probability"
        )
        probabilities = materialise(
            probabilities.unionByName(successors.groupBy(_STATE).agg(probability)),
            "reach",
        )
    return (
        transitions.groupBy(_STATE)
        .agg(F.sum("steps").alias("row_count"))
        .join(probabilities, _STATE)
    )


@sent_by_value
def _solve_directly(transitions: pd.DataFrame) -> pd.DataFrame:
    event_types = pd.Index(sorted(set(transitions["event_type"])))
    # The end of a session gets index -1, which maps to the extra last column.
    weights = np.zeros((len(event_types), len(event_types) + 1))
    indices = tuple(
        event_types.get_indexer(transitions[name])
        for name in ("event_type", "next_type")
    )
    weights[indices] = transitions["steps"]
    totals = weights.sum(axis=1)
    transition_matrix = weights[:, :-1] / totals[:, None]

    is_purchase = np.asarray(event_types == PURCHASE)
    can_reach = is_purchase.copy()
    frontier = is_purchase
    while frontier.any():
        frontier = transition_matrix[:, frontier].any(axis=1) & ~can_reach
        can_reach |= frontier

    unknown = can_reach & ~is_purchase
    probability = is_purchase.astype(float)
    coefficients = np.eye(unknown.sum()) - transition_matrix[np.ix_(unknown, unknown)]
    probability[unknown] = np.linalg.solve(
        coefficients, transition_matrix[unknown] @ probability
    ).clip(0, 1)
    return pd.DataFrame(
        {
            "country": transitions["country"].iat[0],
            "event_type": event_types,
            "row_count": totals.astype("int64"),
            "probability": probability,
        }
    )


def _find_large_countries(moves: DataFrame, max_types: int) -> DataFrame:
    type_counts = moves.groupBy("country").agg(
        count_distinct("event_type").alias("types")
    )
    return type_counts.where(col("types") > max_types)


def _normalize_transitions(moves: DataFrame) -> DataFrame:
    """Normalize `steps` to probabilities, excluding self-loops, which only delay absorption.

    A self-loop becomes a session end with probability 0, or 1 if it is the state's only transition.
    """
    is_self_loop = col("next_type").eqNullSafe(col("event_type"))
    outgoing = moves.select(
        *_STATE,
        when(~is_self_loop, col("next_type")).alias("next_type"),
        when(is_self_loop, 0).otherwise(col("steps")).alias("steps"),
    )
    totals = outgoing.groupBy(_STATE).agg(F.sum("steps").alias("total"))
    probability = coalesce(try_divide("steps", "total"), lit(1.0))
    normalized = (
        join_dimension(outgoing, totals, *_STATE)
        .withColumn("steps", probability)
        .drop("total")
    )
    return materialise(normalized, "moves")


def _select_transitions_to_eliminate(moves: DataFrame) -> DataFrame:
    """Select the outgoing transitions of states that cost less to eliminate than all neighbours.

    These states form an independent set, so they can all be eliminated at once.
    """
    endpoints = moves.select("country", posexplode(array("next_type", "event_type")))
    bypass_count = count_if(col("pos") == 0) * count_if(col("pos") == 1)
    costs = (
        endpoints.where(col("col") != PURCHASE)
        .groupBy("country", col("col").alias("event_type"))
        .agg(bypass_count.alias("bypasses"))
        .select(*_STATE, struct("bypasses", sha2("event_type", 256)).alias("cost"))
    )
    costs = materialise(costs, "costs")
    endpoint_costs = join_dimension(
        join_dimension(moves, costs, *_STATE),
        costs.toDF(*_TARGET, "next_cost"),
        *_TARGET,
    )
    higher_cost_type = (
        when(col("cost") > col("next_cost"), col("event_type"))
        .when(col("cost") < col("next_cost"), col("next_type"))
        .alias("event_type")
    )
    states_to_eliminate = costs.select(_STATE).join(
        endpoint_costs.select("country", higher_cost_type).distinct(), _STATE, "anti"
    )
    return materialise(
        filter_by(moves, materialise(states_to_eliminate, "rare-types"), "semi"),
        "eliminated",
    )


def _bypassing(moves: DataFrame, leaving: DataFrame) -> DataFrame:
    """Eliminate the source states of `leaving` from `moves`.

    Transitions into an eliminated state are redirected to its successors.
    """
    remaining = filter_by(moves, leaving.select(_STATE).distinct(), "anti")
    redirects = leaving.select(
        "country",
        col("event_type").alias("next_type"),
        col("next_type").alias("beyond"),
        col("steps").alias("share"),
    )
    target = when(isnull("share"), col("next_type")).otherwise(col("beyond"))
    redirected = remaining.join(redirects, _TARGET, "left").groupBy(
        *_STATE, target.alias("next_type")
    )
    weight = F.sum(col("steps") * coalesce("share", lit(1.0)))
    return materialise(redirected.agg(weight.alias("steps")), "moves")
