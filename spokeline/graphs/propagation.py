"""Pregel-style message passing over the route graphs of all systems at once, until convergence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.plans.workspace import spill
from spokeline.settings import STATION_KEY


def get_route_stations(routes: DataFrame) -> DataFrame:
    """Return the distinct stations that start or end a route."""
    return routes.selectExpr(
        "system_tag", "stack(2, start_code, end_code) AS code"
    ).distinct()


def propagate(
    routes: DataFrame,
    stations: DataFrame,
    update_exprs: Sequence[str],
    *,
    unsettled: str,
    sends: str = "true",
    checkpoint_interval: int = 6,
) -> DataFrame:
    """Apply ``update_exprs`` until no station matches ``unsettled``, and return each station's final state.

    In each iteration, a station receives one message per incoming route, holding the route's columns
    and its start station's state, plus a self-loop message (``is_loop``) with its own state. An
    iteration is one join and one partially aggregated shuffle on node IDs, so hubs do not cause skew.

    Args:
        stations: One row per station. Non-key columns hold the initial state.
        update_exprs: Aliased aggregate expressions that compute the next state from the messages.
        sends: Predicate on a station's state that controls whether it sends messages along its routes.
        checkpoint_interval: Iterations to run before materializing the state to truncate its lineage
            and checking for convergence.
    """
    nodes = spill(stations.selectExpr("*", "monotonically_increasing_id() AS node"))
    src_nodes = nodes.selectExpr("system_tag", "code AS start_code", "node AS sender")
    dst_nodes = nodes.selectExpr("system_tag", "code AS end_code", "node AS receiver")
    edges = spill(
        routes.join(src_nodes, ["system_tag", "start_code"])
        .join(dst_nodes, ["system_tag", "end_code"])
        .selectExpr("* EXCEPT (system_tag, start_code, end_code)", "false AS is_loop")
        .unionByName(
            nodes.selectExpr("node AS sender", "node AS receiver", "true AS is_loop"),
            allowMissingColumns=True,
        )
    )
    join_condition, receiver, *aggs = exprs(
        f"sender = node AND (is_loop OR {sends})", "receiver node", *update_exprs
    )
    state = nodes.drop(*STATION_KEY)
    while True:
        for _ in range(checkpoint_interval):
            state = (
                edges.join(state.hint("shuffle_hash"), join_condition)
                .groupBy(receiver)
                .agg(*aggs)
            )
        state = spill(state)
        if state.filter(unsettled).isEmpty():
            return nodes.select(*STATION_KEY, "node").join(state, "node").drop("node")
