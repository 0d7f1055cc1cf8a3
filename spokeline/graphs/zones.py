"""Community detection that groups stations into zones using parallel modularity optimization.

Each station starts in its own zone. Each iteration uses joins and partially aggregated shuffles to find the
best move per station and the best merge per zone, then applies a batch of either moves or merges. Changes
that increase modularity individually can decrease it when combined. The next iteration detects this and
retries with a smaller batch, down to the single best change, whose gain is guaranteed. The accepted
modularity therefore increases monotonically, and the search terminates.

Each route contributes an *edge* in both directions. Weights are normalized by twice the system's trip count,
a station's *degree* is the sum of its edge weights, and a zone's *volume* is the sum of its stations' degrees.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row

from spokeline.analytics.routes import count_route_trips
from spokeline.functions.sql import exprs, is_in, lookup
from spokeline.plans.workspace import spill
from spokeline.settings import STATION_KEY

# Initial fraction of candidate changes to apply. Kept below 1 so neighbours do not swap zones indefinitely.
_MOVE_PROBABILITY = 0.7
# Merges are irreversible, so defer them until their estimated gain is this many times that of moves.
_MERGE_DAMPING = 3
_GAIN_EPSILON = 1e-12


@dataclass
class _SearchState:
    """Driver-side search state for one system, including a summary of its best zone assignment so far."""

    tolerance: float
    best: Row | None = None
    improved: bool = False
    merges: bool = True
    n_small_gains: int = 0
    boldness: float = _MOVE_PROBABILITY

    def consider(self, candidate: Row) -> None:
        """Accept an improved assignment and choose the next change type, or else lower the sampling rate."""
        gain = candidate.modularity - self.best.modularity if self.best else math.inf
        self.improved = gain > _GAIN_EPSILON
        self.boldness = (
            min(2 * self.boldness, _MOVE_PROBABILITY)
            if self.improved
            else self.boldness / 3
        )
        if not self.improved:
            return
        self.best = candidate
        self.n_small_gains = self.n_small_gains + 1 if gain <= self.tolerance else 0
        if (
            min(candidate.best_move.gain, candidate.best_merger.gain)
            <= 2 * _GAIN_EPSILON
        ):
            self.merges = candidate.best_merger.gain > candidate.best_move.gain
        elif self.n_small_gains:
            self.merges = not self.merges
        else:
            self.merges = candidate.all_mergers >= _MERGE_DAMPING * candidate.all_moves

    @property
    def is_done(self) -> bool:
        """Whether the search has converged: neither single nor batched changes gain more than the tolerance."""
        has_plateaued = (
            self.n_small_gains >= 2
            or max(self.best.all_moves, self.best.all_mergers) <= self.tolerance
        )
        return (
            has_plateaued
            and max(self.best.best_move.gain, self.best.best_merger.gain)
            <= self.tolerance
        )

    @property
    def surest(self) -> int:
        return (self.best.best_merger if self.merges else self.best.best_move).mover


def detect_station_zones(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each station's count of trips to or from other stations, and the smallest code in its zone.

    In the result, no single station move or zone merge increases modularity by more than ``tolerance``.
    """
    if tolerance <= 1000 * _GAIN_EPSILON:
        raise ValueError(
            "The tolerance must be above the rounding errors of a modularity"
        )
    edges = count_route_trips(trips).filter("start_code != end_code")
    edges = edges.selectExpr(
        "*",
        "stack(2, start_code, end_code, end_code, start_code) AS (code, other_code)",
    )
    edges = spill(
        edges.join(
            edges.groupBy("system_tag").agg(*exprs("sum(n_trips) AS n_ends")),
            "system_tag",
        ).selectExpr(
            *STATION_KEY,
            "n_trips",
            "n_trips / n_ends AS weight",
            "xxhash64(system_tag, code) AS node",
            "xxhash64(system_tag, other_code) AS other",
        )
    )
    stations = spill(
        edges.groupBy(*STATION_KEY, "node").agg(
            *exprs("sum(n_trips) n_trips", "sum(weight) degree")
        )
    )
    assignments = stations.join(
        _optimize_modularity(
            edges.select("node", "other", "weight"), stations, tolerance
        ),
        "node",
    )
    zone_codes = assignments.groupBy("zone").agg(*exprs("min(code) AS zone_code"))
    return assignments.join(zone_codes, "zone").select(
        *STATION_KEY, "n_trips", "zone_code"
    )


def _optimize_modularity(
    edges: DataFrame, stations: DataFrame, tolerance: float
) -> DataFrame:
    """Assign a ``zone`` to each ``node``. The driver collects only one summary row per system and iteration."""
    searches: dict[str, _SearchState] = {}
    assignments = stations.selectExpr(
        "system_tag", "node", "degree", "node AS zone", "NULL AS kept"
    )
    converged_dfs = []
    for iteration in itertools.count():
        state = spill(_with_candidate_moves(edges, assignments, iteration))
        summaries = _summarize_by_system(state).collect()
        for summary in summaries:
            searches.setdefault(summary.system_tag, _SearchState(tolerance)).consider(
                summary
            )
        improved = is_in(
            "system_tag", [tag for tag, search in searches.items() if search.improved]
        )
        state = state.selectExpr(
            "system_tag", "node", "degree", f"IF({improved}, tried, kept) AS kept"
        )
        searches = {
            tag: search for tag, search in searches.items() if not search.is_done
        }
        if len(searches) < len(summaries) or not searches:
            converged_dfs.append(
                state.filter(f"NOT {is_in('system_tag', searches)}").select(
                    "node", "kept.zone"
                )
            )
        if not searches:
            return reduce(DataFrame.union, converged_dfs)
        assignments = state.filter(is_in("system_tag", searches)).selectExpr(
            "*", f"{_next_zone_expr(searches, iteration)} AS zone"
        )


def _with_candidate_moves(
    edges: DataFrame, assignments: DataFrame, iteration: int
) -> DataFrame:
    """Add a ``tried`` struct with each station's zone, modularity contribution, best move and best zone merge.

    A zone can only merge into a larger one. A station in a singleton zone can only change zone by merging.
    """
    volumes = assignments.groupBy("zone").agg(
        *exprs("round(sum(degree), 14) AS volume", "count(*) AS n_stations")
    )
    nodes = spill(assignments.select("node", "degree", "zone").join(volumes, "zone"))
    neighbours = nodes.selectExpr(
        "node AS other", "zone AS target", "volume AS target_volume"
    )
    node_zone_weights = edges.join(neighbours, "other").groupBy(
        "node", "target", "target_volume"
    )
    node_zone_weights = node_zone_weights.agg(*exprs("sum(weight) AS weight")).join(
        nodes, "node"
    )

    def gain_struct(gain: str, target: str = "target") -> str:
        return f"struct(round(2 * ({gain}), 14) AS gain, {target} AS target)"

    best_other_zone = f"max(IF(target != zone, {gain_struct('weight - degree * target_volume')}, NULL))"
    moves = (
        node_zone_weights.groupBy("node", "degree", "volume", "n_stations")
        .agg(
            *exprs(
                "sum(IF(target = zone, weight, 0)) AS inside",
                f"greatest({best_other_zone}, {gain_struct('0D', f'xxhash64(node, {iteration})')}) AS arriving",
            )
        )
        .selectExpr(
            "*", "arriving.gain / 2 - (inside - degree * (volume - degree)) AS net"
        )
    )
    merges = (
        node_zone_weights.filter(
            "(volume, zone) < (target_volume AS volume, target AS zone)"
        )
        .groupBy("zone", "volume", "target", "target_volume")
        .agg(*exprs("sum(weight) AS weight"))
        .groupBy("zone")
        .agg(*exprs(f"max({gain_struct('weight - volume * target_volume')}) AS merger"))
    )
    candidate_expr = f"""struct(zone, n_stations, inside - degree * volume AS modularity,
        IF(net > 0 AND n_stations > 1, {gain_struct("net", "arriving.target")}, NULL) AS move,
        IF(merger.gain > 0, merger, NULL) AS merger) AS tried"""
    accepted_expr = "kept" if iteration else "tried AS kept"
    stations = (
        assignments.drop("degree").join(moves, "node").join(merges, "zone", "left")
    )
    return stations.selectExpr(
        "system_tag", "node", "degree", candidate_expr, accepted_expr
    )


def _summarize_by_system(state: DataFrame) -> DataFrame:
    agg_exprs = ["sum(tried.modularity) AS modularity"]
    for change_type, candidate_id, n_rows in (
        ("move", "node", "1"),
        ("merger", "tried.zone", "tried.n_stations"),
    ):
        gain = f"coalesce(tried.{change_type}.gain, 0)"
        agg_exprs.append(f"sum({gain} / {n_rows}) AS all_{change_type}s")
        agg_exprs.append(
            f"max(struct({gain} AS gain, {candidate_id} AS mover)) AS best_{change_type}"
        )
    return state.groupBy("system_tag").agg(*exprs(*agg_exprs))


def _next_zone_expr(searches: dict[str, _SearchState], iteration: int) -> str:
    """Build the SQL for a station's next zone. Changes are sampled by hash, but the best one always applies."""

    def lookup_search_attr(name: str) -> str:
        return lookup(
            "system_tag",
            {tag: str(getattr(search, name)) for tag, search in searches.items()},
        )

    is_merge = f"BOOLEAN({lookup_search_attr('merges')})"
    candidate_id = f"IF({is_merge}, kept.zone, node)"
    random_value = (
        f"shiftrightunsigned(xxhash64({iteration}, {candidate_id}), 1) / pow(2, 63)"
    )
    is_selected = f"{candidate_id} = BIGINT({lookup_search_attr('surest')}) OR {random_value} < DOUBLE({lookup_search_attr('boldness')})"
    return f"coalesce(IF({is_selected}, IF({is_merge}, kept.merger.target, kept.move.target), NULL), kept.zone)"
