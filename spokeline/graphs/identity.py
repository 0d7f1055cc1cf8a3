"""Station entity resolution using connected components of codes that have shared a name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.functions.values import normalize_station_code
from spokeline.plans.workspace import spill
from spokeline.settings import STATION_KEY


def resolve_station_identity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each observed station code with its component's smallest code and size."""
    raw_observations = trips.selectExpr(
        "system_tag",
        "stack(2, start_station_code, name, end_station_code, end_name) AS (code, name)",
    ).unionByName(stations.select(*STATION_KEY, "name"))
    # Deduplicate before normalizing, since there are far fewer distinct values than rows.
    observations = spill(
        raw_observations.filter("code IS NOT NULL")
        .distinct()
        .selectExpr(
            "system_tag",
            f"{normalize_station_code('code')} AS code",
            "lower(trim(name)) AS name",
        )
    )
    named_codes = observations.filter("name != ''")
    min_codes = named_codes.groupBy("system_tag", "name").agg(
        *exprs("min(code) AS parent")
    )
    edges = named_codes.join(min_codes, ["system_tag", "name"]).filter("code != parent")
    components = connected_components(edges.select(*STATION_KEY, "parent"))
    child_counts = components.groupBy(
        "system_tag", *exprs("parent AS group_code")
    ).count()
    return (
        observations.select(*STATION_KEY)
        .distinct()
        .join(components, STATION_KEY, "left")
        .selectExpr(*STATION_KEY, "coalesce(parent, code) AS group_code")
        .join(child_counts, ["system_tag", "group_code"], "left")
        .selectExpr(*STATION_KEY, "group_code", "1 + coalesce(count, 0) AS n_codes")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``code`` with its component's root (the smallest code) as ``parent``.

    ``edges`` point from a ``code`` to a smaller ``parent`` in the same system. The algorithm alternates
    the large-star and small-star steps of Kiveris et al. (2014). The number of iterations is
    logarithmic in the chain length, and the edge count never grows.
    """
    while True:
        edges = spill(_small_star(_large_star(edges)))
        endpoints = edges.selectExpr(
            "system_tag", "stack(2, code, true, parent, false) AS (code, is_child)"
        )
        convergence_check = endpoints.groupBy(*STATION_KEY).agg(
            *exprs("bool_or(is_child) AND count(*) > 1 AS tangled")
        )
        if convergence_check.filter("tangled").isEmpty():
            return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*STATION_KEY).agg(*exprs("min(parent) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("code", "parent")
    return edges.join(grandparents, ["system_tag", "parent"], "left").selectExpr(
        *STATION_KEY, "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only the smallest parent of each code, and connect its other parents to that parent."""
    return (
        edges.join(_get_min_parents(edges), STATION_KEY)
        .selectExpr(
            "system_tag",
            "IF(parent = smallest, code, parent) AS code",
            "smallest AS parent",
        )
        .distinct()
    )
