"""Graph queries over the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.graphs import identity, paths, rank, zones
from spokeline.sources.tables import Tables


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's weighted PageRank in the trip graph."""
    return rank.compute_station_pagerank(Tables(spark, data_dir)["trips"])


def station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same station across renumbering and renaming."""
    tables = Tables(spark, data_dir)
    return identity.resolve_station_identity(tables["trips"], tables["stations"])


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in each system: zones of stations whose trips mostly stay within the zone."""
    return zones.detect_station_zones(Tables(spark, data_dir)["trips"])


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each system's busiest station to every other, over observed routes."""
    return paths.compute_shortest_travel_times(Tables(spark, data_dir)["trips"])
