"""Transform the CSV files of extracted sources into enriched CSV folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame

from spokeline.functions import csv_text
from spokeline.functions.sql import text_array
from spokeline.operators.columns import resolve_name_collisions
from spokeline.operators.enrich import enrich
from spokeline.operators.stations import END_SUFFIX
from spokeline.operators.time_recovery import with_standard_times
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.file_tasks import flat_map_rows
from spokeline.plans.joins import (
    BROADCAST,
    SORT_MERGE,
    lookup_strategy,
    materialize_with_join_hint,
)
from spokeline.plans.workspace import materialize, spill
from spokeline.settings import (
    DEFAULT_ALIASES,
    SOURCE_KEY,
    System,
    has_station_lists_sql,
)
from spokeline.sinks import csv_folders, own_columns
from spokeline.sinks.published import publish
from spokeline.sinks.store import FILE_COLUMN_TYPES, OUTPUT_COLUMN_TYPES
from spokeline.sources import csv_files, trip_files

ALL_STATION_COLUMNS = "all"


@dataclass(frozen=True)
class EnrichmentConfig:
    """Configuration for parsing and enriching trip files.

    Attributes:
        chunk_size: Maximum rows per output file, or None for no limit.
        day_first: Parse slash-separated dates as day/month/year.
        strict: Fail on an unparseable timestamp instead of setting its features to null.
        recover_times: Infer the timestamp format of each source. Requires ``landed_at``.
        station_columns: Canonical names of station attributes to add besides name and coordinates, for the
            sources that have them; or ``"all"``.
    """

    systems: Sequence[System]
    holidays: DataFrame
    aliases: Mapping[str, str] = field(default_factory=lambda: DEFAULT_ALIASES)
    chunk_size: int | None = csv_folders.DEFAULT_CHUNK_SIZE
    day_first: bool = False
    strict: bool = False
    recover_times: bool = False
    station_columns: Sequence[str] | Literal["all"] = ()

    def __post_init__(self) -> None:
        if self.recover_times and (self.day_first or self.strict):
            raise ValueError(
                "recover_times finds each source's form, and goes with neither day_first nor strict"
            )
        if (
            isinstance(self.station_columns, str)
            and self.station_columns != ALL_STATION_COLUMNS
        ):
            raise ValueError(
                f"station_columns must be a list of names or {ALL_STATION_COLUMNS!r}"
            )

    def enrich(
        self, trips: DataFrame, stations: DataFrame | None, strategy: str | None = None
    ) -> DataFrame:
        """Enrich trips read from files. If ``strategy`` shuffles them, repartition them by source.

        ``stations`` must be deduplicated, as returned by :func:`~spokeline.sources.trip_files.read_stations`.
        """
        return enrich(
            trips,
            stations,
            self.holidays,
            self.systems,
            strategy=strategy,
            stations_distinct=True,
            by_source=strategy == SORT_MERGE,
            day_first=self.day_first,
            strict=self.strict,
        )


def build_enriched_rows(
    files: DataFrame,
    recipe: EnrichmentConfig,
    keep: Sequence[str] = tuple(SOURCE_KEY),
    strategy_for: Callable[[DataFrame], str] = lookup_strategy,
) -> DataFrame:
    """Read and enrich the trips in ``files`` (from :func:`with_layouts`), passing through the ``keep`` columns.

    Args:
        strategy_for: Returns the join hint for the station lists of these files.
    """
    valid_files = trip_files.filter_valid_trip_files(files)
    stations = _load_stations(files, recipe)
    if strategy_for(stations) == BROADCAST:
        return _parse_and_enrich(valid_files, stations, recipe, BROADCAST, keep)
    # Shuffle only the files that need the large station lists; the rest go straight to the output.
    has_stations = has_station_lists_sql(recipe.systems)
    station_config = replace(
        recipe, systems=[s for s in recipe.systems if s.station_token is not None]
    )
    return _parse_and_enrich(
        valid_files.filter(has_stations), stations, station_config, SORT_MERGE, keep
    ).union(
        _parse_and_enrich(
            valid_files.filter(f"NOT {has_stations}"),
            stations.limit(0),
            recipe,
            BROADCAST,
            keep,
        )
    )


def build_layout_headers(files: DataFrame) -> DataFrame:
    """Return one row per ``layout`` with its ``own_names``, ``further_header`` and a null per station attribute."""

    def resolve_names(attributes: list[str], own: list[str]) -> Iterator[tuple]:
        yield (_resolve_extra_column_names(attributes, own),)

    name_cols = ["attribute_names", "own_names"]
    layouts = (
        trip_files.filter_valid_trip_files(files)
        .select("layout", *name_cols)
        .distinct()
    )
    return materialize_with_join_hint(
        flat_map_rows(
            layouts,
            resolve_names,
            name_cols,
            ["layout", *name_cols],
            "names array<string>",
        ).selectExpr(
            "layout",
            "own_names",
            f"{csv_text.format_trailing_fields('names')} AS further_header",
            "array_repeat(STRING(NULL), size(attribute_names)) AS unmatched",
        )
    )


def write_enriched(
    rows: DataFrame, headers: DataFrame, recipe: EnrichmentConfig, path: str
) -> DataFrame:
    """Write :func:`build_enriched_rows` output with :func:`build_layout_headers`; return ``n_rows`` per source.

    Each source gets a folder under ``path``. Its header depends only on that source's files: the common columns,
    extra start and end station attributes, and source-specific trip columns, each group sorted by name.
    """
    values_sql = f"concat(coalesce(attributes, unmatched), coalesce(attributes{END_SUFFIX}, unmatched), own)"
    rows = rows.join(headers, "layout", "left").selectExpr(
        "*", f"{values_sql} AS further_values"
    )
    return own_columns.write_sources(
        rows, list(FILE_COLUMN_TYPES), path, recipe.chunk_size
    )


def with_layouts(files: DataFrame, recipe: EnrichmentConfig) -> DataFrame:
    """Add the ``attribute_names`` and ``own_names`` of each file's source, and their hash as ``layout``.

    ``files`` is evaluated once. Files with a null source key are dropped.
    """
    attributes = trip_files.extra_column_names_sql(trip_files.STATION_COLUMNS)
    if recipe.station_columns != ALL_STATION_COLUMNS:
        attributes = (
            f"array_intersect({attributes}, {text_array(recipe.station_columns)})"
        )

    def union_names_sql(condition: str, names_sql: str) -> str:
        collected_sql = f"collect_set(IF({condition}, {names_sql}, NULL)) OVER (PARTITION BY {', '.join(SOURCE_KEY)})"
        return f"array_sort(array_distinct(flatten({collected_sql})))"

    with_names = files.dropna(subset=SOURCE_KEY).selectExpr(
        "*",
        f"{union_names_sql(trip_files.IS_VALID_STATION_FILE, attributes)} AS attribute_names",
        f"{union_names_sql(trip_files.IS_VALID_TRIP_FILE, trip_files.extra_column_names_sql(trip_files.TRIP_COLUMNS))} AS own_names",
    )
    return with_names.selectExpr(
        "*", "xxhash64(to_json(array(attribute_names, own_names))) AS layout"
    )


def _parse_and_enrich(
    valid_files: DataFrame,
    stations: DataFrame,
    recipe: EnrichmentConfig,
    strategy: str,
    keep: Sequence[str],
) -> DataFrame:
    """Parse and enrich trips. Source-specific values stay in arrays until written to avoid column name collisions."""
    passthrough_cols = [
        *keep,
        "layout",
        *(["landed_at"] if recipe.recover_times else []),
    ]
    records = csv_files.read_records(
        valid_files, passthrough_cols, trip_files.TRIP_COLUMNS, "own_names"
    )
    records = records.withColumnRenamed("others", "own")
    return recipe.enrich(
        with_standard_times(records) if recipe.recover_times else records,
        stations,
        strategy,
    )


def _resolve_extra_column_names(
    attributes: Sequence[str], own: Sequence[str]
) -> list[str]:
    """Return the output names of the extra columns. On a collision, the earlier group keeps its name."""
    groups = [
        (attributes, "_station"),
        ([name + END_SUFFIX for name in attributes], "_station"),
        (own, "_trip"),
    ]
    output_names: list[str] = []
    for names, suffix in groups:
        renames = resolve_name_collisions(
            names, {"", *SOURCE_KEY, *FILE_COLUMN_TYPES, *output_names}, suffix
        )
        output_names += [renames.get(name, name) for name in names]
    return output_names


def _load_stations(files: DataFrame, recipe: EnrichmentConfig) -> DataFrame:
    """Load the station lists. If no system has any, return a DataFrame the optimizer knows is empty."""
    stations = trip_files.read_stations(files, "attribute_names").withColumnRenamed(
        "others", "attributes"
    )
    has_stations = any(system.station_token is not None for system in recipe.systems)
    return materialize(stations) if has_stations else stations.limit(0)


def report_unread(files: DataFrame, folder: str) -> None:
    """Report the rejected files and lines among described ``files`` in ``refused_files`` and ``quarantine``."""
    run_concurrently(
        files.sparkSession,
        lambda: publish(trip_files.refused_files(files), f"{folder}/refused_files"),
        lambda: publish(trip_files.rejected_lines(files), f"{folder}/quarantine"),
    )


def enrich_tree(
    files: DataFrame,
    recipe: EnrichmentConfig,
    folder: str,
    keep: Sequence[str] = tuple(trip_files.FILE_KEY),
) -> DataFrame:
    """Enrich every source in a directory tree listing, without a ledger, and return the enriched trips.

    Writes ``trips`` and the reports ``refused_files``, ``quarantine`` and ``sources_without_stations``
    under ``folder``. Sources missing their station lists produce no rows, whereas a rejected file does
    not block the other files of its source.
    """
    file_metadata = trip_files.describe(files, recipe.systems, recipe.aliases)
    incomplete_sources = publish(
        trip_files.find_sources_without_stations(file_metadata, recipe.systems),
        f"{folder}/sources_without_stations",
    )
    eligible_files = materialize(
        with_layouts(
            file_metadata.join(incomplete_sources, SOURCE_KEY, "left_anti"), recipe
        )
    )
    rows, headers, _ = run_concurrently(
        files.sparkSession,
        lambda: spill(build_enriched_rows(eligible_files, recipe, keep)),
        lambda: build_layout_headers(eligible_files),
        lambda: report_unread(file_metadata, folder),
    )
    write_enriched(rows, headers, recipe, f"{folder}/trips")
    output_cols = list(OUTPUT_COLUMN_TYPES)
    output_cols.insert(
        output_cols.index("name"),
        f"{trip_files.key_value_pairs_sql('own_names', 'own')} AS other_columns",
    )
    # Join the column names last so that shuffles and scratch tables do not repeat them for every trip.
    return rows.join(headers, "layout", "left").selectExpr(*keep, *output_cols)


def harmonize(
    files: DataFrame,
    systems: Sequence[System],
    aliases: Mapping[str, str],
    folder: str,
    keep: Sequence[str] = tuple(trip_files.FILE_KEY),
) -> DataFrame:
    """Combine the trip files in a directory tree listing into one typed table, ``<folder>/trips``, and return it.

    The ``refused_files`` and ``quarantine`` reports are written alongside it.
    """
    file_metadata = trip_files.describe(files, systems, aliases, roles=["is_trip"])
    table, _ = run_concurrently(
        files.sparkSession,
        lambda: publish(
            trip_files.read_typed_trips(file_metadata, keep), f"{folder}/trips"
        ),
        lambda: report_unread(file_metadata, folder),
    )
    return table
