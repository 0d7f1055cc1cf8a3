"""Validate landed archives and select one per source for ingestion."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from spokeline.functions import urls
from spokeline.functions.sql import exprs
from spokeline.operators.stations import TRIP_CODE_COLUMNS
from spokeline.operators.timestamps import TRIP_TIME_COLUMNS
from spokeline.plans.file_tasks import read_cost_sql
from spokeline.plans.workspace import (
    materialize,
    new_scratch_path,
    observe_metrics,
    scratch_folder,
    get_observed_metrics,
)
from spokeline.settings import SOURCE_KEY, System, has_station_lists_sql
from spokeline.sources import csv_files, file_tree
from spokeline.sources.archives import unpack
from spokeline.sources.trip_files import (
    HAS_DUPLICATE_COLUMN,
    HAS_ROLE,
    missing_columns_sql,
)


def validated(
    archives: DataFrame, systems: Sequence[System], aliases: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`with_status` to a landing manifest with source identity columns, without staging any members."""
    members = unpack(
        archives, new_scratch_path(archives.sparkSession, "staging"), only="false"
    )
    return with_status(archives, _describe_members(members, systems, aliases), systems)


@contextmanager
def chosen_and_unpacked(
    archives: DataFrame,
    systems: Sequence[System],
    aliases: Mapping[str, str],
    *,
    latest: bool = False,
    work: int | None = None,
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """Validate a landing manifest with source identity columns and unpack one archive per source.

    Yields the validated archives, the staged members with roles and column names, and the number of chosen
    archives. The archives have the :func:`with_status` columns plus ``chosen``, which is true for the earliest
    (or ``latest``) landed ``ok`` archive of each source. Staged files stay in scratch space until the context exits.

    The top-ranked candidate is staged during validation, while the other archives are only read. If it is
    rejected, the fallback archive is read a second time to stage it.

    Args:
        work: See :func:`~spokeline.sources.archives.unpack`.
    """
    expected_sql = (
        f"{_is_top_ranked_sql(urls.is_supported('ext'), latest)} AS is_expected"
    )
    chosen_sql = _is_top_ranked_sql("status = 'ok'", latest)
    is_fallback = "chosen AND NOT is_expected"
    with scratch_folder(archives.sparkSession, "staging") as staging_dir:
        members = unpack(
            archives.selectExpr("*", expected_sql),
            staging_dir,
            only="is_expected",
            work=work,
        )
        members = _describe_members(members, systems, aliases)
        # Compute both rankings in one projection so they share a single shuffle by source.
        ranked = with_status(archives, members, systems).selectExpr(
            "*", expected_sql, f"{chosen_sql} AS chosen"
        )
        ranked = observe_metrics(
            ranked,
            "count_if(chosen)",
            f"count_if({is_fallback})",
            read_cost_sql(is_fallback),
        )
        validated_archives = materialize(ranked)
        n_chosen, n_fallbacks, fallback_read_cost = get_observed_metrics(ranked)
        members = members.filter("location IS NOT NULL")
        if n_fallbacks:
            fallback_members = unpack(
                validated_archives.filter(is_fallback),
                staging_dir,
                work=fallback_read_cost,
            )
            members = members.union(
                _describe_members(fallback_members, systems, aliases)
            )
        yield validated_archives.drop("is_expected"), members, n_chosen


def with_chosen_flag(archives: DataFrame) -> DataFrame:
    """Add ``chosen`` to the output of :func:`with_status`, true for each source's latest landed ``ok`` archive."""
    chosen_sql = _is_top_ranked_sql("status = 'ok'", latest=True)
    return archives.selectExpr("*", f"{chosen_sql} AS chosen")


@contextmanager
def unpacked(
    archives: DataFrame,
    systems: Sequence[System],
    aliases: Mapping[str, str],
    work: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the members of archives already validated as ``ok``, staged as in :func:`chosen_and_unpacked`."""
    with scratch_folder(archives.sparkSession, "staging") as staging_dir:
        yield _describe_members(
            unpack(archives, staging_dir, work=work), systems, aliases
        )


def with_status(
    archives: DataFrame, members: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Add each archive's validation ``status``, with the error or first failing file as ``detail``.

    The status is the first match among ``unsupported``, ``bad_archive``, ``bad_encoding``,
    ``duplicate_column``, ``missing_column`` and ``no_stations``, otherwise ``ok``. Malformed records and
    unparseable timestamps never cause an archive to be rejected.
    """
    needs_stations = has_station_lists_sql(systems)
    has_missing_columns = f"""is_trip AND ({missing_columns_sql(*TRIP_TIME_COLUMNS)}
                                  OR {needs_stations} AND {missing_columns_sql(*TRIP_CODE_COLUMNS)})
                     OR is_station AND {missing_columns_sql("code")}"""
    error_exprs = {
        "bad_archive": "fault",
        "bad_encoding": f"IF({HAS_ROLE} AND NOT is_utf8, file_path, NULL)",
        "duplicate_column": f"IF({HAS_ROLE} AND {HAS_DUPLICATE_COLUMN}, file_path, NULL)",
        "missing_column": f"IF({has_missing_columns}, file_path, NULL)",
    }
    check_results = members.groupBy("archive_id").agg(
        *exprs(*(f"min({sql}) AS {status}" for status, sql in error_exprs.items())),
        *exprs("bool_or(is_station) AS has_stations"),
    )
    error_cases = " ".join(
        f"WHEN {status} IS NOT NULL THEN '{status}'" for status in error_exprs
    )
    return archives.join(check_results, "archive_id", "left").selectExpr(
        *archives.columns,
        f"""CASE WHEN NOT {urls.is_supported("ext")} THEN 'unsupported'
                 {error_cases}
                 WHEN {needs_stations} AND has_stations IS NOT TRUE THEN 'no_stations'
                 ELSE 'ok' END AS status""",
        f"coalesce({', '.join(error_exprs)}) AS detail",
    )


def _describe_members(
    members: DataFrame, systems: Sequence[System], aliases: Mapping[str, str]
) -> DataFrame:
    return materialize(
        csv_files.with_column_names(file_tree.with_roles(members, systems), aliases)
    )


def _is_top_ranked_sql(condition: str, latest: bool) -> str:
    """Return a SQL predicate for each source's earliest (or ``latest``) landed archive matching ``condition``."""
    sort_key_sql = f"IF({condition}, struct(landed_at, archive_id), NULL)"
    top_ranked_sql = f"{'max' if latest else 'min'}({sort_key_sql}) OVER (PARTITION BY {', '.join(SOURCE_KEY)})"
    return f"archive_id <=> ({top_ranked_sql}).archive_id"
