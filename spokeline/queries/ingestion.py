"""Ingestion queries over the stored landing zone.

Each query writes a :class:`~spokeline.sinks.store.TripStore` to ``output_dir`` (a new scratch
folder by default) and builds its result from the stored data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions import urls
from spokeline.jobs import collect, configured
from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import ALL_STATION_COLUMNS, EnrichmentConfig
from spokeline.operators import validation
from spokeline.operators.discovery import extract_distinct_urls, with_source_identity
from spokeline.operators.holidays import HOLIDAY_COLUMNS
from spokeline.operators.stations import TRIP_CODE_COLUMNS
from spokeline.operators.timestamps import feature_types
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.workspace import (
    materialize,
    new_scratch_path,
    qualify_path,
    scratch_folder,
)
from spokeline.queries.discovery import load_wanted_years
from spokeline.settings import SOURCE_KEY, System, select_system
from spokeline.sinks.csv_folders import DEFAULT_CHUNK_SIZE
from spokeline.sinks.published import publish
from spokeline.sinks.store import OUTPUT_COLUMN_TYPES, TripStore
from spokeline.sources import archives, landing, storage
from spokeline.sources.tables import Tables, landed_before
from spokeline.sources.trip_files import key_value_pairs_sql

# Per-system overrides that select download links without relying on a link class.
LINK_SELECTORS: Mapping[str, Mapping] = {
    "alder": {"link_tag": "a", "link_text": "^(Posted|Download)"},
    "birch": {"link_attributes": {"title": "size > 1 kB"}},
    "cedar": {"link_tag": "key", "link_text": "zip$"},
    "dogwood": {"link_tag": "key", "link_text": "HB-"},
}
_SORTED_EXTRA_COLUMNS = "sort_array(map_entries(own))"
_OTHER_COLUMNS = f"{key_value_pairs_sql(f'{_SORTED_EXTRA_COLUMNS}.key', f'{_SORTED_EXTRA_COLUMNS}.value')} AS other_columns"


def expand_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the landed archives and return each member file's size and SHA-256.

    Members are written to ``<output_dir>/staging``. Invalid or unsupported archives are listed in
    ``<output_dir>/skipped``.
    """
    output_path = output_dir or new_scratch_path(spark, "expanded")
    with _land_archives(Tables(spark, data_dir)) as manifest:
        landed_df = with_source_identity(manifest)
        members_df = materialize(
            archives.unpack(landed_df, f"{output_path}/staging", with_digests=True)
        )
    unsupported_df = landed_df.filter(f"NOT {urls.is_supported('ext')}").selectExpr(
        "archive_id", *SOURCE_KEY, "concat('Unsupported extension: ', ext) AS fault"
    )
    invalid_df = (
        members_df.filter("fault IS NOT NULL")
        .select(*unsupported_df.columns)
        .distinct()
    )
    publish(unsupported_df.union(invalid_df), f"{output_path}/skipped")
    return archives.filter_valid_members(members_df).selectExpr(
        "archive_id", "file_path AS member_path", *SOURCE_KEY, "n_bytes", "sha256"
    )


def validate_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each landed archive's validation status and record rejections in the store."""
    tables = Tables(spark, data_dir)
    with _land_archives(tables) as manifest:
        validated_df = materialize(
            validation.validated(
                with_source_identity(manifest), tables.systems, tables.aliases
            )
        )
    _open_store(spark, output_dir).report_refused(validated_df)
    return validated_df.select("archive_id", *SOURCE_KEY, "ext", "status")


def ingest_sources(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed sources not completed by an earlier run and return the enriched trips."""
    tables = Tables(spark, data_dir)
    ingestor = build_incremental_ingest(tables, output_dir)
    ingestor.run(tables["archives"])
    return ingestor.store.trips()


def ingest_irregular_sources(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the irregular landing zone with timestamp recovery and return the enriched trips.

    ``other_columns`` lists each row's source-specific column values, including all station attributes.
    """
    tables = Tables(spark, data_dir)
    ingestor = build_incremental_ingest(tables, output_dir)
    _with_lenient_recipe(ingestor).run(tables["irregular_archives"])
    output_columns = list(OUTPUT_COLUMN_TYPES)
    output_columns.insert(output_columns.index("name"), _OTHER_COLUMNS)
    return ingestor.store.with_own_columns().selectExpr(*SOURCE_KEY, *output_columns)


def read_trip_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest both landing zones sequentially and read the output back by column name."""
    tables = Tables(spark, data_dir)
    ingestor = build_incremental_ingest(tables, output_dir)
    ingestor.run(tables["archives"])
    _with_lenient_recipe(ingestor).run(tables["irregular_archives"])
    return ingestor.store.with_own_columns().selectExpr(
        *SOURCE_KEY,
        "start_dt",
        *TRIP_CODE_COLUMNS,
        *(f"own['{name}'] AS {name}" for name in ("ride_id", "bike_id", "user_type")),
        _OTHER_COLUMNS,
        "size(own) AS n_own_columns",
    )


def ingest_system(
    spark: SparkSession, data_dir: str, tag: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest one system's listed sources for its requested years and return the enriched trips."""
    tables = Tables(spark, data_dir)
    system = select_system(tables.systems, tag)
    ingestor = build_incremental_ingest(tables, output_dir, tag)
    links = extract_distinct_urls(tables["listing_pages"], [system])
    fetcher = collect.make_table_fetcher(tables.of_system("archives", tag))
    collect.collect_system(ingestor, system, links, load_wanted_years(tables), fetcher)
    if system.station_token is not None:
        return ingestor.store.trips().drop("end_name")
    station_columns = ["start_station_code", "name", "end_station_code", "end_name"]
    return ingestor.store.trips().selectExpr(
        *SOURCE_KEY, *station_columns, *feature_types(), *HOLIDAY_COLUMNS
    )


def ingest_station_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``alder``, which lists downloads on a web page and ships separate station files."""
    return ingest_system(spark, data_dir, "alder")


def ingest_portal_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``birch``, which publishes on an open-data portal."""
    return ingest_system(spark, data_dir, "birch")


def ingest_bucket_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``cedar``, which publishes to a storage bucket."""
    return ingest_system(spark, data_dir, "cedar")


def ingest_two_city_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``dogwood``, whose bucket holds data for two cities in the same holiday region."""
    return ingest_system(spark, data_dir, "dogwood")


def ingest_selected_links(
    spark: SparkSession,
    data_dir: str,
    *,
    selectors: Mapping[str, Mapping] = LINK_SELECTORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the downloads matching each system's selector and return each matched URL's status.

    Each system gets its own store under ``output_dir``. Systems without a selector use their
    default links.
    """
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "collected")

    def ingest_system_links(system: System) -> DataFrame:
        tag = system.system_tag
        ingestor = build_incremental_ingest(
            tables, f"{output_path}/{storage.encode_path_segment(tag)}", tag
        )
        links = extract_distinct_urls(
            tables["listing_pages"], [replace(system, **selectors.get(tag, {}))]
        )
        fetcher = collect.make_table_fetcher(tables.of_system("archives", tag))
        return collect.collect_system(
            ingestor, system, links, load_wanted_years(tables), fetcher
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(ingest_system_links, s) for s in tables.systems)
        ),
    )


def run_configured_job(
    spark: SparkSession,
    data_dir: str,
    *,
    years: str = "2017, 2019-2021",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the configured job once per system and return the status of every listed URL."""
    output_path = qualify_path(
        spark, output_dir or new_scratch_path(spark, "collected")
    )
    config = {
        "years": years,
        "data_dir": output_path,
        "chunk_size": DEFAULT_CHUNK_SIZE,
        "tables_dir": data_dir,
    }
    config_path = f"{output_path}/config.json"
    with storage.create_file(config_path) as file:
        file.write(json.dumps(config).encode())
    jobs = [
        partial(configured.run_job, spark, system.system_tag, config_path)
        for system in Tables(spark, data_dir).systems
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))


def incremental_ingest(
    spark: SparkSession, data_dir: str, *, first_run_at: str = "2020-07-01"
) -> DataFrame:
    """Run three incremental loads and return each added source's run number, archive and row count.

    The first run sees archives that landed before ``first_run_at``. The second sees all archives
    and processes new or previously rejected sources. The third is a no-op.
    """
    tables = Tables(spark, data_dir)
    ingestor = build_incremental_ingest(tables)
    landed_df = tables["archives"]
    run_results = [
        ingestor.run(batch_df)
        .filter("chosen")
        .selectExpr("*", f"{run_number} AS run_number")
        for run_number, batch_df in enumerate(
            [landed_df.filter(landed_before(first_run_at)), landed_df, landed_df],
            start=1,
        )
    ]
    return reduce(DataFrame.unionByName, run_results).select(
        *SOURCE_KEY, "archive_id", "run_number", "n_rows"
    )


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    recorded_before: str = "2019-07-01",
    written_before: str = "2020-07-01",
) -> DataFrame:
    """Simulate an interrupted ingestion, resume it, and count rows per source and start date.

    The interrupted run writes the archives that landed before ``written_before``, but commits only
    those that landed before ``recorded_before`` to the ledger.
    """
    tables = Tables(spark, data_dir)
    ingestor = build_incremental_ingest(tables)
    interrupted_run_df = ingestor.run(
        tables["archives"].filter(landed_before(written_before)), record=False
    )
    ingestor.store.record(interrupted_run_df.filter(landed_before(recorded_before)))
    ingestor.run(tables["archives"])
    counts_df = (
        ingestor.store.trips("start_dt").groupBy(*SOURCE_KEY, "start_dt").count()
    )
    return counts_df.withColumnRenamed("count", "n_rows")


def replace_republished_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite republished sources and return each source's row counts before and after.

    Starts from an empty ledger. A source is ``replaced`` if its last valid archive differs from its
    first.
    """
    tables = Tables(spark, data_dir)
    ingestor = ArchiveIngestor(
        _open_store(spark, None),
        EnrichmentConfig(tables.systems, tables["holiday_dates"], tables.aliases),
    )
    with _land_archives(tables) as manifest:
        initial_run_df = ingestor.run(manifest)
        latest_df = ingestor.replace_republished(initial_run_df, checked=True).filter(
            "is_latest"
        )
    before_df = initial_run_df.filter("chosen").selectExpr(
        *SOURCE_KEY, "archive_id", "n_rows AS n_rows_before"
    )
    after_df = latest_df.selectExpr(
        *SOURCE_KEY, "archive_id AS latest_id", "chosen", "n_rows"
    )
    return before_df.join(after_df, SOURCE_KEY, "left").selectExpr(
        *SOURCE_KEY,
        "archive_id AS first_archive_id",
        "coalesce(latest_id, archive_id) AS last_archive_id",
        "chosen IS TRUE AS replaced",
        "n_rows_before",
        "coalesce(n_rows, n_rows_before) AS n_rows_after",
    )


def build_incremental_ingest(
    tables: Tables, output_dir: str | None = None, tag: str | None = None
) -> ArchiveIngestor:
    """Build an ingestor for one or all systems, seeding its ledger from the stored ledger."""
    store = _open_store(tables.spark, output_dir)
    _, systems, aliases = run_concurrently(
        tables.spark,
        lambda: store.adopt(tables["ingest_ledger"]),
        lambda: [
            system for system in tables.systems if tag in (None, system.system_tag)
        ],
        lambda: tables.aliases,
    )
    return ArchiveIngestor(
        store, EnrichmentConfig(systems, tables["holiday_dates"], aliases)
    )


def _with_lenient_recipe(ingestor: ArchiveIngestor) -> ArchiveIngestor:
    return replace(
        ingestor,
        recipe=replace(
            ingestor.recipe, recover_times=True, station_columns=ALL_STATION_COLUMNS
        ),
    )


def _open_store(spark: SparkSession, output_dir: str | None) -> TripStore:
    return TripStore(spark, output_dir or new_scratch_path(spark, "store"))


@contextmanager
def _land_archives(tables: Tables) -> Iterator[DataFrame]:
    with scratch_folder(tables.spark, "landing") as landing_dir:
        yield landing.land_table(tables["archives"], landing_dir)
