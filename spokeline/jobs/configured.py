"""Run the ingestion job for one system, given its tag and a JSON configuration file."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions.sql import literal
from spokeline.jobs import collect
from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.operators.discovery import extract_distinct_urls
from spokeline.operators.holidays import expand_rules
from spokeline.operators.years import wanted_years
from spokeline.plans.workspace import exists
from spokeline.settings import DEFAULT_ALIASES, System, select_system
from spokeline.sinks.store import TripStore
from spokeline.sources import fetch, landing, storage
from spokeline.sources.public_holidays import get_public_holiday_rules
from spokeline.sources.tables import SCHEMAS, Tables, create_inline_table

_YEAR_OR_RANGE = re.compile(r"(?P<year>\d+)|(?P<first>\d*) *- *(?P<last>\d*)")


@dataclass(frozen=True)
class JobConfig:
    """Job settings that map to the keys of a configuration file. All are optional.

    Attributes:
        years: Years and year ranges to ingest, such as ``"2017, 2019-2021"`` or ``"2020-"``.
        data_dir: Output root. Each system is written to ``<data_dir>/<tag>``.
        chunk_size: Maximum rows per output file. Unlimited by default.
        tables_dir: Directory of the input tables for systems, aliases, holidays, saved
            listings and landed archives. Defaults to ``data_dir``.
        systems: Inline :class:`System` definitions to use instead of the input tables. When set,
            listings and archives are downloaded, and the built-in aliases and holidays apply.
        holidays: Path to a Parquet holiday table that overrides the stored or built-in one.
        landing_dir: Read archives from files under ``<landing_dir>/<tag>``.
        urls: Ingest exactly these URLs, bypassing link discovery and the year filter.
        aliases: Additional header aliases, mapped to their canonical column names.
        day_first: Parse slash-separated dates as day/month/year.
        strict: Fail on an unparseable timestamp instead of producing null features.
        recover_times: Parse timestamps using the format detected for each source.
        station_columns: Station attributes to add besides name and coordinates, or ``"all"``.
    """

    years: str = "-"
    data_dir: str = "."
    chunk_size: int | None = None
    tables_dir: str | None = None
    systems: Sequence[Mapping[str, str]] = ()
    holidays: str | None = None
    landing_dir: str | None = None
    urls: Sequence[str] | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    day_first: bool = False
    strict: bool = False
    recover_times: bool = False
    station_columns: Sequence[str] | str = ()

    @classmethod
    def load(cls, path: str) -> JobConfig:
        with storage.open_file(path) as file:
            values = json.load(file)
        valid_keys = [config_field.name for config_field in fields(cls)]
        if unknown_keys := sorted(set(values) - set(valid_keys)):
            raise ValueError(
                f"Unknown keys {unknown_keys} in {path}; valid keys are {valid_keys}"
            )
        return cls(**values)


def year_ranges(text: str) -> list[tuple[int | None, int | None]]:
    """Parse comma-separated years and ranges into inclusive bounds, where None means unbounded."""
    ranges = []
    for part in filter(None, map(str.strip, text.split(","))):
        if not (match := _YEAR_OR_RANGE.fullmatch(part)):
            raise ValueError(f"{part!r} is neither a year nor a range of years")
        bounds = (match["year"] or match[group] for group in ("first", "last"))
        ranges.append(tuple(int(bound) if bound else None for bound in bounds))
    return ranges


def run_job(spark: SparkSession, tag: str, config: JobConfig | str) -> DataFrame:
    """Ingest one system's new sources and return the status of each URL.

    The result has ``system_tag``, ``url``, ``source_id``, ``status`` (see
    :func:`spokeline.jobs.collect.collect_system`) and, for ``written`` URLs, ``n_rows``.

    Args:
        config: A job configuration, or the path to a JSON configuration file.
    """
    if isinstance(config, str):
        config = JobConfig.load(config)
    ranges = year_ranges(str(config.years))
    inputs = (
        _PublisherInputs(spark, config)
        if config.systems
        else _TableInputs(spark, config)
    )
    system = select_system(inputs.systems, tag)
    store = TripStore(spark, f"{config.data_dir}/{storage.encode_path_segment(tag)}")
    inputs.prepare(store, system)
    enrichment_config = EnrichmentConfig(
        [system],
        (
            spark.read.parquet(config.holidays)
            if config.holidays
            else inputs.holidays(system)
        ),
        aliases={**inputs.aliases, **config.aliases},
        chunk_size=config.chunk_size or None,
        day_first=config.day_first,
        strict=config.strict,
        recover_times=config.recover_times,
        station_columns=config.station_columns,
    )
    if config.urls is None:
        links = extract_distinct_urls(inputs.pages(system), [system])
        ranges_df = create_inline_table(
            spark, [(tag, *r) for r in ranges], SCHEMAS["year_ranges"]
        )
        years = wanted_years(ranges_df, [system] if ranges else [])
    else:
        rows = [
            (tag, url, index) for index, url in enumerate(dict.fromkeys(config.urls))
        ]
        links = create_inline_table(
            spark, rows, "system_tag string, url string, listed_no int"
        )
        years = None

    def fetch_archives(eligible_links: DataFrame, staging_dir: str) -> DataFrame:
        if config.landing_dir:
            return landing.find_landed_files(eligible_links, config.landing_dir)
        return inputs.land(system, eligible_links, staging_dir)

    return collect.collect_system(
        ArchiveIngestor(store, enrichment_config), system, links, years, fetch_archives
    )


class _TableInputs:
    """Job inputs read from tables written by a crawler."""

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.tables = Tables(spark, config.tables_dir or config.data_dir)
        self.systems = self.tables.systems
        self.aliases = self.tables.aliases

    def prepare(self, store: TripStore, system: System) -> None:
        if exists(store.spark, self.tables.path("ingest_ledger")):
            store.adopt(self._of(system, "ingest_ledger"))

    def holidays(self, system: System) -> DataFrame:
        return self.tables["holiday_dates"].filter(f"region = {literal(system.region)}")

    def pages(self, system: System) -> DataFrame:
        return self._of(system, "listing_pages")

    def land(self, system: System, links: DataFrame, staging_dir: str) -> DataFrame:
        return collect.make_table_fetcher(self._of(system, "archives"))(
            links, staging_dir
        )

    def _of(self, system: System, table_name: str) -> DataFrame:
        return self.tables.of_system(table_name, system.system_tag)


class _PublisherInputs:
    """Job inputs downloaded from the publisher at runtime."""

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.systems = [System(**values) for values in config.systems]
        self.aliases = DEFAULT_ALIASES

    def prepare(self, store: TripStore, system: System) -> None:
        """No-op: there is no existing ledger to import."""

    def holidays(self, system: System) -> DataFrame:
        return expand_rules(get_public_holiday_rules(self.spark, [system.region]))

    def pages(self, system: System) -> DataFrame:
        return fetch.fetch_listing(self.spark, system)

    def land(self, system: System, links: DataFrame, staging_dir: str) -> DataFrame:
        return fetch.download(links, system, staging_dir)
