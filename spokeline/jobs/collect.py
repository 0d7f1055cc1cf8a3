"""End-to-end job that ingests one system's listed files as enriched CSV and reports each URL's status."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeline.functions import urls
from spokeline.functions.sql import exprs
from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.operators import discovery
from spokeline.operators.years import with_matched_years
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.joins import materialize_with_join_hint, shuffled
from spokeline.plans.workspace import materialize, scratch_folder
from spokeline.settings import SOURCE_KEY, System
from spokeline.sources.landing import land_table

_URL_KEY = ["system_tag", "url"]

# Takes the links to fetch and a staging directory, and returns a manifest of the landed files.
ArchiveFetcher = Callable[[DataFrame, str], DataFrame]


def make_table_fetcher(archives: DataFrame) -> ArchiveFetcher:
    """Create a fetcher that reads archives from a table's ``content`` column."""
    return lambda links, staging_dir: land_table(
        archives.join(materialize_with_join_hint(links), _URL_KEY, "left_semi"),
        staging_dir,
    )


def collect_system(
    ingestor: ArchiveIngestor,
    system: System,
    links: DataFrame,
    years: DataFrame | None,
    fetcher: ArchiveFetcher,
) -> DataFrame:
    """Ingest a system's eligible ``links`` and record those that have not landed as pending.

    Returns one row per link, with its ``source_id``, the ``n_rows`` written from it, and the first
    ``status`` that applies:

    ``other_year``
        The URL does not match any requested year.
    ``unsupported``
        The file is neither ZIP nor CSV.
    ``done_before``
        The source was ingested by a previous run.
    ``pending``
        The file has not landed yet.
    ``refused``
        The URL has no valid archive.
    ``written`` or ``superseded``
        The source was ingested from this URL or from one that landed earlier, respectively.

    Args:
        links: The system's distinct ``system_tag`` and ``url`` pairs, with their position in ``listed_no``.
        years: The years to ingest, or None to disable the year filter.
    """
    store = ingestor.store
    classified_links = materialize(_with_skip_reason(links, years, store.ledger.read()))
    eligible_links = classified_links.filter("skipped IS NULL").drop("skipped")
    with scratch_folder(store.spark, "landing") as staging_dir:
        manifest = fetcher(eligible_links, staging_dir)
        pending_links = eligible_links.join(
            shuffled(manifest), _URL_KEY, "left_anti"
        ).select(*_URL_KEY, "source_id")
        ingest_results, _ = run_concurrently(
            store.spark,
            lambda: ingestor.run(manifest),
            lambda: store.report_pending(system.system_tag, pending_links),
        )
    status_expr = """CASE WHEN bool_or(chosen) THEN 'written'
                   WHEN bool_or(status = 'ok') THEN 'superseded' ELSE 'refused' END AS fate"""
    url_statuses = ingest_results.groupBy(*_URL_KEY).agg(
        *exprs(status_expr, "max(n_rows) AS n_rows")
    )
    return classified_links.join(shuffled(url_statuses), _URL_KEY, "left").selectExpr(
        *_URL_KEY, "source_id", "coalesce(skipped, fate, 'pending') AS status", "n_rows"
    )


def _with_skip_reason(
    links: DataFrame, years: DataFrame | None, ledger: DataFrame
) -> DataFrame:
    """Add the source key and a ``skipped`` column with the reason to skip each link, or null to fetch it."""
    links = discovery.with_source_identity(links)
    is_other_year = "false"
    if years is not None:
        links = with_matched_years(links, years)
        is_other_year = "size(matched_years) = 0"
    ingested_sources = ledger.selectExpr(*SOURCE_KEY, "true AS finished").distinct()
    return links.join(shuffled(ingested_sources), SOURCE_KEY, "left").selectExpr(
        *SOURCE_KEY,
        "url",
        "listed_no",
        f"""CASE WHEN {is_other_year} THEN 'other_year'
                 WHEN NOT {urls.is_supported("ext")} THEN 'unsupported'
                 WHEN finished THEN 'done_before' END AS skipped""",
    )
