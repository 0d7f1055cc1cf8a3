"""Ingest landed archives into enriched CSV folders, processing each source exactly once.

A run processes its backlog in batches (waves) of whole sources. Each batch first writes its source folders,
overwriting any partial output from an interrupted run, and only then commits the sources to the ledger.
Rerunning after a failure at any point therefore causes no data loss or duplicates and repeats only the
in-flight batches. A run with no new sources is a no-op.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.functions import urls
from spokeline.functions.sql import exprs, literal
from spokeline.jobs.unpacked import (
    EnrichmentConfig,
    build_enriched_rows,
    build_layout_headers,
    with_layouts,
    write_enriched,
)
from spokeline.operators import validation
from spokeline.operators.discovery import filter_unprocessed, with_source_identity
from spokeline.plans.concurrency import run_concurrently, run_pipelined
from spokeline.plans.file_tasks import (
    split_into_byte_ranges,
    flat_map_rows,
    read_cost_sql,
)
from spokeline.plans.joins import BroadcastBudget, materialize_with_join_hint, shuffled
from spokeline.plans.workspace import (
    materialize,
    observe_metrics,
    scratch_folder,
    get_observed_metrics,
)
from spokeline.settings import SOURCE_KEY
from spokeline.sinks import csv_folders
from spokeline.sinks.store import FILE_COLUMN_TYPES, TripStore
from spokeline.sources import storage, text_lines, trip_files
from spokeline.sources.landing import land_table


class _IngestBatch(NamedTuple):
    """One of ``n_waves`` batches: its ``archives`` and their estimated extraction cost, ``work``."""

    archives: DataFrame
    work: int
    n_waves: int


@dataclass(frozen=True)
class ArchiveIngestor:
    """Ingests archives into ``store`` from a landing manifest or a table with a ``content`` column.

    Each public method returns the archives it validated, with their source identity, ``status`` and
    ``detail``, plus ``chosen`` and ``n_rows`` for those whose trips were written.

    Attributes:
        wave_bytes, wave_archives: Approximate size limits per batch. They bound the staging space and
            the file listings, and do not affect the output.
        waves_at_once: Maximum number of concurrent batches. Overlapping batches keeps the cluster busy during
            small stages. Their combined size stays within ``wave_bytes``.
        allowance: Broadcast budget shared by all batches, runs and streaming micro-batches. If it were not
            shared, every station list would pass through the driver, a few at a time.
    """

    store: TripStore
    recipe: EnrichmentConfig
    wave_bytes: int = 64 << 30
    wave_archives: int = 5000
    waves_at_once: int = 4
    allowance: BroadcastBudget = field(
        default_factory=BroadcastBudget, repr=False, compare=False
    )

    def run(self, archives: DataFrame, *, record: bool = True) -> DataFrame:
        """Ingest each source not yet in the ledger from its earliest landed valid archive.

        Archives of already processed sources are neither copied nor opened. A rejected archive is reported
        without failing the run, and is retried on the next run.

        Args:
            record: If false, do everything except commit the sources to the ledger.
        """
        archives = with_source_identity(archives)
        ledger = self.store.ledger.read()
        ledger_lock = threading.Lock()

        def ingest_batch(batch: _IngestBatch) -> DataFrame:
            with self._examined(batch) as (results, members, n_selected):
                results = self._write_chosen(
                    results, members, n_selected, batch.n_waves
                )
            if record:
                with ledger_lock:
                    self.store.record(results)
            return results

        with scratch_folder(self.store.spark, "landing") as landing_dir:
            if "content" in archives.columns:
                pending = _filter_by_sources(
                    archives,
                    filter_unprocessed(archives.select(*SOURCE_KEY).distinct(), ledger),
                )
                pending = with_source_identity(
                    land_table(pending, landing_dir, only=urls.is_supported("ext"))
                )
            else:
                pending = materialize(filter_unprocessed(archives, ledger))
            return self._in_waves(pending, ingest_batch)

    def replace_republished(
        self, manifest: DataFrame, *, checked: bool = False
    ) -> DataFrame:
        """Rewrite each processed source whose latest valid archive differs from the one last ingested.

        In the result, ``is_latest`` flags those latest archives whether or not they differ.

        Args:
            checked: Whether ``manifest`` is the result of a :meth:`run` over a landing manifest. If so, its
                statuses are reused and only the archives that replace a source are extracted again.
        """
        current_entries = self.store.current_entries().selectExpr(
            *SOURCE_KEY, "struct(landed_at, archive_id) AS used"
        )
        archives = (
            manifest.drop("chosen", "n_rows", "run_id")
            if checked
            else with_source_identity(manifest)
        )
        candidates = (
            archives.join(shuffled(current_entries), SOURCE_KEY)
            .filter("struct(landed_at, archive_id) > used")
            .selectExpr("* EXCEPT (used)", "used.archive_id AS used_archive_id")
        )
        ledger_lock = threading.Lock()

        def replace_batch(batch: _IngestBatch) -> DataFrame:
            results = self._replace(batch, manifest, checked)
            with ledger_lock:
                self.store.record(results)
            return results

        return self._in_waves(
            materialize(
                validation.with_chosen_flag(candidates) if checked else candidates
            ),
            replace_batch,
        )

    def _in_waves(
        self, archives: DataFrame, process_batch: Callable[[_IngestBatch], DataFrame]
    ) -> DataFrame:
        """Process materialized ``archives`` in one or more batches, hashed by source, and union the results."""
        batch_count_sql = f"greatest(sum(n_bytes) / {self.wave_bytes}, count(*) / {self.wave_archives})"
        cost_sql = read_cost_sql(urls.is_supported("ext"))
        totals = archives.selectExpr(
            f"greatest(least(ceil({batch_count_sql}), count(*)), 1)",
            "sum(n_bytes)",
            cost_sql,
        )
        n_batches, n_bytes, total_cost = totals.first()
        concurrency = max(
            1, min(self.waves_at_once, self.wave_bytes * n_batches // (n_bytes or 1))
        )
        batch_id_sql = f"pmod(xxhash64({', '.join(SOURCE_KEY)}), {n_batches})"
        costs = (
            dict(archives.groupBy(expr(batch_id_sql)).agg(expr(cost_sql)).collect())
            if n_batches > 1
            else {0: total_cost}
        )
        batches = (
            _IngestBatch(
                archives.filter(f"{batch_id_sql} = {i}"), costs.get(i, 0), n_batches
            )
            for i in range(n_batches)
        )
        results = run_pipelined(
            self.store.spark,
            (partial(process_batch, batch) for batch in batches),
            concurrency,
        )
        return reduce(DataFrame.unionByName, results)

    def _replace(
        self, batch: _IngestBatch, manifest: DataFrame, checked: bool
    ) -> DataFrame:
        if checked:
            results, n_selected, read_cost = _detect_changed_archives(
                batch.archives, manifest
            )
            changed = results.filter("chosen")
            with validation.unpacked(
                changed, self.recipe.systems, self.recipe.aliases, read_cost
            ) as members:
                results = self._write_chosen(
                    results, members, n_selected, batch.n_waves
                )
        else:
            with self._examined(batch, latest=True) as (latest, members, _):
                results, n_selected, _ = _detect_changed_archives(latest, manifest)
                results = self._write_chosen(
                    results, members, n_selected, batch.n_waves
                )
        # A source that is now empty did not overwrite its old files, so truncate them explicitly.
        csv_folders.truncate_sources(
            results.filter("n_rows = 0"), self.store.trips_path, list(FILE_COLUMN_TYPES)
        )
        return results

    def _examined(
        self, batch: _IngestBatch, *, latest: bool = False
    ) -> AbstractContextManager[tuple[DataFrame, DataFrame, int]]:
        systems = self.recipe.systems
        aliases = self.recipe.aliases
        return validation.chosen_and_unpacked(
            batch.archives, systems, aliases, latest=latest, work=batch.work
        )

    def _write_chosen(
        self, results: DataFrame, members: DataFrame, n_selected: int, n_batches: int
    ) -> DataFrame:
        run_id_sql = f"{literal(uuid.uuid4().hex)} AS run_id"
        selected = results.filter("chosen").select("archive_id", "landed_at")
        if not n_selected:
            self.store.report_refused(results)
            return results.selectExpr("*", "BIGINT(NULL) AS n_rows", run_id_sql)
        files = members.filter(trip_files.HAS_ROLE).join(selected, "archive_id")

        def write_trips(files: DataFrame) -> DataFrame:
            rows, headers = run_concurrently(
                self.store.spark,
                lambda: build_enriched_rows(
                    files,
                    self.recipe,
                    strategy_for=partial(self.allowance.strategy, n_alike=n_batches),
                ),
                lambda: build_layout_headers(files),
            )
            counts = write_enriched(rows, headers, self.recipe, self.store.trips_path)
            n_rows_sql = "IF(chosen, coalesce(n_rows, 0), NULL) AS n_rows"
            return materialize(
                results.join(counts, SOURCE_KEY, "left").selectExpr(
                    *results.columns, n_rows_sql, run_id_sql
                )
            )

        with scratch_folder(self.store.spark, "bundles") as scratch_dir:
            observed = observe_metrics(
                with_layouts(files, self.recipe), *text_lines.file_stats_sql()
            )
            files = materialize(observed)
            files = text_lines.inspect_files(
                files, scratch_dir, trip_files.ROLES, get_observed_metrics(observed)
            )
            write_results, *_ = run_concurrently(
                self.store.spark,
                lambda: write_trips(files),
                lambda: self.store.report_rejected(
                    trip_files.rejected_lines(files).selectExpr("*", run_id_sql)
                ),
                lambda: self.store.report_refused(results),
            )
        return write_results


def _filter_by_sources(archives: DataFrame, sources: DataFrame) -> DataFrame:
    """Filter archives to ``sources``. No content is shuffled as long as the keys fit the broadcast threshold."""
    join_condition = expr("system_tag <=> _system AND source_id <=> _source")
    return archives.join(
        materialize_with_join_hint(sources.toDF("_system", "_source")),
        join_condition,
        "left_semi",
    )


def _detect_changed_archives(
    candidates: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, int, int]:
    """Flag the ``chosen`` archives as ``is_latest``, and keep ``chosen`` set only where the content changed.

    Also returns the number of changed archives and their estimated extraction cost.
    """
    unchanged = _find_unchanged_archives(candidates.filter("chosen"), manifest)
    results = candidates.join(unchanged, "archive_id", "left").selectExpr(
        "* EXCEPT (chosen, unchanged)",
        "chosen AS is_latest",
        "chosen AND unchanged IS NULL AS chosen",
    )
    observed = observe_metrics(results, "count_if(chosen)", read_cost_sql("chosen"))
    return materialize(observed), *get_observed_metrics(observed)


def _find_unchanged_archives(candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``archive_id`` of each candidate that is byte-identical to its ``used_archive_id`` archive.

    Only files of equal size are read, and their byte ranges are compared in parallel tasks.
    """
    ingested = manifest.selectExpr(
        "archive_id AS used_archive_id", "n_bytes", "location AS used_location"
    )
    observed = observe_metrics(
        candidates.join(shuffled(ingested), ["used_archive_id", "n_bytes"]),
        read_cost_sql(),
    )
    pairs, (read_cost,) = materialize(observed), get_observed_metrics(observed)

    def compare_range(
        location: str, ingested_location: str, start: int, end: int
    ) -> Iterator[tuple]:
        with storage.open_file(location) as new_file, storage.open_file(
            ingested_location
        ) as old_file:
            new_file.seek(start)
            old_file.seek(start)
            yield (new_file.read(end - start) == old_file.read(end - start),)

    comparisons = flat_map_rows(
        split_into_byte_ranges(pairs, work=read_cost),
        compare_range,
        ["location", "used_location", "range_start", "range_end"],
        keep=["archive_id"],
        adds="equal boolean",
    )
    return (
        comparisons.groupBy("archive_id")
        .agg(*exprs("bool_and(equal) AS unchanged"))
        .filter("unchanged")
    )
