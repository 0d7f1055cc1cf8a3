"""Weighted source mixing: allocate per-source targets, compute sampling rates, and round to copy counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from spokeline.functions.sql import exprs, quoted
from spokeline.llm.entropy_balancing import Constraints, compute_sampling_rates
from spokeline.llm.staging import stage_lookup, stage_for_shuffle_join, stage
from spokeline.plans.windows import with_running_total
from spokeline.sources.tables import create_inline_table

MAX_SOURCES = 20_000
MAX_BALANCED_VALUES = 500

_WORD_COUNT_EXPR = (
    r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS bigint)"
)


class Mixture(NamedTuple):
    """Sampling configuration for a corpus. Sizes are measured in whitespace-delimited words.

    Attributes:
        weights: Weight per source; sources missing from a mapping get zero. A sequence is assigned to the
            sources in code point order, nulls last, and is cycled if it is too short.
        scale: Output size as a multiple of the corpus size.
        max_copies: Maximum number of copies of a document. Any shortfall this cap causes in a source is
            redistributed to the other sources by weight.
        balance: Columns whose distribution by word count should be preserved, as far as the source
            targets allow.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    scale: float = 1.5
    max_copies: int = 2
    balance: Sequence[str] = ("lang",)
    seed: int = 0


def plan_copies(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute the number of copies to sample for each row of ``doc_id``, ``text`` and ``source``.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, the source's ``source_size`` and
    ``target``, ``rate`` and ``copies``. ``copies`` is the rate rounded down or up so that each source is
    within half a document of its target. Results do not depend on the partitioning.

    A null in ``source`` or a balance column is a separate category. Texts that are null or have no words
    are never sampled. Null ids are treated like any other id, and duplicate rows are rounded together as
    one larger document. Sources and balance values must have low cardinality: exceeding ``MAX_SOURCES`` or
    ``MAX_BALANCED_VALUES`` raises ``ValueError``.
    """
    return (
        _plan_distinct_row_copies(docs, mixture)
        .selectExpr("*", "explode(sequence(1, n_rows))")
        .select("doc_id", "source", "size", "source_size", "target", "rate", "copies")
    )


def mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_copies`, preserving all columns."""
    copy_counts = stage_for_shuffle_join(
        _plan_distinct_row_copies(docs, mixture)
        .filter("copies > 0")
        .select("row_key", "copies")
    )
    return (
        docs.selectExpr("struct(*) AS document", f"{_row_key_expr(mixture)} AS row_key")
        .join(copy_counts, "row_key")
        .selectExpr("inline(array_repeat(document, copies))")
    )


def allocate_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: int
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``max_copies`` times a source's size."""
    limits = max_copies * sizes
    targets = np.zeros(len(sizes))
    has_capacity = weights > 0
    while has_capacity.any():
        targets[has_capacity] = (
            (total - targets[~has_capacity].sum())
            * weights[has_capacity]
            / weights[has_capacity].sum()
        )
        if (targets <= limits).all():
            break
        has_capacity &= targets <= limits
        targets = np.minimum(targets, limits)
    return targets


def _labels_expr(mixture: Mixture) -> str:
    """Build a SQL expression for an array of the source and balance columns, cast to strings."""
    return f"array({', '.join(f'CAST({quoted(name)} AS string)' for name in ['source', *mixture.balance])})"


def _row_key_expr(mixture: Mixture) -> str:
    return f"xxhash64(CAST(doc_id AS bigint), to_json({_labels_expr(mixture)}), text)"


def _plan_distinct_row_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    distinct_df = stage(
        docs.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id",
            f"{_row_key_expr(mixture)} AS row_key",
            f"{_labels_expr(mixture)} AS labels",
            f"{_WORD_COUNT_EXPR} AS size",
        )
        .groupBy("doc_id", "row_key", "labels", "size")
        .agg(*exprs("count(*) AS n_rows"))
    )
    distinct_df = distinct_df.selectExpr(
        "*", "transform(labels, (label, i) -> xxhash64(i, label)) AS constraints"
    )
    distinct_df = distinct_df.selectExpr(
        "*", "xxhash64(constraints) AS cell", "size * n_rows AS tokens"
    )
    cells_df = stage(
        distinct_df.groupBy("cell", "labels", "constraints").agg(
            *exprs("sum(tokens) AS tokens", "count(*) AS n_rows")
        )
    )
    sources, balance_values = _collect_marginals(cells_df)
    constraints = _build_constraints(sources, balance_values, mixture)
    targets_df = create_inline_table(
        docs.sparkSession,
        [
            (s.key, s.label, s.tokens, s.n_rows, target)
            for s, target in zip(sources, constraints.targets.tolist())
        ],
        "source_key bigint, source string, source_size bigint, source_rows bigint, target double",
    )
    return _round_by_pareto_sampling(
        distinct_df.selectExpr(
            "* EXCEPT (labels, constraints)", "constraints[0] AS source_key"
        )
        .join(targets_df.hint("broadcast"), "source_key")
        .join(stage_lookup(compute_sampling_rates(cells_df, constraints)), "cell")
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64(row_key, {mixture.seed}L), 12) AS lot"
        )
    )


def _collect_marginals(cells_df: DataFrame) -> tuple[list[Row], list[Row]]:
    """Collect ``key``, ``label``, ``tokens`` and ``n_rows`` per source and per balance value, in sorted order."""
    marginals = (
        cells_df.selectExpr("*", "posexplode(labels) AS (margin, label)")
        .groupBy("margin", "label", *exprs("constraints[margin] AS key"))
        .agg(*exprs("sum(tokens) AS tokens", "sum(n_rows) AS n_rows"))
        .take(MAX_SOURCES + MAX_BALANCED_VALUES + 1)
    )
    marginals.sort(key=lambda row: (row.margin, row.label is None, row.label))
    n_sources = sum(row.margin == 0 for row in marginals)
    if n_sources > MAX_SOURCES or len(marginals) - n_sources > MAX_BALANCED_VALUES:
        raise ValueError(
            f"A mixture may have {MAX_SOURCES} sources and {MAX_BALANCED_VALUES} balanced values"
        )
    return marginals[:n_sources], marginals[n_sources:]


def _build_constraints(
    sources: list[Row], balance_values: list[Row], mixture: Mixture
) -> Constraints:
    if isinstance(mixture.weights, Mapping):
        weights = [mixture.weights.get(source.label, 0) for source in sources]
    else:
        weights = list(islice(cycle(mixture.weights), len(sources)))
    token_counts = np.array([row.tokens for row in sources + balance_values], float)
    sizes = token_counts[: len(sources)]
    targets = allocate_targets(
        sizes, np.array(weights, float), mixture.scale * sizes.sum(), mixture.max_copies
    )
    balance_targets = token_counts[len(sources) :] * targets.sum() / max(sizes.sum(), 1)
    keys = np.array([row.key for row in sources + balance_values], np.int64)
    return Constraints(
        keys,
        token_counts,
        np.concatenate([targets, balance_targets]),
        len(sources),
        mixture.max_copies,
    )


def _round_by_pareto_sampling(df: DataFrame) -> DataFrame:
    """Round sampling rates to integer copy counts using Pareto sampling.

    Rows are ranked by their random draw (``lot``) and the fractional part of their rate, then rounded up in
    that order until the source's target is met. The running total for a source with n rows is computed in
    about sqrt(n) blocks, so a large source is distributed across the cluster.
    """
    prioritized_df = (
        df.selectExpr(
            "*",
            "floor(rate) AS whole",
            "rate % 1 AS fraction",
            "(lot + 0.5D) / pow(2, 52) AS draw",
        )
        .selectExpr(
            "*",
            "draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)) AS priority",
        )
        .selectExpr(
            "*",
            "floor(IF(fraction = 0, 1 + draw, priority) * sqrt(source_rows)) AS block",
        )
    )
    base_totals_df = stage_lookup(
        prioritized_df.groupBy("source_key").agg(
            *exprs("sum(whole * tokens) AS secured")
        )
    )
    should_round_up = "fraction > 0 AND secured + running_total - tokens / 2 <= target"
    return (
        with_running_total(
            prioritized_df, ["source_key"], "block", "priority, row_key", "tokens"
        )
        .join(base_totals_df, "source_key")
        .selectExpr(
            "*", f"int(IF(size = 0, 0, whole + int({should_round_up}))) AS copies"
        )
    )
