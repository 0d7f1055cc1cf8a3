"""Window functions over groups that are too large for one task.

The helpers split each group into ordered blocks, apply the window within each block, and combine
blocks using one aggregate row per block. ``block_col`` must be non-decreasing in ``order_by`` order,
such as the date of a timestamp. Keys and blocks must not be null. The input is scanned twice, so it
should be stored or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs


def with_running_total(
    df: DataFrame, keys: Sequence[str], block_col: str, order_by: str, value: str
) -> DataFrame:
    """Add the group's ``total`` of ``value`` and its ``running_total`` up to and including the current row."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    block_offsets = (
        df.groupBy(*keys, block_col)
        .agg(*exprs(f"sum({value}) AS subtotal"))
        .selectExpr(
            *keys,
            block_col,
            f"sum(subtotal) OVER ({partition_clause} ORDER BY {block_col}) - subtotal AS carried",
            f"sum(subtotal) OVER ({partition_clause}) AS total",
        )
    )
    block_running_total = (
        f"sum({value}) OVER ({partition_clause}, {block_col} ORDER BY {order_by})"
    )
    return df.join(block_offsets, [*keys, block_col]).selectExpr(
        "* EXCEPT (carried)", f"carried + {block_running_total} AS running_total"
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: str,
    value: str,
    alias: str,
) -> DataFrame:
    """Add column ``alias`` with the group's maximum non-null ``value`` up to and including the current row."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"OVER ({partition_clause} ORDER BY {block_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    preceding_maxima = (
        df.groupBy(*keys, block_col)
        .agg(*exprs(f"max({value}) AS greatest"))
        .selectExpr(*keys, block_col, f"max(greatest) {preceding_window} AS carried")
    )
    return df.join(preceding_maxima, [*keys, block_col]).selectExpr(
        "* EXCEPT (carried)",
        f"greatest(carried, max({value}) OVER ({partition_clause}, {block_col} ORDER BY {order_by})) AS {alias}",
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: str,
    value: str,
    alias: str,
) -> DataFrame:
    """Add column ``alias`` with the ``value`` of the previous row in the group. ``order_by`` must have no ties."""
    keys_sql = ", ".join(keys)
    block_window = f"OVER (PARTITION BY {keys_sql}, {block_col} ORDER BY {order_by})"
    previous_block_values = (
        df.groupBy(*keys, block_col)
        .agg(*exprs(f"max_by({value}, {order_by}) AS closing"))
        .selectExpr(
            *keys,
            block_col,
            f"lag(closing) OVER (PARTITION BY {keys_sql} ORDER BY {block_col}) AS carried",
        )
    )
    return df.join(previous_block_values, [*keys, block_col]).selectExpr(
        "* EXCEPT (carried)",
        f"IF(row_number() {block_window} = 1, carried, lag({value}) {block_window}) AS {alias}",
    )
