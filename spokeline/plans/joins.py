"""Join strategy selection based on the measured size of one side."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokeline.functions.sql import is_in, quoted
from spokeline.plans.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.spokeline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
MAX_LISTED_PARTITIONS = 10_000

BROADCAST = "broadcast"
SORT_MERGE = "merge"


def lookup_strategy(table: DataFrame) -> str:
    """Return the join hint for ``table``: ``BROADCAST`` if its measured size fits the limit, else ``SORT_MERGE``.

    Spark's own estimate is the size on disk, and station lists are so repetitive that they decompress
    to forty times that. Above the limit both sides are shuffled, and adaptive query execution splits
    skewed partitions.
    """
    return choose_join_strategy(table.sparkSession, estimate_size_bytes(table))


def choose_join_strategy(spark: SparkSession, n_bytes: int) -> str:
    """Return the join hint for a table with a known in-memory size."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    return BROADCAST if n_bytes <= limit else SORT_MERGE


class BroadcastBudget:
    """A cumulative broadcast limit for a series of lookup tables, so many small ones cannot exceed it."""

    def __init__(self) -> None:
        self._spent, self._spending = 0, threading.Lock()

    def strategy(self, table: DataFrame, n_alike: int = 1) -> str:
        """Return the join hint for the next ``table``, one of ``n_alike`` expected tables of similar size."""
        n_bytes = estimate_size_bytes(table)
        if not n_bytes:
            return BROADCAST
        with self._spending:
            strategy = choose_join_strategy(
                table.sparkSession, max(n_alike * n_bytes, self._spent + n_bytes)
            )
            if strategy == BROADCAST:
                self._spent += n_bytes
        return strategy


def materialize_with_join_hint(table: DataFrame) -> DataFrame:
    """Materialize a derived lookup table and add a join hint based on its actual size.

    Spark estimates an aggregate of the trips to be as large as its input, and would shuffle the
    other side of the join before runtime statistics are available.
    """
    table = materialize(table)
    return table.hint(lookup_strategy(table))


def shuffled(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows over time, such as a ledger.

    Otherwise Spark would broadcast it while its files are small, in full for every wave or batch.
    """
    return table.hint(SORT_MERGE)


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a table's size as Spark rows: eight bytes per row, field and string array element, plus string data."""
    dtypes = table.dtypes
    size_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in dtypes
        if dtype == "string"
    ]
    arrays = [quoted(name) for name, dtype in dtypes if dtype == "array<string>"]
    size_exprs += [
        f"coalesce(8 * array_size({name}) + octet_length(array_join({name}, '')), 0)"
        for name in arrays
    ]
    row_bytes = " + ".join([f"{8 * (len(dtypes) + 1)}L", *size_exprs])
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def prune_partitions(
    table: DataFrame, rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter a partitioned table to the partitions that appear in ``rows``.

    Up to ``MAX_LISTED_PARTITIONS`` partitions are listed in a filter, so that no other files are
    opened. Above that limit a semi join is used.
    """
    partition_key = f"to_json(struct({', '.join(partition_by)}))"
    partitions_df = (
        rows.select(*partition_by).distinct().selectExpr(f"{partition_key} AS _touched")
    )
    partition_rows = partitions_df.take(MAX_LISTED_PARTITIONS + 1)
    if len(partition_rows) > MAX_LISTED_PARTITIONS:
        return table.join(
            materialize_with_join_hint(partitions_df),
            expr(f"{partition_key} = _touched"),
            "left_semi",
        )
    return table.filter(is_in(partition_key, [row[0] for row in partition_rows]))
