"""Read and write trips as CSV with a header, partitioned as ``<path>/system_tag=<tag>/source_id=<id>/``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from spokeline.functions.sql import exprs, literal, quoted
from spokeline.plans.workspace import exists
from spokeline.settings import SOURCE_KEY
from spokeline.sinks.parquet_tables import empty_frame

DEFAULT_CHUNK_SIZE = 400_000

# Escape quotes by doubling them (RFC 4180), treat backslashes literally and preserve whitespace.
_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Mirror how Spark encodes partition values in directory names.
_PARTITION_ESCAPE_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_sources(
    df: DataFrame, path: str, chunk_size: int | None = DEFAULT_CHUNK_SIZE
) -> None:
    """Overwrite the partitions of the sources in ``df``, leaving other partitions unchanged.

    No partition changes until every task has finished, so a failed write is safe to retry. Each
    task writes a file per source that it holds, so ``df`` should already be partitioned by source.

    Args:
        chunk_size: Maximum rows per file, or None for no limit.
    """
    validate_chunk_size(chunk_size)
    _writer(df).option("maxRecordsPerFile", chunk_size or 0).csv(path, header=True)


def validate_chunk_size(chunk_size: int | None) -> None:
    """Raise ValueError unless ``chunk_size`` is positive or None."""
    if chunk_size is not None and chunk_size < 1:
        raise ValueError(f"chunk_size must be positive, not {chunk_size}")


def get_partition_path(system_tag: str, source_id: str) -> str:
    """Return the relative path of a source's partition directory."""
    values = (
        _PARTITION_ESCAPE_CHARS.sub(lambda match: f"%{ord(match.group()):02X}", text)
        for text in (system_tag, source_id)
    )
    return "/".join(
        f"{key}={value or _DEFAULT_PARTITION}" for key, value in zip(SOURCE_KEY, values)
    )


def source_key_sql(path: str) -> list[str]:
    """Return SQL expressions that extract ``system_tag`` and ``source_id`` from a relative file ``path``."""
    values = {
        key: f"regexp_extract({path}, '(?:^|/){key}=(?:{_DEFAULT_PARTITION}/|([^/]*))', 1)"
        for key in SOURCE_KEY
    }
    return [
        f"url_decode(replace({value}, '+', '%2B')) AS {key}"
        for key, value in values.items()
    ]


def truncate_sources(sources: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite the partition of each source in ``sources`` with a header-only file."""
    header = [f"{literal(name)} AS name_{i}" for i, name in enumerate(columns)]
    _writer(sources.select(*SOURCE_KEY).distinct().selectExpr("*", *header)).csv(
        path, header=False
    )


def read_sources(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all partitions with the given schema, or return an empty DataFrame if ``path`` is missing."""
    if not exists(spark, path):
        return empty_frame(spark, schema)
    return _scan(spark, path, schema).selectExpr(*map(quoted, schema.names))


def get_row_counts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan each source's files and return its ``n_rows``, ``n_files`` with data and ``max_file_rows``."""
    df = _scan(spark, path, schema)
    return (
        df.groupBy(*SOURCE_KEY, "_uri")
        .agg(*exprs("count(*) AS n"))
        .groupBy(*SOURCE_KEY)
        .agg(
            *exprs("sum(n) AS n_rows", "count(*) AS n_files", "max(n) AS max_file_rows")
        )
    )


def _writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("overwrite").partitionBy(*SOURCE_KEY)
    return writer.options(partitionOverwriteMode="dynamic", **_DIALECT)


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.options(**_DIALECT).csv(path, schema, header=True, multiLine=True)
    # Spark reads an empty partition value back as null.
    return df.selectExpr("*", "_metadata.file_path AS _uri").fillna("", SOURCE_KEY)
