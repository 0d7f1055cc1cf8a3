"""Helpers for building small test tables, files and archives."""

import io
import itertools
import warnings
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokeline.settings import DEFAULT_ALIASES, System
from spokeline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_row_ids = itertools.count(1)

SYSTEMS = [
    System(
        "alder",
        "north",
        "https://alder.example/data",
        "html",
        "data-file wide",
        "od_",
        "stations",
    ),
    System("birch", "lakes", "https://birch.example/data", "html", "resource"),
    System("cedar", "north", "https://store.example/cedar", "bucket"),
    System("dogwood", "coast", "https://store.example/dogwood/", "bucket"),
]
LANDED_AT = datetime(2020, 1, 1)


def make_arrow_table(name, rows):
    """Build an Arrow table with the named schema from tuples or dicts. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(tables_dir, **tables):
    """Write all input tables and return the directory. Omitted tables are empty, except systems and aliases."""
    defaults = {
        "systems": map(vars, SYSTEMS),
        "column_aliases": DEFAULT_ALIASES.items(),
    }
    for name in SCHEMAS:
        rows = tables.get(name, defaults.get(name, []))
        pq.write_table(make_arrow_table(name, rows), f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def read_table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def make_trip(
    start="2019-06-03 08:00",
    end="2019-06-03 08:10",
    origin="1",
    destination="2",
    **overrides,
):
    """Build a ``trips`` row with a unique ``row_id``."""
    return {
        "row_id": next(_row_ids),
        "system_tag": "alder",
        "source_id": "s1",
        "landed_at": LANDED_AT,
        "start_date": start,
        "end_date": end,
        "start_station_code": origin,
        "end_station_code": destination,
        **dict.fromkeys(
            ["ride_id", "name", "end_name", "duration_sec", "bike_id", "user_type"]
        ),
        **overrides,
    }


def make_station(code, name=None, latitude=None, longitude=None, **overrides):
    """Build a ``stations`` row."""
    station = {"code": code, "name": name, "latitude": latitude, "longitude": longitude}
    return {
        "system_tag": "alder",
        "source_id": "s1",
        "landed_at": LANDED_AT,
        **station,
        **overrides,
    }


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return ZIP archive bytes built from a path-to-content mapping or (path, content) pairs."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for path, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(zipfile.ZipInfo(path), content, compression)
    return buffer.getvalue()


def get_file_mtimes(root_dir):
    """Return the modification time of each part file under ``root_dir``."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(root_dir).rglob("part-*")
    }
