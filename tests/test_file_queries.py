"""Test queries on extracted files against a reference built on the standard library's CSV reader."""

import re
from collections import Counter, defaultdict

import pytest

from spokeline.queries import files, streams
from spokeline.sinks.published import read_published
from tests.support.compare import assert_rows
from tests.support.plain_files import (
    ReferenceDataset,
    clean_code,
    read_time,
    extract_stations,
)


@pytest.fixture
def folder(tables_dir):
    return ReferenceDataset(tables_dir)


def test_normalize_headers(spark, folder):
    expected = [
        (file.file_id, position, raw, normalized, name, file.names.count(name) > 1)
        for file in folder.files
        if file.is_trip or file.is_station
        for position, (raw, normalized, name) in enumerate(
            zip(file.header, file.normal_names, file.names), start=1
        )
    ]
    assert_rows(files.normalize_headers(spark, folder.path), expected)


def test_header_drift(spark, folder):
    groups = defaultdict(list)
    for file in folder.files:
        if file.is_trip:
            groups[file.source[0], ",".join(sorted(file.names))].append(file)
    expected = [
        (
            *key,
            len(group),
            len({file.source for file in group}),
            min(file.landed_at for file in group),
            max(file.landed_at for file in group),
            group[0].gives_trips,
        )
        for key, group in groups.items()
    ]
    assert_rows(files.header_drift(spark, folder.path), expected)


def test_scan_trips_accounts_for_every_file_and_record(spark, folder, tmp_path):
    trips_df = files.scan_trips(spark, folder.path, output_dir=str(tmp_path))
    assert_rows(trips_df, [trip for file in folder.files for trip in file.trips()])

    def read_report(name):
        return read_published(spark, f"{tmp_path}/{name}").select(
            "system_tag", "source_id", "file_path"
        )

    rejected_files = [
        file for file in folder.files if file.is_trip and not file.gives_trips
    ]
    assert_rows(
        read_report("refused_files"),
        [(*file.source, file.path) for file in rejected_files],
    )
    expected_quarantine = [
        (*file.source, file.path)
        for file in folder.files
        if file.gives_trips
        for fields in file.lines
        if len(fields) > len(file.header)
    ]
    assert_rows(read_report("quarantine"), expected_quarantine)


def test_scan_stations(spark, folder):
    expected = [
        (*source, *row)
        for source, group in folder.sources.items()
        for row in extract_stations(group)
    ]
    assert_rows(files.scan_stations(spark, folder.path), expected)


def test_infer_column_types(spark, folder):
    def infer_type(values):
        patterns = {
            "empty": "(?!)",
            "integer": r"-?[0-9]+",
            "float": r"-?[0-9]+(\.[0-9]+)?",
        }
        matching_types = (
            name
            for name, pattern in patterns.items()
            if all(re.fullmatch(pattern, v) for v in values)
        )
        return next(matching_types, "text")

    expected = []
    for file in folder.files:
        for name in file.names if file.gives_trips else []:
            cells = [record[name] for record in file.records()]
            values = [cell for cell in cells if cell is not None]
            expected.append(
                (
                    file.file_id,
                    name,
                    file.source[0],
                    infer_type(values),
                    len(values),
                    cells.count(None),
                )
            )
    assert_rows(files.infer_column_types(spark, folder.path), expected)


def test_harmonize_trip_files(spark, tables_dir):
    def parse_int(text):
        return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text or "") else None

    expected = [
        {
            **trip,
            "ride_id": record["ride_id"],
            "user_type": record["user_type"],
            "start_ts": read_time(trip["start_date"]),
            "end_ts": read_time(trip["end_date"]),
            "start_station_code": clean_code(trip["start_station_code"]),
            "end_station_code": clean_code(trip["end_station_code"]),
            "duration_sec": parse_int(record["duration_sec"]),
            "bike_id": parse_int(record["bike_id"]),
        }
        for file in ReferenceDataset(tables_dir, files.EXTRA_ALIASES).files
        for trip, record in zip(file.trips(), file.records())
    ]
    assert_rows(files.harmonize_trip_files(spark, tables_dir), expected)


def test_enrich_unpacked_files(spark, folder):
    expected = [
        row for group in folder.complete_sources for row in folder.enriched(group)
    ]
    assert_rows(files.enrich_unpacked_files(spark, folder.path), expected)


def test_output_row_and_column_counts(spark, folder):
    expected = []
    for group in folder.complete_sources:
        row_counts = Counter(row["file_id"] for row in folder.enriched(group))
        attributes = {
            name for file in group if file.gives_stations for name in file.names
        } - {"code"}
        n_added_columns = 18 + 4 - 2 + 2 * len(attributes)
        expected += [
            (
                f.file_id,
                *f.source,
                len(list(f.trips())),
                row_counts[f.file_id],
                len(f.header) + n_added_columns,
            )
            for f in group
            if f.gives_trips
        ]
    assert_rows(files.output_counts(spark, folder.path), expected)


def test_stream_csv_files(spark, folder):
    self_contained_files = [
        file for file in folder.files if file.system["station_token"] is None
    ]
    assert_rows(
        streams.stream_csv_files(spark, folder.path),
        folder.enriched(self_contained_files),
    )
