"""Row-by-row reference implementation of file parsing and enrichment, using only the standard library."""

import csv
import io
import itertools
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, cached_property

from tests.support.plain_times import make_timestamp_parser
from tests.support.tables import read_table

KNOWN_COLUMNS = [
    "start_date",
    "end_date",
    "start_station_code",
    "name",
    "end_station_code",
    "end_name",
]
_FORMATS = [
    date_format + time_format
    for date_format in ("%Y-%m-%d", "%m/%d/%Y")
    for time_format in (" %H:%M:%S", " %H:%M", "T%H:%M:%S", "T%H:%M", "")
]


@cache
def read_time(text):
    without_fraction = re.sub(r"(:\d\d:\d\d)\.\d+\Z", r"\1", (text or "").strip(" "))
    for fmt in _FORMATS:
        try:
            timestamp = datetime.strptime(without_fraction, fmt)
        except ValueError:
            continue
        return timestamp if timestamp.year >= 1900 else None
    return None


def clean_code(code):
    is_number = code is not None and re.fullmatch(r"[0-9]+(\.0*)?", code)
    return str(int(code.split(".")[0])) if is_number else code


def parse_source_url(url):
    """Return the ``source_id`` and file extension of a URL."""
    parts = url.split("/")[-1].split(".")
    return parts[0], parts[-1]


@dataclass
class ReferenceFile:
    system: dict
    source_id: str
    path: str
    content: bytes
    aliases: dict
    file_id: int | None = None
    landed_at: datetime | None = None

    @property
    def source(self):
        return self.system["system_tag"], self.source_id

    @property
    def is_trip(self):
        return self._has(self.system["trip_token"] or "")

    @property
    def is_station(self):
        return self.system["station_token"] is not None and self._has(
            self.system["station_token"]
        )

    def _has(self, token):
        return (
            "__MACOSX/" not in self.path
            and token.lower() in self.path.split("/")[-1].lower()
        )

    @cached_property
    def lines(self):
        text = self.content.decode("utf-8-sig")
        return [next(csv.reader([line])) for line in re.split(r"\r?\n", text) if line]

    @property
    def header(self):
        return self.lines[0] if self.lines else []

    @property
    def normal_names(self):
        return [re.sub(r"[ .-]", "_", name.lower()) for name in self.header]

    @cached_property
    def names(self):
        return [self.aliases.get(name, name) for name in self.normal_names]

    def has_columns(self, *required):
        return len(set(self.names)) == len(self.names) and set(required) <= set(
            self.names
        )

    @property
    def gives_trips(self):
        return self.is_trip and self.has_columns("start_date", "end_date")

    @property
    def gives_stations(self):
        return self.is_station and self.has_columns("code")

    def records(self):
        for fields in self.lines[1:]:
            if len(fields) <= len(self.names):
                values = [
                    None if v in ("", "NA", "N/A", "NULL", "NaN") else v for v in fields
                ]
                yield defaultdict(lambda: None, zip(self.names, values))

    def trips(self):
        for record in self.records() if self.gives_trips else []:
            extra_columns = {
                name: value
                for name, value in record.items()
                if name not in KNOWN_COLUMNS
            }
            yield {
                "file_id": self.file_id,
                "system_tag": self.system["system_tag"],
                "source_id": self.source_id,
                "file_path": self.path,
                "own": extra_columns,
                "other_columns": format_key_value_pairs(extra_columns),
                **{name: record[name] for name in KNOWN_COLUMNS},
            }


def format_key_value_pairs(values):
    return (
        "|".join(
            f"{name}={value}"
            for name, value in sorted(values.items())
            if value is not None
        )
        or None
    )


def extract_stations(files, attributes=()):
    def parse_float(text):
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text or "") else None

    return {
        (
            clean_code(row["code"]),
            row["name"],
            parse_float(row["latitude"]),
            parse_float(row["longitude"]),
        )
        + tuple(row[name] for name in attributes)
        for file in files
        if file.gives_stations
        for row in file.records()
    }


def unzip(content, nested=False):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        paths = [
            p
            for p in archive.namelist()
            if not p.endswith("/") and "__MACOSX/" not in p
        ]
        members = {path: archive.read(path) for path in paths}
    for path in [] if nested else members:
        if path.startswith("/") or "/../" in f"/{path}/":
            raise ValueError(path)
        if path.endswith(".zip"):
            (members[path],) = unzip(members[path], nested=True).values()
    return members


class ReferenceDataset:
    """Expected results computed from a directory of input tables."""

    def __init__(self, path, extra_aliases=(), irregular=False):
        self.irregular = irregular
        self.path = path
        self.systems = {row["system_tag"]: row for row in read_table(path, "systems")}
        self.aliases = dict(
            tuple(row.values()) for row in read_table(path, "column_aliases")
        )
        self.aliases.update(extra_aliases)
        self.ledger = {
            (r["system_tag"], r["source_id"]) for r in read_table(path, "ingest_ledger")
        }
        self.holidays = {
            (row["region"], row["holiday_date"]): row["holiday_name"]
            for row in read_table(path, "holiday_dates")
        }

    @cached_property
    def files(self):
        return [
            ReferenceFile(
                self.systems[tag],
                source,
                path,
                body.encode(),
                self.aliases,
                file_id,
                landed_at,
            )
            for file_id, tag, source, landed_at, path, body in map(
                dict.values, read_table(self.path, "source_files")
            )
        ]

    @cached_property
    def sources(self):
        files_by_source = defaultdict(list)
        for file in self.files:
            files_by_source[file.source].append(file)
        return files_by_source

    @property
    def complete_sources(self):
        return [
            files
            for files in self.sources.values()
            if files[0].system["station_token"] is None
            or any(file.is_station for file in files)
        ]

    @cached_property
    def archives(self):
        """Archives sorted by landing time, each with its ``files`` (None if extraction fails) and ``status``."""
        table = "irregular_archives" if self.irregular else "archives"
        rows = sorted(
            read_table(self.path, table),
            key=lambda r: (r["landed_at"], r["archive_id"]),
        )
        for row in rows:
            row["source_id"], row["ext"] = parse_source_url(row["url"])
            row["source"] = row["system_tag"], row["source_id"]
            row["files"] = self._members(row)
            row["status"] = self._status(row)
        return rows

    def _members(self, archive):
        members = (
            {archive["url"].split("/")[-1]: archive["content"]}
            if archive["ext"] == "csv"
            else {}
        )
        if archive["ext"] == "zip":
            try:
                members = unzip(archive["content"])
            except (zipfile.BadZipFile, ValueError):
                return None
        system = self.systems[archive["system_tag"]]
        return [
            ReferenceFile(
                system,
                archive["source_id"],
                *member,
                self.aliases,
                landed_at=archive["landed_at"],
            )
            for member in members.items()
        ]

    def _status(self, archive):
        if archive["ext"] not in ("zip", "csv"):
            return "unsupported"
        if archive["files"] is None:
            return "bad_archive"
        files = [file for file in archive["files"] if file.is_trip or file.is_station]
        if any(
            file.content.decode(errors="ignore").encode() != file.content
            for file in files
        ):
            return "bad_encoding"
        if not all(file.has_columns() for file in files):
            return "duplicate_column"
        requires_stations = (
            self.systems[archive["system_tag"]]["station_token"] is not None
        )
        join_keys = (
            ["start_station_code", "end_station_code"] if requires_stations else []
        )
        for file in files:
            is_invalid_trip_file = file.is_trip and not (
                file.gives_trips and file.has_columns(*join_keys)
            )
            if is_invalid_trip_file or (file.is_station and not file.gives_stations):
                return "missing_column"
        return (
            "no_stations"
            if requires_stations and not any(file.is_station for file in files)
            else "ok"
        )

    def chosen(self, archives=None):
        """Return the first valid archive for each source not yet in the ingest ledger."""
        first_by_source = {}
        for archive in self.archives if archives is None else archives:
            if archive["status"] == "ok" and archive["source"] not in self.ledger:
                first_by_source.setdefault(archive["source"], archive)
        return list(first_by_source.values())

    def ingested(self, archives=None):
        return [
            row
            for archive in self.chosen(archives)
            for row in self.enriched(archive["files"])
        ]

    def enriched(self, files):
        """Return the enriched trips for the files of a single source."""
        base_columns, parse_timestamp, attributes = (
            ["name", "latitude", "longitude"],
            read_time,
            [],
        )
        if self.irregular and files:
            attributes = sorted(
                {n for f in files if f.gives_stations for n in f.names}
                - {"code", *base_columns}
            )
            parse_timestamp = make_timestamp_parser(
                [t[n] for f in files for t in f.trips() for n in KNOWN_COLUMNS[:2]],
                files[0].landed_at,
            )
        station_columns = [
            name + suffix
            for suffix in ("", "_end")
            for name in base_columns + attributes
        ]
        attribute_columns = [
            name + suffix for suffix in ("", "_end") for name in attributes
        ]
        n_extra_columns = len(
            {n for f in files if f.gives_trips for n in f.names} - set(KNOWN_COLUMNS)
        ) + len(attribute_columns)
        stations = extract_stations(files, attributes)
        rows = []
        for file in files:
            for trip in file.trips():
                start_matches, end_matches = (
                    [s[1:] for s in stations if s[0] == clean_code(trip[join_key])]
                    or [(None,) * (len(station_columns) // 2)]
                    for join_key in ("start_station_code", "end_station_code")
                )
                derived = _time_features(
                    "start", parse_timestamp(trip["start_date"])
                ) | _time_features("end", parse_timestamp(trip["end_date"]))
                derived |= self._holiday_columns(
                    file.system["region"], derived["start_dt"]
                )
                if file.system["station_token"] is None:
                    derived["name"] = trip["name"]
                for start, end in itertools.product(start_matches, end_matches):
                    row = {
                        **trip,
                        **dict(zip(station_columns, start + end)),
                        **derived,
                        "n_own_columns": n_extra_columns,
                    }
                    extra_columns = {
                        n + "_trip" * (n in station_columns or not n): value
                        for n, value in trip["own"].items()
                    }
                    rows.append(
                        row
                        | {
                            "written": extra_columns
                            | {name: row[name] for name in attribute_columns}
                        }
                    )
        return rows

    def _holiday_columns(self, region, day):
        columns = dict.fromkeys(
            ["next_delay", "next_holiday", "prev_delay", "prev_holiday"]
        )
        for direction, step in (("next", 1), ("prev", -1)) if day else ():
            candidates = (
                (n, self.holidays.get((region, day + timedelta(step * n))))
                for n in range(366)
            )
            nearest = next(
                (candidate for candidate in candidates if candidate[1] is not None),
                (365, None),
            )
            columns[f"{direction}_delay"], columns[f"{direction}_holiday"] = nearest
        return columns


def _time_features(prefix, timestamp):
    names = [
        "dt",
        "year",
        "month",
        "day",
        "hour",
        "minute",
        "second",
        "time_ratio",
        "day_of_week",
    ]
    values = [None] * len(names)
    if timestamp:
        seconds = timestamp.hour * 3600 + timestamp.minute * 60 + timestamp.second
        values = [
            timestamp.date(),
            *timestamp.timetuple()[:6],
            seconds / 86400,
            timestamp.isoweekday(),
        ]
    return {f"{prefix}_{name}": value for name, value in zip(names, values)}
