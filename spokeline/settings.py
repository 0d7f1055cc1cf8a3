"""Configuration for each bike-share system, and the column aliases shared by all of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from spokeline.functions.sql import is_in, lookup

SOURCE_KEY = ["system_tag", "source_id"]
STATION_KEY = ["system_tag", "code"]

# Maps each canonical column name to the normalized header variants that publishers use for it.
HEADER_VARIANTS = {
    "start_date": ("started_at", "trip_start_time", "starttime"),
    "end_date": ("ended_at", "trip_stop_time", "stoptime"),
    "start_station_code": (
        "start_station_id",
        "start_station_number",
        "from_station_id",
        "emplacement_pk_start",
    ),
    "end_station_code": (
        "end_station_id",
        "end_station_number",
        "to_station_id",
        "emplacement_pk_end",
    ),
    "name": ("start_station_name", "start_station", "from_station_name"),
    "end_name": ("end_station_name", "end_station", "to_station_name"),
    "code": ("pk",),
}
DEFAULT_ALIASES: Mapping[str, str] = {
    variant: name for name, variants in HEADER_VARIANTS.items() for variant in variants
}


@dataclass(frozen=True)
class System:
    """Configuration describing how a bike-share system publishes its trip data.

    Attributes:
        system_tag: Short identifier, used in every table and directory.
        region: Region whose holiday calendar applies.
        listing_url: URL that lists the downloads.
        listing_kind: ``html`` for a web page, ``bucket`` for the XML index of a storage bucket.
        link_class: CSS class or classes of the download links on a web page.
        trip_token: Substring of trip file base names. If unset, every file is a trip file.
        station_token: Substring of station file base names. If unset, there are no station files.
        link_tag, link_text, link_attributes: Select download links by element tag, a regex search on
            the element's text, and exact attribute values. If any are set, an element must match
            all that are set, and ``link_class`` is ignored.
    """

    system_tag: str
    region: str
    listing_url: str = ""
    listing_kind: str = "html"
    link_class: str | None = None
    trip_token: str | None = None
    station_token: str | None = None
    link_tag: str | None = None
    link_text: str | None = None
    link_attributes: Mapping[str, str] | None = None

    @property
    def has_selector(self) -> bool:
        return bool(self.link_tag or self.link_text or self.link_attributes)


def select_system(systems: Sequence[System], tag: str) -> System:
    """Return the system with the given tag, or raise a ValueError listing the valid tags."""
    by_tag = {system.system_tag: system for system in systems}
    if tag not in by_tag:
        raise ValueError(
            f"Unknown system {tag!r}; choose one of: {', '.join(sorted(by_tag))}"
        )
    return by_tag[tag]


def system_setting_sql(systems: Sequence[System], field: str) -> str:
    """Return a SQL expression that looks up a system's ``field`` by the row's ``system_tag``."""
    return lookup(
        "system_tag", {system.system_tag: getattr(system, field) for system in systems}
    )


def has_station_lists_sql(systems: Sequence[System]) -> str:
    """Return a SQL predicate for systems that publish station lists. It can be pushed down to Parquet scans."""
    return is_in(
        "system_tag", [s.system_tag for s in systems if s.station_token is not None]
    )
