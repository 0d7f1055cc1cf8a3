"""Example-based tests for the enrichment transform and its individual steps."""

from datetime import date

import pytest

from spokeline.operators import holidays
from spokeline.operators.columns import canonicalize_columns
from spokeline.operators.discovery import find_elements
from spokeline.operators.enrich import enrich
from spokeline.operators.stations import deduplicate_stations, union_stations
from spokeline.operators.timestamps import split_timestamps
from spokeline.sources.public_holidays import get_public_holiday_rules
from spokeline.sources.tables import create_inline_table
from tests.support.compare import assert_rows, records
from tests.support.tables import LANDED_AT, SYSTEMS, make_df, make_station, make_trip

HOLIDAYS = [
    ("north", date(2018, 1, 1), "H1"),
    ("north", date(2018, 6, 24), "H2"),
    ("north", date(2018, 7, 1), "H3"),
    ("north", date(2018, 12, 25), "H4"),
    ("north", date(2019, 1, 1), "H5"),
    ("lakes", date(2018, 3, 12), "Elsewhere"),
]
TRIPS = [
    make_trip("2018-06-24 12:00", "2018-06-24 12:30", "6100.0", "6200"),
    make_trip("2018-06-30 23:45", "2018-07-01 00:15", "6200", "9999"),
    make_trip("2018-12-31 06:00", "2018-12-31 18:00", "6100", "6100"),
]
STATIONS = [
    make_station("6100", "Alpha", 45.5, -73.5),
    make_station("6200", "Bêta", 45.6, -73.6),
] * 2


def enriched(spark, trips=TRIPS, stations=STATIONS):
    stations_df = make_df(spark, "stations", stations).drop("landed_at")
    return enrich(
        make_df(spark, "trips", trips),
        stations_df,
        make_df(spark, "holiday_dates", HOLIDAYS),
        SYSTEMS,
    )


def test_enrich_adds_station_time_and_holiday_columns(spark):
    columns = ["name", "name_end", "start_time_ratio", "start_day_of_week", "end_dt"]
    assert_rows(
        enriched(spark).select(*columns, *holidays.HOLIDAY_COLUMNS),
        [
            ("Alpha", "Bêta", 0.5, 7, date(2018, 6, 24), 0, "H2", 0, "H2"),
            ("Bêta", None, 0.9895833333333334, 6, date(2018, 7, 1), 1, "H3", 6, "H2"),
            ("Alpha", "Alpha", 0.25, 1, date(2018, 12, 31), 1, "H5", 6, "H4"),
        ],
    )


def test_duplicate_station_code_fans_out_only_within_same_source(spark):
    assert (
        enriched(spark, stations=[*STATIONS, make_station("6100", "Alpha 2")]).count()
        == 2 + 1 + 4
    )
    assert (
        enriched(
            spark, stations=[*STATIONS, make_station("6100", "Alpha 2", source_id="s2")]
        ).count()
        == 3
    )


def test_empty_input_returns_full_schema(spark):
    empty_df = enriched(spark, trips=[])
    assert empty_df.count() == 0
    assert empty_df.dtypes == enriched(spark).dtypes


def test_extra_columns_pass_through_in_order(spark):
    trips_df = create_inline_table(
        spark,
        [("alder", "s1", "2018-06-24", "2018-06-24", 6100, 6200.0, 7, "mine")],
        """system_tag string, source_id string, `Started At` string, `ended.at` string,
        `From-Station-Id` int, to_station_id double, docks int, start_year string""",
    )
    stations_df = create_inline_table(
        spark,
        [("alder", "s1", "6200", 12)],
        "system_tag string, source_id string, PK string, Docks int",
    )
    holidays_df = make_df(spark, "holiday_dates", HOLIDAYS)
    (row,) = records(
        enrich(
            canonicalize_columns(trips_df),
            canonicalize_columns(stations_df),
            holidays_df,
            SYSTEMS,
        )
    )
    assert list(row.items())[2:10] == [
        ("start_station_code", 6100),
        ("end_station_code", 6200.0),
        ("docks_trip", 7),
        ("start_year_trip", "mine"),
        ("docks", None),
        ("docks_end", 12),
        ("start_dt", date(2018, 6, 24)),
        ("start_year", 2018),
    ]
    assert list(row)[-5:] == ["end_day_of_week", *holidays.HOLIDAY_COLUMNS]


def test_repeated_separators_are_not_collapsed_and_aliases_do_not_chain(spark):
    df = create_inline_table(spark, [], "`Trip  Duration-a.B` int, A int")
    assert canonicalize_columns(df, {"a": "b", "b": "c"}).columns == [
        "trip__duration_a_b",
        "b",
    ]


def test_duplicate_or_missing_columns_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="named start_date"):
        canonicalize_columns(
            create_inline_table(spark, [], "starttime string, started_at string")
        )
    with pytest.raises(ValueError, match="Missing end_date"):
        split_timestamps(create_inline_table(spark, [], "start_date string"))


def test_stations_are_unioned_by_column_name_and_deduplicated(spark):
    first_df = create_inline_table(
        spark, [("01", "A"), ("2", "B")], "code string, name string"
    )
    second_df = create_inline_table(
        spark, [("A", "1", None), ("B", "2", 9)], "name string, code string, docks int"
    )
    expected = [("1", "A", None), ("2", "B", None), ("2", "B", 9)]
    assert_rows(deduplicate_stations(union_stations([first_df, second_df])), expected)


def test_holiday_calendar_is_sorted_and_searches_up_to_365_days(spark):
    expected = [
        (date(2016, 12, 31), 365, None, 365, None),
        (date(2017, 1, 1), 365, "H1", 365, None),
        (date(2018, 3, 11), 105, "H2", 69, "H1"),
        (date(2018, 6, 24), 0, "H2", 0, "H2"),
        (date(2020, 1, 1), 365, None, 365, "H5"),
        (date(2020, 1, 2), 365, None, 365, None),
    ]
    start_dates = [
        (tag, row[0])
        for tag in ("alder", "cedar")
        for row in [*expected[::-1], (None,)]
    ]
    calendar_df = holidays.build_holiday_calendar(
        create_inline_table(spark, start_dates, "system_tag string, start_dt date"),
        make_df(spark, "holiday_dates", HOLIDAYS * 2),
        SYSTEMS,
    )
    assert [tuple(row)[1:] for row in calendar_df.collect()] == expected


def test_built_in_holidays(spark):
    holiday_rows = holidays.expand_rules(
        get_public_holiday_rules(spark), 2020, 2024
    ).collect()
    names = {(region, day): name for region, day, name in holiday_rows}
    assert names["US-NY", date(2024, 11, 28)] == "Thanksgiving"
    assert names["US-DC", date(2024, 5, 27)] == "Memorial Day"
    assert names["US-DC", date(2021, 12, 31)] == "New Year's Day (observed)"
    assert names["CA-QC", date(2024, 3, 29)] == "Good Friday"
    assert names["CA-ON", date(2022, 12, 26)] == "Boxing Day; Christmas Day (observed)"
    assert ("US-NY", date(2020, 6, 19)) not in names
    with pytest.raises(ValueError, match="CA-QC"):
        get_public_holiday_rules(spark, ["Atlantis"])


def test_elements_are_selected_by_attributes(spark):
    body = """<link rel="data" class="a b" src="one.zip"><link rel="style" class="b" src="two.zip">
              <link class="a" rel="data" src="three.zip">"""
    pages_df = make_df(spark, "listing_pages", [(1, "alder", LANDED_AT, body)])
    elements_df = find_elements(
        pages_df, "link", attributes={"rel": "data", "class": "b"}, url_attribute="src"
    )
    assert_rows(elements_df.select("link_no", "url"), [(1, "one.zip")])
