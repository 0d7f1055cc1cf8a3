"""Edge-case test tables. All names, pages and corrupt files are synthetic."""

import itertools
import math
import random
import zipfile
from datetime import date, datetime

from tests.support.tables import make_station, make_trip, make_zip

TIME_STRINGS = [
    "2019-06-24 12:00",
    "2019-06-24 12:00:00.999",
    "2019-6-24T9:05:07",
    " 6/25/2019 0:00 ",
    "2019-06-25",
    "2019-07-01 23:59:59.9999999",
    "2019-03-10 01:59:00",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "2020-06-24 12:00",
    "2020-02-29 08:00",
    "2021-01-04 08:00",
    "2021-01-04 08:20",
    "1900-01-01 00:00:01.5",
    "2099-12-31 23:59:59",
    "1899-12-31 23:00",
    "2019-02-30 10:00",
    "2019-06-24 24:00",
    "2019-06-24 12:00:60",
    "2019-06-24 12:00\n",
    "2019-06-24 12:00Z",
    "2019-06-24 12:00.5",
    "7/4/19 9:05",
    "43591.3472",
    "",
    None,
]
CODES = [
    "1",
    "01",
    "1.0",
    "1.",
    "2",
    "2",
    "3",
    "000",
    "0.0",
    "1.10",
    " 1",
    "HB3",
    "hb3",
    "é",
    "",
    None,
]
NAMES = [
    "Main St",
    " main st ",
    'Pier "4", east',
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\ncrlf",
    "駅前 🚲",
    "#1",
    "NULL",
    '"',
    " ",
    "",
    None,
]
SOURCES = [
    ("alder", "s1", datetime(2019, 8, 1)),
    ("alder", "0012", datetime(2020, 8, 1)),
    ("alder", "no list 2019", datetime(2021, 3, 14, 2, 30)),
    ("birch", "s1", datetime(2020, 12, 31, 23, 59)),
    ("birch", "Q1%202020 é=+:*", datetime(2021, 1, 1)),
    ("cedar", "202011", datetime(2022, 1, 1)),
    ("dogwood", "_x", datetime(2019, 8, 1)),
]


def _make_trips():
    choice = random.Random(5).choice
    rows = []
    for _ in range(900):
        system_tag, source_id, landed_at = choice(SOURCES)
        rows.append(
            make_trip(
                choice(TIME_STRINGS),
                choice(TIME_STRINGS),
                choice(CODES),
                choice(CODES),
                system_tag=system_tag,
                source_id=source_id,
                landed_at=landed_at,
                ride_id=choice([None] * 6 + ["a", "A", ""]),
                name=choice(NAMES + [None] * 60),
                end_name=choice(NAMES + [None] * 60),
                duration_sec=choice([None, 0, 1200, -(2**63), 2**63 - 1]),
                bike_id=choice([None, 0, 1, 2]),
                user_type=choice([None, "member", " Casual ", "MEMBER\t", "other"]),
            )
        )
    duplicates = [
        {
            **row,
            "row_id": -n,
            "source_id": choice(["s1", "again"]),
            "landed_at": choice(SOURCES)[2],
        }
        for n, row in enumerate(rows[:20] * 3)
    ]
    return rows + duplicates


def _make_stations():
    later_source = {"source_id": "0012", "landed_at": datetime(2020, 8, 1)}
    same_timestamp_source = {"source_id": "0013", "landed_at": datetime(2020, 8, 1)}
    return [
        make_station("1", "Main St", 45.5, -73.5),
        make_station("01", "Main St", 45.5, -73.5, landed_at=datetime(2019, 1, 1)),
        make_station("2", "Two", 45.6, -73.6),
        make_station("2.0", "Two, renamed", 45.6, -73.6),
        make_station("3", None, 0.0, 0.0),
        make_station("3", None, 0.0, 179.999),
        make_station("0", "Zero", 0.0, -179.999),
        make_station("HB3", "", -999.0, 10.0),
        make_station("hb3", "Pole", 90.0, 0.0),
        make_station("1.10", "Moved", 45.0, -73.0),
        make_station("1.10", "Moved", 45.1, -73.0),
        make_station("é", "Unknown", math.nan, 1.0),
        make_station("", "Blank", 45.5, -73.5),
        make_station(None, "No code", 45.7, -73.7),
        make_station(None, None),
        make_station("1", "Main Street", 45.5, -73.5, **later_source),
        make_station("1", None, 1.0, 1.0, **later_source),
        make_station("2", None, None, None, **later_source),
        make_station("1", "Main St", 45.5, -73.5, **same_timestamp_source),
        make_station("2", None, None, None, **same_timestamp_source),
        make_station("1", "Not applied", 1.0, 2.0, system_tag="birch"),
    ]


HTML_LISTING = """<!DOCTYPE html><html><head><title>Rides</title>
<script>let a = '<a class="resource" href="in-script-2019.zip">2019</a>';</script></head>
<a class="data-file wide" href="https://f.example/a-2019.zip">Year <b>20</b>19 &amp; more</a>
<A HREF='https://f.example/b-2020.zip' CLASS='  data-file
   wide '> 2020 </A>
<a class="wide data-file" href="reordered-2019.zip">x</a>
<a class="data-file wide resource" href="https://f.example/Q1%202020.csv">Ann&eacute;e&#32;&#x32;020</a>
<div data-href="no" title="1 > 0 href='no'" class=resource href=https://f.example/x&amp;amp;y/c-2021.zip>
<a data-class="resource" href="decoy-2019.zip" title="2019">no year</a>
<a class="Resource" href="case-2019.zip">&#128690; &unknown; 2018</a>
<a class="resource">2017, soon</a><a class="resource" href="">2016</a><abbr>2015</abbr>
<p title='<a class="resource" href="quoted-2019.zip">2019</a>' class="resources" href="near-2019.zip">
<!-- <a class="resource" href="comment-2019.zip">2019</a> -->
<a title="<!--" class = "resource" href = "/relative/d-2019.csv.zip">2019</a>
<a class="resource data" href="https://f.example/Q1%202020.zip">again 2020</a>
<a class="resource" href="https://f.example/sheet-2020.xlsx">sheet</a>
<a class="resource" href="https://f.example/done-2020.zip">done</a>
<a class="data-file wide" href="https://f.example/lonely-2020.zip">no stations</a>
"""
BUCKET_LISTING = """<?xml version="1.0"?><ListBucketResult xmlns="http://store.example/doc"><KeyCount>6</KeyCount>
<Contents><Key>202011-rides.zip</Key></Contents><Contents><KEY>old&amp;new/2019 b.csv</KEY></Contents>
<Contents><key> padded-2019.zip </key></Contents><Contents><Key>/rooted-2019.zip</Key></Contents>
<Key/><Key></Key><!-- <Key>hidden-2019.zip</Key> --><Key>index.html</Key><Key>202011-rides.csv</Key>
<Key>cut-2019.zip</Key><Key>shrunk-2019.zip</Key></ListBucketResult>"""

TRIPS_BY_CODE_CSV = (
    "start_date,start_station_code,end_date,end_station_code,Fare  Plan-v.2\n"
    "2019-06-24 12:00,01,2019-06-24 12:30,2.0,a|b\n"
    "2019-06-24 12:00,01,2019-06-24 12:30,2.0,a|b\n"
    "6/30/2019 23:45,NA,never,9\n"
    "2019-06-24 12:00,1,2019-06-24 12:30,2,,\n"
)
TRIPS_BY_NAME_CSV = (
    '\ufeff\r\n"Started At",ended_at,"start station name",END-STATION-ID,latitude,,"a""b`c",${x}\r\n'
    '2019-03-10 02:30,2019-03-10 03:00," Pier ""4"", east ",007,1.5,0,-3,\\\r\n'
    "\r\n"
    '"Started At",ended_at,"start station name",END-STATION-ID,latitude,,"a""b`c",${x}\r\n'
    '2019-07-01,"NULL",5" nail,"",N/A,1,NaN,é\r\n'
    ",,,,,,,\r\n"
    "   \r\n"
    '1,2,"3,3",4,5,6,7,8,9\r\n'
    "2019-07-02,2019-07-03,last line has no end"
)
NUMERIC_COLUMNS_CSV = "start_date,end_date,Duration,bikeid,price,none\n1,2,-5,007,1\n1,2,1.0,1234567890123456789,2.5,NA\n"
STATIONS_CSV = "code,name,latitude,longitude\n1,One,45.5,-73.5\n2,Two,45.6,x\n2,Deux,,\n,No code\n1,a,1,2,3\n"
STATIONS_BY_PK_CSV = "Name,PK,latitude,longitude,docks\r\nOne,1.0,45.50,-73.5,12\r\n"
WIDE_CSV = f"start_date,end_date,{','.join(f'c{n}' for n in range(250))}\n,,{','.join(map(str, range(250)))}\n"
HEADER_ONLY_CSV = "starttime,stoptime"
DUPLICATE_START_COLUMN_CSV = (
    "starttime,started_at,end_date\n2019-01-01,2019-01-01,2019-01-01\n"
)
UNKNOWN_TIME_COLUMNS_CSV = "Start Time,End Time\n2019-01-01 10:00,2019-01-01 10:30\n"


def _make_source_files():
    files = [
        ("alder", "full", "Données 2019/OD_1%20+x.csv", TRIPS_BY_CODE_CSV),
        ("alder", "full", "_od_hidden:name[1].csv.gz", TRIPS_BY_NAME_CSV),
        ("alder", "full", "stations/readme.txt", "not data"),
        ("alder", "full", "Stations.csv", STATIONS_CSV),
        ("alder", "full", "a//more STATIONS.csv", STATIONS_BY_PK_CSV),
        ("alder", "full", "od_by_stations.csv", "zone,remark\n1,2\n"),
        ("alder", "full", "__MACOSX/._od_1.csv", "\x05\x16"),
        ("alder", "no list", "od_1.csv", TRIPS_BY_CODE_CSV),
        ("alder", "bad list", "od_1.csv", TRIPS_BY_CODE_CSV),
        ("alder", "bad list", "stations.csv", "code,pk\n1,1\n"),
        (
            "alder",
            "both",
            "od_stations.csv",
            "code,start_date,end_date,start_station_id\n1,2019-01-01,x,1\n",
        ),
        ("birch", "full", ".hidden", TRIPS_BY_NAME_CSV),
        ("birch", "../up", "../../escape.csv", TRIPS_BY_CODE_CSV),
        ("birch", "x=1", "/rooted.csv", NUMERIC_COLUMNS_CSV),
        ("cedar", "odd", "empty.csv", ""),
        ("cedar", "odd", "blank.csv", "\ufeff\n\r\n"),
        ("cedar", "odd", "header.csv", HEADER_ONLY_CSV),
        ("cedar", "odd", "header.csv/twice.csv", DUPLICATE_START_COLUMN_CSV),
        ("dogwood", "odd", "unknown.csv", UNKNOWN_TIME_COLUMNS_CSV),
    ]
    return [
        (n, system_tag, source_id, datetime(2019 + n % 3, 1 + n % 12, 1), path, body)
        for n, (system_tag, source_id, path, body) in enumerate(files)
    ]


def _make_archives():
    complete_zip = make_zip(
        {
            "d/": "",
            "d/OD_1.csv": TRIPS_BY_CODE_CSV,
            "stations.csv": STATIONS_CSV,
            "notes": b"\xff",
        }
    )
    bad_crc_zip = make_zip({"t.csv": TRIPS_BY_CODE_CSV}, zipfile.ZIP_STORED).replace(
        b"never", b"nevar"
    )
    site_url = "https://f.example/"
    bucket_url = "https://store.example/cedar/"
    archives = [
        ("alder", site_url + "a-2019.zip", 2019, complete_zip),
        ("alder", site_url + "a-2019.zip", 2021, complete_zip),
        (
            "alder",
            site_url + "b-2020.zip",
            2020,
            make_zip({"od_1.csv": TRIPS_BY_NAME_CSV, "stations.csv": STATIONS_CSV}),
        ),
        (
            "alder",
            site_url + "b-2020.zip",
            2021,
            make_zip({"od_1.csv": TRIPS_BY_CODE_CSV, "stations": STATIONS_BY_PK_CSV}),
        ),
        (
            "alder",
            site_url + "lonely-2020.zip",
            2020,
            make_zip({"od_1.csv": TRIPS_BY_CODE_CSV}),
        ),
        (
            "alder",
            site_url + "nameless.zip",
            2020,
            make_zip({"od_1.csv": TRIPS_BY_CODE_CSV, "stations.csv": "name\n"}),
        ),
        ("alder", site_url + "stations.csv", 2020, STATIONS_CSV.encode()),
        ("birch", site_url + "Q1%202020.csv", 2020, TRIPS_BY_NAME_CSV.encode()),
        (
            "birch",
            site_url + "Q1%202020.zip",
            2020,
            make_zip({"t.csv": TRIPS_BY_CODE_CSV}),
        ),
        (
            "birch",
            site_url + "done-2020.zip",
            2020,
            make_zip({"t.csv": TRIPS_BY_CODE_CSV}),
        ),
        (
            "birch",
            site_url + "sheet-2020.xlsx",
            2020,
            make_zip({"t.csv": TRIPS_BY_CODE_CSV}),
        ),
        ("birch", site_url + "loud.ZIP", 2020, make_zip({"t.csv": TRIPS_BY_CODE_CSV})),
        (
            "birch",
            site_url + "latin.csv",
            2020,
            (TRIPS_BY_CODE_CSV + "é").encode("latin-1"),
        ),
        ("birch", site_url + "nothing.csv", 2020, b""),
        ("birch", site_url + "csv", 2020, TRIPS_BY_CODE_CSV.encode()),
        ("birch", site_url + ".csv", 2020, TRIPS_BY_CODE_CSV.encode()),
        (
            "cedar",
            bucket_url + "202011-rides.zip",
            2021,
            make_zip(
                [("t.csv", DUPLICATE_START_COLUMN_CSV), ("t.csv", TRIPS_BY_CODE_CSV)]
            ),
        ),
        ("cedar", bucket_url + "202011-rides.csv", 2019, NUMERIC_COLUMNS_CSV.encode()),
        (
            "cedar",
            bucket_url + "cut-2019.zip",
            2019,
            make_zip({"t.csv": TRIPS_BY_CODE_CSV})[:-30],
        ),
        (
            "cedar",
            bucket_url + "shrunk-2019.zip",
            2019,
            make_zip({"t.csv": TRIPS_BY_CODE_CSV}),
        ),
        (
            "cedar",
            bucket_url + "shrunk-2019.zip",
            2021,
            make_zip({"t.csv": HEADER_ONLY_CSV}),
        ),
        ("cedar", bucket_url + "shrunk-2019.zip", 2022, b"<html>Not found</html>"),
        ("cedar", bucket_url + "same-size.csv", 2020, TRIPS_BY_CODE_CSV.encode()),
        (
            "cedar",
            bucket_url + "same-size.csv",
            2021,
            TRIPS_BY_CODE_CSV.replace("2,,", "2,7").encode(),
        ),
        ("cedar", bucket_url + "flipped.zip", 2020, bad_crc_zip),
        ("cedar", bucket_url + "empty.zip", 2020, b""),
        ("cedar", bucket_url + "hollow.zip", 2020, make_zip({})),
        (
            "cedar",
            bucket_url + "twice.zip",
            2020,
            make_zip(
                {"a.csv": UNKNOWN_TIME_COLUMNS_CSV, "b.csv": DUPLICATE_START_COLUMN_CSV}
            ),
        ),
        (
            "dogwood",
            site_url + "a-2019.zip",
            2019,
            make_zip({"t.zip": make_zip({"d/": "", "t": TRIPS_BY_CODE_CSV})}),
        ),
        (
            "dogwood",
            site_url + "junk.zip",
            2020,
            make_zip({"__MACOSX/../x.zip": b"\xff", "_t": TRIPS_BY_NAME_CSV}),
        ),
        (
            "dogwood",
            site_url + "two.zip",
            2020,
            make_zip({"a": TRIPS_BY_CODE_CSV, "t.zip": make_zip({"a": "", "b": ""})}),
        ),
        (
            "dogwood",
            site_url + "fake.zip",
            2020,
            make_zip({"t.zip": TRIPS_BY_CODE_CSV}),
        ),
        (
            "dogwood",
            site_url + "up.zip",
            2020,
            make_zip({"a/../../t.csv": TRIPS_BY_CODE_CSV}),
        ),
        (
            "dogwood",
            site_url + "root.zip",
            2020,
            make_zip({"/t.csv": TRIPS_BY_CODE_CSV}),
        ),
        (
            "dogwood",
            site_url + "dots.zip",
            2020,
            make_zip({"a..b/..t.csv": TRIPS_BY_CODE_CSV}, zipfile.ZIP_BZIP2),
        ),
    ]
    return [
        (n, system_tag, url, datetime(year, 3, 1), content)
        for n, (system_tag, url, year, content) in enumerate(archives)
    ]


def _make_irregular_archives():
    day_first_csv = (
        "start_date,start_station_id,end_date,end_station_id,Docks\n"
        + "".join(
            f"{day}.3.19 8:00,1,{day}.03.2019 1:30 PM,2,{day}\n"
            for day in (1, 13, 25, 32)
        )
    )
    station_zones_csv = "code,name,Zone,Elev.m\n1,One,A,12.50\n1,One,B,12.50\n2,Two,,\n"
    month_names_csv = 'started_at,ended_at,ride_id\n"July 4, 2019 12:05am",4-Jul-68,r1\n2019/7/4 9:00Z,43591.5\n'
    archives = [
        (
            "alder",
            "rich.zip",
            make_zip(
                {
                    "od_1": day_first_csv,
                    "stations_1": STATIONS_BY_PK_CSV,
                    "stations_2": station_zones_csv,
                }
            ),
        ),
        (
            "alder",
            "plain.zip",
            make_zip({"od_1": day_first_csv, "stations": STATIONS_CSV}),
        ),
        (
            "alder",
            "a-2019.zip",
            make_zip({"od_1": day_first_csv, "stations": STATIONS_CSV}),
        ),
        ("birch", "months.csv", month_names_csv.encode()),
        (
            "cedar",
            "wide.zip",
            make_zip({"wide": WIDE_CSV, "narrow": TRIPS_BY_CODE_CSV}),
        ),
        (
            "cedar",
            "stray.csv",
            b"starttime,stoptime\n3/1/2019,3/2/2019\n25/3/2019,3/4-2019\n",
        ),
    ]
    return [
        (n, system_tag, f"https://f.example/{filename}", datetime(2020, 3, 1), content)
        for n, (system_tag, filename, content) in enumerate(archives)
    ]


def _make_listing_pages():
    bodies = [
        HTML_LISTING,
        BUCKET_LISTING,
        None,
        "",
        "Service unavailable",
        HTML_LISTING * 2,
    ]
    system_tags = ["alder", "birch", "cedar", "dogwood"]
    return [
        (100 - n, system_tag, datetime(2020, 1 + n % 5, 1), body)
        for n, (system_tag, body) in enumerate(itertools.product(system_tags, bodies))
    ]


TABLES = {
    "trips": _make_trips(),
    "stations": _make_stations(),
    "listing_pages": _make_listing_pages(),
    "source_files": _make_source_files(),
    "archives": _make_archives(),
    "irregular_archives": _make_irregular_archives(),
    "irregular_trips": [
        make_trip(f"{day}.3.19", text)
        for day, text in ((1, "4 Jul 2019"), (13, "soon"), (14, None))
    ],
    "ingest_ledger": [("birch", "done-2020", None)] * 2
    + [("cedar", "a-2019", datetime(2020, 1, 1))],
    "year_ranges": [
        ("alder", 2019, 2020),
        ("alder", 2020, None),
        ("cedar", None, 2011),
        ("cedar", 2019, 2019),
        ("dogwood", 2021, 2019),
    ],
    "holiday_dates": [
        ("north", date(2019, 6, 24), "Midsummer; Rowing Day"),
        ("north", date(2019, 7, 1), "Lake Day"),
        ("north", date(2019, 6, 26), 'Day, "quoted"'),
        ("north", date(2022, 1, 4), "A year on"),
        ("lakes", date(2018, 6, 24), "A year back"),
        ("lakes", date(2020, 6, 24), "Midsummer"),
    ],
    "holiday_rules": [
        ("north", "New Year", 1, 1, None, None, "nearest", None),
        ("north", "New Year", 1, 1, None, None, "nearest", 1950),
        ("north", "Älv Day", 1, 1, None, None, "monday", 2020),
        ("north", "Leap Day", 2, 29, None, None, "never", None),
        ("north", "Spill", 12, 29, 5, None, None, None),
        ("north", "Shadowed", 6, 24, None, None, None, None),
        ("coast", "Easter Eve", 13, 40, 9, -1, "monday", 2019),
        ("coast", "No day", 5, None, None, None, None, None),
        ("coast", "No such month", 13, 1, None, None, None, None),
        ("coast", "No such weekday", 5, 1, 8, None, None, None),
        ("coast", "Too late", 5, 1, None, None, None, 2061),
    ],
}
