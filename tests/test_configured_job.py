"""Tests for the job entry point, using a local directory of synthetic downloads as the publisher's site."""

import json
from datetime import date

import pytest

from spokeline.__main__ import main
from spokeline.jobs.configured import JobConfig, run_job, year_ranges
from spokeline.operators.discovery import extract_distinct_urls
from spokeline.settings import System
from spokeline.sinks.store import TripStore
from spokeline.sources.fetch import get_next_page_url
from tests.support.awkward_tables import TRIPS_BY_CODE_CSV
from tests.support.compare import assert_rows
from tests.support.tables import get_file_mtimes, make_df, make_zip


@pytest.mark.parametrize(
    ("text", "ranges"),
    [
        ("2020,2023,", [(2020, 2020), (2023, 2023)]),
        ("2017, 2019 - 2021", [(2017, 2017), (2019, 2021)]),
        ("2020-,-2012", [(2020, None), (None, 2012)]),
        ("-", [(None, None)]),
        ("", []),
    ],
)
def test_parse_year_ranges(text, ranges):
    assert year_ranges(text) == ranges


def test_invalid_config_raises_descriptive_errors(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="'last year'"):
        year_ranges("2020, last year")
    with pytest.raises(ValueError, match="alder, birch, cedar, dogwood"):
        run_job(spark, "elm", JobConfig(tables_dir=awkward_dir, data_dir=str(tmp_path)))
    (tmp_path / "config.json").write_text('{"chunksize": 5}')
    with pytest.raises(ValueError, match="chunksize.*chunk_size"):
        JobConfig.load(str(tmp_path / "config.json"))


def test_cli_downloads_listed_sources(spark, tmp_path, capsys):
    site_dir = tmp_path / "site"
    site_dir.mkdir()
    names = [
        "Q1 2019.zip",
        "2016.zip",
        "2019.pdf",
        "gone-2020.zip",
        "ftp://a.example/2020.zip",
    ]
    (site_dir / "index.html").write_text(
        "".join(f'<a class="file" href="{name}">' for name in names)
    )
    for name in names[:3]:
        (site_dir / name).write_bytes(make_zip({"t.csv": TRIPS_BY_CODE_CSV}))
    listing_url = (site_dir / "index.html").as_uri()
    system = {
        "system_tag": "elm",
        "region": "CA-QC",
        "listing_url": listing_url,
        "link_class": "file",
    }
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"years": "2019-", "data_dir": str(tmp_path), "systems": [system]})
    )

    main(["--system", "elm", "--config", str(config_path)])
    assert "|written|1|3|" in capsys.readouterr().out.replace(" ", "")
    store = TripStore(spark, str(tmp_path / "elm"))
    assert_rows(
        store.trips().select("prev_holiday").distinct(), [("St. Jean Baptiste Day",)]
    )
    assert_rows(store.pending("elm").select("url"), [(name,) for name in names[3:]])

    mtimes_before = get_file_mtimes(store.root)
    statuses = ["done_before", "other_year", "unsupported", "pending", "pending"]
    assert_rows(
        run_job(spark, "elm", str(config_path)).select("url", "status"),
        zip(names, statuses),
    )
    assert get_file_mtimes(store.root) == mtimes_before


def test_explicit_urls_match_landing_files_by_name(spark, tmp_path):
    (tmp_path / "landing/elm/monday").mkdir(parents=True)
    for name in ("monday/a%201.csv", "unasked.csv"):
        (tmp_path / "landing/elm" / name).write_text(TRIPS_BY_CODE_CSV)
    make_df(spark, "holiday_dates", [("isle", date(2019, 6, 1), "Own")]).write.parquet(
        str(tmp_path / "days")
    )
    config = JobConfig(
        years="1999",
        holidays=str(tmp_path / "days"),
        data_dir=str(tmp_path),
        systems=[{"system_tag": "elm", "region": "isle"}],
        landing_dir=str(tmp_path / "landing"),
        urls=["https://a.example/a%201.csv", "https://a.example/b.zip"],
    )
    report_df = run_job(spark, "elm", config).select("source_id", "status", "n_rows")
    assert_rows(report_df, [("a%201", "written", 3), ("b", "pending", None)])
    assert TripStore(spark, str(tmp_path / "elm")).trips().first().prev_holiday == "Own"


def test_paginates_bucket_listing_and_keeps_first_url_per_source(spark, tmp_path):
    def make_listing_xml(names, truncated):
        keys = "".join(
            f"<Contents><Key>{tmp_path}/{name}</Key></Contents>" for name in names
        )
        return f"<Result><IsTruncated>{truncated}</IsTruncated><NextMarker>more</NextMarker>{keys}</Result>"

    first_page = [f"{n}-2019.{'zip' if n % 2 else 'csv'}" for n in range(8)]
    second_page = [f"{n}-2019.{'csv' if n % 2 else 'zip'}" for n in range(9)]
    (tmp_path / "index").write_text(make_listing_xml(first_page, "true"))
    (tmp_path / "index?marker=more").write_text(make_listing_xml(second_page, "false"))
    for name in first_page + second_page:
        (tmp_path / name).write_bytes(
            make_zip({"t.csv": TRIPS_BY_CODE_CSV})
            if name.endswith("zip")
            else TRIPS_BY_CODE_CSV.encode()
        )
    listing_url = (tmp_path / "index").as_uri()
    system = {
        "system_tag": "fir",
        "region": "US-NY",
        "listing_url": listing_url,
        "listing_kind": "bucket",
    }
    report_df = run_job(
        spark, "fir", JobConfig(data_dir=str(tmp_path), systems=[system])
    )
    statuses = ["written"] * 8 + ["superseded"] * 8 + ["written"]
    assert_rows(
        report_df.select("url", "status"),
        zip((f"{tmp_path}/{name}" for name in first_page + second_page), statuses),
    )


@pytest.mark.parametrize(
    ("ending", "query"),
    [
        ("<Key>a</Key><Key>b &amp; c</Key>", "marker=b%20%26%20c"),
        (
            "<Key>a</Key><NextContinuationToken>x=</NextContinuationToken>",
            "continuation-token=x%3D",
        ),
    ],
)
def test_get_next_page_url(ending, query):
    url = "https://store.example/fir?prefix=rides"
    assert (
        get_next_page_url(url, f"<IsTruncated>true</IsTruncated>{ending}")
        == f"{url}&{query}"
    )
    assert get_next_page_url(url, ending) is None


@pytest.mark.parametrize(
    ("selector", "urls"),
    [
        ({"link_tag": "a"}, "134"),
        ({"link_text": "^Get & go"}, "12"),
        ({"link_attributes": {"title": "a > b"}}, "123"),
        ({"link_attributes": {"class": "file"}}, "4"),
        (
            {
                "link_tag": "a",
                "link_text": "go$",
                "link_attributes": {"title": "a > b"},
            },
            "13",
        ),
    ],
)
def test_link_selectors(spark, selector, urls):
    body = """<A title="a &gt; b" href=1> Get &amp; <b>go</b></A><area title='a > b' href=2>Get & go</area>
        <a class="file big" title="a > b" href=3>get & go</a><a class=file title="a > b!" href=4>go</a>
        <a title="a > b">Get & go</a><!-- <a title="a > b" href=5>Get & go</a> -->"""
    pages_df = make_df(spark, "listing_pages", [(1, "elm", None, body)])
    system = System("elm", "isle", link_class="file", **selector)
    assert_rows(extract_distinct_urls(pages_df, [system]).select("url"), zip(urls))
