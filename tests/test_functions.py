"""Unit tests for scalar SQL expressions."""

import csv
import io
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spokeline.functions import csv_text, markup, times, urls, values
from spokeline.functions.sql import literal

TEXTS = st.text(st.sampled_from("ab,\"' \\${}é🚲`%"), max_size=8)


def evaluate(spark, sql, texts):
    """Evaluate a SQL expression for each input string, supplied as column ``x``."""
    df = spark.createDataFrame(pa.table({"x": pa.array(list(texts), pa.string())}))
    return df.selectExpr(f"{sql} AS result").toArrow()["result"].to_pylist()


def assert_maps(spark, sql, expected):
    assert dict(zip(expected, evaluate(spark, sql, expected))) == expected


def test_parses_valid_timestamps(spark):
    expected = {
        "2018-01-01 13:50:57.4340": datetime(2018, 1, 1, 13, 50, 57),
        "2020-02-29T23:59:59.999": datetime(2020, 2, 29, 23, 59, 59),
        " 1/2/2018 0:47 ": datetime(2018, 1, 2, 0, 47),
        "2018-3-11 02:30:00": datetime(2018, 3, 11, 2, 30),
        "1900-1-1": datetime(1900, 1, 1),
    }
    assert_maps(spark, times.parse_time("x"), expected)


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2018",
        "2018-01",
        "2018-01-01 5",
        "2018-01-01 5:5",
        "2018-02-30",
        "1899-12-31",
        "now",
        None,
    ]
    assert_maps(
        spark,
        times.parse_time("x"),
        dict.fromkeys([*texts, "\t2018-01-01", "٢٠١٨-01-01"]),
    )


def test_fractional_seconds_are_truncated_to_microseconds(spark):
    expected = {"1/2/2018 0:47:01.9999999999": datetime(2018, 1, 2, 0, 47, 1, 999999)}
    assert_maps(spark, times.parse_time("x", keep_fraction=True), expected)


def test_day_first_only_affects_slash_separated_dates(spark):
    expected = {
        "1/2/2018": datetime(2018, 2, 1),
        "2018-1-2": datetime(2018, 1, 2),
        "1/13/2018": None,
    }
    assert_maps(spark, times.parse_time("x", day_first=True), expected)


def test_strict_parsing_reports_invalid_value_and_allows_null(spark):
    strict_sql = times.parse_time("x", strict=True)
    assert_maps(spark, strict_sql, {None: None, "2018-01-01": datetime(2018, 1, 1)})
    with pytest.raises(PySparkException, match="Unreadable time: 2018-02-30"):
        evaluate(spark, strict_sql, ["2018-02-30"])


def test_time_features(spark):
    features = times.time_features(times.parse_time("x"))
    sql = (
        "struct("
        + ", ".join(f"{expression} AS {name}" for name, expression in features.items())
        + ")"
    )
    leap_day, dst_gap = evaluate(
        spark, sql, ["2020-02-29 23:59:59.999", "2018-03-11 02:30:00"]
    )
    assert list(leap_day.values()) == [
        date(2020, 2, 29),
        2020,
        2,
        29,
        23,
        59,
        59,
        0.9999884259259261,
        6,
    ]
    assert list(dst_gap.values()) == [
        date(2018, 3, 11),
        2018,
        3,
        11,
        2,
        30,
        0,
        0.10416666666666667,
        7,
    ]


def test_normalize_station_code(spark):
    normalized = {
        "04100": "4100",
        "4100.00": "4100",
        "000": "0",
        "0" + "9" * 30 + ".0": "9" * 30,
    }
    unchanged = ["8012.10", "HB003", " 01", "01\n", "-01", ".0", "", None]
    assert_maps(
        spark,
        values.normalize_station_code("x"),
        normalized | {code: code for code in unchanged},
    )


def test_numeric_parsing(spark):
    assert_maps(
        spark,
        values.parse_bigint("x"),
        {"-007": -7, "1.0": None, " 1": None, "9" * 19: None},
    )
    assert_maps(
        spark,
        values.parse_double("x"),
        {"45.50": 45.5, "-3": -3.0, "12d": None, "Infinity": None},
    )


def test_extracts_file_name_source_id_and_extension(spark):
    sql = f"array({urls.file_name('x')}, {urls.source_id('x')}, {urls.extract_extension('x')})"
    expected = {
        "https://a.example/v1.2/2018%20Q1.csv.zip": [
            "2018%20Q1.csv.zip",
            "2018%20Q1",
            "zip",
        ],
        "README": ["README"] * 3,
        "https://a.example/": [""] * 3,
    }
    assert_maps(spark, sql, expected)


@pytest.mark.parametrize(
    ("prefix", "resolved"), [("", "k"), ("p", "p/k"), ("p/", "p/k")]
)
def test_relative_links_resolve_against_prefix(spark, prefix, resolved):
    assert_maps(
        spark, urls.resolve_link(literal(prefix), "x"), {"k": resolved, "/k": "/k"}
    )


@settings(max_examples=10, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
def test_string_literals_round_trip(spark, texts):
    texts = [*texts, "${spark.master}"]
    assert evaluate(spark, f"array({', '.join(map(literal, texts))})", [""]) == [texts]


@settings(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(st.lists(TEXTS, min_size=1, max_size=5), min_size=5, max_size=30),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_text.parse_header_names("x"), lines) == rows
    assert evaluate(spark, csv_text.has_more_fields("x", "3"), lines) == [
        len(row) > 3 for row in rows
    ]


def test_parses_long_csv_field_without_truncation(spark):
    text = 'a "b", ' * 100_000
    assert evaluate(
        spark, csv_text.parse_header_names("x"), ['"' + text.replace('"', '""') + '"']
    ) == [[text]]


def test_parses_long_html_page_without_truncation(spark):
    filler = " data-x='>'" * 50_000
    page = f"<!--{filler}--><script>{filler}</script><a{filler} href=last>{'<b>.</b>' * 50_000}</a>"
    element = f"{markup.elements('x', 'a')}[0]"
    assert evaluate(spark, markup.get_attribute(element, "href"), [page]) == ["last"]
    assert evaluate(spark, markup.strip_tags(element), [page]) == ["." * 50_000]


def test_entities_are_decoded_once(spark):
    expected = {
        "&lt;&quot;&apos;&eacute;&#65;&#x1F6B2;": "<\"'éA🚲",
        "&amp;lt;": "&lt;",
        "a&b&copy=1 &nope; &#0; &#55296; &#99999999;": "a&b&copy=1 &nope; &#0; &#55296; &#99999999;",
    }
    assert_maps(spark, markup.decode_entities("x"), expected)
