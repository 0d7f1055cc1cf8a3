"""Tests for parsing timestamps in non-standard formats."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from spokeline.functions.sql import exprs
from spokeline.operators.time_recovery import recover_times
from spokeline.queries.enrichment import recover_odd_timestamps, time_form_report
from tests.support.compare import assert_rows, records
from tests.support.plain_files import read_time
from tests.support.plain_times import make_timestamp_parser
from tests.support.tables import make_df, read_table, make_trip

TIMESTAMP_FORMATS = [
    "%d/%m/%Y %H:%M:%S",
    "%m/%d/%y %I:%M:%S %p",
    "%d.%m.%y %H:%M:%S",
    "%y-%m-%d %H:%M:%S",
    "%Y/%m/%d %H:%M:%S",
    "%d-%b-%y %H:%M:%S",
    "%A, %B %d, %Y %I:%M:%S%p",
    "%Y%m%d%H%M%S",
    "%Y%m%dT%H%M%SZ",
    "%Y-%m-%dT%H:%M:%S.%f+02:00",
]


def test_timestamps_round_trip_in_each_source_format(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(2019, 1, 1) + timedelta(seconds=rng.randrange(360 * 86400))
        for _ in range(40)
    ]
    timestamps += [
        datetime(2019, 3, 10, 2, 30),
        datetime(2019, 1, 2),
        datetime(2019, 2, 1, 12),
    ]
    cases = [
        (make_trip(ts.strftime(fmt), None, source_id=fmt), ts)
        for fmt in TIMESTAMP_FORMATS
        for ts in timestamps
    ]
    recovered = records(
        recover_times(make_df(spark, "trips", [row for row, _ in cases]))
    )
    assert {r["row_id"]: r["start_ts"] for r in recovered} == {
        row["row_id"]: ts for row, ts in cases
    }


def test_detects_format_and_parses_single_values(spark):
    expected = {
        "2019-07-04": ("standard", datetime(2019, 7, 4)),
        "7/4/19 9:05": ("month_first", datetime(2019, 7, 4, 9, 5)),
        "1/1/74": ("month_first", datetime(1974, 1, 1)),
        "1/1/73": ("month_first", datetime(2073, 1, 1)),
        "3rd Sept 2019": ("day_first", datetime(2019, 9, 3)),
        "43591.5": ("day_number", datetime(2019, 5, 6, 12)),
        "1562230800": ("unix_seconds", datetime(2019, 7, 4, 9)),
        **dict.fromkeys(
            ["25/13/2019 8:05", "6/31/2020", "1/1/19 13:00 pm", "###", "", None],
            (None, None),
        ),
        **dict.fromkeys(
            ["3/4-2019", "3/4/2019 0:30 AM", "3/4/19 8:00:60"], (None, None)
        ),
    }
    trips_df = make_df(
        spark,
        "trips",
        [make_trip(None, text, source_id=str(text)) for text in expected],
    )
    for parse_numbers in (True, False):
        recovered = records(recover_times(trips_df, numbers=parse_numbers))
        assert {
            r["end_date"]: (r["end_form"], r["end_ts"]) for r in recovered
        } == expected
        expected |= dict.fromkeys(["43591.5", "1562230800"], (None, None))


def recover_start_times(spark, raw_values):
    recovered = records(
        recover_times(
            make_df(spark, "trips", [make_trip(text, None) for text in raw_values])
        )
    )
    return {row["start_date"]: row["start_ts"] for row in recovered}


@pytest.mark.parametrize("n_strays", [1, 3])
def test_outliers_do_not_change_inferred_date_order(spark, n_strays):
    start_times = recover_start_times(
        spark, [f"3/{1 + n % 12}/2019" for n in range(600)] + ["25/3/2019"] * n_strays
    )
    assert (start_times["3/1/2019"], start_times["25/3/2019"]) == (
        datetime(2019, 3, 1),
        datetime(2019, 3, 25),
    )


def test_fallback_date_order_rejects_timestamps_after_landed_at(spark):
    start_times = recover_start_times(
        spark, [f"{day}/4/19" for day in range(1, 32)] + ["4/25/19", "4/25/21"]
    )
    assert (start_times["1/4/19"], start_times["4/25/19"]) == (
        datetime(2019, 4, 1),
        datetime(2019, 4, 25),
    )
    assert start_times["31/4/19"] is start_times["4/25/21"] is None


def test_time_form_report_matches_reference_parser(spark, tables_dir):
    rows_by_source, expected = defaultdict(list), []
    for row in read_table(tables_dir, "irregular_trips"):
        rows_by_source[row["system_tag"], row["source_id"]].append(row)
    for source_key, rows in rows_by_source.items():
        raw_values = [
            row[name]
            for row in rows
            for name in ("start_date", "end_date")
            if row[name] is not None
        ]
        timestamps = list(
            filter(
                None,
                map(
                    make_timestamp_parser(
                        raw_values, max(row["landed_at"] for row in rows)
                    ),
                    raw_values,
                ),
            )
        )
        expected.append(
            (
                *source_key,
                len(raw_values),
                len(timestamps),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    agg_exprs = exprs(
        "sum(n_values)",
        "sum(IF(form IS NULL, 0, n_values))",
        "min(earliest)",
        "max(latest)",
    )
    assert_rows(
        time_form_report(spark, tables_dir)
        .groupBy("system_tag", "source_id")
        .agg(*agg_exprs),
        expected,
    )


def test_recovery_preserves_standard_timestamps(spark, sample_dir):
    rows = records(recover_odd_timestamps(spark, sample_dir))
    timestamp_pairs = [(read_time(row["start_date"]), row["start_ts"]) for row in rows]
    assert all(
        standard == recovered for standard, recovered in timestamp_pairs if standard
    )
    assert any(recovered for standard, recovered in timestamp_pairs if not standard)
