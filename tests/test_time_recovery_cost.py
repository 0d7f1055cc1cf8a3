"""Recovery runs on both timestamps of every trip, so it must avoid redundant regex evaluation."""

from datetime import datetime

from spokeline.operators.time_recovery import recover_times
from tests.support.tables import make_df, make_trip


def test_time_and_date_regexes_appear_once_per_column_in_plan(spark):
    recovered_df = recover_times(
        make_df(
            spark,
            "trips",
            [make_trip("3 Apr 2019 1:05 p.m. UTC", "2019/04/03 13:25:09+02:00")],
        )
    )
    timestamps = recovered_df.select("start_ts", "end_ts").collect()
    assert timestamps == [
        (datetime(2019, 4, 3, 13, 5), datetime(2019, 4, 3, 13, 25, 9))
    ]
    plan = recovered_df._jdf.queryExecution().analyzed().toString()
    assert plan.count("utc|gmt") == 2
    assert plan.count("[0-9]{1,4}") == 2
