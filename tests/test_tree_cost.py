"""Tests for the intermediate data stored per trip when enriching a directory tree."""

from spokeline.jobs import unpacked
from spokeline.plans.workspace import spill
from spokeline.queries.files import enrich_unpacked_files
from tests.support.tables import LANDED_AT, write_tables


def test_column_names_are_not_stored_with_every_trip(spark, tmp_path, monkeypatch):
    spilled_rows = []

    def spill_spy(df):
        spilled_df = spill(df)
        spilled_rows.extend(spilled_df.collect())
        return spilled_df

    monkeypatch.setattr(unpacked, "spill", spill_spy)
    sources = [
        (
            n,
            "birch",
            str(n),
            LANDED_AT,
            "rides.csv",
            f"start_date,end_date,{name}\n2019-07-04,2019-07-05,{n}\n",
        )
        for n, name in enumerate(["fare_class", "helmet_size"])
    ]
    trips_df = enrich_unpacked_files(
        spark, write_tables(tmp_path, source_files=sources)
    )
    assert sorted(trips_df.select("file_id", "other_columns").collect()) == [
        (0, "fare_class=0"),
        (1, "helmet_size=1"),
    ]
    assert len(spilled_rows) == 2
    assert "fare_class" not in repr(spilled_rows)
