"""Test the single-file I/O helpers used by Python tasks."""

from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from spokeline.sources import storage


def test_create_file_is_atomic(tmp_path):
    location = f"file:{tmp_path}/a%20b/data.gz"
    with storage.create_file(location) as output:
        output.write(b"first")
        assert not list(storage.list_folder(f"{tmp_path}/a%20b"))
    with pytest.raises(ConnectionError), storage.create_file(location) as output:
        output.write(b"half of the sec")
        raise ConnectionError
    assert [(path.name, path.read_bytes()) for path in tmp_path.glob("a%20b/*")] == [
        ("data.gz", b"first")
    ]


def test_remote_paths_resolve_relative_to_uri_authority(tmp_path, monkeypatch):
    fake_s3 = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(storage, "_connections", {"s3://bucket/": (fake_s3, "bucket")})
    with storage.create_file("s3a://bucket/Q1 2020/100%.csv") as output:
        output.write(b"rows")
    assert (tmp_path / "bucket/Q1 2020/100%.csv").read_bytes() == b"rows"
    assert [name for name, _ in storage.list_folder("s3a://bucket/Q1 2020/")] == [
        "100%.csv"
    ]


@settings(database=None)
@given(text=st.text(min_size=1))
def test_encoded_name_is_single_non_hidden_segment_and_round_trips(text):
    segment = storage.encode_path_segment(text)
    assert "/" not in segment and segment[0] not in "._"
    assert unquote_plus(segment) == text
