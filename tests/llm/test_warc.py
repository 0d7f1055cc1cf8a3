"""Test WARC parsing and revisit resolution. All records are synthetic."""

import random

import pytest

from spokeline.llm import warc
from spokeline.llm.urls import canonicalize_url
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING
from spokeline.sources.tables import create_inline_table
from tests.llm.corpus import sort_rows

MONDAY = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_id, url, offset_seconds, status, *headers, body=b"", fields=()):
    content_block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
        if status
        else b""
    )
    warc_date = (
        "never"
        if offset_seconds is None
        else f"2024-03-10T06:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status in (304, None) else 'response'}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {warc_date}",
        f"Content-Length: {len(content_block)}",
    ]
    return (
        "\r\n".join([*warc_headers, *fields, "", ""]).encode()
        + content_block
        + b"\r\n\r\n"
    )


def resolve(spark, records, **options):
    raw_df = create_inline_table(
        spark, [(data, "other") for data in records], "record binary, url string"
    ).repartition(3)
    parsed_df = warc.parse_records(raw_df).selectExpr(
        "*", "1 AS outcome", "2 AS original", "3 AS row_number"
    )
    return warc.resolve_revisits(parsed_df, **options).collect()


@pytest.mark.parametrize(
    ("url", "canonical"),
    [
        ("<HTTP://user@Elm.Example.:80#top>", "http://elm.example/"),
        (
            "https://elm.example:8443/a/./b/../%7ec%2f/é/..",
            "https://elm.example:8443/a/~c%2F/",
        ),
        (
            "https://[::1]/A b?z=2&utm_source=x&a=1&&z=1",
            "https://[::1]/A%20b?a=1&z=2&z=1",
        ),
        ("http://elm.example:port/", None),
        ("/relative", None),
        (None, None),
    ],
)
def test_canonicalize_url(url, canonical):
    assert canonicalize_url(url) == canonical == canonicalize_url(canonical)


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_revisit_resolves_to_latest_preceding_full_response(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    rng = random.Random(7)
    captures = [
        (
            rng.randrange(0, 1200, 10),
            f"r{i}",
            rng.choice("aabcde"),
            rng.choice([200, 200, 206, 500, 304, 304]),
        )
        for i in range(500)
    ]
    records = [
        record(
            record_id,
            f"http://ELM.example/{page}#{record_id}",
            offset_seconds,
            status,
            body=record_id.encode(),
        )
        for offset_seconds, record_id, page, status in captures
    ]
    expected = []
    for offset_seconds, record_id, page, status in captures * 2:
        candidates = [
            capture
            for capture in captures
            if capture[0] < offset_seconds and capture[2:] == (page, 200)
        ]
        if status == 304:
            expected.append(
                (record_id, max(candidates)[1], max(candidates)[1].encode())
                if candidates
                else (record_id, None, None)
            )
    rows = resolve(spark, records * 2, require_validator=False)
    assert sort_rows(
        (row.record_id, row.original_id, row.payload) for row in rows
    ) == sort_rows(expected)


def test_revisit_outcomes_for_cache_validators_and_malformed_records(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "validator_mismatch"),
        (['ETag: "1"', MONDAY], ['ETag: "1"', TUESDAY], "resolved"),
        (['ETag: "1"', MONDAY], [MONDAY], "resolved"),
        ([MONDAY], [TUESDAY], "validator_mismatch"),
        (['ETag: "1"'], [MONDAY], "no_validator"),
    ]
    records = [None, b"", b"\xff no record", b"WARC/1.1"]
    expected = {}
    for i, (original_headers, revisit_headers, outcome) in enumerate(cases):
        url = f"http://elm.example/{i}"
        records += [
            record("older", url, 0, 200, *revisit_headers),
            record("old", url, 1, 200, *original_headers),
        ]
        records.append(record(str(i), url, 2, 304, *revisit_headers))
        expected[str(i)] = outcome
    url = "http://elm.example/digest"
    truncated_page_url = "http://elm.example/cut"
    records += [
        record("old", url, 1, 200, MONDAY, fields=["WARC-Payload-Digest: sha1:AA"]),
        record(
            "same digest",
            url,
            2,
            None,
            fields=["WARC-Payload-Digest: sha1:AA", NOT_MODIFIED],
        ),
        record(
            "other digest", url, 2, 304, MONDAY, fields=["WARC-Payload-Digest: sha1:BB"]
        ),
        record("other profile", url, 2, None),
        record("no time", url, None, 304, MONDAY),
        record("no url", "", 2, 304, MONDAY),
        record(
            "marked",
            truncated_page_url,
            1,
            200,
            MONDAY,
            fields=["WARC-Truncated: length"],
        ),
        record("short", truncated_page_url, 1, 200, MONDAY, body=b"a whole page")[:-9],
        record("only parts", truncated_page_url, 2, 304, MONDAY),
    ]
    expected |= {"same digest": "resolved", "other digest": "validator_mismatch"}
    expected |= dict.fromkeys(
        ["no time", "no url", "only parts"], "no_earlier_response"
    )
    rows = resolve(spark, records)
    assert sort_rows((row.record_id, row.outcome) for row in rows) == sort_rows(
        expected.items()
    )
    assert all(
        (row.outcome == "resolved")
        == (row.headers is not None)
        == (row.payload is not None)
        for row in rows
    )


def test_only_permitted_headers_are_merged(spark):
    payload = bytes(range(256)) * 10_000 + b"\r\n\r\n"
    url = "http://elm.example"
    original_headers = [
        "Content-Type: text/html",
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
        MONDAY,
    ]
    revisit_headers = [
        "content-length: 0",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "vary: c,\r\n d",
        "Age: 5",
        MONDAY,
    ]
    [row] = resolve(
        spark,
        [
            record("old", url, 1, 200, *original_headers, body=payload),
            record("new", url, 2, 304, *revisit_headers),
        ],
    )
    merged_headers = [f"{name}: {value}" for name, value in row.headers]
    assert merged_headers == [
        *original_headers[:2],
        "X-Hop: old",
        "vary: c, d",
        "Age: 5",
        MONDAY,
    ]
    assert row.payload == payload


def test_empty_input(spark):
    assert resolve(spark, []) == []
