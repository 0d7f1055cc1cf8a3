"""Parse WARC records and resolve "not modified" revisit records to their original responses.

A crawler that receives a 304 stores only that response. The page is reconstructed from the latest prior full
response for the same URL, if their validators match, with headers updated as in an HTTP cache (RFC 9111).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs, is_in
from spokeline.llm.staging import stage
from spokeline.llm.texts import map_blocks
from spokeline.llm.urls import canonicalize_url
from spokeline.plans.joins import BROADCAST, SORT_MERGE, lookup_strategy

# Headers that are hop-by-hop or describe the stored payload. A 304 response must not overwrite them.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
RECORD_COLUMNS = """record_id string, record_type string, url string, captured string, profile string,
    payload_digest string, is_complete boolean, status int, headers array<struct<name: string, value: string>>,
    payload binary"""

_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")
_LENGTH = re.compile(r"[0-9]{1,18}")


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the ``record`` column, which holds one raw WARC record per row, into ``RECORD_COLUMNS``.

    ``url`` is the canonicalized target URI. ``is_complete`` is false if the record is marked as truncated or
    segmented, or is shorter than its declared length. Null or non-WARC input produces a row of nulls.
    """

    def parse_block(block: pa.RecordBatch) -> list:
        return list(zip(*map(_parse_record, block["record"].to_pylist())))

    return map_blocks(
        raw_df.selectExpr("CAST(record AS binary) AS record"),
        parse_block,
        RECORD_COLUMNS,
        "record",
    )


def resolve_revisits(
    records: DataFrame, *, require_validator: bool = True
) -> DataFrame:
    """Return one row per revisit record with status 304 or the server-not-modified profile.

    The original is the latest complete response with status 200 and the same ``url`` that was captured
    strictly earlier, with ties broken by the greatest record ID. The ``outcome`` is ``resolved``,
    ``no_earlier_response``, ``validator_mismatch`` or ``no_validator``. Payload digests must match when both
    are present. ETags are compared next, falling back to ``Last-Modified``; a strong ETag in the revisit
    requires a strong ETag in the original. If validation fails, older responses are not tried.

    The output has ``record_id``, ``url``, ``captured_at``, ``outcome``, ``original_id``, ``original_at`` and,
    if resolved, the merged ``headers`` and the ``payload``. A revisit without a valid URL or timestamp gets
    ``no_earlier_response``. Duplicate revisits each get a row; duplicate responses cause no join fan-out.

    Args:
        records: Output of :func:`parse_records`.
        require_validator: If false, also resolve revisits that have no validator to compare.
    """
    revisit_filter = "record_type = 'revisit' AND (status = 304 OR profile LIKE '%/server-not-modified')"
    response_filter = "record_type = 'response' AND status = 200 AND is_complete"
    captures = stage(
        records.filter(f"({revisit_filter}) OR ({response_filter})").selectExpr(
            "monotonically_increasing_id() AS row_number",
            "record_type = 'revisit' AS is_revisit",
            "record_id",
            "url",
            "try_cast(captured AS timestamp) AS captured_at",
            "payload_digest",
            "coalesce(headers, array()) AS headers",
            "payload",
        )
    )
    revisits = captures.filter("is_revisit").drop("payload")
    matches = stage(
        revisits.join(
            _find_latest_prior_responses(captures), ["url", "captured_at"], "left"
        )
    )
    originals = captures.filter("NOT is_revisit").selectExpr(
        "row_number AS original_row",
        "struct(record_id, captured_at, payload_digest, headers, payload) AS original",
    )
    original_keys = matches.select("original_row")
    if lookup_strategy(original_keys) == BROADCAST:
        originals = originals.join(
            original_keys.hint(BROADCAST), "original_row", "left_semi"
        )
    # Give unmatched revisits unique join keys to avoid skew: null keys would all go to one partition.
    matches = matches.selectExpr(
        "* EXCEPT (original_row)",
        "coalesce(original_row, -1 - row_number) AS original_row",
    )
    return (
        matches.join(originals.hint(SORT_MERGE), "original_row", "left")
        .selectExpr("*", f"{_revisit_outcome_sql(require_validator)} AS outcome")
        .selectExpr(
            "record_id",
            "url",
            "captured_at",
            "outcome",
            "original.record_id AS original_id",
            "original.captured_at AS original_at",
            f"IF(outcome = 'resolved', {_updatable_headers_sql('headers')}, NULL) AS updates",
            "original.headers AS stored",
            "IF(outcome = 'resolved', original.payload, NULL) AS payload",
        )
        .selectExpr(
            "* EXCEPT (updates, stored, payload)",
            """concat(filter(stored, old -> NOT exists(updates, new -> lower(new.name) = lower(old.name))),
                      updates) AS headers""",
            "payload",
        )
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Find the ``original_row`` for each revisit's ``url`` and ``captured_at``.

    Captures are windowed by URL and minute, and a per-minute aggregate carries the latest response forward.
    This spreads a heavily crawled URL across many tasks to avoid skew, and never sorts payloads.
    """
    response_sql = "IF(is_revisit, NULL, struct(captured_at, record_id, payload_digest, row_number))"
    by_timestamp = (
        captures.filter("url IS NOT NULL AND captured_at IS NOT NULL")
        .groupBy("url", "captured_at")
        .agg(
            *exprs(
                f"max({response_sql}) AS response",
                "bool_or(is_revisit) AS is_revisited",
            )
        )
        .selectExpr("*", "floor(unix_seconds(captured_at) / 60) AS minute")
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_by_minute = (
        by_timestamp.groupBy("url", "minute")
        .agg(*exprs("max(response) AS response"))
        .selectExpr(
            "url",
            "minute",
            f"max(response) OVER (PARTITION BY url ORDER BY minute {window_frame}) AS carried",
        )
    )
    prior_in_minute_sql = f"max(response) OVER (PARTITION BY url, minute ORDER BY captured_at {window_frame})"
    return stage(
        by_timestamp.join(prior_by_minute, ["url", "minute"])
        .selectExpr(
            "*", f"coalesce({prior_in_minute_sql}, carried).row_number AS original_row"
        )
        .filter("is_revisited")
        .select("url", "captured_at", "original_row")
    )


def _header_value_sql(headers_col: str, name: str) -> str:
    return f"nullif(get(filter({headers_col}, field -> lower(field.name) = '{name}'), 0).value, '')"


def _revisit_outcome_sql(require_validator: bool) -> str:
    etag = _header_value_sql("headers", "etag")
    original_etag = _header_value_sql("original.headers", "etag")
    etag_matches = f"{etag} IN ({original_etag}, concat('W/', {original_etag}))"
    date_matches = f"{_header_value_sql('headers', 'last-modified')} = {_header_value_sql('original.headers', 'last-modified')}"
    digest_matches = "lower(payload_digest) = lower(original.payload_digest)"
    return f"""CASE WHEN original IS NULL THEN 'no_earlier_response'
        ELSE CASE coalesce(nullif({digest_matches}, true), {etag_matches}, {date_matches}, {digest_matches})
             WHEN true THEN 'resolved' WHEN false THEN 'validator_mismatch'
             ELSE '{"no_validator" if require_validator else "resolved"}' END END"""


def _updatable_headers_sql(headers_col: str) -> str:
    """Return SQL that selects the headers that are neither protected nor listed in ``Connection``."""
    connection_options = f"array_join(filter({headers_col}, field -> lower(field.name) = 'connection').value, ',')"
    return f"""filter({headers_col}, new -> NOT ({is_in("lower(new.name)", PROTECTED_HEADERS)}
                                        OR find_in_set(lower(new.name), lower(replace({connection_options}, ' '))) > 0))"""


def _parse_record(record: bytes | None) -> tuple:
    version, warc_headers, content = _split_message(record or b"")
    if not version.startswith("WARC/"):
        return (None,) * 10
    fields = {name.lower(): value for name, value in warc_headers}
    declared_length = fields.get("content-length", "")
    length = (
        int(declared_length) if _LENGTH.fullmatch(declared_length) else len(content) + 1
    )
    status_line, headers, payload = _split_message(content[:length])
    status_match = _STATUS_LINE.match(status_line)
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type", "").lower(),
        canonicalize_url(fields.get("warc-target-uri")),
        fields.get("warc-date"),
        fields.get("warc-profile"),
        fields.get("warc-payload-digest"),
        length <= len(content)
        and not fields.keys() & {"warc-truncated", "warc-segment-number"},
        *(
            (int(status_match[1]), headers, payload)
            if status_match
            else (None, [], content[:length])
        ),
    )


def _split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split a WARC or HTTP message into its start line, header fields and body."""
    head, *body = _EMPTY_LINE.split(message, maxsplit=1)
    start_line, *lines = _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split(
        "\n"
    )
    fields = [line.partition(":") for line in lines]
    return (
        start_line,
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        b"".join(body),
    )
