"""Download listing pages and archives on executors."""

from __future__ import annotations

import datetime
import html
import re
import shutil
from collections.abc import Iterator
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, quote, urlencode, urljoin, urlsplit
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions.sql import literal
from spokeline.plans.file_tasks import flat_map_rows
from spokeline.plans.workspace import materialize, qualify_path
from spokeline.settings import System
from spokeline.sources import storage

TIMEOUT_SECONDS = 120
_WEB_SCHEMES = ("http", "https")
_UNAVAILABLE_STATUS_CODES = (403, 404, 410)


def fetch_listing(spark: SparkSession, system: System) -> DataFrame:
    """Fetch the system's current listing, one row per page, following pagination for bucket listings."""

    def fetch_pages(listing_url: str) -> Iterator[tuple]:
        url, visited = listing_url, set()
        while url:
            if url in visited:
                raise ValueError(
                    f"The index at {listing_url} is truncated but does not go on"
                )
            visited.add(url)
            with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                body = response.read().decode(
                    response.headers.get_content_charset("utf-8"), errors="replace"
                )
            yield len(visited), _now(), body
            url = system.listing_kind == "bucket" and get_next_page_url(
                listing_url, body
            )

    pages = flat_map_rows(
        spark.sql(f"SELECT {literal(system.system_tag)} AS system_tag"),
        fetch_pages,
        [literal(system.listing_url)],
        keep=["system_tag"],
        adds="page_id bigint, fetched_at timestamp_ntz, body string",
    )
    return materialize(pages)


def get_next_page_url(listing_url: str, page_xml: str) -> str | None:
    """Return the URL of a bucket listing's next page, or None if this page is not truncated."""

    def get_last_tag_text(tag: str) -> str:
        matches = re.findall(rf"<{tag}>([^<]*)</", page_xml, re.IGNORECASE)
        return html.unescape(matches[-1]) if matches else ""

    if get_last_tag_text("IsTruncated").strip().lower() != "true":
        return None
    token = get_last_tag_text("NextContinuationToken")
    cursor = (
        {"continuation-token": token}
        if token
        else {"marker": get_last_tag_text("NextMarker") or get_last_tag_text("Key")}
    )
    url_parts = urlsplit(listing_url)
    return url_parts._replace(
        query=urlencode(dict(parse_qsl(url_parts.query)) | cursor, quote_via=quote)
    ).geturl()


def download(
    links: DataFrame, system: System, folder: str, max_connections: int = 8
) -> DataFrame:
    """Stream each ``url`` to a file in the landing ``folder`` and return the landing manifest.

    Relative links are resolved against the listing URL. Links come from an untrusted page, so only
    HTTP(S) URLs and those with the listing's own scheme are followed. A skipped or unavailable link
    produces no row and stays pending; any other error fails the task so that Spark retries it.

    Within a source, ``landed_at`` follows ``listed_no`` order, regardless of which download finishes first.

    Args:
        max_connections: Maximum number of concurrent downloads, which limits the load on the publisher.
    """
    folder = f"{qualify_path(links.sparkSession, folder)}/{storage.encode_path_segment(system.system_tag)}"
    listing_url = system.listing_url
    allowed_schemes = {*_WEB_SCHEMES, urlsplit(listing_url).scheme} - {""}

    def download_file(url: str, url_hash: int) -> Iterator[tuple]:
        resolved_url = quote(urljoin(listing_url, url), safe="%/:?#[]@!$&'()*+,;=")
        if urlsplit(resolved_url).scheme not in allowed_schemes:
            return
        try:
            response = urlopen(resolved_url, timeout=TIMEOUT_SECONDS)
        except URLError as error:
            if _is_unavailable(error):
                return
            raise
        location = f"{folder}/{storage.make_numbered_filename(url_hash, url.rpartition('/')[2])}"
        with response, storage.create_file(location) as output:
            shutil.copyfileobj(response, output)
            n_bytes = output.tell()
            if n_bytes < int(response.headers.get("Content-Length", 0)):
                raise ConnectionError(
                    f"The download of {url} broke off after {n_bytes} bytes"
                )
        yield location, n_bytes

    rank_sql = "row_number() OVER (PARTITION BY source_id ORDER BY listed_no)"
    pending = links.selectExpr(
        "system_tag",
        "url",
        f"localtimestamp() + {rank_sql} * INTERVAL 1 MICROSECOND AS landed_at",
    )
    manifest = flat_map_rows(
        pending.repartition(max_connections),
        download_file,
        ["url", "shiftrightunsigned(xxhash64(url), 1)"],
        keep=pending.columns,
        adds="location string, n_bytes bigint",
    )
    return materialize(
        manifest.selectExpr(
            "shiftrightunsigned(xxhash64(url, n_bytes), 1) AS archive_id", "*"
        )
    )


def _is_unavailable(error: URLError) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _UNAVAILABLE_STATUS_CODES
    return isinstance(error.reason, FileNotFoundError)


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)
