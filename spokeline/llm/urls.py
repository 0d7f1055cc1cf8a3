"""URL canonicalization, so that URLs for the same page compare equal."""

from __future__ import annotations

import re
import string
from urllib.parse import quote, urlsplit

_DEFAULT_PORTS = {"http": 80, "https": 443}
# Query parameters used only to track the referral source.
_TRACKING_PARAM = re.compile(r"(utm_[a-z]+|fbclid|gclid)(=|$)", re.IGNORECASE)
_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")


def canonicalize_url(url: str | None) -> str | None:
    """Normalize a URL per RFC 3986, drop userinfo, fragment and tracking parameters, and sort the query.

    The scheme, a leading ``www`` and a trailing slash are preserved, as servers may distinguish them.
    Returns ``None`` if the input is not an absolute URL.
    """
    try:
        parts = urlsplit((url or "").strip().removeprefix("<").removesuffix(">"))
        host = (parts.hostname or "").removesuffix(".")
        port = parts.port
    except ValueError:
        return None
    if not (parts.scheme and host):
        return None
    authority = f"[{host}]" if ":" in host else host
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        authority += f":{port}"
    params = [
        param
        for param in _normalize_percent_encoding(parts.query).split("&")
        if param and not _TRACKING_PARAM.match(param)
    ]
    query = "&".join(sorted(params, key=lambda param: param.partition("=")[0]))
    return f"{parts.scheme}://{authority}{_remove_dot_segments(_normalize_percent_encoding(parts.path))}{'?' if query else ''}{query}"


def _normalize_percent_encoding(text: str) -> str:
    def normalize_escape(match: re.Match) -> str:
        character = chr(int(match[0][1:], 16))
        return character if character in _UNRESERVED else match[0].upper()

    return _PERCENT_ESCAPE.sub(normalize_escape, quote(text, safe="%!$&'()*+,/:;=?@"))


def _remove_dot_segments(path: str) -> str:
    segments, resolved = path.split("/")[1:], []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    if segments and segments[-1] in (".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)
