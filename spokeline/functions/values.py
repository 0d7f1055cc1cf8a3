"""Station codes, numbers and rider types out of published text."""

from __future__ import annotations

from spokeline.functions.sql import literal

_NUMERIC_CODE = literal(r"\A0*(\d+)(?:\.0*)?\z")
_WHOLE_NUMBER = literal(r"\A-?\d{1,18}\z")
_DECIMAL_NUMBER = literal(r"\A *[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)? *\z")


def normalize_station_code(code: str) -> str:
    """One spelling per station code: ``04100`` and ``4100.0`` are ``4100``; other text is kept.

    Most codes have neither a leading zero nor a point and skip the regular expression.
    """
    return (
        f"IF(startswith({code}, '0') OR contains({code}, '.'), "
        f"regexp_replace({code}, {_NUMERIC_CODE}, '$1'), {code})"
    )


def parse_bigint(text: str) -> str:
    """A ``BIGINT`` from an optional minus and up to 18 digits, otherwise null."""
    return f"CAST(IF({text} RLIKE {_WHOLE_NUMBER}, {text}, NULL) AS BIGINT)"


def parse_double(text: str) -> str:
    """A ``DOUBLE`` from decimal notation; null for all else, such as ``Infinity`` or ``12d``."""
    return f"CAST(IF({text} RLIKE {_DECIMAL_NUMBER}, {text}, NULL) AS DOUBLE)"


def rider_type(user_type: str) -> str:
    """``member`` or ``casual`` whatever the case and padding, otherwise null."""
    return f"try_element_at(map('member', 'member', 'casual', 'casual'), lower(trim({user_type})))"
