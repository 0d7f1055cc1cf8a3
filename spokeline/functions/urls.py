"""What a download's URL says about it. Nothing is decoded and case counts."""

from __future__ import annotations

from spokeline.functions.sql import is_in

SUPPORTED_EXTENSIONS = ("zip", "csv")


def file_name(url: str) -> str:
    """The text after the last slash."""
    return f"substring_index({url}, '/', -1)"


def source_id(url: str) -> str:
    """The file name before its first dot, so ``a.zip`` and ``a.csv.zip`` are one source."""
    return f"substring_index({file_name(url)}, '.', 1)"


def extract_extension(url: str) -> str:
    """The file name after its last dot."""
    return f"substring_index({file_name(url)}, '.', -1)"


def is_supported(ext: str) -> str:
    """Whether downloads with this extension can be ingested."""
    return is_in(ext, SUPPORTED_EXTENSIONS)


def resolve_link(prefix: str, link: str) -> str:
    """``link`` below ``prefix``; unchanged if it starts with a slash or the prefix is empty."""
    return f"""CASE
        WHEN {prefix} = '' OR startswith({link}, '/') THEN {link}
        WHEN endswith({prefix}, '/') THEN concat({prefix}, {link})
        ELSE concat({prefix}, '/', {link})
    END"""
