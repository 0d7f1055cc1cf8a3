"""Discover sources pending ingestion from saved listing pages.

Page DataFrames have the columns ``page_id``, ``system_tag``, ``fetched_at`` and ``body``. Link
DataFrames keep the first three and add ``link_no`` (the link's position on the page) and ``url``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from spokeline.functions import markup, urls
from spokeline.functions.sql import exprs, is_in, let, literal
from spokeline.operators.years import filter_by_year
from spokeline.plans.joins import shuffled
from spokeline.settings import SOURCE_KEY, System, system_setting_sql

_PAGE_COLUMNS = ["page_id", "system_tag", "fetched_at"]


def filter_pages_by_kind(
    pages: DataFrame, systems: Sequence[System], kind: str
) -> DataFrame:
    """Return the pages of systems with the given ``listing_kind``."""
    return pages.filter(
        is_in("system_tag", [s.system_tag for s in systems if s.listing_kind == kind])
    )


def extract_links_by_class(pages: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Extract the ``href`` of elements whose class matches the system's ``link_class``, regardless of tag."""
    class_condition = markup.has_class("tag", system_setting_sql(systems, "link_class"))
    hrefs_sql = f"""array_compact(transform({markup.extract_opening_tags("body")},
        tag -> IF({class_condition}, {markup.get_attribute("tag", "href")}, NULL)))"""
    return (
        filter_pages_by_kind(pages, systems, "html")
        .selectExpr(*_PAGE_COLUMNS, f"posexplode({hrefs_sql}) AS (position, href)")
        .selectExpr(
            *_PAGE_COLUMNS,
            "position + 1 AS link_no",
            f"{markup.decode_entities('href')} AS url",
        )
    )


def find_elements(
    pages: DataFrame,
    tag: str = "a",
    text_pattern: str | None = None,
    attributes: Mapping[str, str] | None = None,
    url_attribute: str = "href",
) -> DataFrame:
    """Select elements by tag, visible text and attributes, for pages without a usable class.

    Returns each element's trimmed text as ``link_text`` and its ``url_attribute`` as ``url`` (null if absent).

    Args:
        text_pattern: Regular expression that must match somewhere in the text.
        attributes: Required attribute values; ``class`` is matched the same way as ``link_class``.
    """
    conditions = [
        (
            markup.has_class("element", literal(value))
            if name == "class"
            else f"{markup.decode_entities(markup.get_attribute('element', name))} = {literal(value)}"
        )
        for name, value in (attributes or {}).items()
    ]
    matching_elements_sql = f"filter({markup.elements('body', tag)}, element -> {' AND '.join(conditions) or 'true'})"
    links_sql = f"""transform({matching_elements_sql}, element -> struct(
        trim({markup.decode_entities(markup.strip_tags("element"))}) AS text,
        {markup.get_attribute("element", url_attribute)} AS target))"""
    if text_pattern is not None:
        links_sql = (
            f"filter({links_sql}, link -> link.text RLIKE {literal(text_pattern)})"
        )
    return pages.selectExpr(
        *_PAGE_COLUMNS, f"posexplode({links_sql}) AS (position, link)"
    ).selectExpr(
        *_PAGE_COLUMNS,
        "position + 1 AS link_no",
        "link.text AS link_text",
        f"{markup.decode_entities('link.target')} AS url",
    )


def extract_object_keys(pages: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Extract each ``object_key`` from bucket listings and resolve its URL against the system's ``listing_url``."""
    keys_sql = markup.elements("body", "key", xml=True)
    url_sql = urls.resolve_link(
        system_setting_sql(systems, "listing_url"), "object_key"
    )
    return (
        filter_pages_by_kind(pages, systems, "bucket")
        .selectExpr(*_PAGE_COLUMNS, f"posexplode({keys_sql}) AS (position, element)")
        .selectExpr(
            *_PAGE_COLUMNS,
            "position + 1 AS link_no",
            f"{markup.strip_tags('element')} AS text",
        )
        .selectExpr(
            *_PAGE_COLUMNS, "link_no", f"{markup.decode_entities('text')} AS object_key"
        )
        .selectExpr("*", f"{url_sql} AS url")
    )


def extract_links_by_selector(pages: DataFrame, system: System) -> DataFrame:
    """Extract links from elements matching the system's tag, text pattern and attribute values.

    The link is the element's ``href`` (if present) on an HTML page, or its text in a bucket listing.
    """
    is_bucket = system.listing_kind == "bucket"
    text_sql = markup.decode_entities(markup.strip_tags("element"))

    def attribute_sql(name: str) -> str:
        return markup.decode_entities(markup.get_attribute("element", name))

    conditions = [
        f"{attribute_sql(name)} = {literal(value)}"
        for name, value in (system.link_attributes or {}).items()
    ]
    link_sql = "shown" if is_bucket else attribute_sql("href")
    if system.link_text:
        link_sql = (
            f"IF(trim(shown) RLIKE {literal(system.link_text)}, {link_sql}, NULL)"
        )
    if is_bucket or system.link_text:
        link_sql = let("shown", text_sql, link_sql)
    needs_content = is_bucket or system.link_tag or system.link_text
    elements_sql = (
        markup.elements("body", system.link_tag, xml=is_bucket)
        if needs_content
        else markup.extract_opening_tags("body")
    )
    matching_elements_sql = (
        f"filter({elements_sql}, element -> {' AND '.join(conditions) or 'true'})"
    )
    targets_sql = (
        f"array_compact(transform({matching_elements_sql}, element -> {link_sql}))"
    )
    url_sql = (
        urls.resolve_link(literal(system.listing_url), "target")
        if is_bucket
        else "target"
    )
    return (
        pages.filter(f"system_tag = {literal(system.system_tag)}")
        .selectExpr(*_PAGE_COLUMNS, f"posexplode({targets_sql}) AS (position, target)")
        .selectExpr(*_PAGE_COLUMNS, "position + 1 AS link_no", f"{url_sql} AS url")
    )


def extract_download_links(pages: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Extract download links from HTML pages and bucket listings, keeping duplicates."""
    systems_without_selector = [system for system in systems if not system.has_selector]
    link_dfs = [
        extract_links_by_class(pages, systems_without_selector),
        extract_object_keys(pages, systems_without_selector).drop("object_key"),
    ]
    link_dfs += [
        extract_links_by_selector(pages, system)
        for system in systems
        if system.has_selector
    ]
    return reduce(DataFrame.unionByName, link_dfs)


def extract_distinct_urls(pages: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Return distinct ``system_tag`` and ``url`` pairs, with their first occurrence as ``listed_no``."""
    first_occurrence_sql = "min(struct(page_id, link_no)) AS listed_no"
    return (
        extract_download_links(pages, systems)
        .groupBy("system_tag", "url")
        .agg(*exprs(first_occurrence_sql))
    )


def with_source_identity(df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``source_id`` and ``ext``, derived from ``url``."""
    return df.selectExpr(
        "*",
        f"{urls.file_name('url')} AS file_name",
        f"{urls.source_id('url')} AS source_id",
        f"{urls.extract_extension('url')} AS ext",
    )


def filter_unprocessed(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return rows whose source is not recorded in the ledger."""
    return df.join(
        shuffled(ledger.select(*SOURCE_KEY).distinct()), SOURCE_KEY, "left_anti"
    )


def find_new_sources(
    pages: DataFrame, systems: Sequence[System], years: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the earliest link for each supported, unprocessed source in the requested years.

    Columns: ``system_tag``, ``source_id``, ``url``, ``page_id`` and ``fetched_at``.
    """
    first_per_url = (
        extract_download_links(pages, systems)
        .groupBy("system_tag", "url")
        .agg(*exprs("min(struct(fetched_at, page_id, link_no, url)) AS link"))
        .selectExpr("system_tag", "link.url", "link")
    )
    first_per_source = (
        with_source_identity(filter_by_year(first_per_url, years))
        .filter(urls.is_supported("ext"))
        .groupBy(*SOURCE_KEY)
        .agg(*exprs("min(link) AS link"))
    )
    return filter_unprocessed(first_per_source, ledger).selectExpr(
        *SOURCE_KEY, "link.url", "link.page_id", "link.fetched_at"
    )


def with_landed_flag(links: DataFrame, archives: DataFrame) -> DataFrame:
    """Add ``landed``, true if the system has an archive whose ``url`` matches exactly."""
    landed_urls = archives.selectExpr("system_tag", "url", "true AS _found").distinct()
    return links.join(landed_urls, ["system_tag", "url"], "left").selectExpr(
        "* EXCEPT (_found)", "_found IS NOT NULL AS landed"
    )
