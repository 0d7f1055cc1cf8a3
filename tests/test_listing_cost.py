"""Selectors run on every element of every saved page, so they must avoid redundant computation."""

from dataclasses import replace

import pytest

from spokeline.operators.discovery import extract_links_by_selector
from spokeline.settings import select_system
from tests.support.tables import LANDED_AT, SYSTEMS, make_df


@pytest.mark.parametrize(
    ("tag", "link_tag", "page"),
    [
        (
            "alder",
            "a",
            '<a href="a&amp;b.zip"><b>a</b>.zip</a><a href="c.zip">other</a>',
        ),
        (
            "alder",
            "a",
            '<SCRIPT><a href="c.zip">c.zip</a></SCRIPT><a href="a&amp;b.zip">a.zip</a>',
        ),
        (
            "cedar",
            "key",
            "<Key>a&amp;b.zip</Key><Key>c.csv</Key><!-- <Key>d.zip</Key> -->",
        ),
    ],
)
def test_element_text_is_extracted_once(spark, tag, link_tag, page):
    system = replace(
        select_system(SYSTEMS, tag), listing_url="", link_tag=link_tag, link_text="zip$"
    )
    links = extract_links_by_selector(
        make_df(spark, "listing_pages", [(1, tag, LANDED_AT, page)]), system
    )
    assert [row.url for row in links.collect()] == ["a&b.zip"]
    plan = links._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(lambda element") == 1
