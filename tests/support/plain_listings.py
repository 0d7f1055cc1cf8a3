"""Reference implementation of link extraction, using the standard library's HTML parser."""

import posixpath
import re
from html.parser import HTMLParser

from tests.support.plain_files import parse_source_url
from tests.support.tables import read_table


class _ElementParser(HTMLParser):
    def __init__(self, body):
        super().__init__()
        self.found, self.open = [], {}
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open[tag] = {"tag": tag, "attrs": dict(attrs), "text": ""}
        self.found.append(self.open[tag])

    def handle_endtag(self, tag):
        self.open.pop(tag, None)

    def handle_data(self, data):
        for element in self.open.values():
            element["text"] += data


def _extract_links(dataset, listing_kind, extract_link):
    """Yield links from ``extract_link(element, system)`` for pages of the given kind, in listing order."""
    pages = sorted(
        read_table(dataset.path, "listing_pages"),
        key=lambda p: (p["fetched_at"], p["page_id"]),
    )
    for page in pages:
        system = dataset.systems[page["system_tag"]]
        if system["listing_kind"] == listing_kind:
            links = filter(
                None,
                (extract_link(e, system) for e in _ElementParser(page["body"]).found),
            )
            yield from (
                {**page, "link_no": n, **link} for n, link in enumerate(links, start=1)
            )


def links_by_class(dataset):
    def extract_link(element, system):
        classes = element["attrs"].get("class", "").split()
        required = (system["link_class"] or "").split()
        matches = required and (
            required[0] in classes if len(required) == 1 else classes == required
        )
        return (
            matches and "href" in element["attrs"] and {"url": element["attrs"]["href"]}
        )

    return list(_extract_links(dataset, "html", extract_link))


def links_by_text(dataset, pattern):
    def extract_link(element, _):
        link = {
            "link_text": element["text"].strip(" "),
            "url": element["attrs"].get("href"),
        }
        return element["tag"] == "a" and pattern.search(element["text"]) and link

    return list(_extract_links(dataset, "html", extract_link))


def bucket_keys(dataset):
    def extract_link(element, system):
        url = posixpath.join(system["listing_url"], element["text"])
        return element["tag"] == "key" and {"object_key": element["text"], "url": url}

    return list(_extract_links(dataset, "bucket", extract_link))


def selected_links(dataset, selectors):
    def extract_link(element, system):
        selector = selectors[system["system_tag"]]
        url = element["attrs"].get("href")
        if system["listing_kind"] == "bucket":
            url = posixpath.join(system["listing_url"], element["text"])
        return (
            selector.get("link_tag") in (None, element["tag"])
            and re.search(selector.get("link_text", ""), element["text"].strip(" "))
            and selector.get("link_attributes", {}).items() <= element["attrs"].items()
            and url is not None
            and {"url": url}
        )

    return [
        *_extract_links(dataset, "html", extract_link),
        *_extract_links(dataset, "bucket", extract_link),
    ]


def all_links(dataset, selectors=None):
    """Return every link with its source key and the configured years that appear in its URL."""
    ranges = read_table(dataset.path, "year_ranges")
    links = (
        selected_links(dataset, selectors)
        if selectors
        else links_by_class(dataset) + bucket_keys(dataset)
    )
    for link in links:
        system_ranges = [
            (r["from_year"], r["to_year"])
            for r in ranges
            if r["system_tag"] == link["system_tag"]
        ]
        years = {
            y
            for start, end in system_ranges or [(None, None)]
            for y in range(start or 2010, (end or 2024) + 1)
        }
        link["matched_years"] = ",".join(
            str(y) for y in sorted(years) if str(y) in link["url"]
        )
        link["source_id"], link["ext"] = parse_source_url(link["url"])
        link["source"] = link["system_tag"], link["source_id"]
    return links


def new_sources(dataset):
    first_by_source = {}
    for link in all_links(dataset):
        if (
            link["matched_years"]
            and link["ext"] in ("zip", "csv")
            and link["source"] not in dataset.ledger
        ):
            first_by_source.setdefault(link["source"], link)
    return list(first_by_source.values())
