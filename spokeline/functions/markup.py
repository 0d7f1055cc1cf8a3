"""Tags, attributes and text of HTML and XML listings.

Patterns consume whole tags from left to right, so markup inside a quoted attribute value, a
comment or a script is never taken for an element. Repetition is possessive, which keeps long pages
from overflowing the stack.
"""

from __future__ import annotations

import re
from html.entities import name2codepoint

from spokeline.functions.sql import let, literal

_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_TAG = rf"</?[a-z]{_TAG_REST}"
_NON_CONTENT = "|".join(
    [r"<!--.*?(?:-->|\z)"]
    + [
        rf"<{name}{_NAME_END}{_TAG_REST}.*?(?:</{name}\s*>|\z)"
        for name in ("script", "style")
    ]
)
_NON_CONTENT_START = "<(?:!--|script|style)"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE_VALUE = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""

_ENTITY_OR_TEXT = literal(r"&#?\w++;|&|[^&]++")
_CODE_POINTS = {"amp": ord("&"), "apos": ord("'"), **name2codepoint}
_NAMED_ENTITIES = literal(
    ",".join(f"&{name};:{point}" for name, point in _CODE_POINTS.items())
)


def _regex_literal(regex: str) -> str:
    return literal(f"(?is){regex}")


def extract_opening_tags(body: str) -> str:
    """All opening tags of a page, in document order."""
    pattern = _regex_literal(rf"{_NON_CONTENT}|(<[a-z]{_TAG_REST})")
    return f"array_remove(regexp_extract_all({body}, {pattern}, 1), '')"


def elements(body: str, tag: str | None, *, xml: bool = False) -> str:
    """Each ``tag`` element, or each of any tag, from its opening tag to the end of its content.

    They come in document order. An element that is never closed ends where the next one of its kind
    begins. With ``xml``, a tag that ends in ``/>`` has no content.
    """
    name = re.escape(tag) if tag else r"[a-z][^\s/>]*+"
    content = rf"(?:[^<]++|(?!</?\2{_NAME_END})(?:{_TAG}|<))*+"
    if xml:
        content = rf"(?:(?<=/>)|{content})"
    cleaned = (
        f"regexp_replace({body}, {_regex_literal(f'{_NON_CONTENT}|({_TAG})')}, '$1')"
    )
    live = f"IF({body} RLIKE {_regex_literal(_NON_CONTENT_START)}, {cleaned}, {body})"
    pattern = _regex_literal(
        f"(?=(<({name}){_NAME_END}{_TAG_REST}{content})){_TAG}|{_TAG}"
    )
    return f"array_remove(regexp_extract_all({live}, {pattern}, 1), '')"


def get_attribute(element: str, name: str) -> str:
    """The value of an attribute of the element's opening tag, not yet decoded; null if absent."""
    wanted = re.escape(name) + r"(?=[\s/>=])"
    others = rf"(?:[\s/]*+(?!{wanted}){_ATTRIBUTE})*+"
    pattern = _regex_literal(
        rf"\A<[^\s/>]++{others}[\s/]*+{wanted}(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?"
    )
    return f"get(regexp_extract_all({element}, {pattern}, 1), 0)"


def has_class(element: str, selector: str) -> str:
    """A one-word selector must be among the class words; a longer one must equal all of them."""
    word = literal(r"\S+")
    classes = f"regexp_extract_all({get_attribute(element, 'class')}, {word}, 0)"
    wanted = f"regexp_extract_all({selector}, {word}, 0)"
    return f"""CASE size({wanted})
        WHEN 0 THEN false
        WHEN 1 THEN arrays_overlap({classes}, {wanted})
        ELSE {classes} = {wanted}
    END"""


def strip_tags(element: str) -> str:
    """The text of an element, not yet decoded."""
    return f"regexp_replace({element}, {_regex_literal(_TAG)}, '')"


def decode_entities(text: str) -> str:
    """Replace named and numeric entities once; unknown ones stay as written."""
    code_point = f"""CASE
        WHEN piece RLIKE '^&#[0-9]{{1,7}};' THEN btrim(piece, '&#;')
        WHEN piece RLIKE '^&#[xX][0-9a-fA-F]{{1,6}};' THEN conv(btrim(piece, '&#xX;'), 16, 10)
        WHEN startswith(piece, '&') THEN try_element_at(str_to_map({_NAMED_ENTITIES}), piece)
    END"""
    character = """IF(point BETWEEN 1 AND 1114111 AND point NOT BETWEEN 55296 AND 57343,
        decode(unhex(lpad(hex(point), 8, '0')), 'UTF-32'), piece)"""
    pieces = f"regexp_extract_all(encoded, {_ENTITY_OR_TEXT}, 0)"
    points = f"transform({pieces}, piece -> CAST({code_point} AS INT))"
    decoded = (
        f"array_join(zip_with({pieces}, {points}, (piece, point) -> {character}), '')"
    )
    return let("encoded", text, f"IF(contains(encoded, '&'), {decoded}, encoded)")
