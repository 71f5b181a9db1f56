"""Select elements from stored HTML.

Spark's regular expressions cannot match nested markup, so this step runs in Python on Arrow batches. It only
extracts text and links; native Spark expressions interpret them downstream.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/)?([a-z][^\s/>]*+)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>
           | [!?/a-z][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Raw text elements (no nested markup) and their end-tag patterns. Script and style content is not treated as text.
_CODE_TAGS = ("script", "style")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in (*_CODE_TAGS, "title", "textarea")
}
# Self-closing tag syntax only takes effect in these foreign elements.
_FOREIGN_TAGS = ("svg", "math")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)")
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_CELL_TAGS = ("td", "th")
_ROW_TAGS = ("tr", "tbody", "thead", "tfoot")
# Maps a start tag to the open elements it implicitly closes, unless they contain an open table.
_IMPLIED_END_TAGS = {"a": ("a",)} | dict.fromkeys(
    (*_CELL_TAGS, *_ROW_TAGS, "caption", "colgroup", "col"), _CELL_TAGS
)


@dataclass(frozen=True)
class Selector:
    """Matches `tag` elements that have all of `classes` and, optionally, an href starting with `href_prefix`."""

    tag: str
    classes: tuple[str, ...] = ()
    href_prefix: str = ""


@dataclass(slots=True)
class _Element:
    tag: str
    attributes: str
    start: int
    end: int

    def get(self, name: str) -> str | None:
        return parse_attributes(self.attributes).get(name)

    def matches(self, selector: Selector) -> bool:
        if self.tag != selector.tag:
            return False
        if (
            "&" not in self.attributes
            and selector.classes
            and selector.classes[0] not in self.attributes
        ):
            return False
        if selector.href_prefix and not (self.get("href") or "").startswith(
            selector.href_prefix
        ):
            return False
        return set(_CLASS_NAME.findall(self.get("class") or "")).issuperset(
            selector.classes
        )


def element_texts(html: Column | str, **selectors: Selector) -> Column:
    """Return a struct of matching element texts per selector, in document order. Null HTML is treated as empty."""

    @F.arrow_udf(", ".join(f"{name} array<string>" for name in selectors))
    def select_texts(pages: pa.Array) -> pa.Array:
        page_texts = [
            extract_page_texts(page or "", selectors) for page in pages.to_pylist()
        ]
        return pa.array(
            page_texts, pa.struct({name: pa.list_(pa.string()) for name in selectors})
        )

    return select_texts(html)


def anchors_by_element(html: Column | str, selector: Selector) -> Column:
    """Return the anchors inside each matching element as (position in the page, nullable href) structs."""

    @F.arrow_udf("array<array<struct<position int, href string>>>")
    def select_anchors(pages: pa.Array) -> pa.Array:
        page_anchors = [
            extract_page_anchors(page or "", selector) for page in pages.to_pylist()
        ]
        return pa.array(
            page_anchors,
            pa.list_(
                pa.list_(pa.struct({"position": pa.int32(), "href": pa.string()}))
            ),
        )

    return select_anchors(html)


def extract_page_texts(
    page: str, selectors: dict[str, Selector]
) -> dict[str, list[str]]:
    fragments, elements = _scan(page, {selector.tag for selector in selectors.values()})
    return {
        name: [
            "".join(map(unescape, fragments[e.start : e.end]))
            for e in elements
            if e.matches(selector)
        ]
        for name, selector in selectors.items()
    }


def extract_page_anchors(
    page: str, selector: Selector
) -> list[list[tuple[int, str | None]]]:
    anchor_groups, open_matches = [], []
    for element in _scan(page, {selector.tag, "a"})[1]:
        open_matches = [
            (end, anchors) for end, anchors in open_matches if end > element.start
        ]
        if element.tag == "a":
            for _, anchors in open_matches:
                anchors.append((element.start, element.get("href")))
        if element.matches(selector):
            anchor_groups.append([])
            open_matches.append((element.end, anchor_groups[-1]))
    return anchor_groups


def tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (text, lowercase tag, is_end, attributes) for each undecoded text fragment and the tag that follows it.

    The tag is empty for comments, declarations and the final fragment. Script and style content is skipped.
    """
    text_start = search_pos = foreign_depth = 0
    while match := _MARKUP.search(page, search_pos):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[text_start : match.start()], tag, bool(slash), attributes
        text_start = search_pos = match.end()
        if (
            not slash
            and (foreign_depth or tag in _FOREIGN_TAGS)
            and attributes.endswith("/")
        ):
            yield "", tag, True, ""
        elif tag in _FOREIGN_TAGS:
            foreign_depth = max(foreign_depth + (-1 if slash else 1), 0)
        elif not slash and tag in _RAW_TEXT_END:
            end_match = _RAW_TEXT_END[tag].search(page, search_pos)
            search_pos = end_match.start() if end_match else len(page)
            if tag in _CODE_TAGS:
                text_start = search_pos
    yield page[text_start:], "", False, ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Return a tag's decoded attribute values keyed by lowercase name. For duplicate names, keep the first value."""
    return {
        name.lower(): _ENTITY.sub(
            _decode_attribute_entity, double_quoted or single_quoted or unquoted
        )
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(attributes)
        )
    }


def _scan(page: str, tags: Collection[str]) -> tuple[list[str], list[_Element]]:
    """Return the page's text fragments and the elements matching `tags`, each with the fragment range it spans.

    An end tag also closes any unclosed descendants. Unmatched end tags are ignored, except for table rows,
    whose start tag may be omitted.
    """
    fragments = []
    elements = []
    stack = []
    open_counts = Counter()

    def close_element(tag: str | None) -> None:
        while tag:
            closed = stack.pop()
            closed.end = len(fragments)
            open_counts[closed.tag] -= 1
            if closed.tag == tag:
                return

    for text, tag, is_end, attributes in tokenize_html(page):
        fragments.append(text)
        if not tag:
            continue
        if (
            tag in _IMPLIED_END_TAGS
            and (not is_end or tag == "tr")
            and any(map(open_counts.get, _IMPLIED_END_TAGS[tag]))
        ):
            close_element(_find_open_tag_in_table_scope(stack, _IMPLIED_END_TAGS[tag]))
        if not is_end:
            stack.append(_Element(tag, attributes, len(fragments), len(page)))
            open_counts[tag] += 1
            if tag in tags:
                elements.append(stack[-1])
        elif open_counts[tag]:
            close_element(
                _find_open_tag_in_table_scope(stack, (tag,))
                if tag in _ROW_TAGS
                else tag
            )
    return fragments, elements


def _find_open_tag_in_table_scope(
    stack: list[_Element], tags: tuple[str, ...]
) -> str | None:
    nearest_tag = next(
        element.tag
        for element in reversed(stack)
        if element.tag in tags or element.tag == "table"
    )
    return nearest_tag if nearest_tag in tags else None


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Unlike in text, '&copy=1' is left as is to avoid corrupting query strings."""
    return (
        unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )
