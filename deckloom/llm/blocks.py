"""Segment an HTML page into text blocks, each with features describing its content and DOM context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from deckloom.functions.html import parse_attributes, tokenize_html

_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PROSE_TAGS = {*_HEADING_LEVELS, "p", "blockquote", "pre", "figcaption", "caption"}
_ITEM_TAGS = {"li", "dd", "dt", "td", "th"}
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "menu", "dialog", "form"}
_BLOCK_TAGS = {*_PROSE_TAGS, *_ITEM_TAGS, *_BOILERPLATE_TAGS} | set(
    "html body main article section div fieldset legend ul ol dl table thead tbody tfoot tr figure details "
    "summary address center hgroup hr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "title noscript template svg select textarea button iframe object audio video canvas".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them. Any block tag closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Layout-only elements, which do not create a separate container for their blocks.
_LAYOUT_TAGS = set(
    "ul ol dl li dd blockquote figure table thead tbody tfoot tr hgroup".split()
)

# Class or id tokens that usually indicate boilerplate. Like the tags, they are tree model features, not hard filters.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement comment comments cookie footer menu nav notice sidebar".split()
)
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Thai, Lao, kana and Chinese are written without spaces, so every two characters count as one word.
_UNSPACED_SCRIPT_CHAR = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")
# Cap on the sibling word count; higher values add no signal.
_SUFFICIENT_WORDS = 60

BLOCK_SCHEMA = """text string, words long, link_density double, heading long, prose boolean, item boolean, sibling_words long,
    under_heading boolean, lone_title boolean, after_title boolean, levels_up long, levels_down long, in_article long,
    leaves_article boolean, furniture_tag boolean, furniture_name boolean"""


class Block(NamedTuple):
    """A text block and its features.

    Siblings are the other blocks directly in the same container. `link_density` is the fraction of characters in links.

    The DOM path from the page title to the block ascends `levels_up` and then descends `levels_down`. It may exit an
    article on the way up (`leaves_article`), and enter an element with a typical boilerplate tag (`furniture_tag`) or
    class or id (`furniture_name`) on the way down. `in_article` is 2 inside an article element and 1 inside the page's
    main content.
    """

    text: str
    words: int
    link_density: float
    heading: int
    prose: bool
    item: bool
    sibling_words: int = 0
    under_heading: bool = False
    lone_title: bool = False
    after_title: bool = False
    levels_up: int = 0
    levels_down: int = 0
    in_article: int = 0
    leaves_article: bool = False
    furniture_tag: bool = False
    furniture_name: bool = False


@dataclass(slots=True, eq=False)
class _Element:
    """An element that can contain blocks. `around` is its container, the nearest non-layout ancestor."""

    tag: str
    around: _Element | None = None
    unseen: bool = False
    is_article: bool = False
    in_article: int = 0
    has_furniture_name: bool = False


class _DomPath(NamedTuple):
    up: int = 0
    down: int = 0
    leaves_article: bool = False
    furniture_tag: bool = False
    furniture_name: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block tags in document order, decoding entities and collapsing whitespace."""
    raw_blocks, elements = _scan(html)
    if not raw_blocks:
        return []
    blocks = [_build_block(*raw) for raw in raw_blocks]
    block_elements = [element for _, _, element in raw_blocks]
    word_counts, first_blocks = Counter(), {}
    for block, element in zip(blocks, block_elements):
        word_counts[element.around] += block.words
        first_blocks.setdefault(element.around, block)
    title_index = _find_title(blocks, block_elements)
    paths = _compute_paths_from_title(block_elements[title_index], elements)

    def add_context_features(index: int, block: Block, element: _Element) -> Block:
        path = paths[element]
        return block._replace(
            sibling_words=min(
                word_counts[element.around] - block.words, _SUFFICIENT_WORDS
            ),
            under_heading=first_blocks[element.around].heading > 0,
            lone_title=word_counts[block_elements[title_index].around]
            == blocks[title_index].words,
            after_title=index >= title_index,
            levels_up=path.up,
            levels_down=path.down,
            in_article=element.in_article,
            leaves_article=path.leaves_article,
            furniture_tag=path.furniture_tag,
            furniture_name=path.furniture_name,
        )

    return list(map(add_context_features, range(len(blocks)), blocks, block_elements))


def _build_block(words: list[str], link_chars: int, element: _Element) -> Block:
    text = " ".join(words)
    word_count = len(words) + (
        0 if text.isascii() else len(_UNSPACED_SCRIPT_CHAR.findall(text)) // 2
    )
    link_density = link_chars / (len(text) - len(words) + 1)
    return Block(
        text,
        word_count,
        link_density,
        _HEADING_LEVELS.get(element.tag, 0),
        element.tag in _PROSE_TAGS,
        element.tag in _ITEM_TAGS,
    )


def _find_title(blocks: list[Block], block_elements: list[_Element]) -> int:
    """Return the index of the title block.

    Prefer the highest-level heading followed by body text, then the start of the article, then the first long block.
    """

    def rank_candidate(index: int) -> tuple:
        block = blocks[index]
        is_candidate = block.heading == 1 or (
            block.heading == 2 and block_elements[index].in_article == max_article_level
        )
        next_blocks = (
            other
            for other in blocks[index + 1 : index + 3]
            if is_candidate and not other.heading
        )
        if any(
            other.link_density < 0.5 and (other.prose or other.words > 15)
            for other in next_blocks
        ):
            return (
                block.link_density > 0.5,
                block.heading,
                -block_elements[index].in_article,
            )
        return (
            2,
            -block_elements[index].in_article,
            not block_elements[index].in_article and block.words < max_words / 2,
        )

    max_words = max(block.words for block in blocks)
    max_article_level = max(element.in_article for element in block_elements)
    return min(range(len(blocks)), key=rank_candidate)


def _compute_paths_from_title(
    title: _Element, elements: list[_Element]
) -> dict[_Element, _DomPath]:
    """Compute the DOM path from the title's container to every element."""
    paths = {}
    element = title.around or title
    leaves_article = False
    while element:
        paths[element] = _DomPath(len(paths), 0, leaves_article)
        element, leaves_article = element.around, leaves_article or element.is_article
    for element in elements:
        if element not in paths:
            up, down, leaves_article, has_boilerplate_tag, has_boilerplate_name = paths[
                element.around
            ]
            has_boilerplate_tag |= element.tag in _BOILERPLATE_TAGS
            paths[element] = _DomPath(
                up,
                down + 1,
                leaves_article,
                has_boilerplate_tag,
                has_boilerplate_name or element.has_furniture_name,
            )
    return paths


def _scan(html: str) -> tuple[list[tuple[list[str], int, _Element]], list[_Element]]:
    """Return the raw blocks as (words, link character count, innermost element), and all elements in preorder."""
    stack, open_counts = [_Element("")], Counter()
    elements = stack.copy()
    raw_blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    for text, tag, is_end, attributes in [*tokenize_html(html), ("", "html", True, "")]:
        if text and not stack[-1].unseen:
            fragments.append(
                unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += sum(map(len, fragments[-1].split())) if in_link else 0
            block_element = stack[-1]
        if is_end:
            closed_tag = None
            while open_counts[tag] and closed_tag != tag:
                closed_tag = stack.pop().tag
                open_counts[closed_tag] -= 1
        else:
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                open_counts[stack.pop().tag] -= 1
        if tag in _BLOCK_TAGS and (tag == "html" or not stack[-1].unseen):
            if words := "".join(fragments).split():
                raw_blocks.append((words, link_chars, block_element))
                in_link = False
            fragments, link_chars = [], 0
        elif tag == "br":
            fragments.append(" ")
        elif tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        if tag and not is_end and tag not in _VOID_TAGS:
            element = _create_element(tag, attributes, stack[-1])
            if tag in _BLOCK_TAGS or element.unseen:
                stack.append(element)
                elements.append(element)
                open_counts[tag] += 1
    return raw_blocks, elements


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    parsed_attrs = (
        parse_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else {}
    )
    is_hidden = "hidden" in parsed_attrs or bool(
        _HIDDEN_STYLE.search(parsed_attrs.get("style", ""))
    )
    name_tokens = (
        map(
            str.lower,
            _NAME_TOKEN.findall(
                f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')}"
            ),
        )
        if parsed_attrs
        else ()
    )
    has_layout_parent = parent.tag in _LAYOUT_TAGS
    is_article = tag in ("article", "main") or parsed_attrs.get("role") == "main"
    return _Element(
        tag,
        parent.around if has_layout_parent else parent,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        is_article,
        max(is_article + (tag == "article"), parent.in_article),
        not _BOILERPLATE_NAMES.isdisjoint(name_tokens)
        or (has_layout_parent and parent.has_furniture_name),
    )
