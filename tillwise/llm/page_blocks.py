"""Split a web page's visible text into blocks, each annotated with features from its position in the DOM."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from tillwise.functions.markup import CONTAINER_TAGS, HEADING_TAGS, Element, Page

# Tags whose text is never rendered as article content, and tags that start a new block.
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object option script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = (CONTAINER_TAGS | {"body", "legend"}) - _NON_CONTENT_TAGS
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags, ARIA roles and class/id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Keywords that suggest content, and class name prefixes that describe a state or topic rather than a purpose.
_CONTENT_WORDS = set("article body content entry main post story text".split())
_QUALIFIERS = set("category has is no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing element and that element's ancestors."""

    block: Element | None = None
    unseen: bool = False
    in_link: bool = False
    in_furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    named_content: bool = False


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item or cell, with its text, the context of its longest fragment and its link density.

    ``start`` is the index of its first text fragment in the page.
    """

    text: str
    setting: ElementContext
    link_share: float
    start: int

    @property
    def element(self) -> Element | None:
        """The innermost block element enclosing the text."""
        return self.setting.block

    @property
    def tag(self) -> str | None:
        """The tag name of the enclosing block element."""
        return self.element and self.element.tag


def get_parent(element: Element | None) -> Element | None:
    """Return the parent element. None represents the document root."""
    return element and element.parent


def parse_page_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    page = Page(html.removeprefix("\N{BYTE ORDER MARK}"))
    contexts = _build_element_contexts(page)
    visible_elements = [
        element
        for element in page.elements
        if element.tag in _BLOCK_TAGS and not contexts[element].unseen
    ]
    boundaries = {
        index for element in visible_elements for index in (element.start, element.end)
    }
    line_breaks = {element.start for element in page.elements if element.tag == "br"}

    def iter_visible_fragments() -> Iterator[tuple[int, str, ElementContext]]:
        start = 0
        for index, (fragment, parent) in enumerate(
            zip(page.pieces, page.holders, strict=True)
        ):
            start = index if index in boundaries else start
            context = contexts[parent]
            yield start, (" " if index in line_breaks else "") + (
                "" if context.unseen else fragment
            ), context

    blocks = []
    for start, group in groupby(iter_visible_fragments(), lambda entry: entry[0]):
        _, fragments, fragment_contexts = zip(*group, strict=True)
        if text := " ".join("".join(fragments).split()):
            lengths = [len(fragment.strip()) for fragment in fragments]
            link_length = sum(
                length
                for length, context in zip(lengths, fragment_contexts, strict=True)
                if context.in_link
            )
            blocks.append(
                Block(
                    text,
                    fragment_contexts[lengths.index(max(lengths))],
                    link_length / sum(lengths),
                    start,
                )
            )
    return blocks


def _build_element_contexts(page: Page) -> dict[Element | None, ElementContext]:
    contexts: dict[Element | None, ElementContext] = {None: ElementContext()}
    wrappers = _find_article_wrappers(page)
    for element in page.elements:
        inherited = contexts[element.parent]
        tag = element.tag
        attributes = element.attributes
        role = attributes.get("role")
        words = _name_words(element)
        has_boilerplate_hint = (
            tag == "form"
            or role in _BOILERPLATE_ROLES
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_boilerplate = (
            inherited.in_furniture
            or (has_boilerplate_hint or tag in _BOILERPLATE_TAGS)
            and element not in wrappers
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        contexts[element] = ElementContext(
            block=element if tag in _BLOCK_TAGS else inherited.block,
            unseen=inherited.unseen
            or tag in _NON_CONTENT_TAGS
            or is_hidden
            and tag not in ("body", "html"),
            in_link=inherited.in_link or element.href is not None,
            in_furniture=is_boilerplate,
            in_article=inherited.in_article or is_article and not is_boilerplate,
            in_main=inherited.in_main or "main" in (tag, role),
            named_content=inherited.named_content
            or not is_boilerplate
            and not words.isdisjoint(_CONTENT_WORDS),
        )
    return contexts


def _name_words(element: Element) -> set[str]:
    if element.tag in ("body", "html") or not (
        element.classes or "id" in element.attributes
    ):
        return set()
    # Ignore heading ids, which are usually generated from the heading text.
    names = (
        element.classes
        if element.tag in HEADING_TAGS
        else [*element.classes, element.attributes.get("id") or ""]
    )
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if _QUALIFIERS.isdisjoint(words[:-1])
        for word in words
    }


def _find_article_wrappers(page: Page) -> set[Element]:
    """Return the elements that wrap the article, which are not boilerplate regardless of their names.

    A wrapper contains either the ``main`` element, or most of the page's text along with its headline or first article.
    """
    text_lengths = Counter({None: 0})
    for fragment, parent in zip(page.pieces, page.holders, strict=True):
        if parent is None or parent.tag not in _NON_CONTENT_TAGS:
            text_lengths[parent] += len(fragment.strip())
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]

    main_elements = [
        node
        for node in page.elements
        if node.tag == "main" or node.attributes.get("role") == "main"
    ]
    headlines, articles = (
        [node for node in page.elements if node.tag == tag] for tag in ("h1", "article")
    )
    seed_elements = headlines or articles[:1]
    large_ancestors = {
        node
        for node in _collect_ancestors(seed_elements)
        if 2 * text_lengths[node] > text_lengths[None]
        and node.tag not in _BOILERPLATE_TAGS
    }
    return _collect_ancestors(main_elements) | large_ancestors


def _collect_ancestors(elements: list[Element]) -> set[Element]:
    ancestors: set[Element] = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors
