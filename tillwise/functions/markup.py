"""Extract elements and text from an HTML page using the standard library's lenient tokenizer.

Spark's ``xpath`` functions require well-formed XML, so they fail on fetched pages.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

# Element categories from the HTML standard: void (no content), raw text, escapable raw text (entities are
# decoded), formatting, block-level, and all elements that can contain blocks.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = tuple(
    "iframe noembed noframes script style textarea title xmp".split()
)
_ESCAPABLE_RAW_TEXT_TAGS = {"textarea", "title"}
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
CONTAINER_TAGS = _BLOCK_TAGS | set(
    "button caption noscript object select tbody td template tfoot th thead tr".split()
)

# Maps a start tag to the open tags it implicitly closes and the containers at which the search for them stops.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, {"td", "th"}),
    "button": ({"button"}, {"td", "th"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_WHITESPACE = " \t\n\f\r"
_TOKEN = re.compile(f"[^{_WHITESPACE}]+")
_QUERY_AMPERSAND = re.compile(r"&(?=[A-Za-z0-9]+=)")
_OVERLONG_CHARREF = re.compile(r"&#([0-9]{100,})")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose text is the slice ``pieces[start:end]`` of its page."""

    tag: str
    attributes: dict[str, str | None]
    classes: set[str]
    href: str | None
    parent: "Element | None"
    start: int
    end: int | None = None


class Page(HTMLParser):
    """A parsed page. As in a browser, unclosed tags are allowed and markup in comments and scripts is not parsed.

    ``elements`` and text ``pieces`` are in document order; ``holders`` stores the parent element of each piece.
    """

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, html: str):
        super().__init__()
        self.elements: list[Element] = []
        self.by_class: dict[str, list[Element]] = defaultdict(list)
        self.links: list[Element] = []
        self.pieces: list[str] = []
        self.holders: list[Element | None] = []
        self._current: Element | None = None
        self._open_tags: Counter[str] = Counter()
        self.feed(_OVERLONG_CHARREF.sub(_shorten_charref, html))
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()

    def text(self, element: Element) -> str:
        """Return all text inside an element, with entities decoded and whitespace preserved."""
        return "".join(self.pieces[element.start : element.end])

    def texts(self, class_name: str) -> list[str]:
        """Return the text of each element with the given class, in document order."""
        return [self.text(element) for element in self.by_class[class_name]]

    def first_texts_within(
        self, outer_class: str, inner_class: str
    ) -> list[str | None]:
        """For each ``outer_class`` element, return the text of its first ``inner_class`` descendant, or None."""
        first_match: dict[Element, Element] = {}
        for element in self.by_class[inner_class]:
            ancestor = element.parent
            while ancestor and ancestor not in first_match:
                first_match[ancestor], ancestor = element, ancestor.parent
        return [
            self.text(first_match[element]) if element in first_match else None
            for element in self.by_class[outer_class]
        ]

    def child_links(self, parent_class: str, base_url: str) -> list[str]:
        """Return the absolute URLs of links that are direct children of ``parent_class`` elements."""
        return [
            _resolve(base_url, link.href)
            for link in self.links
            if link.parent and parent_class in link.parent.classes
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _BLOCK_TAGS:
            self._end({"p"}, {"button", "td", "th"})
        attributes = dict(reversed(attrs))
        classes = set(_TOKEN.findall(attributes.get("class") or ""))
        element = Element(
            tag, attributes, classes, None, self._current, len(self.pieces)
        )
        self.elements.append(element)
        for class_name in classes:
            self.by_class[class_name].append(element)
        if tag == "a" and "href" in attributes:
            # In a URL, "&copy=1" is a query parameter, not an entity.
            escaped, num_replacements = _QUERY_AMPERSAND.subn(
                "&amp;", self.get_starttag_text()
            )
            element.href = (
                Page(escaped).links[0].href
                if num_replacements
                else attributes["href"] or ""
            )
            self.links.append(element)
        if tag in _VOID_TAGS:
            element.end = element.start
        else:
            self._current = element
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Handle a self-closing tag. The trailing slash only closes the element in SVG."""
        self.handle_starttag(tag, attrs)
        if self._open_tags["svg"]:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTAINER_TAGS:
            self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag not in ("body", "html"):
            self._end({tag}, CONTAINER_TAGS)

    def handle_data(self, data: str) -> None:
        self.pieces.append(
            unescape(data) if self.cdata_elem in _ESCAPABLE_RAW_TEXT_TAGS else data
        )
        self.holders.append(self._current)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tags: set[str], stop_at: set[str]) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(map(self._open_tags.get, tags)):
            return
        target = self._current
        while target.tag not in tags:
            if target.tag in stop_at:
                return
            target = target.parent
        while self._current is not target.parent:
            self._current.end = len(self.pieces)
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element. Blocks opened inside it stay open and are moved under its parent."""
        if not self._open_tags[tag]:
            return
        target, block = self._current, None
        while target.tag != tag:
            target, block = target.parent, (
                target if target.tag in CONTAINER_TAGS else block
            )
        if block is None:
            self._end({tag}, set())
            return
        innermost, self._current = self._current, block.parent
        self._end({tag}, set())
        block.parent, self._current = target.parent, innermost


def _shorten_charref(entity: re.Match) -> str:
    """Shorten a character reference to an equivalent one Python can parse; eight digits already exceed Unicode."""
    return f"&#{entity[1].lstrip('0')[:8] or 0}"


def _resolve(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url``, returning it unchanged if it cannot be parsed."""
    try:
        return urljoin(base_url, href.strip(_WHITESPACE))
    except ValueError:
        return href
