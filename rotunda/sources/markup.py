"""A minimal HTML element tree that tolerates unclosed and unmatched tags."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT = "#text"

# The fast path matches text followed by a lowercase tag that has only simple double-quoted attributes.
# Raw text elements, whose content is not markup, fall back to the standard parser.
_RAW_TEXT_TAGS = (
    "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext"
)
_NAME_PATTERN = "[a-z][a-z0-9-]*+"
_SIMPLE_TOKEN_PATTERN = re.compile(
    rf'([^<]*+)<(?:/({_NAME_PATTERN})|(?!{_RAW_TEXT_TAGS})({_NAME_PATTERN})((?: {_NAME_PATTERN}="[^"&]*+")*+))>'
)
_SIMPLE_ATTRIBUTE_PATTERN = re.compile(f' ({_NAME_PATTERN})="([^"]*+)"')


class Node:
    """An element, text or comment node. Its descendants are a slice of the page's node list."""

    __slots__ = (
        "page",
        "start",
        "end",
        "tag",
        "attributes",
        "text",
        "parent",
        "previous",
        "next",
    )

    def __init__(
        self,
        page: list["Node"],
        tag: str,
        attributes: dict[str, str],
        parent: "Node | None",
    ):
        page.append(self)
        self.page = page
        self.start = len(page)
        self.end = len(page)
        self.tag = tag
        self.attributes = attributes
        self.text = ""
        self.parent = parent
        self.previous = self.next = None

    def get(self, attribute: str) -> str:
        """Return an attribute's value, or an empty string if it is missing."""
        return self.attributes.get(attribute) or ""

    def descendants(self, tag: str | None = None) -> Iterator["Node"]:
        """Iterate over descendant nodes in document order, optionally filtered by ``tag``."""
        return (
            node for node in self.page[self.start : self.end] if tag in (None, node.tag)
        )

    def along(self, direction: str, tag: str) -> Iterator["Node"]:
        """Yield the ``tag`` elements reached by following ``parent``, ``previous`` or ``next``, nearest first."""
        node = self
        while node := getattr(node, direction):
            if node.tag == tag:
                yield node

    def texts(self) -> list[str]:
        """Return the content of each descendant text node."""
        return [node.text for node in self.descendants(TEXT)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node([], "#page", {}, None)
        self.last_child = self.open_text = None
        self.open_tags = Counter()

    def add(self, tag: str, attributes=()) -> Node:
        node = Node(self.root.page, tag, dict(attributes), self.current)
        if self.last_child:
            node.previous, self.last_child.next = self.last_child, node
        self.last_child, self.open_text = node, None
        return node

    def close_element(self) -> str:
        self.last_child, self.current = self.current, self.current.parent
        self.last_child.end = len(self.root.page)
        self.open_tags[self.last_child.tag] -= 1
        return self.last_child.tag

    def parse_starttag(self, start):
        """Parse consecutive simple tags and text with one regex match each; the inherited method needs many."""
        end = start
        while token_match := _SIMPLE_TOKEN_PATTERN.match(self.rawdata, end):
            text, end_tag, start_tag, attributes = token_match.groups()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag)
            else:
                self.handle_starttag(
                    start_tag,
                    attributes and _SIMPLE_ATTRIBUTE_PATTERN.findall(attributes),
                )
            end = token_match.end()
        return end if end > start else super().parse_starttag(start)

    def handle_starttag(self, tag, attrs):
        node = self.add(tag, attrs)
        if tag not in VOID_TAGS:
            self.current, self.last_child = node, None
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        self.open_text = None
        while self.open_tags[tag] and self.close_element() != tag:
            pass

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.open_text = self.open_text or self.add(TEXT)
            self.open_text.text += data

    def handle_comment(self, data):
        self.add("#comment")

    # Browsers skip "<![...>" as a comment; the inherited method raises on unknown keywords.
    parse_marked_section = HTMLParser.parse_bogus_comment


def parse_page(html: str | None) -> Node:
    """Parse HTML and return the root node. Unclosed elements end with their parent; script and style text is dropped."""
    builder = _TreeBuilder()
    # A numeric character reference with thousands of digits would make ``int`` raise.
    # Eight or more significant digits can never be a valid code point.
    normalized_html = re.sub(r"&#0+(?=[0-9])", "&#", html or "")
    builder.feed(re.sub(r"&#[0-9]{8,};?", "�", normalized_html))
    builder.close()
    while builder.current:
        builder.close_element()
    return builder.root
