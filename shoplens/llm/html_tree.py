"""Parse HTML into a tree of block elements and text nodes, with the counts needed to compute text density."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# HTML element categories: block-level elements, void elements, and elements whose content is not page text.
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Optional end tags: maps a start tag to the elements it implicitly closes and the containers that limit its scope.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Tags, ARIA roles, and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe widget""".split()
)
# A class containing one of these words, such as has-sidebar, is a modifier and does not identify the element.
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a run of text between block tags. Counts cover the subtree, including inline elements.

    Attributes:
        number: the node's index in document order.
        kind: tag, class and id without trailing digits; identical for repeated parts of a template.
        content_chars, heading_chars: the number of non-boilerplate characters, in total and within headings.
        has_title, has_main: whether the subtree contains an ``h1`` and the main landmark, respectively.
        suspect: whether the node counts as boilerplate unless it wraps the page or contains the article title.
        furniture: whether the markup identifies the node or one of its ancestors as boilerplate.
    """

    tag: str
    number: int
    parent: Node | None
    kind: tuple[str, ...] = ()
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    content_chars: int = 0
    heading_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False
    has_main: bool = False
    suspect: bool = False
    furniture: bool = False
    density: float = 0.0

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node: Node | None = self
        while node:
            yield node
            node = node.parent


def parse_html(html: str) -> list[Node]:
    """Return all nodes in document order, body first. Tolerates unclosed, unmatched and arbitrarily nested tags."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections (comments in HTML) and on very long numeric character references.
    builder.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!_[")
        )
    )
    builder.close()
    builder.end_run()
    body, *nodes = builder.nodes
    for node in reversed(nodes):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag != TEXT_TAG)
        parent.link_tags += node.link_tags
        parent.has_title |= node.has_title and not node.furniture
        parent.has_main |= node.has_main and not node.furniture
    for node in nodes:
        has_most_text = (
            2 * (node.chars - node.link_chars) > body.chars - body.link_chars
        )
        is_page_wrapper = node.has_main or node.has_title and has_most_text
        is_title_block = (
            node.has_title
            and not node.link_tags
            and node.parent is not body
            and _precedes_paragraph(node)
        )
        node.furniture |= (
            node.parent.furniture
            or node.suspect
            and not (is_page_wrapper or is_title_block)
        )
    for node in reversed(nodes):
        node.content_chars += 0 if node.furniture else len(node.text)
        node.heading_chars = (
            node.content_chars if node.tag in HEADING_TAGS else node.heading_chars
        )
        node.parent.content_chars += node.content_chars
        node.parent.heading_chars += node.heading_chars
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0, None)]
        self._open = [self.nodes[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._link_tags = 0
        self._after_break = False
        # Block depth at which the current link was opened, or 0. An unclosed link ends with that block.
        self._link_at = 0
        # State of the inline element being skipped: its tag, its nesting count, and the block depth where it began.
        self._skipped = ""
        self._skipped_open = 0
        self._skipped_at = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._skipped_open += tag == self._skipped
        if self._skipped in _SKIPPED_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "br":
            self._break_line()
        else:
            self._tags += 1
            if tag == "a" and "href" in attributes:
                self._link_tags += 1
                self._link_at = len(self._open)
            should_skip = (
                tag in _SKIPPED_TAGS
                or _is_hidden(attributes)
                or self._is_furniture(attributes.get("class"))
            )
            if should_skip and tag not in _VOID_TAGS and not self._skipped:
                self._skipped, self._skipped_open, self._skipped_at = (
                    tag,
                    1,
                    len(self._open),
                )

    def handle_endtag(self, tag: str) -> None:
        if tag == self._skipped:
            self._skipped_open -= 1
            self._skipped = tag if self._skipped_open else ""
        if tag == "a":
            self._link_at = 0
        elif tag in _BLOCK_TAGS:
            depth = self._innermost(*(HEADING_TAGS if tag in HEADING_TAGS else [tag]))
            if depth and self._skipped not in _SKIPPED_TAGS:
                self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_at else 0
            self._after_break &= data.isspace()

    def end_run(self) -> None:
        """Flush the text buffered since the last block tag into a text node."""
        node = self._open[-1]
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._add(TEXT_TAG)
            node.text, node.chars, node.link_chars = (
                text,
                len(text),
                min(self._link_chars, len(text)),
            )
        node.tags += self._tags
        node.link_tags += self._link_tags
        self._pieces.clear()
        self._link_chars = self._tags = self._link_tags = 0

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the text node on a second consecutive one."""
        if self._after_break:
            self.end_run()
        self._pieces.append(" ")
        self._after_break = True

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_run()
        if self._open[-1].tag == "p":
            self._close(len(self._open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                self._innermost(*tags) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > scope_depth:
                self._close(close_depth)
        node = self._add(tag)
        node.kind = (
            tag,
            attributes.get("class", ""),
            attributes.get("id", "").rstrip("0123456789"),
        )
        node.has_title, node.has_main = tag == "h1", "main" in (
            tag,
            attributes.get("role"),
        )
        node.furniture = (
            tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or _is_hidden(attributes)
        )
        tokens = _tokenize_names(
            attributes.get("class", ""),
            "" if tag in HEADING_TAGS else attributes.get("id", ""),
        )
        is_page_header = (
            tag == "header" or "header" in tokens
        ) and not self._innermost("article", "main")
        # Per the HTML standard, a nested article is a comment on the enclosing article.
        is_comment = tag == "article" and self._innermost("article") > 0
        node.suspect = (
            tag == "form"
            or is_page_header
            or is_comment
            or not tokens.isdisjoint(_BOILERPLATE_WORDS)
        )
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def _is_furniture(self, inline_classes: str | None) -> bool:
        """Check for boilerplate class names, except inside ``<pre>``, where classes also mark code comments."""
        return bool(
            inline_classes and _tokenize_names(inline_classes) & _BOILERPLATE_WORDS
        ) and not self._innermost("pre")

    def _add(self, tag: str) -> Node:
        node = Node(tag, len(self.nodes), self._open[-1])
        self._open[-1].children.append(node)
        self.nodes.append(node)
        return node

    def _innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        self.end_run()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if depth < self._skipped_at:
            self._skipped = ""
        if depth < self._link_at:
            self._link_at = 0


def _precedes_paragraph(node: Node) -> bool:
    siblings = node.parent.children
    next_index = bisect.bisect(
        siblings, node.number, key=lambda sibling: sibling.number
    )
    return next_index < len(siblings) and siblings[next_index].tag == "p"


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _tokenize_names(*names: str) -> set[str]:
    tokens: set[str] = set()
    for name in " ".join(names).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words.isdisjoint(_QUALIFIERS):
            tokens |= words
    return tokens
