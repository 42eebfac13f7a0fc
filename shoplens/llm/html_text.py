"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each node gets a density score that measures this, and the node
with the highest sum of child densities is taken as the article's main content node. The lowest density on its path
to the body is the threshold for including surrounding nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.frames import utf8_bytes
from shoplens.llm.html_tree import HEADING_TAGS, TEXT_TAG, Node, parse_html
from shoplens.llm.tasks import apply_text_udf

# Elements that make up body text, as opposed to page layout.
_PARAGRAPH_TAGS = {TEXT_TAG, "p", "pre", *HEADING_TAGS}
_PROSE_TAGS = _PARAGRAPH_TAGS | set(
    "blockquote caption dd dl dt figure hgroup li ol table tbody tfoot thead tr ul".split()
)
_GENERIC_CONTAINER_TAGS = {"center", "div", "section"}
_CONTENT_CONTAINER_TAGS = {"article", "main"}

# Link density (fraction of characters in links) below which a container is text, and above which it is a link list.
_TEXT_LINK_SHARE, _LINK_LIST_SHARE = 0.1, 0.7


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` by running :func:`extract_main_text` on the full ``html``. Null or no content gives empty text."""

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html.as_py().decode(errors="replace"))
                for html in html_batch
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        apply_text_udf(pages.sparkSession, extract_batch, "string", utf8_bytes("html")),
    )


def extract_main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate identified by the markup
    (menus, ads, comments and so on) counts towards the densities but is never returned. Ties between nodes are
    broken in favor of the first, outermost one.
    """
    nodes = parse_html(html)
    for node in nodes:
        node.density = composite_density(node, body=nodes[0])
    content_node = max((node for node in nodes if not node.furniture), key=_density_sum)
    threshold = min(node.density for node in content_node.path())
    return "\n\n".join(
        block
        for part in _expand_to_article(content_node, threshold)
        for block in _iter_text_blocks(part, threshold)
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted to penalize link text and link tags. Divisors are clamped to at least 1."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_weight = (
        node.chars / non_link_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(inverse_link_ratio, math.log(link_weight + math.e))
    )


def _density_sum(node: Node) -> float:
    """Sum the children's densities, weighting each by the fraction of its text that can be content."""
    return sum(
        child.density * child.content_chars / child.chars
        for child in node.children
        if child.chars
    )


def _expand_to_article(content_node: Node, threshold: float) -> list[Node]:
    """Walk up from the densest subtree to the body, adding siblings that belong to the same article.

    An enclosing ``article`` element is returned whole. Otherwise, prose siblings and siblings of the same kind as the
    branch (such as further sections) are added if the branch is itself prose or any of them reaches the threshold.
    A preceding title and subsequent containers of further paragraphs are also added.
    """
    path = list(_narrow_to_content(content_node).path())
    if article := next((node for node in path if node.tag == "article"), None):
        return [article]
    parts = path[:1]
    for branch, parent in zip(path, path[1:]):
        siblings = [
            node
            for node in parent.children
            if node is not branch and node.content_chars
        ]
        include_prose = not _is_complete_article(branch)
        candidates = [
            node
            for node in siblings
            if node.tag in _PROSE_TAGS and include_prose or _is_same_kind(node, branch)
        ]
        if branch.tag in _PROSE_TAGS or any(
            node.density >= threshold for node in candidates
        ):
            parts += candidates
        parts += [
            node
            for node in siblings
            if node.number > branch.number and _is_continuation(node, threshold)
        ]
        if not any(part.has_title for part in parts):
            preceding = [node for node in siblings if node.number < branch.number]
            title = [
                node
                for node in preceding
                if node.has_title or node.tag in HEADING_TAGS and node is preceding[-1]
            ][-1:]
            if (
                title
                and _is_complete_article(title[0])
                and not _is_mostly_prose(content_node)
            ):
                # The title node is the actual article, outscored by many small containers after it, such as comments.
                return title
            parts += title
    return sorted(set(parts), key=lambda node: node.number)


def _narrow_to_content(node: Node) -> Node:
    """Descend to the article when it is so short that an enclosing wrapper has a higher density sum."""
    while not _is_mostly_prose(node):
        candidates = [
            child
            for child in node.children
            if _is_complete_article(child)
            or child.tag in _CONTENT_CONTAINER_TAGS
            and child.content_chars
        ]
        if len(candidates) != 1:
            break
        node = candidates[0]
    return node


def _is_mostly_prose(node: Node) -> bool:
    return (
        2
        * sum(
            child.content_chars for child in node.children if child.tag in _PROSE_TAGS
        )
        > node.content_chars
    )


def _is_complete_article(node: Node) -> bool:
    return node.has_title and node.content_chars > 2 * node.heading_chars


def _is_continuation(node: Node, threshold: float) -> bool:
    dense_children = [
        child
        for child in node.children
        if child.tag in _PROSE_TAGS and child.density >= threshold
    ]
    return (
        len(dense_children) > 1
        and _is_mostly_prose(node)
        and node.link_chars < _TEXT_LINK_SHARE * node.chars
    )


def _is_link_container(node: Node) -> bool:
    """Return whether a node is a link list or a link wrapper such as an ad. A linked heading or list item is not."""
    if node.tag in _PARAGRAPH_TAGS or node.link_chars <= _LINK_LIST_SHARE * node.chars:
        return False
    return (
        node.link_tags > 1
        or node.tag in _GENERIC_CONTAINER_TAGS
        and not node.heading_chars
    )


def _is_same_kind(first: Node, second: Node) -> bool:
    return first.kind == second.kind != ("div", "", "")


def _iter_text_blocks(root: Node, threshold: float) -> Iterator[str]:
    """Yield a subtree's text blocks, skipping boilerplate and any link containers below the density threshold."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.furniture or _is_link_container(node) and node.density < threshold:
            continue
        if node.text:
            yield node.text
        stack += reversed(node.children)
