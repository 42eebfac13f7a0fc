"""Tests for main-text extraction on synthetic HTML pages."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.html_text import composite_density, extract_text, extract_main_text
from shoplens.llm.html_tree import parse_html
from tests.comparing import collect_rows
from tests.llm.texts import prose

BLOCKS = ["The title", prose(1, 60), "Short.", prose(2, 80), prose(3, 50)]
TITLE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
]
BODY = "".join(PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
OTHER = f"<p>{prose(9, 30)}</p>"
HTML_FRAGMENTS = [
    *'<>/&#;![]?-="x9 \0',
    "<p>",
    "</p>",
    "<a href>",
    "<li>",
    "<td>",
    "<svg>",
    "<div>",
    "</div>",
    "<h1>",
]

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{MENU}</header><main><article><header>{TITLE}</header>{BODY}"
    f"<footer>{OTHER}</footer></article><aside>{OTHER * 20}</aside></main><footer>{OTHER}</footer>",
    "no hints at all": f'<div class="a">{MENU}</div><div class="b">{OTHER}</div><div class="c">{TITLE}{BODY}</div>'
    f'<div class="d"><div><a href="/u">Ann</a>{OTHER}</div><div><a href="/u">Bo</a>{OTHER}</div></div>',
    "title beside the text": f'<div>{MENU}</div><div id="x">{TITLE}<div id="y">{BODY}</div><div>{MENU}</div></div>',
    "sections": f"{MENU}<div>{TITLE}<section>{''.join(PARAGRAPHS[:3])}</section>"
    f"<section>{PARAGRAPHS[3]}</section></div>",
    "split by a link": f'{MENU}<div>{TITLE}{"".join(PARAGRAPHS[:2])}</div><div><a href="/buy">Buy this</a></div>'
    f"<div>{''.join(PARAGRAPHS[2:])}</div>",
    "table layout": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}</table><div>Imprint</div>",
    "longer comments": f'<div>{TITLE}{BODY}</div><div id="userComments"><article>{OTHER * 30}</article></div>',
    "clutter inside": f'{MENU}<div>{TITLE}<div class="ad-slot">{OTHER}</div>{PARAGRAPHS[0]}<form>Name <input></form>'
    f'<div hidden>{OTHER}</div><span class="share">Share</span>{"".join(PARAGRAPHS[1:])}{MENU}</div>',
    "unmarked advert inside": f'{MENU}<div>{TITLE}{PARAGRAPHS[0]}<div><a href="/buy">{prose(8, 9)}</a></div>'
    f"{''.join(PARAGRAPHS[1:])}</div>",
    "wrapped in a form": f'<form><div class="page has-sidebar"><nav>{MENU}</nav><div>{TITLE}{BODY}</div></div></form>',
    "unclosed tags": f'<div><a href="/">Home</div><article>{TITLE}'
    + BODY.replace("</p>", "<br>").replace("<p>", "<p><b>"),
    "only plain divisions": f"<div><div>{MENU}</div><div>{OTHER}</div><div>{TITLE}{BODY}</div><div>{OTHER}</div></div>",
    "unmarked comments": f"{MENU}<div>{TITLE}{BODY}</div><div>{f'<div><b>Ann</b>{OTHER}</div>' * 40}</div>",
    "nested articles": f"<article>{TITLE}{BODY}<article>{OTHER}</article></article>",
    "title in a header": f'<header>Site</header><div class="post"><header>{TITLE}</header>{BODY}</div>',
    "bare": TITLE + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a = "</p>" < 1</script></head>'
    assert extract_main_text(
        f"{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}"
    ) == "\n\n".join(BLOCKS)


def test_separates_short_article_from_unmarked_boilerplate():
    page = f"<div>{MENU}<div>{OTHER}</div><div>{TITLE}{PARAGRAPHS[0]}</div><div>{OTHER}</div></div><p>Imprint</p>"
    assert extract_main_text(page) == "\n\n".join(BLOCKS[:2])
    assert (
        extract_main_text(
            f"<div>{OTHER}</div><main>{PARAGRAPHS[0]}</main><div>{OTHER}</div>"
        )
        == BLOCKS[1]
    )


def test_preserves_linked_headings_list_items_and_table_cells():
    linked_html = '<div><h1><a href="/">Title</a></h1></div><ul><li>plain item<li><a href="/">item</a></ul>'
    table = '<table><tr><td>plain cell<td><a href="/">cell</a></table>'
    expected_blocks = ["Title", "plain item", "item", "plain cell", "cell", *BLOCKS[1:]]
    assert extract_main_text(
        f"{MENU}<article>{linked_html}{table}{BODY}</article>"
    ) == "\n\n".join(expected_blocks)


@pytest.mark.parametrize("wrapper", ["<form>", '<div class="content-sidebar-wrap">'])
@pytest.mark.parametrize(
    "landmark",
    [f"<main>{BODY}</main>", f'<div role="main">{BODY}</div>'],
    ids=["tag", "role"],
)
def test_main_landmark_ancestors_are_not_boilerplate_even_without_title(
    wrapper, landmark
):
    assert extract_main_text(
        f'{wrapper}{MENU}{landmark}<div class="sidebar">{OTHER}</div>'
    ) == "\n\n".join(BLOCKS[1:])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b\n\t&lt;i&gt;&#233;&#x1F600;&nbsp; c&amp;lt; </p>",
            "a&b <i>é😀 c&lt;",
        ),
        (
            '<p>un<b>broken</b> <a href="/x">link</a>.<img alt="no"></p>',
            "unbroken link.",
        ),
        ("<div>one<br>line<br> <br>two<hr>three</div>", "one line\n\ntwo\n\nthree"),
        (
            "<div>before<blockquote>quote</blockquote>after</div>",
            "before\n\nquote\n\nafter",
        ),
        (
            "<p>List:<ol><li>the first item<li>the second item</ol>",
            "List:\n\nthe first item\n\nthe second item",
        ),
        ("<p>same</p><p>same</p></div></p>", "same\n\nsame"),
        (
            f"<article>{'<p>first' * 5}</article><article>{'<p>other' * 5}</article>",
            "\n\n".join(["first"] * 5),
        ),
        ("<p>a<![odd[ b ]]>c<button>Buy</button></p>", "ac"),
        ("just text", "just text"),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
    ],
)
def test_handles_blocks_whitespace_and_html_entities(html, text):
    assert extract_main_text(html) == text


def test_composite_density_matches_manual_calculation():
    body, div, *_ = parse_html(
        '<div><p>0123456789</p><p>01234<a href="/">56789</a></p></div><p>' + "x" * 20
    )
    assert (div.chars, div.link_chars, div.tags, div.link_tags, body.chars) == (
        20,
        5,
        3,
        1,
        40,
    )
    log_base = math.log(20 / 15 * 5 + 5 / 40 * 20 + math.e)
    assert composite_density(div, body) == pytest.approx(
        20 / 3 * math.log(20 / 5 * 3 / 1, log_base)
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


def test_handles_null_duplicate_long_and_deeply_nested_pages(frame):
    cases = [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        ("<div>" * 20_000 + "deep", "deep"),
    ]
    cases.append(("<p>word</p>" * 50_000, "\n\n".join(["word"] * 50_000)))
    cases.append((f"<p>a&#{'9' * 5000};b", "a\ufffdb"))
    assert (
        collect_rows(extract_text(frame("html string", [case[:1] for case in cases])))
        == cases
    )
