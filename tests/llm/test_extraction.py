"""Test min-cut labelling against brute force, and main text extraction on synthetic pages."""

import random
from itertools import product

import pytest

from setwarden.llm import extraction
from setwarden.llm.extraction import extract_main_text, extract_page_text
from setwarden.llm.kernels.min_cut import label_by_min_cut
from tests.llm.helpers import collect_and_check_rows, documents, texts

FIRST, SECOND, ASIDE, COMMENT = (f"{text}." for text in texts(1, 4, 45))
BODY_HTML = f"<h1>The title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>Yes.<p>{SECOND}</p>"
EXPECTED_ARTICLE_TEXT = "\n".join(
    ["The title", FIRST, "Part", "one", "two", "Yes.", SECOND]
)
MENU_HTML = "<ul>" + '<li><a href="/a">Section</a></li>' * 6 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{BODY_HTML}</article>"
    f"<aside><p>{ASIDE}</p></aside></main><footer>{ASIDE}</footer>",
    "classes": f'<div class="cookie-notice">{ASIDE}</div><div class="has-sidebar">'
    f'<div id="content">{BODY_HTML}</div><div class="sideBar"><p>{ASIDE}</p></div></div>',
    "no hints": f"<div>{MENU_HTML}</div><div>We use cookies.</div><div><div>{BODY_HTML}</div>"
    f"<div><p>{ASIDE}</p>{MENU_HTML}</div></div><div>© A publisher</div>",
    "tables": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{MENU_HTML}<tr><td>All rights reserved.</table>",
    "long comments": f'<article>{BODY_HTML}<section id="comments"><h2>Comments</h2>'
    + f'<article><div class="content"><p>{COMMENT}</p></div></article>' * 9
    + "<form><p>Your name</p><textarea>Write</textarea></form></section></article>",
    "unmarked comments": f"<div>{BODY_HTML}</div><div><h3>Replies</h3>"
    + f'<div><a href="/u">ann</a><p>{COMMENT}</p></div>' * 5
    + "</div>",
    "comments under the headline": f"<div>{BODY_HTML}<div>"
    + f"<div><div>ann, 3 May</div><p>{COMMENT}</p></div>" * 4
    + "</div></div>",
    "teasers": f"<article>{BODY_HTML}</article>"
    + f"<article><h2>More</h2><p>{ASIDE}</article>" * 3,
    "only teasers are articles": f"<div>{BODY_HTML}</div><div><article><p>{ASIDE[:200]}</article></div>",
    "title beside the body": BODY_HTML.replace(
        "<h1>", '<h1 class="post-title">'
    ).replace("</h1>", '</h1><div class="post-content">'),
    "inside a form": f"<form><div>{MENU_HTML}</div><div>{BODY_HTML}</div></form>",
    "interrupted": "<article><header>"
    + BODY_HTML.replace("</h1>", "</h1><p>By Ann</p></header>").replace(
        "<h2>",
        f'<div class="ad">{ASIDE}</div><p hidden>x</p><script>a="</p>"</script><h2>',
    )
    + "<button>Share</button></article>",
    "classes of state and topic": '<div class="with-sidebar">'
    f'<article class="post has-comments tag-social">{BODY_HTML}</article></div><div id="comments">'
    + f"<p>{COMMENT}</p>" * 8,
    "a wrapper named after furniture": f'<div class="sidebar-layout">{BODY_HTML}</div>{MENU_HTML}',
    "names run together": f'<article>{BODY_HTML}<div id="cookiebar">{ASIDE}</div>'
    f'<ol class="commentlist"><li>{COMMENT}</ol></article>',
    "comments known by their heading": f"<article>{BODY_HTML}<section><h2>2 Comments</h2>"
    + f"<article><h3>ann</h3><p>{COMMENT}</p></article>" * 2,
    "a box amid the article": "<article>"
    + BODY_HTML.replace(
        "<p>Yes.", f"<div><h3>Related:</h3><p>{ASIDE}</p></div><p>Yes."
    ),
    "labelled adverts": "<article>"
    + BODY_HTML.replace(
        "<h2>", f'<p>Anzeige</p><div aria-label="Advertisement">{ASIDE}</div><h2>'
    ),
    "a section with a header": "<article>"
    + BODY_HTML.replace("<h2>Part</h2>", "<section><header><h2>Part</h2></header>"),
}


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(1)
    for n_nodes in [0, 1, *[7] * 300]:
        margins = [rng.randint(-9, 9) for _ in range(n_nodes)]
        edges = [
            (*rng.sample(range(n_nodes), 2), rng.randint(0, 6))
            for _ in range(10 * (n_nodes > 1))
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(m) for m, label in zip(margins, labels) if label != (m > 0)
            )
            return unary_cost + sum(
                w for a, b, w in edges if labels[a] != labels[b]
            ), sum(labels)

        assert compute_cost(label_by_min_cut(margins, edges)) == min(
            map(compute_cost, product([0, 1], repeat=n_nodes))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<title>The title | Site</title><body>{LAYOUTS[layout]}</body>"
        )
        == EXPECTED_ARTICLE_TEXT
    )


def test_keeps_sections_and_tables_with_boilerplate_like_names():
    page = f"""<article><h2 id="related-work">Related work</h2><p>{FIRST}</p>
        <section id="binary-search"><h2>Binary search</h2>
        <table><tr class="header"><th>steps<tr><td>20</table><p>{SECOND}</section></article>"""
    expected = ["Related work", FIRST, "Binary search", "steps", "20", SECOND]
    assert extract_page_text(page).split("\n") == expected


def test_neighbour_smoothing_keeps_block_rejected_by_classifier(monkeypatch):
    page = f"<div><p>{FIRST}</p><p>no</p><p>{SECOND}</p></div><div>{MENU_HTML}no</div>"
    assert extract_page_text(page) == f"{FIRST}\nno\n{SECOND}"
    monkeypatch.setattr(extraction, "_smoothness", lambda blocks: [])
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<ARTICLE><p title="a>b"> caf&eacute; &amp;lt;\t&#x41;&#66;<br>x <b>y<i>z</b> 1 < 2
        <!-- <p>no --></span><p><b>open<p>last &#%s;</article><!-- never closed""" % (
        "9" * 9_000
    )
    assert extract_page_text(page) == "café &lt; AB x yz 1 < 2\nopen\nlast \ufffd"


def test_handles_edge_case_pages_and_empty_table(spark):
    long_html = "<article>" + "<p>A line." * 20_000
    nested_html = "<div>" * 20_000 + FIRST
    rows = [(1, None), (2, ""), (3, f"<nav>{MENU_HTML}</nav>"), (4, long_html)]
    rows += [(5, nested_html), (5, nested_html), (None, FIRST)]
    pages_df = documents(spark, rows, "page_id BIGINT, html STRING")
    actual = [
        row["text"] for row in collect_and_check_rows(extract_main_text(pages_df))
    ]
    assert actual == ["", "", "", "\n".join(["A line."] * 20_000), FIRST, FIRST, FIRST]
    assert collect_and_check_rows(extract_main_text(pages_df.limit(0))) == []
