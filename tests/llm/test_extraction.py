"""Tests for main text extraction across HTML page layouts. All pages are synthetic."""

import time

import pytest

from martworks.llm.extraction import extract_main_text, extract_page_text
from martworks.llm.queries import page_texts
from tests.llm.corpus import generate_prose

BLOCKS = [
    "The headline",
    "A start.",
    generate_prose(1, 70),
    "Yes.",
    generate_prose(2, 70),
    generate_prose(3, 15),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
H2_TITLE = f"<h2>{BLOCKS[0]}</h2>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_prose(n, 6)}</a>" for n in range(4))
    + "</ul>"
)
UNRELATED_PARAGRAPH = f"<p>{generate_prose('other', 300)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{TITLE}
        </header>{BODY}<footer>{UNRELATED_PARAGRAPH}</footer></article><section><h2>Readers</h2><article>{UNRELATED_PARAGRAPH}
        </article></section></main><aside>{UNRELATED_PARAGRAPH}</aside><form>{UNRELATED_PARAGRAPH}<button>Go</button></form>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{UNRELATED_PARAGRAPH}</div>
        <div class=menu>{LINKS}</div><div>{TITLE}<div class="entry-content">{BODY}</div></div>
        <div id=comments>{UNRELATED_PARAGRAPH}</div>
        <div class="site-footer">{UNRELATED_PARAGRAPH}</div>""",
    "unnamed": f"""<div>{LINKS}</div><div>{generate_prose(4, 20)}</div>
        <div><div>{TITLE}{BODY}</div><div><h3>More
        </h3>{LINKS}</div></div><div>© Example, {generate_prose(5, 20)}</div>""",
    "unnamed with replies": f"""<div>{LINKS}</div>
        <div><div>{TITLE}{BODY}</div><div><h3>2 replies</h3>
        <div><b>Ada</b>{UNRELATED_PARAGRAPH}</div><div><b>Bo</b>{UNRELATED_PARAGRAPH}</div></div></div>""",
    "site name as h1": f"""<div><div><h1>Site</h1>{LINKS}</div><div><h2>{BLOCKS[0]}</h2>{BODY}</div>
        <div><h2>About us</h2>{LINKS}</div><div>Imprint</div></div>""",
    "comments in the article": f"<article>{TITLE}{BODY}<h2>Comments (2)</h2>{UNRELATED_PARAGRAPH * 2}</article>",
    "sections": f"""<main><section>{TITLE}{BODY.replace("<p>Yes", "</section><section><p>Yes")}
        </section></main>""",
    "table": f"""<table><tr><td>{LINKS}<td><h2>{BLOCKS[0]}</h2>{"<br> <br>".join(BLOCKS[1:])}
        <tr><td>Imprint</table>""",
    "flat": f"{LINKS}{TITLE}{BODY}<div>{LINKS}<p>All about us</p></div>",
    "wrapped in a form": f"""<form><nav>{LINKS}</nav>
        <div class='with-sidebar'>{TITLE}{BODY}</div></form>""",
    "form without h1": f"<form><div class=menu>{LINKS}</div><div>{H2_TITLE}{BODY}</div></form>",
    "layout class": f"""<div class='layout has-sidebar'><div class=content>{H2_TITLE}{BODY}
        </div><div class=sidebar>{UNRELATED_PARAGRAPH}</div></div>""",
    "layout class and long comments": f"""<div class=with-sidebar><article>{TITLE}{BODY}</article>
        </div><div id=comments>{UNRELATED_PARAGRAPH * 3}</div>""",
    "topic classes": f"<article class='category-social comments-open'>{H2_TITLE}{BODY}",
    "h2 in the article's header": f"""<header><h1>Site</h1></header>
        <article><header>{H2_TITLE}</header>{BODY}</article>""",
    "named header": f"""<body class=single-post><header><h1>Site</h1></header><div class=post>
        <div class=entry-header>{TITLE}</div><div class=entry-content>{BODY}</div></div>""",
    "header in main": f"<main><header>{TITLE}</header>{BODY}</main>",
    "site header in main": f"""<main><header><h1>Site</h1><nav>{LINKS}</nav></header>
        <div>{TITLE}{BODY}</div></main>""",
    "headline named header": f"<div><h1 class=page-header>{BLOCKS[0]}</h1>{BODY}</div>",
    "interrupted": f"""<article>{TITLE}{BODY.replace("</p>", "</p><div class='ad-slot'>Buy</div>")}
        <div><h3>See also</h3>{LINKS}</div><p hidden>Unseen</p></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;lt;\n\t<b>b</b>c&#33;&#x1F600; 1 < 2<br>d</p>",
            "a &lt; bc!😀 1 < 2 d",
        ),
        ("<p><b>unclosed<br><P>tags</span></div> stay", "unclosed\ntags stay"),
        (
            "<script>let s = '</p><p>no'</SCRIPT><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        ("<p title='a > b' class=\"x>\">yes<![odd[ no ]]><?no?>", "yes"),
        ("<p>yes<!-- never closed <p>no", "yes"),
        ("<p>see <a href=/>this link</a> now</p>", "see this link now"),
        (f"<pre>{'x = y + 1; ' * 20}</pre>", "x = y + 1; " * 19 + "x = y + 1;"),
        (f"<p>a&#{'9' * 5000};</p>", "a�"),
    ],
)
def test_converts_article_markup_to_text(html, text):
    assert extract_page_text(f"<title>No</title><article>{html}") == text


def test_drops_keyword_list_without_stop_words():
    keywords = " ".join(word for word in generate_prose(6, 90).split() if len(word) > 3)
    page = f"<div>{BLOCKS[2]}</div><div>{keywords}</div><div>{BLOCKS[4]}</div>"
    assert extract_page_text(page) == f"{BLOCKS[2]}\n{BLOCKS[4]}"


@pytest.mark.parametrize(
    "piece", ["<a", "<!--", "<a b='", "<div>x", "</p>", "<b><p>x", "<script>", "&"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.thread_time()
    extract_page_text(piece * 50_000)
    assert time.thread_time() - start < 20
