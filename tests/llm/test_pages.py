"""The article of a page is found whole and without what stands around it."""

import re
import time

import pytest

from lodestone.llm.pages import extract_pages, main_text

PROSE = "A sentence of some length, as articles have them, with a comma and a stop. " * 4


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("no tags &amp; no markup", "no tags & no markup"),
        ("<p>one<p>two<br>three <b>fo</b>ur", "one two three four"),
        ("<script>var t='</p>';</script><style>p{}</style>", ""),
        ("<<<>&lt;", "<<<><"),
        (f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{PROSE}<p>Short.</article><footer>(c)</footer>", f"Title {PROSE}Short."),
        (f'<div class="cookie-notice">{PROSE}</div><article>Text<section class="comments">{PROSE}</section></article>', "Text"),
        (f"<header>Site</header><div><a href=a>one link</a> <a href=b>another link</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div><form>Search</form>", PROSE + PROSE.strip()),
        (f'<article><header><h1>T</h1></header><p>x</p><div role="complementary">{PROSE}</div><aside>y</aside></article>', "T x"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text.strip()


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">Beside</div></div>',
        '<div id="page" class="has-sidebar"><main>{}</main></div><div>Below</div>',
        '<article class="post no-comments">{}</article><div>Below</div>',
        '<div class="page-with-sidebar"><div>{}</div><div class="sidebar">Beside</div></div>',
        '<article>{}</article><div id="comments"><article class="comment-body"><p>' + "I think so too. " * 60 + "</p></article></div>",
    ],
)
def test_names_never_drop_the_article(page):
    assert main_text(page.format(f"<p>{PROSE}</p><p>{PROSE}</p>")) == PROSE + PROSE.strip()


@pytest.mark.parametrize("outer", ["<main>{}</main>", "<article>{}</article>", "<div>{}</div>", "<main><div>{}</div></main>"])
@pytest.mark.parametrize(
    "links",
    [
        "<ul>" + "<li><a href=x>Another page</a></li>" * 8 + "</ul>",
        "<div>" + "<div><a href=x><h3>Another page</h3></a><p>What it says.</p></div>" * 8 + "</div>",
    ],
)
def test_lists_of_links_are_no_article(outer, links):
    short = "<ul><li>one</li><li>two</li><li>three</li></ul><div>By <a href=x>A. Writer</a></div>"
    page = outer.format(f"<h1>Title</h1>{short}<p>{PROSE}</p>{links}<h2>Part</h2><p>Short.</p><p>See <a href=y>this</a>.</p><p>{PROSE}</p>")
    assert main_text(page) == f"Title one two three By A. Writer {PROSE}Part Short. See this. {PROSE}".strip()


@pytest.mark.parametrize(
    "part",
    [
        '<h2 id="related-work">Related work</h2>',
        '<section id="recommendations"><p>We recommend rest.</p></section>',
        '<p class="notice-period">The notice period is a month.</p>',
        "<ul>" + "<li><a href=x>A book</a>, which tells more about this and that</li>" * 5 + "</ul>",
        "<table>" + "<tr><td><a href=x>Name</a></td><td>12 of these and some more</td></tr>" * 5 + "</table>",
        "super<wbr>cali<img src=x>fragi",
    ],
)
@pytest.mark.parametrize("outer", ["<article>{}</article>", "<main>{}</main>"])
def test_parts_of_an_article_stay(outer, part):
    text = " ".join(re.sub("<[^>]*>", "", re.sub("</(p|h2|li|td|tr)>", " ", part)).split())
    assert main_text(outer.format(f"<p>{PROSE}</p>{part}<p>{PROSE}</p>")) == f"{PROSE}{text} {PROSE}".strip()


def test_many_unclosed_tags_take_seconds():
    started = time.process_time()
    assert main_text("<b>x</i>" * 100_000 + "<p>y" * 30_000).startswith("xxx")
    assert time.process_time() - started < 20


def test_pages(spark):
    rows = [(1, "u", "<p>é  x</p>", "t"), (2, None, None, "t"), (None, "v", "<div>" * 3000 + "deep", None), (1, "u", "<p>é  x</p>", "t"), (3, "w", "<p>word</p>" * 50_000, "t")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((str(f.page_id), f.text[:4], f.n_chars) for f in extract_pages(df).collect())
    assert found == [("1", "é x", 3), ("1", "é x", 3), ("2", "", 0), ("3", "word", 249_999), ("None", "deep", 4)]
    assert extract_pages(df.limit(0)).count() == 0
