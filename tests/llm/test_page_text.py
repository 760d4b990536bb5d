"""Main text of made-up pages."""

import random

import pytest

from gwasflow.llm import page_text

PAGES = {
    "marked article": (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href='/'>Home</a></nav><article class='post'><h1>A &amp; B</h1>"
        "<script>if (a < b) { x('</p>'); }</script><p>One <b>bold</b>er\n word<p>Two<br>three &lt;b&gt;<div class='share-buttons'>Tweet</div>"
        "<ul><li>x<li>y</ul><section id='comments'><article>Nice!</article></section><form>Mail <input></form></article><aside>Side</aside><footer>&copy; me</footer>",
        "A & B One bolder word Two three <b> x y",
    ),
    "main part only": ("<div class=menu>Menu</div><main><p>Text <i>here</i>.</p><!-- no <p>comment</p> --></main><div>Other</div>", "Text here."),
    "no markup": ("just\n\n text", "just text"),
    "broken markup": ("<div <p>a</p> 1 < 2 <a title=\"x>y\">b</a> <p", "a 1 < 2 b <p"),
    "nothing": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_one_page(name):
    source, text = PAGES[name]
    assert page_text.Page(source).main_text() == text


def test_site_wide_branches_go(spark):
    rng = random.Random(1)
    page = "<body><div class='top'><p>Great deals today</p></div><div class='story'>{}</div><div><span>All rights reserved</span></div></body>"
    stories = ["".join(f"<p>{rng.random()}</p>" for _ in range(rng.randint(1, 5))) for _ in range(30)]
    rows = [(i, f"https://News.example.org:80/{i}", page.format(s), "old") for i, s in enumerate(stories)]
    rows += [(100 + i, f"http://copy.example.org/{i}", "<p>Same on all pages</p>", None) for i in range(9)]
    rows += [(200, None, None, None), (201, "no url", "<p>one</p>", None), (202, None, "word " * 200_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert len(out) == len(rows)
    assert all(out[i] == " ".join(s.replace("<p>", "").split("</p>")).strip() for i, s in enumerate(stories))
    assert out[100] == "Same on all pages" and out[200] == "" and out[201] == "one" and len(out[202]) == 999_999
    assert page_text.extract(pages.limit(0)).count() == 0


STORY = "<article><h1>Title</h1><p>A story of some length.</p><div class='share'>Tweet</div></article>"
MENU, COMMENTS = "<ul class='menu'><li>Home</ul>", "<section class='comments'><article>Nice!</article></section>"


@pytest.mark.parametrize("source", [
    f"<html class='no-banner'><body class='no-sidebar'>{MENU}{STORY}{COMMENTS}</body></html>",
    f"<body class='has-sidebar single'>{MENU}{STORY}</body>", f"<body class='sidebar ads'><div class='hasMenu'>{MENU}{STORY}{COMMENTS}</div></body>",
    f"<body><div class='content-with-menu'>{MENU}{STORY}{COMMENTS}</div><p>Imprint</p></body>", f"<main><h2>News</h2><div id='sidebar-right'>{STORY}{COMMENTS}</div></main>",
    f"<div class='page-header-fixed'><main class='menu-open'>{MENU}{STORY}</main></div>", STORY.replace("<article", "<article class='post comments-open'"),
    f"<div class='sidebar-left'>{MENU}<main><h1>Title</h1><p>A story of some length.</p>{COMMENTS}</main></div>",
    f"<body class='no-sidebar'>{MENU}<h1>Title</h1><p>A story of some length.</p>{COMMENTS}</body>",
])
def test_names_that_describe_what_is_inside(source):
    assert page_text.Page(source).main_text() == "Title A story of some length."


@pytest.mark.parametrize("part", [
    "<h2 id='share-prices'>Kept</h2>", "<section id='related-work'><p>Kept</p></section>", "<p class='ad-free'>Kept</p>", "<h3 id='comments'>Kept</h3>",
    "<section id='menu'>Kept</section>", "<div class='cookie-recipes'>Kept</div>",
])
@pytest.mark.parametrize("whole", ["article", "main"])
def test_names_that_tell_the_subject(part, whole):
    furniture = "<div class='share-buttons'>Tweet</div><div class='ad'>Buy</div><section id='comments'><p>Nice!</p></section><div class='related-posts'>More</div>"
    assert page_text.Page(f"<body><{whole}><p>Text.</p>{part}{furniture}</{whole}></body>").main_text() == "Text. Kept"


def test_branches_common_to_articles_go_but_shared_stories_stay(spark):
    """Made-up sites: one with a repeated box in different articles, one whose pages all carry the same story."""
    page = "<article><h1>Daily news</h1><p>{}</p><div class='box'><p>Read us on paper</p></div></article><p>{}</p>"
    rows = [(i, f"http://a.example.org/{i}", page.format(f"Story number {i} of the day", i)) for i in range(20)]
    rows += [(100 + i, f"http://b.example.org/{i}", page.format("The same long story everywhere", i)) for i in range(20)]
    out = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Daily news Story number {i} of the day" for i in range(20))
    assert all(out[100 + i] == "Daily news The same long story everywhere Read us on paper" for i in range(20))
