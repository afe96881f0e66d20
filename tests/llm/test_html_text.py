"""Main text of small pages."""

import pytest

from usage_analytics.llm.html_text import extract_text, main_text

LONG = "This sentence is long enough to count as the running text of an article, by far."
CARDS = "<article><h2><a href='/1'>Another story</a></h2><p>What it says.</p></article>" * 12


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>T &amp; U</h1><p>One<br>two</p><p>S.</article><footer>f</footer>", "T & U One two S."),
        (f"<body><div class='menu'>Menu {LONG}</div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div id=comments>{LONG}</div>", f"Title {LONG} Short. {LONG}"),
        ("<script>var t='</p><article>';</script><style>p{}</style><article><p>a <b>b</b>\n\t c&nbsp;d</p></article>", "a b c d"),
        ("<article><p>x</p><aside>no</aside><form>no</form><section class='reader comments'><article>no</article></section><p>y</p></article>", "x y"),
        ("<nav><a>Open menu<article><p>kept</p></article>", "kept"),
        ("<article><p>cut off in the mid", "cut off in the mid"),
        ("<article>a &lt;b&gt; 1 < 2 <!-- <p>no</p> --> &#233;</article>", "a <b> 1 < 2 é"),
        ('<article><p title="a > b">t</p></article>', "t"),
        ("<nav>only a menu</nav>", ""),
        (f"{CARDS}<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>End.</p></div>{CARDS}", f"Title {LONG} {LONG} End."),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><aside class=related>{CARDS}</aside>", f"{LONG} {LONG}"),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><div id='comments'><article>{LONG * 9}</article><article>no</article></div>", f"{LONG} {LONG}"),
        (f"<div><p>{LONG}</p></div><aside><ol class='comment-list'><li><article>{LONG * 9}</article></ol></aside>", LONG),
        (f"<div class='has-comments'><article><p>{LONG}</p><p>x</p></article></div>", f"{LONG} x"),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><article><p>{LONG}</p><p>{LONG}</p></article><p>{LONG}</p>", " ".join([LONG] * 5)),
        (f"<p>A note of one line.</p><article><p>x</p><p>{LONG}</p><p>y</p></article><p>Another note.</p>", f"x {LONG} y"),
        (f"<article><p>{LONG}</p><p>{LONG}</p></article><article><h2>Read on</h2><p>A teaser.</p></article>", f"{LONG} {LONG}"),
        (f"<main><article><h1>T</h1><p>{LONG}</p><p>{LONG}</p></article><p>Tags: a, b</p><div>Written by somebody</div></main>", f"T {LONG} {LONG}"),
        (f"<main><h1>T</h1><p>{LONG}</p><article><p>A card.</p></article><p>{LONG}</p></main>", f"T {LONG} {LONG}"),
        (f"<div><p>{LONG}</p><p>{LONG}</p><p>a</p><p>b</p><p>c</p><p>The end.</p></div><div>Not this.</div><div>Nor that.</div><div>No.</div>", f"{LONG} {LONG} a b c The end."),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_table(spark):
    rows = [(1, None, None, 1), (1, "u", "<article>é</article>", 2), (None, "u", "<p>" + "word " * 60_000, 3)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in found] == [(1, None, 0), (1, "u", 1), (None, "u", 299_999)]
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
