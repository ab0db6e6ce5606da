"""Main texts of made-up pages."""

from __future__ import annotations

from sheetmend.llm.site_trees import _Page, extract_main_text

SCHEMA = "page_id long, url string, html string, host string, nodes int, row int"


def blocks(source):
    return _Page(source).article()[0]


def test_marked_articles():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <nav><a href="/">Home</a></nav><div class="ad">Buy</div><p>Outside</p>
      <article><header><h1>Big &amp; small</h1></header><p><b>One
        two&nbsp;three<br><p>Four <a title="a > b">five</a>, <i>six</i>.<ul><li>x<li>y</ul>
      <!-- <p>not this</p> --><script>var t="</p><p>nor this</p>";</script><aside>Also read</aside>
      <form><input value="q">Search</form><div id="reader-comments"><article><p>First!</p></article></div>
      a < b <table><tr><td>1<td>2</table></article><footer>&copy; all</footer>"""
    assert blocks(page) == ["Big & small", "One two three", "Four five, six.", "x", "y", "a < b", "1", "2"]


def test_pages_without_marks():
    assert blocks("<div class='page with-menu'><div class=content><p>Text</div><div class='cookieNotice'>We use</div></div>") == []
    assert blocks("<div><div class=content><p>Text</div><div class='cookieNotice'>We use</div></div>") == ["Text"]
    assert blocks("<form><main><p>Text</p></main></form>") == ["Text"]
    assert blocks("just text") == ["just text"] and blocks("") == [] and blocks("<p></b></div> </p>") == []
    assert blocks("<p>a<!-- no end") == ["a"] and blocks("<p>a<script>no end") == ["a"] and blocks("<p>a<b") == ["a"]


def test_long_and_deep_pages():
    assert blocks("<p>" + "word " * 300_000) == ["word " * 299_999 + "word"]
    assert blocks("<div>" * 20_000 + "x" + "</p></div>" * 30_000) == ["x"]
    assert blocks("<a b=\"" * 20_000) == []


def test_template_branches_go(spark):
    own = lambda i: f"<div><p>Story {i} begins.</p><p>Its end is {i * i}.</p></div>"
    template = "<div class=top><p>Our town news</p></div>{}<div class=below><p>Write to us</p></div>"
    rows = [(i, "https://a.example/x", template.format(own(i)), "h", 1, 1) for i in range(30)]
    # another host with one story many times: its text is no template
    rows += [(100 + i, "https://b.example/x", f"<nav>{i}</nav>" + own(1), "h", 1, 1) for i in range(30)]
    rows += [(200, None, None, "h", 1, 1), (201, None, "", "h", 1, 1), (202, "x", own(7), "h", 1, 1), (202, "x", own(7), "h", 1, 1)]
    got = sorted((r.page_id, r.url, r.blocks) for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).where("url is not null").collect())
    story = lambda i: [f"Story {i} begins.", f"Its end is {i * i}."]
    assert got == sorted([(i, "https://a.example/x", story(i)) for i in range(30)]
                         + [(100 + i, "https://b.example/x", story(1)) for i in range(30)] + [(202, "x", story(7))] * 2)
    rest = extract_main_text(spark.createDataFrame(rows, SCHEMA)).where("url is null").collect()
    assert [(r.page_id, r.blocks) for r in sorted(rest)] == [(200, []), (201, [])]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
