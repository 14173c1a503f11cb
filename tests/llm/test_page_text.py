"""Main texts of made-up pages."""

import pytest

from readerpulse.llm.page_text import Page, extract_text


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>Big &amp; small</h1>"
     "<p><b>An  unclosed\n start.<br><p>Second <i>part</i>s &lt;b&gt;.</p></article><footer>&copy; x</footer>", "Big & small\nAn unclosed start.\nSecond parts <b>."),
    ("<div class='page with-sidebar'><div id=sideBar>Latest</div><main><h2>Head</h2><ul><li>one<li>two <ul><li>inner</ul></ul></main></div>", "Head\none\ntwo\ninner"),
    ("<form><header>Site</header><article><header><h1>Title</h1></header><p>Text<script>1</script> goes on.</p><section class=comments><p>First!</p></section>"
     "<article>Reply</article><aside>Also</aside><div hidden>secret</div></article></form>", "Title\nText goes on."),
    ("<ul><li><a>one</a><li><a>two</a><li><a>three</a></ul><div>Only <span class=ad>buy</span> text</div><td>cell<td>next", "Only text\ncell\nnext"),
    ("<article>short</article><article><p>The longer article</article><article>", "The longer article"),
    ("just text", "just text"), ("", ""), ("<nav>menu</nav>", ""), ("<p>a&nbsp;b &amp;amp; &#233;<!-- no --> c</p", "a b &amp; é c"),
])
def test_pages(html, text):
    assert Page(html).main_text(set()) == text


def test_site_templates(spark):
    frame = "<div>Site of the day</div>{}<section><p>All rights</p><p>reserved</p></section>"
    body = "<div><p>Quoted everywhere.</p><p>Own text {}.</p></div>"
    rows = [(i, f"https://User@News.example:80/{i}", frame.format(f"<article><p>Quoted everywhere.</p><p>Own {i}.</p><div>Join <b>us</b></div></article>")) for i in range(6)]
    rows += [(10 + i, f"http://blog.example?{i}", frame.format(body.format(i))) for i in range(6)]
    rows += [(20 + i, f"http://small.example/{i}", frame.format("")) for i in range(2)]
    rows += [(30 + i, "http://copies.example", "<div>The same page</div>") for i in range(7)]
    rows += [(40, None, None), (41, "no url", ""), (None, None, "<p>x</p>"), (42, "", "<p>" + "long " * 100_000), (43, "", "<div><b>" * 20_000 + "deep")]
    pages = spark.createDataFrame([(*r, 1, "old", 2) for r in rows], "page_id long, url string, html string, host int, text string, template int").repartition(3)
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "host", "template", "text", "n_chars"]
    found = {r.page_id: r for r in found.collect()}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) and (r.host, r.template) == (1, 2) for r in found.values())
    text = {k: r.text for k, r in found.items()}
    assert all(text[i] == f"Quoted everywhere.\nOwn {i}." for i in range(6))
    assert all(text[10 + i] == f"Own text {i}." for i in range(6))
    assert text[20] == "Site of the day\nAll rights\nreserved" and text[30] == "The same page"
    assert (text[40], text[41], text[None], text[43]) == ("", "", "x", "deep") and found[42].n_chars == 499_999
    assert extract_text(pages.limit(0)).count() == 0
