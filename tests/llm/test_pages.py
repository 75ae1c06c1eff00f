"""Operators on web pages, over small made-up pages."""

import base64
import hashlib
from collections import Counter

import pytest

from sample_catalog.llm import extraction
from sample_catalog.llm.archives import archive_round_trip, read_archives, seek_table, write_archives
from sample_catalog.llm.extraction import main_text, text_blocks
from sample_catalog.llm.urls import Rule, judge_urls
from sample_catalog.session import fresh_path

SCHEMA = "page_id long, url string, html string, text string, row int"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "other", 0) for r in rows], SCHEMA)


def test_blocks_without_page_furniture():
    page = ("<title>no</title><header>Site</header><nav>menu</nav><main><h1>T &amp; x</h1><p>a <i>b</i>c<br>d"
            "<script>var t='</p>'</script><div class='comments'><p>no</div><ul><li>one<li>two</ul> tail</main><footer>f")
    assert text_blocks(page)[0] == ["T & x", "a bc d", "one", "two", "tail"]
    assert text_blocks("<nav>never closed<article><p>text</article>")[0] == ["text"]
    assert text_blocks("1 < 2 and plain")[0] == ["1 < 2 and plain"]


@pytest.mark.parametrize("page,text", [
    ('<p>a</p><img class="ad-banner"><p>b</p><input class="share"><p>c', "a b c"),
    ('<head><link id="cookie-notice-css"></head><p>a', "a"),
    ('<div><p>a<p class="notice">gone<p>b</div>c', "a b c"),
    ('<div><p class="notice">gone</div><p>b', "b"),
    ('<ul><li>a<li class="share">gone<ul><li>gone</ul>gone<li>b</ul>c', "a b c"),
    ('<ul><li>a<li class="share">gone</ul>c', "a c"),
    ('<div data-id="widget">a</div><div data-class="ad" class="story">b</div>', "a b"),
    ('<section class="market-share">a</section><p class="legal-notice-period">b</p><div class="site-footer">gone</div>', "a b"),
    ('<main><p>a long story of the mill and the river</p><article>teaser</article></main><p>gone', "a long story of the mill and the river teaser"),
    ('<article><p>a story</p><article><p>gone</p><article>gone</article></article><p>its end</p></article>', "a story its end"),
    ('<div class="ad"><span>gone</span><div>gone</div>gone</div>a<span class="ad">gone<span>gone</span>gone</span> b', "a b"),
])
def test_furniture_ends_where_its_element_does(page, text):
    assert " ".join(text_blocks(page)[0]) == text


def test_counted_templates_suffice_without_any_names(spark, monkeypatch):
    monkeypatch.setattr(extraction, "is_furniture", lambda *_: False)
    furniture = lambda i: f'<div class="menu" data-page="{i}"><p>Home</p><p token="{i * 7}">About us</p></div>'
    pages_ = [f"<body>{furniture(i)}<div id='{i}'><p>story {i}</p></div>{furniture(-i)}</body>" for i in range(8)]
    blocks = [text_blocks(page) for page in pages_]
    subtrees = Counter(subtree for _, groups, _ in blocks for subtree in {g[0] for g in groups})
    for i, (texts, groups, _) in enumerate(blocks):
        cut = {k for subtree, first, last in groups if subtrees[subtree] == 8 for k in range(first, last)}
        assert [t for k, t in enumerate(texts) if k not in cut] == [f"story {i}"]


def test_deeply_nested_pages_stay_small():
    page = "<div>" * 8000 + "<p>text</p>" + "</div>" * 8000
    blocks, groups, _ = text_blocks(page)
    assert blocks == ["text"] and len({g[0] for g in groups}) == 8000


def test_template_of_a_site_is_removed(spark):
    banner = "<div><p>Buy our mugs</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{banner}<div><p>story {i}</p></div></body>") for i in range(6)]
    rows += [(10 + i, f"http://b.example/{i}", f"<body>{banner}<p>same text</p></body>") for i in range(9)]
    rows += [(20, None, None), (21, "x", ""), (None, "http://a.example/9", "<p>no id</p>"), (0, *rows[0][1:])]
    found = main_text(pages(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == "story 3" and texts[None] == "no id" and texts[20] == texts[21] == ""
    assert texts[12] == "Buy our mugs\n\nsame text"  # copies of one page are one text
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_text(pages(spark, rows).limit(0)).count() == 0


def test_passages_that_few_pages_share_stay(spark):
    quote, box = "<blockquote><p>a famous line</p></blockquote>", "<div><p>Written by our staff</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<article><p>story {i}</p>{quote if i < 30 else ''}{box}</article>")
            for i in range(120)]
    rows += [(200 + i, f"http://b.example/{i}", f"<body><p>story {i}</p>{quote if i < 5 else ''}</body>") for i in range(120)]
    rows += [(400 + i, None, f"<body><p>story {i}</p>{quote}</body>") for i in range(6)]
    texts = {r.page_id: r.text for r in main_text(pages(spark, rows)).collect()}
    assert texts[3] == "story 3\n\na famous line" and texts[90] == "story 90"
    assert texts[203] == texts[403] == "story 3\n\na famous line"


def test_url_verdicts(spark):
    rules = (Rule("net", "/", "block"), Rule("good.net", "/en/", "allow"), Rule("org", "/", "allow"))
    urls = ["http://casino-win.net/x", "https://WWW.good.net/en/a?q=1", "http://good.net/de/", "http://library.org/books#a",
            "http://casino-win.example/x", "http://library.example/books", "http://net", "no scheme", None]
    rows = pages(spark, [(i, u, None) for i, u in enumerate(urls)])
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, rules).collect()}
    assert found[0] == ("casino-win.net", "/x", "net/", "block")
    assert found[1] == ("www.good.net", "/en/a", "good.net/en/", "allow")
    assert found[2][2:] == ("net/", "block") and found[3] == ("library.org", "/books", "org/", "allow")
    assert found[4][2:] == (None, "block") and found[5][2:] == (None, "allow")
    assert found[6][:3] == ("net", "", None) and found[7][:3] == found[8][:3] == ("", "", None)
    assert {r.verdict for r in judge_urls(rows, ()).collect()} == {"allow"}
    assert judge_urls(rows.limit(0), rules).count() == 0


def test_url_verdicts_read_the_whole_url(spark):
    rules = (Rule("net", "/", "block"), Rule("org", "/", "allow"))
    urls = ["http://a.net/go?to=cheap-pills", "http://a.org/go?to=library-books", "http://a.example/go?to=cheap-pills",
            "http://a.example/go?to=library-books", "cheap-pills", "library-books"]
    found = {r.page_id: r.verdict for r in judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), rules).collect()}
    assert [found[i] for i in range(2, 6)] == ["block", "allow", "block", "allow"]


def test_archives_read_back(spark):
    rows = [(1, "http://a/ \r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (5, "u", ""), (None, "u", ""),
            (7, "u", "long " * 400_000), (7, "u", "long " * 400_000)]
    folder = "file://" + fresh_path(spark, "archives")
    index = write_archives(pages(spark, rows), folder)
    records = read_archives(index, folder).collect()
    assert len(records) == len(rows)
    by_id = {r.page_id: r for r in records}
    assert by_id[1].record_type == "revisit" and by_id[1].refers_to == 2 and by_id[1].payload is None
    assert bytes(by_id[2].payload).decode() == "<p>é</p>" and by_id[3].refers_to == 5
    assert by_id[None].record_type == by_id[7].record_type == "response"
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert by_id[page_id].payload_bytes == len(payload)
        assert by_id[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    for row in index.groupBy("archive").count().collect():
        with open(f"{folder[7:]}/{row.archive}", "rb") as file:
            frames = seek_table(file.read())
        held = {(r.frame_start, r.frame_bytes) for r in index.filter(index.archive == row.archive).collect()}
        assert held == set(frames)
    assert {r.record_type for r in archive_round_trip(pages(spark, rows), 10).filter("page_id < 6").collect()} == {"response"}
    assert archive_round_trip(pages(spark, rows).limit(0)).count() == 0
