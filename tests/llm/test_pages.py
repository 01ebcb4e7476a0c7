import gzip
import re
import time

import pytest

from starfold.llm.main_text import START, extract_main_text, fit_text_classifier, leanings, main_text, minimum_cut
from starfold.llm.markup import text_blocks
from starfold.llm.web_records import build_derivatives, derive, digest, read_headers

LONG = "This made-up paragraph is long enough to look like prose, and it ends with a full stop. It has two sentences."

# Made-up pages: (html, main text).
PAGES = [
    ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/x>Home</a></nav>"
     "<div class='ad'>Buy now.</div><article><h1>A &amp; B</h1><p>One<b>bold</b>\n two.<br>Three.<p>Short.</article>"
     "<footer>&copy; 2024</footer></body></html>", "A & B Onebold two. Three. Short."),
    ("<body><header><h1>Site</h1></header><main><header><h2>Title</h2></header><p>Text.</p>"
     "<aside>Related</aside><form><label>Mail</label></form><section id=comments><p>" + LONG + "</p></section></main></body>",
     "Title Text."),
    ("<div id=wrapper><div class='top-menu'><a href=a>One</a> <a href=b>Two</a></div><div class='post-content'><p>" + LONG
     + "</p><p>Tail.</p></div><div class='cookie-notice'>" + LONG + "</div><div class=sidebar>" + LONG + "</div></div>",
     LONG + " Tail."),
    ("<table><tr><td><a href=a>Start</a><td><a href=b>News</a></table><div><p>" + LONG + "</p><p>Yes.</p><p>" + LONG
     + "</p></div><div><a href=c>Imprint</a></div>", f"{LONG} Yes. {LONG}"),
    ("<body class='single with-sidebar'><div id=content><h1>Name</h1><div class=entry><p>First.</p><ul><li>a</li><li>b</li></ul>"
     "<blockquote>Quote</blockquote></div><ol class=commentlist><li><p>" + LONG + "</p></li></ol></div><div class=leftSidebar>"
     + LONG + "</div></body>", "Name First. a b Quote"),
    ("<article><h2>A</h2><p>B</p><div class='ad-slot'><p>" + LONG + "</p></div><p>C</p><div class=newsletter-signup>" + LONG
     + "</div><section class=comments><article class=comment><p>" + LONG + "</p></article></section></article>", "A B C"),
    ("<header><div class=content><p>" + LONG + "</p></div></header><div class=post><header><h1>Title</h1></header><p>Text.</p>"
     "</div>", "Title Text."),
    ("<nav>Menu</nav><article aria-label='The search for water'><p>A</p></article>", "A"),
    ("<main><article class='post has-sidebar'><p>A</p><article class=reply><p>" + LONG + "</p></article></article></main>"
     "<aside>" + LONG + "</aside>", "A"),
    ("<header>Site</header><p>News for all.</p><div class=content-sidebar-wrap><div class=content><p>" + LONG
     + "</p><p>Tail.</p></div><div class=sidebar><p>" + LONG + "</p></div></div><footer>2024</footer>", LONG + " Tail."),
    ("<body><form id=page><div class=menu><a href=a>One</a></div><div><p>" + LONG + "</p><p>" + LONG + "</p></div></form></body>",
     f"{LONG} {LONG}"),
    ("<div><p>A short post.</p></div><div class=comments><p>" + LONG + "</p></div>", "A short post."),
    ("<article><p>A</p><section class='related-work'><p>" + LONG + "</p></section><div id='privacy-law'><p>Law.</p></div>"
     "<div class=related-posts><p>" + LONG + "</p></div></article>", f"A {LONG} Law."),
    (None, ""), ("", ""), ("<p", ""), ("<nav>Menu</nav>", ""),
]

# Made-up pages without an article element, in which a block by itself would get the other label.
CUT_PAGES = [
    ("<div><p>" + LONG + "</p><p><a href=a>See</a> this one</p><p>" + LONG + "</p></div>", f"{LONG} See this one {LONG}"),
    ("<div><a href=a>One</a></div><p>News for all.</p><nav>Two</nav><div><p>" + LONG + "</p></div>", LONG),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", CUT_PAGES)
def test_cut_overrules_single_blocks(page, text):
    blocks = text_blocks(page)
    alone = " ".join(b.text for b, leaning in zip(blocks, leanings(blocks, START)) if leaning > 0)
    assert main_text(page) == text != alone


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '\"", "<script ", "<i>x", "<div>x", "<div>x</p>", "<x-y>", "<b><div><i></b>", "<p>x", "<!",
                                  "<a href='<'>x"])
def test_odd_markup_takes_linear_time(part):
    """A megabyte of unclosed or nested tags, and a long page of articles between menus."""
    start = time.process_time()
    text_blocks(part * (1_000_000 // len(part)))
    main_text(f"{part}<p>{LONG}</p><nav>One</nav>" * 5000)
    assert time.process_time() - start < 20


def test_articles_come_back_whole(spark, sf001):
    """The pages keep their text in an article element, so tags removed there give the text."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_text_classifier(pages)).collect()}
    import html
    for r in pages.collect():
        article = re.search(r"(?s)<article>(.*)</article>", r.html)[1]
        plain = html.unescape(re.sub(r"</?b>", "", re.sub(r"</?(?!b>)[a-z][^>]*>", " ", article)))
        assert got[r.page_id] == " ".join(plain.split())


def test_minimum_cut_equals_search():
    import itertools
    import random
    draw = random.Random(1)
    for _ in range(60):
        leaning = [draw.randint(-9, 9) for _ in range(7)]
        edges = [(i, j, draw.randint(0, 6)) for i, j in itertools.combinations(range(7), 2) if draw.random() < 0.5]

        def cost(labels):
            return (sum(abs(x) for x, label in zip(leaning, labels) if (x > 0) != label and x)
                    + sum(c for i, j, c in edges if labels[i] != labels[j]))

        assert cost(minimum_cut(leaning, edges)) == min(map(cost, itertools.product([False, True], repeat=7)))


def test_unclosed_tags_and_quotes():
    page = "<ul><li>a<li>b</ul><p>x<p title='>'>y</i> z<div>w"
    assert [b.text for b in text_blocks(page)] == ["a", "b", "x", "y z", "w"]


@pytest.mark.parametrize("between", [
    "<svg class='i'/>", "<svg/>", "<svg title='a>b' />", "<svg><path d='M0'/></svg>", "<svg-icon></svg-icon>",
    "<title-bar></title-bar>", "<select-box>"])
def test_text_after_drawings_and_custom_elements_stays(between):
    page = f"<article><p>One.</p>{between}<p>Two.</p></article>"
    assert [b.text for b in text_blocks(page)] == ["One.", "Two."]


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "u", 5), (2, PAGES[0][0] * 3, None, 5), (2, "", "u", 5)],
                                  "page_id long, html string, url string, n_chars int")
    got = sorted((r.page_id, r.n_chars) for r in extract_main_text(pages, keep=["url"]).collect())
    assert got == [(1, 0), (2, 0), (2, 3 * 32 + 2)]
    assert list(fit_text_classifier(pages.limit(0))) == list(START)


def response(record_id, http, payload):
    block = http.encode() + b"\r\n\r\n" + payload
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: {digest(payload)}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_derivatives_link_to_their_response(spark):
    page = "<p>caf\xe9</p><p>two</p>".encode("latin-1")
    rows = [(1, response("<urn:a>", "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nX-A: b", page)),
            (2, None), (3, b"no record"), (4, b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Record-ID: <urn:b>\r\n\r\n"),
            (5, response("<urn:c>", "HTTP/1.1 200 OK\r\nContent-Type: image/png", b"\x89PNG"))]
    made = build_derivatives(spark.createDataFrame(rows, "page_id long, record binary"), "page_id").collect()
    assert sorted((r.page_id, r.warc_type) for r in made) == [(i, t) for i in (1, 5) for t in ("conversion", "metadata")]
    by_type = {r.warc_type: r for r in made if r.page_id == 1}
    for r in by_type.values():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields, block = dict(read_headers(head)), rest[:-4]
        assert fields["WARC-Refers-To"] == r.refers_to == "<urn:a>"
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == digest(block)
        assert fields["WARC-Target-URI"] == "http://a.example/"
        if r.warc_type == "conversion":
            assert block.decode() == "café\ntwo"
            assert fields["WARC-Concurrent-To"] == by_type["metadata"].record_id
        else:
            assert f"source-WARC-Payload-Digest: {digest(page)}" in block.decode()
            assert "http-X-A: b" in block.decode()


@pytest.mark.parametrize("payload, codings", [
    (b"4;x=1\r\n<p>c\r\n9\r\naf\xc3\xa9</p> \r\n0\r\nT: 1\r\n\r\n", "Transfer-Encoding: Chunked"),
    (gzip.compress("<p>café</p> ".encode()), "content-encoding: GZIP\r\nX: y"),
    (b"nothing packed", "Content-Encoding: gzip")])
def test_archives_as_sent(payload, codings):
    """Field names in any case, repeated headers, chunks and compression; the last payload was never packed."""
    record = response("<urn:a>", f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nset-cookie: b\r\n{codings}", payload)
    lower = record.replace(b"WARC-Type", b"warc-type").replace(b"WARC-Record-ID", b"Warc-Record-Id").replace(b"Content-Length", b"content-length")
    (_, _, _, metadata), (_, _, _, conversion) = derive(lower)
    assert b"http-Set-Cookie: a\r\nhttp-set-cookie: b\r\n" in metadata
    text = conversion.partition(b"\r\n\r\n")[2][:-4].decode()
    assert text == ("" if payload == b"nothing packed" else "café")
    assert (b"conversion-problem" in metadata) == (text == "")
