"""Web pages: main text and archives. The pages are made up for the test."""

import pytest

from podium.llm import warc
from podium.llm.html_text import extract_main_text, main_text, text_runs

PARAGRAPH = "A paragraph of the story that is long enough to stand out from the menus around it."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
    ("<head><title>T</title><script>var a='</p>';</script><body><nav>menu</nav><div class='ad'>Buy</div>"
     "<article><h1>Tom &amp; Jerry</h1><p><b>One\n  two<br><p>x</p><aside>side</aside><form>f</form>"
     "<div id='comments'><p>First!</p></div></article><footer>&copy; us</footer>", "Tom & Jerry\n\nOne two\n\nx"),
    (f"<body class='has-sidebar'><div class=menu><a>a</a></div><div><h2>Title</h2><p>{PARAGRAPH}<p>End.</div>"
     "<div class='site-footer'>x</div>", f"Title\n\n{PARAGRAPH}\n\nEnd."),
    ("<article><p>cut of&am", "cut of&am"), ("<article>a<!-- b --> c <p title='x>y'>d", "a c\n\nd"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("label", ["search-algorithms", "form-validation", "social-history", "search-advertising", "entry-header"])
def test_titles_in_labels_are_no_boilerplate(label):
    for page in (
        f"<article><section id='{label}'><h2 id='{label}'>Title</h2><p>Text</section>",
        f"<main><div class='{label}'><h2 id='search'>Title</h2><p>Text</div></main>",
        f"<article id='{label}'><h2>Title</h2><p>Text</article>",
        f"<body><section id='{label}'><h2 id='{label}'>Title</h2><p>Text</section>",
    ):
        assert main_text(page) == "Title\n\nText"


@pytest.mark.parametrize("label", ["ad", "comments", "comment-list", "share-buttons", "post-tags", "relatedPosts", "in-article-ad", "ad-300x250"])
def test_marks_inside_an_article_are_dropped(label):
    assert main_text(f"<article><p>Text<div class='{label}'>x</div><div id='{label}'>y</div></article>") == "Text"


def test_text_goes_on_after_an_advert_in_its_container():
    ad = "<div class='ad'>Buy</div>"
    for page in (
        f"<div class='menu'>m</div><div><p>{PARAGRAPH}</p>{ad}{ad}<p>End.</p></div>{ad}<div>Imprint</div>",
        f"<div><h2>{PARAGRAPH}</h2><div>{ad}</div><div><p>End.</p></div></div><div class='footer'>f</div><p>Imprint",
        f"<body><p>{PARAGRAPH}{ad}<p>End.<footer>f</footer><p>Imprint",
    ):
        assert main_text(page) == f"{PARAGRAPH}\n\nEnd."


def test_runs_lie_between_surge_and_dive():
    assert text_runs([0, 5, 0, 90, 0, 0, 0, 4, 0], surge=80) == [(1, 4)]


def test_extract_keeps_rows_and_columns(spark):
    rows = [(1, "u", "<article><p>a", "old"), (2, None, None, "old")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, text STRING"))
    assert [r.text for r in got.orderBy("page_id").collect()] == ["a", ""]


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 3)
    rows = [(i, f"http://h{i % 5}.Example.com:80/p {i % 7}?q=é", f"<p>{i}é</p>") for i in range(40)]
    rows += [(2**62 + 1, "http://same.org", "twin"), (2**62 + 3, "http://same.org", "twin"), (-5, None, None), (70, "http://[bad", ""), (None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING").repartition(3)
    got = {r.page_id: r for r in warc.archive_and_read(pages, payloads=True).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        assert got[page].payload_bytes == len((html or "").encode())
    assert got[3].payload == "<p>3é</p>" and got[3].record_type == "response"
    assert (got[2**62 + 1].record_type, got[2**62 + 1].refers_to) == ("revisit", 2**62 + 3)
    assert (got[-5].record_type, got[-5].refers_to, got[70].record_type) == ("revisit", 70, "response")
    assert warc.archive_and_read(pages.limit(0)).count() == 0


def test_keys_reverse_the_host():
    assert warc.capture_key("https://Blog.example.com/a b?x=1#top") == "com,example,blog)/a%20b?x=1"
