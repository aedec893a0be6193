"""Page operators on small made-up pages and URLs."""

from __future__ import annotations

from loglens.llm import main_text, url_filter

URLS = ["http://a.Example.org/es/5?x", "https://example.org/en/12#t", "http://x.org/en/1", "http://example.org",
        "https://b.com/fr/", "https://com/de/1", "http://notexample.org/es/", "http://cheap-pills.net/en/", None,
        "no scheme/es/", "HTTP://A.NET?q=/de/", "http://b.com/de"]


def test_urls_follow_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, key string")
    unwanted = spark.createDataFrame([("cheap-pills.net",), ("absent.net",), (None,)], "host string")
    rows = {r.page_id: r for r in url_filter.judge(pages, unwanted_hosts=unwanted).collect()}
    assert {r.verdict for r in url_filter.judge(pages).where("rule is null").collect()} == {"allow"}
    assert [rows[i].rule for i in range(len(URLS))] == [
        "example.org/es/", "example.org/en/1", "org/", None, "com/fr/", "com/de/", "org/", None, None, None, None, None]
    assert [rows[i].verdict for i in range(len(URLS))] == [
        "block", "block", "allow", "allow", "allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    joined = url_filter.judge(pages, unwanted_hosts=unwanted, most_listed=0)
    assert {r.page_id: r for r in joined.collect()} == rows
    assert (rows[0].host, rows[0].path, rows[8].host, rows[10].host) == ("a.example.org", "/es/5", "", "a.net")


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).selectExpr("concat('k', id) as key")
    listed = universe.where("hash(key) % 7 = 0")
    levels = url_filter.build_cascade(listed, universe)
    got = universe.where(url_filter.is_listed(universe.key, levels))
    assert len(levels) > 1 and got.count() == listed.count() and got.exceptAll(listed).count() == 0


PAGE = ('<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li>Menu</ul></nav>'
        '<div class="ad">Buy</div><article><h1>Title &amp; more</h1><p><b>One\n two<br>three<p>Four &eacute;'
        '<form>Mail</form><section class="comments"><p>First!</p></section></article><footer>&copy;</footer>')


def test_article_without_its_frame(spark):
    shared = "<div><p>Welcome to our site</p></div>"
    plain = [f"<body>{shared}<section><p>Story {i} about {i * 7}</p></section></body>" for i in range(6)]
    pages = [PAGE, None, "", "just text", "<p>cut &am", "<p unfinished"] + plain
    rows = [(i, f"http://{'h' if i > 5 else i}.net/{i}", p, "x") for i, p in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, blocks string")
    got = {r.page_id: r for r in main_text.extract(frame).collect()}
    assert got[0].text == "Title & more\nOne two three\nFour é"
    assert [got[i].text for i in range(1, 6)] == ["", "", "just text", "cut &am", ""]
    assert [got[i + 6].text for i in range(6)] == [f"Story {i} about {i * 7}" for i in range(6)]
    assert all(r.n_chars == len(r.text) for r in got.values())


def texts_of(spark, pages, host=None):
    rows = [(i, f"http://{host or f'h{i}'}.net/{i}", p) for i, p in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in main_text.extract(frame).orderBy("page_id").collect()]


def test_repeated_lines_leave_marked_articles(spark):
    pages = [f"<article><h1>Title {i}</h1><p>Story {i} of its own</p><div><p>Sign up for our letters</p></div></article>"
             for i in range(6)]
    assert texts_of(spark, pages, "one") == [f"Title {i}\nStory {i} of its own" for i in range(6)]


def test_repeated_lines_go_and_unique_ones_stay_in_one_node(spark):
    for size in (2, 20):
        own = [[f"Part {k} of story {i}" for k in range(size)] for i in range(5)]
        pages = ["<html><body><div>" + "".join(f"<p>{t}</p>" for t in ["Hello, reader", "Find us in town", *parts,
                 "All rights reserved", "Come back soon"]) + "</div></body></html>" for parts in own]
        assert texts_of(spark, pages, "one") == ["\n".join(parts) for parts in own]


def test_names_and_forms_do_not_drop_the_article(spark):
    story = "<h1>Title</h1><p>A story of some length</p>"
    pages = [f'<body class="has-sidebar">{story}<div class="sidebar">Links</div></body>',
             f'<body class="sidebar"><div class="header"><article>{story}</article></div></body>',
             '<article><div class="article-header"><h1><a href="/">Title</a></h1></div><p>A story of some length</p></article>',
             '<div class="article-header"><h1>Title</h1></div><p>A story of some length</p>',
             f'<body><form id="page">{story}<div class="ad">Buy</div></form></body>',
             f'<article>{story}<div class="related"><a href="/1">Another story</a></div></article>',
             f'<article>{story}</article><div id="comments"><article class="comment-body">First!</article></div>']
    assert texts_of(spark, pages) == ["Title\nA story of some length"] * len(pages)


def test_edited_copies_on_one_host_keep_their_article(spark):
    story = [f"Paragraph {k} of a long story that many pages of this host repeat" for k in range(6)]
    for mark in ("article", "div"):
        for changed in (0, 3):
            pages = []
            for i in range(4):
                parts = [f"Title {i}" if k == changed else text for k, text in enumerate(story)]
                pages.append("<body><nav>Menu</nav>" + f"<{mark}>" + "".join(f"<p>{t}</p>" for t in parts) + f"</{mark}></body>")
            assert texts_of(spark, pages, "one") == ["\n".join(f"Title {i}" if k == changed else t for k, t in enumerate(story))
                                                    for i in range(4)]


def test_tags_with_stray_quotes_are_no_text(spark):
    pages = ['<p><a title="5" screen">link</a> on', "<p class='x' y' z>text</p>", '<p title="a > b">text', '<p title="open>text</p>',
             "<p>" + '<a b="' * 3000]
    assert texts_of(spark, pages)[:4] == ["link on", "text", "text", "text"]
