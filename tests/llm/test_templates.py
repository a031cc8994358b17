import pytest

from loglens.llm import jobs, templates

# Made-up pages of three sites: with an article, with plain containers, and without markup.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><article>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>old</p> -->
<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
<article><header><h1>{title}</h1></header><p><b>Fi</b>rst &amp; {text}<br>line
 two<p title="a>b">1 < 2<div class="share">Share</div><form>Name<input></form>
<section class="comments"><article>me too</article></section></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""
PLAIN = """<html><body><div id="top-menu">Menu</div><div id="left">Intro</div>
<div id="post-{n}"><p>{text}</p><p>It goes on for a while.</p></div><div id="right">Hi</div></body></html>"""


def test_main_text_of_three_sites(spark):
    rows = [(i, f"https://A.test:80/{i}", ARTICLE.format(title=f"T{i}", text=f"only {i}")) for i in range(5)]
    rows += [(10 + i, f"http://b.test/{i}", PLAIN.format(n=i, text=f"Text {i}.")) for i in range(5)]
    rows += [(20, "http://b.test/short", PLAIN.format(n=9, text="").replace("<p>It goes on for a while.</p>", "x")),
             (30, None, "just &lt;text&gt;\xa0 here"), (31, "http://c.test/", None), (32, None, ""),
             (33, "http://c.test/", "<div>cut <script>never ends"),
             (34, "http://a.test/", ARTICLE.format(title="cut", text="off").partition("<br>")[0]),
             (None, "http://a.test/", "<p>no article</p>")]
    frame = spark.createDataFrame([(*row, "mine", "x") for row in rows],
                                  "page_id long, url string, html string, main string, host string")
    found = {r.page_id: r.text for r in templates.extract(frame).collect()}
    for i in range(5):
        assert found[i] == f"T{i} First & only {i} line two 1 < 2"
        assert found[10 + i] == f"Text {i}. It goes on for a while."
    assert found[20] == "x"
    assert [found[i] for i in (30, 31, 32, 33, 34, None)] == [
        "just <text> here", "", "", "cut", "cut First & off", "no article"]


def test_all_that_varies_is_kept_and_what_a_site_repeats_is_not(spark):
    # Made-up pages: an article in three containers, one named after it, between boxes without telling names.
    page = """<html><body><div>Our town daily</div><div class="lead">Lead {n}</div><div class="{word}">Story {n}</div>
    <div class="more">More on {n}<div class="box">Join our club</div></div><div>Ring us</div></body></html>"""
    words = ["red", "green", "blue", "white", "black"]
    rows = [(n, "http://a.test/", page.format(n=n, word=word)) for n, word in enumerate(words)]
    copies = "<body><h1>{n}</h1><div>The same long article on every page of this host.</div></body>"
    rows += [(10 + n, "http://b.test/", copies.format(n=n)) for n in range(4)]
    found = {r.page_id: r.text for r in templates.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[n] for n in range(5)] == [f"Lead {n} Story {n} More on {n}" for n in range(5)]
    assert found[10] == "0 The same long article on every page of this host."


@pytest.mark.parametrize("body, wrapper, article", [
    ('body class="has-sidebar"', "div", "article"), ('body class="cookie-banner"', "div", "article"),
    ("body", 'div class="content no-sidebar"', "article"), ("body", 'div class="page sidebar-right"', "article"),
    ("body", 'div class="widget"', "article"), ("body", 'form id="page"', "article"),
    ("body", "div", 'article class="post comments-open"'), ("body", "div", 'article class="post ad-free"'),
    ("body", 'div class="content no-sidebar"', "div"), ("body", 'div class="page sidebar-right"', "div")])
def test_names_of_what_holds_the_article(body, wrapper, article):
    page = templates.Page(f"""<html><{body}><nav>Home</nav><{wrapper}><{article}><p>The whole story.</p>
    </{article.split()[0]}><div class="sidebar">Latest</div></{wrapper.split()[0]}>
    <div class="comments"><article>Me too</article></div><footer>Us</footer></body></html>""")
    assert page.text() == "The whole story."


REST = " ".join(f"Sentence {i}." for i in range(20))


@pytest.mark.parametrize("source, text", [
    ('One <a class="share" href="/x">Share</a> three. {}', "One three. {}"),
    ('One <span class="social"><span>Like</span> us</span> three. {}', "One three. {}"),
    ('One <a class="comment-link" href="#c">4</a><b>two</b> <a href="/">three</a>. {}', "One two three. {}"),
    ('One <svg class="i"/> two. {}', "One two. {}"), ("One <svg><text>x</text></svg> two. {}", "One two. {}"),
    ("<title-bar>One</title-bar><style-guide>two</style-guide> {}", "One two {}"),
    ('<h2 id="search-algorithms">One</h2><section id="related-work">two</section> {}', "One two {}"),
    ('<h2 id="comments">One</h2><p>{}</p><section id="comments">Me too</section>', "One {}"),
    ('<ul class="menu"><li>A<ul><li>B</ul><li>C</ul>One. {}', "One. {}"),
    ('<ul><li class="share">Share<li>One</ul> {}', "One {}"),
])
def test_whole_articles_are_kept(source, text):
    page = templates.Page(f"<body><nav>Home</nav><article>{source.format(REST)}</article><footer>Us</footer></body>")
    assert page.text() == text.format(REST)


def test_whole_table(spark, data_dir):
    found = jobs.page_texts(spark, f"{data_dir}/sf0.001").collect()
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()}
    assert len(found) == len(sources)
    for row in found:
        article = sources[row.page_id].partition("<article>")[2].partition("</article>")[0]
        expected = templates.Page(f"<article>{article}</article>").text(None)
        assert row.text == expected and row.n_chars == len(expected) > 0


def test_empty_table(spark):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert templates.extract(frame).count() == 0
