"""Main text of pages: what is left out, how blocks are joined, and what a host's pages agree on. All pages are made up."""

from pyspark.sql import functions as F

from starloom.llm.html_text import Page, extract_text

PAGES = "page_id long, url string, html string"


def text(html):
    page = Page(html)
    return page.text(page.best()) or ""


def test_everything_around_the_article_is_left_out():
    html = """<!DOCTYPE html><html><head><title>x</title><style>p{}</style></head><body class="page has-sidebar">
    <header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">We use</div><!-- <p>old</p> -->
    <div class="wrap"><div class="post post-12"><h2>Title &amp; more</h2><p>One <b>two</b>
    three<br>four<p>Five &lt;six&gt; &#233;<ul><li>a<li>b</ul><form>name<input></form><script>if(a<b){"</p>"}</script>
    <div class="comments"><p>a comment that is much longer than the article itself, on and on and on and on</p></div></div>
    <div id="sidebar">side</div></div><div class="ad">buy</div><footer>end</footer></body></html>"""
    assert text(html) == "Title & more\n\nOne two three four\n\nFive <six> é\n\na\n\nb"


def test_a_title_beside_its_text_belongs_to_the_article():
    words = "many words of the story " * 20
    whole = f"Title\n\n{words.strip()}"
    side = f'<div class="box"><p>{"unmarked text beside it " * 4}</p></div>'
    for page in (
        "<div class='wrap'><div class='post'><h1>Title</h1><div class='text'><p>{}</p></div></div>{}</div>",
        "<div class='post'><div class='head'><h1><a href='/1'>Title</a></h1></div><div class='text'><p>{}</p></div></div>{}",
        "<article><h2>Title</h2><div class='text'><p>{}</p></div></article>{}",
        "<div id='header'><h1>Site</h1></div><main><article><header><h1>Title</h1></header><section><p>{}</p></section></article>{}</main>",
        "<div class='siteHeader'><h1>Site</h1></div><div class='post'><h1>Title</h1><p>{}</p><div class='readerComments'>me too</div></div>{}",
    ):
        assert text(f"<html><body>{page.format(words, side)}</body></html>") == whole


def test_words_that_only_contain_a_dropped_name_stay():
    assert text('<body><div class="shadow reader-adapted">some words here</div></body>') == "some words here"


def test_a_wrapper_with_most_of_the_text_stays_whatever_its_name():
    story = "many words of the story " * 20
    whole = f"Title\n\n{story.strip()}"
    for wrapper in (
        "<div class='content has-sidebar'>{}</div>",
        "<article class='post comments-open'>{}</article>",
        "<div class='elementor-widget'>{}</div>",
        "<div class='text-widget'>{}</div>",
        "<div class='layout-sidebar-left'><div class='post'>{}</div><div class='sidebar'>side</div></div>",
        "<form id='aspnetForm' action='/'><input type='hidden'>{}</form>",
        "<form><div class='widget'><div class='post'>{}</div></div></form>",
        "<div class='discussion'>{}</div>",
    ):
        page = wrapper.format(f"<h1>Title</h1><p>{story}</p>")
        assert text(f"<html><body><nav>menu</nav>{page}<div class='newsletter'>write to us</div></body></html>") == whole, wrapper


def test_text_in_several_widgets_of_a_page_builder_is_whole():
    widget = "<div class='elementor-widget elementor-widget-text-editor'><div class='elementor-widget-container'><p>{}</p></div></div>"
    parts = [f"part {i} of the story " * 5 for i in range(4)]
    assert text(f"<body><article>{''.join(map(widget.format, parts))}</article></body>") == "\n\n".join(p.strip() for p in parts)


def test_comments_and_notices_longer_than_the_article_are_left_out():
    for name in ("comments", "comments-area", "readerComments", "cookie-notice", "related-posts", "sidebar"):
        beside = f"<div class='{name}'><h2>More</h2><p>{'words of others ' * 50}</p></div>"
        for wrapper in ("<div class='post'>{}</div>", "<div class='content has-sidebar'>{}</div>", "<form>{}</form>"):
            assert text(f"<body>{wrapper.format('<p>a short story</p>' + beside)}</body>") == "a short story", (name, wrapper)
            assert text(f"<body>{beside}{wrapper.format('<p>a short story</p>')}</body>") == "a short story", (name, wrapper)


def test_an_article_in_several_parts_is_whole():
    story = ("many words of the story " * 20).strip()
    for page in (
        "<div class='post'><h2>Title</h2><div class='lead'>what it says</div><div class='text'>{}</div></div>",
        "<main><h2>Title</h2><section>what it says</section><section>{}</section></main>",
        "<div class='post'><h2>Title</h2><div class='intro'>what it says</div><div class='text'><h3>Part</h3>{}</div><div class='note'>by the author</div></div>",
    ):
        own = [x for x in ("Title", "what it says", "Part", story, "by the author") if x in page or x == story]
        for beside in ("", "<div class='sidebar'><h2>More</h2>side</div>", "<section class='responses'>me too</section><div class='feedback'>and I</div>"):
            for wrap in ("{}{}", "<div class='layout'>{}{}</div>"):
                assert text(f"<body>{wrap.format(page.format(story), beside)}</body>") == "\n\n".join(own), (page, beside, wrap)


def test_broken_markup():
    assert text("<article><p><b>first<br><p>second</p></article>") == "first\n\nsecond"
    assert text("<article><p>a &amp b < c</p><p title='x>y'>d") == "a & b < c\n\nd"
    assert text("<article><p>cut off</p><script>never closed <p>no</p>") == "cut off"
    assert text("plain text") == text("") == ""
    assert text("<body>" + "<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_pages_of_a_host_outvote_a_misleading_one(spark):
    page = '<body><div class="a1 story"><p>{}</p></div><div class="box"><p>{}</p></div></body>'
    rows = [(i, f"https://News.example.org/{i}", page.format("the story " * 20, "more")) for i in range(5)]
    rows.append((9, "http://news.example.org:80/9", page.format("short story", "a long box " * 50)))
    rows.append((10, "http://other.example.org/", page.format("short story", "a long box " * 50)))
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[9] == "short story" and got[10].startswith("a long box") and got[0].startswith("the story")


def test_extraction_of_odd_rows(spark):
    html = "<article>" + "<p>long text</p>" * 20_000 + "</article>"
    rows = [(1, None, "<article>a</article>"), (2, "nonsense", None), (3, "http://h/", ""), (4, "http://h/", html), (4, "http://h/", html)]
    df = spark.createDataFrame([(*r, "kept") for r in rows], PAGES + ", path string").withColumn("_path", F.lit(1)).withColumn("_host", F.lit(1))
    got = extract_text(df)
    assert got.columns == ["page_id", "url", "path", "_path", "_host", "text"]
    assert sorted((r.page_id, len(r.text), r.path) for r in got.collect()) == [
        (1, 1, "kept"), (2, 0, "kept"), (3, 0, "kept"), (4, 219_998, "kept"), (4, 219_998, "kept")
    ]
    assert extract_text(df.limit(0)).collect() == []
