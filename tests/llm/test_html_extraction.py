from __future__ import annotations

from songlab.llm.html_extraction import OTHER, extract_main_text, page_blocks

SCHEMA = "page_id long, url string, html string, text string"
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<div id="cookie-notice">We use <b>cookies</b></div><article><header><h1>Title &amp; more</h1></header><p><b>One
 two<br>three<p title="a > b">Fish&nbsp;&lt;p&gt; it's <i>fi</i>ne</p><aside>Related</aside><div class="share">Share</div>
<form><input> Search</form><ul><li>a<li>b</ul><section id="comments"><article>First!</article></section></article>
<div class="sidebar"><p>Side</p></div><footer>&copy; host</footer></body></html>"""


def texts(spark, rows):
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_only_the_article_is_left(spark):
    assert texts(spark, [(1, "http://a.example/x", ARTICLE, "clash")]) == {1: "Title & more\nOne two three\nFish <p> it's fine\na\nb"}


def test_class_names_of_the_layout_do_not_drop_the_page():
    kept = lambda page: [text for zone, text in page_blocks(page) if zone != OTHER]
    for name in ("no-sidebar", "has-navbar search", "comments-open", "sidebar"):
        assert kept(f'<html class="{name}"><body class="{name}"><p>Story</p><div class="sidebar">Side</div></body></html>') == ["Story"]
        assert kept(f'<body><main id="{name}"><p>Story</p></main></body>') == ["Story"]
    assert kept('<div class="page no-sidebar"><p>Story</p></div>') == ["Story"]
    for name in ("post category-social", "post tag-search has-comments", "page-header"):
        assert kept(f'<article class="{name}"><p>Story</p></article>') == ["Story"]
    for name in ("comment", "post comment even", "related"):
        assert kept(f'<article>Story</article><article class="{name}"><p>Other</p></article>') == ["Story"]


def test_wrappers_do_not_hide_an_article(spark):
    story = "<article><h1>Title</h1><p>Story</p></article>"
    pages = [
        f'<form id="aspnetForm"><div>{story}</div></form>', f'<div class="content search-page">{story}</div>', f'<div class="social-theme">{story}</div>',
        f'<div id="search"><nav>Menu</nav>{story}</div>', f"<svg/>{story}", f'<svg class="icon" />{story}<svg><text>drawn</text></svg>',
    ]
    found = texts(spark, [(i, f"http://a.example/{i}", page, None) for i, page in enumerate(pages)])
    assert set(found.values()) == {"Title\nStory"}
    open_pages = ['Skip<form id="aspnetForm"><p>A longer story</p></form>', '<div class="social-theme"><p>A longer story</p></div>']
    assert set(texts(spark, [(i, None, page, None) for i, page in enumerate(open_pages)]).values()) == {"A longer story"}


def test_names_inside_an_article_count_only_where_they_say_what_a_part_is(spark):
    part = lambda i: f"""<article><h2 id="search">Search</h2><section id="related-work">Work of {i}</section><p>See <a class="related">this</a>.</p>
        <div class="share-buttons">send this story to all of your friends and to all of their friends</div><div class="share">Send</div></article>"""
    found = texts(spark, [(i, f"http://a.example/{i}", part(i), None) for i in range(4)])
    assert found == {i: f"Search\nWork of {i}\nSee this." for i in range(4)}  # a part in doubt goes where the host repeats it


def test_without_an_article_blocks_that_a_host_repeats_go(spark):
    menu = "<div>home news sport weather travel money health food music video shop about</div>"
    page = lambda i: f"{menu}<div>story {i} tells of {' '.join(f'w{i}x{j}' for j in range(30))}</div>{menu}"
    rows = [(i, f"https://www.b.example/{i}", page(i), None) for i in range(4)] + [(9, "https://c.example/", page(9), None)]
    found = texts(spark, rows)
    assert all(found[i].startswith(f"story {i} ") and "weather" not in found[i] for i in range(4))
    assert found[9].count("weather") == 2  # the only page of its host


def test_without_an_article_only_repeated_runs_go(spark):
    words = lambda name, n: " ".join(f"{name}{j}" for j in range(n))
    copy = f"<div>{words('copy', 40)}</div>"
    rows = [(i, f"http://a.example/?from={i}", copy, None) for i in range(5)]
    notice = lambda i: f"{words('before', 25)} name{i} {words('after', 25)}"
    rows += [(10 + i, f"http://b.example/{i}", f"<p>home news</p><p>{words(f'story{i}x', 30)}</p><p>{notice(i)}</p>", None) for i in range(4)]
    found = texts(spark, rows)
    assert all(found[i] == words("copy", 40) for i in range(5))  # one page under several addresses
    assert all(found[10 + i] == f"{words(f'story{i}x', 30)}\nname{i}" for i in range(4))


def test_passages_that_articles_share_stay(spark):
    body = "<article><p>the same long passage is quoted by all of the articles on this one host</p></article>"
    assert set(texts(spark, [(i, "http://a.example/", f"{body}<p>{i}</p>", None) for i in range(5)]).values()) == {
        "the same long passage is quoted by all of the articles on this one host"
    }


def test_odd_rows(spark):
    long = "<article>" + "<p>word</p>" * 20_000
    rows = [(1, None, None, None), (2, "", "", None), (3, "no url", "plain < text", None), (4, "http://a/", long, None), (4, "http://a/", long, None)]
    found = texts(spark, rows)
    assert found[1] == found[2] == "" and found[3] == "plain < text" and found[4].count("\n") == 19_999
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
    assert page_blocks('<p class="x>never closed' * 50)
