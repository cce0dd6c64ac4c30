import pytest

from trailstat.llm.main_text import Weights, extract_main_text, learn_weights, main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>Head title</title><style>p{{}}</style><script>var a="</p><p>no";</script></head>
<body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">More</a></li></ul></nav>
<div class="ad">Buy many of these fine things today for less money than ever before</div>{content}
<footer>&copy; example &middot; all about us and more of it</footer></body></html>"""
CONTENT = """<article><h1>A title</h1><p><b>First  line<br><p>One &amp; two,
three <a href='x>y'>linked</a> words&#33;</p><div class="ad">Buy now</div><p>Last.</p></article>"""
TEXT = "A title\nFirst line\nOne & two, three linked words!\nLast."


def pages(n=20):
    return [PAGE.format(content=CONTENT.replace("Last", f"Last {i}")) for i in range(n)]


def test_region_and_blocks():
    weights = learn_weights(pages())
    assert main_text(PAGE.format(content=CONTENT), weights) == TEXT
    assert main_text(PAGE.format(content=CONTENT), Weights()) == TEXT


def test_content_without_its_own_element():
    weights = learn_weights(pages())
    body = "<div><p>" + "word " * 80 + "</p><p>end</p></div><section class='comments'><p>" + "I think so too " * 50 + "</p></section>"
    assert main_text(PAGE.format(content=body), weights) == ("word " * 80).strip() + "\nend"


@pytest.mark.parametrize("wrapper", [
    '<div class="site has-sidebar">', '<div class="layout with-footer">', '<div class="post comment-open">',
    '<form id="aspnetForm">', '<div id="modal">',
])
def test_wrappers_of_the_page_keep_their_text(wrapper):
    page = PAGE.format(content=CONTENT).replace("<body>", f"<body>{wrapper}").replace("</body>", f"</{wrapper[1:5].strip()}></body>")
    for weights in (learn_weights(pages()), Weights()):
        assert main_text(page, weights) == TEXT


def test_long_comments_are_no_content():
    body = "<div><p>" + "word " * 80 + "</p></div>" + "<div class='comments'><p>" + "I think so too " * 90 + "</p></div>"
    assert main_text(PAGE.format(content=body), learn_weights(pages())) == ("word " * 80).strip()


def test_pages_that_break_off():
    weights = learn_weights(pages())
    page = PAGE.format(content=CONTENT)
    for cut in ("<foot", "all about", "us and"):
        assert main_text(page[:page.index(cut)], weights) == TEXT
    assert main_text(page[:page.index("t.</p></article>")], weights) == TEXT[:-2]


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p></p>"), (4, "no tags  at all"), (5, "<" * 50), (6, "<p>" + "long " * 200_000), (6, None)]
    found = extract_main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, html string, text2 string"))
    texts = [r.text for r in found.collect()]
    assert texts[:4] == ["", "", "", "no tags at all"]
    assert len(texts[5]) == 5 * 200_000 - 1 and texts[6] == ""
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
