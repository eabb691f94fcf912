"""Main text of made-up pages with menus, notices, adverts, comments and broken markup."""

import time
from itertools import product

import numpy as np

from arenaflow.llm import extraction
from arenaflow.llm.dom import INLINE, Page

PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><div id="cookie-banner">We use cookies</div>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="content"><article><h1>A title</h1><p>First <b>bold</b>paragraph &amp; some more
text, which goes on.<p>Second&nbsp;one, that says a bit more about it.<div class="ad">Buy now, only today.</div></article>
<div id="comments"><div class="comment"><p>I liked this article very much, thanks.</p></div></div></div>
<aside class="sidebar"><ul><li><a href="/a">One</a></ul></aside><footer>Copyright</footer>"""


def test_main_text(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<"), (5, "u", "</div></p><table><td>")]
    found = {r["page_id"]: r["text"] for r in extraction.extract(
        spark.createDataFrame(pages, "page_id long, url string, html string"), extraction.trained(spark)).collect()}
    assert found[1] == "A title First boldparagraph & some more text, which goes on. Second one, that says a bit more about it."
    assert found[2] == found[3] == "" and len(found) == 5


def test_a_head_without_end_tag_ends_where_the_body_begins(spark):
    pages = [(1, "u", PAGE), (2, "u", PAGE.replace("</head>", "")), (3, "u", PAGE.replace("</head><body>", ""))]
    found = {r["page_id"]: r["text"] for r in extraction.extract(
        spark.createDataFrame(pages, "page_id long, url string, html string"), extraction.trained(spark)).collect()}
    assert found[1] and found[1] == found[2] == found[3]


def test_bare_text_ends_a_head_but_its_own_elements_do_not():
    page = Page("<head><title>No</title>\n<noscript><img><p>No</p></noscript><style>p {}</style>\nYes <b>it is</b>")
    assert "".join(text for _, text in page.text).split() == ["Yes", "it", "is"]


def best_choice(page, margin):
    """Text of the best of all consistent choices, each tried in turn."""
    score = {True: -np.logaddexp(0, -2 * margin), False: -np.logaddexp(0, 2 * margin)}
    parents = {c: i for i, e in enumerate(page.elements) for c in e.children}
    best = None
    for chosen in product((False, True), repeat=len(page.elements)):
        fit = chosen[0] and all(chosen[p] == chosen[c] if page.elements[c].tag in INLINE else chosen[p] or not chosen[c] for c, p in parents.items())
        if fit and (best is None or sum(score[k][i] for i, k in enumerate(chosen)) > best[0]):
            best = sum(score[k][i] for i, k in enumerate(chosen)), chosen
    return " ".join("".join(" " if i is None else text for i, text in page.text if i is None or best[1][i]).split())


def test_the_chosen_elements_are_the_best_consistent_ones():
    rng = np.random.default_rng(1)
    pages = ["<div>a<b>b<i>c</i></b><p>d</p></div><p>e<b>f</b></p>", "<b>a<div>b<b>c</b></div></b><div>d<div>e</div></div>", "x<b>y</b>"]
    for html in pages:
        page = Page(html)
        for _ in range(150):
            margin = rng.normal(size=len(page.elements))
            assert extraction.main_text(page, margin) == best_choice(page, margin)


def test_end_tags_without_partner_cost_little():
    start = time.process_time()
    page = Page("<div>" * 20_000 + "</section>" * 20_000 + "x")
    assert len(page.elements) == 20_001 and time.process_time() - start < 5
