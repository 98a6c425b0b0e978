"""Field extraction from lenient HTML, on pages written for these tests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.functions.html import page_features, resolve_href

# Made-up product pages in the shape of a small bookshop's detail pages.
WITH_DESCRIPTION = """<html><head><title>x</title><script>var s = "</p>";</script></head><body>
<div class="product_main">
  <h1>Red <b>Bolt</b></h1>
  <p class="price_color">&pound;51.77</p>
  <p class="instock availability"><i class="icon-ok"></i>
      In stock (22 available)
  </p>
  <p class="star-rating Three"><i></i></p>
</div>
<div id="product_description" class="sub-header"><h2>Product Description</h2></div>
<!-- a comment <p>not this</p> -->
<div class="ad"><p>decoy</p></div>
<p>A tale of <em>two</em> cities &amp; more.</p>
</body></html>"""

NO_DESCRIPTION = """<html><body>
<div class="product_main"><h1>Quiet Book</h1><p class="price_color">£10.00</p>
<p class="availability instock">In stock</p><p class="star-rating One"></p></div>
</body></html>"""

MALFORMED = """<html><body><div class="page"><h1>Not a product</h1><p>text"""

LISTING = """<html><body><ol>
<li><article class="product_pod"><h3><a href="../books/a_1/index.html">A</a></h3></article></li>
<li><article class="product_pod"><h3><a href="">empty</a></h3></article></li>
<li><article class="product_pod"><h3><a>no href</a></h3></article></li>
<li><article class="product_pod"><div><a href="/not/in/heading.html">x</a></div></article></li>
<li><article class="product_pod"><h3><a href="//other.example/b.html#f">B</a></h3></article></li>
</ol><ul class="pager"><li class="next"><a href="page-3.html">next</a></li>
<li class="next"><a href="page-9.html">second next</a></li></ul></body></html>"""

BASE = "https://shop.example/catalogue/page-2.html"


def test_fields_with_description():
    f = page_features("https://shop.example/books/red/index.html", WITH_DESCRIPTION)
    assert f["has_container"] is True
    assert f["title"] == "RedBolt"  # each text node stripped, joined with ""
    assert f["price_text"] == "£51.77"
    assert f["availability_text"] == "In stock (22 available)"
    assert f["rating_tokens"] == ["star-rating", "Three"]
    assert f["description_div"] == "A tale oftwocities & more."


def test_missing_description_is_null():
    f = page_features("https://shop.example/books/quiet/index.html", NO_DESCRIPTION)
    assert f["has_container"] is True
    assert f["title"] == "Quiet Book"
    assert f["rating_tokens"][1] == "One"
    assert f["description_div"] is None and f["description_any"] is None


def test_malformed_page_has_no_container():
    f = page_features("https://shop.example/x.html", MALFORMED)
    assert f["has_container"] is False
    assert f["title"] is None
    assert f["first_h1"] == "Not a product"


def test_item_links_and_next_link():
    f = page_features(BASE, LISTING)
    assert f["item_hrefs"] == ["../books/a_1/index.html", "//other.example/b.html#f"]
    assert f["item_urls"] == ["https://shop.example/books/a_1/index.html", "https://other.example/b.html#f"]
    assert f["next_found"] is True
    assert f["next_url"] == "https://shop.example/catalogue/page-3.html"


def test_relative_href_resolves_against_listing_page():
    assert resolve_href(BASE, "../books/x/index.html") == "https://shop.example/books/x/index.html"
    assert resolve_href(BASE, "http://[broken") is None


def test_paragraph_never_closes_implicitly():
    # <p> inside <p> nests: the outer paragraph's text includes the inner one.
    page = '<div class="product_main"><h1>T</h1><p class="price_color">£1<p>.00</p></p></div>'
    assert page_features("https://s.example/p", page)["price_text"] == "£1.00"


def test_rating_word_before_marker():
    page = '<div class="product_main"><h1>T</h1><p class="Four star-rating"></p></div>'
    assert page_features("https://s.example/p", page)["rating_tokens"] == ["Four", "star-rating"]


PIECES = list("<>/=\"' abcdhpi1&;#x-") + ["<p>", "</p>", '<div class="product_main">', "<!--", "-->", "<script>", "<a href=", "&#"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=80).map("".join))
def test_parse_never_raises(text):
    page_features("https://s.example/p", text)


def test_text_run_split_by_parser_is_one_node():
    # A bare '<' makes the standard parser deliver the run in three pieces.
    page = '<div class="product_main"><h1> 3 < 4 apples </h1></div>'
    assert page_features("https://s.example/p", page)["title"] == "3 < 4 apples"


def test_comment_separates_text_nodes():
    page = '<div class="product_main"><h1> Red <!-- x --> Bolt </h1></div>'
    assert page_features("https://s.example/p", page)["title"] == "RedBolt"
