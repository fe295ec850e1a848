"""Locale spans of saved pages."""

from farelens.operators.captures import page_locale

# Made-up pages: nested spans, entities, other classes, too few spans, and none.
PAGES = {
    "nested": """<span class="twocKe"><span>Eng</span>lish</span><SPAN id=x class='a twocKe'>C&ocirc;te d&#39;Ivoire</SPAN>
        <span class=twocKe> <b>EUR</b>&amp;amp;</span>""",
    "others": '<span class="TWOCKE">a</span><span data-class="twocKe">b</span><spanner class="twocKe">c</spanner><span class="twocKe">d</span>',
    "inner": '<span class="twocKe">a<span class="twocKe">b</span></span><span class="twocKe"></span>',
    "empty": "",
    "null": None,
}


def test_page_locale(spark):
    pages = spark.createDataFrame(list(PAGES.items()), "capture_key string, html string")
    found = {r[0]: tuple(r[1:]) for r in page_locale(pages).collect()}
    assert found == {
        "nested": ("English", "C\u00f4te d'Ivoire", " EUR&amp;", 3),
        "others": (None, None, None, 1),
        "inner": ("ab", "b", "", 3),
        "empty": (None, None, None, 0),
        "null": (None, None, None, 0),
    }
