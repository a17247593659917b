"""Main text of pages with known layout."""

from clinlake.llm import html

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><!-- <p>no</p> -->
<div id="cookie-notice">We use cookies <button>ok</button></div><div class="header"><a href=/>Home</a></div>
<div class="post-content"><h1>Title &amp; more</h1><p>First <b>bold</b>
 text&nbsp;here, long enough to read.<div class="ad-box">Buy now</div><p>Second.<script>var t="</p>";</script><p>a&lt;b<ul><li>one item<li>two items</ul></div>
<section class="comments"><h3>Comments</h3><p>Nice story, thanks a lot for it.</p></section><aside>Related: x</aside>
<form>Name <input></form><footer>(c)</footer>"""
TEXT = "Title & more\n\nFirst bold text here, long enough to read.\n\nSecond.\n\na<b\n\none item\n\ntwo items"


def test_main_text(spark):
    scorer = html.fit_scorer()
    cases = {PAGE: TEXT, None: "", "": "", "plain < text": "plain < text", "<article><p>" + "word " * 30_000: "word " * 29_999 + "word"}
    df = spark.createDataFrame([(p, None) for p in cases], "html string, text string")
    assert {r.html: r.text for r in html.extract_text(df, scorer).collect()} == cases


def test_choice_has_no_chosen_element_in_a_dropped_one():
    page = html.read("<div><section><p>a</p></section><aside><p>b</p></aside></div>")
    chosen = html.choose(page, [0, -1, -1, 3, -9, 2])
    assert chosen == [True, True, True, True, False, False]


def test_text_after_a_self_closed_drawing():
    for tag in ("<svg/>", '<svg class="icon"/>', "<math />", "<svg hidden/>", "<svg href=a/>b</svg>"):
        assert ["".join(parts) for _, parts in html.read(f"<p>{tag}The story</p>").blocks] == ["The story"]
