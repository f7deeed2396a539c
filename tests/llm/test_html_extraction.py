import html
import re
import time

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyfit.llm import queries
from tallyfit.llm.html_blocks import text_blocks
from tallyfit.llm.html_extraction import extract_main_text, train_block_tree
from tallyfit.runtime import create_local_frame
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows

# All pages here are synthetic, including their notices and reader comments.
LONG_PARAGRAPH = (
    "Rain fell on the quiet town all week, and the river rose by inches. " * 4
    + "It held."
)
MENU_HTML = "".join(
    f'<a href="/{name}">{name}</a> | ' for name in ("Home", "News", "Sport", "Shop")
)
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "<nav><a href=x>Home</a></nav><footer>Bye</footer>": "",
    "<article><p>A&amp;B &#233;&nbsp;\n c<b>d</b>e<br>f<!-- <p>no --> 1 < 2": "A&B é cde f 1 < 2",
    "<![odd]><![if x]><main><script>'</p>'</script><style>p{}</style><p>Yes</i></div>.": "Yes .",
    "<article><p class=notice>Read this<p>Kept<p hidden>Gone<p>Too</article>": "Kept Too",
    "<main><ul><li class=ad>Buy<li>One<ul><li>Two</ul><li>Three</ul></main>": "One Two Three",
    "<form><article><h2 id=search>Search</h2><form>Mail<input></form><p>Text": "Search Text",
    f"""<body class="sidebar"><header><h1>Site</h1></header><div id="cookieBar"><p>{LONG_PARAGRAPH}</p></div>
    <div class="has-sidebar"><article><header><h1>Flood</h1><span>By Someone</span></header>
    <p>{LONG_PARAGRAPH}</p><aside><p>{LONG_PARAGRAPH}</p></aside><p>End <span class="ad">Buy</span></p>
    <section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article>
    <div><p>{LONG_PARAGRAPH}</p></div></div>""": f"Flood {LONG_PARAGRAPH} End",
    f"""<div>{MENU_HTML}</div><div><h2>Flood warning</h2><p>{LONG_PARAGRAPH}</p><p>Stay home.</p><p>{LONG_PARAGRAPH}</p>
    </div><div>{MENU_HTML}</div>
    <div>All rights reserved</div>""": f"Flood warning {LONG_PARAGRAPH} Stay home. {LONG_PARAGRAPH}",
    f"<table><tr><td>{MENU_HTML}<tr><td>{LONG_PARAGRAPH}<br><br>{LONG_PARAGRAPH}<td>{MENU_HTML}<tr><td>Page 2": f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}",
    "<article>" + "<div><b>" * 20_000 + "<p>Deep" + "</i>" * 20_000: "Deep",
}

ASIDE_HTML = (
    "<p>"
    + "I think that this is quite wrong, and somebody should say so. " * 3
    + "</p>"
)
BODY_HTML = f"<p>{LONG_PARAGRAPH}</p><p>Stay home.</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY_HTML}"
# The same article with missing or misleading semantic markup.
MISLEADING_PAGES = {
    "state as a class": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "wrapper named after its side column": f"""<div class="content-sidebar-wrap">
        <article>{ARTICLE_HTML}</article><div class=sidebar>{ASIDE_HTML}</div></div>""",
    "nested wrappers without an article": f"""<form><div>{MENU_HTML}</div><div class="sidebar-left">
        <div>{ARTICLE_HTML}</div><div class=sidebar>{ASIDE_HTML}</div></div></form>""",
    "unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article>",
    "names run together": f"""<article>{ARTICLE_HTML}<div class=commentlist>{ASIDE_HTML}</div>
        <div class=adbox>Buy</div><div id=topnav>Up</div></article>""",
    "names for screen readers": f"""<article>{ARTICLE_HTML}<div aria-label=Advertisement>{ASIDE_HTML}</div>
        <div aria-hidden=true>icon</div></article>""",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<article>{ASIDE_HTML}</article></article>",
    "teaser as a further article": f"<article>{ARTICLE_HTML}</article><article><h3>Also</h3>{ASIDE_HTML}",
    "comments known by their title": f"<div>{ARTICLE_HTML}</div><div><h3>Comments (9)</h3>{ASIDE_HTML * 9}",
    "comments that outweigh the story": f"""<div>{ARTICLE_HTML}</div>
        <div class=comments>{f"<article>{ASIDE_HTML}</article>" * 40}</div>""",
    "unnamed columns": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><h3>About us</h3>{ASIDE_HTML}</table>",
    "unnamed sections": f"""<div><div><h1>Flood</h1><p>{LONG_PARAGRAPH}</div>
        <div><p>Stay home.<p>{LONG_PARAGRAPH}</div></div>""",
    "headline named as a header": f"<article><h1 class=article-header>Flood</h1>{BODY_HTML}</article>",
    "headline before the body": f"<h1>Flood</h1><div itemprop=articleBody>{BODY_HTML}</div>{ASIDE_HTML}",
    "comment in source code": f"""<article><h1>Flood</h1><p>{LONG_PARAGRAPH}
        <pre>Stay <span class=comment>home.</span></pre><p>{LONG_PARAGRAPH}</article>""",
}


def make_pages_df(spark, html_pages):
    rows = [
        (page_id or None, None, markup) for page_id, markup in enumerate(html_pages)
    ]
    pages = create_local_frame(spark, rows, "page_id long, url string, html string")
    return pages.withColumns(
        {name: lit("extra") for name in ("text", "blocks", "n_chars")}
    )


def test_blocks_include_word_count_and_link_density():
    blocks = text_blocks("<p>one <a href=x>two</a></p><h2>three</h2>")
    assert [block[:4] for block in blocks] == [
        ("one two", 2, 0.5, 0),
        ("three", 1, 0.0, 1),
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("""<P title="a > b" CLASS = 'x'>one<BR/>two<svg/>s""", "one twos"),
        ("<SCRIPT>if (a<b) '<!--'</Script >one<textarea><p></textarea>", "one"),
        ("o<!-->n<!-- > --!>e<?php ?></ x>", "one"),
        ("one <a title='never closed", "one"),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
    ],
    ids=["tags", "raw text", "comments", "cut off", "long references"],
)
def test_html_parsing_matches_browser_behavior(markup, text):
    assert [block.text for block in text_blocks(markup)] == [text]


@pytest.mark.parametrize(
    "opening", ["<!--", "<a ", "<a b='", "</", "<?", "<script>", "<h1 id=ad>"]
)
def test_unclosed_markup_does_not_take_quadratic_time(opening):
    start_time = time.process_time()
    assert [block.text for block in text_blocks("<p>Kept" + opening * 50_000)] == [
        "Kept"
    ]
    assert time.process_time() - start_time < 10


def test_extracts_main_text_from_unseen_layouts(spark, draw):
    paragraphs = [generate_text(draw, 30) for _ in range(5_000)]
    text_by_html = {
        **EXPECTED_TEXT_BY_HTML,
        "<article><p>" + "<p>".join(paragraphs): " ".join(paragraphs),
    }
    expected = [
        (n or None, None, text, len(text))
        for n, text in enumerate(text_by_html.values())
    ]
    pages = make_pages_df(spark, text_by_html)
    assert_same_rows(extract_main_text(pages.union(pages)), expected * 2)


def test_extracts_exact_article_text_from_misleading_markup(spark):
    pages = make_pages_df(
        spark,
        [f"<div>{MENU_HTML}</div>{markup}" for markup in MISLEADING_PAGES.values()],
    )
    actual = [row.text for row in extract_main_text(pages).orderBy("page_id").collect()]
    article_text = f"Flood {LONG_PARAGRAPH} Stay home. {LONG_PARAGRAPH}"
    assert dict(zip(MISLEADING_PAGES, actual)) == dict.fromkeys(
        MISLEADING_PAGES, article_text
    )


def test_boilerplate_only_pages_yield_empty_text(spark):
    html_pages = [
        f"<header><h1>Site</h1>{ASIDE_HTML}</header><footer>{ASIDE_HTML}</footer>",
        f"<div class=comments><article>{ASIDE_HTML}</article></div>",
        f"<aside><article>{ASIDE_HTML}</article></aside>",
    ]
    assert [
        row.text
        for row in extract_main_text(make_pages_df(spark, html_pages)).collect()
    ] == [""] * 3


def test_block_tree_learns_labels_from_adjacent_block_features(spark):
    markup = (
        f"<p>a</p><p>{MENU_HTML}</p><p>b</p><p>c</p><p>{MENU_HTML}</p><p>d</p><p>e</p>"
    )
    labelled_blocks = [(block, block.text in "bd") for block in text_blocks(markup)]
    tree = train_block_tree([labelled_blocks])
    assert extract_main_text(make_pages_df(spark, [markup]), tree).first().text == "b d"


def test_extracts_article_text_from_sample_pages(spark, sample, corpus):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = dict(
        queries.html_extraction(spark, sample.path).select("page_id", "text").collect()
    )
    pages = corpus("SELECT page_id, html FROM pages")
    assert np.all(
        [actual[page_id] == extract_article_text(markup) for page_id, markup in pages]
    )


def test_empty_table(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
