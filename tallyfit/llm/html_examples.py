"""A small hand-labelled training set of text blocks from synthetic pages in common layouts.

Each line describes one block: main-text label, word count, link density, element type, page region
and description. Blank lines separate pages.
"""

from __future__ import annotations

from tallyfit.llm.html_blocks import Block

_LABELLED_BLOCKS_TABLE = """
no    1  1.0 other   furniture  menu entry
no    2  1.0 other   furniture  menu entry
no    9  0.0 other   furniture  advert
yes   8  0.0 heading body       headline
yes  64  0.0 p       body       paragraph
yes   2  0.0 p       body       short paragraph
yes  41  0.1 p       body       paragraph with a link
yes   1  0.0 p       body       last word
no   12  0.0 other   furniture  copyright

no   38  0.1 p       furniture  cookie notice
no    3  0.0 heading furniture  site name
no    6  0.9 other   off        breadcrumbs
yes   1  0.0 heading body       headline
yes   1  0.0 p       body       stub of an article
no    4  0.9 other   body       sharing links
no    1  0.0 heading furniture  title of the comments
no   52  0.0 p       furniture  reader's comment
no    7  0.0 p       furniture  reader's comment
no   14  0.0 other   off        imprint

no   22  0.0 p       off        announcement
no    1  1.0 other   furniture  menu entry
yes   7  1.0 heading body       headline that links to itself
yes  90  0.0 other   body       text in a division
no   25  0.0 p       furniture  advert within the article
yes  12  0.5 p       body       sentence with a long link
yes   3  0.0 heading body       subheading
yes   4  0.0 other   body       list item
yes   6  0.6 other   body       list item with a link
yes   2  1.0 p       body       paragraph that is one link
yes  33  0.0 other   body       quotation
no    6  1.0 other   body       link to another story
no    9  1.0 other   body       link to another story
no    3  0.8 other   body       tags
no    2  0.0 heading off        title of a side column
no   70  0.0 p       off        about the site
no   45  0.0 p       off        about the site

no    1  1.0 other   body       menu entry inside the main element
no    1  1.0 other   body       menu entry inside the main element
yes  18  0.0 p       body       lead
yes   1  0.0 other   body       table cell
yes   2  0.0 other   body       table cell
yes   5  0.9 p       body       pointer to a source
yes 150  0.2 p       body       paragraph
no    5  0.0 other   furniture  label of a form
no  110  0.0 p       furniture  side column

no    2  0.0 other   plain      site name
no    1  1.0 other   plain      menu entry
no    1  1.0 other   plain      menu entry
no    2  1.0 other   plain      menu entry
yes   6  0.0 heading plain      headline
yes  55  0.0 p       plain      paragraph
yes   3  0.0 p       plain      short paragraph
yes   2  0.0 p       plain      short paragraph
yes   5  0.0 p       plain      short paragraph
yes  80  0.1 p       plain      paragraph
yes   7  0.0 p       plain      closing line
no    2  0.0 heading plain      title of a list of links
no    7  1.0 other   plain      link to another story
no    8  1.0 other   plain      link to another story
no    9  0.0 p       plain      copyright

no    8  0.8 other   plain      menu in one line
no   11  0.0 other   plain      advert
yes   9  0.0 heading plain      headline
yes 120  0.0 other   plain      text in a table cell
yes   4  0.0 other   plain      short line between texts
yes  36  0.2 other   plain      text with links
yes   2  0.0 heading plain      subheading
yes  24  0.0 other   plain      text
no   30  0.6 other   plain      teasers
no   13  0.0 other   plain      address
no    6  0.7 other   plain      legal links

no   10  0.0 other   plain      slogan
no    5  0.9 p       plain      menu in a paragraph
no    6  0.0 p       plain      offer between menus
no    1  1.0 other   plain      menu entry
yes  47  0.0 p       plain      text without a headline
yes  15  0.3 p       plain      paragraph with a link
yes  62  0.0 other   plain      quotation
yes   8  0.0 other   plain      caption
yes  29  0.0 p       plain      paragraph
no   20  0.5 p       plain      teaser
no   14  0.1 other   plain      notice
no    4  0.0 other   plain      page number

no    1  1.0 other   furniture  menu entry
yes   4  0.0 heading plain      headline
yes   9  0.0 p       plain      lead
yes  72  0.0 p       plain      paragraph
no   16  0.0 other   furniture  advert
yes  11  0.0 p       plain      paragraph
yes  35  0.0 other   plain      text in a division
no   60  0.0 p       furniture  reader's comment
no    3  1.0 heading plain      linked title of another story
no   12  0.0 other   plain      copyright

no   12  0.8 other   plain      menu in one line
yes  44  0.0 other   plain      text between menus
no   10  0.9 other   plain      menu in one line
yes  95  0.1 p       plain      paragraph between lists of links
no    4  1.0 other   plain      link
yes  26  0.0 p       plain      paragraph
yes  31  0.0 p       plain      last paragraph
no    2  1.0 other   plain      link to the top
no    5  0.0 other   plain      date of the last change

no    3  1.0 other   plain      linked site name
no    4  0.0 other   plain      greeting
no   15  0.7 other   plain      menu in one line
yes   3  0.0 heading plain      headline
yes 200  0.0 other   plain      text in a division
no    9  0.8 other   plain      menu in one line
no    3  0.0 other   plain      copyright

no   19  0.0 other   plain      advert
yes  40  0.0 p       plain      paragraph
yes   1  0.0 p       plain      short paragraph
no    8  0.0 other   plain      advert between paragraphs
yes   6  0.0 p       plain      short paragraph
yes  58  0.0 p       plain      last paragraph
no    1  1.0 other   furniture  menu entry

no    5  0.0 other   off        slogan
no   30  0.0 p       off        notice
yes   3  1.0 heading body       headline that links to itself
yes   1  1.0 p       body       paragraph that is one address
yes   6  0.0 p       body       short paragraph
yes   3  0.7 p       body       closing line with a link
no    1  1.0 other   off        menu entry
no    8  0.0 p       off        copyright
"""


def load_labelled_pages() -> list[list[tuple[Block, bool]]]:
    """Return the ``(block, is_main_text)`` pairs of each page in document order."""
    return [
        list(map(_parse_labelled_block, page.splitlines()))
        for page in _LABELLED_BLOCKS_TABLE.strip().split("\n\n")
    ]


def _parse_labelled_block(line: str) -> tuple[Block, bool]:
    label, word_count, link_density, element_type, region, description = line.split(
        maxsplit=5
    )
    block = Block(
        description,
        int(word_count),
        float(link_density),
        is_heading=int(element_type == "heading"),
        is_paragraph=int(element_type == "p"),
        in_furniture=int(region == "furniture"),
        in_body=int(region == "body"),
        off_body=int(region == "off"),
    )
    return block, label == "yes"
