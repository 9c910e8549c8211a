"""Tests for main-text extraction, using synthetic HTML pages."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import (
    TextGenerator,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tiedmix.llm.extraction import extract_main_text, main_text

text_generator = TextGenerator()
BLOCKS = [
    "A headline",
    text_generator.words(60),
    "No.",
    text_generator.words(90),
    'Fish & "chips" <b>',
    "The end",
]
PARAGRAPHS = "".join(f"\n  <p>{html.escape(block)}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
LINKS = "".join(f'<li><a href="/x?a>b">{text_generator.words(2)}</a>' for _ in range(8))
FILLER = text_generator.words(200)
HEAD = "<!DOCTYPE html><head><title>T</title><script>x='</p>'</script><style>p{}</style></head>"

LAYOUTS = {
    "semantic": f"<header>{FILLER}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{FILLER}</aside><footer>{FILLER}",
    "named_divs": f'<div id="siteHeader">{FILLER}</div><div class="cookie-notice">{FILLER}</div>'
    f'<div class="post has-comments">{ARTICLE_HTML}</div><div class=comments><p>{FILLER}</div>',
    "plain_divs": f"<div><div>Our site</div></div><div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div>"
    f"<div><ul>{LINKS}</ul></div><div>{text_generator.words(12)}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><ul>{LINKS}</ul></table>Since 1999",
    "furniture_inside": f"<main><article><header><h1>{BLOCKS[0]}</h1></header><!-- <p>old</p> -->"
    f'<div class="ad">{FILLER}</div><p hidden>x</p>{PARAGRAPHS}<form><label>Name</label></form>'
    f'<section id="comments"><article>{FILLER}</article></section></article></main>',
    "wrapped_in_a_form": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div>"
    f"<footer>{FILLER}</footer></form>",
    "wrapped_with_a_sidebar": f'Hello<div class="sidebar-layout"><main>{ARTICLE_HTML}</main>'
    f'<div class="sidebar">{FILLER}</div></div>',
    "meaningless_names": f'<div class="x1">{text_generator.words(40)}</div><div class="x2">{ARTICLE_HTML}</div>'
    f'<div class="x3"><h3>See also</h3><p>{text_generator.words(50)}</div>'
    + f'<div class="x4"><b>A reader</b><p>{text_generator.words(40)}</div>' * 8,
    "divs_as_paragraphs": f"<div><ul>{LINKS}</ul></div><div>"
    + "".join(
        f"<div>{html.escape(block)}</div><div class=ad>Buy</div>" for block in BLOCKS
    )
    + f"</div><div><p>{text_generator.words(30)}</div>",
    "sections_under_a_title": f"<div><div><h1>{BLOCKS[0]}</h1></div>"
    + "".join(f"<section><p>{html.escape(block)}</section>" for block in BLOCKS[1:])
    + f"</div><div>{text_generator.words(30)}</div>",
    "data_table": f"<div>Our site</div><div><h1>{BLOCKS[0]}</h1><table>"
    + "".join(f"<tr><td>{html.escape(block)}</tr>" for block in BLOCKS[1:-1])
    + f"</table><p>{BLOCKS[-1]}</div>",
    "articles_as_comments": f"<main><div>{ARTICLE_HTML}</div>"
    f"<div><article>{FILLER}</article></div></main>",
    "links_inside": f"<article><h1><a href=x>{BLOCKS[0]}</a></h1><ul>{LINKS}</ul>{PARAGRAPHS}"
    f"<p><a href=y>Next page</a><div><article>{FILLER}</article></div></article>",
    "teasers_beside": f"<article>{ARTICLE_HTML}</article><div class=share>Share</div>"
    "<article>More</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(f"{HEAD}<body>{LAYOUTS[layout]}") == "\n".join(BLOCKS)


ARTICLE_PARTS = [
    "Title",
    "Lead.",
    text_generator.words(5000),
    "Short.",
    text_generator.words(40),
]
INTRO_TEMPLATE = "<div class=intro><h1>{}</h1><p>{}</div>"
BODY_TEMPLATE = (
    "<div class=story><p>{}</div><div class=quote><p>{}</div><div class=end><p>{}</div>"
)
SPLIT_LAYOUTS = {
    "in_main": f"<main>{INTRO_TEMPLATE}{BODY_TEMPLATE}</main><div><p>{text_generator.words(30)}</div>",
    "in_a_wrapper": f"<div class=post>{INTRO_TEMPLATE}{BODY_TEMPLATE}</div><div><p>{FILLER}</div>",
    "in_the_body": f"<div>Our site</div>{INTRO_TEMPLATE}{BODY_TEMPLATE}<div>Since 1999</div>",
    "lead_alone_in_main": f"<main>{INTRO_TEMPLATE}</main><div>{BODY_TEMPLATE}</div>",
    "lead_before_an_article": f"<main>{INTRO_TEMPLATE}<article>{'<p>{}' * 3}</article></main>",
    "unnamed_divs": "<div><p>{}</p></div>" * 5,
    "grid": INTRO_TEMPLATE + "<div class=row><div class=cell><p>{}</div></div>" * 3,
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_article_split_across_containers(layout):
    page = f"<body><nav>{LINKS}</nav>{SPLIT_LAYOUTS[layout].format(*ARTICLE_PARTS)}<footer>{FILLER}"
    assert main_text(page).split("\n") == ARTICLE_PARTS


def test_extracts_content_after_headline_container():
    extra_blocks = [text_generator.words(30), "Part two", text_generator.words(120)]
    extra_html = "<div class=b><p>{}</div><div class=c><h2>{}</h2><p>{}</div>".format(
        *extra_blocks
    )
    assert (
        main_text(f"<div class=a>{ARTICLE_HTML}</div>{extra_html}").split("\n")
        == BLOCKS + extra_blocks
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p>One</article>", "One"),
        (
            "<p><b>un<i>closed<br><p>a \t b\n&nbsp;c&#233;&amp;lt;",
            "unclosed\na b cé&lt;",
        ),
        (
            "<P>1 < 2 and <a href=x>a link</a> inside it</P><p>cut off <a hr",
            "1 < 2 and a link inside it\ncut off",
        ),
        ("<p>x&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "xA�"),
        ("<nav>Menu only</nav><script>never closed", ""),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=[
        "one word",
        "loose markup",
        "cut off",
        "long numbers",
        "no text",
        "only links",
    ],
)
def test_handles_short_and_malformed_pages(page, text):
    assert main_text(page) == text


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "</", "<!--", "p", "div", "main", "nav", " ", '="', "&", "x"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert text == "" or all(line and line == line.strip() for line in text.split("\n"))


def test_extract_main_text_handles_edge_cases_and_long_pages(spark):
    long_page = "<article>" + "<div><b>word " * 30_000
    rows = [
        (0, None),
        (1, ""),
        (2, long_page),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (None, "no id"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    pages_df = pages_df.withColumn("text", pages_df.html)
    actual = [
        row.text for row in collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    ]
    assert actual == ["", "", "\n".join(["word"] * 30_000), "twice", "twice", "no id"]
    assert extract_main_text(pages_df.limit(0)).collect() == []
