"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import re

import pytest

from tests.llm.corpus import create_docs_df, sort_rows, generate_text, recorded
from tests.support import collect_sorted_tuples
from vesselflow.llm import queries
from vesselflow.llm.html_text import extract, extract_main_text

BLOCKS = ["A title", generate_text(1, 60), "Short.", generate_text(2, 45), "End."]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
OPENING, CLOSING = (
    "".join(f"<p>{block}</p>" for block in half) for half in (BLOCKS[1:3], BLOCKS[3:])
)
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 6)}</a>' for i in range(12))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(9, 25)
COMMENTS = "".join(
    f"<div class=k><div>Reader {i}</div><p>{generate_text(i, 70)}</p></div>"
    for i in range(5)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside><form><p>{BOILERPLATE_TEXT}</p></form><footer>{BOILERPLATE_TEXT}</footer>",
    "named_boxes": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}<div class="comments">{COMMENTS}</div></div>',
    "nameless_boxes": f"<div class=a>{BOILERPLATE_TEXT}</div><div>{LINKS}</div><div class=b>{ARTICLE_HTML}</div>"
    f"<div class=c><h3>More</h3><p>{BOILERPLATE_TEXT}</p></div><div class=d>{COMMENTS}</div><div class=e>{BOILERPLATE_TEXT}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML.replace('</p>', '')}<tr><td>{BOILERPLATE_TEXT}</table>",
    "wrapped_paragraphs": f"<div>{ARTICLE_HTML.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}</div>{BOILERPLATE_TEXT}",
    "line_breaks": f"<div class=a>{'<br><br>'.join(BLOCKS)}</div><div class=b>{BOILERPLATE_TEXT}</div>",
    "title_above_body": f"<main><h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS}</div></main><div>{BOILERPLATE_TEXT}</div>",
    "wrappers_named_like_furniture": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div>{LINKS}</div></form>',
    "interrupted": f"<article><header><h1>{BLOCKS[0]}</h1></header><div class='ad'>{BOILERPLATE_TEXT}</div>"
    f"<script>a = '<p>x</p>'</script><!-- <p>y</p> --><p hidden>{BOILERPLATE_TEXT}</p>{PARAGRAPHS}{LINKS}</article>",
    "teasers": f"<article><h2>Other</h2><p>{BOILERPLATE_TEXT}</p></article><article>{ARTICLE_HTML}<article>{BOILERPLATE_TEXT}</article></article>",
    "topic_classes": f'<article class="post category-social tag-ads"><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</article>',
    "state_classes": f'<div class="with-sidebar"><h2>{BLOCKS[0]}</h2><div class="share-enabled">{PARAGRAPHS}</div>'
    f"</div><div class=sidebar>{BOILERPLATE_TEXT}</div>",
    "comments_under_a_heading": f"<article>{ARTICLE_HTML}<h3>5 Comments</h3>{COMMENTS}<h4>Ann</h4><p>{BOILERPLATE_TEXT}</article>",
    "teasers_before_the_headline": f"<article><h2>Related posts</h2><p>{BOILERPLATE_TEXT}</p>{ARTICLE_HTML}</article>",
    "comments_by_attribute": f'<article>{ARTICLE_HTML}<div itemprop="comment">{BOILERPLATE_TEXT}</div><ol class=commentlist>'
    f'<li>{BOILERPLATE_TEXT}</ol><section aria-label="Reader comments">{BOILERPLATE_TEXT}</section></article>',
    "labelled_adverts": f"<div class=b><p>Advertisement</p><h1>{BLOCKS[0]}</h1>{OPENING}"
    f"<div class=q><div>Sponsored</div><p>{BOILERPLATE_TEXT}</p></div>{CLOSING}</div>",
    "sections": f"<div><h1>{BLOCKS[0]}</h1><section class=a>{OPENING}</section><section class=b>{CLOSING}</section>"
    f"</div><section><h3>More</h3><p>{BOILERPLATE_TEXT}</p></section>",
    "header_in_main": f"<header><h1>Site</h1></header><main><header><h1>{BLOCKS[0]}</h1></header>{PARAGRAPHS}</main>",
    "flat": f"<div class=a>{BOILERPLATE_TEXT}</div>{LINKS}{ARTICLE_HTML}<hr><div class=b>{BOILERPLATE_TEXT}</div>",
    "unclosed_link": f"<a href=x>Home<a href=y>News</a><div>{ARTICLE_HTML}</div>",
    "empty_tags_and_comments": f'<svg><title/></svg><script src="a.js"/><!--><div>{ARTICLE_HTML}</ div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt; <B>b</B>c\n\t<a href='x>y'>&eacute;</a>&#x1F600; 1 < 2 </p>",
            "a &lt; bc é😀 1 < 2",
        ),
        (
            f"<div class=ad>{BOILERPLATE_TEXT}</div><article><p>Hi.</article><footer>{BOILERPLATE_TEXT}</footer>",
            "Hi.",
        ),
        (f"<nav>{LINKS}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("</div>plain</b> text<p class='cut", "plain text"),
        (f"&#{'9' * 5000};", "�"),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, "deep"),
        (
            "<p>one <svg><path/><text>icon</text></svg>line <select><option>choice</select>only",
            "one line only",
        ),
    ],
    ids=[
        "references",
        "short_article",
        "no_article",
        "broken",
        "huge_reference",
        "deep",
        "controls",
    ],
)
def test_edge_cases(page, text):
    assert extract_main_text(page) == text


def test_extract_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(i, 20) for i in range(10_000))
    long_page = "<p>" + long_text.replace("\n", "<p>")
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>a", "a"),
        (3, long_page, long_text),
        (3, long_page, long_text),
    ]
    pages = create_docs_df(
        spark, [case[:2] for case in cases], ("page_id", "html")
    ).selectExpr("*", "1 AS text")
    assert collect_sorted_tuples(extract(pages), "page_id", "text") == sort_rows(
        (page_id, text) for page_id, _, text in cases
    )
    assert extract(pages.limit(0)).count() == 0


def test_query_returns_article_text_blocks(spark, data_dir):
    expected = []
    for page in recorded("pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        collect_sorted_tuples(
            queries.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
