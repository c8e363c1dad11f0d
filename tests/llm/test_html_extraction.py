"""Tests for main-text extraction on pages outside the tree's training set. The layouts are synthetic."""

import html
import re

import pytest

from postlens.llm.html_blocks import ARTICLE, FURNITURE, OUTSIDE, parse_text_blocks
from postlens.llm.html_extraction import BlockTree, extract_main_text, label_blocks
from postlens.llm.html_layouts import generate_synthetic_pages
from postlens.llm.queries import extract_articles
from tests.helpers import make_df, explain_plan, collect_sorted_rows
from tests.llm.helpers import (
    PAGES_SCHEMA,
    generate_prose,
    read_parquet_records,
    with_conflicting_columns,
)

MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">Latest news</a></ul>'
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header>{title}</header>{body}
        <aside>{note}</aside></article><section id="comments"><article><p>{comment}</article>
        </section></main><form><label>{note}</label></form><footer>{note}</footer>""",
    "classes": """<div class="page with-sidebar"><div id="mainMenu">{menu}</div>
        <div class="cookie-bar">{note}</div><div class="post">{title}<div class="ad">{note}</div>
        {body}</div><div class="sidebar">{note}</div>
        <div class="comment"><p>{comment}</div></div>""",
    "bare": """<div>{menu}</div><div>{note}</div><div>{title}{body}</div><div>{menu}</div>
        <div><div><p>{comment}</div><div><p>{note}</div></div><div>{note}</div>""",
    "table": """<form><table><tr><td>{menu}<td>{title}{body}<td>{note}
        <tr><td>{note}</table></form>""",
    "title apart": "<div>{menu}</div>{title}<div>{body}</div><p hidden>{comment}<p>{note}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return BlockTree.fit(generate_synthetic_pages(spark))


def page(layout, seed):
    """Return the HTML of a synthetic page and its expected main text."""
    title, *lines = [
        generate_prose((seed + 1) * n, n + seed % 7) for n in (3, 40, 1, 90, 8, 25)
    ]
    first_word, _, rest = lines[0].partition(" ")
    body = (
        f'<p><a href="/x">{first_word}</a>\n {rest}<h2>{lines[1]}</h2><p>{lines[2]}</p>'
    )
    body += f"<ul><li>{lines[3]}</ul><blockquote>{lines[4]}</blockquote>"
    boilerplate = {
        "menu": MENU_HTML,
        "note": generate_prose(-1, 5 + seed),
        "comment": generate_prose(-2, 20 + seed),
    }
    markup = LAYOUTS[layout].format(title=f"<h1>{title}</h1>", body=body, **boilerplate)
    return markup, "\n".join([title, *lines])


def extract_texts(spark, tree, pages):
    pages_df = make_df(
        spark, [(n, None, markup) for n, markup in enumerate(pages)], PAGES_SCHEMA
    ).coalesce(1)
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, tree), "page_id", "text"
        )
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, tree, layout):
    pages, expected = zip(*(page(layout, seed) for seed in range(20)))
    assert extract_texts(spark, tree, pages) == list(expected)


def test_extracts_exact_article_text_from_crawled_pages(spark, data_dir):
    def parse_article_text(markup):
        blocks = re.split(
            "<h1>|<p>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (row["page_id"], row["url"], parse_article_text(row["html"]))
        for row in read_parquet_records(data_dir, "pages")
    ]
    assert collect_sorted_rows(extract_articles(spark, data_dir)) == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_blocks_have_normalized_text_and_link_density():
    markup = """<title>no</title><script>"</p>no"</script><style>no</style><!-- no -->
        <p> caf&eacute;&nbsp;&amp;amp;\n<b>bo</b>ld <a href=x>&#x1F600;</a><br>next<div>open"""
    assert [block[:3] for block in parse_text_blocks(markup)] == [
        ("café &amp; bold \U0001f600", 4, 0.25),
        ("next", 1, 0),
        ("open", 1, 0),
    ]


def test_form_wrapping_main_element_is_not_boilerplate():
    markup = "<form><nav>menu</nav><main>what the page is about</main>note</form><form>sign up"
    assert [block.zone for block in parse_text_blocks(markup)] == [
        FURNITURE,
        ARTICLE,
        OUTSIDE,
        FURNITURE,
    ]


def test_tree_learns_from_custom_labels(spark):
    pages = [page("bare", seed) for seed in range(40)]
    untitled_examples = [(markup, text.partition("\n")[2]) for markup, text in pages]
    tree = BlockTree.fit(
        label_blocks(
            make_df(spark, untitled_examples[:30], "html STRING, text STRING").coalesce(
                1
            )
        )
    )
    held_out, expected = zip(*untitled_examples[30:])
    assert extract_texts(spark, tree, held_out) == list(expected)


def test_handles_malformed_html_and_edge_case_rows(spark, tree):
    long_text = generate_prose(0, 100_000)
    empty_pages = [
        None,
        "",
        f"<nav>{MENU_HTML}",
        "</p></div><![x[<p><p>",
        "<a " * 100_000,
        "<!--" * 100_000,
    ]
    pages = [*empty_pages, "<div>" * 5000 + long_text, "<article>&#" + "9" * 9999]
    assert extract_texts(spark, tree, pages) == [
        *[""] * len(empty_pages),
        long_text,
        "\ufffd",
    ]

    markup, text = page("semantic", 0)
    duplicates = with_conflicting_columns(
        make_df(spark, [(None, None, markup)] * 2, PAGES_SCHEMA), "text", "blocks"
    )
    result = extract_main_text(duplicates, tree)
    assert (
        "Exchange" not in explain_plan(result)
        and explain_plan(result).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(result, "text", "blocks") == [(text, "extra")] * 2
    assert extract_texts(spark, tree, []) == []
