import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm import queries
from basketlake.llm.html_outline import Outline
from basketlake.llm.templates import extract_main_text
from tests.llm.corpora import (
    collect_row_counts,
    prose,
    read_sample_rows,
    make_multi_file_table,
)

SCHEMA = "page_id long, url string, html string"
FRAGMENTS = '<p> </p> <div </div> > <li> <a> <svg> <article> <!-- = " x &#0; <td> </ <hr>'.split()


def texts(spark, pages):
    rows = [(i, url, body) for i, (url, body) in enumerate(pages)]
    return [
        row.text
        for row in extract_main_text(make_multi_file_table(spark, rows, SCHEMA))
        .orderBy("page_id")
        .collect()
    ]


def test_removes_unmarked_boilerplate_by_per_host_frequency(spark, without_broadcasts):
    def make_page(page_id):
        quote = "<p>A quote.</p>" * (page_id < 4)
        return f"<div>Our shop</div><div><p>{prose(page_id)}</p>{quote}<p>Thank you.</p></div><div>Imprint</div>"

    same_host_pages = [
        (f"https://user@Shop.example:{80 + i}/{i}", make_page(i)) for i in range(10)
    ]
    other_pages = [
        ("http://other.example/", make_page(10)),
        (None, make_page(11)),
        ("no host", make_page(12)),
    ]
    assert texts(spark, same_host_pages + other_pages) == [
        prose(i) + " A quote." * (i < 4) for i in range(10)
    ] + [f"Our shop {prose(i)} Thank you. Imprint" for i in (10, 11, 12)]


def test_removes_layout_specific_boilerplate_inside_articles(spark, without_broadcasts):
    news_pages = [
        f"<div class=news><article><p>{prose(i)}{'<p>A quote.' * (i < 8)}</article></div>"
        for i in range(20)
    ]
    shop_pages = [
        f"<div class=shop><article><p>{prose(i)}<p>Prices may change.</article></div>"
        for i in range(20, 40)
    ]
    result = texts(
        spark, [("http://a.example/", page) for page in news_pages + shop_pages]
    )
    assert sum("Prices" in text for text in result) == 0
    assert result == [prose(i) + " A quote." * (i < 8) for i in range(40)]


def test_removes_rare_layout_boilerplate_on_large_host(spark):
    pages = [
        f"<div><p>{prose(i)}</div>" + "<div>From our archive.</div>" * (i < 9)
        for i in range(1000)
    ]
    result = texts(spark, [("http://a.example/", page) for page in pages])
    assert sum("archive" in text for text in result) == 0
    assert result == [prose(i) for i in range(1000)]


def test_preserves_text_of_article_revisions_with_distinct_layout(spark):
    news_pages = [f"<article><p>{prose(i)}</article>" for i in range(20)]
    revisions = [
        f"<article class=live><p>{prose(99)}<p>Update {i}</article>" for i in range(10)
    ]
    result = texts(
        spark, [("http://a.example/", page) for page in news_pages + revisions]
    )
    assert result[20:] == [f"{prose(99)} Update {i}" for i in range(10)]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages = [
        ("http://a.example/", f"<div>Visit {i}</div><article><p>{prose(1)}</article>")
        for i in range(30)
    ]
    assert texts(spark, pages) == [prose(1)] * 30


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b>\n &amp;&#x41;&lt;p&gt;<br>c<p>d", "ab &A<p> c d"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->1 < 2',
            "1 < 2",
        ),
        ('<P title="a>b">x</P><script>never closed', "x"),
        (
            "<header>s</header><nav>n</nav><article><header><h1>T</h1></header>b<footer>f</footer></article>o",
            "T b",
        ),
        (
            '<main><p>b<span class="ad">x</span><button>y</button>c<form>f</form><aside>s</aside></main>',
            "bc",
        ),
        (
            '<article><h1>T</h1>b</article><div id="comments"><article>a much longer remark</article></div>',
            "T b",
        ),
        (
            '<form><div class="has-sidebar"><article><h1>T</h1>b</article></div></form>',
            "T b",
        ),
        (
            '<div class="cookieNotice">c</div><ul><li><a href=/>Home</a><li><a>Up</a></ul><div><p>body</div>',
            "body",
        ),
        (
            '<article><p hidden>h<p style="display: none">i<p>shown<table><tr><td>1<td>2</table></article>',
            "shown 1 2",
        ),
        ('<div class="page-with-sidebar tag-cookies"><p>recipe</div>', "recipe"),
        (
            "<div class=k><h1>T</h1>first part</div><div class=q>$</div><div class=k>end",
            "T first part end",
        ),
        ("<ul><li><a href=/>Only</a><li><a>links</a></ul>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_outline_extracts_main_text_from_single_page(markup, expected):
    outline = Outline(markup)
    assert (
        " ".join(
            block
            for block, is_boilerplate in zip(outline.blocks, outline.furniture)
            if not is_boilerplate
        )
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_outline_handles_malformed_html(fragments):
    outline = Outline("".join(fragments))
    assert len(outline.blocks) == len(outline.furniture) == len(outline.in_article)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, "http://a/", None, "x"),
        (None, None, "", "x"),
        (3, "http://a/", f"<p>{long_text}", None),
    ]
    rows += [(2, "http://a/", "<p>twice", "x")] * 2
    result = collect_row_counts(
        extract_main_text(make_multi_file_table(spark, rows, f"{SCHEMA}, text string")),
        "page_id",
        "text",
    )
    assert result == Counter(
        [(1, ""), (None, ""), (3, long_text), (2, "twice"), (2, "twice")]
    )


def test_extracts_article_text_from_sample(spark, large_sample_folder):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_rows(large_sample_folder, "pages")
    }
    result = queries.page_texts(spark, large_sample_folder).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result) and any(
        row.template_chars for row in result
    )


def test_empty_table(spark):
    assert texts(spark, []) == []
