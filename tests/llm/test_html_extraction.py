"""Tests for main-text extraction on synthetic sites with known article text."""

import re
from html import unescape

import pytest

from edgemeter.llm import queries
from edgemeter.llm.corpus import read_table
from edgemeter.llm.html_extraction import with_main_text
from edgemeter.llm.html_page import parse_page
from edgemeter.llm.html_slots import Template, compute_class_nesting, extract_main_text
from tests.llm.support import collect_by_id, generate_text
from tests.support.results import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# No class name or tag marks the boilerplate in these layouts; only comparing pages reveals it.
LAYOUTS = {
    "named": """<div class=k1>Daily News</div><div class=k2><div class=k3><h1>{title}</h1>{body}
        <p>Sign up for our letter.</p></div><div class=k4>{side}</div></div>
        <div class=k5>{remarks}</div><div class=k6>All rights reserved.</div>""",
    "nameless": """<div><a href=/>Home</a></div><div><p>{side}</p></div>
        <div><h1>{title}</h1>{body}<div>Printed on recycled bits.</div></div>""",
    "table": """<table><tr><td>Site</td></tr><tr><td>{side}<td><h1>{title}</h1>{body}</table>
        <p>{legal}</p>""",
}


def make_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Page 0 has less main text than boilerplate."""
    title = generate_text(page_number, 4)
    body = [
        generate_text(100 * page_number + n, 40 if page_number else 2)
        for n in range(1, 2 + page_number % 4)
    ]
    comment_template = "<div class=k7><div class=k8>{}</div><p>{}</p></div>"
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in body),
        side=generate_text(5000 + page_number, 15),
        legal=generate_text(6000, 300),
        remarks="".join(
            comment_template.format(n, generate_text(7000 + n, 90))
            for n in range(page_number, 2 * page_number)
        ),
    )
    return html, "\n\n".join([title, *body])


def test_templates_separate_articles_from_unmarked_boilerplate(spark):
    pages = [
        (f"https://{name}.example/{n}", *make_page(name, n))
        for name in LAYOUTS
        for n in range(8)
    ]
    pages += [pages[1]] * 20
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)]
    actual = collect_by_id(
        with_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    assert [actual[page_id]["text"] for page_id in sorted(actual)] == [
        text for *_, text in pages
    ]
    for layout in LAYOUTS:
        html, text = make_page(layout, 0)
        assert extract_main_text(parse_page(html), Template()) != text


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.main_texts(spark, sample_dir), "page_id")
    for page_id, row in collect_by_id(
        read_table(spark, sample_dir, "pages"), "page_id"
    ).items():
        article = "".join(re.findall("(?s)<article>(.*)</article>", row["html"] or ""))
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert actual[page_id]["text"] == "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a&amp;b &#233; &lt;p&gt;\n\t<B>un</B>done<br>1 < 2",
            "a&b é <p> undone 1 < 2",
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<nav>no</nav><article></article><footer>no</footer>", ""),
        (
            "<header>no</header><article><header><h1>T</h1></header><p>x</article>",
            "T\n\nx",
        ),
        (
            "<article><p>x<div class='ad-slot'>no</div><ul><li>y<li>z</ul></article>",
            "x\n\ny\n\nz",
        ),
        ("<article><p>x</p><article>a reply</article><form>no</form><p hidden>no", "x"),
        ("<form><div class=has-sidebar><h1>T</h1><p>x</p></div></form>", "T\n\nx"),
        (
            "<main><section><p>long text</section><section><p>x</section></main>",
            "long text\n\nx",
        ),
        (
            "<h1>T</h1><div class=k><p>text</p><p><a href=x>link</a></p></div>",
            "T\n\ntext\n\nlink",
        ),
        ("</div></p>stray<script>never closed", "stray"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="long references"
        ),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert extract_main_text(parse_page(html), Template()) == text


def test_classes_must_be_ordered_and_nested():
    classes = [[1, 2, ~2, ~1], [3, ~3]]
    outer = (1, None, True)
    assert compute_class_nesting([1, 3, 9, ~3, 3, ~3, 2, ~2, ~1], classes) == [
        outer,
        (3, 1, True),
    ]
    assert compute_class_nesting([1, 3, 2, ~2, ~3, ~1], classes) == [
        outer,
        (3, 1, False),
    ]
    assert compute_class_nesting([1, ~1, 2, ~2], classes) == [(1, None, False)]


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(10_000)]
    rows = [
        (1, None, "<p>😀"),
        (2, "http://a/", None),
        (None, "::", ""),
        (4, "b", "<p>".join(paragraphs)),
    ]
    rows += [(3, "http://a/", "<p>same")] * 5
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "7 host", "8 template", "9 text"
    )
    long_text = "\n\n".join(paragraphs)
    expected = [(1, "😀"), (2, ""), (None, ""), (4, long_text), *[(3, "same")] * 5]
    assert_rows(
        with_main_text(pages).select("page_id", "text", "n_chars", "host", "template"),
        *((page_id, text, len(text), 7, 8) for page_id, text in expected),
    )
    assert with_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
