"""Tests for wrapper inference and main text extraction on synthetic sites."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tripflow.llm import wrappers
from tripflow.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from tripflow.llm.html_tokens import parse_page

PAGE_SCHEMA = "page_id long, url string, html string"


def infer_wrapper(*pages):
    return reduce(
        wrappers.generalise, (wrappers.build_page_wrapper(parse_page(p)) for p in pages)
    )


def extract_single_page(html):
    return extract_page_text(
        parse_page(html), wrappers.from_json(wrappers.to_json(infer_wrapper(html)))
    )


def make_unmarked_page(page_id, paragraphs):
    """Build a page with no semantic tags, classes or ids to identify its sections."""
    menu = "".join(
        f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(3 + page_id % 4)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:])
    return (
        f"<div><ul>{menu}</ul></div><div>{generate_text(('advert', page_id), 25)}</div>"
        f"<div><h1>{paragraphs[0]}</h1>{body}<div>Thanks for reading!</div></div>"
        f"<div><h4>About us</h4><p>{generate_text('about', 900)}</p></div>"
    )


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>#slot</h1><p>#fixed</p>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#fixed</h1>)?<p>#slot</p>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#slot</li>)+</ul>"),
        (["<p>a<p>b", "<p>a<p>c"], "<p>#fixed</p><p>#slot</p>"),
        (["", "<p>a<p>b"], "(<p>#slot</p>)*"),
        (["<dt>k<dd>1", "<dt>k<dd>2" * 3], "((<dt>#fixed</dt>)*(<dd>#slot</dd>)*)+"),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repetitions(pages, expected):
    assert wrappers.expression(infer_wrapper(*pages)) == f"<page>{expected}</page>"


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a&amp;b &#x1F642;\n\t<i>it</i>alic&nbsp;x<br>y<p>1 < 2",
            "a&b 🙂 italic x\ny\n1 < 2",
        ),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>x --><P title='a>b'>ok<style>p{",
            "ok",
        ),
        ("<p>one <button><b>Click</b></button><span class=ad>Buy</span>two", "one two"),
        ("<nav>menu</nav><footer>legal</footer><div hidden>x</div>", ""),
        (
            "<div class='with-sidebar'><h1>Head</h1><p>The body</p><aside>more",
            "Head\nThe body",
        ),
        (
            "<article><p>short</article><div id=comments><article><p>" + "long " * 99,
            "short",
        ),
        (
            "<p><a href=x>a link</a><p>more text<ul><li><a href=y>menu</a>",
            "a link\nmore text",
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<h2>a</h2><p>b" * 3000, "\n".join(["a", "b"] * 3000)),
        ("just text &#" + "9" * 5000, "just text �"),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page(html, text):
    assert extract_single_page(html) == text


HTML_FRAGMENTS = st.sampled_from(
    "<p> </p> <div> </div> <li> <td> <br> <nav> <svg> </svg> < a b".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(HTML_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4)
)
def test_strips_markup_from_malformed_html(pages):
    wrapper = infer_wrapper(*pages)
    assert all(
        ">" not in extract_page_text(parse_page(page), wrapper) for page in pages
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=c1>{menu}</div><div class=c2>{advert}</div><div class=c3>{title}{body}</div>"
        "<div class=c4><h3>Your say</h3>{comments}</div><div class=c5><p>{legal}</div>",
        "<table><tr><td colspan=2>{legal}<tr><td>{menu}<td>{title}{body}<td>{advert}</table>",
        "<div>{menu}{title}<div>{body}</div><div><h3>Your say</h3>{comments}</div><p>{legal}</div>",
        "<header><h1>Site</h1></header><main><article><header>{title}<p>By someone</header>{body}"
        "<footer>Tags</footer></article><section>{comments}</section></main><p>{advert}",
        "<form><div id=p-{number}>{title}{body}</div><div>{teasers}</div><input></form>",
    ],
    ids=[
        "opaque names",
        "table",
        "comments beside the body",
        "semantic",
        "form around all",
    ],
)
def test_extracts_articles_across_layouts(layout):
    def render_page(page_id, title, *paragraphs):
        comments = [
            generate_text((page_id, "remark", n), 70) for n in range(page_id % 7)
        ]
        return layout.format(
            number=page_id,
            title=f"<h1>{title}</h1>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu="<ul>"
            + f"<li><a href=x>{generate_text(page_id, 2)}</a>" * (3 + page_id % 3)
            + "</ul>",
            comments="".join(
                f"<div><b>{text[:6]}</b><p>{text}</p></div>" for text in comments
            ),
            teasers="".join(f"<h3><a href=x>{text[:50]}</a></h3>" for text in comments),
            advert=generate_text(("advert", page_id), 20),
            legal=generate_text("legal", 150),
        )

    articles = [
        [generate_text(n, 6), *(generate_text((n, k), 50) for k in range(1 + n % 4))]
        for n in range(12)
    ]
    pages = [render_page(page_id, *article) for page_id, article in enumerate(articles)]
    wrapper = infer_wrapper(*pages)
    assert [
        extract_page_text(parse_page(html), wrapper).split("\n") for html in pages
    ] == articles


def test_compacted_wrapper_stays_small_for_dissimilar_pages():
    pages = [
        f"<div class=x{generate_text(n, 5).replace(' ', '')}>a</div><p>{n}"
        for n in range(600)
    ]
    full_wrapper = infer_wrapper(*pages)
    compacted_wrapper = wrappers.compacted(full_wrapper)
    assert (
        wrappers.expression(compacted_wrapper)
        == "<page>(<...></...>)?<p>#slot</p></page>"
    )
    for page in map(parse_page, pages):
        assert extract_page_text(page, compacted_wrapper) == extract_page_text(
            page, full_wrapper
        )


@pytest.mark.parametrize(
    "entry",
    ["<li><a href='/{0}'>{1}</a>", "<li class={1}><a href='/{0}'>{1}</a>"],
    ids=["like entries", "entries with names of their own"],
)
def test_aligns_unmarked_layout_after_long_menu(spark, entry):
    menu = "".join(
        entry.format(n, generate_text(n, 5).replace(" ", "")) for n in range(600)
    )
    articles = [
        [generate_text((n, part), 80) for part in range(2 + n % 3)] for n in range(12)
    ]
    rows = [
        (
            n,
            f"https://a.example/{n}",
            f"<ul>{menu}</ul>{make_unmarked_page(n, article)}",
        )
        for n, article in enumerate(articles)
    ]
    actual = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == [(n, "\n".join(article)) for n, article in enumerate(articles)]


def test_wrapper_collapses_menus_and_boilerplate(spark):
    html = f"<nav>{'<p>a' * 600}</nav><ul>{'<li><a href=x>b</a>' * 600}</ul><p>"
    pages = spark.createDataFrame(
        [(n, "a.example", f"{html}{n}") for n in range(3)], PAGE_SCHEMA
    )
    actual = wrappers.expression(
        wrappers.from_json(infer_wrappers(pages).first().wrapper)
    )
    assert actual == "<page><nav></nav><ul>(<li>#fixed</li>)+</ul><p>#slot</p></page>"


def test_site_wrapper_extracts_article_when_single_page_extraction_fails(spark):
    articles = [
        [generate_text((n, part), 80) for part in range(2 + n % 3)] for n in range(90)
    ]
    articles.append(["Tiny", "Shorter than the advert."])
    rows = [
        (n, f"HTTP://u@A.example:80/{n}", make_unmarked_page(n, a))
        for n, a in enumerate(articles)
    ]
    expected = [(n, "\n".join(article)) for n, article in enumerate(articles)]
    assert extract_single_page(rows[0][2]) != expected[0][1]

    mirror_template = "<p>One article.</p><div class=ad>{}</div>"
    edge_case_rows = [
        (-n, "https://mirror.example", mirror_template.format(n)) for n in (3, 4, 5)
    ]
    edge_case_rows += [
        (None, None, "<p>No address"),
        (-9, "::", None),
        *[(-1, "x", "")] * 2,
    ]
    expected[:0] = [
        (None, "No address"),
        (-9, ""),
        *((-n, "One article.") for n in (5, 4, 3)),
    ]
    expected[5:5] = [(-1, "")] * 2
    pages = with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, PAGE_SCHEMA)
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected
