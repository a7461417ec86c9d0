import html
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattloom.llm import dom, queries, wrappers
from wattloom.llm.html_extraction import extract_main_text

LEGAL_TEXT = prose(999, 300)

# These layouts have no semantic tags or class names, and more boilerplate than article text.
LAYOUTS = {
    "boxes": "<div class=a><a href=/>Home</a><a href=/x>{other}</a></div><div class=b><div class=c>"
    "<h1>{title}</h1>{body}<div class=e>Tell your friends</div></div><div class=d>{other}</div>"
    f"</div><div class=f><p>{LEGAL_TEXT}</p></div>",
    "bare": f"<div><p>{LEGAL_TEXT}</p></div><div><div><h1>{{title}}</h1></div><div>{{body}}"
    "<p>Tell your friends</p></div></div><div>{other}</div>",
    "table": "<table><tr><td><a href=/>Home</a><br><a href=/x>{other}</a><td><h1>{title}</h1>{body}"
    f"<tr><td>{LEGAL_TEXT}</table>",
}

# Blocks around and inside the article that vary per page, so they are not part of the template.
VARYING_PARTS = {
    "numbered classes": "<div class=c1><h1>{title}</h1>{body}</div><div class=c2><p>{other}</div>",
    "optional box": "{optional}<div><h1>{title}</h1>{body}</div><div><h3>More</h3><p>{other}</div>",
    "long thread": "<div class=a><h1>{title}</h1>{body}</div><div class=b>{thread}</div>",
    "titled thread": "<div><h1>{title}</h1>{body}</div><div><h3>On {title}</h3>{thread}</div>",
    "captioned thread": "<article><h1>{title}</h1>{body}<div><h2>{seed} Comments</h2>{thread}",
    "thread and no h1": "<div><h2>{title}</h2>{body}</div><div><h3>Kommentare</h3>{thread}</div>",
    "nested article": "<article><h1>{title}</h1>{body}<article><p>{other}</article></article>",
    "captioned advert": "<div><h1>{title}</h1><div><b>Advertisement</b><p>{other}</div>{body}",
    "linked advert": "<div><h1>{title}</h1><div><a href=/buy>{other}</a></div>{body}</div>",
    "modifier class": "<div class='post has-comments'><h1>{title}</h1>{body}</div>"
    "<div class=comments>{thread}</div>",
    "modifier frame": "<div class=with-sidebar><div><h2>{title}</h2>{body}</div><aside>{other}",
}


def article(seed):
    return [
        prose(seed, 4),
        *(prose(100 * seed + n, 25) for n in range(1, 3 + seed % 4)),
    ]


def page(layout, seed):
    title, *paragraphs = article(seed)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = [prose(1_000 * seed + n, 40) for n in range(20 + seed)]
    return (LAYOUTS | VARYING_PARTS)[layout].format(
        seed=seed,
        title=title,
        body=body,
        other=prose(seed + 700, 3),
        optional=f"<div><p>{prose(seed + 800, 9)}</div>" * (seed % 2),
        thread="".join(f"<div><b>{text[:8]}</b><p>{text}</div>" for text in comments),
    )


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def extract(markup, *other_pages):
    wrapper = wrappers.induce_wrapper(map(dom.parse, [markup, *other_pages]))
    return wrappers.main_text(
        wrappers.Pattern.from_json(wrapper.to_json()), dom.parse(markup)
    )


def test_induces_one_wrapper_per_host(without_broadcast):
    rows = [
        (n, f"//{name}.example/{n}", page(name, n))
        for name in LAYOUTS
        for n in range(1, 90)
    ]
    edge_case_rows = [
        (None, None, None),
        (1, "::", ""),
        (2, None, "<p>x"),
        (2, None, "<p>x"),
    ]
    expected = Counter((n, url, "\n".join(article(n))) for n, url, _ in rows)
    expected.update([(None, None, ""), (1, "::", ""), (2, None, "x"), (2, None, "x")])
    result = extract_main_text(pages(without_broadcast, rows + edge_case_rows))
    assert collect_multiset(result) == {
        (*row, len(row[2])): n for row, n in expected.items()
    }


def test_removes_boilerplate_from_rare_layouts_of_large_host(spark):
    layouts = ["boxes"] * 400 + ["bare"] * 4 + ["table"] * 3
    rows = [
        (n, f"//one.example/{n}", page(layout, n))
        for n, layout in enumerate(layouts, 1)
    ]
    result = collect_multiset(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert result == Counter((n, "\n".join(article(n))) for n, _, _ in rows)


def test_outlier_page_does_not_widen_content_slot():
    site_pages = [page("numbered classes", n) for n in range(1, 100)]
    assert extract(
        *site_pages, page("numbered classes", 100) + "<p>stray"
    ) == "\n".join(article(1))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_detects_template_from_three_pages_but_not_one(layout):
    assert extract(page(layout, 1)) != "\n".join(article(1))
    assert extract(*(page(layout, n) for n in (1, 2, 3))) == "\n".join(article(1))


@pytest.mark.parametrize("layout", VARYING_PARTS)
def test_excludes_varying_comments_and_ads_from_unseen_pages(layout):
    induced = wrappers.induce_wrapper(dom.parse(page(layout, n)) for n in range(1, 9))
    wrapper = wrappers.Pattern.from_json(induced.to_json())
    for n in range(1, 25):
        assert wrappers.main_text(wrapper, dom.parse(page(layout, n))) == "\n".join(
            article(n)
        )


def test_sections_after_intro_are_not_classified_as_comments():
    def make_blocks(seed):
        return [prose(10 * seed + n, 60 if n % 2 and n > 1 else 4) for n in range(8)]

    layout = (
        "<div class=a><h1>{}</h1><p>{}</div><div class=b>"
        + "<div><h2>{}</h2><p>{}</div>" * 3
    )
    text = extract(*(layout.format(*make_blocks(seed)) for seed in (1, 2, 3)))
    assert text.startswith(make_blocks(1)[0]) and text.endswith(
        "\n".join(make_blocks(1)[2:])
    )


def test_article_on_duplicate_pages_is_not_treated_as_boilerplate():
    duplicates = [
        f"<nav>{n}</nav><article><h1>Title</h1><p>Body</p></article>" for n in range(5)
    ]
    assert extract(*duplicates) == "Title\nBody"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;\n b&nbsp;&#233;<b>c</b> &lt;p&gt; 1 < 2<p>d<br>e",
            "a & b éc <p> 1 < 2\nd\ne",
        ),
        (
            '<script>a="</p>"</script><!-- <p>x --><p title="a>b">kept</p><style>p{}',
            "kept",
        ),
        (
            "<main><p>a<button>Buy</button></p><form><p>b</p></form><p hidden>c</main>",
            "a",
        ),
        (
            "<article><p>a</p><div class='user-comments'><p>a long remark</p></div></article>",
            "a",
        ),
        (
            "<article><header><h1>t</h1></header><ul><li>a<li>b</ul></article>",
            "t\na\nb",
        ),
        (
            "<header><h1>Site</h1></header><form><h1>t</h1><p>the page</p></form>",
            "t\nthe page",
        ),
        ("<article><p>a</p><h2>Comments</h2><p>b</p></article>", "a\nComments\nb"),
        ("<article><h1>t</h1><article><p>a</p></article></article>", "t\na"),
        (
            "<div><section><p>a long part</p></section><section><p>b</section>",
            "a long part\nb",
        ),
        (
            "<article><p><a href=/>a</a></p><ul><li><a href=/>b</a><li><a href=/>c</a></ul>",
            "a",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract(markup) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    long_pages = ["".join(f"<p>{k} {n}" for n in range(20_000)) for k in range(2)]
    assert extract(*long_pages).count("\n") == 19_999
    assert extract("<div>" * 5_000 + "deep", "<div>" * 5_000 + "other") == "deep"


def test_removes_boilerplate_from_middle_of_long_article():
    def make_blocks(seed):
        return [prose(1_000 * seed + n, 8) for n in range(100 + 10 * seed)]

    def make_markup(seed):
        blocks = make_blocks(seed)
        blocks.insert(50 + seed, "Tell your friends")
        return "<article>" + "".join(f"<p>{block}</p>" for block in blocks)

    assert extract(*map(make_markup, (1, 2, 3))) == "\n".join(make_blocks(1))


@pytest.mark.parametrize("n_boxes", [1, 201])
def test_aligns_nodes_in_middle_of_long_child_list(n_boxes):
    def make_outline(n):
        filler = "<div>text</div>" * (n // 2)
        return wrappers.summarise(
            dom.parse(f"{filler}<main>text</main>{filler}")
        ).outline

    pairs = [
        (i, j)
        for i, j, _ in wrappers.align(make_outline(n_boxes), make_outline(301))[1]
    ]
    assert len(pairs) == n_boxes and (n_boxes // 2, 150) in pairs


FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <li> <td> <nav> <article> <a <!-- --> <script> ' > & x y"
).split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_handles_malformed_html(site_pages):
    assert all(line == line.strip() for line in extract(*site_pages).split("\n"))


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(extract_main_text(pages(spark, [])))


def test_query_extracts_article_text_from_each_page(spark, medium_data):
    expected = Counter()
    for page_id, markup in read_stored_rows(medium_data, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id, "\n".join(filter(None, lines))] += 1
    assert (
        collect_multiset(queries.page_texts(spark, medium_data), "page_id", "text")
        == expected
    )
