import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.llm import queries
from tillbook.llm.html_extraction import (
    extract_main_text,
    infer_wrapper,
    infer_wrappers,
    main_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article(n):
    return [
        generate_text(n, 5),
        *(generate_text(100 * n + k, 20 + 7 * k) for k in range(2 + n % 4)),
    ]


def make_links(n, count):
    return "".join(
        f'<li><a href="/{k}">{generate_text(n + k, 2)}</a>' for k in range(count)
    )


def marked_up(n):
    """Build a synthetic page with semantic tags and descriptive class and id attributes."""
    title, *paragraphs = make_article(n)
    body = '<div class="ad-slot">Buy now</div>'.join(
        f"<p>{text}</p>" for text in paragraphs
    )
    comments = (
        f'<article class="comment"><p>{generate_text(n + 7, 400)}</p></article>'
        * (n % 3)
    )
    return f"""<html><head><title>{title}</title><script>a="</p>"</script></head><body>
        <div id="cookieNotice">We use cookies</div>
        <header><h1>Site</h1><nav>{make_links(n, 4)}</nav></header>
        <div class="page has-sidebar"><main><article><header><h1>{title}</h1></header>{body}
        <footer>Filed under {n}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{generate_text(n + 9, 300)}</p></aside></div><form>Mail <button>Go</button></form>"""


def anonymous(n):
    """Build a synthetic page of plain divs, with long boilerplate text and an optional banner."""
    title, *paragraphs = make_article(n)
    body = f"<p>{paragraphs[0]}<div>Subscribe today</div>" + "".join(
        f"<p>{t}" for t in paragraphs[1:]
    )
    replies = "".join(
        f"<div><h4>Reader {k}</h4><p>{generate_text(n * k + 3, 15)}</p></div>"
        for k in range(n % 4)
    )
    return f"""<div><ul>{make_links(n, 3 + n % 2)}</ul></div>{"<div>Sale</div>" * (n % 2)}
        <div><div><h1>{title}</h1>{body}<ul>{make_links(n, 2)}</ul></div><div>{replies}</div></div>
        <div><p>{generate_text(0, 500, "south")}</p></div>"""


def tabular(n):
    """Build a synthetic page laid out as a table inside a form."""
    title, *paragraphs = make_article(n)
    return f"""<form><table><tr><td><ul>{make_links(n, 5)}</ul>
        <td><h1>{title}</h1>{"<br><br>".join(paragraphs)}
        <tr><td>All rights reserved</table></form>"""


def extract_single_page(page):
    return main_text(page, infer_wrapper([page]))


def test_wrapper_infers_text_slots_repeats_and_optional_elements():
    pages = [
        "<div class=a>x</div><div class=b>1</div><div class=c>2</div><ul><li>p<li>q</ul>",
        "<div class=b>1</div><div class=c>2</div><ul><li>r</ul>",
    ]
    assert str(infer_wrapper(pages)) == (
        "(<div.a>#text</div>)?<div.b>#text</div><div.c>#text</div>(<ul>(<li>#text</li>)+</ul>)+"
    )
    pairs = ["<div class=q>?</div><div class=a>!</div>" * count for count in (2, 3)]
    assert str(infer_wrapper(pairs)) == "(<div.q>#text</div><div.a>#text</div>)+"


@pytest.mark.parametrize("site", [marked_up, anonymous, tabular])
def test_wrapper_generalizes_to_unseen_pages(site):
    wrapper = infer_wrapper([site(n) for n in range(1, 9)])
    for n in range(1, 25):
        assert main_text(site(n), wrapper).split("\n") == make_article(n)


def test_preserves_content_of_mismatched_and_duplicate_pages():
    wrapper = infer_wrapper([anonymous(n) for n in range(1, 9)])
    assert (
        main_text(marked_up(5), wrapper)
        == extract_single_page(marked_up(5))
        == "\n".join(make_article(5))
    )
    near_duplicates = [f"{marked_up(5)}<footer>{n}</footer>" for n in range(9)]
    assert main_text(near_duplicates[0], infer_wrapper(near_duplicates)) == "\n".join(
        make_article(5)
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p> a\n &amp;lt; <b>b</b>c&#233;<p>d &lt;i&gt;<br>e</article>",
            "a &lt; bcé\nd <i>\ne",
        ),
        ("<P title='>'>1 < 2<!-- <p>no --><style>p{}</style></P><p hidden>no", "1 < 2"),
        (
            '<p>see <a href="x">this page</a><span class="ad">no</span>.',
            "see this page.",
        ),
        (
            '<div class=post-header><h1>T</h1>by me</div><h2 id="related">R</h2>x',
            "T\nR\nx",
        ),
        (f"<article><h1>T</h1>short</article><div><p>{'long ' * 99}</div>", "T\nshort"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav><script>never closed", ""),
        ("<div>" * 3_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "not_tags",
        "inline",
        "headings",
        "landmark",
        "plain",
        "none",
        "deep",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_single_page(page) == text


@pytest.mark.parametrize("depth", [63, 70, 3_000])
@pytest.mark.parametrize("site", [marked_up, anonymous, tabular])
def test_nesting_depth_does_not_affect_extraction(site, depth):
    pages = {n: "<div>" * depth + site(n) for n in range(1, 9)}
    wrapper = infer_wrapper(list(pages.values()))
    for n, page in pages.items():
        assert main_text(page, wrapper).split("\n") == make_article(n)


@pytest.mark.parametrize("unclosed", ["<div>no", "<div class=comment>no"])
def test_drops_unclosed_elements_inside_deeply_nested_boilerplate(unclosed):
    page = f"{'<div>' * 100}<h1>T</h1><p>one</p><aside>{unclosed * 3_000}</aside><p>two</p>"
    assert extract_single_page(page) == "T\none\ntwo"


LONG = generate_text(1, 200)
SHORT = generate_text(2, 30)
SECTIONS = ("intro", "discussion", "side-effects", "binary-search", "cookies")


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<form><nav>Home</nav><h1>T</h1><p>Brief.</p></form>", ["T", "Brief."]),
        (f"<form><div><p>{SHORT}</p></div></form>", [SHORT]),
        (f"<div>{LONG}</div><div>{SHORT}</div>", [LONG, SHORT]),
        (
            f"<h1>T</h1><div><p>{LONG}</div><div class=note>{SHORT}</div>",
            ["T", LONG, SHORT],
        ),
        (
            "<article>"
            + "".join(f"<section id={n}><p>On {n}</section>" for n in SECTIONS),
            [f"On {n}" for n in SECTIONS],
        ),
        (
            f"""<form><div class="content-sidebar-wrap"><main><article><h2>T</h2><p>{SHORT}
            </article></main><div class=sidebar><p>{LONG}</div></div></form>""",
            ["T", SHORT],
        ),
        (
            "<article><h1>T</h1><ul><li><a href=t>Top</a></ul><p>one<ul><li><a href=x>Book</a></ul>"
            "<p>two<ul><li><a href=y>Next</a></ul>",
            ["T", "one", "Book", "two"],
        ),
        (
            f"<div><p>{SHORT}</div><div id=comments><article>{LONG}</article></div>",
            [SHORT],
        ),
        (
            f"<h1>T</h1><p>one<div id=main-sidebar>{LONG}</div><form>{LONG}</form>",
            ["T", "one"],
        ),
        (f"<div><h1>T</h1><p>one</div><div class=side><p>{LONG}</div>", ["T", "one"]),
        ("<article><header><h2>T</h2>by me</header><p>one", ["T", "one"]),
    ],
    ids="form bare_form closing note ids wrapped links comments boxes side subtitle".split(),
)
def test_extracts_full_article_regardless_of_markup(page, blocks):
    assert extract_single_page(page).split("\n") == blocks


def test_infers_template_from_two_pages():
    wrapper = infer_wrapper([anonymous(1), anonymous(2)])
    assert main_text(anonymous(2), wrapper).split("\n") == make_article(2)


def test_page_specific_ids_do_not_grow_wrapper():
    def make_page(n):
        slugs = [
            generate_text(n + k, 3).replace(" ", "-")
            for k in (0, 10**4, 10**5, 10**6, 10**7)
        ]
        title, *paragraphs = make_article(n)
        body = (
            f"<section id={s}><p id=p-{s}>{t}</section>"
            for s, t in zip(slugs, paragraphs)
        )
        return f"<nav>Home</nav><article class=post id={slugs[0]}><h1>{title}</h1>{''.join(body)}"

    wrapper = infer_wrapper([make_page(n) for n in range(800)])
    assert len(str(wrapper)) < 2_000 and "<article.post>" in str(wrapper)
    assert all(
        main_text(make_page(n), wrapper).split("\n") == make_article(n)
        for n in range(790, 810)
    )


def test_collapses_repeated_groups_of_any_length():
    group = "".join(f"<div class={name}>x</div>" for name in "abacdefgh")
    assert str(infer_wrapper([group * 2, group * 3])) == f"({infer_wrapper([group])})+"


TAGS = "div p ul li h1 article nav td table a span b".split()
HTML_FRAGMENTS = [
    *(f"<{t}>" for t in TAGS),
    *(f"</{t}>" for t in TAGS),
    "<div class=x>",
    "<a href=x>",
    "<",
    *"tuv",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(pages):
    text = main_text(pages[0], infer_wrapper(pages[1:]))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_edge_cases_and_host_skew(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    long_article = [generate_text(n, 10) for n in range(10_000)]
    rows = [
        (n, f"https://Hot.example:80/{n}", anonymous(n), make_article(n))
        for n in range(1, 90)
    ]
    rows += [
        (100, None, marked_up(3), make_article(3)),
        (None, "no url", "", []),
        (101, "//b/", None, []),
    ]
    rows += [
        (
            102,
            "http://c.example",
            "<p>".join(["<article>", *long_article]),
            long_article,
        ),
        rows[0],
    ]
    pages = documents(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    assert collect_multiset(extract_main_text(pages)) == collect_multiset(
        (n, url, "\n".join(text)) for n, url, _, text in rows
    )
    assert set(collect_tuples(infer_wrappers(pages), "host")) == {
        ("hot.example",),
        ("b",),
        ("c.example",),
    }


def test_learns_rare_layout_on_large_host(spark):
    sites = {n: anonymous if n % 199 == 0 else marked_up for n in range(1, 601)}
    pages = documents(
        spark,
        [(n, "//hot.example", site(n)) for n, site in sites.items()],
        PAGES_SCHEMA,
    )
    expected = collect_multiset((n, "\n".join(make_article(n))) for n in sites)
    assert collect_multiset(extract_main_text(pages), "page_id", "text") == expected


def test_wrapper_covers_every_layout_regardless_of_partitioning(spark):
    names = [f"x-{a}{b}" for a in "abcdefghijkl" for b in "abcdefghijkl"]
    rows = [(None, "//hot.example", f"<{name}>{name}</{name}>") for name in names]
    pages = documents(spark, rows, PAGES_SCHEMA)
    [wrapper_row] = collect_records(infer_wrappers(pages))
    assert sorted(re.findall(r"<(x-\w+)", wrapper_row["expression"])) == names
    assert collect_records(infer_wrappers(pages.repartition(5))) == [wrapper_row]


def test_duplicate_articles_on_large_host_are_not_treated_as_boilerplate(spark):
    rows = [
        (n, "//a", f"{anonymous(n // 2)}<footer>{n}</footer>") for n in range(2, 202)
    ]
    result_df = extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    assert collect_multiset(result_df, "page_id", "text") == collect_multiset(
        (n, "\n".join(make_article(n // 2))) for n, *_ in rows
    )


def test_empty_input(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(raw).split())
            for raw in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = collect_records(queries.read_table(spark, sample_dir, "pages"))
    assert collect_multiset(queries.page_texts(spark, sample_dir)) == collect_multiset(
        map(build_expected_row, pages)
    )


def test_decodes_character_references_with_thousands_of_digits():
    page = f"<p title='&#{'7' * 5000};'>&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000};</p>"
    assert main_text(page, infer_wrapper([page])) == "A \ufffd \ufffd"
