"""Test article extraction on synthetic sites without semantic markup and on edge-case pages."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_clashing_columns
from tillworks.llm import queries
from tillworks.llm.html_extraction import infer_templates, extract_articles
from tillworks.llm.kernels.html_outline import outline
from tillworks.llm.kernels.page_templates import (
    TokenClass,
    extract_main_text,
    _resolve_template_classes,
)

PAGE_SCHEMA = "page_id long, url string, html string"
MARKUP_PARTS = [
    *"< > </ /> <p> </p> <b> </b> <li> <td> <tr> </div> <div> <nav> <a> ' = x <!--".split(),
    "<b hidden>",
]
LEGAL_BOILERPLATE = (
    "All rights are reserved and nothing on this site is advice of any kind. " * 12
)

# Synthetic page layouts. Only the last one uses semantic tags and class names.
LAYOUTS = {
    "boxes.example": (
        "<div class=ka>{links}</div><div class=kb>{advert}</div><div class=kc><h1>{title}</h1><div class=kd>{body}"
        "<p>Thank you for reading us.</p><div class=zz><b>Your say</b>{comments}</div></div></div>"
        "<div class=kk>{legal}</div>"
    ),
    "tables.example": (
        "<table><tr class=a><td>{legal}<tr class=b><td class=l>{links}<td class=m><h1>{title}</h1>{body}"
        "<td class=r>{advert}</table><div class=c>{comments}</div>"
    ),
    "named.example": (
        "<form><header>{advert}</header><div class='page has-sidebar'><article><h1>{title}</h1>{body}"
        "<div class=share-bar>{advert}</div><section id=comments>{comments}</section></article>"
        "<aside>{legal}</aside></div></form>"
    ),
}


def generate_page(rng, layout):
    title = prose(rng, 5)
    comment_template = "<div class=e><div class=f>{}</div><p>{}</div>"
    paragraphs = [prose(rng, rng.randrange(3, 90)) for _ in range(rng.randrange(1, 6))]
    comments = (
        comment_template.format(prose(rng, 2), prose(rng, 25))
        for _ in range(rng.randrange(4))
    )
    page = layout.format(
        links="".join(f"<li><a href=/{i}>{prose(rng, 2)}</a>" for i in range(8)),
        advert=f"Offer {rng.randrange(6)}: " + "buy this fine product today " * 8,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        comments="".join(comments),
        legal=LEGAL_BOILERPLATE,
    )
    return f"<html><body>{page}</body></html>", " ".join([title, *paragraphs])


def test_templates_recover_articles_missed_by_single_page_extraction(spark):
    rng = random.Random(14)
    pages = [
        (f"https://{host}/{i}", *generate_page(rng, LAYOUTS[host]))
        for host in LAYOUTS
        for i in range(40)
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    assert {row.url: row.text for row in extract_articles(pages_df).collect()} == {
        url: text for url, _, text in pages
    }
    assert (
        sum(extract_main_text(outline(page), ()) == text for _, page, text in pages)
        < 70
    )


def layout_with_renamed_classes(prefix):
    """Return the ``boxes.example`` layout with ``prefix`` prepended to each CSS class name."""
    return LAYOUTS["boxes.example"].replace("class=", f"class={prefix}")


def make_single_host_df(spark, pages):
    rows = [
        (page_id, f"https://large.example/{page_id}", page)
        for page_id, (page, _) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def find_extraction_mismatches(spark, pages):
    actual = dict(
        extract_articles(make_single_host_df(spark, pages))
        .select("page_id", "text")
        .collect()
    )
    return [
        page_id for page_id, (_, text) in enumerate(pages) if actual[page_id] != text
    ]


def test_infers_template_per_layout_on_host_with_many_duplicates(spark):
    rng = random.Random(19)
    pages = [
        generate_page(rng, layout_with_renamed_classes(prefix))
        for prefix in "uvwxyz"
        for _ in range(40)
    ]
    assert find_extraction_mismatches(spark, pages + pages[:1] * 500) == []


def test_infers_template_for_rare_layout(spark):
    rng = random.Random(20)
    layouts = [LAYOUTS["named.example"]] * 300 + [
        LAYOUTS["boxes.example"].replace("{advert}", "")
    ] * 3
    assert (
        find_extraction_mismatches(
            spark, [generate_page(rng, layout) for layout in layouts]
        )
        == []
    )


def test_shared_article_text_is_not_treated_as_boilerplate(spark):
    rng = random.Random(21)
    layout = LAYOUTS["boxes.example"]
    pages = [generate_page(rng, layout) for _ in range(100)]
    for tag, count in [("blockquote", 2), ("pre", 1)]:
        pages_with_quote = (
            generate_page(rng, layout.replace("{body}", f"{{body}}<{tag}>Q</{tag}>"))
            for _ in range(count)
        )
        pages += [(page, f"{text} Q") for page, text in pages_with_quote]
    story = prose(rng, 150)
    originals = [
        pages[-1],
        (f"<body><div class=own><h1>T</h1><p>{story}</div></body>", f"T {story}"),
    ]
    for page, text in originals:
        pages += [
            (page.replace("</body>", f"<div class=seen>Seen {i} times</div>"), text)
            for i in range(20)
        ]
    assert find_extraction_mismatches(spark, pages) == []


def test_boilerplate_only_page_yields_empty_text(spark):
    rng = random.Random(22)
    base_layout = (
        "<div class=ka>{links}</div><div class=kc>%s</div><div class=kk>{legal}</div>"
    )
    pages = [
        generate_page(rng, base_layout % "<h1>{title}</h1>{body}") for _ in range(20)
    ]
    assert (
        find_extraction_mismatches(
            spark,
            pages + [(generate_page(rng, base_layout % "")[0], "") for _ in range(3)],
        )
        == []
    )


def test_template_size_does_not_grow_with_host_layout_count(spark):
    rng = random.Random(23)
    pages = [
        generate_page(rng, layout_with_renamed_classes("x" * length))
        for length in range(50)
        for _ in range(3)
    ]
    templates = infer_templates(make_single_host_df(spark, pages)).collect()
    sizes = [
        sum(len(token_class.tokens) for token_class in template.classes)
        for template in templates
    ]
    assert len(sizes) == len(pages) and max(sizes) <= max(
        len(outline(page)) for page, _ in pages
    )


def test_extracts_sample_articles(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample('sf0.01')}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_articles(spark, sample("sf0.01")).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text < 3 &amp;lt; &#x1F642; &eacute;", "plain text < 3 &lt; 🙂 é"),
        ("<p>in<B>line</b> one<br>two<p>three</p></p></div>", "inline one two three"),
        (
            '<script>x="</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<article><p>a <span class=ad>no</span> b<p hidden>no<ul><li>c<li>d</ul><table><tr><td>e<td>f",
            "a b c d e f",
        ),
        (
            "<article><p>a <a href=x>b</a><p><a href=y>c</a><svg/><p>d</article><p>outside",
            "a b c d",
        ),
        (
            "<main><h1>T</h1><div><section><h2>A</h2><p>a</section><section><p>b</section></div></main>",
            "T A a b",
        ),
        ("no such &#" + "9" * 5000 + "; character", "no such \ufffd character"),
        (
            "<div class=sidebar-left><article class=comments-open><h1>T</h1><p>a<div class=comments><p>no",
            "T a",
        ),
        ("<b><p>mis</b>nested</p>", "misnested"),
        (
            "<nav>menu</nav><article></article><div>elsewhere</div><footer>foot</footer>",
            "",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        (
            "<header><h1>Site</h1></header><article><header><div><h1>T</h1></div><p>by me</header><p>a",
            "T a",
        ),
        (
            "<article><p>a<div class=comments><header><h1>no</h1></header></div><header hidden><h1>no",
            "a",
        ),
        (
            "<article><h2 id=related-work>A</h2><p>a<h2 class=section-header>B</h2><h2 class=comments>no",
            "A a B",
        ),
        (
            "<article><pre><code>x = 1 <span class=comment># one</span></code></pre><p class=comment>no",
            "x = 1 # one",
        ),
        (
            "<article><p class=hasSidebar>a<p class=userComments>no<p id=sideBar>no<p><video>no player</video>b",
            "a b",
        ),
    ],
    ids=range(17),
)
def test_extracts_main_text_without_template(page, text):
    assert extract_main_text(outline(page), ()) == text


@given(st.lists(st.sampled_from(MARKUP_PARTS)))
def test_normalises_whitespace_for_arbitrary_markup(parts):
    text = extract_main_text(outline("".join(parts)), ())
    assert text == " ".join(text.split())


def test_template_excludes_classes_that_are_out_of_order_or_cross_a_more_frequent_class():
    page = outline("".join(f"<div class={name}></div>" for name in "abcdefgh"))
    token_by_name = dict(zip("abcdefgh", (element.token for element in page[1:])))
    frequent, crossing, nested, out_of_order = (
        TokenClass(
            [token_by_name[name] for name in names], [None, None], n_pages, False
        )
        for names, n_pages in [("ae", 9), ("df", 5), ("bc", 4), ("hg", 9)]
    )
    assert set(
        _resolve_template_classes(page, [crossing, nested, out_of_order, frequent])
    ) == {*frequent.tokens, *nested.tokens}


def test_handles_edge_case_rows_and_hosts_with_only_duplicate_pages(spark):
    duplicate_page = "<div><h1>Same</h1><p>Every page here says this.</p></div>"
    long_text = prose(random.Random(15), 300_000)
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.example/", None),
        (None, "not a url", ""),
        (3, "//b.example", long_text),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(
            rows + [(4, "http://copies.example/", duplicate_page)] * 6, PAGE_SCHEMA
        )
    )
    actual = sorted(
        extract_articles(pages_df).select("page_id", "text").collect(), key=str
    )
    assert actual == [
        (1, "no url"),
        (2, ""),
        (3, long_text),
        *[(4, "Same Every page here says this.")] * 6,
        (None, ""),
    ]
    assert extract_articles(pages_df.limit(0)).collect() == []
