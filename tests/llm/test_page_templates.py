"""Tests for article extraction from synthetic sites, with and without semantic markup."""

import html
import random
import re

import pytest

from rostermill.llm import jobs
from rostermill.llm.html_blocks import parse_blocks
from rostermill.llm.page_slots import (
    TokenClass,
    extract_article_text,
    select_nested_classes,
)
from rostermill.llm.page_templates import (
    deduce_templates,
    extract_main_text,
    extract_host,
)
from tests.llm.corpus import make_df, generate_text, read_table_rows
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(rng):
    """Return the HTML and article text of a page with no semantic containers or class names.

    The article can only be identified by comparison with other pages from the same host.
    """
    title, *paragraphs = (generate_text(rng, n) for n in [4] + [50] * rng.randint(1, 5))
    menu = "".join(
        f'<div><a href="/{i}">{generate_text(rng, 2)}</a></div>' for i in range(5)
    )
    comments = "".join(
        f'<div class="k"><div class="w">{generate_text(rng, 1)}</div><p>{generate_text(rng, 60)}</p></div>'
        for _ in range(rng.randint(0, 6))
    )
    ad = '<div class="z">Only today: half price!</div>' * (rng.random() < 0.6)
    page = f"""<body><div class="q">{"We bake our own biscuits. " * 80}</div>
        <div class="r">{menu}</div><div class="s"><div class="t" id="post-{rng.randrange(99)}">
        <h1>{title}</h1>{ad}<p>{"</p><p>".join(paragraphs)}</p><p>Thanks for reading!</p></div>
        <div class="u">{generate_text(rng, 15)}</div><div class="v">{comments}</div></div>
        <div class="x">Printed {generate_text(rng, 3)}</div>"""
    return page, "\n\n".join([title, *paragraphs])


def extract_with_templates(pages_df):
    return extract_main_text(pages_df, deduce_templates(pages_df))


def test_template_separates_article_from_boilerplate_without_semantic_markup(
    spark, many_partitions
):
    rng = random.Random(1)
    samples = [make_non_semantic_page(rng) for _ in range(40)]
    # On the second site, containers are distinguishable only by their DOM position.
    samples[1::2] = [
        (re.sub(r' (class|id)="[^z"]*"', "", page), text)
        for page, text in samples[1::2]
    ]
    rows = [
        (i, f"https://Site{i % 2}.example/{i}", page)
        for i, (page, _) in enumerate(samples)
    ]
    result_df = extract_with_templates(make_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(i, article) for i, (_, article) in enumerate(samples)]
    )
    assert all(extract_article_text(page, []) != article for page, article in samples)


def prefix_css_classes(prefix, sample):
    page, article = sample
    return page.replace('class="', f'class="{prefix}'), article


def assert_extracts_host_articles(spark, samples):
    rows = [
        (i, f"https://site.example/{i}", page) for i, (page, _) in enumerate(samples)
    ]
    result_df = extract_with_templates(make_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(i, article) for i, (_, article) in enumerate(samples)]
    )


def test_infers_template_for_every_layout_of_large_host_with_duplicates(
    spark, many_partitions
):
    rng = random.Random(2)
    samples = [
        prefix_css_classes(prefix, make_non_semantic_page(rng))
        for prefix in "abcde" * 100 + "f" * 20
    ]
    assert_extracts_host_articles(spark, samples + samples[:1] * 2000)


def test_preserves_text_of_article_versions_with_article_specific_class(spark):
    rng = random.Random(3)
    samples = [make_non_semantic_page(rng) for _ in range(60)]
    for css_class, num_versions in (("two", 2), ("six", 6)):
        blocks = [generate_text(rng, n) for n in (4, 50, 50)]
        article_html = '<div class="t {}"><h1>{}</h1><p>{}</p><p>{}</p></div>'.format(
            css_class, *blocks
        )
        for _ in range(num_versions):
            page, _ = make_non_semantic_page(rng)
            page = re.sub('(?s)<div class="t".*reading!</p></div>', article_html, page)
            samples.append((page, "\n\n".join(blocks)))
    assert_extracts_host_articles(spark, samples)


def test_extracts_articles_from_sample_pages(spark, sample_data):
    expected = []
    for page in read_table_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_articles(spark, sample_data), expected)


def test_preserves_text_of_edge_case_rows_and_duplicate_pages(spark):
    def make_page(ending):
        return f"<nav>Home</nav><article><h1>Title</h1><p>One long story</p><p>{ending}</article>"

    rows = [
        *[
            (
                1,
                "http://copies.example/",
                make_page("End"),
                "Title\n\nOne long story\n\nEnd",
            )
        ]
        * 6,
        *(
            (2, "near.example", make_page(i), f"Title\n\nOne long story\n\n{i}")
            for i in range(6)
        ),
        (None, None, "<p>No address</p>", "No address"),
        (3, "http://copies.example/", None, ""),
        (4, "", "", ""),
        (5, "::", "<p>line" * 50_000, "\n\n".join(["line"] * 50_000)),
    ]
    pages_df = make_df(spark, rows, f"{PAGES_SCHEMA}, host string")
    result_df = extract_with_templates(
        pages_df.selectExpr("*", "0 AS text", "0 AS template")
    )
    assert result_df.columns == ["page_id", "url", "host", "template", "text"]
    assert_same_rows(
        result_df, [(page_id, url, text, 0, text) for page_id, url, _, text in rows]
    )
    assert extract_with_templates(make_df(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P>a &amp; b&#33;\n\t c<b>d</b><br>e&nbsp;</P><p> </p><p>1 < 2",
            "a & b! cd e\n\n1 < 2",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ('<p>a<br> <br>b<p hidden>no<p style="display: none">no<p>c', "a\n\nb\n\nc"),
        (
            "<div>no</div><div><div><h1>Title</h1></div><div><p>the story at some length</p>"
            + "<div><div>reader</div><p>a reply that is longer than the story</p></div>"
            * 2
            + "</div></div>",
            "Title\n\nthe story at some length",
        ),
        ("<title>no</title>bare text<script>never ended", "bare text"),
        (
            "<header>no</header><article><header><h1>T</h1></header>text<aside>no</aside>"
            '<form>no</form><div id="userComments">no no no</div><footer>no</footer></article>',
            "T\n\ntext",
        ),
        (
            '<form><div class="has-sidebar"><p>wrapped</p><nav>no</nav></div></form>',
            "wrapped",
        ),
        (
            '<div class="ad">a much longer advert</div><article></article><footer>no</footer>',
            "",
        ),
        ('<nav><a href="/">Home</a></nav><div></div><footer>no</footer>', ""),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<p>See <a>this</a> page</p><ul><li><a>Next</a><li><a>Back</a></ul>",
            "See this page",
        ),
        ("<div>" * 5000 + "deep" + "</span></p>" * 5000, "deep"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:20],
)
def test_falls_back_to_markup_heuristics_without_template(page, text):
    assert extract_article_text(page, []) == text


def test_rejects_out_of_order_or_improperly_nested_token_classes():
    elements, _ = parse_blocks(
        "".join(f'<p class="{name}"></p>' for name in "abcbcdefgh")
    )
    token_by_label = {element.labels[0]: element.token for element in elements[1:]}
    classes = [
        TokenClass(9, list(map(token_by_label.get, names)), [])
        for names in ("ae", "bc", "df", "hg")
    ]
    assert select_nested_classes(classes, elements) == classes[:2]


def test_extracts_host_from_unnormalized_urls(spark):
    urls = [
        "HTTPS://u:p@A.example:80/x?y",
        "//a.example",
        " a.example/b@c",
        "a.example:80",
    ]
    hosts = (
        make_df(spark, zip([*urls, "", None]), "url string")
        .select(extract_host("url"))
        .collect()
    )
    assert [host for [host] in hosts] == ["a.example"] * 4 + [None] * 2
