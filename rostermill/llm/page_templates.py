"""Extract the main text of web pages by inferring each host's template from equivalence classes.

A *token* is a block element or a block of text, identified by its path in the page. Its
*occurrence vector* is its count on each page of the host. Tokens with the same vector form an
*equivalence class*, and recurring classes are generated by the host's templates. See Arasu
and Garcia-Molina, "Extracting structured data from web pages", SIGMOD 2003.

Vectors are compared by an additive hash, so Spark partially aggregates them before the shuffle and
no task needs all the pages of a host. ``page_slots`` checks class nesting and extracts the
remaining text.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm.html_blocks import CONTAINER_TAGS, parse_blocks
from rostermill.llm.page_slots import TokenClass, extract_article_text
from rostermill.llm.shuffles import frees_shuffles
from rostermill.llm.tasks import map_texts

_TOKENS_SCHEMA = (
    "array<struct<token long, is_tag boolean, count int, place int, plain_length long>>"
)
_LAYOUT_SCHEMA = "struct<tags array<long>, next_boxes array<long>>"


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host of a URL, or null if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


@frees_shuffles
def deduce_templates(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer each host's equivalence classes, one per row.

    Returns the columns ``host``, ``support``, ``tokens``, ``lengths`` and ``tags``. A class must
    contain a tag, since text alone can recur by chance, and must occur on at least two distinct
    pages, regardless of host size. Duplicate pages count once. Tokens are ordered by their mean
    position on the page. A class's tokens all occur on the same pages, so row size is bounded by
    page size.
    """
    host_pages = pages.select(
        extract_host(url).alias("host"), F.col(html).alias("html")
    ).dropna()
    tokens = map_texts("html", lambda texts: map(_count_tokens, texts), _TOKENS_SCHEMA)
    page_tokens = host_pages.select(
        "host", F.xxhash64("html").alias("page"), tokens.alias("tokens")
    )
    page_tokens = page_tokens.dropDuplicates(["host", "page"])
    # Signed 40-bit hashes keep the sum far from overflow for any number of distinct pages.
    occurrence_hash = F.shiftright(F.xxhash64("page", "count"), 24)
    vectors = page_tokens.select("host", "page", F.inline("tokens")).groupBy(
        "host", "token", "is_tag"
    )
    vectors = vectors.agg(
        F.count("*").alias("support"),
        F.try_sum(occurrence_hash).alias("vector"),
        F.sum("place").alias("place"),
        F.sum("plain_length").alias("plain_length"),
    )
    shared_tokens = vectors.filter("support > 1")

    member = F.expr("struct(place, token, plain_length / support AS mean_length)")
    classes = shared_tokens.groupBy("host", "support", "vector").agg(
        F.sort_array(F.collect_list(member)).alias("members"),
        F.sort_array(F.collect_list(F.when(F.col("is_tag"), F.col("token")))).alias(
            "tags"
        ),
    )
    output_exprs = (
        "support",
        "members.token AS tokens",
        "members.mean_length AS lengths",
        "tags",
    )
    return materialize(
        classes.filter("size(tags) > 0").selectExpr("host", *output_exprs)
    )


@frees_shuffles
def extract_main_text(
    pages: DataFrame, templates: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace ``html`` with a ``text`` column of article blocks separated by blank lines.

    Pages are never truncated, and a null or empty page yields empty text. Pages without a host or
    template fall back to their own markup. All rows, including duplicates, and all other columns
    are preserved, except that an existing ``text`` column is replaced.
    """

    def extract_batch(texts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array(list(_extract_article_texts(texts, templates)), pa.string())

    payload = F.struct(
        *(pages[f"`{name}`"] for name in pages.drop(html, "text").columns)
    )
    rows = pages.select(
        extract_host(url).alias("host"), F.col(html).alias("html"), payload.alias("row")
    )
    layout_tokens = map_texts(
        "html", lambda texts: map(_extract_layout, texts), _LAYOUT_SCHEMA
    )
    rows = materialize(
        rows.withColumn("parts", layout_tokens).withColumn(
            "layout", F.xxhash64("parts")
        )
    )
    layouts = rows.select("host", "layout", "parts.*").dropDuplicates(
        ["host", "layout"]
    )
    joined = rows.join(_build_templates(layouts, templates), ["host", "layout"], "left")
    text = F.arrow_udf(extract_batch, "string")(F.make_valid_utf8("html"), "template")
    return joined.select("row.*", text.alias("text"))


def _build_templates(layouts: DataFrame, classes: DataFrame) -> DataFrame:
    """Build a ``template`` for each layout.

    It contains the classes of the layout's tags and any repeats of its containers on other pages,
    so its size scales with the page rather than the host.
    """
    # A page has all of a class's tokens or none, so one tag is enough as the join key.
    keyed_classes = classes.selectExpr(
        "host", "tags[0] AS token", "support", "tokens", "lengths"
    )
    layout_tags = layouts.selectExpr("host", "layout", "explode(tags) AS token")
    singletons = classes.selectExpr("host", "explode(tags) AS token", "support")
    singletons = singletons.selectExpr(
        "*", "array(token) AS tokens", "array(0D) AS lengths"
    )
    next_containers = layouts.selectExpr(
        "host", "layout", "explode(next_boxes) AS token"
    )
    matches = layout_tags.join(keyed_classes, ["host", "token"]).unionByName(
        next_containers.join(singletons, ["host", "token"])
    )
    template = F.sort_array(
        F.collect_list(F.struct("support", "tokens", "lengths")), asc=False
    )
    return materialize(
        matches.groupBy("host", "layout").agg(template.alias("template"))
    )


def _extract_layout(page: str) -> tuple[list[int], list[int]]:
    """Return a page's tag tokens and the token the next container of each kind would have."""
    elements, _ = parse_blocks(page)
    tags = {element.token for element in elements}
    next_containers = {
        element.token + 1 for element in elements if element.tag in CONTAINER_TAGS
    }
    return sorted(tags), sorted(next_containers - tags)


def _count_tokens(page: str) -> list[tuple]:
    """Return each token of a page with its tag flag, count, first position and direct text length."""
    elements, blocks = parse_blocks(page)
    token_stats = {}
    for is_tag, nodes in ((True, elements), (False, blocks)):
        for node in nodes:
            token_stats.setdefault(node.token, [node.token, is_tag, 0, node.start, 0])[
                2
            ] += 1
    for block in blocks:
        token_stats[block.parent.token][4] += block.plain_length
    return list(map(tuple, token_stats.values()))


def _extract_article_texts(pages: pa.Array, templates: pa.Array) -> Iterator[str]:
    for page, template in zip(pages, templates):
        classes = [TokenClass(**fields) for fields in template.as_py() or ()]
        yield extract_article_text(page.as_py() or "", classes)
