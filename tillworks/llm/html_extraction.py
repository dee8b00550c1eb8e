"""Extract articles from web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

Tags and text generated by a site's template co-occur, with matching counts on every page. A host's tokens that share
an occurrence vector therefore form an equivalence class. Each vector is fingerprinted as a sum of hashes, which allows
partial aggregation even for a skewed host with a third of all pages. Each page is then joined to the classes of its
own elements, however many layouts its host has. The valid classes are nested to form the page's template, and the
article is extracted from the slots in between.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.core.scratch import temporary_stages
from tillworks.llm.common.documents import hint_shuffle_hash
from tillworks.llm.common.tasks import Columns, map_batches, store
from tillworks.llm.kernels.html_outline import Block, Element, outline
from tillworks.llm.kernels.page_templates import (
    TokenClass,
    extract_main_text,
    prose_digest,
)

# Repeated text is boilerplate (e.g. an advert) if it fills its element on at least this fraction of the element's pages.
_BOILERPLATE_SHARE = 0.2

_OCCURRENCES_TYPE = (
    "array<struct<token: long, count: int, place: int, role: long, prose: int>>"
)
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and blocks are joined in page order with whitespace collapsed to single spaces.
    A page that is null or has no article yields empty text. A page with no host, or the only page of its host, is
    processed without a template. Every input row produces one output row, even if its id is null or duplicated. Only
    the ``page_id``, ``url`` and ``html`` columns are read.
    """
    templates = hint_shuffle_hash(infer_templates(pages))
    with_template = skew_join(
        _with_host_and_page_key(pages), templates, ["host", "page"], "left"
    ).drop("host", "page")
    articles = map_batches(
        with_template, _extract_article_batch, "page_id long, url string, text string"
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return, per ``host`` and ``page``, the equivalence ``classes`` of its elements that appear on two or more pages.

    The tokens of a class co-occur, so template size scales with the page rather than the host. Pages with identical
    prose are deduplicated, since duplicates carry no information about the template.
    """
    pages_with_host = (
        _with_host_and_page_key(pages)
        .where(F.col("host").isNotNull())
        .select("host", "page", "html")
    )
    with temporary_stages(pages.sparkSession):
        outlines = store(
            map_batches(
                pages_with_host,
                _parse_outlines,
                f"host long, page long, digest long, tokens {_OCCURRENCES_TYPE}",
            )
        )
        deduplicated = outlines.groupBy("host", "digest").agg(
            F.min_by("tokens", "page").alias("tokens")
        )
        elements = outlines.select("host", "page", F.inline("tokens")).where(
            "role is null"
        )
        page_classes = skew_join(
            elements.select("host", "page", "token"),
            hint_shuffle_hash(_find_equivalence_classes(deduplicated)),
            ["host", "token"],
        )
        return store(
            page_classes.groupBy("host", "page").agg(
                F.collect_set("class").alias("classes")
            ),
            outlast=True,
        )


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Return each ``class`` that contains an element, keyed by ``host`` and the ``token`` of its first element."""
    tokens = store(
        outlines.select("host", "digest", F.inline("tokens"))
        .groupBy("host", "token", "role")
        .agg(
            F.sum(F.hash("digest", "count")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("count").alias("count"),
            F.sum("place").alias("place"),
            F.max("prose").alias("prose"),
        )
    )
    is_element = F.col("role").isNull()
    is_recurring = F.col("pages") > 1
    roles = (
        tokens.where(is_element & is_recurring)
        .select("host", "token", "pages")
        .toDF("host", "role", "role_pages")
    )
    texts = skew_join(
        tokens.where(~is_element), hint_shuffle_hash(roles), ["host", "role"]
    )
    is_boilerplate = is_recurring & (
        F.col("pages") >= _BOILERPLATE_SHARE * F.col("role_pages")
    )

    # Count each distinct text only once, so that rotating adverts contribute almost no prose.
    avg_unique_prose = (
        F.sum(F.when(is_boilerplate, 0).otherwise(F.col("prose"))) / F.sum("count")
    ).alias("prose")
    slots = texts.groupBy("host", F.col("role").alias("token")).agg(avg_unique_prose)
    recurring_tokens = (
        tokens.where(is_recurring)
        .drop("prose")
        .join(hint_shuffle_hash(slots), ["host", "token"], "left")
    )
    members = F.sort_array(F.collect_list(F.struct("place", "token", "prose")))
    first_element = F.min(F.when(is_element, F.struct("place", "token")))["token"]
    classes = recurring_tokens.groupBy("host", "vector", "pages", "count").agg(
        first_element.alias("token"),
        members["token"].alias("tokens"),
        members["prose"].alias("prose"),
    )
    class_struct = F.struct(
        "tokens", "prose", "pages", (F.col("count") > F.col("pages")).alias("repeats")
    )
    return store(
        classes.where("token is not null").select(
            "host", "token", class_struct.alias("class")
        )
    )


def _with_host_and_page_key(pages: DataFrame) -> DataFrame:
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    hostname = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    pages_with_host = pages.select(
        page_id, url, F.when(hostname != "", F.xxhash64(hostname)), html
    )
    return pages_with_host.toDF("page_id", "url", "host", "html").withColumn(
        "page", F.xxhash64("page_id", "url", "html")
    )


def _parse_outlines(pages: pa.RecordBatch) -> Columns:
    rows = [
        (prose_digest(nodes), _count_token_occurrences(nodes))
        for nodes in map(outline, pages["html"].to_pylist())
    ]
    return pages["host"], pages["page"], *zip(*rows)


def _count_token_occurrences(nodes: list[Element | Block]) -> list[tuple]:
    """Return each token's count and first position on a page, plus the parent token and ``prose`` for text blocks."""
    rows = []
    counts = Counter(node.token for node in nodes)
    for position, node in enumerate(nodes):
        if count := counts.pop(node.token, 0):
            role, prose = (
                (node.parent.token, node.prose)
                if isinstance(node, Block)
                else (None, None)
            )
            rows.append((node.token, count, position, role, prose))
    return rows


def _extract_article_batch(pages: pa.RecordBatch) -> Columns:
    texts = [
        extract_main_text(
            outline(html), [TokenClass(**fields) for fields in classes or ()]
        )
        for html, classes in zip(
            pages["html"].to_pylist(), pages["classes"].to_pylist()
        )
    ]
    return pages["page_id"], pages["url"], texts
