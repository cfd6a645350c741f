"""Extract the main text of web pages by comparing pages from the same site.

Implements the site style tree of Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for
Data Mining" (2003). The DOM trees of a host's pages are merged, and entropy measures how much each
node's layout and text vary across pages. Branches with little variation form the site template and
are removed from every page. The merge is an aggregation by node, so no task has to hold all of a
host's pages.

Variation alone cannot detect user comments, or boilerplate on sites with very few pages. To cover
those cases, elements that the markup identifies as non-article content are also removed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import skew_safe_join
from tallyhouse.llm.dom import Page, fingerprint
from tallyhouse.llm.words import iter_text_chunks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import stage

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_NUMBER_PATTERN = re.compile("[0-9]+")
# Weight of text in a branch's importance score; layout gets the remainder.
_CONTENT_WEIGHT = 0.9
# Template branches on at least this fraction of a site's pages are listed once per site, and rarer
# ones per page. This bounds the size of both lists without affecting results.
_SITE_WIDE_SHARE = 0.001
# A branch with more than this fraction of the site's novel text is never treated as template,
# however much repeated text it contains.
_MAX_NOVEL_CONTENT_SHARE = 0.1

_FEATURE_TYPE = pa.struct([("feature", pa.int64()), ("chars", pa.int64())])
_NODE_TYPE = pa.struct(
    [("path", pa.list_(pa.int64())), ("features", pa.list_(_FEATURE_TYPE))]
)
_OUTLINE_SCHEMA = pa.schema(
    [("page", pa.int64()), ("digest", pa.int64()), ("nodes", pa.list_(_NODE_TYPE))]
)


def style_tree(pages: DataFrame) -> DataFrame:
    """Return ``pages``, ``importance`` (0 to 1) and ``news`` for each ``site`` and ``branch``.

    A node's presentation importance is the entropy of its styles, with its page count as the log
    base. A text block's importance is ``exp(-H)``, where ``H`` is the entropy of its distribution
    over pages after masking numbers; this also detects rotating ads. A branch averages both over
    all its nodes, and ``news`` is its importance-weighted character count. Duplicate pages count
    once.
    """
    return _build_site_trees(_extract_outlines(pages))


def _extract_outlines(pages: DataFrame) -> DataFrame:
    pages_with_site = (
        _with_site_key(pages)
        .where(F.col("site").isNotNull())
        .select("page", "site", "text")
    )
    return pages_with_site.mapInArrow(
        _outline_batches, from_arrow_schema(_OUTLINE_SCHEMA)
    )


def _build_site_trees(outlines: DataFrame) -> DataFrame:
    feature_counts = (
        outlines.dropDuplicates(["digest"])
        .select(F.inline("nodes"))
        .select("path", F.inline("features"))
        .groupBy("path", "feature")
        .agg(F.count("*").alias("having"), F.sum("chars").alias("chars"))
    )
    style_page_count = F.when(F.col("chars") == 0, F.col("having"))
    style_redundancy = F.try_divide(
        F.sum(style_page_count * F.log("having")), F.log(F.sum(style_page_count))
    )
    block_entropy = F.log("having")
    nodes = feature_counts.groupBy("path").agg(
        F.sum(style_page_count).alias("pages"),
        F.sum("chars").alias("chars"),
        (F.sum(style_page_count) - F.coalesce(style_redundancy, F.lit(0))).alias(
            "variety"
        ),
        F.sum(F.col("chars") * F.exp(-block_entropy)).alias("news"),
    )
    content_score = F.sum("news") / F.sum("chars")
    presentation_score = F.sum("variety") / F.sum("pages")
    importance = (
        _CONTENT_WEIGHT * content_score + (1 - _CONTENT_WEIGHT) * presentation_score
    )
    return (
        nodes.withColumn("branch", F.explode("path"))
        .groupBy(F.col("path")[0].alias("site"), "branch")
        .agg(
            F.max("pages").alias("pages"),
            importance.alias("importance"),
            F.sum("news").alias("news"),
        )
    )


def extract_text(
    pages: DataFrame, threshold: float = 0.25, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` (one block per line) for each input row.

    Branches with importance below ``threshold`` are removed; by default this requires four pages
    with the same text. Null or empty HTML produces empty text. A page whose URL has no host belongs
    to no site, so only its markup is used. Null ids and duplicate rows are passed through.
    """
    outlines = stage(_extract_outlines(pages), "page-outlines")
    tree = stage(_build_site_trees(outlines), "style-tree")
    roots = tree.where("branch = site").select(
        "site", F.col("pages").alias("site_pages"), F.col("news").alias("site_news")
    )
    is_site_wide = F.col("pages") >= _SITE_WIDE_SHARE * F.col("site_pages")
    templates = stage(
        lookup_join(tree.where(F.col("importance") < threshold), roots, "site")
        .where(F.col("news") + 1 < _MAX_NOVEL_CONTENT_SHARE * F.col("site_news"))
        .select("site", "branch", is_site_wide.alias("is_site_wide")),
        "site-templates",
    )
    page_branches = F.explode(F.array_distinct(F.flatten("nodes.path"))).alias("branch")
    rare_templates = templates.where("not is_site_wide").select("branch")
    page_templates = skew_safe_join(
        outlines.select("page", page_branches), rare_templates, "branch", "left_semi"
    )
    with_site_templates = _with_branches(
        _with_site_key(pages), templates.where("is_site_wide"), "site"
    )
    return (
        _with_branches(with_site_templates, page_templates, "page")
        .select(
            "page_id",
            "url",
            "site",
            "text",
            F.concat("of_site", "of_page").alias("template"),
        )
        .mapInArrow(
            partial(_remove_boilerplate, trust_markup),
            "page_id long, url string, text string",
        )
    )


def _with_branches(pages: DataFrame, branches: DataFrame, key: str) -> DataFrame:
    """Add an ``of_<key>`` array column of the ``branches`` that match each page on ``key``."""
    col_name = f"of_{key}"
    branch_lists = stage(
        branches.groupBy(key).agg(F.collect_set("branch").alias(col_name)),
        "branch-lists",
    )
    branch_count = branch_lists.agg(F.sum(F.size(col_name))).first()[0] or 0
    return skew_safe_join(pages, branch_lists, key, "left", branch_count).withColumn(
        col_name, F.coalesce(col_name, F.array())
    )


def _with_site_key(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    return pages.select(
        F.col("page_id").cast("long"),
        url,
        F.when(host != "", F.xxhash64(host)).alias("site"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"),
    ).withColumn("page", F.xxhash64("site", "text"))


def _outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        pages = map(Page, chunk["text"].to_pylist(), chunk["site"].to_pylist())
        outlines = map(_build_page_outline, pages, chunk["page"].to_pylist())
        yield pa.RecordBatch.from_pylist(list(outlines), _OUTLINE_SCHEMA)


def _build_page_outline(page: Page, key: int) -> dict:
    """Collect text features and a zero-length style feature for each node whose subtree has text."""
    blocks, styles = defaultdict(dict), {}
    for element, text in page.blocks:
        blocks[element.path][fingerprint(_NUMBER_PATTERN.sub("0", text))] = len(text)
        while element and element.path not in styles:
            styles[element.path] = fingerprint("\n" + "\n".join(element.children))
            child, element = element, element.parent
            while element and element.path == child.path:
                element = element.parent
    nodes = [
        (path, [(style, 0), *blocks[path].items()]) for path, style in styles.items()
    ]
    return {"page": key, "digest": fingerprint(repr(nodes)), "nodes": nodes}


def _remove_boilerplate(
    trust_markup: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        rows = zip(*(chunk[name].to_pylist() for name in ("text", "site", "template")))
        main_texts = [
            _extract_main_text(
                Page(html, site), set(template_branches or ()), trust_markup
            )
            for html, site, template_branches in rows
        ]
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(main_texts, pa.string())
        )


def _extract_main_text(
    page: Page, template_branches: set[int], trust_markup: bool
) -> str:
    removed = set()
    for element in page.elements:
        is_boilerplate = element.path[-1] in template_branches
        if trust_markup:
            # Article headings and table cells can legitimately repeat, so inside an article only
            # div and section elements are removed as template.
            is_article_content = element.in_article and element.tag not in (
                "div",
                "section",
            )
            is_boilerplate = element.furniture or (
                is_boilerplate and not is_article_content
            )
        if is_boilerplate or element.parent in removed:
            removed.add(element)
    blocks = [
        (element, text) for element, text in page.blocks if element not in removed
    ]
    article_texts = [
        text for element, text in blocks if trust_markup and element.in_article
    ]
    return "\n".join(article_texts or [text for _, text in blocks])
