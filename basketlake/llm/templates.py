"""Extract the main text of web pages by removing site templates.

Every element subtree is hashed, Spark counts the pages containing each hash per host and per layout within the
host, and recurring subtrees are removed. Boilerplate that frequency cannot detect, such as a one-off advert,
reader comments or the menu of a two-page host, is then removed where the page's markup distinguishes it from
the article.

Only hashes are counted and joined, with partial aggregation, so the job tolerates any skew across hosts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.llm.arrays import split_batches
from basketlake.llm.html_outline import Outline
from basketlake.llm.staging import KeyedRows, store, checkpoint_for_join

MAX_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum page count and share, within a host or one of its layouts, for a subtree to count as template.

    Duplicate articles count once. Thresholds inside the article are much higher, because articles quote each other
    and are republished with edits. Versions of one article may have their own layout, so subtrees that meet these
    thresholds only at layout level are retained on pages where they make up most of the article.
    """

    pages: int = 3
    share: float = 0.01
    pages_in_article: int = 8
    share_in_article: float = 0.8


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and ``text``, with the removal counts ``template_chars`` and ``furniture_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Null,
    empty or template-only HTML yields empty text; HTML is parsed in full regardless of length or depth. A page
    whose URL is null or has no host has no template. Rows with null or duplicate ids are preserved, and
    duplicate pages count once. Other columns are ignored, and empty input returns no rows.
    """
    keyed = KeyedRows(pages, id_column, url_column, html_column)
    rows = keyed.rows.select(
        "key",
        keyed[id_column].alias("id"),
        keyed[url_column].cast("string").alias("url"),
        keyed[html_column].cast("binary").alias("html"),
    )
    with_host = rows.select(
        "key", extract_host(F.col("url")).alias("host"), "html"
    ).filter("host IS NOT NULL")
    page_hashes = store(
        with_host.withColumn("host", F.xxhash64("host")).mapInArrow(
            _hash_subtrees,
            "key long, host long, layout long, article long, subtrees array<long>",
        )
    )
    templates = (
        page_hashes.select("key", "host", F.explode("subtrees").alias("subtree"))
        .join(
            checkpoint_for_join(
                _find_site_templates(page_hashes, thresholds), row_bytes="48"
            ),
            ["host", "subtree"],
        )
        .groupBy("key")
        .agg(
            F.collect_list("subtree").alias("around_article"),
            *(
                F.collect_list(F.when(F.col(name), F.col("subtree"))).alias(name)
                for name in ("of_host", "of_layout")
            ),
        )
    )
    joined = rows.join(
        checkpoint_for_join(
            templates,
            row_bytes="96 + 8 * (size(around_article) + size(of_host) + size(of_layout))",
        ),
        "key",
        "left",
    )
    text_schema = StructType.fromDDL(
        "text string, template_chars long, furniture_chars long"
    )
    extracted = joined.mapInArrow(
        _remove_templates,
        StructType([rows.schema["id"], rows.schema["url"], *text_schema]),
    )
    return extracted.toDF(id_column, url_column, *text_schema.names)


def _find_site_templates(
    page_hashes: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Find recurring subtrees per host. ``of_host`` and ``of_layout`` flag those meeting the in-article thresholds."""
    # Also count every page under a null layout, which represents the entire host.
    scoped = page_hashes.withColumn(
        "layout", F.explode(F.array("layout", F.lit(None)))
    ).withColumns(
        {"whole": F.col("layout").isNull(), "scope": F.xxhash64("host", "layout")}
    )
    totals = checkpoint_for_join(
        scoped.groupBy("scope").agg(F.count_distinct("article").alias("total"))
    )
    counts = (
        scoped.select(
            "host", "scope", "whole", "article", F.explode("subtrees").alias("subtree")
        )
        .groupBy("host", "scope", "whole", "subtree")
        .agg(F.count_distinct("article").alias("pages"))
    )
    page_count = F.col("pages")
    share = F.col("pages") / F.col("total")
    is_article_template = (page_count >= thresholds.pages_in_article) & (
        share >= thresholds.share_in_article
    )
    recurring = (
        counts.filter(page_count >= thresholds.pages)
        .join(totals, "scope")
        .filter(share >= thresholds.share)
    )
    return recurring.groupBy("host", "subtree").agg(
        F.bool_or(is_article_template & F.col("whole")).alias("of_host"),
        F.bool_or(is_article_template).alias("of_layout"),
    )


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[Outline]:
    return (
        Outline((html or b"").decode(errors="replace"))
        for html in batch["html"].to_pylist()
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", MAX_BATCH_BYTES):
        hashes = [
            (
                page.layout_hash(),
                page.article_hash(),
                list({tree.hash for tree in page.subtrees}),
            )
            for page in _parse_outlines(batch)
        ]
        layouts, articles, subtrees = zip(*hashes, strict=True)
        columns = {
            "article": pa.array(articles, pa.int64()),
            "subtrees": pa.array(subtrees, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {
                "key": batch["key"],
                "host": batch["host"],
                "layout": pa.array(layouts),
                **columns,
            }
        )


def _remove_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", MAX_BATCH_BYTES):
        hash_columns = ("around_article", "of_host", "of_layout")
        template_hashes = (
            [set(hashes or ()) for hashes in batch[name].to_pylist()]
            for name in hash_columns
        )
        results = map(_extract_page_text, _parse_outlines(batch), *template_hashes)
        columns = [
            batch["id"],
            batch["url"],
            *map(pa.array, zip(*results, strict=True)),
        ]
        yield pa.record_batch(
            columns, ["id", "url", "text", "template_chars", "furniture_chars"]
        )


def _extract_page_text(
    page: Outline, around_article: set[int], of_host: set[int], of_layout: set[int]
) -> tuple[str, int, int]:
    recurring_mask, host_mask, layout_mask = (
        page.covered(tree for tree in page.subtrees if tree.hash in hashes)
        for hashes in (around_article, of_host, of_layout)
    )
    article = [
        i
        for i, inside in enumerate(page.in_article)
        if inside and not page.furniture[i] and not host_mask[i]
    ]
    layout_chars = sum(len(page.blocks[i]) for i in article if layout_mask[i])
    template_mask = (
        host_mask
        if 2 * layout_chars > sum(len(page.blocks[i]) for i in article)
        else layout_mask
    )
    content_blocks = []
    template_chars = 0
    boilerplate_chars = 0
    for index, block in enumerate(page.blocks):
        if template_mask[index] or recurring_mask[index] and not page.in_article[index]:
            template_chars += len(block)
        elif page.furniture[index]:
            boilerplate_chars += len(block)
        else:
            content_blocks.append(block)
    return " ".join(content_blocks), template_chars, boilerplate_chars
