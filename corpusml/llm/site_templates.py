"""Main text extraction for web pages, removing boilerplate that recurs across pages of the same host."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from corpusml.llm.groups import join_aggregate
from corpusml.llm.html_tree import BLOCK_TAGS, Page
from corpusml.llm.page_text import Template, extract_page_text
from corpusml.llm.tasks import Columns, map_texts
from corpusml.operators.joins import LookupJoin
from corpusml.sources.storage import materialize_summary

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


@dataclass(frozen=True)
class FrequencyThreshold:
    """Minimum count and fraction of a host's distinct pages that must contain a subtree."""

    min_pages: int
    min_share: float


MIN_RECURRING_PAGES = 3
COMMON = FrequencyThreshold(min_pages=3, min_share=0.005)
UBIQUITOUS = FrequencyThreshold(min_pages=10, min_share=0.8)


def learn_templates(
    pages: DataFrame,
    min_pages: int = MIN_RECURRING_PAGES,
    common: FrequencyThreshold = COMMON,
    ubiquitous: FrequencyThreshold = UBIQUITOUS,
) -> DataFrame:
    """Find the block subtrees that appear on at least ``min_pages`` pages of a host.

    Returns ``(host, digest, is_common, is_ubiquitous)``. All pages are counted, with duplicates
    counted once. Counts are partially aggregated within each task, so a large host does not become
    a hot key. The two flags are used by the stricter rules that apply inside an article.
    """
    return _find_recurring_subtrees(
        _hash_subtrees(pages), min_pages, common, ubiquitous
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, use_markup: bool = True
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, including duplicates and null ids.

    If ``templates`` is not provided, it is learned from ``pages``. ``use_markup`` also removes
    elements whose tags or class names identify them as menus, adverts, comments or similar.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line.

    Pages are never truncated. Null or empty HTML produces empty text. No template is applied to a
    page whose URL is null or has no host. Other columns are ignored.
    """

    def extract(chunk: pa.RecordBatch) -> Columns:
        digests = zip(
            *(
                map(_to_digest_set, chunk[name])
                for name in ("uncommon", "common", "ubiquitous")
            ),
            strict=True,
        )
        page_templates = (
            Template(uncommon | common, common, ubiquitous)
            for uncommon, common, ubiquitous in digests
        )
        parsed = (Page(html or "") for html in chunk["text"].to_pylist())
        texts = [
            extract_page_text(page, template, use_markup)
            for page, template in zip(parsed, page_templates, strict=True)
        ]
        return chunk["page_id"], chunk["url"], texts

    subtrees = _hash_subtrees(pages)
    if templates is None:
        templates = materialize_summary(
            _find_recurring_subtrees(subtrees, MIN_RECURRING_PAGES, COMMON, UBIQUITOUS)
        )
    pages_with_templates = _with_templates(_with_host(pages), subtrees, templates)
    return map_texts(
        pages_with_templates, extract, "page_id bigint, url string, text string"
    )


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Return the root and block digests of each distinct source as ``(host, source, page, subtrees)``."""

    def hash_subtrees(chunk: pa.RecordBatch) -> Columns:
        trees = [Page(html or "").elements for html in chunk["text"].to_pylist()]
        block_digests = [
            list({e.digest for e in tree if e.n_chars and e.tag in BLOCK_TAGS})
            for tree in trees
        ]
        return (
            chunk["host"],
            chunk["source"],
            [tree[0].digest for tree in trees],
            block_digests,
        )

    pages_with_host = (
        _with_host(pages).select("host", "source", "text").dropna(subset="host")
    )
    hashed = map_texts(
        pages_with_host,
        hash_subtrees,
        "host string, source bigint, page bigint, subtrees array<bigint>",
    )
    return materialize_summary(hashed.distinct())


def _find_recurring_subtrees(
    subtrees: DataFrame,
    min_pages: int,
    common: FrequencyThreshold,
    ubiquitous: FrequencyThreshold,
) -> DataFrame:
    distinct_pages = subtrees.drop("source").distinct()
    counts = (
        distinct_pages.select("host", explode("subtrees").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    pages_per_host = subtrees.groupBy("host").agg(
        count_distinct("page").alias("n_pages")
    )
    recurring = join_aggregate(
        counts.where(col("count") >= min_pages), pages_per_host, "host"
    )
    is_common, is_ubiquitous = (
        col("count")
        >= greatest(lit(threshold.min_pages), col("n_pages") * threshold.min_share)
        for threshold in (common, ubiquitous)
    )
    flags = is_common.alias("is_common"), (is_common & is_ubiquitous).alias(
        "is_ubiquitous"
    )
    return recurring.select("host", "digest", *flags)


def _with_templates(
    pages: DataFrame, subtrees: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add the host's ``common`` and ``ubiquitous`` digests and the page's recurring ``uncommon`` digests.

    The number of common subtrees per host is bounded by the average number per page divided by
    ``min_share``. Uncommon subtrees have no such bound, so they are kept as rows and joined to each
    page's subtrees.
    """
    by_host = (
        templates.where("is_common")
        .groupBy("host")
        .agg(
            collect_list("digest").alias("common"),
            collect_list(when(col("is_ubiquitous"), col("digest"))).alias("ubiquitous"),
        )
    )
    exploded = subtrees.select("host", "source", explode("subtrees").alias("digest"))
    matched = join_aggregate(
        exploded,
        templates.where("NOT is_common").select("host", "digest"),
        ["host", "digest"],
    )
    by_source = materialize_summary(
        matched.groupBy("source").agg(collect_list("digest").alias("uncommon"))
    )
    return LookupJoin(by_host, "host").attach(
        LookupJoin(by_source, "source").attach(pages, "source"), "host"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``source``, a hash of host and HTML that identifies pages despite duplicate or null ids."""
    url = col("url").cast("string")
    html = col("html").cast("string")
    host = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
    pages_with_host = pages.select(
        col("page_id").cast("bigint"), url, host.alias("host"), html.alias("text")
    )
    return pages_with_host.withColumn("source", xxhash64("host", "text"))


def _to_digest_set(listed: pa.ListScalar) -> set[int]:
    return set(listed.values.to_numpy().tolist()) if listed.is_valid else set()
