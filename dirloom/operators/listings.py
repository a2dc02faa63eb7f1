"""Link discovery on listing pages: profile links, pager links and advertised counts.

All links resolve against the run's base URL (not the page's own address) and are kept
only if their path has the profile or listing shape. Order is "rule first, then
document position"; each URL keeps its first (rule, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirloom.functions.urls import canonical_url, url_path
from dirloom.operators.fetch_log import LISTING_PATH, PROFILE_PATH
from dirloom.operators.html_pages import attr, element_table, has_class, usable_pages, with_inside, with_text
from dirloom.sources import tables

# Phrases that introduce a result count in page text, then up to 20 non-digits.
RESULT_COUNT_TEXT = r"(?iuU)(?:Найдено|Организаци[йя]|Результат(?:ов|ы)?)\D{0,20}(\d+)"


def profile_links(elements: DataFrame, bases: DataFrame) -> DataFrame:
    """Ordered distinct profile links of result cards: (page_id, link_rank, url).

    Anchors with ``/companies/`` in ``href`` count inside ``#results_list_wrapper``
    (rule 1), inside ``.results_list`` (rule 2), or with ``data-counter`` (rule 3). Only
    on a page where no anchor matches a rule are anchors inside ``main`` or ``#content``
    used, in document order. ``bases`` maps ``page_id`` to the run's ``base_url``.
    """
    anchors = with_inside(
        elements,
        (F.col("tag") == "a") & F.coalesce(attr("href").contains("/companies/"), F.lit(False)),
        in_wrapper=attr("id") == "results_list_wrapper",
        in_list=has_class("results_list"),
        in_main=(F.col("tag") == "main") | (attr("id") == "content"),
    )
    anchors = anchors.join(bases, "page_id").select(
        "page_id",
        "pos",
        "base_url",
        attr("href").alias("href"),
        F.array_compact(
            F.array(
                F.when(F.col("in_wrapper"), F.lit(1)),
                F.when(F.col("in_list"), F.lit(2)),
                F.when(attr("data-counter").isNotNull(), F.lit(3)),
            )
        ).alias("rules"),
        "in_main",
    )
    ruled = _by_first_rule(anchors)
    pages_with_rule = anchors.filter(F.size("rules") > 0).select("page_id").distinct()
    fallback = anchors.filter("in_main").join(pages_with_rule, "page_id", "left_anti").select(
        "page_id", "pos", "base_url", "href", F.lit(4).alias("rule")
    )
    return _ordered_links(ruled.unionByName(fallback), PROFILE_PATH)


def pagination_links(elements: DataFrame, bases: DataFrame) -> DataFrame:
    """Ordered distinct pager links: anchors inside ``.paging``, then ``a.next_page``."""
    anchors = with_inside(elements, (F.col("tag") == "a") & attr("href").isNotNull(), in_pager=has_class("paging"))
    anchors = anchors.join(bases, "page_id").select(
        "page_id",
        "pos",
        "base_url",
        attr("href").alias("href"),
        F.array_compact(
            F.array(F.when(F.col("in_pager"), F.lit(1)), F.when(has_class("next_page"), F.lit(2)))
        ).alias("rules"),
    )
    return _ordered_links(_by_first_rule(anchors), LISTING_PATH)


def _by_first_rule(anchors: DataFrame) -> DataFrame:
    """The anchors that meet a rule, once each, with the first ``rule`` they meet."""
    ruled = anchors.filter(F.size("rules") > 0)
    return ruled.select("page_id", "pos", "base_url", "href", F.array_min("rules").alias("rule"))


def _ordered_links(anchors: DataFrame, path_shape: str) -> DataFrame:
    # The base URL is joined before ``href`` is projected: filtering the resolved URL
    # above a join of a projected ``href`` trips an optimizer assertion in Spark 4.1.
    resolved = anchors.select("page_id", "rule", "pos", canonical_url("href", "base_url").alias("url"))
    # The shape is checked as part of the aggregate: a filter would resolve each link again.
    firsts = resolved.groupBy("page_id", "url").agg(
        F.min(F.struct("rule", "pos")).alias("first"), F.bool_and(url_path("url").rlike(path_shape)).alias("fits")
    ).filter("fits")
    order = Window.partitionBy("page_id").orderBy("first")
    return firsts.select(
        "page_id", F.row_number().over(order).cast("int").alias("link_rank"), "url"
    )


def result_counts(elements: DataFrame) -> DataFrame:
    """Per page, the advertised number of results, or NULL.

    The first ``.results_count``, then ``.result_count``, then ``[data-result-count]``
    element is read (its attribute if non-empty, else its text); the first digit run
    wins, and a selector without digits passes to the next. Last, the page text is
    searched for a result phrase followed by a number.
    """
    marked = elements.select(
        "page_id",
        "pos",
        F.nullif(attr("data-result-count"), F.lit("")).alias("count"),
        "text_start",
        "text_end",
        F.array_compact(
            F.array(
                F.when(has_class("results_count"), F.lit(1)),
                F.when(has_class("result_count"), F.lit(2)),
                F.when(attr("data-result-count").isNotNull(), F.lit(3)),
            )
        ).alias("selectors"),
    ).filter(F.size("selectors") > 0)
    per_selector = marked.withColumn("selector", F.explode("selectors")).groupBy("page_id", "selector").agg(
        F.min(F.struct("pos", "count", "text_start", "text_end")).alias("first")
    )
    per_selector = with_text(per_selector.select("page_id", "selector", "first.*"), elements)
    digits = F.regexp_extract(F.coalesce("count", "text", F.lit("")), r"(\d+)", 1)
    by_selector = per_selector.filter(digits != "").groupBy("page_id").agg(
        F.min(F.struct("selector", digits.alias("digits"))).alias("best")
    )
    page_text = elements.filter(F.col("page_text").isNotNull()).select("page_id", F.array_join("page_text", "").alias("page_text"))
    in_text = F.nullif(F.regexp_extract("page_text", RESULT_COUNT_TEXT, 1), F.lit(""))
    pages = elements.select("page_id").distinct()
    return (
        pages.join(by_selector, "page_id", "left")
        .join(page_text, "page_id", "left")
        .select("page_id", F.coalesce(F.col("best.digits"), in_text).try_cast("long").alias("result_count"))
    )


# Jobs over a tables folder ---------------------------------------------------------


def _listing_pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = usable_pages(tables.fetched_pages(spark, tables_dir), "listing")
    bases = pages.select("page_id", "run_id").join(
        tables.crawl_runs(spark, tables_dir).select("run_id", "base_url"), "run_id"
    ).select("page_id", "base_url")
    return pages, bases


def profile_link_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From usable listing pages, ordered distinct profile links against the run's base URL."""
    pages, bases = _listing_pages(spark, tables_dir)
    return profile_links(element_table(pages, "listing-elements"), bases)


def pagination_link_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From usable listing pages, ordered distinct pager links against the run's base URL."""
    pages, bases = _listing_pages(spark, tables_dir)
    return pagination_links(element_table(pages, "listing-elements"), bases)


def listing_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable listing page, the advertised number of results."""
    pages, _ = _listing_pages(spark, tables_dir)
    return result_counts(element_table(pages, "listing-elements"))
