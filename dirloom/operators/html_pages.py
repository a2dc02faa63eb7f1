"""The element table of fetched pages, and the selectors the extraction jobs use on it.

``page_elements`` runs the tokenizer once per page (``mapInArrow``) and yields one row per
element: ``pos`` (pre-order index), ``end_pos`` (last descendant), ``parent_pos``, ``depth``,
``tag``, attributes, ``classes``, and the places in the page's text of the element, its next
sibling and the sibling that holds its value if it is a label.

* **Ancestry** is a matter of positions: B is inside A if ``A.pos < B.pos <= A.end_pos``. A
  descendant selector such as ``.paging a`` is one running maximum over the page's elements
  in order (:func:`with_inside`), whatever the depth.
* **Text** is stored once per page, on its first row. :func:`with_text` cuts out the texts of
  the elements that a job has selected (the subtree's text nodes, each stripped, joined by one
  space). ``head``, the first characters with single spaces, serves to find labels.
* **Siblings** need no window: an element names the text of those that follow it.

A page that cannot be tokenized yields a single row with ``error`` set, so one bad page
never fails a job. Extraction jobs read the element table in many branches, so they take
it written once (:func:`element_table`): pages are parsed once, the optimizer sees a plain
scan instead of a Python operator under every branch, and because the table is bucketed
by ``page_id`` every per-page step (scope, label matching, the per-page fold) runs where the rows lie, without shuffling the element table again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirloom import schemas
from dirloom.functions.html_tokens import CHUNK, elements_from_batches
from dirloom.functions.text import collapse_white_space
from dirloom.operators.fetch_log import fetch_reason, page_kind
from dirloom.functions.text import strip_white_space
from dirloom.session import element_buckets
from dirloom.sources import tables
from dirloom.sources.stages import finished


def page_elements(pages: DataFrame) -> DataFrame:
    """Element rows of every page with a body; only ``page_id`` and ``html`` are read.

    Pages are parsed in the partitions they are read in, without a shuffle of the HTML.
    """
    bodies = pages.select("page_id", "html").filter(F.col("html").isNotNull())
    return bodies.mapInArrow(elements_from_batches, schemas.ELEMENTS)


def element_table(pages: DataFrame, name: str, used: Column | None = None) -> DataFrame:
    """Parse ``pages`` once into an element table bucketed by ``page_id`` and read it back.

    The page bodies are hash-partitioned by ``page_id`` into as many partitions as the
    table has buckets (the same hash the bucketed writer uses), so each parsing task holds
    exactly one bucket and writes one file. This is the only shuffle of the HTML; reading
    the table back, Spark knows it is partitioned by ``page_id`` and plans the per-page
    joins, aggregates and windows of the extraction jobs without exchanges. The table is a
    finished stage: a later job over the same pages reads it and parses nothing.

    A job that looks at few elements names them by ``used``; the others are not stored. The
    first row of each page, which holds its text, and errors always are.
    """
    spark = pages.sparkSession
    bodies = pages.select("page_id", "html").filter(F.col("html").isNotNull())
    buckets = element_buckets(spark)

    def write(path: str) -> str:
        table = f"dirloom_{name.replace('-', '_')}_{uuid.uuid4().hex}"
        elements = bodies.repartition(buckets, "page_id").mapInArrow(elements_from_batches, schemas.ELEMENTS)
        if used is not None:
            elements = elements.filter(F.coalesce(used, F.lit(False)) | F.col("page_text").isNotNull() | F.col("error").isNotNull())
        elements.write.bucketBy(buckets, "page_id").option("compression", "zstd").option("path", path).saveAsTable(table)
        return table

    return finished(bodies, name, write, (buckets, str(used)))


def attr(name: str) -> Column:
    """Value of the element's first attribute called ``name`` (NULL if absent)."""
    i = F.array_position(F.col("attr_names"), name)
    return F.when(i > 0, F.element_at(F.col("attr_values"), i.cast("int")))


def has_class(name: str) -> Column:
    return F.array_contains(F.col("classes"), name)


def with_inside(elements: DataFrame, wanted: Column, **ancestors: Column) -> DataFrame:
    """The ``wanted`` elements, with a boolean column per keyword: is one that meets it around them?

    Elements come in order and their intervals nest, so an element is enclosed exactly if one of
    the matching elements before it reaches as far as it.
    """
    rows = elements.filter(reduce(Column.__or__, ancestors.values(), wanted))
    before = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    reach = {name: F.max(F.when(found, F.col("end_pos"))).over(before) for name, found in ancestors.items()}
    return rows.withColumns({name: F.coalesce(end >= F.col("pos"), F.lit(False)) for name, end in reach.items()}).filter(wanted)


def with_text(selected: DataFrame, elements: DataFrame, column: str = "text") -> DataFrame:
    """Add the text between ``text_start`` and ``text_end`` of each row's page.

    Only the pieces of the page's text that hold it are read. Without a start it is NULL.
    """
    texts = elements.filter(F.col("page_text").isNotNull()).select("page_id", "page_text")
    first = F.floor(F.col("text_start") / CHUNK).cast("int")
    pieces = F.greatest(F.ceil(F.col("text_end") / CHUNK).cast("int") - first, F.lit(0))
    text = F.array_join(F.slice("page_text", first + 1, pieces), "")
    cut = text.substr(F.col("text_start") - first * CHUNK + 1, F.col("text_end") - F.col("text_start"))
    return selected.join(texts, "page_id", "left").withColumn(column, cut).drop("page_text")


def clean_element_text(c: Column | str = "text") -> Column:
    """Element text cleaned as display text (entities were decoded by the tokenizer)."""
    return collapse_white_space(c)


def label_key(c: Column | str = "head") -> Column:
    """Match key of a label element: its text, trailing colons removed, lower-cased.

    The key is only compared with the label constants, which are Cyrillic without any
    character whose full case folding differs from its lower case, so ``lower`` decides
    every match exactly as full folding would.
    """
    return F.lower(F.rtrim(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")), F.lit(":")))


def usable_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Fetch rows of one page kind ('profile' or 'listing') that carry a usable body."""
    return pages.filter(fetch_reason().isNull() & F.col("url").isNotNull() & (page_kind("url") == kind))


# JSON-LD -------------------------------------------------------------------------

JSONLD_OBJECT = "struct<`@type`: string, name: string, telephone: string, email: string, address: string>"
ORGANIZATION_TYPES = ["organization", "localbusiness", "corporation"]


def jsonld_objects(elements: DataFrame) -> DataFrame:
    """One row per top-level JSON object in each page's ``application/ld+json`` scripts.

    A script holds an object or a list; list items that are no objects and scripts that do
    not parse are skipped. Fields that hold objects or lists are kept as their JSON text.
    """
    scripts = elements.filter((F.col("tag") == "script") & (attr("type") == "application/ld+json"))
    parsed = scripts.select(
        "page_id",
        F.col("pos").alias("script_pos"),
        F.when(F.try_parse_json("raw_text").isNotNull(), json_items(strip_white_space(F.col("raw_text")))).alias("items"),
    )
    items = parsed.select("page_id", "script_pos", F.posexplode("items").alias("index", "item")).filter(
        F.col("item").startswith("{")
    )
    return items.withColumn("o", F.from_json("item", JSONLD_OBJECT)).select(
        "page_id",
        "script_pos",
        "index",
        F.col("o.`@type`").alias("type"),
        F.col("o.name").alias("name"),
        F.col("o.telephone").alias("telephone"),
        F.col("o.email").alias("email"),
        F.col("o.address").alias("address"),
    )


def jsonld_organizations(objects: DataFrame) -> DataFrame:
    """Per page, the first object whose ``@type`` is one of the organization types."""
    orgs = objects.filter(F.lower(F.col("type")).isin(*ORGANIZATION_TYPES))
    first = orgs.groupBy("page_id").agg(
        F.min(F.struct("script_pos", "index", "name", "telephone", "email", "address")).alias("o")
    )
    street = F.get_json_object(F.col("o.address"), "$.streetAddress")
    is_object = F.col("o.address").startswith("{")
    return first.select(
        "page_id",
        F.col("o.name").alias("name"),
        F.col("o.telephone").alias("telephone"),
        F.col("o.email").alias("email"),
        F.when(is_object, street).otherwise(F.col("o.address")).alias("address"),
    )


def json_items(c: Column) -> Column:
    """A JSON list's items as strings, or the value itself as a one-item list."""
    as_list = F.from_json(c, "array<string>")
    return F.when(c.isNull(), F.array().cast("array<string>")).when(
        c.startswith("[") & as_list.isNotNull(), F.array_compact(as_list)
    ).otherwise(F.array(c))


# Jobs over a tables folder ---------------------------------------------------------


def page_element_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page with a body, expanded to one row per element.

    An element's ancestors are the rows of its page with ``pos`` below its own and ``end_pos``
    at or beyond it (``depth`` counts them). Its text lies from ``text_start`` to ``text_end``
    in the page's text, whose pieces are ``page_text`` on the page's first row.
    """
    elements = page_elements(tables.fetched_pages(spark, tables_dir))
    return elements.drop("next_start", "next_end", "value_pos", "value_start", "value_end")


def jsonld_object_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level JSON-LD object of every fetched page."""
    return jsonld_objects(page_elements(tables.fetched_pages(spark, tables_dir)))


def jsonld_organization_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the first organization-typed JSON-LD object's name, phone, email, address."""
    return jsonld_organizations(jsonld_object_rows(spark, tables_dir))
