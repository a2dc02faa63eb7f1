"""Company profile extraction from the element table of profile pages.

Every source of a field becomes rows of one long "facts" table ``(page_id, field, o1,
o2, value)``, where ``(o1, o2)`` is the field's priority order (selector or label rank,
then document position). Only the sources of the fields asked for are planned
(``FACT_SOURCES``); those that read text name its place, and all texts are cut out of the
pages in one join. One ``groupBy(page_id)`` then folds all fields of a page at once: "first" fields take the minimum ``(o1, o2)``, list fields collect and sort their
values and keep each value's first occurrence. The fallbacks (labels after blocks,
JSON-LD after everything) are column expressions over that one row per page.

Rules, in brief:

* scope: elements inside the first ``.result_main``, or the whole page without one; it
  limits contact links, external links, address blocks, date subtitles and the
  description block, while headings, labels and JSON-LD use the whole page;
* heading priority: ``h1.company_name``, ``.company_header h1``, ``h1``,
  ``.company_name``; an empty winning heading leaves the name to JSON-LD;
* labels: candidate tags ``dt th td span div strong b label`` whose key (cleaned text,
  trailing colons removed, case-folded) equals a field label; only when a page has no
  exact match for a field, keys starting with ``label:`` count; the value is the next
  ``dd`` sibling of a ``dt``, the next ``td`` sibling of a ``th``/``td``, else the next
  sibling element;
* the director's position is the first director label (in list order) that appears as
  the key of a non-``td`` candidate anywhere on the page; "Name, title" is split when the
  title after the last comma is one of the director labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirloom.functions.contacts import clean_email, phone_display, phone_key
from dirloom.functions.text import clean_text, collapse_white_space
from dirloom.functions.urls import bare_host, canonical_url
from dirloom.operators.contacts import host_suffixes, link_flags
from dirloom.operators.html_pages import (
    attr,
    clean_element_text,
    has_class,
    json_items,
    jsonld_objects,
    jsonld_organizations,
    label_key,
    element_table,
    usable_pages,
    with_inside,
    with_text,
)
from dirloom.sources import tables

# Labels of profile fields, in priority order.
FIELD_LABELS = {
    "director": ["Директор", "Руководитель", "Генеральный директор", "Исполнительный директор"],
    "address": ["Адрес", "Юридический адрес", "Фактический адрес"],
    "activity": ["Виды деятельности", "Деятельность", "Услуги"],
    "last_updated": ["Дата обновления", "Информация обновлена", "Последнее обновление"],
    "legal_name": ["Юридическое название", "Юридическое наименование", "Полное наименование"],
    "description": ["Описание", "Тип организации", "О компании"],
}
# Subtitle that may precede the update date, besides the update-date labels.
DATE_SUBTITLE = "Дата обновления информации"
LABEL_TAGS = ["dt", "th", "td", "span", "div", "strong", "b", "label"]
POSITION_TAGS = ["dt", "th", "span", "div", "strong", "b", "label"]

_LABEL_FIELDS = {label.casefold(): (field, rank) for field, labels in FIELD_LABELS.items() for rank, label in enumerate(labels)}


def _label_map() -> Column:
    """Literal map from label key to (field, rank within the field's labels)."""
    return F.create_map(
        *[
            x
            for key, (field, rank) in _LABEL_FIELDS.items()
            for x in (F.lit(key), F.struct(F.lit(field).alias("field"), F.lit(rank).alias("rank")))
        ]
    )


_DATE_KEYS = [label.casefold() for label in FIELD_LABELS["last_updated"]] + [DATE_SUBTITLE.casefold()]
_DIRECTOR_KEYS = [label.casefold() for label in FIELD_LABELS["director"]]


# Classes that a source of facts looks for.
_CLASSES = ["result_main", "company_name", "company_header", "address_block", "preview_info_block", "inner_subtitle"]


def record_elements() -> Column:
    """Is the element one that :func:`extract_records` looks at? Most of a page is not."""
    # Labels hold no colon, so whatever matches one begins with it up to the first colon.
    labelled = F.lower(F.substring_index("head", ":", 1)).isin(*_LABEL_FIELDS, *_DATE_KEYS)
    jsonld = (F.col("tag") == "script") & (attr("type") == "application/ld+json")
    return F.col("tag").isin("a", "h1") | jsonld | F.arrays_overlap("classes", F.array(*map(F.lit, _CLASSES))) | labelled


def _fact(field: str | Column, o1: Column | int, o2: Column | int, value: Column) -> list[Column]:
    return [*_place(field, o1, o2), value.cast("string").alias("value")]


def _text_fact(field: str | Column, o1: Column | int, o2: Column | int, span: str | None = None) -> list[Column]:
    """A fact whose value is the text of the row's element, or of the element ``span``."""
    start, end = (F.col(f"{span}.{c}" if span else c).alias(c) for c in ("text_start", "text_end"))
    return [*_place(field, o1, o2), start, end]


def _place(field: str | Column, o1: Column | int, o2: Column | int) -> list[Column]:
    return [
        F.col("page_id"),
        (F.lit(field) if isinstance(field, str) else field).alias("field"),
        (F.lit(o1) if isinstance(o1, int) else o1).cast("int").alias("o1"),
        (F.lit(o2) if isinstance(o2, int) else o2).cast("int").alias("o2"),
    ]


def with_scope(elements: DataFrame) -> DataFrame:
    """Add ``in_scope``: inside the page's first ``.result_main``, or anywhere without one."""
    roots = elements.filter(has_class("result_main")).groupBy("page_id").agg(
        F.min(F.struct("pos", "end_pos")).alias("root")
    )
    scoped = elements.join(roots, "page_id", "left")
    in_scope = F.col("root").isNull() | (
        (F.col("pos") > F.col("root.pos")) & (F.col("pos") <= F.col("root.end_pos"))
    )
    return scoped.withColumn("in_scope", in_scope).drop("root")


def heading_facts(elements: DataFrame) -> DataFrame:
    h1 = F.col("tag") == "h1"
    named = has_class("company_name")
    headings = with_inside(elements, h1 | named, in_header=has_class("company_header"))
    rule = F.when(h1 & named, 1).when(h1 & F.col("in_header"), 2).when(h1, 3).otherwise(4)
    return headings.select(*_text_fact("name", rule, F.col("pos")))


def _matched(elements: DataFrame) -> DataFrame:
    """The label elements, with ``m`` (field and label rank) and ``tier`` (0 exact, 1 prefix)."""
    # Labels hold no colon, so both kinds of match begin with the label up to the first one.
    name = F.lower(F.substring_index("head", ":", 1))
    found = elements.filter(F.col("tag").isin(*LABEL_TAGS) & name.isin(*_LABEL_FIELDS))
    return found.withColumns({"m": F.try_element_at(_label_map(), name), "tier": F.when(label_key() == name, 0).otherwise(1)})


def _best_tier(matched: DataFrame) -> DataFrame:
    """Keep, per page and field, the matches of the best tier (prefixes only without exact)."""
    per_field = Window.partitionBy("page_id", F.col("m.field"))
    return matched.withColumn("best", F.min("tier").over(per_field)).filter(F.col("tier") == F.col("best"))


def label_matches(elements: DataFrame) -> DataFrame:
    """Label elements per page and field: exact matches, else prefix matches ``label:…``."""
    matched = _matched(elements.select("page_id", "pos", "tag", "head", "text_start", "text_end"))
    return with_text(_best_tier(matched), elements).select(
        "page_id",
        F.col("m.field").alias("field"),
        F.col("m.rank").alias("label_rank"),
        "pos",
        "tag",
        label_key(clean_element_text()).alias("key"),
        "tier",
    )


def labelled_elements(elements: DataFrame) -> DataFrame:
    """Each matched label with its value element: (page, field, label pos, value pos and text place)."""
    matched = _matched(elements.select("page_id", "pos", "tag", "head", "value_pos", "value_start", "value_end"))
    return _best_tier(matched).filter(F.col("value_pos").isNotNull()).select(
        "page_id",
        F.col("m.field").alias("field"),
        F.col("pos").alias("label_pos"),
        "value_pos",
        F.col("value_start").alias("text_start"),
        F.col("value_end").alias("text_end"),
    )


def label_values(elements: DataFrame) -> DataFrame:
    """Each matched label paired with its value: (page, field, label pos, value pos, value)."""
    return with_text(labelled_elements(elements), elements).select(
        "page_id", "field", "label_pos", "value_pos", clean_element_text().alias("value")
    )


def labelled_facts(elements: DataFrame) -> DataFrame:
    return labelled_elements(elements).select(*_text_fact(F.col("field"), 0, F.col("label_pos")))


def position_facts(elements: DataFrame) -> DataFrame:
    keys = elements.filter(F.col("tag").isin(*POSITION_TAGS)).select("page_id", label_key().alias("key"))
    found = keys.filter(F.col("key").isin(*_DIRECTOR_KEYS))
    rank = F.array_position(F.array(*[F.lit(k) for k in _DIRECTOR_KEYS]), F.col("key"))
    labels = F.array(*[F.lit(label) for label in FIELD_LABELS["director"]])
    return found.select(*_fact("director_position", rank, 0, F.element_at(labels, rank.cast("int"))))


def contact_facts(scoped: DataFrame) -> DataFrame:
    """The first in-scope link per phone key and per email address of a page."""
    anchors = scoped.filter(F.col("in_scope") & (F.col("tag") == "a")).withColumn("href", attr("href"))
    is_phone = F.col("href").startswith("tel:")
    email = collapse_white_space(clean_email("href"))
    links = anchors.filter(is_phone | F.col("href").startswith("mailto:")).select(
        "page_id",
        "pos",
        F.when(is_phone, F.lit("phone")).otherwise(F.lit("email")).alias("field"),
        F.when(is_phone, phone_display("href", decode_entities=False)).otherwise(email).alias("value"),
    )
    keyed = links.withColumn("key", F.when(F.col("field") == "phone", phone_key("value")).otherwise(F.col("value")))
    first = keyed.groupBy("page_id", "field", "key").agg(F.min(F.struct("pos", "value")).alias("f"))
    return first.select(*_fact(F.col("field"), 0, F.col("f.pos"), F.when(F.col("key").isNotNull(), F.col("f.value"))))


def link_facts(scoped: DataFrame, source_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """In-scope absolute links as website or social facts (own-site and app stores dropped)."""
    # The page address is joined before ``href`` is projected (see listings._ordered_links).
    anchors = scoped.join(source_urls, "page_id").filter(F.col("in_scope") & (F.col("tag") == "a"))
    absolute = anchors.withColumn("href", attr("href")).filter(F.col("href").rlike("^https?://"))
    # A link without an address is left in: its fact has no value. A filter would resolve each link twice.
    resolved = absolute.select("page_id", "pos", canonical_url("href", "source_url").alias("url"))
    hosts = resolved.withColumn("host", bare_host("url"))
    suffixes = hosts.select("page_id", "pos", "url", F.explode_outer(host_suffixes("host")).alias("s")).select(
        "page_id", "pos", "url", "s.exact", F.col("s.suffix").alias("host")
    )
    ruled = suffixes.join(rules.select("host", F.col("kind").alias("rule_kind")), "host", "left")
    classed = ruled.groupBy("page_id", "pos", "url").agg(*link_flags()).filter(~F.coalesce(F.col("dropped"), F.lit(False)))
    field = F.when(F.coalesce(F.col("social"), F.lit(False)), F.lit("social")).otherwise(F.lit("website"))
    return classed.select(*_fact(field, 0, F.col("pos"), F.col("url")))


def block_facts(scoped: DataFrame) -> DataFrame:
    blocks = F.array_compact(
        F.array(
            F.when(has_class("address_block"), F.lit("address_block")),
            F.when(has_class("preview_info_block"), F.lit("description_block")),
        )
    )
    return scoped.filter("in_scope").withColumn("block", F.explode(blocks)).select(*_text_fact(F.col("block"), 0, F.col("pos")))


def date_subtitle_facts(scoped: DataFrame) -> DataFrame:
    """The first in-scope date subtitle of each page with its next sibling's text."""
    subtitles = scoped.filter(F.col("in_scope") & has_class("inner_subtitle") & label_key().isin(*_DATE_KEYS))
    following = F.struct(F.col("next_start").alias("text_start"), F.col("next_end").alias("text_end")).alias("next")
    first = subtitles.groupBy("page_id").agg(F.min(F.struct("pos", following)).alias("s"))
    return first.select(*_text_fact("date_subtitle", 0, F.col("s.pos"), "s.next"))


# Per source of facts, the fields it gives.
FACT_SOURCES = {
    "heading": ["name"],
    "labels": ["director", "address", "activity", "last_updated", "legal_name", "description"],
    "position": ["director_position"],
    "contacts": ["phone", "email"],
    "links": ["website", "social"],
    "blocks": ["address_block", "description_block"],
    "date_subtitle": ["date_subtitle"],
}
ALL_FIELDS = [field for fields in FACT_SOURCES.values() for field in fields]


def _first(field: str) -> Column:
    return F.min(F.when(F.col("field") == field, F.struct("o1", "o2", "value")))


def _ordered(field: str) -> Column:
    pairs = F.collect_list(F.when((F.col("field") == field) & F.col("value").isNotNull(), F.struct("o1", "o2", "value")))
    return F.array_distinct(F.transform(F.array_sort(pairs), lambda p: p["value"]))


# Column of each field in the per-page row. Lists keep every distinct value in order, the
# others only the first fact, as a struct with its ``value``.
LISTS = {
    "director": "directors",
    "address": "labelled_addresses",
    "activity": "activities",
    "last_updated": "dates",
    "legal_name": "legal_names",
    "description": "descriptions",
    "phone": "phones",
    "email": "emails",
    "website": "websites",
    "social": "social_links",
    "address_block": "address_blocks",
}
FIRSTS = {
    "name": "name",
    "director_position": "position",
    "description_block": "description_block",
    "date_subtitle": "date_subtitle",
}


def profile_fields(elements: DataFrame, source_urls: DataFrame, rules: DataFrame, wanted: list[str] = ALL_FIELDS) -> DataFrame:
    """One row per profile page with the ``wanted`` fields, before JSON-LD backfill."""
    needed = {source for source, fields in FACT_SOURCES.items() if set(fields) & set(wanted)}
    scoped = with_scope(elements)
    texts = {
        "heading": lambda: heading_facts(elements),
        "labels": lambda: labelled_facts(elements),
        "blocks": lambda: block_facts(scoped),
        "date_subtitle": lambda: date_subtitle_facts(scoped),
    }
    values = {
        "position": lambda: position_facts(elements),
        "contacts": lambda: contact_facts(scoped),
        "links": lambda: link_facts(scoped, source_urls, rules),
    }
    facts = [build() for source, build in values.items() if source in needed]
    placed = [build() for source, build in texts.items() if source in needed]
    if placed:
        read = with_text(reduce(DataFrame.unionByName, placed).filter(F.col("field").isin(*wanted)), elements)
        facts.append(read.select("page_id", "field", "o1", "o2", clean_element_text().alias("value")))
    columns = [_ordered(f).alias(LISTS[f]) if f in LISTS else _first(f).alias(FIRSTS[f]) for f in wanted]
    return reduce(DataFrame.unionByName, facts).groupBy("page_id").agg(*columns)


def _dedupe_phones(items: Column) -> Column:
    """Phones from a list of raw values: one per comparison key, first spelling kept."""
    pairs = F.transform(items, lambda v: F.struct(phone_display(v, decode_entities=False).alias("d")))
    keyed = F.filter(
        F.transform(pairs, lambda p: F.struct(p["d"].alias("d"), phone_key(p["d"]).alias("k"))),
        lambda p: p["k"].isNotNull(),
    )
    firsts = F.aggregate(
        keyed,
        F.array().cast("array<struct<d:string,k:string>>"),
        lambda acc, p: F.when(F.exists(acc, lambda a: a["k"] == p["k"]), acc).otherwise(F.concat(acc, F.array(p))),
    )
    return F.transform(firsts, lambda p: p["d"])


def _first_of(column: str) -> Column:
    return F.try_element_at(F.col(column), F.lit(1))


def _addresses() -> Column:
    return F.when(F.size("address_blocks") > 0, F.col("address_blocks")).otherwise(F.col("labelled_addresses"))


def _last_updated() -> Column:
    return F.coalesce(_first_of("dates"), F.col("date_subtitle.value"))


def _description() -> Column:
    """An empty block gives NULL and rules the labelled description out."""
    return F.when(F.col("description_block").isNotNull(), F.col("description_block.value")).otherwise(_first_of("descriptions"))


def _director() -> tuple[Column, Column]:
    """The director's name and position; a known title after the last comma is split off."""
    director = _first_of("directors")
    title = F.regexp_extract(director, r",([^,]*)$", 1)
    splits = director.contains(",") & F.lower(F.trim(title)).isin(*_DIRECTOR_KEYS)
    name = F.when(splits, collapse_white_space(F.regexp_replace(director, r",[^,]*$", ""))).otherwise(director)
    position = F.when(splits, collapse_white_space(title)).otherwise(F.col("position.value"))
    return name.alias("director_name"), position.alias("director_position")


def assemble_records(fields: DataFrame, organizations: DataFrame) -> DataFrame:
    """Apply fallbacks, director split and JSON-LD backfill; one record per page."""
    empty = F.array().cast("array<string>")
    fields = fields.withColumns({c: F.coalesce(F.col(c), empty) for c in LISTS.values()})
    df = fields.join(organizations.select(
        "page_id",
        F.col("name").alias("org_name"),
        F.col("telephone").alias("org_phone"),
        F.col("email").alias("org_email"),
        F.col("address").alias("org_address"),
    ), "page_id", "left")
    org_addresses = F.array_compact(F.array(collapse_white_space("org_address")))
    org_emails = F.array_compact(F.transform(json_items(F.col("org_email")), lambda v: clean_email(v)))
    return df.select(
        "page_id",
        F.coalesce(F.col("name.value"), clean_text("org_name")).alias("company_name"),
        _first_of("legal_names").alias("legal_name"),
        _description().alias("company_description"),
        *_director(),
        F.when(F.size("phones") > 0, F.col("phones")).otherwise(_dedupe_phones(json_items(F.col("org_phone")))).alias("phone_numbers"),
        F.when(F.size("emails") > 0, F.col("emails")).otherwise(org_emails).alias("email_addresses"),
        F.col("websites"),
        F.when(F.size(_addresses()) > 0, _addresses()).otherwise(org_addresses).alias("addresses"),
        F.col("activities").alias("activity_types"),
        F.col("social_links"),
        _last_updated().alias("last_updated"),
    )


def extract_records(pages: DataFrame, elements: DataFrame, rules: DataFrame) -> DataFrame:
    """Records of profile pages: ``pages`` has ``page_id`` and the page's ``source_url``."""
    fields = pages.select("page_id").join(
        profile_fields(elements, pages.select("page_id", "source_url"), rules), "page_id", "left"
    )
    orgs = jsonld_organizations(jsonld_objects(elements))
    return assemble_records(fields, orgs)


# Jobs over a tables folder ---------------------------------------------------------


def _profile_elements(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = usable_pages(tables.fetched_pages(spark, tables_dir), "profile")
    return pages, element_table(pages, "profile-elements")


def profile_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of each profile page, flagged inside the page's profile block or not."""
    _, el = _profile_elements(spark, tables_dir)
    return with_scope(el).select("page_id", "pos", "end_pos", "parent_pos", "tag", "in_scope")


def profile_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, the heading chosen by selector priority, cleaned; NULL without a heading."""
    pages, el = _profile_elements(spark, tables_dir)
    best = heading_facts(el).groupBy("page_id").agg(F.min(F.struct("o1", "o2", "text_start", "text_end")).alias("h"))
    heads = with_text(best.select("page_id", "h.*"), el)
    return pages.select("page_id").join(heads, "page_id", "left").select(
        "page_id", F.col("o1").alias("selector_rank"), F.col("o2").alias("pos"), clean_element_text().alias("company_name")
    )


def label_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page and field, the matching label elements (exact, else prefix)."""
    _, el = _profile_elements(spark, tables_dir)
    return label_matches(el)


def label_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels paired with their value elements, one row per label."""
    _, el = _profile_elements(spark, tables_dir)
    return label_values(el)


def _per_page(pages: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per usable profile page; a page without any field gets empty lists."""
    empty = F.array().cast("array<string>")
    joined = pages.select("page_id").join(fields, "page_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), empty) for c in LISTS.values() if c in fields.columns})


def _fields(spark: SparkSession, tables_dir: str, *wanted: str) -> DataFrame:
    """The wanted fields of every usable profile page; nothing else is extracted."""
    pages, el = _profile_elements(spark, tables_dir)
    source_urls = pages.select("page_id", F.col("url").alias("source_url"))
    return _per_page(pages, profile_fields(el, source_urls, tables.host_rules(spark, tables_dir), list(wanted)))


def labelled_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, the legal name (first labelled value) and all activity types."""
    return _fields(spark, tables_dir, "legal_name", "activity").select(
        "page_id", F.try_element_at("legal_names", F.lit(1)).alias("legal_name"), F.col("activities").alias("activity_types")
    )


def contact_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, distinct phones and emails of in-scope tel: and mailto: links."""
    return _fields(spark, tables_dir, "phone", "email")


def external_profile_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, in-scope websites and social links."""
    return _fields(spark, tables_dir, "website", "social")


def profile_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, address blocks, else labelled addresses."""
    return _fields(spark, tables_dir, "address_block", "address").select("page_id", _addresses().alias("addresses"))


def profile_last_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, the first labelled update date, else the text after the date subtitle."""
    return _fields(spark, tables_dir, "last_updated", "date_subtitle").select("page_id", _last_updated().alias("last_updated"))


def profile_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, the director's name and position."""
    return _fields(spark, tables_dir, "director", "director_position").select("page_id", *_director())


def profile_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile page, the description block, else the first labelled description."""
    return _fields(spark, tables_dir, "description_block", "description").select("page_id", _description().alias("company_description"))


def jsonld_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records after filling empty name, phones, emails and addresses from JSON-LD."""
    return _records(spark, tables_dir).select(
        "page_id", "company_name", "phone_numbers", "email_addresses", "addresses"
    )


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, el = _profile_elements(spark, tables_dir)
    return extract_records(pages.select("page_id", F.col("url").alias("source_url")), el, tables.host_rules(spark, tables_dir))
