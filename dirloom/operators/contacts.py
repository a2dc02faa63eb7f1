"""Jobs over raw contact values (long form: one row per entity, position and value).

Per-entity lists keep first-occurrence order. Order is a column (``pos``), never the
order rows happen to arrive in: each list is built by first reducing to one row per
(entity, value) with its first position -- a map-side-combined aggregate, so a hot entity
with many repeats is shrunk before the shuffle -- and then collecting the surviving
(pos, value) pairs per entity and sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirloom.functions.contacts import clean_email, phone_display, phone_key
from dirloom.functions.text import clean_text, strip_white_space
from dirloom.functions.urls import bare_host, canonicalize_url
from dirloom.sources import tables


def _ordered_values(pairs: Column) -> Column:
    """Sorted (pos, value) structs -> the values, first occurrence of each kept."""
    return F.array_distinct(F.transform(F.array_sort(pairs), lambda p: p["v"]))


def first_occurrence_lists(
    df: DataFrame, group_cols: list[str], value: str, out: str
) -> DataFrame:
    """Per group, the distinct non-NULL ``value``s ordered by first ``pos``.

    Groups whose values are all NULL get an empty list.
    """
    firsts = df.groupBy(*group_cols, value).agg(F.min("pos").alias("pos"))
    pair = F.when(F.col(value).isNotNull(), F.struct(F.col("pos").alias("p"), F.col(value).alias("v")))
    return firsts.groupBy(*group_cols).agg(_ordered_values(F.collect_list(pair)).alias(out))


# Cleaned single values -------------------------------------------------------------


def cleaned_text(contacts: DataFrame) -> DataFrame:
    return contacts.select("entity_id", "pos", "kind", "value", clean_text("value").alias("cleaned"))


def phone_displays(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.col("kind") == "phone").select(
        "entity_id", "pos", "value", phone_display("value").alias("display")
    )


def phone_keys(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.col("kind") == "phone").select(
        "entity_id", "pos", "value", phone_key(phone_display("value")).alias("phone_key")
    )


def emails(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.col("kind") == "email").select(
        "entity_id", "pos", "value", clean_email("value").alias("email")
    )


def canonical_urls(contacts: DataFrame) -> DataFrame:
    urls = contacts.filter(F.col("kind") == "url").select("entity_id", "pos", "value", "base_url")
    return canonicalize_url(urls, "value", "base_url", "url").drop("base_url")


# Per-entity lists ------------------------------------------------------------------


def distinct_values(contacts: DataFrame) -> DataFrame:
    cleaned = contacts.select("entity_id", "kind", "pos", clean_text("value").alias("cleaned"))
    return first_occurrence_lists(cleaned, ["entity_id", "kind"], "cleaned", "values")


def distinct_phones(contacts: DataFrame) -> DataFrame:
    rows = contacts.filter(F.col("kind") == "phone").select(
        "entity_id", "pos", phone_display("value").alias("display")
    )
    rows = rows.withColumn("phone_key", phone_key("display"))
    firsts = rows.groupBy("entity_id", "phone_key").agg(
        F.min(F.when(F.col("phone_key").isNotNull(), F.struct(F.col("pos").alias("p"), F.col("display").alias("v")))).alias("first")
    )
    return firsts.groupBy("entity_id").agg(_ordered_values(F.collect_list("first")).alias("phones"))


def distinct_emails(contacts: DataFrame) -> DataFrame:
    rows = contacts.filter(F.col("kind") == "email").select(
        "entity_id", "pos", clean_text(clean_email("value")).alias("email")
    )
    return first_occurrence_lists(rows, ["entity_id"], "email", "emails")


def distinct_urls(contacts: DataFrame) -> DataFrame:
    rows = canonical_urls(contacts).select("entity_id", "pos", "url")
    return first_occurrence_lists(rows, ["entity_id"], "url", "urls")


def external_links(contacts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per entity, canonical absolute links split into websites and social links.

    Own-site and app-store hosts are dropped by exact host match (after removing one
    'www.'); a host is social if it equals a social host or is a subdomain of one. The
    rules table is tiny and fixed, so Spark broadcasts it by its size estimate; the
    parent-domain test is an equi-join on each host suffix, not a theta join.
    """
    absolute = contacts.filter(
        (F.col("kind") == "url")
        & strip_white_space("value").rlike(r"^https?://")
    ).select("entity_id", "pos", "value", "base_url")
    urls = canonicalize_url(absolute, "value", "base_url", "url").select("entity_id", "pos", "url")
    firsts = urls.groupBy("entity_id", "url").agg(F.min("pos").alias("pos"))
    kinds = link_kinds(firsts.select("url").distinct(), rules)
    classed = firsts.join(kinds, "url", "left")
    keep = F.col("url").isNotNull() & ~F.coalesce(F.col("dropped"), F.lit(False))
    pair = F.struct(F.col("pos").alias("p"), F.col("url").alias("v"))
    social = F.coalesce(F.col("social"), F.lit(False))
    return classed.groupBy("entity_id").agg(
        _ordered_values(F.collect_list(F.when(keep & ~social, pair))).alias("websites"),
        _ordered_values(F.collect_list(F.when(keep & social, pair))).alias("social_links"),
    )


def link_kinds(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For distinct canonical URLs: ``dropped`` (own site / app store) and ``social`` flags."""
    hosts = urls.filter(F.col("url").isNotNull()).withColumn("host", bare_host("url"))
    exploded = hosts.select("url", F.explode(host_suffixes("host")).alias("s")).select(
        "url", "s.exact", F.col("s.suffix").alias("host")
    )
    matched = exploded.join(rules.select("host", F.col("kind").alias("rule_kind")), "host")
    return matched.groupBy("url").agg(*link_flags())


def host_suffixes(host: str) -> Column:
    """The host and its parent domains, as structs of ``exact`` (is it the host itself?) and ``suffix``."""
    labels = F.split(F.col(host), r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.struct(
            (i == 1).alias("exact"),
            F.array_join(F.slice(labels, i, F.size(labels) - i + 1), ".").alias("suffix"),
        ),
    )


def link_flags() -> tuple[Column, Column]:
    """``dropped`` and ``social`` of a link, from the rules (``rule_kind``) of its host's suffixes."""
    return (
        F.bool_or(F.col("exact") & F.col("rule_kind").isin("own_site", "app_store")).alias("dropped"),
        F.bool_or(F.col("rule_kind") == "social").alias("social"),
    )


def website_hosts(contacts: DataFrame, rules: DataFrame) -> DataFrame:
    """(entity_id, host) for every website an entity links, host without one 'www.'."""
    sites = external_links(contacts, rules).select("entity_id", F.explode("websites").alias("url"))
    return sites.select("entity_id", bare_host("url").alias("host"))


# Aggregate reports -----------------------------------------------------------------


def shared_phone_keys(contacts: DataFrame) -> DataFrame:
    keys = phone_keys(contacts).filter(F.col("phone_key").isNotNull())
    per_entity = keys.groupBy("phone_key", "entity_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_entity.groupBy("phone_key")
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.min("entity_id").alias("first_entity"),
            F.sum("rows").alias("rows"),
        )
        .filter(F.col("entities") >= 2)
    )


def email_domain_counts(contacts: DataFrame) -> DataFrame:
    rows = emails(contacts).filter(F.col("email").contains("@"))
    rows = rows.withColumn("domain", F.substring_index("email", "@", -1)).filter(F.col("domain") != "")
    # Two-level counts (distinct pairs, then rows per domain) shuffle only distinct pairs.
    entities = rows.select("domain", "entity_id").distinct().groupBy("domain").agg(
        F.count(F.lit(1)).alias("entities")
    )
    addresses = rows.select("domain", "email").distinct().groupBy("domain").agg(
        F.count(F.lit(1)).alias("addresses")
    )
    return entities.join(addresses, "domain")


def top_website_hosts(contacts: DataFrame, rules: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts linked by the most entities; ties by host in code-point order."""
    pairs = website_hosts(contacts, rules).distinct()
    counts = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("entities"))
    top = counts.orderBy(F.col("entities").desc(), F.col("host").asc()).limit(k)
    # The window sees only the k rows left after the top-k, so one partition is fine.
    order = Window.orderBy(F.col("entities").desc(), F.col("host").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "host", "entities")


def distinct_host_estimate(contacts: DataFrame) -> DataFrame:
    """URL count and distinct-host count, from one pass that first counts URLs per host.

    The partial aggregate shrinks each partition to its hosts, so the count is exact and a
    host with a large share of all links costs no more than any other.
    """
    urls = canonical_urls(contacts).filter(F.col("url").isNotNull())
    per_host = urls.groupBy(F.lower(bare_host("url")).alias("host")).agg(F.count(F.lit(1)).alias("links"))
    return per_host.agg(
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("urls"), F.count(F.lit(1)).alias("hosts")
    )



# Jobs over a tables folder ---------------------------------------------------------


def clean_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw contact values with HTML entities decoded and white space collapsed."""
    return cleaned_text(tables.raw_contacts(spark, tables_dir))


def clean_phone_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display form of every raw phone value or ``tel:`` link."""
    return phone_displays(tables.raw_contacts(spark, tables_dir))


def phone_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparison key of every raw phone value."""
    return phone_keys(tables.raw_contacts(spark, tables_dir))


def clean_email_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case address of every raw email value or ``mailto:`` link."""
    return emails(tables.raw_contacts(spark, tables_dir))


def canonical_url_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical http(s) form of every raw URL value, resolved against its page."""
    return canonical_urls(tables.raw_contacts(spark, tables_dir))


def distinct_entity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and kind, cleaned values in first-occurrence order."""
    return distinct_values(tables.raw_contacts(spark, tables_dir))


def distinct_entity_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, one phone per comparison key in its first spelling."""
    return distinct_phones(tables.raw_contacts(spark, tables_dir))


def distinct_entity_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, distinct lower-case addresses in first-seen order."""
    return distinct_emails(tables.raw_contacts(spark, tables_dir))


def distinct_entity_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, distinct canonical URLs in first-seen order."""
    return distinct_urls(tables.raw_contacts(spark, tables_dir))


def external_link_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, websites and social links without own-site and app-store hosts."""
    return external_links(tables.raw_contacts(spark, tables_dir), tables.host_rules(spark, tables_dir))


def shared_phone_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone keys used by two or more entities."""
    return shared_phone_keys(tables.raw_contacts(spark, tables_dir))


def email_domain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities and distinct addresses per email domain."""
    return email_domain_counts(tables.raw_contacts(spark, tables_dir))


def top_website_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty website hosts linked by the most entities."""
    return top_website_hosts(tables.raw_contacts(spark, tables_dir), tables.host_rules(spark, tables_dir))


def approx_distinct_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL count and estimated distinct external hosts."""
    return distinct_host_estimate(tables.raw_contacts(spark, tables_dir))
