"""One master list of companies from the records of all crawl runs.

Runs export the same company again and again, under changing spellings. Records belong to
one company if they share an identity key (source address, or name with first phone or
first website), directly or over other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirloom.functions.contacts import clean_email, phone_display, phone_key
from dirloom.functions.urls import canonicalize_url
from dirloom.operators.components import components, stored
from dirloom.operators.dedup import identity_keys
from dirloom.sources import tables

MERGED_LISTS = ["phone_numbers", "email_addresses", "websites", "source_urls"]


def with_company_ids(records: DataFrame) -> DataFrame:
    """Add ``company_id``, the smallest record_id among the records of the same company."""
    keys = identity_keys(records).where("value <> ''").select("record_id", "kind", F.coalesce("name_key", F.lit("")).alias("name_key"), "value")
    key = ["kind", "name_key", "value"]
    # Every record links to the first one of its key: as many edges as keys, however many share one.
    firsts = keys.groupBy(*key).agg(F.min("record_id").alias("first"))
    companies = components(keys.join(firsts, key).select(F.col("record_id").alias("a"), F.col("first").alias("b")))
    found = companies.select(F.col("node").alias("record_id"), F.col("root").alias("company_id"))
    return records.join(found, "record_id", "left").withColumn("company_id", F.coalesce("company_id", "record_id"))


def merged_contacts(records: DataFrame) -> DataFrame:
    """Per ``company_id``, its cleaned contact values in order of first appearance.

    Phones are told apart by their comparison key and shown in their first spelling.
    """
    listed = records.withColumn("source_urls", F.array("source_url"))

    def placed(name: str):
        values = F.coalesce(name, F.array().cast("array<string>"))
        return F.transform(values, lambda value, place: F.struct(F.lit(name).alias("list"), place.alias("place"), value.alias("value")))

    values = F.concat(*map(placed, MERGED_LISTS))
    rows = listed.select("company_id", "scraped_at", "record_id", F.explode(values).alias("v")).select(
        "company_id",
        F.struct("scraped_at", "record_id", "v.place").alias("pos"),
        "v.list",
        phone_display(F.when(F.col("v.list") == "phone_numbers", F.col("v.value"))).alias("phone"),
        clean_email(F.when(F.col("v.list") == "email_addresses", F.col("v.value"))).alias("email"),
        F.when(F.col("v.list").isin("websites", "source_urls"), F.col("v.value")).alias("address"),
    )
    rows = canonicalize_url(rows, "address", None, "url").withColumn("shown", F.coalesce("phone", "email", "url"))
    firsts = (
        rows.withColumn("match", F.coalesce(phone_key("phone"), "shown"))
        .where(F.col("match").isNotNull())
        .groupBy("company_id", "list", "match")
        .agg(F.min(F.struct("pos", "shown")).alias("first"))
    )
    in_order = lambda name: F.transform(F.array_sort(F.collect_list(F.when(F.col("list") == name, F.col("first")))), lambda first: first["shown"])
    return firsts.groupBy("company_id").agg(*[in_order(name).alias(name) for name in MERGED_LISTS])


def master_list(records: DataFrame) -> DataFrame:
    """One row per company: latest name, number of records and runs, and all its contacts."""
    located = with_company_ids(records)
    latest = F.struct("scraped_at", "record_id", "company_name")
    per_run = located.groupBy("company_id", "run_id").agg(F.count("*").alias("records"), F.max(latest).alias("latest"))
    companies = per_run.groupBy("company_id").agg(
        F.max("latest")["company_name"].alias("company_name"), F.sum("records").alias("records"), F.count("run_id").alias("runs")
    )
    none = F.array().cast("array<string>")
    return companies.join(merged_contacts(located), "company_id", "left").select(
        "company_id", "company_name", "records", "runs", *[F.coalesce(name, none).alias(name) for name in MERGED_LISTS]
    )


def grouped_businesses(companies: DataFrame) -> DataFrame:
    """Companies tied to others by a phone, an email address or a website, with their group.

    Chains of ties form one group, named by its smallest ``company_id``.
    """
    def tied(kind: str, values) -> Column:
        return F.transform(values, lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    ties = F.concat(
        tied("phone", F.transform("phone_numbers", lambda phone: phone_key(phone))), tied("email", F.col("email_addresses")), tied("website", F.col("websites"))
    )
    held = companies.select("company_id", F.explode(ties).alias("tie")).filter(F.col("tie.value").isNotNull())
    firsts = held.groupBy("tie").agg(F.min("company_id").alias("first"))
    groups = components(held.join(firsts, "tie").select(F.col("company_id").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("companies"))
    named = groups.join(sizes, "root").select(F.col("node").alias("company_id"), F.col("root").alias("group_id"), "companies")
    return named.join(companies.select("company_id", "company_name"), "company_id")


def business_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of differently named companies that share phones, email addresses or websites."""
    return grouped_businesses(stored(company_master_list(spark, tables_dir), "companies"))


def company_master_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the company records of all runs into one row per real company."""
    return master_list(tables.company_records(spark, tables_dir))
