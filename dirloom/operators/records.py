"""Jobs over parsed company records: flat export layout, audits and per-run statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirloom import schemas
from dirloom.functions.text import clean_text, is_blank, utc_iso_seconds
from dirloom.functions.urls import canonicalize_url
from dirloom.operators.dedup import first_wins
from dirloom.session import stable_output_dir, output_root
from dirloom.sources import tables
from dirloom.sources.csv_export import write_csv_per_group
from dirloom.sources.snapshots import write_snapshot

SCALAR_FIELDS = [
    "company_name",
    "legal_name",
    "company_description",
    "director_name",
    "director_position",
]
FLAT_COLUMNS = ["record_id", "run_id", "ord", *[name for name, _ in schemas.CSV_HEADERS]]


def flatten(records: DataFrame, *kept: str) -> DataFrame:
    """Records as 14 text columns: lists joined by '; ' (empty list -> NULL), time as ISO text.

    Further columns named in ``kept`` stay as they are.
    """
    tz = records.sparkSession.conf.get("spark.sql.session.timeZone")
    lists = {
        name: F.when(F.size(F.array_compact(name)) > 0, F.array_join(name, "; "))
        for name in schemas.LIST_FIELDS
    }
    return records.select(
        "record_id",
        "run_id",
        "ord",
        *SCALAR_FIELDS,
        *[lists[name].alias(name) for name in schemas.LIST_FIELDS],
        "last_updated",
        "source_url",
        utc_iso_seconds("scraped_at", tz).alias("scraped_at"),
        *kept,
    ).select(*FLAT_COLUMNS, *kept)


def export_csv(flat: DataFrame, out_dir: str, unknown_run: str = "unknown") -> None:
    """Write flattened records as one CSV per run, ordered by ord then record_id."""
    write_csv_per_group(
        flat.withColumn("export_run", F.coalesce("run_id", F.lit(unknown_run))),
        "export_run",
        ["ord", "record_id"],
        schemas.CSV_HEADERS,
        out_dir,
    )


def dedup_summary(decisions: DataFrame, unknown_run: str = "unknown") -> DataFrame:
    """Per run: records in, duplicates removed, rows exported."""
    return decisions.groupBy(F.coalesce("run_id", F.lit(unknown_run)).alias("run")).agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(~F.col("kept")).alias("duplicates_removed"),
        F.count_if("kept").alias("rows_exported"),
    )


def missing_directors(records: DataFrame) -> DataFrame:
    return records.filter(is_blank("director_name")).select(
        "record_id", "run_id", "company_name", "source_url"
    )


def record_stats(records: DataFrame) -> DataFrame:
    """Per run: records and how many carry each kind of contact, a director and a date."""

    def has_item(c: str):
        return F.exists(F.col(c), lambda x: x.isNotNull())

    return records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_item("phone_numbers")).alias("with_phone"),
        F.count_if(has_item("email_addresses")).alias("with_email"),
        F.count_if(has_item("websites")).alias("with_website"),
        F.count_if(has_item("social_links")).alias("with_social"),
        F.count_if(~is_blank("director_name")).alias("with_director"),
        F.count_if(F.col("last_updated").isNotNull()).alias("with_date"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
    )


def per_category(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per category: runs with records, records, and the share of records with a phone."""
    per_run = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("phone_numbers") > 0).alias("with_phone"),
    )
    joined = per_run.join(runs.select("run_id", "category"), "run_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("records").cast("long").alias("records"),
        (F.sum("with_phone") / F.sum("records")).cast("double").alias("phone_share"),
    )


def fill_drift(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and field, the share of records that fill it, beside the category's previous run.

    A text is filled if it holds more than white space, a list if any element does. Runs
    without records are passed over; a category's first run has nothing to compare with.
    """
    fields = [name for name, _ in schemas.CSV_HEADERS if name not in ("source_url", "scraped_at")]

    def filled(name: str):
        return F.exists(name, lambda item: ~is_blank(item)) if name in schemas.LIST_FIELDS else ~is_blank(name)

    shares = F.array(*[F.struct(F.lit(name).alias("field"), (F.count_if(filled(name)) / F.count(F.lit(1))).alias("share")) for name in fields])
    before = Window.partitionBy("category").orderBy("as_of", "run_id")
    compared = (
        records.groupBy("run_id")
        .agg(shares.alias("shares"))
        .join(runs.select("run_id", "category", "as_of"), "run_id")
        .select("run_id", "shares", F.lag("run_id").over(before).alias("previous_run_id"), F.lag("shares").over(before).alias("previous"))
        .where(F.col("previous_run_id").isNotNull())
    )
    pairs = F.explode(F.arrays_zip("shares", "previous")).alias("pair")
    return compared.select("run_id", "previous_run_id", pairs).select(
        "run_id", "pair.shares.field", "previous_run_id", "pair.shares.share", F.col("pair.previous.share").alias("previous_share")
    )


def activity_counts(records: DataFrame) -> DataFrame:
    """Per cleaned activity type: record rows listing it and distinct runs among them."""
    # Repeated rows are counted first, so that each counts where one row's types must not repeat.
    rows = records.groupBy("record_id", "run_id", "activity_types").agg(F.count(F.lit(1)).alias("copies"))
    types = rows.withColumn("raw", F.explode("activity_types")).withColumn("activity_type", clean_text("raw"))
    per_record = types.filter(F.col("activity_type").isNotNull()).drop("raw").distinct()
    per_run = per_record.groupBy("activity_type", "run_id").agg(F.sum("copies").alias("n"))
    return per_run.groupBy("activity_type").agg(
        F.sum("n").cast("long").alias("records"), F.count("run_id").alias("runs")
    )


def canonical_sources(records: DataFrame) -> DataFrame:
    rows = records.filter(F.col("source_url").isNotNull())
    return canonicalize_url(rows, "source_url", None, "address").filter(F.col("address").isNotNull())


def companies_in_several_runs(records: DataFrame) -> DataFrame:
    rows = canonical_sources(records.select("run_id", "source_url", "scraped_at"))
    per_run = rows.groupBy("address", "run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("scraped_at").alias("first"),
        F.max("scraped_at").alias("last"),
    )
    grouped = per_run.groupBy("address").agg(
        F.count("run_id").alias("runs"),
        F.sum("n").cast("long").alias("records"),
        F.min("first").alias("first_scraped"),
        F.max("last").alias("last_scraped"),
    )
    return grouped.filter(F.col("runs") >= 2)


def latest_snapshot(records: DataFrame) -> DataFrame:
    """Per canonical profile address, the most recently scraped record and its version count.

    NULL scrape times count as oldest; ties go to the larger record_id.
    """
    rows = canonical_sources(records.select("record_id", "run_id", "company_name", "source_url", "scraped_at"))
    latest = rows.groupBy("address").agg(
        F.max(F.struct("scraped_at", "record_id", "run_id", "company_name")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        F.col("address").alias("source_url"),
        F.col("latest.record_id").alias("record_id"),
        F.col("latest.run_id").alias("run_id"),
        F.col("latest.company_name").alias("company_name"),
        F.col("latest.scraped_at").alias("scraped_at"),
        "versions",
    )


# Jobs over a tables folder ---------------------------------------------------------


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company records in the 14-column display layout."""
    return flatten(tables.company_records(spark, tables_dir))


def records_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV per run of all records and return the rows written."""
    flat = flatten(tables.company_records(spark, tables_dir))
    export_csv(flat, out_dir or stable_output_dir(spark, "records_csv", tables_dir))
    return flat


def deduplicated_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export only first-wins survivors, one CSV per run, with a per-run duplicate report."""
    records = tables.company_records(spark, tables_dir)
    decisions = first_wins(records)
    flat = flatten(records).join(decisions.filter("kept").select("record_id"), "record_id", "left_semi")
    out = out_dir or stable_output_dir(spark, "dedup_csv", tables_dir)
    export_csv(flat, f"{out}/records")
    summary = dedup_summary(decisions)
    write_csv_per_group(
        summary,
        "run",
        [],
        [("records_in", "Records In"), ("duplicates_removed", "Duplicates Removed"), ("rows_exported", "Rows Exported")],
        f"{out}/summary",
    )
    return flat


def missing_director_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a director name, for manual follow-up."""
    return missing_directors(tables.company_records(spark, tables_dir))


def run_record_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, record counts by contact kind, director and date."""
    return record_stats(tables.company_records(spark, tables_dir))


def records_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory category, runs, records and the share with a phone."""
    return per_category(tables.company_records(spark, tables_dir), tables.crawl_runs(spark, tables_dir))


def activity_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records list each cleaned activity type."""
    return activity_counts(tables.company_records(spark, tables_dir))


def cross_run_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles exported by two or more runs."""
    return companies_in_several_runs(tables.company_records(spark, tables_dir))


def latest_company_snapshot(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current directory table: the latest record per profile, written as a new snapshot."""
    snap = latest_snapshot(tables.company_records(spark, tables_dir))
    return write_snapshot(snap, table_dir or f"{output_root(spark)}/company_snapshot")


# DuckDB statements of what the jobs above return, over the crawl tables as views. ----

_SQL_BLANK = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*"


def _sql_joined(column: str) -> str:
    items = f"list_filter({column}, lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({items}) > 0 THEN array_to_string({items}, '; ') END AS {column}"


FLATTEN_RECORDS_SQL = f"""
SELECT record_id, run_id, ord, company_name, legal_name, company_description, director_name,
       director_position, {_sql_joined('phone_numbers')}, {_sql_joined('email_addresses')},
       {_sql_joined('websites')}, {_sql_joined('addresses')}, {_sql_joined('activity_types')},
       {_sql_joined('social_links')}, last_updated, source_url,
       strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS scraped_at
FROM company_records
"""

MISSING_DIRECTOR_SQL = f"""
SELECT record_id, run_id, company_name, source_url FROM company_records
WHERE director_name IS NULL OR regexp_full_match(director_name, '{_SQL_BLANK}')
"""

RUN_RECORD_STATS_SQL = f"""
SELECT run_id, count(*) AS records,
  count(*) FILTER (WHERE len(list_filter(phone_numbers, lambda x: x IS NOT NULL)) > 0) AS with_phone,
  count(*) FILTER (WHERE len(list_filter(email_addresses, lambda x: x IS NOT NULL)) > 0) AS with_email,
  count(*) FILTER (WHERE len(list_filter(websites, lambda x: x IS NOT NULL)) > 0) AS with_website,
  count(*) FILTER (WHERE len(list_filter(social_links, lambda x: x IS NOT NULL)) > 0) AS with_social,
  count(*) FILTER (WHERE NOT (director_name IS NULL OR regexp_full_match(director_name, '{_SQL_BLANK}'))) AS with_director,
  count(*) FILTER (WHERE last_updated IS NOT NULL) AS with_date,
  min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM company_records GROUP BY run_id
"""

RECORDS_PER_CATEGORY_SQL = """
SELECT r.category, count(DISTINCT c.run_id) AS runs, count(*) AS records,
       (count(*) FILTER (WHERE len(c.phone_numbers) > 0))::DOUBLE / count(*) AS phone_share
FROM company_records c JOIN crawl_runs r ON c.run_id = r.run_id
GROUP BY r.category
"""


def field_fill_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notice fields that extraction stopped filling, run by run within a category."""
    return fill_drift(tables.company_records(spark, tables_dir), tables.crawl_runs(spark, tables_dir))
