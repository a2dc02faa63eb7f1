"""The directory export: crawl runs + fetched pages -> deduplicated records, quarantine,
per-run counters, gates, report and CSV files.

Stages, each a DataFrame job (expensive intermediates are written once to the shared
checkpoint folder and read back, so later branches neither re-parse pages nor carry long
lineage):

1. ``page_lookup``: one fetch per (run, canonical URL): the first usable one, else the first.
2. ``listing_pages``: per run the seed (listing 0) and the seed's pager links (listing
   1, 2, ... in pager order), without pager links that equal the seed apart from a
   trailing slash or query. Later pagers are not followed.
3. ``link_frontier``: profile links of the usable listing pages, distinct per run, with
   ``ord = listing * 2^32 + position`` -- comparable, not dense, so no global sort.
4. ``limit_frontier``: the first ``max_rows`` links per run. The cut-off is found from
   per-listing link counts (a running sum over a run's listing pages), then applied with
   a rank inside one listing page, so no task ever sorts a whole run's frontier.
5. ``extract``: every usable attempted profile page becomes one record, placed at the first
   link that leads to it; a failed fetch, an unreadable page or a record without name go to
   the quarantine instead. Further links to a page (its address with a slash or query more)
   count as parsed and as duplicates.
6. first-wins dedup, counters, gates and the run report. Runs whose settings are invalid fail
   their gate and export nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirloom import schemas
from dirloom.functions.text import utc_iso_seconds
from dirloom.functions.urls import canonical_url, url_path
from dirloom.operators.dedup import first_wins
from dirloom.operators.fetch_log import LISTING_PATH, fetch_reason, run_rejections
from dirloom.operators.html_pages import element_table, usable_pages
from dirloom.operators.listings import pagination_links, profile_links
from dirloom.operators.profiles import extract_records, record_elements
from dirloom.operators.records import flatten
from dirloom.session import stable_output_dir
from dirloom.sources import tables
from dirloom.sources.csv_export import write_csv_per_group
from dirloom.sources.snapshots import read_latest, write_snapshot
from dirloom.sources.stages import materialize

LISTING_SHIFT = 2**32

# Run report rows, in order; the note names the link count and the limit.
REPORT_METRICS = [
    "Source Category URL",
    "Scrape Timestamp (UTC)",
    "Configured Maximum Rows",
    "Available Profile Links",
    "Successful Rows",
    "Failed Rows",
    "Duplicate Count",
    "Note",
]
# What the page lookup tells of a fetch; ``reason`` is NULL for a usable page.
OUTCOME = ["page_id", "reason", "status", "error"]


def page_lookup(pages: DataFrame) -> DataFrame:
    """(run_id, url) -> the first usable fetch of that canonical URL in the run, else its first
    failure, and the outcome."""
    rows = pages.filter(F.col("run_id").isNotNull() & F.col("url").isNotNull()).select(
        "run_id", canonical_url("url").alias("url"), "page_id", fetch_reason().alias("reason"), "status", "error"
    )
    # Rows without an address are told by an aggregate: a filter on it would resolve each address twice.
    first = rows.groupBy("run_id", "url").agg(
        F.min(F.struct(F.col("reason").isNotNull().alias("failed"), *OUTCOME)).alias("f"), F.bool_or(F.col("url").isNotNull()).alias("addressed")
    )
    return first.filter("addressed").select("run_id", "url", *[f"f.{name}" for name in OUTCOME])


def attach_pages(wanted: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the fetch outcome (``page_id``, ``reason``, ``status``, ``error``) of each ``url`` of a run.

    A usable page under the exact address comes first, then a usable one whose address
    differs only by query or trailing slash. Without either, the failure of the exact
    address is reported, else that of the other.
    """
    plain = lookup.groupBy("run_id", without_tail(F.col("url")).alias("plain")).agg(
        F.min(F.struct(F.col("reason").isNotNull().alias("failed"), *OUTCOME)).alias("other")
    )
    exact = lookup.withColumn("exact", F.struct(*OUTCOME)).select("run_id", "url", "exact")
    matched = wanted.withColumn("plain", without_tail(F.col("url"))).join(exact, ["run_id", "url"], "left").join(plain, ["run_id", "plain"], "left")
    other = F.col("exact").isNull() | (F.col("exact.reason").isNotNull() & ~F.coalesce("other.failed", F.lit(True)))
    pick = lambda name: F.when(other, F.col(f"other.{name}")).otherwise(F.col(f"exact.{name}")).alias(name)
    return matched.select(*wanted.columns, *map(pick, OUTCOME))


def found() -> Column:
    """Did :func:`attach_pages` find a usable page?"""
    return F.col("page_id").isNotNull() & F.col("reason").isNull()


def without_tail(url: Column) -> Column:
    """An address without its query and trailing slashes."""
    return F.regexp_replace(F.substring_index(url, "?", 1), "/+$", "")


def _parse(pages: DataFrame, wanted: DataFrame, name: str, used: Column | None = None) -> DataFrame:
    """Element table of the wanted page ids only, parsed once and materialized."""
    bodies = pages.select("page_id", "html").join(wanted.select("page_id").distinct(), "page_id", "left_semi")
    return element_table(bodies, name, used)


@dataclass
class Listings:
    seeds: DataFrame  # run_id, seed_url, page_id, usable
    listings: DataFrame  # run_id, listing, url, page_id, usable
    elements: DataFrame  # elements of usable listing pages


def listing_pages(runs: DataFrame, pages: DataFrame, lookup: DataFrame) -> Listings:
    """The seed and its pager links per run, and the elements of their usable pages.

    All usable listing-shaped pages a run fetched are parsed in one pass: pager links
    always have the listing shape, so the pages a run reads are among them, and one pass
    avoids parsing the seeds first and the other listings after.
    """
    starts = runs.select("run_id", "base_url", canonical_url("start_url").alias("url"))
    seeds = attach_pages(starts, lookup).withColumnRenamed("url", "seed_url").withColumn("usable", found())
    usable_seeds = seeds.filter("usable")
    candidates = lookup.filter(F.col("reason").isNull() & url_path("url").rlike(LISTING_PATH)).select("page_id")
    elements = _parse(pages, candidates.union(usable_seeds.select("page_id")), "listing-elements")
    seed_el = elements.join(usable_seeds.select("page_id"), "page_id", "left_semi")
    pagers = pagination_links(seed_el, usable_seeds.select("page_id", "base_url"))
    pager_rows = pagers.join(usable_seeds.select("page_id", "run_id", "seed_url"), "page_id").filter(
        without_tail(F.col("url")) != without_tail(F.col("seed_url"))
    ).select("run_id", F.col("link_rank").alias("listing"), "url")
    seed_rows = usable_seeds.select("run_id", F.lit(0).alias("listing"), F.col("seed_url").alias("url"))
    wanted = seed_rows.unionByName(pager_rows)
    listings = attach_pages(wanted, lookup).select("run_id", "listing", "url", "page_id", found().alias("usable"))
    listings = materialize(listings, "listings")
    used = elements.join(listings.filter("usable").select("page_id").distinct(), "page_id", "left_semi")
    return Listings(seeds.select("run_id", "seed_url", "page_id", "usable"), listings, used)


def link_frontier(listings: Listings, runs: DataFrame) -> DataFrame:
    """Per run, distinct profile links of usable listing pages, first ``ord`` kept."""
    usable = listings.listings.filter("usable").select("run_id", "listing", "page_id")
    bases = usable.join(runs.select("run_id", "base_url"), "run_id").select("page_id", "base_url").distinct()
    links = profile_links(listings.elements, bases)
    placed = links.join(usable, "page_id").select(
        "run_id", (F.col("listing").cast("long") * LISTING_SHIFT + F.col("link_rank")).alias("ord"), "url"
    )
    frontier = placed.groupBy("run_id", "url").agg(F.min("ord").alias("ord"))
    return materialize(frontier.select("run_id", "ord", "url"), "frontier")


def limit_frontier(frontier: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's first ``max_rows`` links in ``ord`` order (all of them without a limit)."""
    with_listing = frontier.withColumn("listing", (F.col("ord") / LISTING_SHIFT).cast("long"))
    per_listing = with_listing.groupBy("run_id", "listing").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("run_id").orderBy("listing").rowsBetween(Window.unboundedPreceding, -1)
    before = per_listing.withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
    limits = before.join(runs.select("run_id", "max_rows"), "run_id").filter(
        F.col("max_rows").isNull() | (F.col("before") < F.col("max_rows"))
    )
    in_listing = Window.partitionBy("run_id", "listing").orderBy("ord")
    ranked = with_listing.join(limits.select("run_id", "listing", "before", "max_rows"), ["run_id", "listing"])
    ranked = ranked.withColumn("rank", F.col("before") + F.row_number().over(in_listing))
    kept = ranked.filter(F.col("max_rows").isNull() | (F.col("rank") <= F.col("max_rows")))
    return kept.select("run_id", "ord", "url")


@dataclass
class Extraction:
    attempted: DataFrame  # run_id, ord, url, page_id, reason
    records: DataFrame  # record rows (records with a name), one per page
    repeats: DataFrame  # run_id, ord, url, record_id: further links to a page that has a record
    quarantine: DataFrame  # run_id, ord, url, stage, reason, and the fetch's status and error text


def page_records(pages: DataFrame, bodies: DataFrame, runs: DataFrame, rules: DataFrame, *kept: str) -> tuple[DataFrame, DataFrame]:
    """One record per page of ``pages`` (``page_id``, ``run_id``, ``source_url`` and the ``kept``
    columns), and the pages that cannot be read with their error.

    ``bodies`` holds the markup (``page_id``, ``html``). Records are stamped with their run's start.
    """
    elements = _parse(bodies, pages, "record-elements", record_elements())
    broken = elements.filter(F.col("error").isNotNull()).select("page_id", "error")
    fields = extract_records(pages.select("page_id", "source_url"), elements.filter(F.col("error").isNull()), rules)
    records = pages.join(broken, "page_id", "left_anti").join(fields, "page_id").join(
        runs.select("run_id", F.col("as_of").alias("scraped_at")), "run_id", "left"
    )
    return records.select(F.col("page_id").alias("record_id"), "run_id", *kept, *schemas.RECORD_FIELDS.names), broken


def all_page_records(runs: DataFrame, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One record per usable profile page of the whole fetch log."""
    profiles = usable_pages(pages, "profile").select("page_id", "run_id", canonical_url("url").alias("source_url"))
    return page_records(profiles, pages, runs, rules)[0]


def extract(attempted: DataFrame, runs: DataFrame, pages: DataFrame, lookup: DataFrame, rules: DataFrame) -> Extraction:
    """Records of the attempted links' pages, and the links that yield none."""
    tried = materialize(attach_pages(attempted, lookup), "attempted")
    to_page = Window.partitionBy("page_id").orderBy("ord", "url")
    usable = tried.filter(found()).select("run_id", "ord", "url", "page_id", F.row_number().over(to_page).alias("link"))
    first_links = usable.filter("link = 1").select("page_id", "run_id", "ord", F.col("url").alias("source_url"))
    records, broken = page_records(first_links, pages, runs, rules, "ord")
    records = materialize(records, "records")
    named = records.filter(F.col("company_name").isNotNull())
    fetch_failed = tried.filter(~found()).select(
        "run_id", "ord", "url", F.lit("fetch").alias("stage"), F.lit("fetch_failed").alias("reason"), "status", "error"
    )
    parse_failed = usable.join(broken, "page_id").select(
        "run_id", "ord", "url", F.lit("parse").alias("stage"), F.lit("parse_failed").alias("reason"), "error"
    )
    nameless = records.filter(F.col("company_name").isNull()).select(F.col("record_id").alias("page_id"))
    no_name = usable.join(nameless, "page_id", "left_semi").select(
        "run_id", "ord", "url", F.lit("parse").alias("stage"), F.lit("no_name").alias("reason")
    )
    repeats = usable.filter("link > 1").withColumnRenamed("page_id", "record_id").join(named, "record_id", "left_semi")
    return Extraction(
        tried.select("run_id", "ord", "url", "page_id", "reason"),
        named,
        repeats.drop("link"),
        fetch_failed.unionByName(parse_failed, allowMissingColumns=True).unionByName(no_name, allowMissingColumns=True),
    )


@dataclass
class DirectoryResult:
    runs: DataFrame
    listings: Listings
    frontier: DataFrame
    limited: DataFrame
    extraction: Extraction
    decisions: DataFrame
    counters: DataFrame
    exported: DataFrame


def build(spark: SparkSession, runs: DataFrame, pages: DataFrame, rules: DataFrame) -> DirectoryResult:
    lookup = materialize(page_lookup(pages), "page-lookup")
    listings = listing_pages(runs, pages, lookup)
    frontier = link_frontier(listings, runs)
    limited = limit_frontier(frontier, runs)
    extraction = extract(limited, runs, pages, lookup, rules)
    decisions = materialize(first_wins(extraction.records), "decisions")
    # Report, gates and exports all read the counters and the exported rows: made once each.
    counters = materialize(run_counters(runs, listings, frontier, limited, extraction, decisions), "counters")
    passing = counters.filter(F.col("status") == "ok").select("run_id")
    kept = decisions.filter("kept").select("record_id")
    exported = materialize(
        extraction.records.join(kept, "record_id", "left_semi").join(passing, "run_id", "left_semi"), "exported"
    )
    return DirectoryResult(runs, listings, frontier, limited, extraction, decisions, counters, exported)


def run_counters(runs, listings: Listings, frontier, limited, extraction: Extraction, decisions) -> DataFrame:
    """Per run counters and the run's gate: ``status`` 'ok' or 'failed' with ``failure``.

    ``attempted = parsed + failed`` and ``exported = parsed - duplicates``.
    """

    def count_per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    seeds = listings.seeds.select("run_id", F.col("usable").alias("seed_usable"))
    listing_n = count_per_run(listings.listings, "category_pages_discovered")
    dup = decisions.groupBy("run_id").agg(
        F.count_if(~F.col("kept")).alias("records_removed"), F.count_if("kept").alias("final_rows_exported")
    )
    invalid = run_rejections(runs)[1].withColumnRenamed("reason", "rejection")
    out = runs.select("run_id").join(invalid, "run_id", "left").join(seeds, "run_id", "left")
    for part in (
        listing_n,
        count_per_run(frontier, "company_links_found"),
        count_per_run(limited, "profiles_attempted"),
        count_per_run(extraction.records, "records"),
        count_per_run(extraction.repeats, "repeats"),
        count_per_run(extraction.quarantine, "profiles_failed"),
        dup,
    ):
        out = out.join(part, "run_id", "left")
    repeats = F.coalesce("repeats", F.lit(0))
    out = out.withColumns(
        {"profiles_successfully_parsed": F.col("records") + repeats, "duplicates_removed": F.col("records_removed") + repeats}
    )
    names = [
        "category_pages_discovered",
        "company_links_found",
        "profiles_attempted",
        "profiles_successfully_parsed",
        "profiles_failed",
        "duplicates_removed",
        "final_rows_exported",
    ]
    out = out.select("run_id", "rejection", "seed_usable", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    failure = (
        F.when(F.col("rejection").isNotNull(), F.col("rejection"))
        .when(~F.coalesce(F.col("seed_usable"), F.lit(False)), F.lit("seed_unusable"))
        .when(F.col("company_links_found") == 0, F.lit("no_links"))
        .when(F.col("final_rows_exported") == 0, F.lit("no_records"))
    )
    return out.withColumn("failure", failure).withColumn(
        "status", F.when(F.col("failure").isNull(), F.lit("ok")).otherwise(F.lit("failed"))
    ).drop("rejection", "seed_usable")


def run_report(runs: DataFrame, counters: DataFrame) -> DataFrame:
    """Per run, the eight (Metric, Value) report rows in order."""
    tz = runs.sparkSession.conf.get("spark.sql.session.timeZone")
    joined = runs.join(counters, "run_id")
    limit = F.col("max_rows")
    note = F.when(
        limit.isNotNull() & (F.col("company_links_found") < limit),
        F.format_string("Only %d profile links were found; up to %d rows were asked for.", F.col("company_links_found"), limit),
    ).otherwise(F.lit(""))
    values = [
        F.col("start_url"),
        utc_iso_seconds("as_of", tz),
        F.coalesce(limit.cast("string"), F.lit("")),
        F.col("company_links_found").cast("string"),
        F.col("final_rows_exported").cast("string"),
        F.col("profiles_failed").cast("string"),
        F.col("duplicates_removed").cast("string"),
        note,
    ]
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("line"), F.lit(m).alias("metric"), v.alias("value"))
            for i, (m, v) in enumerate(zip(REPORT_METRICS, values))
        ]
    )
    return joined.select("run_id", F.inline(rows)).select("run_id", "line", "metric", "value")


def write_exports(result: DirectoryResult, out_dir: str, runs_to_write: DataFrame | None = None) -> None:
    """Write records CSV, report CSV and quarantine per passing run below ``out_dir``."""
    exported = result.exported
    report = run_report(result.runs, result.counters).join(
        result.counters.filter(F.col("status") == "ok").select("run_id"), "run_id", "left_semi"
    )
    quarantine = result.extraction.quarantine
    if runs_to_write is not None:
        exported = exported.join(runs_to_write, "run_id", "left_semi")
        report = report.join(runs_to_write, "run_id", "left_semi")
        quarantine = quarantine.join(runs_to_write, "run_id", "left_semi")
    write_csv_per_group(flatten(exported), "run_id", ["ord", "record_id"], schemas.CSV_HEADERS, f"{out_dir}/records")
    write_csv_per_group(report, "run_id", ["line"], [("metric", "Metric"), ("value", "Value")], f"{out_dir}/summary")
    for name, df in (("quarantine", quarantine), ("exported", flatten(exported))):
        # A run's rows are brought together first, or every task would write a file for every run.
        df.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
            f"{out_dir}/{name}"
        )


# Jobs over a tables folder ---------------------------------------------------------


def inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The crawl runs, the fetch log and the host rules."""
    return (
        tables.crawl_runs(spark, tables_dir),
        tables.fetched_pages(spark, tables_dir),
        tables.host_rules(spark, tables_dir),
    )


def listing_page_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the listing pages to read: the seed, then its pager links, in order."""
    runs, pages, _ = inputs(spark, tables_dir)
    lookup = materialize(page_lookup(pages), "page-lookup")
    return listing_pages(runs, pages, lookup).listings


def profile_link_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, ordered distinct profile links of its usable listing pages, before any limit."""
    runs, pages, _ = inputs(spark, tables_dir)
    lookup = materialize(page_lookup(pages), "page-lookup")
    return link_frontier(listing_pages(runs, pages, lookup), runs)


def limited_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the first ``max_rows`` profile links in frontier order."""
    runs, pages, _ = inputs(spark, tables_dir)
    lookup = materialize(page_lookup(pages), "page-lookup")
    return limit_frontier(link_frontier(listing_pages(runs, pages, lookup), runs), runs)


def _extraction(spark: SparkSession, tables_dir: str) -> Extraction:
    runs, pages, rules = inputs(spark, tables_dir)
    lookup = materialize(page_lookup(pages), "page-lookup")
    limited = limit_frontier(link_frontier(listing_pages(runs, pages, lookup), runs), runs)
    return extract(limited, runs, pages, lookup, rules)


def profile_record_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable profile page of the fetch log as one 14-field company record.

    ``record_id`` is the page's id and ``source_url`` its canonical address. Refetched pages
    have a record each; the company name is NULL where the page gives none.
    """
    return all_page_records(*inputs(spark, tables_dir))


def profile_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, attempted profile links that yield no record, with the reason."""
    return _extraction(spark, tables_dir).quarantine


def run_counter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: listings, links, attempted, parsed, failed, duplicates and exported."""
    runs, pages, rules = inputs(spark, tables_dir)
    return build(spark, runs, pages, rules).counters.drop("status", "failure")


def run_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, 'ok' or 'failed' with the failing gate."""
    runs, pages, rules = inputs(spark, tables_dir)
    return build(spark, runs, pages, rules).counters.select("run_id", "status", "failure")


def run_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the eight report rows."""
    runs, pages, rules = inputs(spark, tables_dir)
    return run_report(runs, build(spark, runs, pages, rules).counters)


def directory_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole export: write every passing run's files and return the exported records.

    Without ``out_dir`` an export of the same tables replaces the one before.
    """
    runs, pages, rules = inputs(spark, tables_dir)
    result = build(spark, runs, pages, rules)
    write_exports(result, out_dir or stable_output_dir(spark, "directory_export", tables_dir))
    return flatten(result.exported)


def resumable_export(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    rules: DataFrame,
    out_dir: str,
    runs_per_pass: int | None = None,
) -> DataFrame:
    """Export runs in passes, recording finished runs, so a stopped export can restart.

    Runs already listed in ``<out_dir>/_done`` are skipped. Each pass builds and writes
    the remaining runs (``runs_per_pass`` at a time, in run_id order) and then records
    them as done; a pass that stops before recording is simply redone, and its files are
    replaced run by run. The final files equal those of one uninterrupted export.
    Returns the exported records of every finished run.
    """
    done_dir = f"{out_dir}/_done"
    while True:
        done = read_latest(spark, done_dir)
        todo = runs if done is None else runs.join(done, "run_id", "left_anti")
        if runs_per_pass is not None:
            todo = todo.orderBy("run_id").limit(runs_per_pass)
        todo = materialize(todo, "resume-runs")
        if todo.isEmpty():
            break
        write_exports(build(spark, todo, pages, rules), out_dir)
        finished = todo.select("run_id") if done is None else done.unionByName(todo.select("run_id"))
        write_snapshot(finished, done_dir)
    layout = flatten(spark.createDataFrame([], schemas.COMPANY_RECORDS)).schema
    return spark.read.schema(layout).parquet(f"{out_dir}/exported")


def resume_interrupted_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish (or start) a restartable export into ``out_dir`` and return all exported records."""
    runs, pages, rules = inputs(spark, tables_dir)
    return resumable_export(spark, runs, pages, rules, out_dir or stable_output_dir(spark, "resumable_export", tables_dir))
