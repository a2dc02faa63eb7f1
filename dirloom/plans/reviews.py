"""What crawls tell when they are compared: with their own wishes, with earlier fetches, with
earlier runs and with what was exported.

* ``recrawl_worklist``: pages that a run wanted and never got, for the next crawl;
* ``profile_change_log``: what changed on a company's page from one fetch to the next;
* ``category_turnover``: companies that joined or left a category since its previous crawl;
* ``export_page_audit``: exported records that their stored pages do not bear out.

Two records are compared field by field, as text in the flat layout. Respelling and reordering
are no difference: names are compared by their match keys, lists as sets, phones as sets of
comparison keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirloom import schemas
from dirloom.functions.contacts import phone_key
from dirloom.functions.text import name_key
from dirloom.functions.urls import canonical_url, url_path
from dirloom.operators.fetch_log import fetch_reason, run_rejections
from dirloom.operators.html_pages import usable_pages
from dirloom.operators.records import flatten
from dirloom.plans import directory
from dirloom.sources import tables
from dirloom.sources.stages import materialize

COMPARED = [name for name in schemas.RECORD_FIELDS.names if name not in {"source_url", "scraped_at"}]


def _as_set(items: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(F.array_compact(items))))


def compared_fields(records: DataFrame) -> DataFrame:
    """Per record its ids and ``fields``: each one's name, its text and what decides on a difference."""
    keys = {name: _as_set(F.col(name)) for name in schemas.LIST_FIELDS}
    keys["phone_numbers"] = _as_set(F.transform("phone_numbers", lambda phone: phone_key(phone)))
    keys["company_name"] = name_key("company_name")
    keyed = records.withColumn("ord", F.lit(0)).withColumns({f"{name}_key": keys.get(name, F.col(name)) for name in COMPARED})
    flat = flatten(keyed, *[f"{name}_key" for name in COMPARED])
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text"), F.col(f"{name}_key").alias("key")) for name in COMPARED])
    return flat.select("record_id", "run_id", "source_url", fields.alias("fields"))


def differences(old: Column, new: Column) -> Column:
    """Per field that differs, a struct of its name, the ``old`` text and the ``new`` one."""
    pairs = F.zip_with(old, new, lambda a, b: F.struct(a["field"].alias("field"), a["text"].alias("old"), b["text"].alias("new"), a["key"].eqNullSafe(b["key"]).alias("same")))
    return F.filter(pairs, lambda pair: ~pair["same"])


def unfetched(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per valid run, its wanted pages without a usable fetch, with attempts and latest failure.

    Wanted are the start page, the listings and the profile links within the run's limit. Where
    the start page is missing, nothing else is known to be wanted.
    """
    accepted = run_rejections(runs)[0]
    lookup = materialize(directory.page_lookup(pages), "page-lookup")
    listings = directory.listing_pages(accepted, pages, lookup)
    limited = directory.limit_frontier(directory.link_frontier(listings, accepted), accepted)
    missing = (
        listings.seeds.filter(~F.col("usable")).select("run_id", F.col("seed_url").alias("url"), F.lit("listing").alias("kind"))
        .unionByName(listings.listings.filter(~F.col("usable")).select("run_id", "url", F.lit("listing").alias("kind")))
        .unionByName(directory.attach_pages(limited, lookup).filter(~directory.found()).select("run_id", "url", F.lit("profile").alias("kind")))
    )
    plain = directory.without_tail
    fetches = pages.select("run_id", plain(canonical_url("url")).alias("plain"), "page_id", "fetched_at", "status", "error", fetch_reason().alias("reason"))
    attempts = fetches.groupBy("run_id", "plain").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("fetched_at", "page_id", "reason", "status", "error")).alias("last")
    )
    return missing.withColumn("plain", plain(F.col("url"))).join(attempts, ["run_id", "plain"], "left").select(
        "run_id",
        "url",
        "kind",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.when(F.col("attempts").isNull(), F.lit("never_fetched")).otherwise(F.col("last.reason")).alias("reason"),
        F.col("last.fetched_at").alias("last_fetch"),
        F.col("last.status").alias("last_status"),
        F.col("last.error").alias("last_error"),
    )


def named_page_records(runs: DataFrame, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored records of all usable profile pages that name a company."""
    return materialize(directory.all_page_records(runs, pages, rules).filter(F.col("company_name").isNotNull()), "page-records")


def changes(runs: DataFrame, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per profile page and field, what differs from the address's fetch just before, in any run."""
    records = named_page_records(runs, pages, rules)
    fetched = pages.select(F.col("page_id").alias("record_id"), "fetched_at")
    rows = compared_fields(records).join(fetched, "record_id")
    in_time = Window.partitionBy("source_url").orderBy("fetched_at", "record_id")
    before = F.lag(F.struct("record_id", "fields")).over(in_time)
    changed = rows.withColumn("before", before).filter(F.col("before").isNotNull())
    return changed.withColumn("change", F.explode(differences(F.col("before.fields"), F.col("fields")))).select(
        F.col("record_id").alias("page_id"),
        F.col("change.field").alias("field"),
        "source_url",
        F.col("before.record_id").alias("previous_page_id"),
        F.col("fetched_at").alias("changed_at"),
        F.col("change.old").alias("old_value"),
        F.col("change.new").alias("new_value"),
    )


def turnover(runs: DataFrame, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Companies that only one of a category's run and its previous run links.

    A run counts if it links companies and got all its listings; otherwise companies would seem
    to have left. A company is known by the number that ends its address.
    """
    lookup = materialize(directory.page_lookup(pages), "page-lookup")
    listings = directory.listing_pages(runs, pages, lookup)
    frontier = directory.link_frontier(listings, runs)
    whole = listings.listings.groupBy("run_id").agg(F.bool_and("usable").alias("whole")).filter("whole")
    by_time = Window.partitionBy("category").orderBy("as_of", "run_id")
    counted = runs.join(whole, "run_id", "left_semi").join(frontier, "run_id", "left_semi")
    pairs = counted.select("run_id", F.lag("run_id").over(by_time).alias("previous_run_id")).filter(F.col("previous_run_id").isNotNull())
    linked = frontier.withColumn("company", F.regexp_extract(url_path("url"), r"(\d+)/?$", 1)).groupBy("run_id", "company").agg(
        F.min(F.struct("ord", "url"))["url"].alias("url")
    )
    linked = materialize(linked, "linked-companies")
    side = lambda change, run: F.struct(F.lit(change).alias("change"), F.col(run).alias("linked_by"))
    sides = pairs.select("run_id", "previous_run_id", F.explode(F.array(side("joined", "run_id"), side("left", "previous_run_id"))).alias("side"))
    present = sides.select("run_id", "previous_run_id", "side.*").join(linked.withColumnRenamed("run_id", "linked_by"), "linked_by")
    once = present.groupBy("run_id", "previous_run_id", "company").agg(F.count(F.lit(1)).alias("sides"), F.first(F.struct("change", "linked_by", "url")).alias("only")).filter("sides = 1")
    changed = materialize(once.select("run_id", "company", "only.change", "previous_run_id", F.col("only.linked_by").alias("linked_by"), "only.url"), "turnover")
    wanted = changed.select(F.col("linked_by").alias("run_id"), "url").distinct()
    attached = directory.attach_pages(wanted, lookup).filter(directory.found()).select("run_id", "url", "page_id")
    attached = materialize(attached, "turnover-pages")
    first = attached.groupBy("page_id").agg(F.min("run_id").alias("run_id"), F.min("url").alias("source_url"))
    names = directory.page_records(first, pages, runs, rules)[0].select(F.col("record_id").alias("page_id"), "company_name")
    named = attached.join(names, "page_id").select(F.col("run_id").alias("linked_by"), "url", "company_name")
    return changed.join(named, ["linked_by", "url"], "left").select("run_id", "company", "change", "previous_run_id", "company_name")


def audited(runs: DataFrame, pages: DataFrame, rules: DataFrame, exported: DataFrame) -> DataFrame:
    """Exported records that differ from their page or have none, and pages without a record.

    A record's page is the one that a run finds for its address, if it names a company.
    """
    lookup = materialize(directory.page_lookup(pages), "page-lookup")
    found = named_page_records(runs, pages, rules)
    addressed = compared_fields(exported).withColumn("url", canonical_url("source_url"))
    attached = directory.attach_pages(addressed, lookup).withColumn("page_id", F.when(directory.found(), F.col("page_id")))
    named = found.select(F.col("record_id").alias("page_id"), F.lit(True).alias("named"))
    placed = attached.join(named, "page_id", "left").withColumn("page_id", F.when(F.col("named"), F.col("page_id")))
    placed = materialize(placed.select("run_id", "record_id", "page_id", "source_url", "fields"), "audited-records")
    none = F.lit(None).cast("string")
    on_page = compared_fields(found).select(F.col("record_id").alias("page_id"), F.col("fields").alias("on_page"))
    differing = placed.join(on_page, "page_id").withColumn("d", F.explode(differences(F.col("fields"), F.col("on_page"))))
    own = found.select("run_id", F.col("source_url").alias("url")).distinct()
    chosen = directory.attach_pages(own, lookup).filter(directory.found()).select("page_id").distinct()
    left_out = found.withColumnRenamed("record_id", "page_id").join(chosen, "page_id", "left_semi").join(placed, "page_id", "left_anti")
    layout = ["run_id", "record_id", "page_id", "source_url"]
    values = lambda finding, old, new: [finding.alias("finding"), old.alias("exported_value"), new.alias("page_value")]
    return (
        placed.filter(F.col("page_id").isNull()).select(*layout, *values(F.lit("no_page"), none, none))
        .unionByName(differing.select(*layout, *values(F.col("d.field"), F.col("d.old"), F.col("d.new"))))
        .unionByName(left_out.withColumn("record_id", F.lit(None).cast("long")).select(*layout, *values(F.lit("not_exported"), none, none)))
    )


# Jobs over a tables folder ---------------------------------------------------------


def recrawl_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing and profile page that a run wanted but never got."""
    return unfetched(tables.crawl_runs(spark, tables_dir), tables.fetched_pages(spark, tables_dir))


def profile_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed on each company profile between one fetch and the next, field by field."""
    return changes(*directory.inputs(spark, tables_dir))


def category_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The companies that joined or left a category since its previous crawl."""
    return turnover(*directory.inputs(spark, tables_dir))


def export_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported records checked against what their stored pages yield now."""
    return audited(*directory.inputs(spark, tables_dir), tables.company_records(spark, tables_dir))
