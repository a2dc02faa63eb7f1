"""Jobs over the raw fetch log and the run settings.

The fetch log is large (one row per fetch attempt, bodies up to hundreds of KB), so every
job here projects away ``html`` as early as it can -- lengths and fingerprints are
computed in the scan's stage, and only narrow rows reach a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirloom.functions.text import is_blank, strip_white_space
from dirloom.functions.urls import strip_fragment, url_path
from dirloom.session import fresh_output_dir
from dirloom.sources import tables

# Path shapes of directory pages, matched in full and ignoring ASCII case.
PROFILE_PATH = r"(?i)^/(?:ru|am|en)/companies/[a-z0-9-]+/[0-9]+/?$"
LISTING_PATH = r"(?i)^/(?:ru|am|en)/yellow_pages-[0-9]+/yp/[0-9]+/?$"


def fetch_reason() -> Column:
    """Why a fetch row is unusable: 'error', 'status', 'empty', or NULL when usable."""
    error, status, html = F.col("error"), F.col("status"), F.col("html")
    return (
        F.when(error.isNotNull(), F.lit("error"))
        .when(status.isNull() | ~status.between(200, 299), F.lit("status"))
        .when(is_blank(html), F.lit("empty"))
    )


def page_kind(url: Column | str) -> Column:
    """'profile', 'listing' or 'other' by the URL's path alone (host and query ignored)."""
    path = url_path(url)
    return (
        F.when(path.rlike(PROFILE_PATH), F.lit("profile"))
        .when(path.rlike(LISTING_PATH), F.lit("listing"))
        .otherwise(F.lit("other"))
    )


@dataclass
class SnapshotScan:
    """One row per (run, address) and the fetch rows that could not be placed."""

    snapshot: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> DataFrame:
        """One row: how many fetch rows have no URL."""
        return self.rejected.agg(F.count(F.lit(1)).alias("rows_without_url"))


def snapshot_scan(pages: DataFrame) -> SnapshotScan:
    """Reduce fetch attempts to one row per (run_id, address); the smallest page_id decides.

    ``address`` is the URL without its fragment. ``fetch_count`` counts every attempt;
    ``usable`` and ``reason`` come from the kept (first) row only.
    """
    rows = pages.select(
        "page_id",
        "run_id",
        "url",
        "fetched_at",
        fetch_reason().alias("reason"),
    )
    placed = rows.filter(F.col("run_id").isNotNull() & F.col("url").isNotNull())
    rejected = rows.filter(F.col("url").isNull())
    snap = (
        placed.withColumn("address", strip_fragment("url"))
        .groupBy("run_id", "address")
        .agg(
            F.min(F.struct("page_id", "fetched_at", "reason")).alias("first"),
            F.count(F.lit(1)).alias("fetch_count"),
        )
        .select(
            "run_id",
            "address",
            F.col("first.page_id").alias("page_id"),
            F.col("first.fetched_at").alias("fetched_at"),
            "fetch_count",
            F.col("first.reason").isNull().alias("usable"),
            F.col("first.reason").alias("reason"),
        )
    )
    return SnapshotScan(snap, rejected)


def status_by_run(pages: DataFrame) -> DataFrame:
    """Per run: fetches by outcome class, distinct URLs, first and last fetch."""
    error, status = F.col("error"), F.col("status")
    cls = (
        F.when(error.isNotNull() & status.isNull(), F.lit("transport_error"))
        .when((status.isNotNull() & ~status.between(200, 299)) | error.isNotNull(), F.lit("http_error"))
        .when(is_blank("html"), F.lit("empty"))
        .otherwise(F.lit("usable"))
    )
    rows = pages.select("run_id", "url", "fetched_at", cls.alias("cls"))
    counts = {c: F.sum(F.when(F.col("cls") == c, 1).otherwise(0)) for c in ("usable", "http_error", "transport_error", "empty")}
    # First reduce to (run, url): a run with a tenth of all fetches is shrunk by the
    # partial aggregate before its single final group is formed.
    per_url = rows.groupBy("run_id", "url").agg(
        F.count(F.lit(1)).alias("fetches"),
        *[v.alias(k) for k, v in counts.items()],
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_url.groupBy("run_id").agg(
        F.sum("fetches").cast("long").alias("fetches"),
        *[F.sum(k).cast("long").alias(k) for k in counts],
        F.count("url").alias("distinct_urls"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def refetches(pages: DataFrame) -> DataFrame:
    """Addresses fetched more than once in a run, with whether the body changed.

    Bodies are compared by a 96-bit fingerprint (xxhash64 and murmur3) computed in the
    scan, so no body crosses a shuffle.
    """
    rows = pages.filter(F.col("run_id").isNotNull() & F.col("url").isNotNull()).select(
        "run_id",
        strip_fragment("url").alias("address"),
        "page_id",
        "fetched_at",
        F.sha2("html", 256).alias("body"),
    )
    grouped = rows.groupBy("run_id", "address").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.min("page_id").alias("first_page_id"),
        F.min("body").alias("least_body"),
        F.max("body").alias("most_body"),
    )
    changed = F.col("least_body") != F.col("most_body")
    return grouped.filter(F.col("fetches") >= 2).select(
        "run_id",
        "address",
        "fetches",
        "first_fetch",
        "last_fetch",
        "first_page_id",
        F.coalesce(changed, F.lit(False)).alias("changed"),
    )


def failures_by_hour(pages: DataFrame) -> DataFrame:
    """Hourly (UTC) counts of unusable fetches by reason, with distinct runs affected."""
    rows = pages.filter(F.col("fetched_at").isNotNull()).select(
        F.timestamp_seconds(F.floor(F.unix_timestamp("fetched_at") / 3600) * 3600).alias("hour"), fetch_reason().alias("reason"), "run_id"
    ).filter(F.col("reason").isNotNull())
    per_run = rows.groupBy("hour", "reason", "run_id").agg(F.count(F.lit(1)).alias("n"))
    return per_run.groupBy("hour", "reason").agg(
        F.sum("n").cast("long").alias("failures"), F.count("run_id").alias("runs")
    )


def kind_volume(pages: DataFrame) -> DataFrame:
    """Per run and page kind: pages, total and largest markup length in code points."""
    size = F.coalesce(F.length("html"), F.lit(0)).cast("long")
    kind = F.when(F.col("url").isNull(), F.lit("other")).otherwise(page_kind("url"))
    rows = pages.select("run_id", kind.alias("kind"), size.alias("chars"))
    return rows.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("chars").cast("long").alias("chars"),
        F.max("chars").cast("long").alias("max_chars"),
    )


def classify_urls(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("url").isNotNull()).select("page_id", "url", page_kind("url").alias("kind"))


def late_fetches(pages: DataFrame, runs: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Fetches stamped before their run started or more than ``max_lag_days`` after."""
    joined = pages.select("page_id", "run_id", "fetched_at").join(
        runs.select("run_id", "as_of"), "run_id"
    ).filter(F.col("fetched_at").isNotNull() & F.col("as_of").isNotNull())
    timing = (
        F.when(F.col("fetched_at") < F.col("as_of"), F.lit("early"))
        .when(F.col("fetched_at") > F.col("as_of") + F.expr(f"INTERVAL {max_lag_days} DAYS"), F.lit("late"))
    )
    return joined.select(
        "page_id",
        "run_id",
        "fetched_at",
        timing.alias("timing"),
        # Integral division truncates toward zero, as whole seconds of lag should.
        F.expr("(unix_micros(fetched_at) - unix_micros(as_of)) div 1000000").alias("lag_seconds"),
    ).filter(F.col("timing").isNotNull())


def fetch_quarantine(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetch rows into (accepted, quarantined with reason).

    Reasons, first that applies: 'no_url', 'unknown_run', 'bad_status' (outside
    100..599). Fetch outcomes such as 404 or a timeout are not quarantine reasons.
    """
    known = runs.select("run_id").distinct().withColumn("known_run", F.lit(True))
    tagged = pages.join(known, "run_id", "left")
    reason = (
        F.when(is_blank("url"), F.lit("no_url"))
        .when(F.col("known_run").isNull(), F.lit("unknown_run"))
        .when(F.col("status").isNotNull() & ~F.col("status").between(100, 599), F.lit("bad_status"))
    )
    tagged = tagged.withColumn("reason", reason).drop("known_run")
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull()).select("page_id", "run_id", "url", "reason")
    return accepted, quarantined


def _starts_http(c: Column) -> Column:
    t = strip_white_space(c)
    return t.rlike(r"(?i)^https?://.")


def run_rejections(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split run settings into (accepted runs, rejected runs with their first failing rule)."""
    reason = (
        F.when(F.col("max_rows").isNotNull() & (F.col("max_rows") <= 0), F.lit("bad_limit"))
        .when(~F.coalesce(_starts_http(F.col("start_url")), F.lit(False)), F.lit("bad_start"))
        .when(~F.coalesce(_starts_http(F.col("base_url")), F.lit(False)), F.lit("bad_base"))
        .when(F.col("run_id") != strip_white_space("run_id"), F.lit("padded_id"))
    )
    tagged = runs.withColumn("reason", reason)
    return (
        tagged.filter(F.col("reason").isNull()).drop("reason"),
        tagged.filter(F.col("reason").isNotNull()).select("run_id", "reason"),
    )


def write_split(accepted: DataFrame, rejected: DataFrame, out_dir: str) -> None:
    """Write both sides of a split as Parquet below ``out_dir`` (a folder of this run)."""
    accepted.write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")


# Jobs over a tables folder ---------------------------------------------------------


def page_snapshot_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per run and page address, marked usable or failed with a reason.

    The number of fetch rows without a URL is written below ``out_dir``.
    """
    scan = snapshot_scan(tables.fetched_pages(spark, tables_dir))
    scan.rejected_count().write.parquet(f"{out_dir or fresh_output_dir(spark, 'page_snapshot')}/rejected_count")
    return scan.snapshot


def fetch_status_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, fetch counts by outcome."""
    return status_by_run(tables.fetched_pages(spark, tables_dir))


def refetched_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses fetched more than once in a run."""
    return refetches(tables.fetched_pages(spark, tables_dir))


def fetch_failures_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly failed fetches by reason."""
    return failures_by_hour(tables.fetched_pages(spark, tables_dir))


def page_kind_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, pages and markup volume by page kind."""
    return kind_volume(tables.fetched_pages(spark, tables_dir))


def classify_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched address labelled profile, listing or other."""
    return classify_urls(tables.fetched_pages(spark, tables_dir))


def late_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches stamped before their run or more than a week after it."""
    return late_fetches(tables.fetched_pages(spark, tables_dir), tables.crawl_runs(spark, tables_dir))


def quarantine_fetch_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetch rows no crawl job can use, with a reason; both sides are written as Parquet."""
    accepted, quarantined = fetch_quarantine(
        tables.fetched_pages(spark, tables_dir), tables.crawl_runs(spark, tables_dir)
    )
    write_split(accepted, quarantined, out_dir or fresh_output_dir(spark, "fetch_quarantine"))
    return quarantined


def validate_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run settings rejected before an export, with the first failing rule."""
    accepted, rejected = run_rejections(tables.crawl_runs(spark, tables_dir))
    write_split(accepted, rejected, out_dir or fresh_output_dir(spark, "validated_runs"))
    return rejected


def html_size_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run: exact row count and approximate 50th/90th/99th percentile markup length.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n/accuracy)
    and returns lengths that occur in the data.
    """
    rows = pages.filter(F.col("html").isNotNull()).select("run_id", F.length("html").cast("long").alias("n_chars"))
    q = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("n_chars", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "run_id",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_html_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, approximate median, 90th and 99th percentile page size."""
    return html_size_quantiles(tables.fetched_pages(spark, tables_dir))


# DuckDB statements of what the jobs above return, over the crawl tables as views. ----

# Characters treated as white space by the jobs: Unicode White_Space and U+001C..U+001F.
_SQL_BLANK = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*"
_SQL_REASON = f"""CASE WHEN error IS NOT NULL THEN 'error'
         WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'status'
         WHEN html IS NULL OR regexp_full_match(html, '{_SQL_BLANK}') THEN 'empty' END"""
_SQL_ADDRESS = "CASE WHEN strpos(url, '#') > 0 THEN substr(url, 1, strpos(url, '#') - 1) ELSE url END"
_SQL_PATH = r"regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1)"
_SQL_KIND = f"""CASE WHEN regexp_full_match({_SQL_PATH}, '(?i)/(ru|am|en)/companies/[a-z0-9-]+/[0-9]+/?') THEN 'profile'
         WHEN regexp_full_match({_SQL_PATH}, '(?i)/(ru|am|en)/yellow_pages-[0-9]+/yp/[0-9]+/?') THEN 'listing'
         ELSE 'other' END"""

PAGE_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT run_id, {_SQL_ADDRESS} AS address, page_id, fetched_at, {_SQL_REASON} AS reason
  FROM fetched_pages WHERE run_id IS NOT NULL AND url IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY run_id, address ORDER BY page_id) AS k,
             count(*) OVER (PARTITION BY run_id, address) AS fetch_count FROM r)
SELECT run_id, address, page_id, fetched_at, fetch_count, reason IS NULL AS usable, reason
FROM n WHERE k = 1
"""

FETCH_STATUS_BY_RUN_SQL = f"""
WITH r AS (
  SELECT run_id, url, fetched_at,
    CASE WHEN error IS NOT NULL AND status IS NULL THEN 'transport_error'
         WHEN (status IS NOT NULL AND status NOT BETWEEN 200 AND 299) OR error IS NOT NULL THEN 'http_error'
         WHEN html IS NULL OR regexp_full_match(html, '{_SQL_BLANK}') THEN 'empty'
         ELSE 'usable' END AS cls
  FROM fetched_pages)
SELECT run_id, count(*) AS fetches,
       count(*) FILTER (WHERE cls = 'usable') AS usable,
       count(*) FILTER (WHERE cls = 'http_error') AS http_error,
       count(*) FILTER (WHERE cls = 'transport_error') AS transport_error,
       count(*) FILTER (WHERE cls = 'empty') AS empty,
       count(DISTINCT url) AS distinct_urls, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM r GROUP BY run_id
"""

REFETCHED_ADDRESSES_SQL = f"""
SELECT run_id, {_SQL_ADDRESS} AS address, count(*) AS fetches, min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch, min(page_id) AS first_page_id, count(DISTINCT html) >= 2 AS changed
FROM fetched_pages WHERE run_id IS NOT NULL AND url IS NOT NULL
GROUP BY run_id, {_SQL_ADDRESS} HAVING count(*) >= 2
"""

FAILURES_BY_HOUR_SQL = f"""
WITH r AS (SELECT date_trunc('hour', fetched_at) AS hour, {_SQL_REASON} AS reason, run_id
           FROM fetched_pages WHERE fetched_at IS NOT NULL)
SELECT hour, reason, count(*) AS failures, count(DISTINCT run_id) AS runs
FROM r WHERE reason IS NOT NULL GROUP BY hour, reason
"""

PAGE_KIND_VOLUME_SQL = f"""
WITH r AS (SELECT run_id, CASE WHEN url IS NULL THEN 'other' ELSE {_SQL_KIND} END AS kind,
                  coalesce(length(html), 0) AS n FROM fetched_pages)
SELECT run_id, kind, count(*) AS pages, sum(n)::BIGINT AS chars, max(n)::BIGINT AS max_chars
FROM r GROUP BY run_id, kind
"""

CLASSIFY_PAGE_URLS_SQL = f"""
SELECT page_id, url, {_SQL_KIND} AS kind FROM fetched_pages WHERE url IS NOT NULL
"""

LATE_FETCH_SQL = """
WITH j AS (SELECT p.page_id, p.run_id, p.fetched_at, r.as_of,
                  epoch_us(p.fetched_at) - epoch_us(r.as_of) AS d
           FROM fetched_pages p JOIN crawl_runs r ON p.run_id = r.run_id
           WHERE p.fetched_at IS NOT NULL AND r.as_of IS NOT NULL)
SELECT page_id, run_id, fetched_at,
       CASE WHEN fetched_at < as_of THEN 'early' ELSE 'late' END AS timing,
       CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END AS lag_seconds
FROM j WHERE fetched_at < as_of OR fetched_at > as_of + INTERVAL 7 DAY
"""

QUARANTINE_FETCH_SQL = f"""
SELECT p.page_id, p.run_id, p.url,
  CASE WHEN p.url IS NULL OR regexp_full_match(p.url, '{_SQL_BLANK}') THEN 'no_url'
       WHEN p.run_id IS NULL OR r.run_id IS NULL THEN 'unknown_run'
       WHEN p.status IS NOT NULL AND p.status NOT BETWEEN 100 AND 599 THEN 'bad_status' END AS reason
FROM fetched_pages p LEFT JOIN (SELECT DISTINCT run_id FROM crawl_runs) r ON p.run_id = r.run_id
WHERE reason IS NOT NULL
"""

_SQL_TRIM = r"regexp_replace({}, '^[\s\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}\x{{1c}}-\x{{1f}}]+|[\s\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}\x{{1c}}-\x{{1f}}]+$', '', 'g')"

VALIDATE_RUNS_SQL = f"""
SELECT run_id, reason FROM (
  SELECT run_id,
    CASE WHEN max_rows IS NOT NULL AND max_rows <= 0 THEN 'bad_limit'
         WHEN NOT coalesce(regexp_matches({_SQL_TRIM.format('start_url')}, '(?i)^https?://.'), false) THEN 'bad_start'
         WHEN NOT coalesce(regexp_matches({_SQL_TRIM.format('base_url')}, '(?i)^https?://.'), false) THEN 'bad_base'
         WHEN run_id <> {_SQL_TRIM.format('run_id')} THEN 'padded_id' END AS reason
  FROM crawl_runs) WHERE reason IS NOT NULL
"""
