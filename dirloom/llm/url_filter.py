"""URL filter: rules first, then trust and distrust that spread over links between hosts.

A rule names a host, with all its subdomains, and the beginning of a path. Pages that no
rule fits are judged by their host. Trust starts at hosts whose pages the rules mostly allow
and follows their links; distrust starts at hosts whose pages they mostly block and follows
links backwards, to the hosts that send readers there. Both are personalised PageRanks, on the
scale of one for a seed. A host takes distrust by the share of its own links that lead to
distrusted hosts, so that a single bad link among many counts for little. A host is blocked if
its distrust exceeds ``BLOCKED_FROM`` and its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dirloom.operators.components import stored
from dirloom.sources.tables import read_table

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
FOLLOWED = 0.85
# Scores are final when no host's score changes by more in a step.
TOLERANCE = 1e-4
BLOCKED_FROM = 0.3
LINK = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty without a ``://``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as (length, rule, verdict)."""
    fits = []
    for rule, verdict in rules:
        host, _, path = rule.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(same & F.col("path").startswith(f"/{path}"), F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def host_scores(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` per host, from seeds and weighted links.

    ``hosts`` has ``host``, ``allowed`` and ``blocked`` (shares of its pages); ``links`` has
    ``source``, ``target`` and ``links``. Hosts that no score reaches have no row.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "source", "links").union(
        links.select(F.lit("distrust"), "target", "source", "source", "links")
    )
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    edges = stored(ways.join(out, "source").select("kind", "host", "to", (F.col("links") / F.col("all")).alias("share")), "host-links")
    moved = stored(
        hosts.where("allowed > 0.5").select(F.lit("trust").alias("kind"), "host", F.lit(1.0).alias("score")).union(
            hosts.where("blocked > 0.5").select(F.lit("distrust"), "host", F.lit(1.0))
        ),
        "seeds",
    )
    # What a step moves on shrinks by FOLLOWED; the scores are the sum of all steps.
    scores = moved
    while (moved.agg(F.max("score")).first()[0] or 0) > TOLERANCE:
        passed = moved.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * FOLLOWED).alias("score"))
        moved = stored(passed.groupBy("kind", "host").agg(F.sum("score").alias("score")), "moved-scores")
        scores = stored(scores.union(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def with_verdict(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest rule that fits decides; ``rule`` is null where none does. A URL that is null
    or has no ``://`` has an empty host and path, and is allowed. Added columns replace ones
    with their names; all others pass through.
    """
    added = ["host", "path", "rule", "verdict"]
    host, path = url_parts(url)
    parted = pages.drop(*added).withColumn("host", host).withColumn("path", path).withColumn("_fit", fitting_rule(rules))
    share = lambda verdict: F.avg(F.coalesce((F.col("_fit.verdict") == verdict).cast("double"), F.lit(0.0)))
    hosts = parted.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    links = (
        parted.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))).alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER))
        .where("source <> '' and source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )
    distrusted = stored(host_scores(hosts, links).where(F.col("distrust") > F.greatest("trust", F.lit(BLOCKED_FROM))).select(F.col("host").alias("_host")), "distrusted-hosts")
    judged = parted.join(distrusted, F.col("host") == F.col("_host"), "left")
    by_host = F.when(F.col("_host").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("rule", F.col("_fit.rule")).withColumn("verdict", F.coalesce(F.col("_fit.verdict"), by_host)).drop("_fit", "_host")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits, and whether the URL is allowed."""
    return with_verdict(read_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
