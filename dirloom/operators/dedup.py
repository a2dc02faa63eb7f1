"""Identity keys and first-wins deduplication of company records.

A record is removed when one of its identity keys equals a key of an *earlier kept*
record of its run; a removed record's keys block nothing. This is neither
``dropDuplicates`` nor connected components: with A, B, C where A and B share a phone
key and B and C a website key, A and C are kept.

The kept set is the lexicographically first maximal independent set of the "shares a
key" graph in source order, computed in parallel rounds (Blelloch, Fineman and Shun,
SPAA 2012). A round keeps records that no earlier undecided record can block, removes the
undecided records that share a key with them, and stores the rest:

* as long as a round decides at least half of what was left, it keeps every record that is
  the earliest on *all* of its keys;
* chains (each record blocked by the one before) decide only a few records that way. The
  round after a slow one therefore visits the first ``CHAIN_RECORDS`` of every connected
  component in source order. Decisions depend on earlier records alone, so they are final.

What the rounds read shrinks geometrically, and a chain costs in proportion to its length.
The aggregates and joins are on the key, so a key held by a third of all records is reduced
by the partial aggregate, and its join side is split by adaptive skew handling. A round that
decides nothing would never end; it raises an error.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirloom.functions.contacts import phone_display, phone_key
from dirloom.functions.text import name_key
from dirloom.functions.urls import canonicalize_url
from dirloom.operators.components import components
from dirloom.session import checkpoint_dir
from dirloom.sources import tables

KEY_COLS = ["run_id", "kind", "name_key", "value"]
# Records of one connected component that a chain round visits in source order. Spark cuts
# groups to this size before it shuffles them (spark.sql.optimizer.windowGroupLimitThreshold).
CHAIN_RECORDS = 1000


def with_name_keys(records: DataFrame) -> DataFrame:
    return records.withColumn("name_key", name_key("company_name"))


def identity_keys(records: DataFrame, *carried: str) -> DataFrame:
    """Up to three identity keys per record: url, name + first phone, name + first website.

    ``value`` is '' when the source value is rejected by cleaning; ``name_key`` is NULL
    for the url key. Records without any key produce no row. Columns named in ``carried``
    are kept.
    """
    base = with_name_keys(records).select(
        "record_id",
        "run_id",
        *carried,
        "name_key",
        "source_url",
        F.try_element_at("phone_numbers", F.lit(1)).alias("first_phone"),
        F.try_element_at("websites", F.lit(1)).alias("first_website"),
        (F.size("phone_numbers") > 0).alias("has_phone"),
        (F.size("websites") > 0).alias("has_website"),
    )
    base = canonicalize_url(base, "source_url", None, "url_key")
    base = canonicalize_url(base, "first_website", None, "website_key")
    named = F.col("name_key") != ""
    keys = F.array_compact(
        F.array(
            F.when(
                F.col("source_url").isNotNull(),
                F.struct(F.lit("url").alias("kind"), F.lit(None).cast("string").alias("name_key"), F.coalesce("url_key", F.lit("")).alias("value")),
            ),
            F.when(
                named & F.col("has_phone"),
                F.struct(F.lit("phone").alias("kind"), F.col("name_key"), F.coalesce(phone_key(phone_display("first_phone")), F.lit("")).alias("value")),
            ),
            F.when(
                named & F.col("has_website"),
                F.struct(F.lit("website").alias("kind"), F.col("name_key"), F.coalesce("website_key", F.lit("")).alias("value")),
            ),
        )
    )
    return base.select("record_id", "run_id", *carried, F.explode(keys).alias("k")).select(
        "record_id", "run_id", *carried, "k.kind", "k.name_key", "k.value"
    )


def _rank() -> Column:
    return F.struct(F.col("ord"), F.col("record_id"))


def _node() -> Column:
    """A record's identity and, within a run, its place in the visit order."""
    return F.struct("run_id", "ord", "record_id")


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the identity key; run_id and name_key compare NULL-safely."""
    return (
        left["run_id"].eqNullSafe(right["run_id"])
        & (left["kind"] == right["kind"])
        & left["name_key"].eqNullSafe(right["name_key"])
        & (left["value"] == right["value"])
    )


def _with_lowest(undecided: DataFrame) -> DataFrame:
    """Add ``lowest``, the earliest undecided record of each key."""
    lowest = undecided.groupBy(*KEY_COLS).agg(F.min("node").alias("lowest"))
    u, lo = undecided.alias("u"), lowest.alias("lo")
    return u.join(lo, _key_match(u, lo)).select("u.*", "lo.lowest")


def _earliest_on_all_keys(undecided: DataFrame) -> DataFrame:
    held = _with_lowest(undecided).groupBy("node").agg(F.bool_and(F.col("node") == F.col("lowest")).alias("all_lowest"))
    return held.filter("all_lowest").select("node")


def _first_of_chains(undecided: DataFrame) -> DataFrame:
    """Records kept among the first ``CHAIN_RECORDS`` of each connected component."""
    edges = _with_lowest(undecided).select(F.col("node").alias("a"), F.col("lowest").alias("b"))
    # A record alone on its keys has no edge and is a component of its own.
    nodes = undecided.select("node").distinct().join(components(edges), "node", "left")
    in_order = Window.partitionBy("root").orderBy("node")
    first = nodes.withColumn("root", F.coalesce("root", "node")).withColumn("place", F.row_number().over(in_order)).filter(
        F.col("place") <= CHAIN_RECORDS
    )
    key = F.to_json(F.struct(*KEY_COLS)).alias("key")
    held = undecided.select("node", key).groupBy("node").agg(F.collect_set("key").alias("keys")).join(first, "node")

    def visit(table: pa.Table) -> pa.Table:
        """Visit a component's records in order; a record is kept if no kept one has a key of it."""
        table = table.sort_by("place")
        taken: set[str] = set()
        kept = []
        for keys in table.column("keys").to_pylist():
            kept.append(taken.isdisjoint(keys))
            if kept[-1]:
                taken.update(keys)
        return table.select(["run_id", "ord", "record_id"]).filter(pa.array(kept))

    flat = held.select("node.*", "keys", "place", F.xxhash64("root").alias("component"))
    return flat.groupBy("component").applyInArrow(visit, "run_id string, ord long, record_id long").select(_node().alias("node"))


def first_wins(records: DataFrame) -> DataFrame:
    """One row per record: ``kept`` and ``kept_by`` (earliest kept record sharing a key).

    Visit order within a run is ``ord``, then ``record_id``. Rows that repeat an id at the
    same place of a run count as one record. Requires a checkpoint folder
    (``spark.checkpoint.dir``) to cut lineage between rounds.
    """
    spark = records.sparkSession
    # Rounds exchange their state through Parquet tables in the shared checkpoint folder:
    # that cuts lineage, survives lost executors, and keeps every plan small.
    work = f"{checkpoint_dir(spark).rstrip('/')}/first-wins-{uuid.uuid4().hex}"
    keys = identity_keys(records, "ord").select(*KEY_COLS, _node().alias("node"))
    keys.write.parquet(f"{work}/undecided/round=0")
    keys = spark.read.parquet(f"{work}/undecided/round=0")
    undecided, left, before = keys, keys.count(), None
    rounds = 0
    while left:
        if left == before:
            raise RuntimeError(f"first-wins round {rounds} decided none of the {left} identity keys left")
        rounds += 1
        slow = before is not None and 2 * left > before
        winners = _first_of_chains(undecided) if slow else _earliest_on_all_keys(undecided)
        winners.write.parquet(f"{work}/kept/round={rounds}")
        winners = spark.read.schema(winners.schema).parquet(f"{work}/kept/round={rounds}")
        w, u = undecided.join(winners, "node", "left_semi").select(*KEY_COLS).alias("w"), undecided.alias("u")
        # Winners share their keys with themselves, so they leave together with the removed.
        decided = u.join(w, _key_match(u, w), "left_semi").select("node")
        undecided.join(decided, "node", "left_anti").write.parquet(f"{work}/undecided/round={rounds}")
        undecided = spark.read.schema(keys.schema).parquet(f"{work}/undecided/round={rounds}")
        left, before = undecided.count(), left

    recs = records.select("record_id", "run_id", "ord")
    if not rounds:
        return recs.select("*", F.lit(True).alias("kept"), F.lit(None).cast("long").alias("kept_by"))
    # Each key is held by at most one kept record, so this table has one row per key.
    kept = spark.read.parquet(f"{work}/kept").select("node")
    kk = keys.join(kept, "node", "left_semi").select(*KEY_COLS, F.col("node").alias("holder")).distinct().alias("kk")
    kx = keys.alias("kx")
    blocked = (
        kx.join(kk, _key_match(kx, kk))
        .filter(F.col("kk.holder") != F.col("kx.node"))
        .groupBy("kx.node")
        .agg(F.min("kk.holder").alias("by"))
    )
    return recs.withColumn("node", _node()).join(blocked, "node", "left").select(
        "record_id",
        "run_id",
        "ord",
        F.col("by").isNull().alias("kept"),
        F.col("by.record_id").alias("kept_by"),
    )


def name_only_matches(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Kept records whose non-empty name key equals that of an earlier kept record.

    The earliest kept record of each (run, name key) is found by an aggregate and joined
    back, rather than by a window, so a very common name does not sort in one task.
    """
    kept = (
        with_name_keys(records)
        .select("record_id", "run_id", "ord", "name_key")
        .join(decisions.filter("kept").select("record_id"), "record_id", "left_semi")
        .filter(F.col("name_key") != "")
        .withColumn("rank", _rank())
    )
    firsts = kept.groupBy("run_id", "name_key").agg(F.min("rank").alias("first"))
    k = kept.alias("k")
    f = firsts.alias("f")
    joined = k.join(f, k["run_id"].eqNullSafe(f["run_id"]) & (k["name_key"] == f["name_key"]))
    return joined.filter(F.col("k.rank") != F.col("f.first")).select(
        F.col("k.record_id").alias("record_id"),
        F.col("k.run_id").alias("run_id"),
        F.col("k.name_key").alias("name_key"),
        F.col("f.first.record_id").alias("first_record_id"),
    )


# Jobs over a tables folder ---------------------------------------------------------


def company_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's name match key."""
    return with_name_keys(tables.company_records(spark, tables_dir)).select(
        "record_id", "run_id", "company_name", "name_key"
    )


def identity_key_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's identity keys."""
    return identity_keys(tables.company_records(spark, tables_dir))


def first_wins_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, records kept or removed by first-wins deduplication."""
    return first_wins(tables.company_records(spark, tables_dir))


def name_only_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records sharing only a name key with an earlier kept record, for review."""
    records = tables.company_records(spark, tables_dir)
    return name_only_matches(records, first_wins(records))
