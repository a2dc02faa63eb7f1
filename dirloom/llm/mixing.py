"""Mix sources to target weights by Pareto order sampling.

Every source has a target size. Its documents are taken in whole copies as often as the
target holds the source, and a sample of them once more for the rest. Longer documents have
better chances to be in the sample: a document's inclusion chance grows with the logarithm of
its size, at a rate that makes the expected size of the sample what is still wanted. Where the
rate would lift a chance above 1, the document is certain and taken first.

A document with random number u and inclusion chance p ranks by the random odds u / (1 - u)
divided by its inclusion odds p / (1 - p); the lowest ranks are taken until their size
reaches what is still wanted. Random numbers come from a seeded hash of the document's key
and text, so the same document gets the same number in every run.

No source is sorted as a whole: sizes are summed over fine bins of the rank, and only the
bin in which the wanted size is reached is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents
from dirloom.operators.components import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
# The mix is this share of all sizes, and no document is taken more often than the limit.
MIX_SHARE = 1.5
MOST_COPIES = 2
RANK_BINS = 1 << 14


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target size per source, from its size and place: one row per source.

    Sources in code point order, null last, weigh SOURCE_WEIGHTS in turn. Targets share the
    mix by weight, but stop at MOST_COPIES times the source; the excess is shared again by
    weight. Taking sources by the level at which they fill up gives the final level in one
    pass: all sources below it are full, the others get weight times level.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    placed = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", weight.cast("double"))
    by_level = everything.orderBy("fills_at", "place")
    levels = (
        placed.withColumn("limit", F.col("source_size") * float(MOST_COPIES))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("full", F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("sharing", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("mix", F.sum("source_size").over(everything) * MIX_SHARE)
        .withColumn("level", (F.col("mix") - F.coalesce("full", F.lit(0.0))) / F.col("sharing"))
    )
    # The first source that the level does not fill sets the level for the rest.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "place", "level"))).over(everything)["level"]
    return levels.withColumn("final", level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target")
    )


def weight(size: Column) -> Column:
    """What a document's inclusion chance is in proportion to."""
    return F.log(size + 2)


def inclusion_rates(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``source`` and ``rate``: a document's chance is ``rate`` times its weight, at most 1.

    ``wanted`` has the size to sample per ``source``. Documents of equal size have equal chances,
    so the rate is found from the sizes that occur, as the level of the sources' targets is:
    the largest sizes are certain as long as the rate that is left for the others exceeds 1.
    """
    by_size = Window.partitionBy("source").orderBy(F.desc("size"))
    sizes = sized.where("size > 0").groupBy("source", "size").agg(F.sum("size").alias("held")).withColumn("weight", weight(F.col("size")))
    rest = by_size.rowsBetween(0, Window.unboundedFollowing)
    summed = sizes.withColumn("certain", F.coalesce(F.sum("held").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summed = summed.withColumn("shared", F.sum(F.col("held") * F.col("weight")).over(rest))
    goal = wanted.withColumnRenamed("source", "of_source")
    rates = summed.join(goal, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("rate", (F.col("wanted") - F.col("certain")) / F.col("shared"))
    return rates.where(F.col("rate") * F.col("weight") <= 1).groupBy("source").agg(F.max_by("rate", "size").alias("rate"))


def random_odds(seed: int, *of: Column) -> Column:
    random = (F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    return random / (1 - random)


def pareto_rank(random: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, as a number between 0 and 1 that orders alike."""
    odds = random * (1 - chance) / chance
    return odds / (1 + odds)


def sampled(rows: DataFrame) -> DataFrame:
    """Highest rank taken per ``source``, from rows of ``source``, ``rank``, ``size``, ``wanted``.

    Ranks are taken in ascending order as long as that brings the sum of sizes nearer to
    ``wanted``. A source from which nothing is taken has no row.
    """
    binned = rows.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("held"), F.first("wanted").alias("wanted"), F.max("rank").alias("rank")).withColumn("before", F.coalesce(F.sum("held").over(so_far), F.lit(0)))
    whole = bins.where(F.col("before") + F.col("held") <= F.col("wanted")).select("source", "rank")
    cut = bins.where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("held") > F.col("wanted"))).select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before")
    in_order = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    partly = (
        binned.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
        .withColumn("sum", F.col("before") + F.sum("size").over(in_order))
        .where(F.col("sum") - F.col("size") / 2 <= F.col("wanted"))
        .select("source", "rank")
    )
    return whole.union(partly).groupBy("source").agg(F.max("rank").alias("last_rank"))


def with_copies(df: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` is how often the mix takes the row, from 0 to MOST_COPIES. Rows without text
    have size 0. A null source is a source of its own. Rows that share key and text share a
    random number; so they are taken together or not at all. Added columns replace ones with
    their names; all others pass through.
    """
    added = ["size", "source_size", "target", "copies"]
    sized = stored(df.select(F.col(source).alias("source"), random_odds(seed, F.col(key), F.col(text)).alias("random"), word_count(text).alias("size")), "sizes")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
        .withColumn("whole", F.floor(share).cast("int"))
        .withColumn("wanted", (share - F.floor(share)) * F.col("source_size")),
        "targets",
    )
    rates = inclusion_rates(sized, targets.where("wanted > 0").select("source", "wanted")).withColumnRenamed("source", "rate_source")
    other = targets.withColumnRenamed("source", "of_source").join(rates, F.col("of_source").eqNullSafe(F.col("rate_source")), "left").drop("rate_source")
    other = stored(other, "rates")
    chance = lambda rate, size: F.least(F.col(rate) * weight(size), F.lit(1.0))
    ranked = (
        sized.join(other.where("rate > 0"), F.col("source").eqNullSafe(F.col("of_source")))
        .select("source", "size", pareto_rank(F.col("random"), chance("rate", F.col("size"))).alias("rank"), "wanted")
    )
    last = sampled(ranked).withColumnRenamed("source", "last_source")
    plan = stored(other.join(last, F.col("of_source").eqNullSafe(F.col("last_source")), "left").drop("last_source"), "mix")
    plan = plan.select(*[F.col(name).alias(f"_{name}") for name in plan.columns])
    rank = pareto_rank(random_odds(seed, F.col(key), F.col(text)), chance("_rate", word_count(text)))
    more = F.when(F.col("_rate") > 0, rank <= F.col("_last_rank"))
    joined = df.drop(*added).join(plan, F.col(source).eqNullSafe(F.col("_of_source")))
    return joined.select(
        *[joined[name] for name in df.columns if name not in added],
        word_count(text).alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_whole") + F.coalesce(more.cast("int"), F.lit(0))).alias("copies"),
    )


def mixed_rows(df: DataFrame, **columns) -> DataFrame:
    """The mix itself: every row as many times as it is taken."""
    taken = with_copies(df, **columns).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*df.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
