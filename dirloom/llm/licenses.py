"""License scan by diagonal voting.

All rolling word pairs of a text are joined by hash with the places where they stand in a
small set of license phrases and notices. A hit votes for a diagonal, the offset between
its places in text and template. A whole phrase gives all its votes to one diagonal; a
notice with a few words more or less spreads them over neighbouring diagonals, which are
merged. The words behind a hash hit are compared before it counts.

Votes only name candidates, since one template pair may be hit again and again. A finding is
scored by its longest chain of hits that ascends in text and template alike, within a span
about as long as the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents

# Phrases that label a text wherever their words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Openings of public license notices; a text is labelled if most of one is found.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
}
# Runs of digits, lower-case ASCII letters and anything beyond ASCII are words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.85
# Diagonals this close belong to one finding.
NEAR_DIAGONALS = 2
# A finding spans at most this many times the word pairs of its template.
LONGEST_SPAN = 1.5


def template_pairs(spark: SparkSession) -> DataFrame:
    """Word pairs of all templates: a few hundred rows, whatever the texts are."""
    rows = []
    for number, (template, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = template.split()
        rows += [(f"{first} {second}", number, place, len(words) - 1, label, number < len(PHRASES)) for place, (first, second) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "pair string, template int, place int, pairs int, label string, phrase boolean").withColumn("hash", F.xxhash64("pair"))


def best_chain(hits: Column, pairs: Column, least: Column) -> Column:
    """The longest ascending chain of ``hits`` as (places, before), with -``before`` its diagonal.

    ``hits`` are (at, back), where -``back`` is the template place. Of equal chains the one on
    the least diagonal is taken. Chains that begin too late in the template to reach the
    share ``least`` are not looked at; without any other the result is null.
    """
    span = F.floor(pairs * LONGEST_SPAN).cast("int")
    # Sorted so that two places hit by one word pair of the text cannot follow each other.
    in_order = F.array_sort(hits)
    numbered = F.transform(in_order, lambda hit, n: F.struct(hit["at"].alias("at"), (-hit["back"]).alias("place"), n.alias("n")))
    begins = F.filter(numbered, lambda hit: pairs - hit["place"] >= pairs * least)

    def chain(begin: Column) -> Column:
        # No word pair stands in a template more than twice.
        near = F.filter(F.slice(in_order, begin["n"] + 1, 2 * span), lambda hit: (hit["at"] < begin["at"] + span) & (-hit["back"] > begin["place"]))
        # By template place: places in the longest chain that ends there or before.
        longest = F.aggregate(
            near,
            F.array_repeat(F.lit(1), pairs),
            lambda so_far, hit: F.transform(so_far, lambda held, place: F.when(place >= -hit["back"], F.greatest(held, F.get(so_far, -hit["back"] - 1) + 1)).otherwise(held)),
        )
        return F.struct(F.element_at(longest, -1).alias("places"), (begin["place"] - begin["at"]).alias("before"))

    return F.array_max(F.transform(begins, chain))


def license_findings(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the number of words and the license findings of every text.

    Added are ``n_words``, ``findings``, an array of (label, phrase, start, score), where
    ``phrase`` tells exact phrases from notices, ``start`` is a word number from 0, and
    ``score`` the share of the template's word pairs that was found in order. Texts that are null or empty have no
    words. Every input row gives one row, repeated rows too; all other columns pass through.
    """
    added = ["n_words", "findings"]
    kept = df.drop(*added)
    # lower() also changes letters beyond ASCII, but neither where words end nor any match.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")
    rest = [name for name in kept.columns if name != text]
    split = kept.select(F.struct(*rest).alias("row"), F.monotonically_increasing_id().alias("id"), words.alias("words"))
    # The last element stands for the text itself, so that it stays without any hit.
    pairs = F.arrays_zip(F.col("words").alias("first"), F.concat(F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), F.array(F.lit(""))).alias("second"))
    rolled = split.select("row", "id", F.size("words").alias("n_words"), F.posexplode(F.concat(pairs, F.array(F.struct(F.lit("").alias("first"), F.lit("").alias("second"))))).alias("at", "pair"))
    rolled = rolled.select("row", "id", "n_words", "at", F.concat_ws(" ", "pair.first", "pair.second").alias("words"))
    nothing = df.sparkSession.createDataFrame([(" ", -1, 0, 1, None, False)], "pair string, template int, place int, pairs int, label string, phrase boolean").withColumn("hash", F.xxhash64("pair"))
    templates = F.broadcast(template_pairs(df.sparkSession).union(nothing))
    hits = rolled.join(templates, (F.xxhash64("words") == F.col("hash")) & (F.col("words") == F.col("pair")))
    votes = (
        hits.withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy("id", "template", "diagonal")
        .agg(F.collect_list("place").alias("places"), *(F.first(name).alias(name) for name in ("row", "n_words", "pairs", "label", "phrase")))
    )
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS), F.lit(True))
    hits_of = F.transform("places", lambda place: F.struct((F.col("diagonal") + place).alias("at"), (-place).alias("back")))
    merged = (
        votes.withColumn("new", apart.cast("int"))
        .withColumn("finding", F.sum("new").over(along))
        .groupBy("id", "template", "finding")
        .agg(F.flatten(F.collect_list(hits_of)).alias("hits"), *(F.first(name).alias(name) for name in ("row", "n_words", "pairs", "label", "phrase")))
    )
    least = F.when(F.col("phrase"), 1.0).otherwise(LEAST_SHARE)
    enough = (F.col("template") >= 0) & (F.size("hits") >= F.col("pairs") * least)
    scored = merged.withColumn("best", F.when(enough, best_chain(F.col("hits"), F.col("pairs"), least)))
    score = F.col("best.places") / F.col("pairs")
    finding = F.when(score >= least, F.struct("label", "phrase", F.greatest(-F.col("best.before"), F.lit(0)).alias("start"), score.alias("score")))
    return scored.groupBy("id").agg(F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.collect_list(finding).alias("findings")).select("row.*", "n_words", "findings")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places of license phrases, and labels with those that notices add."""
    found = license_findings(documents(spark, tables_dir).select("doc_id", "text"))
    phrases = F.filter("findings", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["start"])
    labels = lambda findings: F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )
