"""From raw documents to training tokens: the corpus operators, one after the other.

Each stage takes (spark, docs, tables folder) and returns the documents that go on, with
the columns of ``documents``; the last returns them with their tokens. ``run`` writes what
a stage returns to the shared checkpoint folder and hands the next one the stored rows, so
that a lost executor costs the stage at hand and nothing before it.

Ids may be null or repeated. So the first stage also numbers the rows, and the second, which
has to tell copies apart, uses the stored numbers and drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from dirloom.llm import bpe, language, mixing, near_duplicates, repeated_passages
from dirloom.llm.common import documents
from dirloom.operators.components import stored


ROW = "_pipeline_row"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects, among them those without letters."""
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    judged = language.with_language(numbered, language.trained_on(docs))
    return judged.where(~F.col("rejected")).select(numbered.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that of the smallest id, null last."""
    if ROW not in docs.columns:
        docs = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.similar_groups(docs.select(ROW, "text"), key=ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first[ROW].alias(ROW)).select(ROW)
    return docs.join(kept, ROW, "left_semi").drop(ROW)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents of nothing else go."""
    cut = repeated_passages.without_repeats(docs)
    left = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", left).where("n_words > n_removed").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the corpus."""
    return mixing.mixed_rows(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ids are packed little-endian unsigned 32-bit integers."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    return bpe.with_token_ids(docs, ranks_file)


STAGES = [
    ("language id", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("source mix", mixed_sources),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
