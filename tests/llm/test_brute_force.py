"""Corpus jobs against plain Python over small random tables. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dirloom.llm import fingerprints, language, licenses, repeated_passages, sharding, vector_search

ODD_TEXTS = [None, "", " \t\n", "ß🙂é", "one", "one"]


def texts(words, count, longest, seed):
    draw = random.Random(seed)
    return ODD_TEXTS + [draw.choice([" ", "  ", "\n", " \t"]).join(draw.choices(words, k=draw.randrange(longest))) for _ in range(count)]


def table(spark, folder, values):
    """Documents with gaps between their ids, stored out of order."""
    rows = [(7 * n - 20, text) for n, text in enumerate(values)]
    spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return dict(rows)


def test_edited_texts_take_from_the_next_document(spark, scratch_dir):
    docs = table(spark, scratch_dir, texts(["aé", "🙂", "word", "longer-word"], 60, 80, 2))
    got = {row.doc_id: row for row in fingerprints.document_fingerprints(spark, scratch_dir).collect()}
    ids = sorted(docs)
    prints = {}
    for n, doc_id in enumerate(ids):
        text, after = docs[doc_id] or "", docs[ids[(n + 1) % len(ids)]] or ""
        moved = len(text) // 4
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256((text[: len(text) - moved] + after[:moved]).encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1 and (row.near_next == 1) == (text == after)
    assert len(set(prints.values())) == len(prints) and len(got) == len(ids)


def test_one_more_shard_only_takes_rows(spark, scratch_dir):
    docs = table(spark, scratch_dir, texts(["a", "bé"], 600, 9, 3))
    rows = sharding.document_shards(spark, scratch_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    slots, moved = {}, 0
    for row in rows:
        data = (docs[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert row.grown_shard in (row.shard, sharding.SHARDS)
        moved += row.grown_shard != row.shard
        slots.setdefault(row.shard, []).append(row.slot)
    assert 10 < moved < 80 and len(slots) == sharding.SHARDS
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_removed_words_equal_a_count_of_all_windows(spark, scratch_dir):
    docs = table(spark, scratch_dir, texts(["a", "b", "É", "."], 120, 30, 4))
    df = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text in docs.items()}
    for size in (3, 6):
        count = Counter(tuple(held[n : n + size]) for held in words.values() for n in range(len(held) - size + 1))
        for row in repeated_passages.without_repeats(df, window=size).collect():
            held = words[row.doc_id]
            covered = {n + m for n in range(len(held) - size + 1) if count[tuple(held[n : n + size])] > 1 for m in range(size)}
            assert (row.n_words, row.n_removed) == (len(held), len(covered))
            assert (row.text or "").split() == [word for n, word in enumerate(held) if n not in covered]


def test_phrase_places_equal_a_scan(spark, scratch_dir):
    docs = table(spark, scratch_dir, texts(["MIT", "license", "Apache", "general", "public", "License,", "É"], 150, 25, 5))
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for row in licenses.document_licenses(spark, scratch_dir).collect():
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), docs[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(n, label) for phrase, label in phrases.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        starts = [n for n, _ in places] or [None]
        base = ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(places), min(starts), max(starts), base)
        assert set(filter(None, base.split(","))) <= set(row.labels.split(","))


def test_languages_of_documents_kept_from_training(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    found = language.document_languages(spark, folder).where("held_out").join(labels, "doc_id")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert count > 100 and right > 0.9


def test_search_ranks_scores_beyond_64_bits(spark):
    draw = np.random.default_rng(6)
    vectors = {n: [int(x) * 2**50 + n for x in draw.integers(-4000, 4000, 5)] for n in range(40)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = {}
    for row in vector_search.nearest(df.where("vec_id % 10 = 0"), df, k=5).orderBy("rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    product = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    assert got == {q: sorted(vectors.keys() - {q}, key=lambda n: (-product(q, n), n))[:5] for q in range(0, 40, 10)}
