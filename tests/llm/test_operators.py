"""Corpus operators against plain restatements of what they promise, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from dirloom.llm import bpe, fingerprints, language, licenses, mixing, near_duplicates, repeated_passages, sharding, url_filter, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
random.seed(7)
VOCABULARY = [f"w{n}" for n in range(3000)]
LONG = " ".join(random.choices(VOCABULARY, k=3000))
BASE = random.choices(VOCABULARY, k=200)
# A null, empty, blank, repeated and very long text, near copies, a null key and source;
# the extra column "size" clashes with names that operators add.
TEXTS = [None, "", " \n ", "one two", "One  TWO", LONG, LONG, " ".join(BASE), " ".join(BASE[:-3] + ["new", "end"]), "the MIT License here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", "ab"[n % 2] if n else None, len(text or ""), "x") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no key", None, "b", 6, "x")], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_token_ids_equal_tiktoken():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as lines:
        ranks = bpe.read_ranks(lines)
    vocabulary = bpe.Vocabulary(ranks)
    reference = tiktoken.Encoding("own", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = list("aabbe  '\n\t.=-0é") + ["'s", "'re", " ", "\x1c", "漢", "🙂", "the"]
    texts = ["", "a" * 5000, " " * 99, "=-" * 700, *("".join(random.choices(letters, k=random.randrange(50))) for _ in range(3000))]
    ids = vocabulary.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [reference.encode_ordinary(text) for text in texts]
    assert [vocabulary.decode(x).decode() for x in ids] == texts


def test_repeated_windows_go(docs):
    got = by_id(repeated_passages.without_repeats(docs, window=35))
    assert (got[5].n_words, got[5].n_removed, got[5].text) == (3000, 3000, "") == (got[6].n_words, got[6].n_removed, got[6].text)
    assert (got[7].n_removed, got[7].text) == (197, " " + " ".join(BASE[-3:]))
    assert (got[8].n_removed, got[8].text) == (197, " new end")
    assert (got[0].text, got[0].n_words, got[4].text, got[None].n_words) == (None, 0, "One  TWO", 2)


def test_layout_stays_when_passages_go(spark):
    passage = "\n".join(BASE[:40])
    texts = ["def f():\n\treturn  1\n", f"Über\n\n  {passage}\n\n    one\r\n", f"{passage}\ttwo", " \n "]
    docs = spark.createDataFrame([(n, text, "en", "a", len(text), None) for n, text in enumerate(texts)], SCHEMA)
    got = by_id(repeated_passages.without_repeats(docs))
    assert [got[n].text for n in range(4)] == [texts[0], "Über\n\n  \n\n    one\r\n", "\ttwo", " \n "]
    assert [(got[n].n_words, got[n].n_removed) for n in range(4)] == [(4, 0), (42, 40), (41, 40), (0, 0)]
    left = by_id(corpus_pipeline.without_repeated_passages(spark, docs, ""))
    assert {n: (row.text, row.n_chars) for n, row in left.items()} == {n: (got[n].text, len(got[n].text)) for n in range(3)}


def test_digest_is_of_single_spaced_words(docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    got = by_id(repeated_passages.repeated_word_removal(docs.sparkSession, scratch_dir))
    left = {0: "", 2: "", 4: "One TWO", 5: "", 7: " ".join(BASE[-3:]), 8: "new end"}
    assert {n: got[n].kept_sha256 for n in left} == {n: hashlib.sha256(text.encode()).hexdigest() for n, text in left.items()}


def test_one_copy_of_repeated_rows_stays(spark, scratch_dir):
    other = " ".join(random.choices(VOCABULARY, k=60))
    more = " ".join(random.choices(VOCABULARY, k=60))
    last = " ".join(random.choices(VOCABULARY, k=60))
    # A row stored twice, a copy under a null id, two null ids, and two texts of one id.
    texts = [(1, other), (1, other), (None, other), (None, more), (None, more), (2, last), (3, last), (3, " ".join(BASE))]
    docs = spark.createDataFrame([(n, text, "en", "a", len(text), None) for n, text in texts], SCHEMA)
    alone = corpus_pipeline.one_of_each_group(spark, docs, "")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, "").write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
    want = {(1, other), (None, more), (2, last), (3, " ".join(BASE))}
    for left in (alone, docs):
        rows = [(row.doc_id, row.text) for row in left.collect()]
        assert len(rows) == 4 and set(rows) == want and left.columns == SCHEMA.replace(",", "").split()[::2]


def test_near_duplicates_group(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(docs).collect()}
    assert got[0] == (0, 0) and got[1] == (0, 1) and got[2] == (0, 2)
    assert got[3] == (1, 3) and got[4] == (1, 3)
    assert got[5][1] == got[6][1] == 5 and got[7] == (196, 7) and got[8] == (195, 7)
    assert got[None] == (1, None)


def test_languages_are_told_apart_and_others_rejected(spark):
    words = {"en": "the house and with many people".split(), "fr": "une maison avec des gens très".split()}
    texts = [(" ".join(random.choices(words[lang], k=9)), lang) for lang in words for _ in range(60)]
    model = language.train(*zip(*texts))
    found, scores = model.predict(["with the people", "avec une maison", "12 !", ""])
    assert found == ["en", "fr", "und", "und"] and scores[:2].min() > 0.5 and scores[2:].max() == 0
    rows = spark.createDataFrame([("with the people", 1), (None, 2)], "text string, score int")
    assert [r.rejected for r in language.with_language(rows, model).collect()] == [False, True]
    assert language.train([], []).predict(["x"])[0] == ["und"]


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a", 10, None), (2, "12 !", None, "a", 4, None), (3, None, None, "a", 0, None)], SCHEMA)
    assert [row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_mix_meets_targets(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("source"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"))
    got = mixing.with_copies(rows).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(got) == 3 and all(abs(r.taken - r.target) <= 7 and r.most <= 2 for r in got)


def test_shards_are_whole_and_reproducible(docs, scratch_dir):
    one, two = (sharding.write_shards(docs, f"{scratch_dir}/{n}", shards=3) for n in "ab")
    slots = {}
    for row in one.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert sum(map(len, slots.values())) == docs.count()
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    key = lambda df: sorted((str(r.doc_id), r.shard, r.slot) for r in df.collect())
    assert key(one) == key(two)


def test_fingerprints_and_extensions(docs):
    a, b = fingerprints.PrefixHashes("xx common part 1"), fingerprints.PrefixHashes("y common part 2")
    assert fingerprints.extension(a, 2, b, 1) == len(" common part ")
    got = by_id(fingerprints.edited_fingerprints(fingerprints.with_next(docs.select("doc_id", "text"), "doc_id", "text")))
    assert got[5].fingerprint == got[6].fingerprint and got[5].near_next == 1.0
    assert 0.65 < got[7].near_edited < 0.9 and got[6].near_next < 0.1 and len(got) == 11


def test_likeness_sees_what_scattered_edits_leave():
    mark = lambda text: fingerprints.PrefixHashes(text).fingerprint
    for text in (LONG[:1000], LONG, "again and " * 500):
        for places in ((0.01, 0.99), (0.05, 0.95), (0.05, 0.5, 0.95)):
            edited = list(text)
            for place in places:
                edited[int(place * len(text))] = "#"
            assert 0.75 < fingerprints.likeness(mark(text), mark("".join(edited))) < 1
    # Moved parts, and copies whose length calls for other spans.
    assert fingerprints.likeness(mark(LONG), mark(LONG[5000:] + LONG[:5000])) > 0.8
    assert fingerprints.likeness(mark(LONG[:1020]), mark("new " + LONG[:500] + " more " + LONG[500:1020])) > 0.7
    assert fingerprints.likeness(mark(LONG[:5000]), mark(LONG[5000:10000])) < 0.05


def test_licenses(spark):
    notice = "redistribution and use in source and binary forms with or without any modification are permitted provided that the following conditions are met"
    df = spark.createDataFrame([(1, "mit license, MIT-License"), (2, notice), (3, None), (3, None)], "id int, text string")
    got = [(r.id, r.n_words, sorted((f.label, f.start) for f in r.findings)) for r in licenses.license_findings(df).orderBy("id").collect()]
    assert got == [(1, 4, [("mit", 0), ("mit", 2)]), (2, 22, [("bsd", 0)]), (3, 0, []), (3, 0, [])]


def test_license_notices_need_their_words_in_order(spark):
    notice = "licensed under the apache license version 2.0"
    backwards = "2 0 version 2 license version apache license the apache under the licensed under"
    texts = ["2.0 " * 6, "4.0 " * 5, "2.0 " * 40 + notice + " 2.0" * 40, backwards, f"licensed under {notice}", notice.replace("the ", "the new "), "licensed under CC BY 4.0"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: [(f.label, f.start, round(f.score, 3)) for f in r.findings if not f.phrase] for r in licenses.license_findings(df).collect()}
    assert got == {0: [], 1: [], 2: [("apache", 80, 1.0)], 3: [], 4: [("apache", 0, 1.0)], 5: [("apache", 0, 0.857)], 6: [("cc-by", 0, 1.0)]}


def test_search_equals_brute_force():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-500, 500, (900, 16))
    vectors[5:9] = vectors[4]
    index = vector_search.ImpactIndex(np.arange(900), vectors)
    for n in range(0, 900, 60):
        scores = vectors @ vectors[n]
        want = [m for m in np.lexsort((np.arange(900), -scores)) if m != n][:10]
        assert index.search(vectors[n], n, 10)[0].tolist() == want


def test_search_is_exact_among_tied_values():
    for seed in range(300):
        draw = np.random.default_rng(seed)
        count, width = int(draw.integers(300, 1500)), int(draw.integers(2, 24))
        vectors = draw.integers(-3, 4, (count, width))
        if seed % 2:
            vectors[: count // 2] = vectors[0]
        index = vector_search.ImpactIndex(np.arange(count), vectors)
        for n in range(0, count, 100):
            scores = vectors @ vectors[n]
            want = [m for m in np.lexsort((np.arange(count), -scores)) if m != n][:10]
            assert index.search(vectors[n], n, 10)[0].tolist() == want


def test_repeated_vectors_take_one_rank(spark):
    rows = [(n, [n, 1]) for n in range(30)]
    vectors = spark.createDataFrame([*rows, rows[0], rows[29], rows[20]], "vec_id long, vector array<long>")
    got = vector_search.nearest(vectors.where("vec_id = 20"), vectors).orderBy("rank").collect()
    assert [(row.rank, row.vec_id) for row in got] == list(enumerate([29, 28, 27, 26, 25, 24, 23, 22, 21, 19], 1))


def test_url_rules_and_distrust(spark):
    link = '<a href="http://bad.example/x">x</a>'
    rows = [(1, "http://bad.example/1", None), (2, "http://Near.example/1", link), (3, "http://far.example/", ""), (4, None, link), (5, "http://ok.example?q", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.with_verdict(pages, (("bad.example/", "block"), ("ok.example/", "allow"))).collect()}
    assert got[1] == ("bad.example", "/1", "bad.example/", "block")
    assert got[2] == ("near.example", "/1", None, "block")
    assert got[3][3] == "allow" and got[4] == ("", "", None, "allow") and got[5] == ("ok.example", "", None, "allow")


def test_empty_tables(docs, scratch_dir):
    none = docs.where("false")
    assert repeated_passages.without_repeats(none).count() == 0
    assert near_duplicates.similar_groups(none).count() == 0
    assert mixing.with_copies(none).count() == 0
    assert sharding.write_shards(none, f"{scratch_dir}/none").count() == 0
    assert fingerprints.with_next(none, "doc_id", "text").count() == 0
    assert licenses.license_findings(none).count() == 0


def test_bpe_holds_repeated_words_once():
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"ab": 256})
    texts = [" ".join(["ab", "c"] * 1000)] * 100
    tracemalloc.start()
    ids = vocabulary.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vocabulary.decode(ids[0]).decode() == texts[0]
    assert peak < 8 << 20
