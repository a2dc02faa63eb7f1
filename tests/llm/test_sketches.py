"""Near-duplicate groups from sketches against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

from dirloom.llm import sketches


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 4]) for n in range(len(words) - 3)} or ({tuple(words)} if words else set())


def groups(rows):
    """Least id that links lead to, from every pair of rows."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        least[g] = min(key, least.get(g, key))
    return {key: (len(s), least[g], key == least[g]) for (key, _), s, g in zip(rows, sets, group)}


def edited(draw, words, share):
    return " ".join(f"new{draw.randrange(10**6)}" if draw.random() < share else word for word in words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    passage = [f"licence{n}" for n in range(60)]
    texts = [None, "", " \n ", "one two", "ONE  two", "one two three"]
    for family in range(6):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([12, 70, 400]))]
        texts += [edited(draw, words, draw.random() / 15) for _ in range(12)] + [" ".join(words)] * 2
    # Texts that share a passage and nothing else.
    texts += [" ".join(passage + [f"u{draw.randrange(10**6)}" for _ in range(50)]) for _ in range(40)]
    draw.shuffle(texts)
    rows = [(n + 5, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, node long, size long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in sketches.near_duplicates(docs).collect()}
    assert got == groups(rows)


def test_hot_group_in_many_tiles_and_missing_keys(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TILE_SHINGLES", 500)
    draw = random.Random(4)
    words = [f"w{n}" for n in range(100)]
    rows = [(n, edited(draw, words, 0.01)) for n in range(60)]
    docs = spark.createDataFrame(rows + [(None, " ".join(words)), (7, rows[7][1]), (None, "alone")], "doc_id long, text string")
    got = sketches.near_duplicates(docs).collect()
    expected = groups(rows)
    assert len(got) == 63
    assert all((r.n_shingles, r.component_id, r.kept) == expected[r.doc_id] for r in got if r.doc_id is not None)
    assert sorted((r.component_id is None, r.kept) for r in got if r.doc_id is None) == [(False, False), (True, True)]


def test_empty_table(spark):
    assert sketches.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
