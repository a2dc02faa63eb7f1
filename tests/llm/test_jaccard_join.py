"""Groups of the n-gram Jaccard join against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import pytest

from dirloom.llm import near_duplicates


def all_pairs_groups(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = text.lower().split()
        sets[key] = {tuple(words[n : n + size]) for n in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if root == high else root for key, root in group.items()}
    return group


@pytest.mark.parametrize("tile_rows", [4, 512])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile_rows):
    """Chains of edits around the limit, a passage that many texts share, and many texts of one length."""
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", tile_rows)
    chance = random.Random(tile_rows)
    word = lambda: f"w{chance.randrange(400)}"
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(12):
        text = [word() for _ in range(chance.choice([3, 20, 60]))] + chance.choice([[], passage])
        for _ in range(chance.choice([1, 3, 20])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(chance.randrange(3)):
                text[chance.randrange(len(text))] = word()
    rows = dict(enumerate(chance.sample(texts, len(texts)) + ["", " ", "one", "ONE"]))
    got = near_duplicates.similar_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    want = all_pairs_groups(rows, near_duplicates.SHINGLE_WORDS, near_duplicates.PERCENT)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(rows) > len(set(want.values())) > 12
