"""Ball-tree search against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from dirloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def best(docs, queries, k):
    bags = [(key, terms(text)) for key, text in docs]
    number, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    found = set()
    for item, text in set(queries):
        scores = []
        for key, bag in bags:
            m = 75 + 25 * sum(bag.values()) * number // total
            score = sum(
                times * math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t, times in terms(text).items()
                if t in bag
            )
            if score > 0:
                scores.append((-score, key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_matches_equal_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", 300)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 400)
    draw = random.Random(5)
    vocabulary = ["Мёд", "мёд", "Hive", "hive", "x1", "été", "蜂蜜", *(f"w{n}" for n in range(60))]
    text = lambda size: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-", "\n", "_"]) for _ in range(size))
    docs = [(n, text(draw.choice([1, 5, 30, 200]))) for n in range(150)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, docs[3][1]), (204, docs[3][1])]
    queries = [(n, text(draw.choice([1, 4, 40]))) for n in range(30)] + [(50, None), (51, "..."), (52, "unknown"), (3, "hive hive")]
    queries.append(queries[0])
    got = lexical_search.best_matches(
        spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, rank int"),
        k=7,
    ).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == best(docs, queries, 7)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_matches(none, one).count() == 0
    assert lexical_search.best_matches(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).count() == 0
