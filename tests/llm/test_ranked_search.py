"""Ranked search against a plain calculation with whole numbers. All texts are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from promosight.llm.ranked_search import Tiles, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, queries, k):
    docs = [(i, Counter(terms(text))) for i, text in documents if terms(text)]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df, own, found = Counter(t for _, c in docs for t in c), {}, set()
    for item, text in queries:
        own.setdefault(item, set()).update(terms(text))
    for item, words in own.items():
        scores = []
        for doc, counts in docs:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in words if t in counts)
            if score and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("tiles", [Tiles(), Tiles(terms=30, queries=3, columns=4, documents=7)])
def test_search_equals_brute_force(spark, tiles):
    """Repeated texts make ties; null, empty and term-less texts, and rows of one query id, are among the rows."""
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "中文", "a-B", "A"]
    texts = [" ".join(rnd.choices(words, range(66, 0, -1), k=rnd.randint(1, 80))) for _ in range(120)]
    documents = [(i, rnd.choice(texts)) for i in range(400)] + [(400, None), (401, ""), (402, "?!"), (403, "w1 " * 5000), (None, "w1 w2")]
    queries = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 12)))) for i in range(20)]
    queries += [(20, None), (21, ""), (22, "nowhere"), (3, "w5 w6"), (None, "w7 w8")]
    rnd.shuffle(documents)
    got = search(spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(4),
                 spark.createDataFrame(queries, "item_id long, text string"), 15, tiles).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(documents, queries, 15)


def test_nothing_to_search(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert search(some.limit(0), items).collect() == []
    assert search(some, items.limit(0)).collect() == []
