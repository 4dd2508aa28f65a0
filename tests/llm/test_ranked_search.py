"""Ranked search against a score of every document; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from forumlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute(docs, items, count):
    """Every item's best documents by the definition of the score."""
    bags = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scores = []
        for (doc, bag), size in zip(bags, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 20 * (50 + 50 * size * n // length)))
                        for w in set(TERM.findall((text or "").translate(UPPER))) if w in bag)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


def rows(found):
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("postings", [2_000_000, 300])
def test_every_item_gets_its_best_documents(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "INDEX_POSTINGS", postings)
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["École", "ß", "12", "naïve"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 10, 10, 200]))) for _ in range(400)]
    docs = list(enumerate([*texts, *texts[:40], None, "", "...", "W1 " * 5_000, "w1,W2;w3 École"]))
    items = [(k, " ".join(draw.choices(words, k=8))) for k in range(20)] + [(90, None), (91, "absent"), (92, "W1 w1 w1!")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), 10)
    assert rows(found) == brute(docs, items, 10)


def test_items_sought_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "LOT_BYTES", 10)
    docs, items = [(1, "a b"), (2, "b c"), (3, "c a a")], [(1, "a"), (2, "b zz"), (3, "c a")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == brute(docs, items, 50)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, "a", 6), (2, "c", 7)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(7, "a"), (7, "c"), (None, "a")], "item_id long, text string")
    found = rows(ranked_search.search(docs, items))
    assert [r[:3] for r in found] == [(7, 1, 2), (7, 2, 1), (7, 3, 1)]
    assert rows(ranked_search.search(docs.where("false"), items)) == []
    assert rows(ranked_search.search(docs, items.where("false"))) == []
