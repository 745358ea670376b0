import math
import random
import re
from collections import Counter

import pytest

from carteira.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(docs, items, k):
    counted = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in counted:
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))):
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * (50 + 50 * counts.total() * n // total)))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("round_items", [5, 20_000])
def test_ranking_matches_brute_force(spark, monkeypatch, round_items):
    monkeypatch.setattr(lexical, "ROUND_ITEMS", round_items)
    monkeypatch.setattr(lexical, "TILE_ITEMS", 4)
    monkeypatch.setattr(lexical, "TILE_TERMS", 7)
    monkeypatch.setattr(lexical, "BLOCK_DOCS", 16)
    rng = random.Random(2)
    words = ["the", "The", "café", "CAFÉ", "x1", "日本", "a_b", "c-d", "İ", "zebra", "Ünder", "9"]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, range(12, 0, -1), k=n))
    docs = [(i, text(rng.randrange(1, 40))) for i in range(200)]
    docs += [(i, docs[3][1]) for i in range(400, 500)] + [(300, None), (301, ""), (302, "!?"), (303, "zebra " * 3000)]
    docs += [(None, "zebra café"), (5, docs[5][1])]
    items = [(i, text(8)) for i in range(20)] + [(20, "nowhere"), (21, None), (22, "the the THE")]
    df = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, item_id int").repartition(5)
    got = lexical.rank_documents(df, spark.createDataFrame(items, "item_id int, text string"), 10)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 10)


def test_empty_tables_and_repeated_items(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "red"), (None, "blue sky")], "item_id long, text string")
    got = lexical.rank_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got) == [(0, 1, 2), (7, 1, 1)]
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
