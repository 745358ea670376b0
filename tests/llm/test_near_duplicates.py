import random

import xxhash

from carteira.llm import simhash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
    value = sum(1 << b for b, on in enumerate(bits) if on)
    return value - (1 << 64) if value >> 63 else value


def brute_components(prints):
    label = dict(enumerate(range(len(prints))))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def texts():
    rng = random.Random(1)
    base = [f"w{rng.randrange(5000)}" for _ in range(700)]
    out = [None, "", " \t\n", "One", "one", "one two", "Ünï cödé here now", "\x1cx y z", "a " * 50000]
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(700)] = "changed"
        out.append(" ".join(copy))
        out.append(" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 60))))
    return out + [" ".join(base), " ".join(base)]


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows],
                                 "doc_id long, text string, component_id string, fingerprint int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    want = [brute_fingerprint(t) for _, t in rows]
    assert [got[i]["fingerprint"] for i, _ in rows] == want
    assert {i: r["component_id"] for i, r in got.items()} == brute_components(want)


def test_variants_find_every_link_of_three_bits(spark, monkeypatch):
    rng = random.Random(2)
    prints = []
    for _ in range(60):
        a = rng.getrandbits(63)
        prints += [a, a ^ sum(1 << b for b in rng.sample(range(63), 3)), a ^ sum(1 << b for b in rng.sample(range(63), 4))]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, width: docs)
    docs = spark.createDataFrame([(i, i, p) for i, p in enumerate(prints)], "doc_id long, text_hash long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == brute_components(prints)


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "q r s t")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 4), (4, 4)]


def test_forest_links_one_large_group():
    import numpy as np
    values = np.array([0b111 << i for i in range(40)], np.uint64)
    assert len(simhash.forest(values, 2)) == 39


def test_one_row_of_each_group_stays(spark):
    other, third = "q r s t u v w x y z", "1 2 3 4 5 6"
    rows = [(1, "a b c d"), (2, "a b c d"), (None, "A B C D"), (2, other), (2, other), (None, third), (None, third), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, component long")
    got = simhash.first_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, third), (1, "a b c d"), (2, other), (3, "")]
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0
