"""Searching for many terms at once; all names are made up."""

import random

from carteira.operators import sales, search


def test_each_term_finds_what_a_full_search_finds(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("abÁá %_1", k=n))
    rows = [(i, word(rng.randrange(9)), rng.choice([None, word(5)])) for i in range(400)]
    terms = [word(rng.randrange(1, 5)) for _ in range(150)] + ["", None, "zzz", "a", "a"]
    df = spark.createDataFrame(rows, "id int, nome string, documento string")
    got = search.search_terms(df, ["nome", "documento"], spark.createDataFrame([(t,) for t in terms], "termo string"))
    want = sorted((t, i) for t in set(terms) if t for i, *texts in rows if any(x and t.lower() in x.lower() for x in texts))
    assert sorted((r.termo, r.id) for r in got.collect()) == want
    one = search.search_terms(df, ["nome"], spark.createDataFrame([("ab",)], "termo string"))
    assert one.count() == sum("ab" in r[1].lower() for r in rows)
    assert search.search_terms(df, ["nome"], spark.createDataFrame([(None,)], "termo string")).count() == 0


def test_a_large_sale_is_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sales, "PAIRED_PRODUCTS", 7)
    lines = [(1, p) for p in range(60)] + [(2, p) for p in range(5)]
    got = sales._product_pairs(spark.createDataFrame(lines, "venda_id long, produto_id long")).collect()
    want = [(a, b) for n in (60, 5) for b in range(n) for a in range(b)]
    assert sorted(map(tuple, got)) == sorted(want)
