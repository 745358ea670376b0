import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carteira.llm import decontaminate, language, secrets

# The credentials below are made up for these tests.
ACCESS = "AKIA" + "QX7" * 6
RANDOM = "q7ZkP2vX9mLr4TnB8wYd"
LETTERS = "qzkpvxmlrtnbwydhgjfc"


def sentence(rng, n, prefix="w"):
    return " ".join(f"{prefix}{rng.randrange(3000)}" for _ in range(n))


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.randrange(9, 70))) for i in range(40)]
    docs, want = [], set()
    for d in range(60):
        text = sentence(rng, rng.choice([30, 400, 6000])).split()
        if d % 2:
            item, passage = items[d % 40]
            at = rng.randrange(len(text))
            text[at:at] = passage.upper().split()
            want.add((d, item))
        docs.append((d, " ".join(text), 1))
    docs += [(60, None, 1), (61, "", 1), (62, "w1", 1), (None, items[0][1], 1), (1, docs[1][1], 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(items + [(98, None), (99, "too short"), (None, "")], "item_id long, text string")
    got = decontaminate.contaminated(table, tests).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(None, 0)}
    assert all(r.containment == 1 for r in got)
    left = {r.doc_id for r in decontaminate.decontaminate(table, tests).collect()}
    assert left == {d for d in range(63)} - {d for d, _ in want}


def test_share_of_an_item_is_exact(spark):
    item = [f"i{n}" for n in range(44)]  # 40 shingles
    texts = [(0, " ".join(item[:36])), (1, " ".join(item[:35])), (2, " ".join(item[:20] + ["x"] + item[21:]))]
    got = decontaminate.contaminated(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: r.containment for r in got.collect()} == {0: 0.8, 2: 0.875}


def test_items_of_few_words_are_found_whole(spark):
    items = [(1, "Paris"), (2, "forty two"), (3, "to be or not"), (4, " \t"), (5, "never there")]
    texts = [(0, "It is PARIS of course"), (1, "forty-two two forty"), (2, "he said forty\ntwo"), (3, "to be or not to be"),
             (4, "to be or"), (5, None)]
    got = decontaminate.contaminated(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got.collect()) == [(0, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_altered_passages_are_found_like_in_an_exact_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ROUND_ITEMS", 60)
    rng = random.Random(11)
    items = [(i, sentence(rng, rng.randrange(12, 60))) for i in range(150)]
    docs = []
    for i in range(400):
        own = rng.choice(items)[1].split()
        for _ in range(rng.randrange(3)):
            own[rng.randrange(len(own))] = "altered"
        docs.append((i, " ".join([sentence(rng, rng.randrange(400)), *own, sentence(rng, rng.randrange(400))])))
    windows = lambda text: {tuple(w[i:i + 5]) for w in [text.split()] for i in range(len(w) - 4)}
    wanted = {i: windows(text) for i, text in items}
    want = {(d, i) for d, text in docs for own in [windows(text)] for i, w in wanted.items() if len(own & w) >= 0.8 * len(w)}
    got = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert found <= want and len(found) >= 0.97 * len(want) and len(want) > 200


def test_many_items_leave_clean_texts_few_keys(spark):
    values = spark.range(4000).select(F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.xxhash64("id", i)).alias("v"))
    bits = decontaminate.bit_map(values, "v")
    clean = np.random.default_rng(1).integers(0, 1 << 64, 100_000, np.uint64)
    assert decontaminate.wanted(clean, bits).mean() < 0.05
    held = np.array(values.limit(20).toArrow()["v"].to_pylist()).astype(np.int64).view(np.uint64)
    assert decontaminate.wanted(held, bits).all()


def test_empty_tables_have_no_pairs(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(docs, none).count() == 0
    assert decontaminate.decontaminate(docs, none).count() == 1
    assert decontaminate.contaminated(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("text, want", [
    (None, []), ("", []), ("no secret here", []), ("password = hunter2", []),
    ("Password: 'hunter22'", [(0, "assign", 19)]),
    ("token=secret:abcdefgh1", []),
    (f"é {ACCESS} x", [(2, "access", 24)]),
    ("a" * 31 + " " + "b" * 32, [(32, "hex", 64)]),
    ("api_key=" + "ab" * 16, [(0, "assign", 40), (8, "hex", 40)]),
    (f"the access key is {RANDOM} for now", [(18, "novel", 38)]),
    ("the access key is internationalisation for now", []),
    (f"the number is {RANDOM} for now", []),
    (f"secret for production-database: {RANDOM}", [(32, "novel", 52)]),
    (f"secret: {LETTERS[:7]} or {RANDOM} or {LETTERS}", [(19, "novel", 39), (43, "novel", 63)]),
    (f"bearer {LETTERS}\nnext {RANDOM}", [(7, "novel", 27)]),
    (f"auth={RANDOM}", [(5, "novel", 25)]),
    ("authentication of getUserAccessToken in src/auth/handlers for Krankenversicherung", []),
])
def test_secret_spans(text, want):
    assert [(a, secrets.KINDS[k], b) for a, k, b in secrets.find_spans(text or "")] == want


@pytest.mark.parametrize("gap", [0, 300, 470, 490, 2000])
def test_a_secret_repeated_nearby_is_found_at_each_place(gap):
    call = f"curl -H 'Authorization: Bearer {RANDOM}' https://example.com/items\n"
    text = call + "the list of items " * (gap // 18) + call
    at = [text.index(RANDOM), text.rindex(RANDOM)]
    assert secrets.find_spans(text) == [(a, 3, a + len(RANDOM)) for a in at]


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, f"x {ACCESS} y", 24, "s"), (2, None, None, "t"), (3, "clean", 5, "u")],
                                 "doc_id long, text string, n_chars long, spans string")
    got = secrets.mask_secrets(docs)
    assert got.schema == docs.schema
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (1, "x [secret] y", 12, "s"), (2, None, None, "t"), (3, "clean", 5, "u")]


def speech(rng, syllables, n=40):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["the", "ing", "on", "er"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["ción", "que", "la", "ñ"]}
    rows = [(lang, speech(rng, s)) for lang, s in sounds.items() for _ in range(30)]
    docs = spark.createDataFrame(rows + [(None, "the"), ("aa", None), ("zz", "123")], "lang string, text string")
    profiles = language.learn_profiles(docs)
    assert list(profiles) == ["aa", "bb", "cc"]
    tests = [(lang, speech(rng, s).upper()) for lang, s in sounds.items() for _ in range(10)]
    tests += [("und", None), ("und", ""), ("und", "12 !?"), ("aa", "theing " * 400_000)]
    found = spark.createDataFrame(tests, "want string, text string").select(
        "want", language.language_of("text", profiles).alias("got")).collect()
    assert all(r.want == r.got.lang and 0 <= r.got.score <= 1 for r in found)
    nothing = language.learn_profiles(docs.limit(0))
    assert docs.select(language.language_of("text", nothing)["lang"]).distinct().collect() == [("und",)]


@pytest.mark.parametrize("lang", [None, "und", "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, lang):
    texts = ["the house", "a", "7 é", "ab", None, "", "12 3"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2, 3}


def test_texts_in_no_wanted_language_go(spark):
    rng = random.Random(3)
    spoken = {"en": "the people of this town have always been glad to see a visitor from abroad ".split(),
              "de": "die leute dieser stadt haben sich immer gefreut wenn jemand von weit her kam ".split()}
    rows = [(i, " ".join(rng.choices(spoken[lang], k=80)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=900))
    rows += [(100, noise, None), (101, "Zq!", None), (102, "12 34", None), (103, None, None), (104, " ".join("".join(rng.choices("абвгдежзик", k=6)) for _ in range(90)), None),
             (105, "Qwz " * 300, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    kept = lambda languages: {r.doc_id for r in docs.filter(language.in_language("text", profiles, languages)).collect()}
    assert kept(None) == {*range(40), 101, 105}
    assert kept(["de"]) - {101, 105} == set(range(1, 40, 2))


def test_pipeline_filters_then_packs(spark, tmp_path):
    rng = random.Random(8)
    item, base = sentence(rng, 40), sentence(rng, 300)
    rows = [(1, base), (2, base), (3, base + " end"), (4, sentence(rng, 50) + " " + item), (5, None), (6, "12 3"),
            (7, sentence(rng, 60) + f" {ACCESS}"), (None, sentence(rng, 80)), (8, sentence(rng, 90)), (8, sentence(rng, 90))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {1, 7, 8, None}
    assert texts[7].endswith(" [secret]")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 7, 8, None}
