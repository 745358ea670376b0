import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carteira.llm import packing, tokenfile, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "One text.", "a  b", "a   b", " x ", "a \n b", "foo\n\n  bar ", "\t a", "a\x1c b", "don't  'll   'll x's",
         "é  ß   ü   x　y", "  ", "\n ", "a\n b  ", "日本語 日 本\r\n x", "½ x² 3½", "a_b __ c1d2", "a <|endoftext|> b",
         "long " * 5000, "x" * 3000, "One text.", "!? ... ¿", "a b\u0085c"]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(PATH)
    return [library.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, start string, ids int").repartition(3)


def test_ids_are_those_of_whole_texts(expected):
    encode = tokens.encoder(PATH).encode
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in TEXTS] == expected


def test_packing_keeps_every_token_once(docs, expected):
    pieces = packing.pack(docs, PATH, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, ids in enumerate(expected):
        own = sorted(by_doc[3 * i + 1], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) <= 64
    total = sum(map(len, expected))
    assert len(by_sequence) * 64 <= 1.05 * total + 3 * 64


def test_packing_classes_share_a_sequence_evenly():
    for n in range(1, 3000):
        pieces = list(packing.classed_pieces(n, 1024, 0.02))
        assert sum(length for _, length, _ in pieces) == n
        assert all(k * length <= 1024 for _, length, k in pieces)


def test_token_files_round_trip_in_id_order(spark, docs, expected, tmp_path):
    files = tokenfile.write_token_files(docs, PATH, str(tmp_path))
    rows = sorted(tokenfile.read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [3 * i + 1 for i in range(len(TEXTS))]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0] + [len(x) for x in expected])[:-1].tolist()
    dictionary = open(files[0]["dictionary"], "rb").read()
    one = tokenfile.TokenFile(files[0]["path"], dictionary)
    assert zlib.crc32(one.ids(2)) == zlib.crc32(rows[2].ids)


def test_empty_tables_and_missing_ids(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, PATH).count() == 0
    assert tokenfile.read_token_files(spark, tokenfile.write_token_files(empty, PATH, str(tmp_path))).count() == 0
    odd = spark.createDataFrame([(None, "x y"), (5, None), (5, None)], "doc_id long, text string")
    assert packing.pack(odd, PATH).count() == 3
    rows = tokenfile.read_token_files(spark, tokenfile.write_token_files(odd, PATH, str(tmp_path))).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (5, 1), (5, 1)]


def test_a_full_cache_keeps_what_is_used_again():
    made = []
    cache = tokens.Recent(lambda text: made.append(text) or text.encode(), kept=10)
    for i in range(200):
        assert cache["often"] == b"often" and cache[f"rare {i}"] == f"rare {i}".encode()
    assert made.count("often") == 1 and len(cache) + len(cache.older) <= 21


def test_typographic_quotes_keep_most_words_in_the_cache():
    encode = tokens.Encoder(PATH)
    text = "He said “well then” and it’s done — " * 50
    want = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids + [0]
    assert np.frombuffer(encode.encode(text), "<u4").tolist() == want
    assert len(encode.pieces) <= 10


def test_dictionary_documents_come_from_the_whole_table(spark):
    rows = [(i, f"part{i // 1000} text") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = tokenfile.sample_ids(docs, PATH, 200, 50)
    assert 100 < len(found) < 300 and len(set(found)) == 4
