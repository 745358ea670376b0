import os
import random

import pytest
import sentencepiece

from carteira.llm import tokencounts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_every_prefix_has_the_count_of_its_own_encoding(library):
    rng = random.Random(1)
    parts = ["a", "th", "e", " ", "  ", "\n", "▁", "é", "日", "of", "ing", "<s>", "<0x0A>", "\t", "1", "00", "=", "😀", "\x00"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        counts = tokencounts.prefix_counts(tokencounts.counter(PATH).steps(text)).tolist()
        assert counts == [len(library.encode(text[:i])) for i in range(len(text) + 1)], text


def test_counts_and_truncation_of_a_table(spark, library):
    texts = ["", None, "One text.", " \n x", "word " * 4000, "x" * 20000, "日本語 text", "One text."]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = sorted(tokencounts.count_tokens(docs, PATH, 3, keep_steps=True).collect())
    for row, text in zip(rows, texts, strict=True):
        text = text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert len(row.steps) == len(text)
        assert len(library.encode(text[:row.fitting_chars])) <= 3
        assert all(len(library.encode(text[:n])) > 3 for n in range(row.fitting_chars + 1, min(len(text), 99) + 1))
    assert tokencounts.count_tokens(docs.limit(0), PATH, 3).count() == 0
