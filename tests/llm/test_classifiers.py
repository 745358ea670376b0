import os
import random

import numpy as np
import pytest

from carteira.llm import quality, queries, toxicity


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


def test_chain_finds_categories_in_held_out_texts(spark):
    # The rude words are made up for this test.
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(1200):
        insult, threat = i % 5 == 0, i % 10 == 0
        text = sentence(rng, rng.choice([5, 60, 900])).split()
        text.insert(rng.randrange(len(text)), "Blorkhead!" if insult else "fine")
        text.insert(rng.randrange(len(text)), "zonkify-you" if threat else "well")
        rows.append((i, " ".join(text), 1))
        labels.append((i, int(insult), int(threat)))
    labels += [(5000, 1, 1), (None, 1, 1), (3, 0, 0)]
    docs = spark.createDataFrame(rows + [(2000, None, 1), (2001, "", 1)], "doc_id long, text string, toxic int")
    chain = toxicity.learn_chain(docs, spark.createDataFrame(labels, "doc_id long, insult int, threat int"),
                                 ["insult", "threat"], sample=800)
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.category_probabilities("text", chain)).collect()}
    right = [(p >= 0.5) == bool(want) for i, *wanted in labels[:1200] for p, want in zip(got[i], wanted)]
    assert np.mean(right) > 0.98
    assert all(0 <= p <= 1 for p in got[2000]) and got[2000] == got[2001]


def test_chain_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    chain = toxicity.learn_chain(docs, none, ["toxic"])
    assert docs.select(toxicity.category_probabilities("text", chain)).first()[0] == [0.5]


def test_network_tells_junk_from_prose():
    rng = random.Random(2)
    texts = [sentence(rng, rng.randrange(5, 400)) for _ in range(300)]
    labels = np.array([i % 3 > 0 for i in range(300)]).astype(int)
    texts = [t if good else t.replace(" ", " | ") for t, good in zip(texts, labels)]
    network = quality.train([t.encode() for t in texts[:200]], labels[:200])
    found = [network.score(t.encode()) >= 0.5 for t in texts[200:]]
    assert np.mean(found == labels[200:].astype(bool)) > 0.95


def test_slopes_match_small_changes():
    network, text = quality.Network.random(), b"some words | and others ## " * 20
    for value, slope in zip((network.codes, network.filters, network.weights), quality.slopes(network, text, 1, 1.0)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for change in (1e-3, -2e-3):
            value[at] += change
            losses.append(-np.log(network.score(text)))
        value[at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slope[at], rel=0.05)


def test_long_texts_are_scored_in_blocks(monkeypatch):
    network = quality.Network.random()
    text = bytes(random.Random(3).randrange(256) for _ in range(5000))
    whole = network.chunks(text)
    monkeypatch.setattr(quality, "BLOCK", 3)
    np.testing.assert_allclose(network.chunks(text), whole, rtol=1e-4, atol=1e-5)


def test_documents_of_the_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in queries.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id].quality for r in scored]) > 0.9
    toxic = [r for r in queries.document_toxicity(spark, folder).collect() if r.doc_id in labels]
    assert np.mean([r.toxic == labels[r.doc_id].toxic for r in toxic]) > 0.9
