import math
import random
from collections import Counter

import pytest

from carteira.llm import ngrams


def tokens(text):
    return (text or "").encode().lower().split() + ["end"]


def in_a_row(text, n):
    """Runs of n tokens; a text's beginning counts as one token before the first."""
    padded = ["begin"] + tokens(text)
    return list(zip(*(padded[i:] for i in range(n))))


def brute_force(train, text, order):
    """Interpolated modified Kneser-Ney written out with dictionaries."""
    words = Counter(w for t in train for w in tokens(t))
    runs = {n: Counter(r for t in train for r in in_a_row(t, n)) for n in range(2, order + 1)}
    follows = Counter(w for _, w in runs[2])
    size = len(words)
    used = dict(runs)
    if order == 3:
        used[2] = Counter(r[1:] for r in runs[3]) + Counter({r: c for r, c in runs[2].items() if r[0] == "begin"})

    def discount(counts):
        d = ngrams.discounts([sum(c == n for c in counts.values()) for n in (1, 2, 3, 4)])
        return lambda c: d[min(c, 3)]

    off = {n: discount(counts) for n, counts in used.items()}
    of_word = discount(follows)
    score = base = 0.0
    padded = ["begin"] + tokens(text)
    for i, w in enumerate(tokens(text), 1):
        rest = sum(map(of_word, follows.values())) / (size + 1)
        chance = (follows[w] - of_word(follows[w]) + rest) / len(runs[2])
        for n in range(2, min(order, i + 1) + 1):
            before = tuple(padded[i - n + 1:i])
            own = [c for r, c in used[n].items() if r[:-1] == before]
            if own:
                count = used[n][(*before, w)]
                chance = (count - off[n](count) + sum(map(off[n], own)) * chance) / sum(own)
        score += math.log10(chance)
        base += math.log10((words[w] + 0.1) / (sum(words.values()) + 0.1 * (size + 1)))
    return len(tokens(text)), sum(w in words for w in tokens(text)), base, score


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force(spark, order):
    rng = random.Random(9)
    train = [" ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(1, 40))) for _ in range(80)]
    train += [None, "", "ONE two", "one two", "w1 w2 " * 400]
    tests = train[:5] + [None, "", "one two", "two one", "new words only", "w1 " * 600, "w1 w2 new w1 w2"]
    docs = spark.createDataFrame([(t, 1) for t in train], "text string, score int").repartition(3)
    model = ngrams.train(docs, order)
    assert model.train_tokens == sum(len(tokens(t)) for t in train)
    got = ngrams.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).collect()
    for row in got:
        assert tuple(row)[1:] == pytest.approx(brute_force(train, tests[row.doc_id], order))
    assert len(got) == len(tests)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = ngrams.score(docs, ngrams.train(docs.limit(0))).collect()
    assert sorted((r.n_tokens, r.n_known, r.score) for r in rows) == [(1, 0, 0.0), (3, 0, 0.0)]
    assert ngrams.score(docs.limit(0), ngrams.train(docs)).count() == 0
