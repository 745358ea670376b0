"""The case-insensitive search agrees with a plain-Python LIKE matcher on random terms."""

import random
import re

from pyspark.sql import functions as F

from carteira.functions.predicates import contains_ci, like_term

ALPHABET = ["a", "A", "á", "Á", "b", "%", "_", "\\", " "]


def python_contains(text: str | None, q: str) -> bool:
    if text is None:
        return False
    body = like_term(q).lower()
    regex, i = [], 0
    while i < len(body):
        ch = body[i]
        if ch == "\\" and i + 1 < len(body):
            regex.append(re.escape(body[i + 1]))
            i += 2
            continue
        regex.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch(".*" + "".join(regex) + ".*", text.lower(), re.S) is not None


def test_contains_matches_python_like(spark):
    rng = random.Random(17)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6))) for _ in range(300)] + [None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    for _ in range(25):
        q = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 3)))
        got = {r.i for r in df.filter(contains_ci("s", q)).select("i").collect()}
        want = {i for i, s in enumerate(texts) if python_contains(s, q)}
        assert got == want, q
    assert df.filter(contains_ci(F.col("s"), "%")).count() == len(texts) - 1
