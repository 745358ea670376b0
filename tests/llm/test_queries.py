import hashlib
import os
import re

import pytest

from carteira.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()


def test_secrets_of_whole_texts(spark, folder):
    """Known shapes, found match by match: every match counts as taken, and short ones are dropped."""
    shapes = [("assign", re.compile(
        r"""(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
        ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16), ("hex", re.compile(r"([0-9a-f]+)"), 32)]
    want = []
    for doc in documents(spark, folder):
        spans = sorted((m.start(), at, m.end()) for at, (_, shape, least) in enumerate(shapes)
                       for m in shape.finditer(doc.text or "") if len(m[1]) >= least)
        written = ",".join(f"{shapes[k][0]}:{a}:{b}" for a, k, b in spans)
        counts = [sum(k == n for _, k, _ in spans) for n in range(3)]
        want.append((str(doc.doc_id), *counts, hashlib.sha256(written.encode()).hexdigest()))
    got = queries.document_secrets(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got) == sorted(want)


@pytest.mark.parametrize("query", [
    queries.document_languages, queries.near_duplicate_documents, queries.text_scores,
    queries.token_file_documents, queries.document_token_counts, queries.document_quality, queries.document_toxicity])
def test_one_row_per_document(spark, folder, query):
    ids = sorted(str(d.doc_id) for d in documents(spark, folder))
    assert sorted(str(r.doc_id) for r in query(spark, folder).collect()) == ids
