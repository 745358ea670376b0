"""Clean a corpus for training a language model and pack it into sequences.

The stages run in the order of ``STAGES``. Each takes ``(spark, docs, sf_dir)``,
works on every document the stage before it kept, and returns the documents it
keeps, with the columns they came with; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.llm import decontaminate, language, packing, secrets, simhash
from carteira.llm.queries import tokenizer_file
from carteira.llm.text import read_table
from carteira.session import materialize


#: Languages to train on; None stands for all that the documents name.
LANGUAGES = None


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a wanted language.

    Texts without letters go, null and empty ones included, and so do texts of many different
    words that resemble no known language. If no document names its language, all with letters stay.
    """
    return docs.filter(language.in_language("text", language.learn_profiles(docs), LANGUAGES))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, one row per piece."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
