"""The operators applied to whole tables of a data folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import (decontaminate, language, lexical, negatives, ngrams, packing, quality, secrets, simhash,
                          tokencounts, tokenfile, toxicity, vectors)
from carteira.llm.text import read_table
from carteira.session import work_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id it links to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece with its checksum."""
    return (packing.pack(read_table(spark, folder, "documents"), tokenizer_file())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                    "doc_tokens", "sequence_id", "offset"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token-id files and read them back: place, length and checksum of each."""
    files = tokenfile.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(),
                                        work_dir(spark, "token-files"))
    return (tokenfile.read_token_files(spark, files)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that was found."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark")).drop("text_hash")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a hash of the known shapes and all spans."""
    spans = secrets.secret_spans("text").alias("spans")
    found = read_table(spark, folder, "documents").select("doc_id", spans)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *map(count, secrets.KINDS),
        F.sha2(secrets.written(base), 256).alias("base_sha256"), secrets.written(F.col("spans")).alias("spans"))


def id_remainder(modulus: int):
    """The CRC-32 of a document's id as text, modulo ``modulus``; it splits off held-out documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(5) == 0
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = ngrams.train(docs.filter(id_remainder(10) != 0))
    return ngrams.score(docs, model).select(
        "doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings closest by inner product to every fiftieth one, in steps of 1/256."""
    rows = (read_table(spark, folder, "embeddings").filter(vectors.usable("embedding"))
            .select("vec_id", vectors.in_steps("embedding", 256).alias("vector")))
    return vectors.top_k(rows, rows.filter("vec_id % 50 = 0"), 5)


def hard_embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth embedding, in steps of 1/256."""
    rows = (embeddings.filter(vectors.usable("embedding"))
            .select("vec_id", vectors.in_steps("embedding", 256).alias("vector"), "label"))
    return negatives.hard_negatives(rows, rows.filter("vec_id % 50 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, whether it exceeds 4096, and how many of its characters fit into them."""
    counts = tokencounts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), 4096)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "fitting_chars")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share the rarest terms most often with each benchmark item."""
    return lexical.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be unwanted at all (toxic or of low quality), then to be toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    chain = toxicity.learn_chain(docs, labels.select(
        "doc_id", (toxic | F.coalesce(F.col("quality") == 0, F.lit(False))).alias("unwanted"), toxic.alias("toxic")),
        ["unwanted", "toxic"])
    found = docs.select("doc_id", toxicity.category_probabilities("text", chain).alias("found"))
    return found.select("doc_id", (F.col("found")[1] >= 0.5).cast("int").alias("toxic"),
                        F.col("found")[1].alias("toxic_score"), F.col("found")[0].alias("unwanted_score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(4) == 2
    network = quality.learn_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", network).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
