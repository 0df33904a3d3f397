"""Jobs on the corpus tables: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import filter_audit, language, licences, neighbours, packing, pieces, quality, repeats, secrets, simhash, vector_dedup
from tillsight.llm.tables import read


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a hash of their id: kept from learning, to measure the classifier on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives its text back."""
    coded = read(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("found"))
    return coded.select("doc_id", F.size("found.ids").alias("n_ids"), "found.ids", "found.restored")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Learned from the labelled documents that aren't held out."""
    return quality.fit(docs, labels, ~held_out(F.col("doc_id")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages that occur more than once in the corpus, and a hash of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "kept.n_removed", "kept.n_spans",
        F.sha2("kept.data", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document declares."""
    return licences.scan(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking tokens in every document."""
    return secrets.scan(read(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and near-duplicate group of every vector."""
    return vector_dedup.near_duplicates(read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is kept from learning, to measure on."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.predict(docs.select("doc_id", "text"), language.fit(docs, ~kept_back))
    return found.select("doc_id", kept_back.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit(read(spark, folder, "documents"), read(spark, folder, "labels"), filter_audit.text_filters(), copies="E")
