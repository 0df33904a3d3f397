"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of input tables) and works on what the one before
kept; between stages the documents are written and read back, so a lost executor costs
no more than part of one stage. All stages but the last return the columns of documents.

Null texts count as empty in every stage. Columns besides doc_id, text and n_chars pass through
unread, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import jobs, packing, quality, repeats, secrets, simhash
from tillsight.llm.tables import read, store


REPEATED_WORDS = 51  # a passage of over 50 words is long, also if it has few bytes


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with its number of characters brought up to date, in the order of ``columns``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def accept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of low quality; equal texts stay or go together, and empty ones get the mean of the labels."""
    model = jobs.quality_model(docs, read(spark, folder, "labels"))
    return docs.where(quality.scorer(docs, model)("text") >= quality.ACCEPT)


def keep_one(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id; rows that repeat it stay with it."""
    return simhash.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts, in repeated rows too; a text may end up empty."""
    cut = repeats.without_repeats(docs, whole_characters=True, words=REPEATED_WORDS, out_col="text")
    return _with_text(cut.withColumn("text", F.col("text.data").cast("string")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; those without any stay as they are."""
    return _with_text(secrets.redact(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the token stream of all documents into sequences; an empty text still has its closing token."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", accept),
    ("near-duplicates", keep_one),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order on the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs if i == 0 else store(docs), folder)
    return docs
