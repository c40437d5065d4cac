"""From raw documents to training sequences, in stages.

Each stage takes (spark, docs, folder), works on all that the stage before it kept, and returns a
DataFrame that is written as Parquet and read again as the next stage's docs. ``folder`` holds the
tables that a stage needs besides. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import exact_dedup, near_dedup, packing, pseudonyms, toxicity
from eventlake.llm.queries import pseudonym_key, tokenizer_file
from eventlake.llm.tables import small, stored, table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the rejected; a row without one stays."""
    return docs.join(small(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the ordinal model grades as toxic."""
    return _without(docs, toxicity.grade_documents(docs, table(spark, folder, "labels")).where("toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms and n_chars counted anew."""
    other = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return other.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else other


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
