"""The corpus jobs over the tables of one folder: each takes (spark, folder) and returns its result.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    byte_bpe,
    exact_dedup,
    lm_scoring,
    main_text,
    near_dedup,
    neighbours,
    packing,
    piece_bpe,
    pseudonyms,
    ranked_search,
    sharding,
    toxicity,
)
from eventlake.llm.tables import table

#: The session setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.eventlake.pseudonymKey"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key. Without one, pseudonyms are linked but not secret."""
    return spark.conf.get(KEY_SETTING, "no secret key is set")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the good ones than like the corpus."""
    good = table(spark, folder, "labels").where("quality = 1")
    return lm_scoring.score_documents(table(spark, folder, "documents"), good)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    return toxicity.grade_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts and the row of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document and what they decode to, as digests."""
    return byte_bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def piece_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and what they decode to, as digests."""
    return piece_bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, identical texts together."""
    return sharding.shard_documents(table(spark, folder, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), percent=85)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 20)
