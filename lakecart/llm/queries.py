"""The corpus operators over the tables of a folder, one function a result.

Every function takes a session and the folder that holds ``documents.parquet`` and its companions, works on
the whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm import alignment, bpe, hamming, language_model, mixing, packing, quality, repeats, similarity, tokens, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether its text and its host pass the quality rules."""
    return quality.assess(_table(spark, folder, "documents"))


def _tokenizer(tokenizer_dir: str | None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = tokens.token_pieces(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir), 2048, checksums=True)
    return packing.pack(pieces, 2048)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return tokens.token_counts(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, so that sources weigh 5, 2, 1 in turn."""
    copies = mixing.mix_copies(_table(spark, folder, "documents"))
    return copies.withColumn("taken", F.col("copies") * F.col("size"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that start earlier in the corpus."""
    found = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, by its smallest member."""
    return similarity.jaccard_components(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings nearest by binary code to every fiftieth one, itself included."""
    codes = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), hamming.binary_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes, codes.filter("id % 50 = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by a model that never saw the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the word order of every document is in the corpus."""
    return language_model.backoff_scores(_table(spark, folder, "documents"))


def encoded_words(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the word-level token ids of every document and of the text that they decode to."""
    found = bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_vocabularies(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common these links are in all."""
    found = alignment.align_texts(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.rate_links(found.withColumn("groups_sha256", digest).drop("groups"))
