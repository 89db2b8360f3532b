"""The text operators over the tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.llm.bpe_codec import encoding_digests
from songstar.llm.collocations import mine_collocations
from songstar.llm.cover_tree_search import top_products
from songstar.llm.credential_links import find_secrets
from songstar.llm.decontamination import find_leaks
from songstar.llm.language_id import fit_language_model, identify_languages
from songstar.llm.line_dedup import deduplicate_lines
from songstar.llm.personal_data import find_personal_data
from songstar.llm.sharding import shard_documents
from songstar.llm.shingle_join import near_duplicates
from songstar.llm.splits import in_fold
from songstar.llm.token_counts import count_tokens
from songstar.llm.toxicity import fit_toxicity_model, score_toxicity
from songstar.llm.whitening import whitened_components
from songstar.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the TOKENIZER_DIR of the environment."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes and byte-level BPE tokens each document has, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts, spans and a digest of the spans."""
    return find_personal_data(read_table(spark, sf_dir, "documents"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~in_fold(4, 2))))
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "worst_sentence")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs, fit_language_model(docs.where(~in_fold(3, 1))))
    return found.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def shingle_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by 80 % equal five-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def line_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the lines that stand earlier in the corpus, exactly or but for one word."""
    return deduplicate_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_removed")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts, spans and a digest of the spans."""
    return find_secrets(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector among all vectors."""
    return top_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's values on the four leading components of all, with variance 1."""
    found = whitened_components(read_table(spark, sf_dir, "embeddings"))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", "explained", "identity_error")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document in sixteen shards of nearly equal size in bytes."""
    found = shard_documents(read_table(spark, sf_dir, "documents"), 16)
    unused = F.lit(None).cast("int").alias("grown_shard")  # for shards that depend on the document's id alone
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", unused)


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of two and three words that stick together most, in each language."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
