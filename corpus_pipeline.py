"""Prepare a training corpus: from raw documents to token ids in five stages.

Every stage is a function of (spark, docs, sf_dir): it works on the documents that
the stage before it kept, and takes further tables from the folder ``sf_dir``. All
but the last return the columns of the documents. ``run`` writes each result as
Parquet to the shared work folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.llm.bpe_codec import encode_documents
from songstar.llm.decontamination import remove_leaks
from songstar.llm.line_dedup import deduplicate_lines
from songstar.llm.queries import vocabulary
from songstar.llm.shingle_join import one_of_each
from songstar.llm.splits import in_fold
from songstar.llm.storage import without_documents
from songstar.llm.toxicity import fit_toxicity_model, score_toxicity
from songstar.sinks.files import stored
from songstar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a toxicity score under 0.3, learned from three quarters of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(4, 2))
    return without_documents(docs, score_toxicity(docs, fit_toxicity_model(docs, labels)).where("score >= 0.3"), "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that stand earlier in the corpus; those of which nothing is left go."""
    kept = deduplicate_lines(docs).where("n_removed = 0 OR trim(BOTH ' \n' FROM text) <> ''")
    return kept.select(*(F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
