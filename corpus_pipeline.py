"""Prepares a corpus of documents for training: the stages, in order, and a function that runs them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.decontamination import without_benchmark_passages
from geotally.llm.language import fit_language_model, in_known_language
from geotally.llm.near_duplicates import without_near_duplicates
from geotally.llm.pieces import with_piece_ids
from geotally.llm.repeated_passages import without_repeated_passages
from geotally.llm.reports import tokenizer_file
from geotally.llm.storage import read_benchmark, read_documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a recognisable language, by a network trained on those with a ``lang``."""
    return in_known_language(docs, fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; documents of which nothing is left go."""
    cut = without_repeated_passages(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return without_benchmark_passages(docs, read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return with_piece_ids(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("languages", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
