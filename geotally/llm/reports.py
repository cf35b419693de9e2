"""The corpus operators applied to the stored tables, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.alignment import token_alignments as align_tokens
from geotally.llm.byte_pairs import with_decoded_bytes, with_token_ids
from geotally.llm.decontamination import benchmark_hits
from geotally.llm.fingerprints import fingerprints_after_edit
from geotally.llm.language import fit_language_model, with_language
from geotally.llm.language_model import language_model_scores as score_texts
from geotally.llm.licences import with_licences
from geotally.llm.near_duplicates import near_duplicate_groups
from geotally.llm.pieces import with_piece_ids
from geotally.llm.quality import fit_quality_model, with_quality
from geotally.llm.repeated_passages import without_repeated_passages
from geotally.llm.storage import read_benchmark, read_documents
from geotally.llm.token_files import read_token_files, write_token_files
from geotally.session import new_output_dir
from geotally.sources.tables import table_path

END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(modulus: int) -> Column:
    """Splits documents for training and testing: the checksum of the id as text, by ``modulus``. A missing id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a language model trained on four fifths of them."""
    scores = score_texts(read_documents(spark, tables_dir).select("doc_id", "text"), training=remainder(5) != 1)
    return scores.withColumn("held_out", remainder(5) == 1)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return with_piece_ids(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_pieces", "piece_ids", "restored")


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return with_licences(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text", "spans")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model of its lines, trained on three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    model = fit_quality_model(docs.where(remainder(4) != 2).join(labels, "doc_id"))
    scored = with_quality(docs, model)
    return scored.select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to compact files and reads back each one's place, size and checksum."""
    path = new_output_dir(spark, "token_files")
    write_token_files(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), END_OF_TEXT, path)
    return read_token_files(spark, path)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a network trained on three quarters of them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    net = fit_language_model(docs.where(remainder(4) != 2))
    found = with_language(docs.select("doc_id", "text"), net)
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: shingles of four words, likeness of 0.8 or more."""
    return near_duplicate_groups(read_documents(spark, tables_dir), width=4, percent=80)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words, and a digest of the rest."""
    cut = without_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"), length=20)
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in passages of ten words from benchmark items, and the items."""
    hits = benchmark_hits(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir), window=10)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprint of every document, before and after its last quarter is replaced."""
    return fingerprints_after_edit(read_documents(spark, tables_dir))


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of byte-pair tokens of every document, and digests of their ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = with_token_ids(read_documents(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    return with_decoded_bytes(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the matching groups."""
    found = align_tokens(
        read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")
