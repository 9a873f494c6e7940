"""Named queries over the corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.language_id import fit_profiles, identify_languages
from ratings_engine.llm.lexical_search import rank_texts
from ratings_engine.llm.line_templates import drop_recurring_lines
from ratings_engine.llm.mixing import fit_domains, fit_rates, labelled_sample, predict_domains
from ratings_engine.llm.near_duplicates import near_duplicates
from ratings_engine.llm.neighbours import nearest_neighbours
from ratings_engine.llm.packing import pack_pieces, token_pieces
from ratings_engine.llm.pieces import encode_texts, read_model
from ratings_engine.llm.secret_scan import (
    BASE_RULES, LEDGER_SCHEMA, findings_by_path, format_spans, scan_new_blobs)
from ratings_engine.llm.tables import read_corpus
from ratings_engine.llm.token_counts import count_tokens
from ratings_engine.storage import write_intermediate

CONTEXT_TOKENS = 4096


def piece_model() -> bytes:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = count_tokens(read_corpus(spark, tables_dir), piece_model(), ["doc_id"])
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back.

    Only the vocabulary's own space sign in a text does not survive: it is read as a space.
    """
    encoded = encode_texts(read_corpus(spark, tables_dir), piece_model(), ["doc_id"], verify_col="round_trip")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of possible secrets in every document: counts of the base kinds and all spans as text."""
    docs = read_corpus(spark, tables_dir)
    ledger = write_intermediate(scan_new_blobs(docs, spark.createDataFrame([], LEDGER_SCHEMA)), "secret-ledger")
    found = findings_by_path(docs, ledger, ["doc_id"])
    counts = [_count_kind(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(format_spans(base), 256).alias("base_sha256"),
                        format_spans(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_corpus(spark, tables_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    profiles = fit_profiles(docs.where("NOT held_out"))
    return identify_languages(docs, profiles, ["doc_id", "held_out"])


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, less the lines whose template recurs across documents."""
    return drop_recurring_lines(read_corpus(spark, tables_dir), removed_col="n_removed")


#: Share of the tokens that each domain of ``labelled_domains`` should have in a training mix.
DOMAIN_TARGETS = {"clean": 0.96, "low_quality": 0.03, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and domain of the labelled documents: toxic, low_quality or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality") \
        .when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be drawn for the mix of ``DOMAIN_TARGETS``."""
    docs = read_corpus(spark, tables_dir)
    labelled = label_domains(read_corpus(spark, tables_dir, "labels"))
    model = fit_domains(*labelled_sample(docs, labelled, "doc_id"), domains=list(DOMAIN_TARGETS))
    return fit_rates(predict_domains(docs, model, ["doc_id"]), DOMAIN_TARGETS)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the document with the smallest id of a group is kept."""
    return near_duplicates(read_corpus(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    found = nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of the context length."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read_corpus(spark, tables_dir), file.read(), ["doc_id"], capacity=CONTEXT_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=CONTEXT_TOKENS)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    found = rank_texts(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
