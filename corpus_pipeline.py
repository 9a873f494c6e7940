"""Corpus preparation: from raw documents to token ids, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the documents they get, whatever these are called.
Null and empty texts are in no language, so the first stage removes them; the
others keep them as they are.  Every stage turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.language_id import fit_profiles, identify_languages
from ratings_engine.llm.line_templates import drop_recurring_lines
from ratings_engine.llm.mixing import fit_domains, fit_rates, labelled_sample, left_out, predict_domains
from ratings_engine.llm.near_duplicates import near_duplicates
from ratings_engine.llm.pieces import encode_texts
from ratings_engine.llm.queries import DOMAIN_TARGETS, label_domains, piece_model
from ratings_engine.llm.tables import read_corpus
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents less those with the dropped ids, which are looked up in place while they are few."""
    return docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    places = {c: f"column{i}" for i, c in enumerate(docs.columns)}  # these can't clash with the results
    found = identify_languages(docs.withColumnsRenamed(places), fit_profiles(docs), list(places.values()), places["text"])
    return found.where("accepted").select(*[F.col(place).alias(c) for c, place in places.items()])


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the lines whose template recurs across documents."""
    return drop_recurring_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("id").alias("doc_id"))
    return _without(docs, dropped)


def mix_to_domain_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn for the target mix; those with a rate of one or more all stay, once each."""
    labelled = label_domains(read_corpus(spark, tables_dir, "labels"))
    model = fit_domains(*labelled_sample(docs, labelled, "doc_id"), domains=list(DOMAIN_TARGETS))
    rates = fit_rates(predict_domains(docs, model, ["doc_id"]), DOMAIN_TARGETS)
    return _without(docs, left_out(rates, ["doc_id"]))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' piece ids in place of their texts; a column ``ids`` that they had is replaced."""
    return encode_texts(docs, piece_model(), [c for c in docs.columns if c not in ("text", "ids")])


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("MinHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_to_domain_targets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = write_intermediate(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
