"""Removal of boilerplate lines by a log-template tree of fixed depth.

A line descends the tree by its token count and its first tokens, with tokens
that hold digits generalised.  Within a leaf, a token that recurs at its place
across documents is constant and any other one is a variable field; the
constants are the line's template.  Templates that recur across unrelated
documents are boilerplate, and their lines are dropped.

Copies of one document share all their lines without these being boilerplate.
So recurrence is counted in families of near copies, each of which counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.llm.copies import text_families
from ratings_engine.llm.tables import whole_text
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate

VARIABLE = "<*>"
_TEXT_KEY = ["text_a", "text_b"]  # two hashes that identify a text


def _with_text_key(docs: DataFrame, text_col: str, *more: Column) -> DataFrame:
    text = whole_text(text_col)
    return docs.select(F.xxhash64(text).alias("text_a"), F.hash(text).alias("text_b"), *more)


def line_leaves(docs: DataFrame, text_col: str, depth: int) -> DataFrame:
    """Every line that is not blank: text key, line_no, tokens and leaf of the tree."""
    # The keys are computed before the lines are split up, once per text instead of once per line.
    lines = (_with_text_key(docs, text_col, F.split(whole_text(text_col), "\n").alias("lines"))
             .select(*_TEXT_KEY, F.posexplode("lines").alias("line_no", "line")))
    tokens = lines.select(*_TEXT_KEY, "line_no", F.array_remove(F.split("line", r"\s+"), "").alias("tokens")) \
        .where(F.size("tokens") > 0)
    lead = F.transform(F.slice("tokens", 1, depth), lambda t: F.when(F.regexp_like(t, F.lit("[0-9]")), VARIABLE).otherwise(t))
    return tokens.withColumn("leaf", F.xxhash64(F.size("tokens"), lead))


def recurring_lines(docs: DataFrame, text_col: str = "text", depth: int = 3, min_tokens: int = 4,
                    min_families: int = 5, min_constant: float = 0.7) -> DataFrame:
    """Text key and ``line_nos`` of the lines whose template recurs across documents.

    A template recurs if at least ``min_constant`` of its tokens are constant
    and lines in ``min_families`` families have it.  In lines of fewer than
    ``min_tokens``, which tell little, all tokens must be constant.
    """
    lines = (line_leaves(docs, text_col, depth)
             .join(bounded_broadcast(text_families(docs, text_col)), "text_a", "left")
             .withColumn("family", F.coalesce("family", "text_a")))
    busy = (lines.select("leaf", "family").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_families).select("leaf"))
    # Most leaves hold one line, so few lines go on from here.
    known = write_intermediate(lines.join(bounded_broadcast(busy), "leaf", "left_semi").distinct(), "template-lines")
    place = ["leaf", "pos", "token"]
    tokens = known.select(*_TEXT_KEY, "family", "line_no", "leaf", F.posexplode("tokens").alias("pos", "token"))
    constant = (tokens.select(*place, "family").distinct().groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_families).select(*place, F.lit(True).alias("constant")))
    # Looked up where the lines are, so that the tokens of a common line don't meet in one task.
    templates = (tokens.join(bounded_broadcast(constant), place, "left")
                 .groupBy(*_TEXT_KEY, "family", "line_no", "leaf")
                 .agg(F.bit_xor(F.when(F.col("constant"), F.xxhash64("pos", "token")).otherwise(F.lit(0).cast("long")))
                      .alias("template"),
                      F.count(F.lit(1)).alias("tokens"), F.count("constant").alias("constants"))
                 .where(F.col("constants") >= F.when(F.col("tokens") < min_tokens, F.col("tokens"))
                        .otherwise(min_constant * F.col("tokens"))))
    templates = write_intermediate(templates.drop("tokens", "constants"), "line-templates")
    recurring = (templates.select("leaf", "template", "family").distinct()
                 .groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("families"))
                 .where(F.col("families") >= min_families))
    return (templates.join(recurring.select("leaf", "template"), ["leaf", "template"], "left_semi")
            .groupBy(*_TEXT_KEY).agg(F.collect_set("line_no").alias("line_nos")))


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", removed_col: str | None = None, **thresholds) -> DataFrame:
    """``docs`` with the same columns and rows, its recurring lines cut out of the text.

    ``removed_col``, if given, is added with the number of lines removed.
    Null and empty texts stay as they are, equal texts lose the same lines and
    a text of boilerplate alone becomes empty.  Other columns are untouched.
    """
    found = recurring_lines(docs, text_col, **thresholds)
    rows = _with_text_key(docs, text_col, F.struct(*docs.columns).alias("row"))
    lines = F.split(F.col("row")[text_col], "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("line_nos", i)), "\n")
    columns = [(F.when(F.col("line_nos").isNull(), F.col("row")[c]).otherwise(kept) if c == text_col
                else F.col("row")[c]).alias(c) for c in docs.columns]
    if removed_col:
        if removed_col in docs.columns:
            raise ValueError(f"docs already has a column {removed_col}")
        columns.append(F.when(F.col("line_nos").isNull(), 0).otherwise(F.size("line_nos")).cast("long").alias(removed_col))
    return rows.join(found, _TEXT_KEY, "left").select(*columns)
