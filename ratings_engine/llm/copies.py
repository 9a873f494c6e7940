"""Families of texts: copies of one another, small edits included.

A text is the set of its three-word shingles, and its sketch the smallest
hashes of that set.  Texts that share one of the first are compared with one text
for each such hash, so large families cost no more than small ones.  Sketches
of short texts are their whole sets; those of longer ones estimate the share of
common shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.llm.components import connected_components
from ratings_engine.llm.tables import whole_text
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate

SKETCH = 48
#: Hashes that bring texts together.  Texts with half their shingles in common share none with a chance of 2^-16.
MEETING = 16


def _sketch(text: Column) -> Column:
    """The smallest distinct shingle hashes of a text, in order."""
    # The words are bound to a variable, or they would be split again for every shingle.
    hashes = F.transform(F.array(F.split(text, " ")), lambda words: F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)


def _alike(a: str, b: str) -> Column:
    """Estimated share of common shingles from two sketches."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest)


def text_families(docs: DataFrame, text_col: str = "text", min_alike: float = 0.5) -> DataFrame:
    """``text_a`` (``xxhash64`` of the text) and ``family`` of every text that has near copies.

    Linked texts share ``min_alike`` of their shingles.  Texts without a near
    copy are not listed: each is a family of its own.
    """
    text = whole_text(text_col)
    # The upper halves of the hashes keep their order and are enough to compare two texts.
    sketches = write_intermediate(
        docs.select(F.xxhash64(text).alias("text_a"), _sketch(text).alias("hashes"))
        .select("text_a", F.slice("hashes", 1, MEETING).alias("meeting"),
                F.transform("hashes", lambda h: F.shiftright(h, 32).cast("int")).alias("sketch"))
        .dropDuplicates(["text_a"]), "text-sketches")
    hashes = sketches.select("text_a", F.explode("meeting").alias("hash"))
    sketches = sketches.drop("meeting")
    hubs = (hashes.groupBy("hash").agg(F.min("text_a").alias("hub"), F.count(F.lit(1)).alias("texts"))
            .where("texts > 1").select("hash", "hub"))
    pairs = write_intermediate(hashes.join(bounded_broadcast(hubs), "hash").where("text_a <> hub")
                               .select("text_a", "hub").distinct(), "text-pairs")
    other = bounded_broadcast(sketches.join(pairs.select(F.col("hub").alias("text_a")).distinct(), "text_a", "left_semi")
                              .select(F.col("text_a").alias("hub"), F.col("sketch").alias("hub_sketch")), 100_000)
    links = (pairs.join(sketches, "text_a").join(other, "hub").where(_alike("sketch", "hub_sketch") >= min_alike)
             .select(F.col("hub").alias("a"), F.col("text_a").alias("b")))
    return connected_components(links).select(F.col("id").alias("text_a"), F.col("component").alias("family"))
