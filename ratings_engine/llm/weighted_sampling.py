"""Document fingerprints by consistent weighted sampling.

The terms of a text are its words, weighted by how often they occur.  Every
term draws gamma-distributed samples from its own hash, which makes the
smallest sample of a text fall on the same (term, level) as that of another
text with a probability equal to their generalised Jaccard similarity
(sum of minimum weights over sum of maximum weights).  Terms are dealt into
bins by hash and each bin keeps its own smallest sample, so one draw per term
gives a whole signature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.llm.tables import whole_text

BINS = 64
_EMPTY = "...."
_WIDTH = len(_EMPTY)


def _uniform(bits: Column, part: int) -> Column:
    """A number strictly between 0 and 1 from the given third of a 64-bit hash."""
    return (F.shiftrightunsigned(bits, 21 * part).bitwiseAND(0x1FFFFF) + 0.5) / float(1 << 21)


def _packed_sample(term: Column, weight: Column) -> Column:
    """The term's sample as one sortable number: the sample's size above, 16 bits of identity below."""
    h1, h2 = F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))
    r = -F.log(_uniform(h1, 0) * _uniform(h1, 1))  # gamma(2, 1)
    c = -F.log(_uniform(h2, 0) * _uniform(h2, 1))
    beta = _uniform(h2, 2)
    level = F.floor(F.log(weight) / r + beta)
    size = F.log(c) - r * (level - beta) - r
    identity = F.xxhash64(term, level).bitwiseAND(0xFFFF)
    # Sizes lie far within +-2^12; the offset keeps them positive and so in order.
    return F.shiftleft(((size + 4096.0) * float(1 << 33)).cast("long"), 16).bitwiseOR(identity)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", dealt: bool = False) -> DataFrame:
    """``keys`` plus ``fingerprint``: four hex digits per bin, dots for a bin without terms.

    Texts are shuffled once, by the first key, and all later steps work within
    the partitions; pass ``dealt`` if they come from a join on that key already.

    ``keys`` must identify the rows and be non-null; rows that share a key are
    taken as one text.  Equal texts get equal fingerprints.  Texts without
    words (null, empty, blank) have only empty bins.
    """
    rows = texts.select(*keys, whole_text(text_col).alias("text"))
    rows = rows if dealt else rows.repartition(keys[0])
    terms = (rows.select(*keys, F.explode(F.split("text", r"\s+")).alias("word"))
             .select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
             .groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    samples = (terms.select(*keys, F.pmod(F.hash("term"), F.lit(BINS)).alias("bin"),
                            F.when(F.col("term").isNotNull(), _packed_sample(F.col("term"), F.col("weight"))).alias("s"))
               .groupBy(*keys, "bin").agg(F.min("s").alias("s")))
    found = F.map_from_entries(F.collect_list(F.when(F.col("s").isNotNull(), F.struct(
        "bin", F.lpad(F.lower(F.hex(F.col("s").bitwiseAND(0xFFFF))), _WIDTH, "0").alias("code")))))
    return (samples.groupBy(*keys).agg(found.alias("codes"))
            .select(*keys, F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.coalesce(
                F.try_element_at("codes", i), F.lit(_EMPTY))), "").alias("fingerprint")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either fingerprint fills, 0 to 1; 1 if both are empty."""
    def part(fingerprint, i):
        return F.substring(fingerprint, i * _WIDTH + 1, F.lit(_WIDTH))

    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    same = F.size(F.filter(bins, lambda i: (part(a, i) == part(b, i)) & (part(a, i) != _EMPTY)))
    used = F.size(F.filter(bins, lambda i: (part(a, i) != _EMPTY) | (part(b, i) != _EMPTY)))
    return F.when(used == 0, 1.0).otherwise(same / used)
