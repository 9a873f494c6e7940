"""Token counts of texts without producing their ids.

The pre-token frequencies of the documents are brought together by pre-token (a
word with the spaces before it), so that each distinct one is counted once.  Natural text repeats a
small set of words, so the most frequent pre-tokens of a bounded sample are
counted first and looked up where the text is read; the sample only decides
which words take this shorter way, never a count.  All others are shuffled.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.llm.pieces import pre_tokens


def _count_pieces(sp: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[int]:
    # An empty pre-token is a lone space, which is one piece; encoding "" gives none.
    return [len(ids) if w else 1 for w, ids in zip(words, sp.encode(words, num_threads=1))]


def frequent_pre_tokens(docs: DataFrame, text_col: str, size: int, sample_rows: int) -> list[str]:
    """The ``size`` most frequent pre-tokens among about ``sample_rows`` documents."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    texts = docs.select(F.col(text_col).alias("text")).sample(share, seed=1)

    def words(batches):
        for pdf in batches:
            seen = Counter()
            for text in pdf["text"]:
                seen.update(pre_tokens(text or ""))
            if seen:
                yield pd.DataFrame({"pre_token": list(seen.keys()), "n": list(seen.values())})

    counted = texts.mapInPandas(words, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    top = counted.where("n > 1").orderBy(F.desc("n"), "pre_token").limit(size)
    return [r.pre_token for r in top.collect()]


def count_tokens(docs: DataFrame, model: bytes, keep: list[str], text_col: str = "text",
                 frequent: int = 300_000, sample_rows: int = 20_000) -> DataFrame:
    """``keep`` columns plus ``n_bytes`` (UTF-8) and ``n_tokens`` per row of ``docs``.

    Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted one by one, rows with null keys included.  Columns outside ``keep``
    are left out.  An empty table gives an empty table.
    """
    sc = docs.sparkSession.sparkContext
    words = frequent_pre_tokens(docs, text_col, frequent, sample_rows)
    counts = _count_pieces(sentencepiece.SentencePieceProcessor(model_proto=model), words) if words else []
    known = sc.broadcast(dict(zip(words, counts)))

    kept = [f"kept_{i}" for i in range(len(keep))]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *[docs[c].alias(k) for c, k in zip(keep, kept)],
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       docs[text_col].alias("text"))
    schema = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in ["row", *kept, "n_bytes"]]
                          + [T.StructField("pre_token", T.StringType()), T.StructField("n", T.LongType())])

    def frequencies(batches):
        """Per document one row with the pieces of all looked-up words, and one per other pre-token."""
        pieces = known.value
        for pdf in batches:
            total, row, word, times = [], [], [], []
            for r, text in zip(pdf["row"], pdf["text"]):
                known_pieces = 0
                for w, n in Counter(pre_tokens(text or "")).items():
                    p = pieces.get(w)
                    if p is None:
                        row.append(r)
                        word.append(w)
                        times.append(n)
                    else:
                        known_pieces += n * p
                total.append(known_pieces)
            yield pdf.drop(columns="text").assign(pre_token=None, n=total)
            if row:
                yield pd.DataFrame({"row": row, "pre_token": word, "n": times}).reindex(columns=schema.names)

    def weigh(batches):
        """Turns frequencies into pieces; equal pre-tokens come one after another and are counted once."""
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        for pdf in batches:
            place, words = pd.factorize(pdf["pre_token"])  # -1: no pre-token, n is in pieces already
            pieces = np.array([*_count_pieces(sp, list(words)), 1]) if len(words) else np.ones(1, int)
            yield pdf.drop(columns="pre_token").assign(n=pdf["n"] * pieces[place])

    dealt = (rows.mapInPandas(frequencies, schema)
             .repartition(F.coalesce("pre_token", F.col("row").cast("string"))).sortWithinPartitions("pre_token"))
    return (dealt.mapInPandas(weigh, T.StructType([f for f in schema if f.name != "pre_token"]))
            .groupBy("row").agg(*[F.any_value(k, F.lit(True)).alias(k) for k in kept],
                                F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
            .select(*[F.col(k).alias(c) for c, k in zip(keep, kept)], "n_bytes", "n_tokens"))
