"""Ranked search of texts by their words, exact to the last place.

A text's score is the sum of its impacts: for every query term it holds, the
term's rarity times a frequency that saturates and is weaker in long texts.
Sums of the largest impacts bound what a text can still gain, so most need not
be scored.  Single terms bound loosely, since no text has all their maxima at
once.  Therefore a query's terms are paired, the lists of texts that hold a pair
are intersected beforehand, and each pair keeps its largest joint impact.  The
best texts of these lists are scored first and give the score to beat.

Queries go to the tasks; texts stay where they are.  Query sets of any size are
taken in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.storage import write_intermediate

# ASCII letters and digits and all bytes of other characters make terms; A-Z becomes a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
LENGTH_SHARE = 90  # percent of the length norm that grows with a text's length


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in their order, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _vocabulary(texts: list[str | None]) -> tuple[dict[bytes, int], list[np.ndarray]]:
    """Numbers of all query terms, and every query's distinct ones."""
    vocabulary: dict[bytes, int] = {}
    queries = [np.array([vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(text))], np.int64)
               for text in texts]
    return vocabulary, queries


def _index(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per text with terms: id, number of terms, and the query terms in it with their frequencies."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        number = known.value.get
        for pdf in batches:
            rows = []
            for doc, text in zip(pdf["id"], pdf["text"]):
                words = terms(text)
                if words:
                    rows.append((doc, len(words), *np.unique(np.array([i for i in map(number, words) if i is not None], np.int32),
                                                    return_counts=True)))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "times"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInPandas(run, "id long, n long, terms array<int>, times array<int>")


class _Block:
    """Postings of a block of texts with their impacts, by term and by text."""

    def __init__(self, pdf: pd.DataFrame, weights: np.ndarray, n_texts: int, n_terms: int):
        self.ids = pdf["id"].to_numpy()
        sizes = pdf["terms"].map(len).to_numpy()
        self.text_starts = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = np.concatenate([*pdf["terms"], np.array([], np.int32)]).astype(np.int64)
        times = np.concatenate([*pdf["times"], np.array([], np.int32)]).astype(np.int64)
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * pdf["n"].to_numpy() * n_texts // n_terms
        text = np.repeat(np.arange(len(pdf)), sizes)
        self.impacts = weights[self.terms] * (1_000_000_000 * times // (1000 * times + 8 * norm[text]))
        order = np.argsort(self.terms, kind="stable")
        self.starts = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.texts, self.by_term = text[order], self.impacts[order]

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[term], self.starts[term + 1])
        return self.texts[at], self.by_term[at]

    def score(self, text: int, wanted: np.ndarray) -> int:
        at = slice(self.text_starts[text], self.text_starts[text + 1])
        return int(self.impacts[at][wanted[self.terms[at]]].sum())

    def intersection(self, a: int, b: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Largest joint impact of two terms, and the texts that hold both with their joint impacts."""
        (x, x_impact), (y, y_impact) = self.postings(a), self.postings(b)
        if a == b:
            return int(x_impact.max(initial=0)), x, x_impact
        both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        joint = x_impact[i] + y_impact[j]
        return max(int(v.max()) for v in (x_impact, y_impact, joint, np.zeros(1, int)) if len(v)), both, joint


def _pairs(query: np.ndarray, weights: np.ndarray) -> list[tuple[int, int]]:
    """The query's terms two by two, rare ones together; an odd last term is paired with itself."""
    ranked = query[np.argsort(-weights[query], kind="stable")].tolist()
    return list(zip(ranked[::2], [*ranked[1::2], *ranked[-1:]]))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _search_block(block: _Block, pairs: list[tuple[int, int]], bounds: list[int], to_beat: int, k: int):
    """Ids and scores of the block's best texts that reach ``to_beat``."""
    order = sorted(range(len(pairs)), key=lambda i: -bounds[i])
    rest = np.cumsum([0, *(bounds[i] for i in reversed(order))])[::-1]  # what pairs from here on can add
    scores = np.zeros(len(block.ids), np.int64)
    texts = None  # None while a text without any of the pairs so far could still get there
    for at, i in enumerate(order):
        if texts is None and rest[at] < to_beat:
            texts = np.flatnonzero(scores)
        if texts is not None:
            texts = texts[scores[texts] + rest[at] >= to_beat]
            if not len(texts):
                return texts, texts
        for term in dict.fromkeys(pairs[i]):
            found, impacts = block.postings(term)
            if texts is None or len(found) < len(texts):
                scores[found] += impacts
            elif len(found):
                place = np.minimum(np.searchsorted(found, texts), len(found) - 1)
                scores[texts] += np.where(found[place] == texts, impacts[place], 0)
    texts = np.flatnonzero(scores) if texts is None else texts
    texts = texts[scores[texts] >= max(to_beat, 1)]
    texts = texts[_best(block.ids[texts], scores[texts], k)]
    return block.ids[texts], scores[texts]


def _rank_block_of_queries(docs: DataFrame, texts: list[str | None], k: int, id_col: str, text_col: str) -> DataFrame:
    """query (its place in ``texts``), rank, id and score."""
    vocabulary, queries = _vocabulary(texts)
    index = write_intermediate(_index(docs, vocabulary, id_col, text_col), "term-index")
    n_texts, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in holding], np.int64)
    of_query = [_pairs(query, weights) for query in queries]
    pairs = {pair: i for i, pair in enumerate(dict.fromkeys(p for pairs in of_query for p in pairs))}

    def intersect(batches):
        """Per pair its largest joint impact in a block; per query the scores of the best texts of its lists."""
        wanted = np.zeros(len(weights), bool)
        for pdf in batches:
            block = _Block(pdf, weights, n_texts, n_terms)
            lists = {pair: block.intersection(*pair) for pair in pairs}
            rows = [(i, None, lists[pair][0]) for pair, i in pairs.items()]
            for number, (query, own) in enumerate(zip(queries, of_query)):
                if own:
                    found, joint = (np.concatenate([lists[pair][part] for pair in own]) for part in (1, 2))
                    wanted[query] = True
                    rows += [(None, number, block.score(text, wanted))
                             for text in dict.fromkeys(found[np.argsort(-joint, kind="stable")[:3 * k]].tolist())]
                    wanted[query] = False
            yield pd.DataFrame(rows, columns=["pair", "query", "value"]).astype({"pair": "Int64", "query": "Int64"})

    lists = write_intermediate(index.mapInPandas(intersect, "pair long, query long, value long"), "pair-lists")
    bounds = {r.pair: r.most for r in lists.where("pair IS NOT NULL").groupBy("pair").agg(F.max("value").alias("most")).collect()}
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("value")))
    to_beat = {r.query: r.value for r in lists.where("query IS NOT NULL").withColumn("place", place)
               .where(F.col("place") <= k).where(F.col("place") == k).collect()}

    def search(batches):
        for pdf in batches:
            block = _Block(pdf, weights, n_texts, n_terms)
            for number, own in enumerate(of_query):
                ids, scores = _search_block(block, own, [bounds[pairs[p]] for p in own], to_beat.get(number, 1), k)
                if len(ids):
                    yield pd.DataFrame({"query": number, "id": ids, "score": scores})

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (index.mapInPandas(search, "query long, id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k))


def rank_texts(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
               query_id_col: str = "item_id", query_text_col: str = "text", block: int = 1000) -> DataFrame:
    """Each query's ``k`` best texts: ``query_id``, ``rank`` (from 1), ``id`` and ``score``, ties by smaller id.

    Texts that share no term with a query are never listed.  Null and empty
    texts have no terms, on either side.  Repeated rows count one by one.
    Queries are collected ``block`` at a time, with one pass over the texts for each.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).cast("long").alias("query_id"), F.col(query_text_col).alias("text"))
    blocks = max(1, math.ceil(asked.count() / block))
    out = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == b).collect()
        if not any(terms(r.text) for r in rows):
            continue
        names = spark.createDataFrame([(i, r.query_id) for i, r in enumerate(rows)], "query long, query_id long")
        out = out.union(_rank_block_of_queries(docs, [r.text for r in rows], k, id_col, text_col)
                        .join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
    return out
