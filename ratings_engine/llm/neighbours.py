"""Approximate nearest neighbours by inner product: NN-descent graph and greedy search.

The graph gives every vector its best known neighbours.  A round brings each
vector's neighbours, in both directions, together in one row; those that are
nearer to each other than their worst neighbour so far learn of one another.
A search starts at a few entry vectors, and at the query itself if it is in the
graph, and keeps following the neighbours of its best vectors.

Both work on vectors rounded to 8 bits, each on its own scale, a quarter of the size to shuffle.  The
best of a search are scored again on the original vectors in double precision.
Equal vectors are one node of the graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate

_PAIR = "id long, other long, score double"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (double) of the rows that can be compared.

    Null and empty vectors, zero vectors and those with null or non-finite
    components take no part.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _rounded(vectors: DataFrame) -> DataFrame:
    """id and code: the vector's scale (a double), then its components as signed bytes on that scale."""
    def run(batches):
        for pdf in batches:
            codes = []
            for v in pdf["vector"]:
                largest = np.abs(v).max()
                codes.append(np.float64(largest / 127).tobytes() + np.rint(v / largest * 127).astype(np.int8).tobytes())
            yield pd.DataFrame({"id": pdf["id"], "code": codes})

    return vectors.mapInPandas(run, "id long, code binary")


def _matrix(codes) -> np.ndarray:
    return np.stack([np.frombuffer(c, np.int8, offset=8) for c in codes]).astype(np.float64)


def _scales(codes) -> np.ndarray:
    return np.array([np.frombuffer(c, np.float64, 1)[0] for c in codes])


def _place(*columns) -> Column:
    """A uniform number from 0 to 1 by hash, the same on every run."""
    return F.xxhash64(*columns) / F.lit(2.0 ** 64) + 0.5


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Each id's k best others; equal scores go to the smaller other."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def _introduce(groups: DataFrame) -> DataFrame:
    """Compares the members of each row; pairs that beat the first one's worst neighbour are kept."""
    def run(batches):
        for pdf in batches:
            out = []
            for members in pdf["members"]:
                ids = np.array([m["id"] for m in members])
                vectors, scales = (f([m["code"] for m in members]) for f in (_matrix, _scales))
                # Products of the bytes are exact, so a pair has the same score in every row.
                scores = (vectors @ vectors.T) * np.outer(scales, scales)
                worst = np.array([m["worst"] for m in members])
                i, j = np.nonzero((scores > worst[:, None]) & (ids[:, None] != ids))
                out.append(pd.DataFrame({"id": ids[i], "other": ids[j], "score": scores[i, j]}))
            yield pd.concat(out)

    return groups.mapInPandas(run, _PAIR)


def neighbour_graph(codes: DataFrame, neighbours: int = 32, sample: int = 16, rounds: int = 10,
                    stop_share: float = 0.02) -> DataFrame:
    """id, other, score: the best known neighbours of each vector.

    ``sample`` links in each direction take part in a round; links in towards a
    vector that is near to very many are thinned by its count of them, so no
    row grows beyond a few times ``sample``.  Rounds end when fewer than
    ``stop_share`` of the links are new.
    """
    n = codes.count()
    never = float("-inf")
    # Every vector starts in two small groups at random; their overlaps connect the whole graph.
    size = F.lit(float(max(1, n // (2 * neighbours))))
    start = codes.select("code", "id", F.lit(never).alias("worst"), F.explode(F.array(
        *[F.struct(F.lit(i).alias("deal"), F.floor(_place("id", F.lit(-i)) * size).alias("group")) for i in (0, 1)])).alias("in"))
    groups = start.groupBy("in").agg(F.collect_list(F.struct("id", "code", "worst")).alias("members"))
    graph = write_intermediate(_best(_introduce(groups.select("members")).distinct(), neighbours), "neighbour-graph")
    for turn in range(1, rounds + 1):
        drawn = graph.select("id", "other").where(_place("id", "other", F.lit(turn)) <= sample / neighbours)
        inwards = graph.groupBy("other").agg(F.count(F.lit(1)).alias("links"))
        back = (graph.select("id", "other").join(inwards, "other")
                .where(_place("other", "id", F.lit(turn)) * F.col("links") <= sample))
        links = drawn.select(F.col("id").alias("centre"), F.col("other").alias("id")) \
            .union(back.select(F.col("other").alias("centre"), "id")).distinct()
        worst = graph.groupBy("id").agg(F.when(F.count(F.lit(1)) < neighbours, F.lit(never))
                                        .otherwise(F.min("score")).alias("worst"))
        member = F.struct("id", "code", "worst")
        groups = (links.join(codes.join(worst, "id"), "id").groupBy("centre")
                  .agg(F.collect_list(member).alias("members")).select("members"))
        found = _introduce(groups).distinct().join(graph.select("id", "other"), ["id", "other"], "left_anti")
        new = graph.withColumn("fresh", F.lit(False)).union(found.withColumn("fresh", F.lit(True)))
        graph = write_intermediate(_best(new, neighbours), "neighbour-graph")
        fresh, total = graph.agg(F.count_if("fresh"), F.count(F.lit(1))).first()
        graph = graph.drop("fresh")
        if fresh <= stop_share * total:
            break
    return graph


def _visit(frontier: DataFrame, codes: DataFrame) -> DataFrame:
    """Scores the vectors ``other`` against the queries ``id``; ``q`` is the query's code."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                scores = np.einsum("ij,ij->i", _matrix(pdf["q"]), _matrix(pdf["code"])) \
                    * (_scales(pdf["q"]) * _scales(pdf["code"]))
                yield pd.DataFrame({"id": pdf["id"], "other": pdf["other"], "score": scores})

    return frontier.join(codes.select(F.col("id").alias("other"), "code"), "other") \
        .select("id", "other", "q", "code").mapInPandas(run, _PAIR)


def greedy_search(queries: DataFrame, codes: DataFrame, graph: DataFrame, beam: int = 128, entries: int = 32,
                  rounds: int = 12) -> DataFrame:
    """id, other, score: the ``beam`` best vectors found for each query (``id``, ``code``).

    A round visits the neighbours of every query's best vectors not followed
    yet; a query is done when it has none left.
    """
    both = bounded_broadcast(codes)
    asked = write_intermediate(queries.select("id", F.col("code").alias("q")), "queries")
    links = graph.select("id", "other").union(graph.select("other", "id")).distinct()
    # Links in towards a vector are thinned as in the graph's rounds.
    counts = links.groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    links = write_intermediate(
        links.join(counts, "id").join(graph.select("id", "other", F.lit(True).alias("own")), ["id", "other"], "left")
        .where(F.col("own") | (_place("id", "other") * F.col("links") <= 64))
        .groupBy("id").agg(F.collect_list("other").alias("others")), "search-links")
    first = codes.orderBy(_place("id", F.lit(-1)), "id").limit(entries).agg(F.collect_list("id").alias("ids"))
    starts = first.first().ids
    opening = asked.select("id", "q", F.explode(F.array_distinct(F.concat(
        F.array(*[F.lit(x) for x in starts]).cast("array<long>"), F.array("id")))).alias("other"))
    pool = write_intermediate(_visit(opening, both).withColumn("followed", F.lit(False)), "search-pool")
    for _ in range(rounds):
        ahead = pool.where("NOT followed").select("id", F.col("other").alias("at"))
        next_up = (ahead.join(links.withColumnRenamed("id", "at"), "at")
                   .select("id", F.explode("others").alias("other")).distinct()
                   .join(pool.select("id", "other"), ["id", "other"], "left_anti"))
        visited = _visit(next_up.join(asked, "id"), both).withColumn("followed", F.lit(False))
        pool = write_intermediate(_best(pool.withColumn("followed", F.lit(True)).union(visited), beam), "search-pool")
        if not pool.where("NOT followed").count():
            break
    return pool.drop("followed")


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", **search) -> DataFrame:
    """query_id, rank, id, score: the k rows with the largest inner product found for each query row.

    A query is no neighbour of itself.  Equal scores go to the smaller id.
    Vectors must have one length; ids must be unique.
    """
    vectors = write_intermediate(usable_vectors(table, id_col, vector_col), "vectors")
    node = vectors.groupBy("vector").agg(F.min("id").alias("node"))
    members = write_intermediate(vectors.join(node, "vector").select("id", "node"), "vector-nodes")
    codes = write_intermediate(_rounded(node.select(F.col("node").alias("id"), "vector")), "vector-codes")
    asked = vectors.join(table.where(is_query).select(F.col(id_col).cast("long").alias("id")), "id", "left_semi") \
        .join(members, "id").select("id", "node", "vector")
    found = greedy_search(codes.join(asked.select(F.col("node").alias("id")).distinct(), "id", "left_semi"),
                          codes, neighbour_graph(codes), **search)
    # k members and the query itself are all that a node can add to a result.
    few = Window.partitionBy("node").orderBy("id")
    listed = members.withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1).drop("n")
    candidates = (asked.select(F.col("id").alias("query_id"), F.col("node").alias("id"), F.col("vector").alias("q"))
                  .join(found, "id").select("query_id", "q", F.col("other").alias("node"))
                  .join(listed, "node").where("id <> query_id").join(vectors, "id")
                  .select("query_id", "id", inner_product("q", "vector").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
