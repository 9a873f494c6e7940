"""Near-duplicate documents by HyperMinHash sketches with exact confirmation.

A text is the set of its five-word shingles.  Its sketch deals the shingle
hashes into buckets and keeps of each bucket's smallest hash only the number of
leading zeros and a few bits after them, 16 bits in all.  Texts that agree in a
band of four registers become candidates, a collision-corrected estimate from
the sketches sorts out those that are clearly too different, and the full sets
of the others decide.

Groups of copies may be large, so no step lists all their pairs.  Equal sets are
one class.  In every band, classes are first compared with one hub.  Bands whose
members are then still apart are compared whole, block by block: sketches tell
which members may have a partner outside their component, and the full sets of
those are brought together.  Every such pair is decided exactly, but a block
returns only the links that join components.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.llm.components import connected_components
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate

WORDS = 5
REGISTERS, BAND = 64, 4
_MANTISSA = 10
_EMPTY = 0xFFFF
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the five-word shingles, sorted; fewer words are one shingle.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    mixed = reduce(lambda acc, i: acc * _MIX + hashes[i:i + n], range(1, WORDS), hashes[:n])
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The compressed registers of a shingle set."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    bucket = (hashes % np.uint64(REGISTERS)).astype(np.int64)
    rest = hashes // np.uint64(REGISTERS)  # 58 bits
    np.minimum.at(smallest, bucket, rest)
    used = np.zeros(REGISTERS, bool)
    used[bucket] = True
    length = np.ceil(np.log2(smallest.astype(np.float64) + 1)).astype(np.int64)  # bits in use
    zeros = np.clip(58 - length, 0, 62)
    shift = length - 1 - _MANTISSA
    after = np.where(shift >= 0, smallest >> np.clip(shift, 0, 63).astype(np.uint64),
                     smallest << np.clip(-shift, 0, 63).astype(np.uint64)) & np.uint64((1 << _MANTISSA) - 1)
    return np.where(used, (zeros << _MANTISSA) | after.astype(np.int64), _EMPTY).astype(np.uint16)


def _chances(n: np.ndarray) -> np.ndarray:
    """Per set size, the chances that a bucket's smallest hash has 1, 2, ... leading zeros (last axis)."""
    load, zeros = (np.asarray(n) / REGISTERS)[..., None], np.arange(1, 40)
    return np.exp(-load * 0.5 ** zeros) - np.exp(-load * 0.5 ** (zeros - 1))


def estimated_jaccard(a: np.ndarray, b: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (last axis), less the ``chance`` that registers agree without a reason."""
    used = ((a != _EMPTY) | (b != _EMPTY)).sum(-1)
    same = ((a == b) & (a != _EMPTY)).sum(-1)
    return (same / np.maximum(used, 1) - chance) / (1 - chance)


def _may_link(estimate, used_registers, threshold):
    """Whether an estimate is within five standard errors of the threshold."""
    error = np.sqrt(threshold * (1 - threshold) / np.maximum(used_registers, 1))
    return estimate >= threshold - 5 * error


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, the set's key (two hashes) and its registers, packed by bands."""
    def run(batches):
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                h = shingles(text)
                key = xxhash.xxh3_128_digest(h.tobytes())
                rows.append((len(h), *np.frombuffer(key, np.int64).tolist(), sketch(h).view(np.int64)))
            yield pd.concat([pdf[["id"]], pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands"],
                                                       index=pdf.index)], axis=1)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _registers(bands) -> np.ndarray:
    """One row of registers for each array of bands."""
    return np.stack(list(bands)).astype(np.int64).view(np.uint16)


def _shared_bands(classes: DataFrame) -> DataFrame:
    """``id`` and ``band`` (a hash of its place and registers) of the bands that several classes have."""
    bands = (classes.select("id", F.posexplode("bands").alias("place", "registers"))
             .where(F.col("registers") != -1)  # all empty
             .select("id", F.xxhash64("place", "registers").alias("band")))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return bands.join(hubs.select("band", "hub"), "band")


@F.pandas_udf(T.BooleanType())
def _worth_confirming(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series, threshold: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=bool)
    x, y = _registers(a), _registers(b)
    chance = (_chances(n_a.to_numpy()) * _chances(n_b.to_numpy())).sum(-1) / (1 << _MANTISSA)
    used = ((x != _EMPTY) | (y != _EMPTY)).sum(-1)
    return pd.Series(_may_link(estimated_jaccard(x, y, chance), used, threshold.to_numpy()))


def _hub_pairs(shared: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    pairs = shared.where("id <> hub").select("id", "hub").distinct()
    info = classes.select("id", "n", "bands")
    other = classes.select(F.col("id").alias("hub"), F.col("n").alias("n_hub"), F.col("bands").alias("bands_hub"))
    return (pairs.join(info, "id").join(other, "hub")
            .where(F.least("n", "n_hub") >= threshold * F.greatest("n", "n_hub"))
            .where(_worth_confirming("bands", "bands_hub", "n", "n_hub", F.lit(threshold)))
            .select(F.col("hub").alias("a"), F.col("id").alias("b")))


def _open_bands(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """band, id, component and ``asks`` for bands with several components; bands with equal members count once.

    Members outside the band's largest component ask for partners.
    """
    rows = shared.select("band", "id").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = rows.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    open_bands = (parts.groupBy("band").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("members").alias("members"), F.bit_xor("x").alias("x"),
        F.bit_xor("y").alias("y"), F.max(F.struct("members", "component")).getField("component").alias("main"))
        .where("parts > 1").groupBy("members", "x", "y").agg(F.min(F.struct("band", "main")).alias("one")))
    return (rows.join(open_bands.select("one.*"), "band")
            .select("band", "id", "component", (F.col("component") != F.col("main")).alias("asks")))


def _cells(rows: DataFrame, weight: Column, limit: int, *fields: str) -> DataFrame:
    """``asking`` and ``members`` of one band each, so that every asking member meets every member once.

    Both lists weigh about ``limit`` at most; larger bands are dealt into several cells.
    """
    blocks = rows.groupBy("band").agg(
        F.ceil(F.sum(weight) / limit).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("asks"), weight)) / limit).alias("ask_blocks")).where("ask_blocks > 0")
    rows = rows.join(blocks, "band")
    cell, member = ["band", "ask_block", "block"], F.struct("id", "component", "n", *fields)

    def dealt(own: str, n_own: str, other: str, n_other: str, seed: int) -> DataFrame:
        return (rows.where("asks") if own == "ask_block" else rows).select(
            "band", member.alias("member"), F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_other) - 1)).alias(other))

    asking = dealt("ask_block", "ask_blocks", "block", "blocks", 1)
    members = dealt("block", "blocks", "ask_block", "ask_blocks", 2)
    return (asking.groupBy(*cell).agg(F.collect_list("member").alias("asking"))
            .join(members.groupBy(*cell).agg(F.collect_list("member").alias("members")), cell)
            .select("band", "asking", "members"))


def _columns(members, *names: str) -> list[np.ndarray]:
    return [np.array([m[name] for m in members]) for name in names]


def _possible_partners(rows: DataFrame, threshold: float, block: int) -> DataFrame:
    """The members of open bands that may link with another component, judged by sketches."""
    def run(batches):
        for pdf in batches:
            out = []
            for band, left, right in zip(pdf["band"], pdf["asking"], pdf["members"]):
                (i, c, n), (j, d, m) = (_columns(side, "id", "component", "n") for side in (left, right))
                r, s = (_registers(x["bands"] for x in side) for side in (left, right))
                chance = _chances(n) @ _chances(m).T / (1 << _MANTISSA)
                wanted = np.zeros(len(j), bool)
                for k in range(len(i)):
                    fits = (d != c[k]) & (np.minimum(n[k], m) >= threshold * np.maximum(n[k], m))
                    near = np.flatnonzero(fits)
                    used = ((r[k] != _EMPTY) | (s[near] != _EMPTY)).sum(-1)
                    near = near[_may_link(estimated_jaccard(r[k], s[near], chance[k, near]), used, threshold)]
                    if len(near):
                        wanted[near] = True
                        out.append((band, i[k], c[k], n[k], True))
                out += [(band, j[x], d[x], m[x], False) for x in np.flatnonzero(wanted)]
            yield pd.DataFrame(out, columns=["band", "id", "component", "n", "asks"]).astype(
                {"band": "int64", "id": "int64", "component": "int64", "n": "int64", "asks": bool})

    return (_cells(rows, F.lit(1), block, "bands").mapInPandas(run, "band long, id long, component long, n long, asks boolean")
            .groupBy("band", "id", "component", "n").agg(F.max("asks").alias("asks")))


def joining_links(component: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of linked sets, enough of them to join all components that have a link with an asking set.

    Shared shingles of all pairs are counted at once, as a product of membership matrices.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1  # shingles of one set alone are in no intersection
    shared = times[column] > 1
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    asking, width = np.flatnonzero(asks), 1024
    common = np.zeros((len(asking), len(sets)), np.float32)
    for start in range(0, int((times > 1).sum()), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[asking] @ has.T
    links, component = [], component.copy()
    for row, i in enumerate(asking):
        both = common[row].astype(np.int64)
        linked = both * 100 >= (sizes[i] + sizes - both) * percent
        while (apart := linked & (component != component[i])).any():
            j = int(apart.argmax())
            links.append((int(i), j))
            component[component == component[j]] = component[i]
    return links


def _joining_pairs(rows: DataFrame, sets: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Confirmed links between the components of each band, decided on full sets."""
    def run(batches):
        for pdf in batches:
            out = []
            for left, right in zip(pdf["asking"], pdf["members"]):
                members = {m["id"]: m for m in [*right, *left]}
                asking = {m["id"] for m in left}
                ids, component = _columns(members.values(), "id", "component")
                found = joining_links(component, [np.asarray(m["shingles"], np.int64) for m in members.values()],
                                      np.array([i in asking for i in members]), percent)
                out += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in found]
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    # A cell holds 2048 sets at most, however small they are.
    weight = F.greatest(F.col("n"), F.lit(cell_shingles // 2048))
    return _cells(rows.join(sets, "id"), weight, cell_shingles, "shingles").select("asking", "members") \
        .mapInPandas(run, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` of their union or more."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("x") + F.size("y") - common).alias("either"))
            .where(F.col("common") * 100 >= F.col("either") * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    block: int = 512, cell_shingles: int = 1 << 20) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept``.

    Texts are linked if they share ``percent`` of their shingles.  Null, empty
    and blank texts have no shingles and are linked with nothing.  Rows that
    repeat an id keep one row each.  An empty table gives an empty one.

    ``block`` sketches, or sets of ``cell_shingles`` shingles together, are
    compared at a time; neither changes the result.
    """
    found = write_intermediate(sketches(docs, id_col, text_col), "sketches")
    set_key = ["set_a", "set_b"]
    classes = write_intermediate(
        found.where("n_shingles > 0").groupBy(*set_key)
        .agg(F.min("id").alias("id"), F.min(F.struct("n_shingles", "bands")).alias("s"))
        .select(*set_key, "id", F.col("s.n_shingles").alias("n"), F.col("s.bands").alias("bands")), "classes")
    shared = write_intermediate(_shared_bands(classes), "shared-bands")

    def full_sets(batches):
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"], "shingles": [shingles(t).view(np.int64) for t in pdf["text"]]})

    # Every text of a class has the same set, but only the one with the class's id is read again.
    wanted = bounded_broadcast(shared.select("id").distinct())
    sets = write_intermediate(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .join(wanted, "id", "left_semi").dropDuplicates(["id"])
        .mapInPandas(full_sets, "id long, shingles array<long>"), "shingle-sets")

    threshold = percent / 100
    links = write_intermediate(_confirmed(_hub_pairs(shared, classes, threshold), sets, percent), "confirmed-links")
    apart = _open_bands(shared, connected_components(links)).join(classes.select("id", "n", "bands"), "id")
    possible = write_intermediate(_possible_partners(apart, threshold, block), "possible-partners")
    labels = connected_components(links.union(_joining_pairs(possible, sets, percent, cell_shingles)))

    of_class = (classes.join(labels, "id", "left")
                .select(*set_key, F.coalesce("component", "id").alias("component_id")))
    return (found.join(of_class, set_key, "left")
            .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
