"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are dealt into shards of neighbouring ids.  A shard indexes every
(position, turn) by the bitset of conversations that have it.  Depth first, the
parent's bitset is intersected with these postings: every non-empty result is a
child, its popcount the number of members, and the conversations that end there
are its end list.  Shards keep any opening, however common, within bounds;
their nodes are then added up by path.

Sums over subtrees are taken per shard as well.  Each node belongs to the shard
of its smallest member, and the nodes below another one lie next to each other
in depth-first order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.storage import write_intermediate

SHARD_CONVERSATIONS, SHARD_TURNS = 2_000, 20_000
_WORD = r"[^\x20\x09-\x0D]+"
_NODES = ("shard long, row int, subtree int, path binary, parent binary, depth long, words long, "
          "first long, members long, ends string")


def _turn_keys(turns: str) -> Column:
    """Per turn a digest of role and text, which a missing one leaves empty."""
    def key(turn):
        role = F.coalesce(turn["role"], F.lit(""))
        return F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role,
                                      F.coalesce(turn["text"], F.lit("")))))
    return F.transform(turns, key)


def _turn_words(turns: str) -> Column:
    return F.transform(turns, lambda turn: F.regexp_count(F.coalesce(turn["text"], F.lit("")), F.lit(_WORD)))


def shard_nodes(ids: list[int], keys: list[list[bytes]], words: list[list[int]]) -> list[tuple]:
    """The trie of one shard in depth-first order, a tuple of ``_NODES`` less ``shard`` per node."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, turns in enumerate(keys):
        ending[len(turns)] = ending.get(len(turns), 0) | 1 << i
        for at in enumerate(turns):
            postings[at] = postings.get(at, 0) | 1 << i
    nodes, parents = [], []
    stack = [((1 << len(ids)) - 1, 0, b"", None, 0, -1)]
    while stack:
        members, depth, path, parent, n_words, parent_row = stack.pop()
        row = len(nodes)
        parents.append(parent_row)
        first = (members & -members).bit_length() - 1
        done = members & ending.get(depth, 0)
        ends = []
        rest = done
        while rest:
            ends.append(str(ids[(rest & -rest).bit_length() - 1]))
            rest &= rest - 1
        nodes.append([row, 1, path, parent, depth, n_words, ids[first], members.bit_count(), ",".join(ends) or None])
        rest = members ^ done
        while rest:
            i = (rest & -rest).bit_length() - 1
            turn = keys[i][depth]
            child = rest & postings[depth, turn]
            stack.append((child, depth + 1, xxhash.xxh3_128_digest(path + turn), path, words[i][depth], row))
            rest ^= child
    for row in range(len(nodes) - 1, 0, -1):
        nodes[parents[row]][1] += nodes[row][1]
    return nodes


def _sharded(batches):
    """Cuts sorted conversations into shards and yields their nodes."""
    columns = [field.split()[0] for field in _NODES.split(", ")]
    for pdf in batches:
        turns = pdf["keys"].map(len).cumsum()
        cut = (turns // SHARD_TURNS + np.arange(len(pdf)) // SHARD_CONVERSATIONS).to_numpy()
        for _, part in pdf.groupby(cut):
            ids = part["conv_id"].tolist()
            nodes = shard_nodes(ids, part["keys"].tolist(), part["words"].tolist())
            yield pd.DataFrame([(ids[0], *node) for node in nodes], columns=columns)


def _subtree_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("row")
    end = pdf["row"].to_numpy() + pdf["subtree"].to_numpy()

    def below(values):
        total = np.concatenate([[0], np.cumsum(values.to_numpy())])
        return total[end] - total[:-1]

    return pd.DataFrame({"path": pdf["path"], "n_leaves": below(pdf["leaf"]), "saved_tokens": below(pdf["saved"])})


def _hash_end_lists(batches):
    """One digest per path from its shards' end lists, which come in the order of their ids."""
    path, digest = None, None
    for pdf in batches:
        done = []
        for p, ends in zip(pdf["path"], pdf["ends"]):
            if p == path:
                digest.update(b",")
            else:
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = p, hashlib.sha256()
            digest.update(ends.encode())
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(path, digest.hexdigest())], columns=["path", "ends_sha256"])


def trie_nodes(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie as tables: its nodes, and per node and shard the ids of conversations that end there.

    ``conversations`` has a unique ``conv_id`` and ``turns``, an array of structs
    with ``role`` and ``text``; other columns are left out.  Missing roles and
    texts count as empty, a missing array as one without turns.  Nodes have
    ``path``, ``parent``, ``depth``, ``conv_id`` (smallest member), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``: over the subtree, the words
    of each node's turn times its members but one.  End lists have ``path``,
    ``shard`` and ``ends`` (ids in order, joined by commas).  Without
    conversations both are empty.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    narrow = write_intermediate(
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
        .select("conv_id", _turn_keys("turns").alias("keys"), _turn_words("turns").alias("words")), "turn-keys")
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = write_intermediate(narrow.repartitionByRange(parts, "conv_id").sortWithinPartitions("conv_id")
                               .mapInPandas(_sharded, _NODES), "shard-nodes")

    merged = local.groupBy("path").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.any_value("words").alias("words"),
        F.min(F.struct("first", "shard")).alias("owner"), F.sum("members").alias("n_convs"))
    children = (merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("path"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = write_intermediate(
        merged.join(children, "path", "left").select(
            "path", "parent", "depth", F.col("owner.first").alias("conv_id"), F.col("owner.shard").alias("owner"), "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "trie-nodes")

    owned = nodes.select("path", F.col("owner").alias("shard"), "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
    sums = (local.select("shard", "row", "subtree", "path").join(owned, ["shard", "path"], "left")
            .fillna(0, ["saved", "leaf"]).groupBy("shard")
            .applyInPandas(_subtree_sums, "path binary, n_leaves long, saved_tokens long")
            .groupBy("path").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    return (nodes.drop("owner", "saved").join(sums, "path"),
            local.where("ends IS NOT NULL").select("path", "shard", "ends"))


def trie_report(conversations: DataFrame) -> DataFrame:
    """One row per node of ``trie_nodes``, named by its smallest member and depth, without texts.

    ``ends_sha256`` is the digest of the node's whole end list.
    """
    nodes, ends = trie_nodes(conversations)
    hashed = (ends.repartition("path").sortWithinPartitions("path", "shard")
              .mapInPandas(_hash_end_lists, "path binary, ends_sha256 string"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(hashed, "path", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
