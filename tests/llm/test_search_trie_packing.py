"""Lexical search, conversation trie and sequence packing against brute force.

All texts and conversations here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from ratings_engine.llm.conversation_trie import trie_report
from ratings_engine.llm.lexical_search import rank_texts
from ratings_engine.llm.packing import joined_sequences, minimum_bin_slack, pack_pieces, token_pieces

ODD = [None, "", " ", "Straße, straßE 7e7 日本 日本", "x" * 5000, "the " * 9000, "same text", "same text", "\x00a\x7fB"]


def ranked_by_hand(docs, queries, k):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in queries:
        scored = []
        wanted = set(terms(text))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in wanted}
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("block", [1000, 20])
def test_search_equals_full_scoring(spark, block):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(words[int(draw.random() ** 3 * 300)] for _ in range(n))
    docs = list(enumerate([*ODD, *(text(draw.choice([5, 50, 200])) for _ in range(500))], start=-3))
    docs += [(1000 + i, docs[100][1]) for i in range(20)]  # ties
    queries = list(enumerate([*ODD, "w1", "no such words", *(text(30) for _ in range(40)), docs[100][1]]))
    found = rank_texts(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5),
                       spark.createDataFrame(queries, "item_id long, text string"), block=block)
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(docs, queries, 10)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert [rank_texts(a, b).count() for a, b in ((none, some), (some, none), (some, some))] == [0, 0, 1]


def test_trie_of_small_conversations(spark):
    a, b, c = ("user", "one two"), ("bot", "three"), ("user", None)
    rows = [(5, [a, b]), (3, [a, b]), (9, [a]), (7, []), (8, None), (4, [c, b])]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                  "conv_id long, turns array<struct<role string, text string>>, depth string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, trie_report(table).fillna(-1).collect())) == [
        (3, 0, -1, 6, 2, 2, 2 * 2 + 1, sha("7,8")), (3, 1, 3, 3, 1, 1, 2 * 2 + 1, sha("9")), (3, 2, 3, 2, 0, 1, 1, sha("3,5")),
        (4, 1, 3, 1, 1, 1, 0, sha("")), (4, 2, 4, 1, 0, 1, 0, sha("4"))]
    assert trie_report(table.where("false")).count() == 0


def test_end_lists_span_shards(spark):
    one = spark.range(9000).select(F.col("id").alias("conv_id"), F.expr("array(struct('user' AS role, 'hi' AS text))").alias("turns"))
    top, leaf = trie_report(one).orderBy("depth").collect()
    assert (top.n_convs, leaf.n_convs, leaf.saved_tokens) == (9000, 9000, 8999)
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()


def test_fillings_use_every_piece_and_few_bins():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randrange(1, 61): draw.randrange(1, 9) for _ in range(6)}
        used = Counter()
        for times, combination in minimum_bin_slack(counts, 60):
            assert sum(length * n for length, n in combination.items()) <= 60
            for length, n in combination.items():
                used[length] += times * n
        assert used == counts
    assert sum(times for times, _ in minimum_bin_slack({20: 10, 25: 10, 15: 10}, 60)) == 10


def test_packed_ids_equal_the_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    library = tokenizers.Tokenizer.from_str(model)
    draw = random.Random(3)
    parts = ["the", "It's", ".", ",", " ", "\n", "\t", "É", "ß", "日", "Å", "´", "́", "12", "ΟΔΟΣ", "<|endoftext|>", "<|ENDOFTEXT|>", "_"]
    texts = [*ODD, *("".join(draw.choices(parts, k=40)) for _ in range(500))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    packed = pack_pieces(token_pieces(docs.repartition(3), model, ["doc_id", "offset"], capacity=512), capacity=512)
    rows = packed.orderBy("doc_id", "piece").collect()
    ids = {i: b"" for i in range(len(texts))}
    for r in rows:
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids) <= 2048
        ids[r.doc_id] += bytes(r.ids)
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    whole = {r.sequence_id: bytes(r.ids) for r in joined_sequences(packed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids) for r in rows)
    assert sum(map(len, whole.values())) == sum(map(len, ids.values())) and max(map(len, whole.values())) <= 2048
    assert len(whole) == math.ceil(sum(map(len, ids.values())) / 2048)
    assert pack_pieces(token_pieces(docs.where("false"), model, ["doc_id"])).count() == 0
