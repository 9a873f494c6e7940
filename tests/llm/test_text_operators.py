"""Text operators against brute force, exact round trips and the tokenizer library, odd rows included.

All texts, credentials and vectors here are made up for the tests.
"""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ratings_engine.llm.language_id import fit_profiles, identify_languages
from ratings_engine.llm.licenses import file_licenses
from ratings_engine.llm.line_templates import drop_recurring_lines
from ratings_engine.llm.mixing import fit_domains, fit_rates, predict_domains
from ratings_engine.llm.near_duplicates import near_duplicates, shingles
from ratings_engine.llm.neighbours import nearest_neighbours
from ratings_engine.llm.pieces import PieceCodec, decode_ids, encode_texts, read_model
from ratings_engine.llm.secret_scan import LEDGER_SCHEMA, findings_by_path, format_spans, scan_new_blobs
from ratings_engine.llm.token_counts import count_tokens
from ratings_engine.llm.weighted_sampling import fingerprints, likeness

ODD = [None, "", " ", "  two  spaces ", "a\nb\t c", "日本語 𝔘 ▁", "the " * 3000, "x" * 5000, "same text", "same text"]
SCHEMA = "doc_id long, text string, ids string, n_tokens string"  # the last two clash with results


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(ODD)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codec_equals_library(model):
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    parts = ["the", "ing", " ", "  ", "é", "日", "𝔘", "\n", "0", "--", "▁", "</s>", "Wor"]
    for text in [t or "" for t in ODD] + ["".join(draw.choices(parts, k=30)) for _ in range(2000)]:
        assert codec.encode(text).tolist() == library.encode(text)


def test_ids_round_trip_and_counts(spark, odd, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_texts(odd, model, ["doc_id"])
    decoded = {r.doc_id: r.decoded for r in decode_ids(encoded, model, ["doc_id"]).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t in enumerate(ODD)}
    verified = encode_texts(odd, model, ["doc_id"], verify_col="same").collect()
    assert {r.doc_id: (r.ids, r.same) for r in verified} == {
        i: (library.encode(t or ""), "▁" not in (t or "")) for i, t in enumerate(ODD)}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(odd, model, ["doc_id"]).collect()}
    assert counts == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(ODD)}
    assert count_tokens(empty(spark), model, ["doc_id"]).count() == 0


def test_each_distinct_word_is_searched_once(model):
    codec, library = PieceCodec(model, memo_size=10), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw, searched, search = random.Random(5), [], codec.segment_ids
    codec.segment_ids = lambda word: searched.append(word) or search(word)
    words = [f"é{i}ing" for i in range(300)]
    texts = [*ODD, *(" ".join(draw.sample(words, 300)) for _ in range(40)), ""]
    assert codec.encode_all(pa.array(texts)[5:]).to_pylist() == [library.encode(t) for t in texts[5:]]
    assert len(searched) == len(set(searched)) and set(words) < set(searched)


def test_large_texts_are_encoded_in_parts(spark, model):
    text = "the  word é " * 300_000
    docs = spark.createDataFrame([(i, text[:-i or None]) for i in range(4)], "doc_id long, text string").coalesce(1)
    n_ids = F.size("ids").alias("n_ids")
    got = encode_texts(docs, model, ["doc_id"], verify_col="same").select("doc_id", n_ids, "same").collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert sorted(map(tuple, got)) == [(i, len(library.encode(text[:-i or None])), True) for i in range(4)]


def test_secrets_and_ledger(spark):
    key = "0123456789abcdef" * 2
    texts = [None, f"é token = \"{key}\" end", "token=ab password: longenough", f"é token = \"{key}\" end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = scan_new_blobs(docs, spark.createDataFrame([], LEDGER_SCHEMA))
    assert ledger.count() == 3 and scan_new_blobs(docs, ledger).count() == 0
    got = {r.doc_id: r.s for r in findings_by_path(docs, ledger, ["doc_id"])
           .select("doc_id", format_spans(F.col("spans")).alias("s")).collect()}
    assert got == {0: "", 1: "assign:2:43,hex:11:43", 2: "assign:9:29", 3: "assign:2:43,hex:11:43"}
    later = spark.createDataFrame([(9, "password=abcdefgh"), (10, None)], "doc_id long, text string")
    assert {r.doc_id: r.spans for r in findings_by_path(later, ledger, ["doc_id"]).collect()} == {9: None, 10: []}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(2)
    base = [[draw.choice("abcdefghij") + str(draw.randrange(500)) for _ in range(150)] for _ in range(8)]
    texts = [*ODD]
    for _ in range(150):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = str(draw.random())
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(shingles(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, block=16).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_links_inside_a_group_just_below_the_threshold(spark):
    draw = random.Random(12)
    base = [f"w{i}" for i in range(1000)]

    def edited(words, places):
        return [f"{w} x{draw.random()}" if i in places else w for i, w in enumerate(words)]

    texts = []
    for _ in range(150):  # each differs from the base in 90 shingles, and its twin from it in fewer
        one = edited(base, set(draw.sample(range(5, 995, 6), 18)))
        texts += [one, edited(one, set(draw.sample(range(5, 900), 13)))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [set(shingles(" ".join(t)).tolist()) for t in texts]
    linked = {(i, j) for j in range(300) for i in range(j)
              if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    component = list(range(300))
    for i, j in linked:
        old, new = max(component[i], component[j]), min(component[i], component[j])
        component = [new if c == old else c for c in component]
    assert 100 < len(linked) and len(set(component)) > 100
    for limits in ({}, {"block": 50, "cell_shingles": 50_000}):
        assert {r.id: r.component_id for r in near_duplicates(docs, **limits).collect()} == dict(enumerate(component))


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and that with from this have which their".split(),
             "de": "der die und nicht mit einer auch nach werden über".split()}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang], k=60)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (200, None, "en"), (201, "123 !", None), (202, "½ ²", "en")], "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_profiles(docs.where("doc_id < 60")), ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang and r.accepted for r in found if r.doc_id < 200)
    assert {r.lang_pred for r in found if r.doc_id >= 200} == {"und"}


def test_recurring_lines_go_and_copies_stay(spark, odd):
    draw = random.Random(4)
    line = lambda: " ".join(str(draw.random()).replace("0.", "w") for _ in range(9))
    copy = "\n".join(line() for _ in range(4))
    texts = [f"{line()}\nVisit our shop in the old town today {i}\n{line()}" for i in range(12)] + [copy] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if not x.startswith("Visit")) for i, t in enumerate(texts)}
    assert sorted(drop_recurring_lines(odd).collect(), key=lambda r: r.doc_id) == sorted(odd.collect(), key=lambda r: r.doc_id)


def test_frequent_lines_go_from_texts_with_common_words(spark):
    draw = random.Random(8)
    line = lambda: " ".join(draw.choices([f"w{i}" for i in range(40)], k=60))
    texts = [f"{line()}\nSubscribe to our weekly letter\n{line()}" for _ in range(80)]
    copy = [line() for _ in range(4)]  # its copies differ in one word each
    texts += ["\n".join([*copy[:3], f"{copy[3]} {i}"]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: t.replace("Subscribe to our weekly letter\n", "") for i, t in enumerate(texts)}


def test_short_lines_go_only_if_all_of_them_recurs(spark):
    draw = random.Random(9)
    line = lambda: " ".join(str(draw.random()) for _ in range(9))
    texts = [f"{line()}\nRead more\n\nOur guest x{i}\nTop\n{line()}" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: t.replace("Read more\n", "").replace("Top\n", "") for i, t in enumerate(texts)}


def test_rates_meet_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(["good", "fine"] if i % 8 else ["bad", "vile"], k=5)
                         + [str(draw.random()) for _ in range(30)]),
             "clean" if i % 8 else "toxic") for i in range(200)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, domain string")
    found = fit_rates(predict_domains(docs, fit_domains(docs, domains=["clean", "toxic"]), ["doc_id"]), {"clean": 0.95, "toxic": 0.05})
    row = found.selectExpr("sum(n_tokens * rate * p_toxic) / sum(n_tokens * rate)", "min(rate)", "count(*)").first()
    assert abs(row[0] - 0.05) < 0.01 and row[1] >= 0 and row[2] == 201


def test_clean_texts_of_any_length_are_known(spark):
    draw = random.Random(7)
    rows = []
    for i in range(400):
        words = [f"w{int(draw.random() ** 3 * 20_000)}" for _ in range(draw.choice([3, 30, 300, 3000]))]
        if i % 5 == 0:
            words[draw.randrange(len(words))] = draw.choice(["bad", "vile"])
        rows.append((i, " ".join(words), "clean" if i % 5 else "toxic"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = predict_domains(docs, fit_domains(docs, domains=["clean", "toxic"]), ["domain"])
    assert found.where("(domain = 'clean') <> (p_clean > 0.5)").count() == 0


def test_domains_are_learned_from_texts_with_common_words(spark):
    draw = random.Random(10)
    rows = []
    for i in range(400):
        words = draw.choices([f"w{k}" for k in range(40)], k=60)
        rows.append((i, " ".join(words if i % 10 else [*words, "vile"]), "clean" if i % 10 else "toxic"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = predict_domains(docs, fit_domains(docs, domains=["clean", "toxic"]), ["domain"])
    assert found.where("(domain = 'clean') <> (p_clean > 0.5)").count() == 0


def test_licences_inherit_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/x.py", "code"), ("c/y.py", None), ("a/z.py", "All rights reserved."), (None, "code")], "path string, text string")
    got = {r.path: (r.license, r.origin) for r in file_licenses(files, ["path"]).collect()}
    assert got == {"LICENSE": ("MIT", "own"), "a/COPYING": ("Apache-2.0", "own"), "a/b/x.py": ("Apache-2.0", "inherited"),
                   "c/y.py": ("MIT", "inherited"), "a/z.py": ("proprietary", "own"), None: (None, None)}


def test_neighbour_recall(spark):
    vectors = np.random.default_rng(6).normal(size=(600, 16))
    vectors[500:520] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.id in np.argsort(-scores[r.query_id], kind="stable")[:10] for r in got)
    assert len(got) == 300 and hits >= 0.9 * 300


def test_neighbours_beside_a_long_vector(spark):
    vectors = np.random.default_rng(11).normal(size=(1000, 16))
    vectors[7] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.id in np.argsort(-scores[r.query_id], kind="stable")[:10] for r in got)
    print("recall", hits / 500)
    assert len(got) == 500 and hits >= 0.9 * 500


def test_fingerprints_follow_weighted_jaccard(spark, odd):
    prints = {r.doc_id: r.fingerprint for r in fingerprints(odd, ["doc_id"]).collect()}
    assert len(prints) == len(ODD) and prints[8] == prints[9] and prints[0] == prints[1]
    a, b = (" ".join(f"w{i}" for i in range(start, start + 400)) for start in (0, 200))
    x, y = (r.fingerprint for r in fingerprints(
        spark.createDataFrame([(0, a), (1, b)], "doc_id long, text string"), ["doc_id"]).orderBy("doc_id").collect())
    assert abs(spark.range(1).select(likeness(F.lit(x), F.lit(y))).first()[0] - 1 / 3) < 0.2
