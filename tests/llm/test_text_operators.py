"""The text operators on small made-up rows, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from songstar.llm.bpe_codec import ChunkCodec, encoding_digests
from songstar.llm.cover_tree_search import in_cells, promising_cells, top_products
from songstar.llm.credential_links import find_secrets
from songstar.llm.decontamination import find_leaks, remove_leaks
from songstar.llm.language_id import fit_language_model, identify_languages
from songstar.llm.line_dedup import deduplicate_lines
from songstar.llm.personal_data import find_personal_data
from songstar.llm.queries import vocabulary
from songstar.llm.shingle_join import near_duplicates
from songstar.llm.token_counts import TokenCounter, count_tokens
from songstar.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

PROSE = " ".join(f"word{i % 97}{'abcdefg'[i % 7]}" for i in range(400))
ODD = ["", None, "  \n ", "x", "é" * 300, PROSE * 30, "it's <|endoftext|> ok", "汉字 and Ünïcode 12 345", PROSE]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one row twice, and a further column whose name an operator also uses."""
    rows = [(i, t, "en") for i, t in enumerate(ODD)] + [(8, PROSE, "en")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")


def test_token_counts_equal_one_call(spark, odd_docs):
    spec = vocabulary("byte_bpe_50k.json")
    whole = TokenCounter(spec).exact
    for r in count_tokens(odd_docs, spec).collect():
        text = ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))
    narrow = TokenCounter(spec, window_chars=200, overlap_chars=4)
    assert all(narrow.count(t or "") == len(whole.encode(t or "", add_special_tokens=False).ids) for t in ODD)


def test_chunked_encoding_equals_one_call(odd_docs):
    spec = vocabulary("word_bpe_49k.json")
    codec, small = ChunkCodec(spec), ChunkCodec(spec, mean_chunk_chars=6, chunks=10)
    assert all(codec.encode(t or "") == small.encode(t or "") == codec.plain(t or "") for t in ODD)
    rows = encoding_digests(odd_docs, spec).collect()
    assert len(rows) == len(ODD) + 1
    assert all(r.ids_sha256 == hashlib.sha256(codec.plain(ODD[r.doc_id] or "")).hexdigest() for r in rows)


def test_personal_data_and_secrets(spark):
    # All made up for the test.
    text = "é mail ann@example.org or +44 20 7946 0958, card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.7"
    keys = 'login: ann\npassword = "hunter22" token=abc AKIA' + "Q" * 16 + " https://example.org/x"
    docs = spark.createDataFrame([(1, text), (2, keys), (3, None), (4, "login: bob")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone, found[3].spans) == (1, 1, 1, 1, "")
    secrets = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert (secrets[2].n_assign, secrets[2].n_access, secrets[2].n_hex) == (1, 1, 0)
    start = keys.index("password")
    assert f"assign:{start}:{start + 20}" in secrets[2].spans and "login:0:" in secrets[2].spans and "endpoint" in secrets[2].spans
    assert secrets[4].spans == "" == secrets[3].spans  # a weak part alone is not reported


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def test_near_duplicates_link_through_a_chain(spark):
    a = words(1, 200)
    b, c = a[:190] + words(2, 10), a[20:190] + words(2, 10) + words(3, 20)
    texts = [a, a, b, c, words(4, 200), ["one", "two"], ["One", "TWO"], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None)], "doc_id bigint, text string")
    sets = [{tuple(w.lower() for w in t[i : i + 5]) for i in range(max(1, len(t) - 4))} if t else set() for t in texts]
    linked = lambda x, y: bool(x) and 100 * len(x & y) >= 80 * len(x | y)
    assert linked(sets[0], sets[2]) and linked(sets[2], sets[3]) and not linked(sets[0], sets[3])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, [0, 0, 0, 0, 4, 5, 5, 7]))} | {8: (0, 8)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_leaks_survive_replaced_words(spark):
    item = words(5, 30)
    leaked = words(6, 50) + item[:12] + ["other"] + item[13:] + words(7, 20)
    docs = spark.createDataFrame([(1, " ".join(leaked)), (2, " ".join(words(8, 90))), (3, None), (4, " ".join(item[:6]))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None)], "item_id bigint, text string")
    assert [tuple(r) for r in find_leaks(docs, bench).collect()] == [(1, 9, 50, 30, 29)]
    assert sorted(r.doc_id for r in remove_leaks(docs, bench).collect()) == [2, 3, 4]
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = words(9, 20)
    near = {"replaced": line[:7] + ["x"] + line[8:], "missing": line[1:], "extra": line + ["x"]}
    moved = line[1:10] + line[:1] + line[10:]
    texts = [" ".join(line) + "\nshort one", " ".join(moved) + "\nshort one", "\n".join(" ".join(t) for t in near.values()), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: (r.text, r.n_removed) for r in deduplicate_lines(docs).collect()}
    assert kept == {0: (texts[0], 0), 1: (" ".join(moved), 1), 2: ("", 3), 3: (None, 0), 4: ("", 0)}


def test_short_lines_go_like_long_ones(spark):
    texts = ["All rights reserved.\n \n版权所有不得转载\n}", "All rights reserved.\n \nNo rights reserved.\n版权所有不得转载\n}"]
    rest = [" \nNo rights reserved."]
    for n in range(5, 13):
        for at in range(n):
            line = words(100 * n + at, n)
            edited = [line[:at] + ["x"] + line[at + 1 :], line[:at] + ["x"] + line[at:], *([line[:at] + line[at + 1 :]] if n > 5 else [])]
            texts += [" ".join(line), "\n".join(" ".join(e) for e in edited)]
            rest += [" ".join(line), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in deduplicate_lines(docs).collect()}
    assert [kept[i] for i in range(len(texts))] == [texts[0], *rest]


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(600, 8)), np.repeat(rng.normal(size=(1, 8)), 300, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [float("nan")] * 8)]
    found = top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors * 256)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == 90


def test_languages_and_toxicity_on_unseen_documents(spark):
    # Made-up words stand for two languages and for insults.
    rng = np.random.default_rng(4)
    parts = {"aa": ["the", "th", "ing", "er", "on"], "bb": ["que", "eau", "oi", "ment", "la"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(40))
    rows = [(i, text(lang) + (". you glorp now" if i % 3 == 0 else ". fine"), lang, int(i % 3 == 0)) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, None, None), (501, "123 !", None, None)], "doc_id bigint, text string, lang string, toxic int")
    seen = docs.where("doc_id < 80")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_language_model(seen)).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows) and found[500] == found[501] == "und"
    scored = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity_model(docs, seen.select("doc_id", "toxic"))).collect()}
    assert all((scored[i].score >= 0.3) == bool(toxic) for i, _, _, toxic in rows) and scored[500].score < 0.3
    assert re.search("glorp", scored[99].worst_sentence)


def test_toxicity_scores_do_not_depend_on_the_sample(spark):
    # Made-up texts: a tenth is toxic, half of that for no reason that the words show.
    rows = [(i, f"fine w{i % 7}. " + ("you glorp now" if i % 20 == 0 else "all well"), int(i % 10 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    whole, sampled = (fit_toxicity_model(docs, docs.select("doc_id", "toxic"), n) for n in (5000, 120))
    assert abs(whole.leak - 60 / 1140) < 0.01 and abs(sampled.leak - whole.leak) < 0.02
    assert sampled.score("you glorp now") > 0.9
    unexplained = docs.where("doc_id % 20 <> 0")
    assert abs(fit_toxicity_model(unexplained, unexplained.select("doc_id", "toxic"), 50).leak - 60 / 1140) < 0.02


def test_search_with_huge_components(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(300, 6)) * 1000)
    vectors[::7] *= 2.0**18
    vectors[::90] = np.floor(rng.normal(size=(4, 6)) * 2.0**21)
    docs = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, score string")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(docs, F.col("vec_id") % 10 == 0).collect()}
    whole = [[int(x * 256) for x in v] for v in vectors.tolist()]
    for q in range(0, 300, 10):
        within = lambda score: max(-(2**63) + 1, min(2**63 - 1, score))
        scores = sorted((-within(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in enumerate(whole) if i != q)
        assert [found[q, k] for k in range(1, 6)] == [(i, -s) for s, i in scores[:5]]


def test_addresses_with_very_long_numbers(spark):
    # Made up for the test.
    texts = ["0" * 5000 + "1.2.3.4", "1." + "0" * 5000 + ".0.1", "9" * 5000 + ".1.1.1"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.n_ip for r in found] == [1, 1, 0]


def test_a_repeated_word_counts_once_in_a_sentence():
    model = ToxicityModel(0.01, {"mild": 3.0})
    assert model.score("so mild day") == model.score("so mild mild MILD day") < model.score("so mild day. mild")


def test_search_leaves_out_cells_that_cannot_help(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8)) * 40
    vectors = np.concatenate([c + rng.normal(size=(80, 8)) for c in centres]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, [1.0, 2.0]), (2010, [2.0, 2.0]), (2020, []), (2020, None), (5, vectors[5].tolist())]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(docs, F.col("vec_id") % 10 == 0, query_block=8, block=50).collect()}
    whole = [(i, [int(np.floor(float(x) * 256)) for x in v]) for i, v in rows if v]
    expected = {}
    for q, own in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole if i != q and len(v) == len(own))
            expected |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    assert found == expected

    placed, cells = in_cells(docs.where("vec_id < 1000").selectExpr("vec_id", "vec_id % 10 = 0 AS is_query", "transform(embedding, x -> double(x)) AS v", "8 AS size"), 12)
    every = promising_cells(placed, cells, {})
    worst = {(8, c): 500 for c in range(12)}
    assert len(promising_cells(placed, cells, worst)) < 0.7 * len(every)


def test_search_in_an_empty_table(spark):
    assert top_products(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.col("vec_id") > 0).collect() == []
