"""Text operators against brute-force versions, on small tables made up here."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import (exact_duplicates, language, licenses, main_text, mixing, near_duplicates, packing,
                            repeated_passages, top_k, toxicity)

COLUMNS = "doc_id long, text string, lang string, source string, key1 string, row int"


def invented(draw, words):
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd values and repeated rows; the
    last two columns have names that the operators use themselves."""
    draw = random.Random(3)
    texts = [invented(draw, draw.randint(1, 120)) for _ in range(40)]
    shared = invented(draw, 60)
    for k in range(0, 12, 2):
        words = texts[k].split()
        words[len(words) // 2] = "changed"
        texts += [texts[k], " ".join(words), f"{invented(draw, 20)} {shared} {invented(draw, k)}"]
    texts += [None, "", " \t\n", "word " * 90, "one two", "one  two", invented(draw, 30_000)]
    out = [(k, t, "en" if k % 2 else None, f"s{k % 4}" if k % 5 else None, "x", 1) for k, t in enumerate(texts)]
    return [*out, out[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_near_duplicates_equal_all_pairs(docs, rows):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(row[1]) for row in rows]
    near = defaultdict(set)
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            if a != b and (x == y or len(x & y) >= 0.8 * len(x | y)):
                near[a].add(b)
    expected = Counter((row[0], len(near[k])) for k, row in enumerate(rows))
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == expected
    classes = {r.doc_id: r.class_id for r in found}
    assert all(classes[rows[a][0]] == classes[rows[b][0]] for a in near for b in near[a])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    draw = random.Random(1)
    words = invented(draw, 200).split()
    texts = [" ".join([*words[:k], f"new{k}", *words[k + 1 :]]) for k in range(30)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.class_id, r.n_links, r.class_size) for r in found.collect()} == {(0, 29, 30)}


def test_texts_that_share_a_passage_form_no_large_group(spark):
    draw = random.Random(8)
    notice = invented(draw, 60)
    texts = [f"{notice} {invented(draw, 100)}" for _ in range(4000)]
    texts += [f"{text} end" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    signed = near_duplicates.signed_sets(docs)[1]
    met = near_duplicates._meeting(signed)
    assert met.groupBy("root").count().agg(F.max("count")).first()[0] > near_duplicates.LARGE_GROUP
    apart = near_duplicates._told_apart(docs, signed, met, 5, 0.8, 0.9995)
    assert apart.groupBy("root").count().agg(F.max("count")).first()[0] < 20
    classes = near_duplicates.near_duplicates(docs).where("class_size > 1").collect()
    assert {(r.doc_id % 4000, r.class_id) for r in classes} == {(k, k) for k in range(20)} and len(classes) == 40


def test_banding_reaches_its_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, size = near_duplicates.banding(threshold, 0.99)
        assert 1 - (1 - threshold**size) ** bands >= 0.99 and bands * size <= near_duplicates.MOST_HASHES


def test_exact_duplicates_keep_one_row(docs, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    for piece in (exact_duplicates.PIECE, 50):
        found = exact_duplicates.exact_duplicates(docs, piece).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == Counter(
            (row[0], max(i for i in groups[row[1] or ""] if i is not None), len(groups[row[1] or ""])) for row in rows)
        assert sum(r.kept for r in found) == len(groups)
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r.text or "" for r in kept.collect()) == Counter(groups.keys())


def test_fingerprints_join():
    left, right = os.urandom(50_000), os.urandom(20_001)
    whole = exact_duplicates.fingerprint(left + right)
    for half, prime in enumerate(exact_duplicates.PRIMES):
        a, b, c = (x >> 31 if half == 0 else x & 0x7FFFFFFF for x in map(exact_duplicates.fingerprint, (left, right, left + right)))
        assert exact_duplicates.joined(a, b, len(right), prime) == c
    assert whole != exact_duplicates.fingerprint(right + left)


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_fingerprints", lambda text: F.octet_length(text).cast("long"))
    rows = [(1, "ab"), (2, "ba"), (3, "ab")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(1, 3), (2, 2), (3, 3)}


@pytest.mark.parametrize("window", [1, 6, 35])
def test_repeated_passages_equal_a_count_of_all_windows(docs, rows, window):
    split = [(row[1] or "").split() for row in rows]
    seen = Counter(tuple(w[k : k + window]) for w in split for k in range(len(w) - window + 1))
    expected = Counter()
    for row, words in zip(rows, split, strict=True):
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] > 1 for j in range(window)}
        expected[row[0], len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(docs, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected


def test_packing_is_an_exact_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # The name of a special token that stands in a text is text.
    tokenizer.encode_special_tokens = True
    named = (1000, "It ends with <|endoftext|> and<|endoftext|>goes on.", None, None, None, None)
    docs, rows = docs.union(spark.createDataFrame([named], COLUMNS)), [named, *rows]
    pieces, filled = defaultdict(bytes), defaultdict(list)
    for r in packing.pack(docs.where("doc_id is not null").distinct(), size=256, block=20).orderBy("doc_id", "start").collect():
        assert len(pieces[r.doc_id]) == 4 * r.start
        pieces[r.doc_id] += bytes(r.ids)
        filled[r.sequence_id].append((r.offset, r.length))
    for row in rows[:-2]:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, packing.END]
        assert np.frombuffer(pieces[row[0]], "<u4").tolist() == ids
    ends = []
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        ends.append(at)
    assert max(ends) <= 256 and sum(end < 256 for end in ends) <= 8


def test_long_texts_are_tokenised_in_slices(monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text = "It's   a long\n\n text,  with   odd spaces <|endoftext|> " * 50
    whole = packing.token_ids(text, ranks)
    monkeypatch.setattr(packing, "SLICE", 37)
    assert packing.token_ids(text, ranks).tolist() == whole.tolist()


def test_mix_meets_its_targets(docs, rows):
    plan = mixing.plan_mix(docs)
    assert sum(plan.sizes.values()) == sum(len((row[1] or "").split()) for row in rows)
    taken = mixing.mix(plan).collect()
    assert len(taken) == len(rows) and {r.copies for r in taken} <= {0, 1, 2}
    for source, wanted in plan.wanted.items():
        mine = [r for r in taken if list(r.members) == [source]]
        assert abs(sum(r.size * r.copies for r in mine) - wanted) <= max(r.size for r in mine)
    again = mixing.mix(mixing.plan_mix(docs.repartition(5))).collect()
    assert Counter((r.doc_id, r.copies) for r in taken) == Counter((r.doc_id, r.copies) for r in again)
    assert mixing.take_mix(docs).count() == sum(r.copies for r in taken)


def test_mix_keeps_the_rows_of_sources_without_words(spark):
    rows = [(1, "some words here", "a"), (2, None, "b"), (3, "", "b"), (4, " \t", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for docs, ids in ((table, [1, 2, 3, 4]), (table.where("doc_id > 1"), [2, 3, 4])):
        taken = {r.doc_id: r.copies for r in mixing.mix(mixing.plan_mix(docs)).collect()}
        assert sorted(taken) == ids and not any(taken[k] for k in (2, 3, 4))


def test_overlapping_sources_share_and_repeat_only_where_needed():
    flow = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150.0, "b": 60.0})
    assert flow == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.targets({"a": 10, "b": 1000, None: 10}, share=1.0) == {"a": 20.0, "b": 980.0, None: 20.0}


def test_equal_rows_meet_their_target(spark):
    rows = [(7, "word " * 50, "a")] * 10 + [(k, "word " * 10, "b") for k in range(100, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs)
    taken = mixing.mix(plan).collect()
    assert len(taken) == 110 and max(r.copies for r in taken) <= 2
    for source, size in (("a", 50), ("b", 10)):
        words = sum(r.size * r.copies for r in taken if list(r.members) == [source])
        assert abs(words - plan.wanted[source]) <= size
    assert mixing.take_mix(docs).count() == sum(r.copies for r in taken)


def test_part_of_the_equal_rows_is_taken_again(spark):
    docs = spark.createDataFrame([(7, "word " * 50, "a")] * 10, "doc_id long, text string, source string")
    for share, copies in ((0.7, 7), (1.3, 13), (2.0, 20)):
        assert mixing.take_mix(docs.repartition(4), share=share).count() == copies


def test_many_separate_sources_need_no_search():
    start = time.monotonic()
    flow = mixing.mix_flow({(f"s{k}",): 100 for k in range(100_000)}, {f"s{k}": 150.0 for k in range(100_000)})
    assert set(flow.values()) == {150} and time.monotonic() - start < 10
    capacity = {("a",): 90, ("a", "b"): 60, ("b",): 10, ("c",): 40, ("d",): 5}
    quotas = {"a": 150.0, "b": 60.0, "c": 60.0, "d": 30.0}
    assert sum(mixing.mix_flow(capacity, quotas).values()) == sum(mixing.route(capacity, quotas).values()) == 280


def test_edited_notices_are_found(spark):
    texts = ["This is free under the GNU General Public License, v3. MIT license; mit LICENSE",
             "Licenced under the Apachee License", "gnu genral publik license", "a commit license", None]
    found = {r.doc_id: r for r in licenses.find_notices(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(n.label, n.word) for n in found[0].notices if n.basic] == [("gpl", 5), ("mit", 10), ("mit", 12)]
    assert {n.label for n in found[1].notices} == {"apache"} and all(n.edits for n in found[1].notices)
    assert [(n.label, n.edits, n.basic) for n in found[2].notices] == [("gpl", 2, False)]
    assert found[3].notices == [] and (found[4].n_words, found[4].notices) == (0, [])


def test_the_telling_word_of_a_licence_bears_no_edits(spark):
    texts = ["Licensed under the Apple License", "Cache License", "licensed undr the Apache licence", "apache licence"]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {n.label for n in r.notices} for r in found} == {0: set(), 1: set(), 2: {"apache"}, 3: {"apache"}}


def test_blank_texts_come_no_more_often_than_others(spark):
    rows = [(k, "word " * 20 if k % 3 else " ", "small") for k in range(60)] + [(100 + k, "word " * 500, "large") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mixing.mix(mixing.plan_mix(docs)).collect()}
    assert max(copies.values()) == 2 and copies[1] == 2


def test_other_licences_are_no_edits_of_mit(spark):
    texts = [f"Released under the {name} license." for name in ("BSD", "GPL", "ISC", "permit")]
    texts += ["Relesed under the MIT licence.", "released undr teh MIT license", "Relesed undr teh MIT licence"]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(n.label, n.edits) for n in r.notices if not n.basic] for r in found} == {
        0: [], 1: [], 2: [], 3: [], 4: [("mit", 2)], 5: [("mit", 3)], 6: []}


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 50)
    draw = np.random.default_rng(5)
    vectors = {k: draw.normal(size=6).round(1).tolist() for k in range(200)}
    vectors |= {k: [0.0] * 6 for k in (10, 11)} | {20: vectors[30]}
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {k: np.floor(np.float32(v).astype(float) * 256).astype(int) for k, v in vectors.items()}
    expected = set()
    for query in range(0, 200, 10):
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_k(table, F.col("vec_id") % 10 == 0).collect()} == expected


def test_a_repeated_vector_takes_two_ranks(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.25, 0.0]), (4, [0.5, 0.0]), (4, [0.5, 0.0])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                        F.col("vec_id").isin(0, 4), k=4).collect()
    assert sorted(tuple(r) for r in found if r.query_id == 0) == [
        (0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 4, 32768), (0, 4, 4, 32768)]
    assert sorted((r.rank, r.vec_id) for r in found if r.query_id == 4) == [
        (1, 0), (1, 0), (2, 1), (2, 1), (3, 1), (3, 1), (4, 4), (4, 4)]


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    kinds = {"aa": ["kala", "lamu", "maka", "uulak"], "bb": ["stri", "prost", "trisp", "éprit"]}
    rows = [(k, " ".join(draw.choices(kinds[lang], k=12)), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    table = spark.createDataFrame([*rows, (98, None, "aa"), (99, "12 !", None)], "doc_id long, text string, lang string")
    profiles = language.learn(table.where("doc_id < 30"))
    found = {r.doc_id: r for r in language.identify(table, profiles).collect()}
    assert all(found[k].lang == lang for k, _, lang in rows)
    assert (found[98].lang, found[98].score, found[99].lang) == ("und", 0.0, "und")


def test_toxic_words_are_learnt_from_confirmed_examples(spark):
    draw = random.Random(4)
    toxic = [k % 5 == 0 for k in range(600)]
    # Made-up insults: "grumf" and its compounds.
    texts = [invented(draw, 40) + (f" Grumf{draw.choice(['', 'ed', 'ling'])}!" if bad else "") for bad in toxic]
    table = spark.createDataFrame([*enumerate(texts), (600, None), (601, "")], "doc_id long, text string")
    # Half of the toxic texts are confirmed, the others are unlabelled.
    labels = spark.createDataFrame([(k, int(bad and k % 2 == 0)) for k, bad in enumerate(toxic) if k < 400], "doc_id long, toxic int")
    model = toxicity.train(table, labels, prior=0.2)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(table, model).collect()}
    assert all(scores[k] >= toxicity.THRESHOLD for k in range(400, 600) if toxic[k])
    assert sum(scores[k] >= toxicity.THRESHOLD for k in range(400, 600) if not toxic[k]) <= 8
    assert 0 <= scores[600] == scores[601] < 0.5
    none = toxicity.train(table, labels.where("toxic = 0"))
    assert toxicity.toxicity(table, none).where("score >= 0.5").count() == 0


def test_toxic_words_tell_in_texts_without_spaces(spark):
    draw = random.Random(6)
    # Made-up sentences of Chinese characters; the pair at the end stands for an insult.
    texts = ["".join(draw.choices("天地人山水火木金土日月星", k=60)) + ("鬼怪" if k % 4 == 0 else "") for k in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(table, toxicity.train(table, labels)).collect()}
    assert min(scores[k] for k in range(300, 400, 4)) > max(scores[k] for k in range(300, 400) if k % 4)


STORY = "<p>Some sentence of the story &amp; more goes on here for a while.</p>"
SAID = "Some sentence of the story & more goes on here for a while."


@pytest.mark.parametrize(("page", "text"), [
    (f"<body><nav><a href=a>Home</a></nav><article><h1>The title</h1>{STORY}</article><footer>&copy; x</footer></body>", f"The title {SAID}"),
    (f"<body><div class='ad'>Buy this now, it is cheap.</div><div id=content>{STORY}<script>'</p>'</script>{STORY}</div>", f"{SAID} {SAID}"),
    (f"<main>{STORY}</main><section class='comments'><h2>Comments</h2><p>Nice one.</p></section>", SAID),
    ("no tags &lt; at all", "no tags < at all"), ("", ""), (None, ""), ("<p", ""),
    # Made-up tags with stray quotes, as careless pages have them.
    (f"<article><p><a title='Don't miss'>One</a> two.</p>{STORY}<p>It's three.</p></article>", f"One two. {SAID} It's three."),
    (f"<article><p><img alt=Bob's photo>One two.</p>{STORY}</article>", f"One two. {SAID}"),
    (f"<article><p><a title = 'a > b' href=x?y='z>One</a> two.</p>{STORY}</article>", f"One two. {SAID}"),
    (f"<article><p>Since <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></semantics></math> holds.</p>{STORY}</article>",
     f"Since x=2 holds. {SAID}"),
    # Elements that were left open hide nothing, nor do stray end tags.
    (f"<article>{STORY}<button>More{STORY}</article>", f"{SAID} More {SAID}"),
    (f"<article>{STORY}<video src=a>{STORY}</section></article><form><button>Send</button></form>", f"{SAID} {SAID}"),
    (f"<article>{STORY}<video>No video.</video>{STORY}</article>", f"{SAID} {SAID}"),
    (f"<article>{STORY}<p>Take <math><mi>x</mi></p>{STORY}</article><nav><a href=a>Home</a></nav>", f"{SAID} Take x {SAID}"),
])
def test_main_text(spark, page, text):
    found = main_text.main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string"))
    assert [tuple(r) for r in found.collect()] == [(1, "u", text)]


def test_marginals_equal_the_sum_over_all_labellings():
    from itertools import product
    model = main_text.Model(main_text.labelled_pages(100))
    blocks, _ = main_text.parse(f"<body><nav>x</nav><div>{STORY}</div></body>")
    totals, whole = [0.0] * len(blocks), 0.0
    for kinds in product(range(3), repeat=len(blocks)):
        chance = model.first[kinds[0]]
        for k, block in enumerate(blocks):
            if k:
                chance *= model.step[kinds[block.parent]][kinds[k]]
            for name in main_text.evidence(block):
                chance *= model.chance.get(name, [1, 1, 1])[kinds[k]]
        whole += chance
        totals = [t + chance * (kind == main_text.CONTENT) for t, kind in zip(totals, kinds, strict=True)]
    assert model.marginals(blocks) == pytest.approx([t / whole for t in totals])


def test_empty_tables(nothing, spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (near_duplicates.near_duplicates(nothing), near_duplicates.drop_near_duplicates(nothing),
                  exact_duplicates.exact_duplicates(nothing), exact_duplicates.drop_exact_duplicates(nothing),
                  repeated_passages.remove_repeated_passages(nothing), packing.pack(nothing), mixing.take_mix(nothing),
                  mixing.mix(mixing.plan_mix(nothing)), licenses.find_notices(nothing), top_k.top_k(vectors, F.lit(True)),
                  language.identify(nothing, language.learn(nothing)), toxicity.drop_toxic(nothing, labels, nothing),
                  main_text.main_text(pages)):
        assert found.count() == 0


def test_a_page_of_open_and_stray_tags_takes_seconds():
    start = time.monotonic()
    blocks, _ = main_text.parse("<div><b></i></section><canvas>x" * 50_000)
    assert len(blocks) == 50_001 and time.monotonic() - start < 20
