"""The text jobs and the document pipeline over a small folder of tables,
against plain Python. All texts, labels and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tallyspark.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def invented(draw, words, letters="abcdeé"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    out = {}
    for k in range(400):
        text = invented(draw, draw.randint(20, 90), "abcdeé" if k % 2 else "klmnop")
        # "grumf" stands for an insult.
        out[k] = f"{text} grumf {invented(draw, 3)}" if k % 5 == 0 else text
    passage = invented(draw, 50)
    for k in range(1, 9):
        out[400 + k] = out[k]
        words = out[k + 10].split()
        out[410 + k] = " ".join([*words, "added"])
        out[420 + k] = f"{invented(draw, 9)} {passage} {invented(draw, 9)}"
    out |= {430: None, 431: "", 432: " \t", 433: "The MIT License. Or CC-BY; the Apache  license, mit license",
            434: "GNU General Public License", 435: "123 !", 436: invented(draw, 3000)}
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, None if k % 50 == 7 else "aa" if k % 2 else "bb", f"s{k % 3}" if k % 11 else None, len(t or ""))
            for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3) \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(400)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    draw = random.Random(5)
    vectors = [(k, [draw.gauss(0, 1) for _ in range(4)]) for k in range(120)]
    vectors += [(120, None), (121, [1.0, None, 0.0, 0.0]), (122, [math.nan, 1.0, 1.0, 1.0]), (123, vectors[50][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    said = "<p>Some sentence of the story goes on here for a while, caf&eacute;.</p>"
    spark.createDataFrame([(1, "u", f"<body><nav><a href=a>Home</a></nav><article>{said}</article></body>"), (2, None, None)],
                          "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_license_notices(spark, folder, texts):
    for r in queries.license_notices(spark, folder).collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = WORDS.findall(low)
        hits = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                if words[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_nearest_vectors(spark, folder):
    vectors = {r[0]: [math.floor(256 * x) for x in r[1]] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    expected = set()
    for query in (v for v in vectors if v % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], vectors[v])), v) for v in vectors if v != query)
        expected |= {(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:5], 1)}
    found = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_page_texts(spark, folder):
    said = "Some sentence of the story goes on here for a while, café."
    assert {tuple(r) for r in queries.page_texts(spark, folder).collect()} == {(1, "u", said, len(said)), (2, None, "", 0)}


def test_scores_and_languages_of_held_out_documents(spark, folder, texts):
    found = queries.toxic_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.held_out == (remainder(r.doc_id, 3) == 1) and r.predicted == int(r.score >= 0.7) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == int(r.doc_id % 5 == 0) for r in held) >= 0.95 * len(held)
    found = queries.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {430, 431, 432, 435}
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in found if r.doc_id < 400)


def test_source_mix(spark, folder, texts):
    sizes = {k: len(SPACED.findall(t or "")) for k, t in texts.items()}
    source = {k: f"s{k % 3}" if k % 11 else None for k in texts}
    of = Counter()
    for k, size in sizes.items():
        of[source[k]] += size
    weights = dict(zip(sorted(of, key=lambda s: (s is None, s)), (3, 1, 2, 3)))
    target, open_, left = {}, set(of), 1.5 * sum(of.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * of[s]}
        target |= {s: 2 * of[s] if over else share[s] for s in over or open_}
        left -= sum(2 * of[s] for s in over)
        open_ -= over or open_
    found, taken = queries.source_mix(spark, folder).collect(), Counter()
    assert sorted((r.doc_id, r.size, r.source_size) for r in found) == [(k, sizes[k], of[source[k]]) for k in sorted(texts)]
    for r in found:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size and math.isclose(r.target, target[source[r.doc_id]])
    assert all(abs(taken[s] - target[s]) <= max(sizes[k] for k in texts if source[k] == s) for s in of)


def test_unrepeated_words(spark, folder, texts):
    words = {k: SPACED.findall(t or "") for k, t in texts.items()}
    times = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for r in queries.unrepeated_words(spark, folder).collect():
        mine = words[r.doc_id]
        gone = {i + j for i in range(len(mine) - 34) if times[tuple(mine[i : i + 35])] > 1 for j in range(35)}
        kept = " ".join(w for i, w in enumerate(mine) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(mine), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_groups_and_shards(spark, folder, texts):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[t or ""].append(k)
    digest = {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in texts.items()}
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, folder).collect()} == {
        (k, max(group), len(group), k == max(group), digest[k]) for group in groups.values() for k in group}
    classes = {r.doc_id: r.class_id for r in queries.near_duplicate_classes(spark, folder).collect()}
    assert sorted(classes) == sorted(texts) and all(classes[400 + k] == classes[k] for k in range(1, 9))
    slots, sizes = defaultdict(list), Counter()
    for r in queries.document_shards(spark, folder).collect():
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline(spark, folder, texts):
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = kept.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns, name
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    safe, single, apart = left
    toxic = {k for k in range(400) if k % 5 == 0}
    assert len(safe & toxic) <= 4 and len(set(texts) - safe - toxic) <= 8
    assert len(single) == len({texts[k] or "" for k in safe}) and apart <= single
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    assert ids <= apart and len(ids) > 0.5 * len(apart)
    filled = Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024 and all(len(r.ids) == 4 * r.length for r in pieces)
