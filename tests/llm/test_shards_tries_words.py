"""Shards, prefix tries and spelling variants against brute-force versions, on small
tables made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import prefix_trie, sharding, spelling

DOCUMENTS = "doc_id long, text string, source string, lang string, shard int, key1 string"


def prefix_table(turns, idle=()):
    """The expected trie, from lists of (role, text) by conversation."""
    members = defaultdict(list)
    turns = turns | {c: [] for c in idle if c not in turns}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    out, below = [], defaultdict(list)
    for prefix in sorted(members, key=len, reverse=True):
        here = (len(members[prefix]) - 1) * (len(prefix[-1][1].split()) if prefix else 0)
        leaves = sum(x[0] for x in below[prefix]) or 1
        saved = here + sum(x[1] for x in below[prefix])
        if prefix:
            below[prefix[:-1]].append((leaves, saved))
        ends = sorted(c for c in members[prefix] if len(turns[c]) == len(prefix))
        out.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None,
                    len(members[prefix]), len(below[prefix]), leaves, saved,
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("block", [2, 1024])
def test_trie_equals_written_out_prefixes(spark, block):
    draw = random.Random(5)
    # Turns made up for the test; few words, so that conversations share beginnings.
    turns = {c: [(draw.choice(["user", ""]), draw.choice(["hello there", "a b  c", ""])) for _ in range(draw.randint(1, 7))]
             for c in range(60)}
    turns[100] = turns[3]
    turns[5000] = turns[3] + [("user", f"turn {k}") for k in range(20)]
    turns[9000] = turns[5000][:-1]
    rows = [(c, k, r or None, t or None, 1) for c, said in turns.items() for k, (r, t) in enumerate(said)]
    rows.append((None, 1, "user", "no conversation", 1))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(3,), (777,), (778,), (None,)], "conv_id long")
    assert Counter(map(tuple, prefix_trie.prefix_trie(table, ids, block).collect())) == prefix_table(turns, (777, 778))


def test_trie_of_odd_tables(spark):
    kind = "conv_id long, turn long, role string, text string"
    nothing = spark.createDataFrame([], kind)
    assert prefix_trie.prefix_trie(nothing).count() == 0
    alone = prefix_trie.prefix_trie(nothing, spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(4, 0, None, 1, 0, 1, 0)]
    # A missing number comes first; a repeated row is a turn of its own.
    rows = [(1, 2, "a", "x"), (1, None, "b", "y"), (1, 2, "a", "x"), (2, 1, "b", "y"), (2, 5, "a", "x"), (2, 9, "a", "x")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, kind)).collect()
    assert Counter(map(tuple, found)) == prefix_table({c: [("b", "y"), ("a", "x"), ("a", "x")] for c in (1, 2)})


def test_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64)
    table = prefix_trie.SlotTable(np.unique(keys))
    assert (np.sort(table.slots(np.unique(keys))) == np.arange(len(np.unique(keys)))).all()


def test_variants_equal_all_pairs_of_words(spark):
    draw = random.Random(7)
    base = ["".join(draw.choices("abcdefgéÿ", k=draw.randint(7, 10))) for _ in range(25)]
    texts = []
    for word in base:
        texts += [word] * draw.choice([2, 30, 400])
        for _ in range(12):
            at, letter = draw.randrange(len(word)), draw.choice("abé")
            texts += [draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:],
                                   word[:at] + letter + word[at + 1 :]])] * draw.choice([1, 2, 3, 35])
    texts += ["aaaaaaaa", "AAAAAAAA", "aaaaaaaaa", "aaaaaaaaa", "Éabcdef", "éabcdef", "Éabcdef", "éabcdef"]
    texts += ["gggggggg"] * 400 + ["ggggggga"] * 35 + ["ggggggaa"] * 2  # forms that lead on to others
    draw.shuffle(texts)
    rows = [(k, " 1".join(texts[k::40]), "x") for k in range(40)] + [(None, None, None), (1, "", "x"), (1, "short", "x")]
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(
        spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()}

    counts = Counter("".join(c.lower() if c.isascii() else c for c in x) for x in texts)
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    around = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {w: min(around[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: x if x and counts[x] >= 10 * counts[w] else None for w, x in form.items()}
    expected = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, counts[w], len(around[w]), counts[form[w]] if form[w] else None)
    assert found == expected
    assert any(e[0] and e[0] != e[1] for e in expected.values())


def test_long_texts_are_cut_between_words():
    text = "abcdefgh " * 50 + "é" * 100 + " end"
    parts = list(spelling.pieces(text, 30))
    assert "".join(parts) == text and len(parts) > 10
    assert sum(("é" * 100) in part for part in parts) == 1
    assert all(not part[0].isalpha() for part in parts[1:])


def test_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0


def dealt(spark, rows, **how):
    found = sharding.shard(spark.createDataFrame(rows, DOCUMENTS).repartition(3), **how).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return found


def test_shards_are_even_and_keep_equal_texts_together(spark):
    draw = random.Random(2)
    rows = [(k, "x" * draw.randint(0, 300) + str(k % 900), f"s{k % 7}" if k % 11 else None, "en", 1, "c") for k in range(4000)]
    rows += [(5000 + k, "copy " * 40, f"s{k % 3}", None, 1, "c") for k in range(300)] + [rows[0], (None, None, None, None, 1, "")]
    found = dealt(spark, rows, shards=8)
    sizes, homes = Counter(), defaultdict(set)
    text = {r[0]: r[1] or "" for r in rows}
    for row in found:
        assert row.size == len(text[row.doc_id].encode()) + 1
        sizes[row.shard] += row.size
        homes[text[row.doc_id]].add(row.shard)
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(len(x) == 1 for x in homes.values())


def test_a_text_that_outgrows_a_shard_is_spread(spark):
    rows = [(k, "same text", None, None, 1, "c") for k in range(3000)] + [(9000 + k, f"other {k}", "s", "en", 1, "c") for k in range(3000)]
    sizes = Counter()
    for row in dealt(spark, rows, shards=4):
        sizes[row.shard] += row.size
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_shards_by_target_size_and_of_odd_tables(spark):
    rows = [(k, "word " * 20, "s", "en", 1, "c") for k in range(99)] + [(99, None, None, None, None, None)]
    total = 99 * 101 + 1
    assert len({r.shard for r in dealt(spark, rows, target_bytes=total / 4.5)}) == 5
    assert dealt(spark, [], shards=8) == []
    assert {r.shard for r in dealt(spark, rows[-1:], shards=8)} <= set(range(8))
    huge = [(1, "y" * 100_000, "s", "en", 1, "c"), *rows]
    assert len({r.shard for r in dealt(spark, huge, shards=3)}) == 3


def test_cells_are_cut_along_their_widest_dimension(spark):
    rows = [(k, f"{k:08d}", f"s{k % 2}", "en", 1, "c") for k in range(20_000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = sharding.shard(docs, shards=2, metadata=[F.substring("source", 2, 1)]).join(docs.select("doc_id", "source"), "doc_id")
    assert found.select("shard", "source").distinct().count() == 2
