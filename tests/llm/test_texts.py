"""Operators on texts, compared with brute force over small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propcast.llm import jaccard, mixing, search, tokenfile
from propcast.llm.jaccard import joined, similar_texts
from propcast.llm.mixing import hypergeometric, mixed
from propcast.llm.packing import packed_sequences, sum_of_squares
from propcast.llm.private import masked, personal_spans
from propcast.llm.repeats import without_repeats
from propcast.llm.search import similar_by_words
from propcast.llm.tokenfile import read_tokens, write_tokens
from propcast.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 977}" for i in range(3000))
BASE = " ".join(f"term{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "One",
    "a b c d e f g h i j k l m n o p",
    "A b c d e f g h i j k l m n o p",
    "x a b c d e f g h i j k l m n o p y",
    BASE,
    BASE + " more",
    BASE.replace("term30 ", ""),
    BASE,
    LONG,
    LONG + " tail",
    "é ñ “quoted” it's <|endoftext|> 日本語 \n\nb",
]
SCHEMA = "doc_id long, text string, source string, block long, key string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like some that the operators use inside."""
    rows = [(i * 7, t, ("b", "a", None)[i % 3], i, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(frame):
    return {r.doc_id: r.text or "" for r in frame.collect()}


def test_similar_texts_equals_brute_force(docs):
    sets = {}
    for i, text in texts(docs).items():
        words = WORD.findall(text.lower())
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, 4, 85).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(root) - 3


def test_similar_texts_of_different_bands_and_partitions(spark):
    words = "transform(sequence(1, 18 + id div 60), j -> concat('t', id % 60, 'w', j))"
    frame = spark.range(0, 120, 1, 2).selectExpr("id AS doc_id", f"array_join({words}, ' ') AS text")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_texts(frame).collect()}
    assert got == {(i, 14 + i // 60, i % 60) for i in range(120)}


def test_large_families_fall_apart_where_texts_are_not_close(spark, monkeypatch):
    """Neighbours in the chain have candidate keys in common but are far from similar; each tenth text has near copies."""
    rows = [(i, " ".join(f"w{j}" for j in range(10 * i, 10 * i + 100))) for i in range(60)]
    copies = [(100 + 3 * i + k, f"{text} {'more ' * k}") for i, text in rows[::10] for k in range(3)]
    chain = spark.createDataFrame(rows + copies, "doc_id long, text string")
    near = {tuple(r) for r in jaccard._close_texts(chain, 4, 85, 4).collect()}
    assert near and all(100 + 3 * a <= b < 103 + 3 * a or b - a < 3 for a, b in near)
    whole = {tuple(r) for r in similar_texts(chain, 4, 85).collect()}
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 3)
    assert {tuple(r) for r in similar_texts(chain, 4, 85).collect()} == whole
    assert {r[2] for r in whole if r[0] >= 100} == {0, 10, 20, 30, 40, 50}


def test_copies_of_a_text_do_not_meet_in_every_bucket(spark):
    words = "transform(sequence(1, 200), j -> concat('w', j + 1000 * (id % 2)))"
    copies = spark.range(0, 400, 1, 8).selectExpr("id AS doc_id", f"array_join({words}, ' ') AS text")
    assert jaccard._met(copies, 4, 85, 50).count() == 0
    assert {(r.doc_id, r.component_id) for r in similar_texts(copies, 4, 85).collect()} == {(i, i % 2) for i in range(400)}


def test_joined_pairs_keep_all_connections():
    rng = np.random.default_rng(7)
    for n in (0, 1, 30, 400):
        a, b = rng.integers(0, n + 5, (2, n))
        least = {x: x for x in range(n + 5)}
        for _ in range(n + 5):
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                least[x] = least[y] = min(least[x], least[y])
        low, high = joined(a, b)
        assert dict(zip(high.tolist(), low.tolist(), strict=True)) == {x: y for x, y in least.items() if x != y}
        assert len(high) == len(set(high.tolist()))


def test_without_repeats_equals_brute_force(docs):
    words = {i: WORD.findall(t) for i, t in texts(docs).items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert set(got) == set(words)
    for i, own in words.items():
        keep = [True] * len(own)
        for j in range(len(own) - 12):
            if first[tuple(own[j : j + 13])] < i:
                keep[j : j + 13] = [False] * 13
        assert (got[i].n_words, got[i].n_removed) == (len(own), keep.count(False))
        assert got[i].text == " ".join(w for w, k in zip(own, keep, strict=True) if k)


def test_packed_pieces_are_the_texts_and_fill_sequences(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packed_sequences(docs, path).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts(docs).items():
        ids, done = [*tokenizer.encode(text, add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r.piece):
            part = ids[done : done + r.length]
            assert r.start == done and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            done += r.length
        assert done == len(ids)
    for parts in places.values():
        done = 0
        for offset, length in sorted(parts):
            assert offset == done
            done += length
        assert done <= 1024


def test_a_new_sequence_begins_only_for_what_fits_nowhere():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(0, 200))]
        bins, offsets = sum_of_squares(sizes, 100)
        filled = []
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            if bins[i] == len(filled):
                assert all(f + sizes[i] > 100 for f in filled)
                filled.append(0)
            assert offsets[i] == filled[bins[i]]
            filled[bins[i]] += sizes[i]
        assert all(f <= 100 for f in filled)


@pytest.mark.parametrize("part", [1 << 24, 500])
def test_token_file_round_trip(spark, docs, monkeypatch, part):
    monkeypatch.setattr(tokenfile, "PART_TOKENS", part)
    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), fresh_dir(spark, "test")
    write_tokens(docs, out, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in read_tokens(spark, out).collect()}
    for i, text in sorted(texts(docs).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert got[i].start == start and bytes(got[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)


def test_mix_meets_its_targets(docs):
    rows = mixed(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken", "draws").collect()
    words = {i: len(WORD.findall(t)) for i, t in texts(docs).items()}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 3 * r.size
        assert r.taken == sum(d.words for d in r.draws)
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert len(rows) == len(words)
    assert all(0 <= target[s] - taken[s] < 1 for s in target)
    assert all(target[s] <= 3 * size[s] for s in target) and abs(sum(target.values()) - sum(size.values())) < 1e-6


def test_sources_share_by_weight_and_shards_hold_their_quotas(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 300)
    sizes = {"a": 2000, "b": 1000, "c": 3000, None: 100}  # weights 5, 2, 1 and 5
    rows = [(i, "w " * 10, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    got = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # The missing source stops at 300 words, and the other 5800 are shared by weights.
    target = {r.row.source: r.target for r in got}
    assert {s: round(t, 6) for s, t in target.items()} == {"a": 3625, "b": 1450, "c": 725, None: 300}
    shards = defaultdict(Counter)
    for r in got:
        for d in r.draws:
            shards[d.shard][r.row.source] += d.words
    assert sorted(shards) == list(range(32))
    for held in shards.values():
        assert 100 < sum(held.values()) < 300 and held["a"] > held["c"]


def test_hypergeometric_has_the_right_mean_and_variance(spark):
    draw = hypergeometric(F.lit(1000), F.lit(300), F.lit(400), F.rand(3))
    mean, variance = spark.range(20000).select(draw.alias("k")).agg(F.avg("k"), F.variance("k")).first()
    assert abs(mean - 120) < 0.3 and abs(variance - 50.45) < 3


def test_personal_data_is_found_and_masked(spark, nothing):
    rows = [
        (1, "mail a.b+c@mail.example.org. or 10.0.0.255 not 10.0.0.256"),
        (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 555-0100"),
        (3, None),
        (4, "@ +1 1.2.3 a@b"),
        (5, "1" * 50000 + "a" * 50000),
        (6, "a" * 500000 + "@b.c"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_spans(frame).collect()}
    assert spans == {1: [(0, 5, 27), (1, 32, 42)], 2: [(2, 5, 24), (3, 56, 73)], 3: [], 4: [], 5: [], 6: [(0, 0, 500004)]}
    out = {r.doc_id: r.text for r in masked(frame).collect()}
    assert out[1] == "mail [EMAIL]. or [IP] not 10.0.0.256" and out[3] is None and out[4] == rows[3][1]
    assert masked(nothing).columns == nothing.columns


def test_words_that_give_data_away_are_masked(spark):
    rows = [(i, f"in {chr(97 + i) * 3} wrote Zebulon x@example.org about {chr(107 + i) * 3}") for i in range(5)]
    rows += [(i, f"about wrote in number{i}") for i in range(5, 60)]
    out = {r.doc_id: r.text for r in masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0] == "in aaa wrote [TERM] [EMAIL] about kkk" and out[30] == "about wrote in number30"


def test_two_texts_are_enough_to_give_data_away(spark):
    other = lambda i: " ".join(f"n{i}x{j}" for j in range(20))
    rows = [(i, f"Zebulon {other(i)} x@example.org") for i in range(2)] + [(i, other(i)) for i in range(2, 60)]
    out = {r.doc_id: r.text for r in masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: f"[TERM] {other(i)} [EMAIL]" if i < 2 else other(i) for i in range(60)}


def test_words_that_give_data_away_are_masked_in_all_texts(spark):
    other = lambda i: " ".join(f"n{i}x{j}" for j in range(20))
    rows = [(i, f"Zebulon x@example.org {other(i)}") for i in range(5)] + [(i, other(i)) for i in range(5, 90)]
    rows.append((90, f"é {other(90)} zebulon y@example.org Zebulon"))
    out = {r.doc_id: r.text for r in masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[90] == f"é {other(90)} [TERM] [EMAIL] [TERM]" and out[50] == other(50)


def test_a_long_list_of_personal_data(spark):
    frame = spark.createDataFrame([(1, "me@example.org a " * 30000)], "doc_id long, text string")
    spans = personal_spans(frame).first().spans
    assert [s.start for s in spans if s.kind == 0] == list(range(0, 17 * 30000, 17))


@pytest.mark.parametrize("limits", [{"SHARD_BYTES": 2000, "PART_TERMS": 30}, {"BLOCK": 4}])
def test_search_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    draw = random.Random(4)
    words = {i: [f"w{int(draw.paretovariate(0.7)) % 90}" for _ in range(draw.randint(0, 60))] for i in range(400)}
    held, mean = Counter(w for own in words.values() for w in set(own)), sum(map(len, words.values())) / 400
    rarity = {w: math.log(1 + (400 - n + 0.5) / (n + 0.5)) for w, n in held.items()}

    def score(query, doc):
        norm = 1.2 * (0.25 + 0.75 * len(words[doc]) / mean)
        return sum(rarity[w] * 2.2 * n / (n + norm) for w in set(words[query]) if (n := words[doc].count(w)))

    frame = spark.createDataFrame([(i, " ".join(own)) for i, own in words.items()], "doc_id long, text string")
    got = defaultdict(list)
    for r in similar_by_words(frame, frame.where("doc_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(score(r.query_id, r.doc_id))
        got[r.query_id].append(r.score)
    for query in range(0, 400, 10):
        best = sorted((s for doc in words if (s := score(query, doc))), reverse=True)[:5]
        assert got[query] == pytest.approx(best)


def test_search_moves_each_document_once(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 1)
    monkeypatch.setattr(search, "PART_TERMS", 1)
    few, cores = similar_by_words(docs, docs, 3), spark.sparkContext.defaultParallelism
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(") == 1  # only queries are copied
    assert search.shard_count(spark, 1 << 40) == search.shard_count(spark, 1 << 50) == 2 * cores


def test_search_ranks_by_words(spark, docs):
    got = similar_by_words(docs, docs.where("doc_id = 56"), 3).orderBy("rank").collect()
    assert [r.doc_id for r in got][:2] == [56, 77] and got[0].score == got[1].score


def test_empty_tables(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for frame in (similar_texts(nothing), without_repeats(nothing), packed_sequences(nothing, path), mixed(nothing)):
        assert frame.count() == 0
    assert similar_by_words(nothing, nothing).count() == 0


def test_digest_of_a_text_without_repeats(docs):
    got = without_repeats(docs).where("doc_id = 21").select(F.sha2("text", 256)).first()[0]
    assert got == hashlib.sha256(b"one").hexdigest()
