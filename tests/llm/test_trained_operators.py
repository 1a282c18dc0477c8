"""Vector search, text selection and chat formatting. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propcast.llm import neighbours
from propcast.llm.neighbours import nearest_vectors
from propcast.llm.quality import kth_largest, resampled
from propcast.llm.threads import conversation_digests, formatted_threads, turns_of
from propcast.operators.components import components
from propcast.operators.components import components


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert got == {i: 1 for i in range(2, 201)} | {1000 + i: 1000 for i in range(1, 50)}


@pytest.mark.parametrize("limits", [{}, {"SHARD_ROWS": 200, "PART_QUERIES": 7}])
def test_nearest_vectors_finds_the_true_neighbours(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(2).normal(size=(600, 16)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(600, vectors[20]), (601, None), (602, [0.0] * 16)]
    rows += [(603, [None] * 16), (604, [float("nan")] * 16), (None, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    own, hits = np.array([*vectors, vectors[20]]), 0
    for i, ids in found.items():
        scores = own @ own[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & set(ids))
    assert len(found) == 31 and hits >= 0.9 * 31 * 20
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_resampling_keeps_good_text_it_has_not_seen(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioustrnl"), 5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = [("xqzzx" if bad and j % 10 == 0 else w) for j, w in enumerate(rng.choice(words, 120))]
        docs.append((i, " ".join(text), bad))
        if i % 2 or i % 8 == 0:
            labels.append((i, 1, int(bad)))
    docs.append((999, None, False))
    frame = spark.createDataFrame(docs, "doc_id long, text string, bad boolean")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows, least = resampled(frame, labels)
    kept = rows.where(F.col("key") >= least).select("row.*").toPandas()
    assert list(kept.columns) == frame.columns
    assert (~kept.bad).sum() >= 0.98 * 451 and kept.bad.sum() <= 0.05 * 150
    rows, least = resampled(frame, labels.limit(0))
    assert rows.where(F.col("key") >= least).count() == 601


def test_kth_largest_with_ties(spark):
    values = [1.0] * 5 + [2.0] * 3 + [7.5, -3.0]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert [kth_largest(frame, "x", k) for k in (1, 2, 4, 5, 9, 10)] == [7.5, 2.0, 2.0, 1.0, 1.0, -3.0]


def test_threads_follow_the_best_branch(spark):
    rows = [
        (1, 1, None, "user", "hi", 0.0),
        (1, 2, 1, "assistant", "bad", -1.0),
        (1, 3, 1, "assistant", "good", 1.0),
        (1, 4, 3, "user", "thanks", None),
    ]
    frame = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"
    )
    best = formatted_threads(frame).select("leaf", turns_of(F.col("formatted")).alias("turns")).collect()
    assert [(r.leaf, [t.text for t in r.turns]) for r in best] == [(4, ["hi", "good", "thanks"])]
    assert formatted_threads(frame, keep=5).count() == 2


def test_control_strings_in_texts_come_back_unchanged(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> <\\\\| <|", None, "", "👍 é"]
    rows = [(1, i, "assistant", t) for i, t in enumerate(odd)] + [(None, None, None, "x")]
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = got.where("conv_id = 1").first()
    said = "".join(t or "" for t in odd)
    whole = "".join(f"assistant\n{t or ''}\n" for t in odd)
    want = spark.range(1).select(F.sha2(F.lit(said), 256), F.sha2(F.lit(whole), 256)).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256, row.turns_sha256) == (5, len(said), want[0], want[1])
    assert got.count() == 2


def test_replies_in_a_circle_begin_at_the_smallest_message(spark):
    links = [(1, 5, 7), (1, 6, 5), (1, 7, 6), (1, 8, 6), (2, 1, 1), (3, 1, None), (3, 2, 1), (3, 4, 3), (3, 3, 4)]
    rows = [(t, m, p, "user", f"m{m}", 1.0, "x", 0) for t, m, p in links]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double, tree string, up long"
    frame = spark.createDataFrame(rows, schema)
    got = formatted_threads(frame, keep=9).select("tree_id", turns_of(F.col("formatted")).alias("turns")).collect()
    told = {(r.tree_id, " ".join(t.text for t in r.turns)) for r in got}
    assert told == {(1, "m5 m6 m7"), (1, "m5 m6 m8"), (2, "m1"), (3, "m1 m2"), (3, "m3 m4")}
    assert formatted_threads(frame.limit(0)).isEmpty()
