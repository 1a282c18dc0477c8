"""Stages of the corpus pipeline. All rows are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays_even_if_ids_repeat(spark):
    w, x = (" ".join(f"{c}{i}" for i in range(20)) for c in "wx")
    rows = [(1, w), (1, w), (2, w), (3, x), (3, w + " more"), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(1, w), (3, x), (4, None), (None, "")]))
