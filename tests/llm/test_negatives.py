"""Mining of hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from propcast.llm import negatives
from propcast.llm.negatives import Codes, hard_negatives, rotations


def expected(rows, anchors):
    """All rows of the result, by scoring every pair."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], float)).astype(int)
    out = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(ids[a], ids[p], r + 1, ids[i], score[p], score[i]) for r, i in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"SHARD_ROWS": 150, "PART_ANCHORS": 7}])
def test_negatives_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = [(i, ((centres[i % 6] + rng.normal(size=20)) / 6).tolist(), i % 5) for i in range(700)]
    rows += [(i, rows[3][1], i % 3) for i in range(700, 900)]  # one vector many times
    rows += [(900, [0.0] * 20, 1), (902, rows[5][1], 77)]  # no length; a label of its own
    odd = [(None, rows[0][1], 1), (1001, rows[0][1], None), (1002, None, 1), (1004, [float("nan")] * 20, 1), (1005, [None] * 20, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS score", "2 AS id")
    got = hard_negatives(frame, frame.where("vec_id % 20 = 0 OR vec_id = 902"))
    want = expected(rows, [*range(0, 901, 20), 902])
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500
    assert hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_codes_leave_few_rows_to_score():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-100, 100, (5000, 64))
    codes, query = Codes(vectors, rotations(64)), vectors[7].astype(float)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(len(rows))
            return np.asarray(self)[rows]

    codes.vectors = vectors.view(Counted)
    rows, score = codes.best(query, codes.bounds(query), np.arange(5000), np.arange(5000), 5, -np.inf, np.inf)
    assert rows.tolist() == np.argsort(-(vectors @ vectors[7]), kind="stable")[:5].tolist()
    assert scored[0] < 500
