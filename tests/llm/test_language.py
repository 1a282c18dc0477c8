"""Language identification on texts it hasn't seen. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from propcast.llm import language
from propcast.llm.language import BITS, LetterModel, identified, letter_runs, never_falling

ALPHABETS = {"xa": "abcdeio ", "xb": "rstuén ", "xc": "жзийкл ", "xd": "漢字仮名文 "}


def text(rng, lang: str, size: int) -> str:
    """Random letters in which each one is often followed by the next of its alphabet."""
    letters, at, out = ALPHABETS[lang], 0, []
    for _ in range(size):
        at = (at + 1) % len(letters) if rng.random() < 0.6 else int(rng.integers(len(letters)))
        out.append(letters[at])
    return "q" + "".join(out)


def test_unseen_texts_get_their_language(spark):
    rng = np.random.default_rng(6)
    langs = [list(ALPHABETS)[i % 4] for i in range(400)]
    rows = [(i, text(rng, x, 20 + i), x) for i, x in enumerate(langs)]
    odd = [(1000, None, "xa"), (1001, "", "xa"), (1002, "12 + 3 !", "xa"), (1003, rows[0][1] * 3000, None), (None, rows[1][1], "xb")]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "'x' AS found")
    got = {r.doc_id: r for r in identified(frame, frame.where("doc_id % 3 > 0")).collect()}
    assert len(got) == 405 and sum(got[i].lang == x for i, x in enumerate(langs) if i % 3 == 0) >= 131
    assert all(got[i].lang == "und" and got[i].score == 0 and not got[i].sure for i in (1000, 1001, 1002))
    assert (got[1003].lang, got[1003].sure, got[None].lang) == ("xa", True, "xb")
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang for r in identified(frame, frame.limit(0)).collect()} == {"und"}
    assert identified(frame.limit(0), frame).count() == 0


def test_likelihoods_of_all_letters_sum_to_one():
    (_, runs, _), = letter_runs(["the cat sat on the mat", "", "a hat that the cat has"])
    model = LetterModel(*np.unique(runs, return_counts=True))
    for context in np.unique(runs >> BITS).tolist() + [12345]:
        every = (context << BITS) + np.arange(1 << BITS)
        assert model.likelihood(every).sum() == pytest.approx(1)


def test_runs_do_not_depend_on_neighbouring_texts(monkeypatch):
    texts = ["Ab, c", "", "  DÉF!! g  ", "7", "h"]
    alone = [[r.tolist() for _, r, _ in letter_runs([x])][0] for x in texts]
    for limit in (1, 1 << 20):
        monkeypatch.setattr(language, "SLICE_CHARS", limit)
        parts = [r[a:b].tolist() for _, r, begins in letter_runs(texts) for a, b in zip(begins, begins[1:], strict=False)]
        assert parts == alone
    assert [len(x) for x in alone] == [4, 0, 6, 0, 1]


def test_shares_never_fall():
    got = never_falling(np.array([1, 3, 2, 9.0]), np.array([4, 4, 4, 9.0]))
    assert got.tolist() == [0.25, 0.625, 0.625, 1]
