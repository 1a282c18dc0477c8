"""Text and number expressions: white space, ASCII folding, plain numbers."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space including the no-break space and other Unicode space separators.
WS_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent. No 'inf', 'nan', thousands separators or leading point.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Replace every run of white space by one space, then trim."""
    return trim_ws(F.regexp_replace(col(c), rf"{WS_CLASS}+", " "))


def plain_number(c: str | Column) -> Column:
    """The text read as a plain decimal number, else NULL (never raises)."""
    c = col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_number(c: str | Column) -> Column:
    """True when the double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Pairs (character, base letter) for every BMP character whose canonical
    decomposition is one base character followed by combining marks, plus the
    Vietnamese letters đ/Đ, which have no decomposition."""
    src, dst = ["đ", "Đ"], ["d", "D"]
    for cp in range(0xC0, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2 or nfd == ch:
            continue
        base, marks = nfd[0], nfd[1:]
        if all(unicodedata.category(m).startswith("M") for m in marks):
            if not unicodedata.category(base).startswith("M"):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def fold_marks(c: str | Column) -> Column:
    """Canonical decomposition with the combining marks removed: accented
    letters become their base letter, đ/Đ become d/D. Works on precomposed
    and on already decomposed input alike."""
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(col(c), src, dst), r"\p{M}+", "")

