"""Text normalisation for names and search terms."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _accent_folding_table() -> tuple[str, str, str]:
    """Derive a one-to-one folding table from Unicode data.

    For every character of the Basic Multilingual Plane whose canonical
    decomposition, with combining marks removed, is a single different
    character, map it to that character; combining marks themselves map to
    nothing.  ``translate`` with this table equals decomposition plus mark
    removal for all such characters, and runs inside the JVM.
    """
    src, dst, drop = [], [], []
    for cp in range(0x00A0, min(sys.maxunicode, 0xFFFF) + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch) or unicodedata.category(ch) == "Mn":
            drop.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst), "".join(drop)


_FOLD_FROM, _FOLD_TO, _FOLD_DROP = _accent_folding_table()


def fold_accents(c) -> Column:
    """Canonical decomposition followed by removal of combining marks."""
    return F.translate(_col(c), _FOLD_FROM + _FOLD_DROP, _FOLD_TO)


def fold_accents_upper(c) -> Column:
    """Accent- and case-insensitive form of a text: fold accents, then upper-case."""
    return F.upper(fold_accents(c))


def fold_accents_upper_py(text: str) -> str:
    """Python twin of :func:`fold_accents_upper` for parameters such as search terms."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(x for x in decomposed if not unicodedata.combining(x)).upper()


def squeeze_upper(c) -> Column:
    """Trim, collapse inner white-space runs into one space, upper-case.

    Accents are kept.  Used to compare person and trade names written with
    odd spacing or case.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+\z", "")
    return F.upper(F.regexp_replace(trimmed, r"\s+", " "))


def is_blank(c) -> Column:
    """Not null, but empty or made only of spaces, tabs, carriage returns,
    line feeds and no-break spaces."""
    return _col(c).isNotNull() & _col(c).rlike("^[ \\t\\r\\n\\u00A0]*\\z")
