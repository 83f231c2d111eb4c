"""Normalisation of establishment contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_email(c) -> Column:
    """Lower-cased address without surrounding white space or trailing ``;``.

    Kept only when it has no white space, exactly one ``@`` with text before
    it, and a domain holding a ``.`` that is neither its first nor last
    character; otherwise null.
    """
    text = F.lower(F.regexp_replace(_col(c), r"^\s+|[\s;]+\z", ""))
    domain = F.substring_index(text, "@", -1)
    valid = text.rlike(r"^[^@\s]+@[^@\s]+\z") & domain.rlike(r"^.+[.].+\z")
    return F.when(valid, text)


def clean_phone(ddd, numero) -> Column:
    """Area code followed by number: two-digit code and an 8- or 9-digit
    number that is not all zeros, else null."""
    d, n = _col(ddd), _col(numero)
    ok = d.rlike("^[0-9]{2}\\z") & n.rlike("^[0-9]{8,9}\\z") & ~n.rlike("^0+\\z")
    return F.when(ok, F.concat(d, n))


def clean_cep(c) -> Column:
    """Postal code of 1 to 8 digits left-padded to 8; null for anything else
    or for ``00000000``."""
    text = _col(c)
    padded = F.lpad(text, 8, "0")
    return F.when(text.rlike("^[0-9]{1,8}\\z") & (padded != F.lit("00000000")), padded)
