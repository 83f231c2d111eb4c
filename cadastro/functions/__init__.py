"""Column expressions: parsing, text normalisation, check digits, contacts.

Every function takes and returns a ``pyspark.sql.Column`` built only from
Spark's own expressions, so it stays inside whole-stage code generation.
"""

from cadastro.functions.parse import (
    compact_date,
    compact_date_class,
    decimal_comma_double,
    format_thousands,
    strip_surrounding_space,
)
from cadastro.functions.text import fold_accents_upper, squeeze_upper

__all__ = [
    "compact_date",
    "compact_date_class",
    "decimal_comma_double",
    "format_thousands",
    "strip_surrounding_space",
    "fold_accents_upper",
    "squeeze_upper",
]
