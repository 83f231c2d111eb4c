"""Registration-number check digits (modulo 11)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first and second check digit over the 12 (then 13) digits of
# root number plus establishment number, as the registry defines them.
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def _weighted_sum(digit_texts: Column, weights: list[int]) -> Column:
    """Sum of digit times weight over an array of one-character texts, as one
    compact array expression (no per-digit copies of the input)."""
    products = F.zip_with(digit_texts, F.array(*[F.lit(w) for w in weights]), lambda d, w: d.cast("int") * w)
    return F.aggregate(products, F.lit(0), lambda acc, x: acc + x)


def _digit(total: Column) -> Column:
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def with_expected_check_digits(df, basico: str, ordem: str, out: str = "dv_esperado"):
    """Add ``out``: the two expected check digits as text, or null when the
    number is malformed (root not 8 digits or establishment number not 4)."""
    well_formed = F.col(basico).rlike("^[0-9]{8}\\z") & F.col(ordem).rlike("^[0-9]{4}\\z")
    number = F.concat(F.col(basico), F.col(ordem))
    staged = df.withColumn("_dv_digitos", F.when(well_formed, F.slice(F.split(number, ""), 1, 12)))
    staged = staged.withColumn("_dv1", _digit(_weighted_sum(F.col("_dv_digitos"), FIRST_DIGIT_WEIGHTS)))
    staged = staged.withColumn(
        "_dv2",
        _digit(
            _weighted_sum(F.concat(F.col("_dv_digitos"), F.array(F.col("_dv1").cast("string"))), SECOND_DIGIT_WEIGHTS)
        ),
    )
    return staged.withColumn(out, F.concat(F.col("_dv1").cast("string"), F.col("_dv2").cast("string"))).drop(
        "_dv_digitos", "_dv1", "_dv2"
    )
