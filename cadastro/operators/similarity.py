"""Similarity join of texts by weighted sets of pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.lookup import join_reference
from cadastro.operators.sequence import with_global_position
from cadastro.session import ensure_checkpoint_dir

# Pairs so near the threshold are kept, whatever the order of summation.
MARGIN = 1e-9
# A piece's code is the number of right texts that hold it, then the piece's own
# number in so many bits: codes in ascending order begin with the rarest piece.
NUMBER_BITS = 29
# Numbers of 64 bits that outline which pieces a text has.
OUTLINE = 4


def trigrams(text: Column | str) -> Column:
    """Distinct runs of three characters of a text with a space at either end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3))))


def _weight(code: Column, n: Column) -> Column:
    return F.log1p(n / F.shiftright(code, NUMBER_BITS))


def _coded(texts: DataFrame, codes: DataFrame, n: Column) -> DataFrame:
    """``texto``, the ascending codes of its pieces that right texts have, and the weight of all its pieces."""
    pieces = join_reference(texts.select("texto", F.explode(trigrams(F.col("texto"))).alias("parte")), codes, "parte")
    # A piece that no text of the right side has counts as if one had it.
    weight = F.coalesce(_weight(F.col("codigo"), n), F.log1p(n))
    return pieces.groupBy("texto").agg(F.sort_array(F.collect_list("codigo")).alias("partes"), F.sum(weight).alias("total"))


def _outline(pieces: Column) -> list[Column]:
    """``OUTLINE`` numbers in which each piece sets one bit; several may set the same."""
    bit = lambda p: F.call_function("shiftleft", F.lit(1).cast("bigint"), (p % 64).cast("int"))
    own = lambda i: F.filter(pieces, lambda p: F.floor(p / 64) % OUTLINE == i)
    return [F.aggregate(own(i), F.lit(0).cast("bigint"), lambda s, p: s.bitwiseOR(bit(p))) for i in range(OUTLINE)]


def _meeting_keys(texts: DataFrame, threshold: float, n: Column) -> DataFrame:
    """The texts with hashes ``chave`` of which two texts share one if they are similar enough.

    In one order for all texts, rare pieces first, similar texts share their
    first two common pieces near the beginning: what lies behind weighs too
    little.  So pairs of pieces from the beginning are the keys.  Only texts
    dominated by one piece can be similar through that piece alone, which is
    then a key too.  ``limite`` is the most that the text can have in common with
    another if the pieces of the key are the first that both have, and ``minimo``
    the fewest bits of its outline that a similar text must have too.
    """
    needed = F.col("total") * (threshold - MARGIN)
    none = F.struct(F.lit(0.0).alias("peso"), F.lit(0).alias("n"))
    heavier = lambda a, p: F.struct((a["peso"] + _weight(p, n)).alias("peso"), (a["n"] + 1).alias("n"))
    fewest = F.aggregate("partes", none, lambda a, p: F.when(a["peso"] < needed, heavier(a, p)).otherwise(a))["n"]
    texts = texts.select("*", *[bits.alias(f"bits_{i}") for i, bits in enumerate(_outline(F.col("partes")))])
    # Pieces that set the same bit may all be shared.
    doubled = F.size("partes") - sum(F.bit_count(f"bits_{i}") for i in range(OUTLINE))
    texts = texts.withColumn("minimo", fewest - doubled)
    entry = "struct<parte:bigint,peso:double,resto:double>"
    # The pieces from the first on with their weight and that of all from there to the end.
    start = F.struct(F.aggregate("partes", F.lit(0.0), lambda s, p: s + _weight(p, n)).alias("resto"), F.array().cast(f"array<{entry}>").alias("lista"))
    heaviest = F.coalesce(_weight(F.get("partes", F.lit(0)), n), F.lit(0.0))

    def longer(a: Column, p: Column) -> Column:
        piece = F.struct(p.alias("parte"), _weight(p, n).alias("peso"), a["resto"].alias("resto"))
        return F.struct((a["resto"] - _weight(p, n)).alias("resto"), F.concat(a["lista"], F.array(piece)).alias("lista"))

    first = F.aggregate("partes", start, lambda a, p: F.when(heaviest + a["resto"] >= needed, longer(a, p)).otherwise(a))["lista"]
    begun = texts.withColumn("inicio", first).select("*", F.posexplode("inicio").alias("i", "a"))
    behind = F.filter(F.slice("inicio", F.col("i") + 2, F.size("inicio")), lambda b: F.col("a.peso") + b["resto"] >= needed)
    pairs = F.transform(behind, lambda b: F.struct(F.xxhash64("a.parte", b["parte"]).alias("chave"), (F.col("a.peso") + b["resto"]).alias("limite")))
    alone = F.struct(F.xxhash64("a.parte").alias("chave"), F.col("a.peso").alias("limite"))
    keys = F.when(F.col("a.peso") >= needed, F.concat(pairs, F.array(alone))).otherwise(pairs)
    sent = [c for c in texts.columns if c not in ("texto", "partes")]
    return begun.select(*sent, F.explode(keys).alias("k")).select(*sent, "k.*")


def similar_texts(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``texto``, ``outro`` of the two sides' distinct ``texto`` with their
    ``semelhanca``, from ``threshold`` up.

    The similarity is the weight of the pieces (runs of three characters) that
    both texts have, over that of the pieces that either has.  A piece that n of
    the N right texts hold weighs ln(1 + N / n).  Empty and null texts match nothing.
    """
    ensure_checkpoint_dir(right.sparkSession)
    left, right = (t.select("texto").where("texto <> ''").distinct() for t in (left, right))
    right = right.checkpoint()
    n = F.lit(right.count())
    held = right.select(F.explode(trigrams(F.col("texto"))).alias("parte")).groupBy("parte").agg(F.count(F.lit(1)).alias("textos"))
    codes = with_global_position(held, ["parte"], "numero").select("parte", (F.shiftleft("textos", NUMBER_BITS) + F.col("numero")).alias("codigo")).checkpoint()
    a, b = (_coded(t, codes, n).withColumn("id", F.monotonically_increasing_id()).checkpoint() for t in (left, right))
    other = lambda t: t.select(*[F.col(c).alias(c if c == "chave" else f"{c}_b") for c in t.columns])
    # What two texts must have in common to be similar, by their total weights.
    needed = (F.col("total") + F.col("total_b")) * ((threshold - MARGIN) / (1 + threshold - MARGIN))
    outlined = sum(F.bit_count(F.col(f"bits_{i}").bitwiseAND(F.col(f"bits_{i}_b"))) for i in range(OUTLINE))
    met = _meeting_keys(a, threshold, n).join(other(_meeting_keys(b, threshold, n)), "chave")
    # Most pairs that meet are told apart here, before their pieces are compared.
    met = met.where((F.least("limite", "limite_b") >= needed) & (outlined >= F.greatest("minimo", "minimo_b"))).select("id", "id_b").distinct()
    common = F.aggregate(F.array_intersect("partes", "partes_b"), F.lit(0.0), lambda s, p: s + _weight(p, n))
    scored = met.join(a, "id").join(other(b), "id_b").withColumn("comum", common)
    similarity = F.least(F.lit(1.0), F.col("comum") / (F.col("total") + F.col("total_b") - F.col("comum")))
    return scored.select("texto", F.col("texto_b").alias("outro"), similarity.alias("semelhanca")).where(F.col("semelhanca") >= threshold - MARGIN)
