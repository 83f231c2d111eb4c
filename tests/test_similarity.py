"""The similarity join against a comparison of all pairs."""

import math
from collections import Counter

import pytest

from cadastro.operators.similarity import similar_texts

# Made-up names.
LEFT = ["AB", "ANA LIMA", "BRUNO LIMA COSTA", "PADAIA SOL", "PADARIA SOL", "ZZZZ", "", None]
RIGHT = ["XAB", "ANA LIMA", "ANA LIMAA", "LIMA", "BRUNO COSTA", "PADARIA DO SOL", "PADARIA LUA", "SOL", "A", "", None]


def pieces(text):
    padded = f" {text} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.6])
def test_every_similar_pair_is_found(spark, threshold):
    right = list(filter(None, RIGHT))
    held = Counter(p for t in right for p in pieces(t))
    weight = lambda ps: sum(math.log(1 + len(right) / max(1, held[p])) for p in ps)
    pairs = {(a, b): weight(pieces(a) & pieces(b)) / weight(pieces(a) | pieces(b)) for a in filter(None, LEFT) for b in right}
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "texto string")
    got = {(r[0], r[1]): r[2] for r in similar_texts(frame(LEFT), frame(RIGHT), threshold).collect()}
    assert got == pytest.approx({p: s for p, s in pairs.items() if s >= threshold})
