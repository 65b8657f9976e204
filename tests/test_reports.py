"""Report and sketch jobs: exact reports against reference SQL, approximate
ones against their error bounds computed from exact answers."""

from __future__ import annotations

import math

import pytest


def test_growth_probability_text_forms(spark):
    from salescast.functions.parsing import growth_probability_text

    cases = [
        ("[0.7,0.3]", 0.3),
        ("[0.7, 0.3]", 0.3),
        ("[0.1,0.2,0.7]", 0.7),
        ("[0.99,1.0E-2]", 0.01),
        ("0.42", 0.42),
        ("[0.9]", None),
        ("(2,[1],[1.0])", None),
        ("junk", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "probability string")
    got = [r[0] for r in df.select(growth_probability_text("probability")).collect()]
    assert got == [e for _, e in cases]
