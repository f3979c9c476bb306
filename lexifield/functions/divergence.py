"""Expressions for information-theoretic quantities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LN2 = math.log(2.0)


def js_term(p_a: Column, p_b: Column) -> Column:
    """Contribution of one shared context to the Jensen-Shannon sum.

    With both distributions summing to one, contexts seen by only one word
    add ``p * ln 2`` each, so

        JS(a, b) = ln 2 + 1/2 * sum over shared v of
                   [p_a ln(p_a / (p_a + p_b)) + p_b ln(p_b / (p_a + p_b))]

    and only shared contexts need to meet in a join.
    """
    m = p_a + p_b
    return p_a * F.log(p_a / m) + p_b * F.log(p_b / m)


def clamp_js(col: Column) -> Column:
    """Clamp a divergence into [0, ln 2] against rounding error."""
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(LN2))
