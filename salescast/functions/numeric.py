"""Numeric expressions: exact rounding, whole-number parsing, waves and floors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(x), digits)


def exact_ratio_2dp(num, den) -> Column:
    """``num / den`` rounded half away from zero to two decimals, computed exactly.

    Both inputs are whole numbers. Integer arithmetic on 38-digit decimals
    avoids the binary representation error of doubles (``1.005`` must round
    to ``1.01``). NULL when ``den`` is NULL or 0.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    # Integral division keeps every digit; a decimal quotient would round first.
    hundredths = F.call_function("div", F.lit(200) * F.abs(n) + d, F.lit(2) * d)
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    return F.when(d.isNotNull() & (d != 0), (signed / F.lit(100)).cast("double"))


def whole_number(text) -> Column:
    """Parse trimmed text holding a whole number (``-12``, ``850``, ``850.00``) to bigint.

    Anything else, including overflow, gives NULL.
    """
    t = F.trim(_col(text))
    ok = t.rlike(r"^-?[0-9]+(\.0*)?$")
    return F.when(ok, F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("bigint"))


def harmonic(x, period: float, amplitude: float = 1.0, phase: float = 0.0, fn=F.sin) -> Column:
    """``amplitude * fn(2*pi*x/period + phase)``, a yearly or weekly wave."""
    return F.lit(amplitude) * fn(F.lit(2 * math.pi) * _col(x) / F.lit(period) + F.lit(phase))


def clamp_non_negative(x) -> Column:
    """Floor a value at zero."""
    x = _col(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)
