"""Display texts for insight rows: price, signed momentum, signed sentiment.

Rounding is half away from zero on the exact binary value of the double
(1.005 is stored as 1.00499999999999989... and shows as 1.00; 0.125 is
exact and shows as 0.13). Spark's ``format_string`` and ``round`` round the
shortest decimal representation instead, so the exact rule is built from
plain double arithmetic: an error-free product split (Dekker) recovers the
exact value of ``|x| * 100`` as ``p + err``, and the sign of the remainder
against one half decides the last digit. Everything stays a native
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves
_EXACT_LIMIT = 1e15  # beyond this the cents no longer fit a double exactly


def _cents_half_away(a: Column) -> Column:
    """round_half_away_from_zero(a * 100) for finite a >= 0, as a long."""
    c = F.lit(_SPLIT) * a
    hi = c - (c - a)
    lo = a - hi
    p = a * F.lit(100.0)
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    n = F.floor(p)
    # sign of (p + err - n - 0.5), computed without losing it to rounding
    g = ((p - n) - F.lit(0.5)) + err
    return (n + F.when(g >= F.lit(0.0), F.lit(1)).otherwise(F.lit(0))).cast("long")


def fixed2(x: Column | str, signed: bool = False) -> Column:
    """``x`` with exactly two decimals; NULL for NULL or NaN.

    With ``signed`` a '+' is shown for values that round to zero or above.
    """
    x = F.col(x) if isinstance(x, str) else x
    a = F.abs(x)
    cents = _cents_half_away(a)
    digits = F.concat(
        (cents / F.lit(100)).cast("long").cast("string"),
        F.lit("."),
        F.lpad((cents % F.lit(100)).cast("string"), 2, "0"),
    )
    negative = (x < F.lit(0.0)) & (cents > F.lit(0))
    if signed:
        sign = F.when(negative, F.lit("-")).otherwise(F.lit("+"))
    else:
        sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    fallback = F.format_string("%+.2f" if signed else "%.2f", x)
    infinite = F.when(x > F.lit(0.0), F.lit("+inf" if signed else "inf")).otherwise(F.lit("-inf"))
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(a == F.lit(float("inf")), infinite)
        .when(a >= F.lit(_EXACT_LIMIT), fallback)
        .otherwise(F.concat(sign, digits))
    )


def price_text(close: Column | str) -> Column:
    """'$' and the price with two decimals: 192.375 -> '$192.38'."""
    body = fixed2(close)
    return F.when(body.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("$"), body))


def momentum_text(momentum: Column | str) -> Column:
    """Signed percent with two decimals: 1.25 -> '+1.25%', -0.5 -> '-0.50%'."""
    body = fixed2(momentum, signed=True)
    return F.when(body.isNull(), F.lit(None).cast("string")).otherwise(F.concat(body, F.lit("%")))


def sentiment_text(sentiment: Column | str) -> Column:
    """Signed score with two decimals: 0.1 -> '+0.10'."""
    return fixed2(sentiment, signed=True)
