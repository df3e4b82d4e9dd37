"""Column expressions for momentum, labels and the composite signal.

All arithmetic is in doubles, in the order written, so results are
reproducible across engines. No Python UDF is involved: every function
returns a native expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_LABEL, DEFAULT_SIGNAL, LabelSpec, SignalSpec

# Signal names, strongest bullish first.
STRONG_BULLISH = "Strong Bullish"
BULLISH = "Bullish"
NEUTRAL = "Mixed / Neutral"
BEARISH = "Bearish"
STRONG_BEARISH = "Strong Bearish"

# Display colour of each signal; anything else is shown grey.
SIGNAL_COLORS = {
    STRONG_BULLISH: "#0f9d58",
    BULLISH: "#66bb6a",
    NEUTRAL: "#9e9e9e",
    BEARISH: "#ef5350",
    STRONG_BEARISH: "#c62828",
}
DEFAULT_COLOR = "#9e9e9e"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def momentum_pct(close: Column | str, prev_close: Column | str) -> Column:
    """Percent change of ``close`` against ``prev_close``.

    ``(close - prev) / prev * 100``; 0.0 when prev is 0 (or NULL), so the
    division never raises under ANSI mode. NaN inputs give NaN.
    """
    close, prev = _col(close), _col(prev_close)
    return (
        F.when(prev.isNull() | (prev == F.lit(0.0)), F.lit(0.0))
        .otherwise((close - prev) / prev * F.lit(100.0))
    )


def sentiment_label(compound: Column | str, spec: LabelSpec = DEFAULT_LABEL) -> Column:
    """``bullish`` at >= 0.15, ``bearish`` at <= -0.15, else ``neutral``."""
    c = _col(compound)
    return (
        F.when(c >= F.lit(spec.bullish), F.lit("bullish"))
        .when(c <= F.lit(spec.bearish), F.lit("bearish"))
        .otherwise(F.lit("neutral"))
    )


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def composite_score(
    sentiment: Column | str, momentum: Column | str, spec: SignalSpec = DEFAULT_SIGNAL
) -> Column:
    """Weighted blend of sentiment and clamped momentum; NULL if either is NULL/NaN.

    The guard matters: Spark's ``least``/``greatest`` skip NULLs and order
    NaN above every number, so unguarded inputs would clamp to +1.
    """
    s, m = _col(sentiment), _col(momentum)
    clamped = F.greatest(F.least(m / F.lit(spec.momentum_scale), F.lit(1.0)), F.lit(-1.0))
    blended = F.lit(spec.sentiment_weight) * s + F.lit(spec.momentum_weight) * clamped
    return F.when(_missing(s) | _missing(m), F.lit(None).cast("double")).otherwise(blended)


def signal_from_score(score: Column | str, spec: SignalSpec = DEFAULT_SIGNAL) -> Column:
    """First matching threshold wins; a NULL score is ``Mixed / Neutral``."""
    x = _col(score)
    return (
        F.when(x >= F.lit(spec.strong_bullish), F.lit(STRONG_BULLISH))
        .when(x >= F.lit(spec.bullish), F.lit(BULLISH))
        .when(x <= F.lit(spec.strong_bearish), F.lit(STRONG_BEARISH))
        .when(x <= F.lit(spec.bearish), F.lit(BEARISH))
        .otherwise(F.lit(NEUTRAL))
    )


def composite_signal(
    sentiment: Column | str, momentum: Column | str, spec: SignalSpec = DEFAULT_SIGNAL
) -> Column:
    """Five-level signal of a (sentiment, momentum) pair."""
    return signal_from_score(composite_score(sentiment, momentum, spec), spec)


def signal_color(signal: Column | str) -> Column:
    """Display colour of a signal, grey for unknown or NULL signals."""
    s = _col(signal)
    expr = F.when(F.lit(False), F.lit(None))
    for name, color in SIGNAL_COLORS.items():
        expr = expr.when(s == F.lit(name), F.lit(color))
    return expr.otherwise(F.lit(DEFAULT_COLOR))
