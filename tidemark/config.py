"""Default parameters of the signal pipeline.

All of them can be overridden per call; the defaults are the pipeline's
standard settings (five tickers, 5-minute windows sliding by one minute,
a 2-minute watermark, a one-minute history trigger).
"""

from __future__ import annotations

from dataclasses import dataclass

# Tickers watched when no watchlist is given.
DEFAULT_TICKERS = ("AAPL", "MSFT", "TSLA", "NVDA", "AMZN")

# Topic names of the three record streams.
TOPIC_QUOTES = "market-quotes"
TOPIC_NEWS = "market-news"
TOPIC_INSIGHTS = "sentiment-insights"


@dataclass(frozen=True)
class WindowSpec:
    """Event-time windowing of both input streams.

    duration/slide/watermark are Spark interval strings. Equal duration and
    slide give tumbling windows.
    """

    duration: str = "5 minutes"
    slide: str = "1 minute"
    watermark: str = "2 minutes"


@dataclass(frozen=True)
class SignalSpec:
    """Weights and thresholds of the composite signal.

    score = sentiment_weight * sentiment
            + momentum_weight * clamp(momentum / momentum_scale, -1, 1)
    """

    sentiment_weight: float = 0.6
    momentum_weight: float = 0.4
    momentum_scale: float = 5.0
    strong_bullish: float = 0.35
    bullish: float = 0.1
    strong_bearish: float = -0.35
    bearish: float = -0.1


@dataclass(frozen=True)
class LabelSpec:
    """Thresholds of the per-headline sentiment label."""

    bullish: float = 0.15
    bearish: float = -0.15


DEFAULT_WINDOW = WindowSpec()
DEFAULT_SIGNAL = SignalSpec()
DEFAULT_LABEL = LabelSpec()

# Number of most recent insight rows the dashboard keeps.
DASHBOARD_BUFFER = 500

# Processing-time trigger of the Parquet history sink.
HISTORY_TRIGGER = "1 minute"

# Shuffle partitions the streaming job is checkpointed with.
STREAM_SHUFFLE_PARTITIONS = 8


@dataclass(frozen=True)
class PipelineConfig:
    """One deployment: whose captures are taken, the topics between the jobs, and the job's settings.

    ``tickers`` are used when no watchlist called ``watchlist`` is stored.
    """

    watchlist: str = "default"
    tickers: tuple[str, ...] = DEFAULT_TICKERS
    quotes_topic: str = TOPIC_QUOTES
    news_topic: str = TOPIC_NEWS
    insights_topic: str = TOPIC_INSIGHTS
    window: WindowSpec = DEFAULT_WINDOW
    shuffle_partitions: int = STREAM_SHUFFLE_PARTITIONS
    dashboard_buffer: int = DASHBOARD_BUFFER


DEFAULT_PIPELINE = PipelineConfig()
