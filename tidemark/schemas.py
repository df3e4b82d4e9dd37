"""Fixed schemas of every record and table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# A decoded quote record (volume is 64-bit so large volumes survive).
QUOTE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("momentum_pct", T.DoubleType()),
    ]
)

# A decoded news record.
NEWS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headline", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)

# One insight row per (ticker, window).
INSIGHT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("last_close", T.DoubleType()),
        T.StructField("avg_momentum_pct", T.DoubleType()),
        T.StructField("signal", T.StringType()),
    ]
)

# A change of a ticker's signal.
SIGNAL_ALERT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("previous_signal", T.StringType()),
        T.StructField("signal", T.StringType()),
    ]
)

# A topic record that cannot be placed in any window, as it came.
REJECTED_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

# An article kept by deduplication.
KEPT_ARTICLE = T.StructType([T.StructField("uid", T.StringType()), *NEWS.fields])

# Keyed records as a message broker stores them.
MESSAGE = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("publish_ts", T.TimestampType()),
    ]
)

# Keyed records as a sink writes them.
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Raw article lists returned by the news API, one article per row.
ARTICLE_POLL = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

# A minute bar as last polled; ``closed`` once its minute was over by then.
MINUTE_BAR = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("closed", T.BooleanType()),
    ]
)

# Raw 1-minute bars returned per quote poll.
BAR_POLL = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# Previous session close per ticker and trading day.
PREV_CLOSE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("prev_close", T.DoubleType()),
    ]
)

# Configured ticker lists, comma-separated as typed.
WATCHLIST = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tickers", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Sentiment lexicon entries on a -4..+4 valence scale.
LEXICON_ENTRY = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)

# Long documents scored as a load test.
DOCUMENT = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# A generic event log (used to derive stand-in market data elsewhere).
EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

TABLES = {
    "quote_messages": MESSAGE,
    "news_messages": MESSAGE,
    "article_polls": ARTICLE_POLL,
    "bar_polls": BAR_POLL,
    "prev_closes": PREV_CLOSE,
    "watchlists": WATCHLIST,
    "lexicon_entries": LEXICON_ENTRY,
    "documents": DOCUMENT,
    "events": EVENT,
}
