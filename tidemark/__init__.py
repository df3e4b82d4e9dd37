"""tidemark: per-ticker market sentiment and momentum signals on Spark.

The library turns raw market captures (minute bars, previous closes, article
lists) and topic logs of quote and news records into windowed insight rows:
mean headline sentiment, last close, mean momentum and a five-level signal.
Every step is a DataFrame -> DataFrame function or a Column expression, so the
same code runs on batch tables and on Structured Streaming queries.

Layout:
    tidemark.config      defaults (window, slide, watermark, weights, thresholds)
    tidemark.schemas     fixed record schemas
    tidemark.functions   Column expressions (signals, timestamps, formatting)
    tidemark.operators   DataFrame operators (ingest, scoring, windows, views)
    tidemark.sources     readers, decoders, encoders and sinks
    tidemark.plans       end-to-end batch jobs over a folder of tables
    tidemark.streaming   Structured Streaming jobs
"""

__version__ = "0.1.0"
