"""Minute bars kept up to date from overlapping polls.

Every poll repeats the bars of earlier polls, the last one often unfinished.
The stored table holds each ticker's minutes once, as last polled. Merging
takes the newest values of a bar whatever order they come in, so a batch that
is merged twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.config import HISTORY_TRIGGER
from tidemark.operators.quotes import complete_bars
from tidemark.session import run_dir
from tidemark.sources.batch_table import BatchTable, utc_day
from tidemark.sources.tables import read_table_stream

KEYS = ("ticker", "bar_ts")
# A later poll wins; bars of one poll tie as for the latest bar.
NEWEST = ("poll_ts", "close", "volume", "open", "high", "low")


def minute_bars(path: str) -> BatchTable:
    """The table of minute bars under ``path``."""
    return BatchTable(path, schemas.MINUTE_BAR, "bar_ts")


def merge_bars(table: BatchTable, polls: DataFrame) -> list[str]:
    """Merge polled bars into ``table``; returns the UTC days that were rewritten.

    Days in which no bar is new or newer stay as they are; the others are
    replaced in one step. Raises ``TableChanged`` if another job wrote meanwhile.
    """
    spark = polls.sparkSession
    bars = complete_bars(polls).select(*KEYS, F.struct(*NEWEST).alias("bar"))
    bars = bars.groupBy(*KEYS).agg(F.max("bar").alias("bar")).persist()
    try:
        days = sorted(r[0] for r in bars.select(utc_day("bar_ts").cast("string")).distinct().collect())
        if not days:
            return []
        at = table.snapshot(spark)
        held = table.read_days(spark, days, at).select(*KEYS, F.struct(*NEWEST).alias("bar"))
        both = bars.withColumn("held", F.lit(None).cast(held.schema["bar"].dataType)).unionByName(held.withColumn("held", F.col("bar")))
        merged = both.groupBy(*KEYS).agg(F.max("bar").alias("bar"), F.max("held").alias("held")).persist()
        try:
            day = utc_day("bar_ts").cast("string")
            changed = sorted(r[0] for r in merged.filter(~F.col("bar").eqNullSafe(F.col("held"))).select(day).distinct().collect())
            if changed:
                over = F.unix_micros("bar.poll_ts") >= F.unix_micros("bar_ts") + F.lit(60_000_000)
                rows = merged.filter(day.isin(*changed)).select(*KEYS, "bar.*", over.alias("closed"))
                table.replace_days(rows.select(*table.schema.names), changed, at)
            return changed
        finally:
            merged.unpersist()
    finally:
        bars.unpersist()


def start_bar_history(bar_polls: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start the job that merges each micro-batch of polls into the table under ``path``.

    The merge needs no state and no watermark: a poll counts however late it
    arrives. A batch that was cut off is merged again after a restart.
    """
    table = minute_bars(path)
    return (
        bar_polls.writeStream.foreachBatch(lambda batch, _: merge_bars(table, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": HISTORY_TRIGGER}))
        .start()
    )


def minute_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bar polls as a stream and return the table of minute bars they leave."""
    base = run_dir(spark, "minute-bars")
    polls = read_table_stream(spark, folder, "bar_polls")
    start_bar_history(polls, f"{base}/bars", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    return minute_bars(f"{base}/bars").read(spark)
